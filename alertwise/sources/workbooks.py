"""Alert workbook exports (.xlsx) read into sheet rows, with alert-cell hyperlinks.

Spark has no spreadsheet source, so a folder of workbooks is listed with the
binaryFile source and each workbook is parsed inside a task by
``mapInPandas`` (one workbook per input row, rows yielded in batches).  Only
the first worksheet is read: shared or inline strings, numbers, booleans,
date serials, and the hyperlink target of the alerts cell.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import posixpath
import re
import zipfile
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.functions.shipping import ensure_on_executors
from alertwise.sources.tables import SCHEMAS

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Sheet columns in workbook order (positions 0..15) and the alerts cell position.
SHEET_COLUMNS = ("payment_id", "amount", "payment_status", "infra_risk_status", "created_at", "org_id",
                 "alert_count", "alert_codes", "added_at", "analyst", "reviewed", "risk_status", "fraud_type",
                 "fraud_ring", "notes", "date_reviewed")
ALERTS_POSITION = 7

_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_MICROS_PER_DAY = Decimal(86_400_000_000)
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'H12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheets use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text(node) -> str:
    return unescape("".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t")))


def serial_to_datetime(value: str) -> dt.datetime:
    """Spreadsheet date serial (days since 1899-12-30) to a datetime, to the microsecond."""
    micros = (Decimal(value) * _MICROS_PER_DAY).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
    return _EXCEL_EPOCH + dt.timedelta(microseconds=int(micros))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(_R_ID)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _hyperlinks(z: zipfile.ZipFile, sheet_path: str, root) -> dict:
    """Cell reference -> external hyperlink target of the worksheet."""
    links = root.find("m:hyperlinks", NS)
    if links is None:
        return {}
    rels_path = posixpath.join(posixpath.dirname(sheet_path), "_rels", posixpath.basename(sheet_path) + ".rels")
    targets = {}
    if rels_path in z.namelist():
        for rel in ET.fromstring(z.read(rels_path)).findall("pr:Relationship", NS):
            targets[rel.get("Id")] = rel.get("Target")
    out = {}
    for h in links.findall("m:hyperlink", NS):
        target = targets.get(h.get(_R_ID))
        if target is not None:
            out[h.get("ref").upper()] = target
    return out


def parse_workbook(content: bytes):
    """(header cells, {row number: {column: raw value}}, {cell ref: link}) of the first worksheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
    path = _first_sheet_path(z)
    root = ET.fromstring(z.read(path))
    rows = {}
    for row in root.iterfind("m:sheetData/m:row", NS):
        r = int(row.get("r"))
        cells = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                node = c.find("m:is", NS)
                value = _text(node) if node is not None else None
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = unescape(v.text or "")
            elif kind == "b":
                value = v.text == "1"
            else:
                value = ("num", v.text)
            cells[column_index(c.get("r"))] = value
        rows[r] = cells
    header = rows.pop(1, {})
    width = max(header) + 1 if header else 0
    headers = [header.get(i) for i in range(width)]
    return headers, rows, _hyperlinks(z, path, root)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    return v[1]


def _as_decimal(v):
    try:
        return Decimal(v[1] if isinstance(v, tuple) else v).quantize(Decimal("0.01"))
    except (InvalidOperation, TypeError):
        return None


def _as_int(v):
    try:
        return int(Decimal(v[1] if isinstance(v, tuple) else v))
    except (InvalidOperation, TypeError, ValueError):
        return None


def _as_datetime(v):
    if isinstance(v, tuple):
        return serial_to_datetime(v[1])
    if isinstance(v, str):
        try:
            return dt.datetime.fromisoformat(v.strip())
        except ValueError:
            return None
    return None


def _alerts_ref(row: int) -> str:
    return f"{chr(65 + ALERTS_POSITION)}{row}"


def _read_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            _, rows, links = parse_workbook(bytes(content))
            name = os.path.basename(path)
            out = []
            for r, cells in sorted(rows.items()):
                rec = {"source_file": name, "row_no": r}
                for i, col in enumerate(SHEET_COLUMNS):
                    v = cells.get(i)
                    if col == "amount":
                        rec[col] = _as_decimal(v) if v is not None else None
                    elif col == "alert_count":
                        rec[col] = _as_int(v) if v is not None else None
                    elif col == "created_at":
                        rec[col] = _as_datetime(v)
                    else:
                        rec[col] = _as_text(v)
                rec["alert_url"] = links.get(_alerts_ref(r))
                out.append(rec)
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=list(SCHEMAS["alert_sheet"].names))
                    out = []
            if out:
                yield pd.DataFrame(out, columns=list(SCHEMAS["alert_sheet"].names))


def _header_batches(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            headers, _, _ = parse_workbook(bytes(content))
            out.append({"source_file": os.path.basename(path), "headers": headers})
        yield pd.DataFrame(out, columns=["source_file", "headers"])


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    ensure_on_executors(spark)
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of every workbook in ``folder``, typed like the alert_sheet table."""
    return _workbook_files(spark, folder).mapInPandas(_read_batches, SCHEMAS["alert_sheet"])


def read_workbook_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, headers) with each workbook's header row cells by position."""
    return _workbook_files(spark, folder).mapInPandas(_header_batches, "source_file string, headers array<string>") \
        .select("source_file", F.col("headers"))
