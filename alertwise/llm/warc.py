"""Web archives: writing pages as WARC records, giving every record its own gzip member, and reading records back."""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors
from alertwise.llm.frames import spread_join, text_or_empty

CHUNK = 1 << 20
BATCH_BYTES = 16 << 20
RECORD_COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> None:
    """Write one WARC record per page (page_id, url, html) into gzip files under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and the others revisit it: they carry
    the HTTP head and the digest, not the payload.  Each file is one gzip
    stream, as Spark compresses text.  Null html is an empty payload; a null
    url gives no target address.
    """
    crlf = F.lit("\r\n")
    payload = text_or_empty(F.col("html"))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    large = cut_lineage(digests.where(F.col("bytes") >= min_revisit_bytes))
    first = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = cut_lineage(spread_join(large, first, ["digest"]).where("page_id > first_id")
                           .select("page_id", "digest", "first_id").distinct())
    rows = (pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), payload.alias("html"))
            .withColumn("digest", F.sha2("html", 256)).join(revisits, ["page_id", "digest"], "left"))
    revisit = F.col("first_id").isNotNull()
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), crlf, crlf)
    block = F.concat(head, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, crlf), F.lit(""))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", page("page_id")), field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Refers-To", page("first_id")),
                                 F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\n"))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", F.octet_length("block").cast("string")), crlf, F.col("block"))
    (rows.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def split_members(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives of ``source`` under ``target``, each record as a gzip member of its own.

    Returns the index, which is also written to ``target``/index: one row per
    record with file, offset, length, record_id and record_type.  A file is
    inflated once, piece by piece, and at most one record is held in memory.
    A task that runs again writes its file anew under a name of its own, and
    the index names only the files of finished tasks.
    """
    ensure_on_executors(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield _rewrite_file(path, target)

    # Spark groups the files into tasks by their size; a shuffle of the short paths would merge them into one task.
    files.mapInPandas(rewrite, INDEX_SCHEMA).write.parquet(os.path.join(target, "index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(os.path.join(target, "index"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path inside it; Hadoop writes local paths with a single slash."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _rewrite_file(path: str, target: str) -> pd.DataFrame:
    source, inner = _open(path)
    store, folder = _open(target)
    name = f"{os.path.basename(path).split('.')[0]}-{uuid.uuid4().hex}.warc.gz"
    store.create_dir(folder, recursive=True)
    rows, offset = [], 0
    with source.open_input_stream(inner, compression=None) as packed, \
            store.open_output_stream(f"{folder}/{name}", compression=None) as out:
        for record in records(inflated(packed)):
            member = gzip.compress(record, mtime=0)
            out.write(member)
            fields = header_fields(record)
            rows.append((f"{target}/{name}", offset, len(member), fields.get("warc-record-id"), fields.get("warc-type")))
            offset += len(member)
    return pd.DataFrame(rows, columns=["file", "offset", "length", "record_id", "record_type"])


def inflated(packed) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one or more members, piece by piece."""
    member = zlib.decompressobj(wbits=31)
    while piece := packed.read(CHUNK):
        while piece:
            plain = member.decompress(piece, CHUNK)
            if plain:
                yield plain
            piece = member.unconsumed_tail
            if member.eof:
                piece, member = member.unused_data.lstrip(b"\0"), zlib.decompressobj(wbits=31)


def records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole WARC records, each with its closing blank lines, from pieces of an archive."""
    buffer = bytearray()
    need = None
    for piece in pieces:
        buffer += piece
        while True:
            if need is None:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(header_fields(buffer[:end + 4])["content-length"])
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = None
    if buffer:
        raise ValueError("the archive ends within a record")


def header_fields(record: bytes) -> dict[str, str]:
    """The named fields of a record's header, names in lower case."""
    head = bytes(record[:record.index(b"\r\n\r\n")]).decode("utf-8")
    pairs = (line.partition(":") for line in head.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(index: DataFrame) -> DataFrame:
    """Fetch every indexed record by its offset: page_id, payload, and the fields a revisit has instead.

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, for a
    revisit that of the response it refers to.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, held = [], 0
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                store, inner = _open(file)
                with store.open_input_file(inner) as archive:
                    for offset, length in zip(rows["offset"], rows["length"]):
                        archive.seek(offset)
                        ready.append(_parse(gzip.decompress(archive.read(length))))
                        held += len(ready[-1][-1] or b"")
                        if held > BATCH_BYTES or len(ready) >= 1000:
                            yield pd.DataFrame(ready, columns=RECORD_COLUMNS, dtype=object)
                            ready, held = [], 0
        yield pd.DataFrame(ready, columns=RECORD_COLUMNS, dtype=object)

    return index.mapInPandas(read, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_bytes long, payload_digest string, payload binary")


def _parse(record: bytes) -> tuple:
    """The record's values for RECORD_COLUMNS; a response's length and digest are taken from its payload."""
    fields = header_fields(record)
    block = record[record.index(b"\r\n\r\n") + 4:-4]
    payload = block[block.index(b"\r\n\r\n") + 4:]
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    known = page("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], page("warc-refers-to")
    if fields["warc-type"] == "revisit":
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        return *known, int(header_fields(block)["content-length"]), digest, None
    return *known, len(payload), hashlib.sha256(payload).hexdigest(), payload
