"""Language of web pages: text, declared language, address suffix and host weighed together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.functions.shipping import ensure_on_executors
from alertwise.llm.frames import bind, spread_join, text_or_empty

GRAM_CLASSES = 1 << 15


def gram_classes(text: str) -> np.ndarray:
    """The text's runs of three characters, lower-cased and white space evened out, as hash classes."""
    points = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(points) < 3:
        return np.zeros(0, np.int64)
    mixed = (points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + points[2:] * np.uint64(0x165667B19E3779F9))
    return (mixed >> np.uint64(64 - 15)).astype(np.int64)


def text_scores(text: str, weights: np.ndarray) -> list[float]:
    """The text's log-likelihood in each language, given their log-probabilities per gram class."""
    counts = np.bincount(gram_classes(text))
    found = np.flatnonzero(counts)
    return (weights[:, found] @ counts[found]).astype(float).tolist()


def score_pages(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batches with ``text_scores`` in place of their visible text.

    A page's counts take as much room as there are gram classes, so only one page's are held at a time.
    """
    for batch in batches:
        scores = [text_scores(text.as_py(), weights) for text in batch["visible"]]
        kept = [c for c in batch.schema.names if c != "visible"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.list_(pa.float64()))],
                                         [*kept, "text_scores"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per gram class, from all labelled texts (text, lang).

    The counts cover every document; what reaches the driver is one number per
    language and gram class.
    """
    ensure_on_executors(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts = np.bincount(gram_classes(text.as_py()), minlength=GRAM_CLASSES)
                totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found),
                                              pa.array(counts[found])], ["lang", "gram", "n"])

    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), GRAM_CLASSES), 0.5)
    counts[np.searchsorted(langs, rows["lang"]), rows["gram"].to_numpy(int)] += rows["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def page_languages(pages: DataFrame, docs: DataFrame, text_weight: float = 0.2, prior_rows: float = 10.0) -> DataFrame:
    """One row per page: page_id, url, host, declared_lang, text_lang, lang and confidence.

    Evidence is multiplied per language, as Bayes' rule has it for independent
    evidence: the likelihood of the visible text's character runs (damped by
    ``text_weight``, because neighbouring runs overlap) and of the declared
    markup language, and the prior of the page's address.  The latter two are
    learned from the other pages by grouped counts of their text's language, so
    that no page speaks for itself twice.  A host's prior leans on that of its
    address suffix, and this on all pages', by ``prior_rows`` pages.

    ``docs`` (text, lang) teaches the languages.  A page without text or markup
    gets the language its host suggests.  Without any labelled text, or pages,
    ``lang`` is null or there are no rows.
    """
    langs, weights = learn_languages(docs)
    spark = pages.sparkSession
    model = spark.sparkContext.broadcast(weights)

    html = text_or_empty(F.col("html"))
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[^/?#]*//([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"),
                        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared_lang"),
                        visible.alias("visible")).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "visible")
    rows = rows.mapInArrow(lambda batches: score_pages(batches, model.value), f"{schema}, text_scores array<double>")
    best = F.array_position("text_scores", F.array_max("text_scores")).cast("int")
    names = F.array(*map(F.lit, langs)).cast("array<string>")
    rows = cut_lineage(rows.withColumn("text_lang", F.when(F.array_max("text_scores") < 0, F.get(names, best - 1))))

    counts = [F.count_if(F.col("text_lang") == lang).cast("double") for lang in langs]
    counts = F.array(*counts).cast("array<double>")
    everywhere = rows.agg(counts.alias("all_pages"))
    per_suffix = rows.groupBy("suffix").agg(counts.alias("in_suffix"))
    per_host = rows.groupBy("host", "suffix").agg(counts.alias("in_host"))
    per_markup = rows.groupBy("declared_lang").agg(counts.alias("in_markup"))
    total = everywhere.first()["all_pages"] or []
    all_pages = F.array(*map(F.lit, total)).cast("array<double>")

    # Counts of a page's host, suffix and markup, and of all pages, without the page itself.
    others = lambda counted: F.zip_with(counted, names, lambda n, lang: n - F.when(lang == F.col("text_lang"), 1.0).otherwise(0.0))
    smooth = lambda own, wider: F.zip_with(own, wider, lambda n, p: (n + prior_rows * p) / (_total(own) + prior_rows))
    general = bind(others(all_pages), lambda counted: F.transform(counted, lambda n: (n + 1) / (_total(counted) + max(len(langs), 1))))
    prior = bind(others(F.col("in_suffix")), lambda suffix: bind(others(F.col("in_host")), lambda host: smooth(host, smooth(suffix, general))))
    markup = F.zip_with(others(F.col("in_markup")), others(all_pages), lambda n, all_n: F.log((n + 0.5) / (all_n + 1.0)))
    markup = F.when(F.col("declared_lang") != "", markup).otherwise(F.transform(markup, lambda _: F.lit(0.0)))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = add(add(F.transform(prior, lambda p: F.log(p)), markup), F.transform("text_scores", lambda s: s * text_weight))
    addresses = spread_join(per_host, per_suffix, ["suffix"]).drop("suffix")
    joined = spread_join(spread_join(rows, addresses, ["host"]), per_markup, ["declared_lang"]).withColumn("scores", fused)
    top = F.array_max("scores")
    odds = F.aggregate(F.transform("scores", lambda s: F.exp(s - top)), F.lit(0.0), lambda a, b: a + b)
    return joined.select("page_id", "url", "host", F.nullif("declared_lang", F.lit("")).alias("declared_lang"), "text_lang",
                         F.get(names, F.array_position("scores", top).cast("int") - 1).alias("lang"),
                         (1 / odds).alias("confidence"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
