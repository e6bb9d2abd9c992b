"""Quality rules: fixed limits on a text's statistics, then robust outliers within its language and source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertwise.functions.lineage import cut_lineage
from alertwise.llm.frames import SPACE, bind, spread_join, text_or_empty, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
DIMS = 4
UNIT = 1000  # transformed statistics are kept as whole thousandths, so that sums are exact in any order
FLOOR = 80.0  # spread, in thousandths, below which differences between texts carry no meaning
PSEUDO_WORDS = 50  # words of the language's average text mixed into each text, so that short texts don't stand out
ESTIMATE = [f"m{i}" for i in range(DIMS)] + [f"c{i}{j}" for i in range(DIMS) for j in range(i + 1)]


def text_statistics(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines and n_repeat_words.

    ``n_repeat_words`` counts the words that lie in some window of five words
    found at least twice in the text, the first occurrence included.
    """
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))
    return bind(words(text), lambda w: bind(lines, lambda ln: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        F.size(ln).cast("long").alias("n_lines"),
        (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"))))


def _repeated_words(w: Column) -> Column:
    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
                         lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)]))

    def starts_of_repeats(by_hash: Column) -> Column:
        same = lambda x, j: F.get(by_hash, j)["h"].eqNullSafe(x["h"])
        return F.array_sort(F.transform(
            F.filter(by_hash, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def covered(found: Column) -> Column:
        gaps = F.transform(found, lambda i, j: F.least(
            F.coalesce(F.get(found, j + 1) - i, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(h: Column) -> Column:
        by_hash = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        # Most texts repeat no window, which a set of the hashes shows without sorting them.
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bind(bind(by_hash, starts_of_repeats), covered))

    return F.when(F.size(w) <= WINDOW_WORDS, F.lit(0)).otherwise(bind(hashes, count))


def quality_verdicts(docs: DataFrame, cutoff: float = 30.0, coverage: float = 0.75, language_weight: int = 50) -> DataFrame:
    """One row per document: doc_id, the text's statistics, base_failed, distance and kept.

    A text fails the base rules with fewer than 10 words, or with more than a
    fifth of its words in repeated five-word windows.  The others are compared
    with the texts of their language and source: mean word length and the
    shares of symbols, repeated lines and repeated words are transformed and
    measured by squared Mahalanobis distance from a minimum-covariance-determinant
    estimate; beyond ``cutoff`` the text is rejected.

    The estimate starts from medians and repeats concentration steps: take the
    ``coverage`` share of texts nearest to the present estimate and compute
    mean and covariance from them, until the choice no longer changes.  A step
    is one grouped aggregation over distance classes, so groups may have any
    size, and integer sums make it repeatable.

    Each language and source is blended with its language, which counts like
    ``language_weight`` texts, and the spread within each language with that
    within all languages.  So few texts are judged by what is usual in their
    language, many by their own source, and no size is a threshold.  Null text
    has no words and fails.  Null languages and sources form their own groups.
    Repeated rows each count.  An empty table gives no rows.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    rows = docs.select("doc_id", F.to_json(F.array(key("lang"))).alias("language"),
                       F.to_json(F.array(key("lang"), key("source"))).alias("pool"),
                       text_statistics(F.col("text")).alias("s")).select("doc_id", "language", "pool", "s.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    vectors = _vectors(cut_lineage(rows.withColumn("base_failed", failed)))
    passed = vectors.where(~F.col("base_failed"))
    values = [f"x{i}" for i in range(DIMS)]
    estimates = _estimate(passed.select(F.explode(F.array("language", "pool")).alias("pool"), *values), coverage)
    blended = _blend(estimates, passed.select("language", "pool").distinct(), language_weight)
    measured = spread_join(vectors, cut_lineage(_whiten(blended)), ["pool"], "left").withColumn("distance", _distance())
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"))


def _vectors(rows: DataFrame) -> DataFrame:
    """Attach each text's transformed statistics x0 to x3."""
    usual = rows.where(~F.col("base_failed")).groupBy("language").agg(
        (F.sum("word_chars") / F.sum("n_words")).alias("word_length"))
    joined = spread_join(rows, usual, ["language"], "left")
    n = F.col("n_words") + PSEUDO_WORDS
    share = lambda count, of: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(count) / of)))
    values = [F.log((F.col("word_chars") + PSEUDO_WORDS * F.col("word_length")) / n), share("n_symbols", n),
              share("n_dup_lines", F.col("n_lines") + 10), share("n_repeat_words", n)]
    return cut_lineage(joined.select("*", *[F.round(v * UNIT).cast("long").alias(f"x{i}") for i, v in enumerate(values)]))


def _estimate(vectors: DataFrame, coverage: float) -> DataFrame:
    """Number of texts n, location m0.. and covariances c00.. of each pool."""
    dims = range(DIMS)
    medians = cut_lineage(vectors.groupBy("pool").agg(*[F.median(f"x{i}").alias(f"m{i}") for i in dims]))
    spread = spread_join(vectors, medians, ["pool"]).groupBy("pool").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in dims],
        *[F.median(F.abs(F.col(f"x{i}") - F.col(f"m{i}"))).alias(f"d{i}") for i in dims])
    moving = cut_lineage(spread.select("pool", F.array().cast("array<long>").alias("seen"), *[f"m{i}" for i in dims], *[
        ((F.col(f"d{i}") * 1.4826) ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in dims for j in range(i + 1)]))
    settled = moving.where(F.lit(False)).select("pool", F.lit(0).cast("long").alias("n"), *ESTIMATE)
    # Rounding into distance classes can make a pool alternate between choices, so any earlier choice ends its steps.
    while not moving.isEmpty():
        choice = F.xxhash64("taken", *[f"m{i}" for i in dims])
        step = cut_lineage(_concentrate(vectors, cut_lineage(_whiten(moving)), coverage)
                           .join(moving.select("pool", "seen"), "pool").withColumn("choice", choice))
        known = F.array_contains("seen", F.col("choice"))
        settled = settled.unionByName(step.where(known).select("pool", "n", *ESTIMATE))
        moving = step.where(~known).withColumn("seen", F.array_append("seen", F.col("choice")))
    return settled


def _blend(estimates: DataFrame, pools: DataFrame, weight: int) -> DataFrame:
    """Estimates of each pool mixed with its language's, whose spread is mixed with that within all languages."""
    dims = range(DIMS)
    pairs = [(i, j) for i in dims for j in range(i + 1)]
    estimates = cut_lineage(estimates)
    languages = estimates.join(pools.select(F.col("language").alias("pool")).distinct(), "pool", "left_semi")
    overall = languages.agg(*[(F.sum(F.col("n") * F.col(f"c{i}{j}")) / F.sum("n")).alias(f"a{i}{j}") for i, j in pairs])
    share = F.col("n") / (F.col("n") + weight)
    languages = languages.join(F.broadcast(overall)).select(  # one row
        F.col("pool").alias("language"), *[F.col(f"m{i}").alias(f"u{i}") for i in dims],
        *[(share * F.col(f"c{i}{j}") + (1 - share) * F.col(f"a{i}{j}")).alias(f"v{i}{j}") for i, j in pairs])
    away = [F.col(f"m{i}") - F.col(f"u{i}") for i in dims]
    return estimates.join(pools, "pool").join(languages, "language").select(
        "pool", *[(F.col(f"u{i}") + share * away[i]).alias(f"m{i}") for i in dims],
        *[(share * F.col(f"c{i}{j}") + (1 - share) * (F.col(f"v{i}{j}") + share * away[i] * away[j])).alias(f"c{i}{j}")
          for i, j in pairs])


def _concentrate(vectors: DataFrame, estimates: DataFrame, coverage: float) -> DataFrame:
    dims = range(DIMS)
    pairs = [(i, j) for i in dims for j in range(i + 1)]
    sums = [f"s{i}" for i in dims] + [f"q{i}{j}" for i, j in pairs]
    near = spread_join(vectors, estimates, ["pool"]).withColumn(
        "class", F.floor(F.log2(1 + _distance()) * 32).cast("int"))
    classes = near.groupBy("pool", "class").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in dims],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}{j}") for i, j in pairs])
    nearer = Window.partitionBy("pool").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    taken = (classes.withColumn("before", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
             .withColumn("all", F.sum("n").over(Window.partitionBy("pool")))
             .where(F.col("before") < coverage * F.col("all"))
             .groupBy("pool").agg(F.first("all").alias("n"), F.sum("n").alias("taken"), *[F.sum(c).alias(c) for c in sums]))
    n, scale = F.col("taken"), _consistency(coverage)
    return taken.select("pool", "n", "taken", *[(F.col(f"s{i}") / n).alias(f"m{i}") for i in dims], *[
        (scale * (F.col(f"q{i}{j}") / n - F.col(f"s{i}") / n * (F.col(f"s{j}") / n))).alias(f"c{i}{j}")
        for i, j in pairs])


def _consistency(coverage: float) -> float:
    """Factor that makes the covariance of the nearest ``coverage`` share unbiased for normal data in four dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 2
        low, high = (half, high) if 1 - math.exp(-half) * (1 + half) < coverage else (low, half)
    return coverage / (1 - math.exp(-low) * (1 + low + low * low / 2))


def _whiten(estimates: DataFrame) -> DataFrame:
    """Turn covariances cij into the inverse wij of their Cholesky factor, one column of each matrix at a time."""
    for j in range(DIMS):
        rest = {i: f"c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j)) for i in range(j, DIMS)}
        estimates = estimates.selectExpr("*", f"sqrt(greatest({rest[j]} + {FLOOR ** 2}, 1D)) AS l{j}{j}")
        if j + 1 < DIMS:
            estimates = estimates.selectExpr("*", *[f"({rest[i]}) / l{j}{j} AS l{i}{j}" for i in range(j + 1, DIMS)])
    estimates = estimates.selectExpr("*", *[f"1D / l{i}{i} AS w{i}{i}" for i in range(DIMS)])
    for gap in range(1, DIMS):
        inner = {i: " + ".join(f"l{i}{k} * w{k}{i - gap}" for k in range(i - gap, i)) for i in range(gap, DIMS)}
        estimates = estimates.selectExpr("*", *[f"-({inner[i]}) / l{i}{i} AS w{i}{i - gap}" for i in range(gap, DIMS)])
    return estimates.selectExpr("pool", *[f"CAST(m{i} AS DOUBLE) AS m{i}" for i in range(DIMS)],
                                *[f"w{i}{j}" for i in range(DIMS) for j in range(i + 1)])


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from m0.. under the whitening matrix wij."""
    rows = [" + ".join(f"w{i}{j} * (x{j} - m{j})" for j in range(i + 1)) for i in range(DIMS)]
    return F.expr(" + ".join(f"power({row}, 2)" for row in rows))
