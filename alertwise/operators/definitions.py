"""Alert definitions: catalogued SQL per sheet alert, runnable alerts and file-safe slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertwise.config import FAIL_TO_FETCH
from alertwise.functions.text import slug


def definition_lookup(names: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each in-scope alert's catalogued SQL, found by its link URL or else by exact name.

    By name, the smallest URL (code-point order) wins.  status is 'missing'
    without a catalogue row, 'failed' when the catalogue holds the fetch
    failure marker, else 'ok'.  The catalogue is a fixed table; both lookups
    are equi-joins the planner can broadcast.
    """
    by_url = catalog.select(F.col("url").alias("_u"), F.col("sql_text").alias("_sql_u")).dropDuplicates(["_u"])
    by_name = catalog.groupBy(F.col("alert_name").alias("alert")).agg(
        F.min_by(F.struct("url", "sql_text"), F.col("url")).alias("_n"))
    base = names.select("alert").join(links.select("alert", "url"), "alert", "left")
    j = (base.join(by_url, F.col("url") == F.col("_u"), "left")
             .join(by_name, "alert", "left"))
    linked = F.col("url").isNotNull()
    sql = F.when(linked, F.col("_sql_u")).otherwise(F.col("_n.sql_text"))
    url = F.when(linked, F.col("url")).otherwise(F.col("_n.url"))
    status = (F.when(sql.isNull(), F.lit("missing"))
               .when(sql == FAIL_TO_FETCH, F.lit("failed")).otherwise(F.lit("ok")))
    return j.select("alert", url.alias("url"), F.coalesce(sql, F.lit(FAIL_TO_FETCH)).alias("sql_text"),
                    status.alias("status"))


def runnable_alerts(qualifying: DataFrame, definitions: DataFrame, skip=()) -> DataFrame:
    """Qualifying alerts with a fetched definition, minus the skip list."""
    ok = definitions.where(F.col("status") == "ok")
    if skip:
        ok = ok.where(~F.col("alert").isin(*skip))
    return qualifying.select("alert").join(ok, "alert").select("alert", "url", "sql_text")


def alert_slugs(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Slug of every catalogued or in-scope alert name, flagging slugs shared by two names."""
    all_names = catalog.select(F.col("alert_name").alias("alert")).unionByName(names.select("alert")).distinct()
    with_slug = all_names.select("alert", slug(F.col("alert")).alias("slug"))
    per_slug = F.count(F.lit(1)).over(Window.partitionBy("slug"))
    return with_slug.select("alert", "slug", (per_slug > 1).alias("shared_slug"))
