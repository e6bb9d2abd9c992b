"""Rule leaves on lists and lengths, evaluated from a table of leaves.

Leaves stay data: they meet organizations in joins on the fact and the list
element, so any number of them costs one plan.  Lists belong to organizations,
which are matched first; payments only join the organizations that match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertwise.functions.json import typed_json_field
from alertwise.operators.features import fact_column

LEAF = ["alert_name", "node_id", "seq"]
LIST_FACT = "organization.list__"


def organization_lists(org_lists: DataFrame) -> DataFrame:
    """org_id, fact and ``items`` (its elements without nulls) for every list that isn't null."""
    names = [f.name for f in org_lists.schema.fields if isinstance(f.dataType, T.ArrayType)]
    facts = F.array(*[F.struct(F.lit(LIST_FACT + n).alias("fact"), F.array_compact(n).alias("items")) for n in names])
    return org_lists.select("org_id", F.inline(facts)).where("items IS NOT NULL")


def wanted_items(value_json: Column, operator: Column) -> Column:
    """The distinct texts that a leaf asks for; null when its value has another JSON form."""
    value = F.try_parse_json(value_json)
    form = F.schema_of_variant(value)
    one = F.when(form == "STRING", F.array(F.try_variant_get(value, "$", "string")))
    many = F.when(form.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<string>"))
    return F.array_distinct(F.array_compact(F.when(operator.isin("contains", "doesNotContain"), one).otherwise(many)))


def array_leaf_matches(leaves: DataFrame, org_lists: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per leaf (contains, doesNotContain, intersects, containsArray) and payment where it is true.

    An element index finds the lists that hold what a leaf asks for.  Leaves
    that can be true without any such element (doesNotContain, and
    containsArray with nothing asked) then take the remaining lists.
    """
    lists = organization_lists(org_lists)
    asked = (leaves.where(F.col("operator").isin("contains", "doesNotContain", "intersects", "containsArray"))
             .select(*LEAF, "fact", "operator", wanted_items(F.col("value_json"), F.col("operator")).alias("wanted"))
             .where("wanted IS NOT NULL"))
    held = lists.select("org_id", "fact", F.explode(F.array_distinct("items")).alias("item"))
    met = (held.join(asked.select(*LEAF, "fact", "operator", F.size("wanted").alias("n"), F.explode("wanted").alias("item")),
                     ["fact", "item"])
           .groupBy("org_id", *LEAF, "operator", "n").agg(F.count(F.lit(1)).alias("found")))
    holding = met.where("operator IN ('contains', 'intersects') OR operator = 'containsArray' AND found = n")
    without = (lists.join(asked.where("operator = 'doesNotContain' OR operator = 'containsArray' AND size(wanted) = 0"), "fact")
               .join(met, ["org_id", *LEAF], "left_anti"))
    matching = holding.select("org_id", *LEAF).unionByName(without.select("org_id", *LEAF))
    return payments.select("payment_id", "org_id").join(matching, "org_id").select(*LEAF, "payment_id")


def length_leaf_matches(leaves: DataFrame, org_lists: DataFrame, payments: DataFrame, features: DataFrame) -> DataFrame:
    """One row per lengthGreaterThan leaf and payment whose fact is longer than the leaf's number.

    A text's length is its code points, a list's its elements that aren't null.
    ``features`` is the table that rules read.
    """
    asked = (leaves.where("operator = 'lengthGreaterThan'")
             .select(*LEAF, "fact", typed_json_field(F.col("value_json"), "$", "double").alias("least")))
    lists = organization_lists(org_lists).select("org_id", "fact", F.size("items").alias("length"))
    by_list = lists.join(asked, "fact").where("length > least").select("org_id", *LEAF)
    found = payments.select("payment_id", "org_id").join(by_list, "org_id").select(*LEAF, "payment_id")

    texts = {f.name for f in features.schema.fields if isinstance(f.dataType, T.StringType)} - {"payment_id"}
    # At most one row per column of the feature table.
    facts = [r.fact for r in asked.select("fact").distinct()
             .where(F.replace("fact", F.lit("."), F.lit("__")).isin(*texts)).collect()]
    if not facts:
        return found
    lengths = F.array(*[F.struct(F.lit(f).alias("fact"), F.char_length(fact_column(f)).alias("length")) for f in facts])
    return found.unionByName(features.select("payment_id", F.inline(lengths)).join(asked, "fact")
                             .where("length > least").select(*LEAF, "payment_id"))
