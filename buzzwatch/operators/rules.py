"""Alert rules: typed product ids, watched products, orphans and threshold history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzwatch.config import BRAND_RULE, PRODUCT_RULE
from buzzwatch.functions.ids import read_int_id


def coerce_rules(rules: DataFrame) -> DataFrame:
    """Rules with ``product_id`` read from its stored text as an integer, else null."""
    return rules.select("rule_id", "rule_type", "threshold", read_int_id(F.col("product_id")).alias("product_id"))


def unreadable_product_ids(rules: DataFrame) -> DataFrame:
    """Rules whose stored product id is present but does not read as an integer."""
    return rules.where(F.col("product_id").isNotNull() & read_int_id(F.col("product_id")).isNull()).select(
        "rule_id", "rule_type", F.col("product_id").alias("product_text"))


def rules_of_type(rules: DataFrame, rule_type: str) -> DataFrame:
    """Rules whose discriminator equals ``rule_type`` exactly."""
    return rules.where(F.col("rule_type") == rule_type)


def brand_rules(rules: DataFrame) -> DataFrame:
    return rules_of_type(rules, BRAND_RULE).select("rule_id", "threshold")


def product_rules(rules: DataFrame) -> DataFrame:
    return rules_of_type(coerce_rules(rules), PRODUCT_RULE).select("rule_id", "threshold", "product_id")


def watched_products(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Catalog products named by at least one product rule (a semi-join).

    Repeated ids collapse and ids naming no product drop out; thresholds play
    no part.
    """
    named = product_rules(rules).where(F.col("product_id").isNotNull()).select("product_id")
    return catalog.join(named, "product_id", "left_semi").select("product_id", "name")


def orphan_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product rules naming no catalog product, with ``missing``, ``unreadable`` or ``unknown_product``."""
    typed = rules_of_type(rules, PRODUCT_RULE).select(
        "rule_id", F.col("product_id").alias("product_text"), read_int_id(F.col("product_id")).alias("_pid"))
    known = catalog.select(F.col("product_id").alias("_pid")).distinct()
    unmatched = typed.join(known, "_pid", "left_anti")
    reason = (F.when(F.col("product_text").isNull(), "missing")
              .when(F.col("_pid").isNull(), "unreadable")
              .otherwise("unknown_product"))
    return unmatched.select("rule_id", "product_text", reason.alias("reason"))


def threshold_history(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Each rule's thresholds as half-open intervals ``[valid_from, valid_to)``.

    The stored threshold holds from the beginning of time until the first
    edit; each distinct edit (copies of an ``edit_id`` collapse) holds until
    the next one.  Edits of unknown rules are ignored.
    """
    stored = rules.select("rule_id", "threshold")
    known = stored.select("rule_id")
    distinct_edits = (edits.join(known, "rule_id", "left_semi")
                      .select("rule_id", "edit_id", "edited_at", "threshold").distinct())
    w = Window.partitionBy("rule_id").orderBy("edited_at", "edit_id")
    timeline = distinct_edits.select(
        "rule_id", "edit_id", F.col("edited_at").alias("valid_from"),
        F.lead("edited_at").over(w).alias("valid_to"), "threshold")
    first_edit = distinct_edits.groupBy("rule_id").agg(F.min("edited_at").alias("valid_to"))
    base = stored.join(first_edit, "rule_id", "left").select(
        "rule_id", F.lit(None).cast("bigint").alias("edit_id"), F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to", "threshold")
    return base.unionByName(timeline)
