"""Help with setting up rules: problems of the stored entries, alerts once per rise, and a test of thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.config import BRAND_RULE, PRODUCT_RULE
from buzzwatch.functions.ids import read_int_id
from buzzwatch.operators import matching
from buzzwatch.plans.monitor import BRAND_SUBJECT, Monitor
from buzzwatch.plans.resume import product_key
from buzzwatch.session import new_folder, stored
from buzzwatch.sources import sinks
from buzzwatch.sources.tables import Tables


def _problems(rows: DataFrame, source: str, item: str, tests: dict[str, Column]) -> DataFrame:
    """A row for each problem whose test an entry meets."""
    found = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in tests.items())))
    return rows.select(F.lit(source).alias("source"), F.col(item).cast("string").alias("item"),
                       F.explode(found).alias("problem"))


def preflight(monitor: Monitor) -> DataFrame:
    """Rules and catalog entries that would stop the monitor, never take effect or match nearly everything."""
    known = monitor.catalog.select(F.col("product_id").alias("known")).distinct()
    read = read_int_id(F.col("product_id"))
    rules = monitor.rules_table.withColumn("read", read).join(known, F.col("read") == F.col("known"), "left")
    of_product = F.col("rule_type") == PRODUCT_RULE
    of_rules = _problems(rules, "alert_rules", "rule_id", {
        "unknown_type": ~F.col("rule_type").isin(BRAND_RULE, PRODUCT_RULE),
        "no_threshold": F.col("threshold").isNull(),
        "unreadable_product": F.col("product_id").isNotNull() & F.col("read").isNull(),
        "no_product": of_product & F.col("product_id").isNull(),
        "unknown_product": of_product & F.col("read").isNotNull() & F.col("known").isNull()})
    of_names = _problems(matching.normalized_names(monitor.catalog), "product_catalog", "product_id", {
        "no_name": F.col("name").isNull(), "empty_name": F.col("normalized") == ""})
    keywords = monitor.keywords.groupBy("product_id").agg(F.count_if(F.col("keyword") == "").alias("empty"))
    watched = monitor.watched.where("name IS NOT NULL").join(keywords, "product_id", "left")
    of_keywords = _problems(watched, "product_catalog", "product_id", {
        "no_keyword": F.col("empty").isNull(), "empty_keyword": F.col("empty") > 0})
    return of_rules.unionByName(of_names).unionByName(of_keywords)


def monitor_preflight(spark: SparkSession, root: str) -> DataFrame:
    return preflight(Monitor.from_tables(spark, root))


def first_of_rises(notes: DataFrame) -> DataFrame:
    """Product notifications whose rule did not fire for the product on the tick before."""
    notes = stored(notes, "product_alerts")
    before = notes.select((F.col("tick") + 1).alias("tick"), "product_id", "product_rule_id")
    return notes.join(before, ["tick", "product_id", "product_rule_id"], "left_anti").select(notes.columns)


def product_alerts_cooldown(spark: SparkSession, root: str) -> DataFrame:
    """Product notifications once per rise, appended to a notification table."""
    folder = new_folder(spark, "notifications")
    sinks.write_notifications(first_of_rises(Monitor.from_tables(spark, root).product_alerts()), folder)
    return sinks.read_back(spark, folder)


def backtest(monitor: Monitor, thresholds: DataFrame) -> DataFrame:
    """How often each threshold would have fired for each subject, and in how many rises."""
    def judged(dense: bool, own: DataFrame) -> DataFrame:
        brand = monitor.brand_rates(dense).select(F.lit(BRAND_SUBJECT).alias("subject_key"), "tick", "rate")
        rates = brand.unionByName(monitor.product_rates(dense).select(
            product_key(F.col("product_id")).alias("subject_key"), "tick", "rate"))
        before = rates.select("subject_key", (F.col("tick") + 1).alias("tick"), F.col("rate").alias("before"))
        # Without quiet ticks, a missing tick is a quiet one, on which no positive threshold fires.
        fired = rates.join(before, ["subject_key", "tick"], "left").join(own, F.col("threshold") <= F.col("rate"))
        return fired.groupBy("subject_key", "threshold").agg(
            F.count(F.lit(1)).alias("fires"),
            F.count_if(F.col("before").isNull() | (F.col("threshold") > F.col("before"))).alias("rises"))

    subjects = monitor.watched.select(product_key(F.col("product_id")).alias("subject_key")).distinct().unionByName(
        monitor.spark.range(1).select(F.lit(BRAND_SUBJECT).alias("subject_key")))
    found = judged(False, thresholds.where("threshold > 0"))
    if thresholds.where("threshold <= 0").limit(1).count():
        found = found.unionByName(judged(True, thresholds.where("threshold <= 0")))
    # Every subject is judged by every threshold, both of which are configuration.
    return (subjects.join(thresholds).join(found, ["subject_key", "threshold"], "left")
            .select("subject_key", "threshold", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("fires", "rises"))))


def threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    used = tables.alert_rules.select("threshold").unionByName(tables.rule_edits.select("threshold"))
    # Adding zero turns -0.0 into 0.0.
    used = used.where(F.col("threshold").isNotNull() & ~F.isnan("threshold")).select(
        (F.col("threshold") + F.lit(0.0)).alias("threshold")).distinct()
    return backtest(Monitor.from_tables(spark, root), used)
