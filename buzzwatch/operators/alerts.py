"""Rule firing and notification rows.

A rule fires on a tick when its threshold is not null and ``threshold <=
rate``: inclusive, with no cooldown, on every such tick.  The rule tables are
small and fixed, so they are broadcast and the threshold test runs as a
broadcast nested-loop (inequality) join; a scoped product test adds an
equality on ``product_id`` and becomes a broadcast hash join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzwatch import schemas
from buzzwatch.config import BRAND_NOTIFICATION, PRODUCT_NOTIFICATION, TICK_SECONDS
from buzzwatch.functions.ticks import tick_end
from buzzwatch.operators import rules as rule_tables

NOTIFICATION_COLUMNS = [f.name for f in schemas.NOTIFICATIONS.fields]


def moment(stamp: str = "processing", seconds: int = TICK_SECONDS) -> Column:
    """When a notification is made: the wall clock, or the tick's end with ``stamp='event'``."""
    if stamp == "processing":
        return F.current_timestamp()
    if stamp == "event":
        return tick_end(F.col("tick"), seconds)
    raise ValueError(f"stamp must be 'processing' or 'event', not {stamp!r}")


def brand_notification_rows(fired: DataFrame, stamp: str = "processing", seconds: int = TICK_SECONDS) -> DataFrame:
    return fired.select(
        F.lit(BRAND_NOTIFICATION).alias("type"), F.col("rate").alias("percentage_exceeded"),
        F.col("rule_id").alias("brand_rule_id"), F.lit(None).cast("string").alias("product_rule_id"),
        moment(stamp, seconds).alias("moment"), F.col("tick").cast("bigint").alias("tick"),
        F.lit(None).cast("bigint").alias("product_id"))


def product_notification_rows(fired: DataFrame, stamp: str = "processing", seconds: int = TICK_SECONDS) -> DataFrame:
    return fired.select(
        F.lit(PRODUCT_NOTIFICATION).alias("type"), F.col("rate").alias("percentage_exceeded"),
        F.lit(None).cast("string").alias("brand_rule_id"), F.col("rule_id").alias("product_rule_id"),
        moment(stamp, seconds).alias("moment"), F.col("tick").cast("bigint").alias("tick"),
        F.col("product_id").cast("bigint").alias("product_id"))


def fire_split(series: Callable[[bool], DataFrame], rules: DataFrame,
               fire: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Fire rules on no more ticks than they can fire on.

    A rate is only positive on a tick with mentions, so rules with a positive
    threshold are tested on those ticks alone (``series(False)``). The series
    with all quiet ticks (``series(True)``) is for the others, if there are any.
    """
    fired = fire(series(False), rules.where(F.col("threshold") > 0))
    others = rules.where(F.col("threshold") <= 0)
    return fired.unionByName(fire(series(True), others)) if others.limit(1).count() else fired


def fire_brand_rules(rates: DataFrame, brand_rules: DataFrame, stamp: str = "processing",
                     seconds: int = TICK_SECONDS) -> DataFrame:
    """Brand notifications: every brand rule whose threshold the tick's rate reaches."""
    rules = brand_rules.where(F.col("threshold").isNotNull()).select("rule_id", F.col("threshold").alias("_th"))
    fired = rates.join(F.broadcast(rules), F.col("_th") <= F.col("rate"))
    return brand_notification_rows(fired, stamp, seconds)


def fire_product_rules(rates: DataFrame, product_rules: DataFrame, scoped: bool = False,
                       stamp: str = "processing", seconds: int = TICK_SECONDS) -> DataFrame:
    """Product notifications from per-product rates.

    Unscoped, every product rule is tested against every product's rate, so
    one product's rise fires the rules of others.  Scoped, a rule fires only
    on the product its ``product_id`` names.
    """
    rules = product_rules.where(F.col("threshold").isNotNull()).select(
        "rule_id", F.col("threshold").alias("_th"), F.col("product_id").alias("_rule_product"))
    cond = F.col("_th") <= F.col("rate")
    if scoped:
        cond = (F.col("_rule_product") == F.col("product_id")) & cond
    fired = rates.join(F.broadcast(rules), cond)
    return product_notification_rows(fired, stamp, seconds)


def fire_brand_rules_as_of(rates: DataFrame, brand_rules: DataFrame, history: DataFrame,
                           stamp: str = "processing", seconds: int = TICK_SECONDS) -> DataFrame:
    """Brand notifications judged against the threshold in force at each tick's end."""
    intervals = history.join(brand_rules.select("rule_id"), "rule_id", "left_semi")
    fired = _fire_against_intervals(rates, intervals, seconds)
    return brand_notification_rows(fired, stamp, seconds)


def fire_product_rules_as_of(rates: DataFrame, product_rules: DataFrame, history: DataFrame,
                             stamp: str = "processing", seconds: int = TICK_SECONDS) -> DataFrame:
    """Unscoped product notifications judged against the threshold in force at each tick's end."""
    intervals = history.join(product_rules.select("rule_id"), "rule_id", "left_semi")
    fired = _fire_against_intervals(rates, intervals, seconds)
    return product_notification_rows(fired, stamp, seconds)


def _fire_against_intervals(rates: DataFrame, intervals: DataFrame, seconds: int) -> DataFrame:
    """Rate rows joined with every threshold interval that holds at the tick's end and fires.

    The intervals of a rule do not overlap, so a (tick, rule) pair meets at
    most one.  The interval table (rules plus their edits) is small and
    broadcast; the test is an inequality join.
    """
    iv = intervals.where(F.col("threshold").isNotNull()).select(
        "rule_id", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.col("threshold").alias("_th"))
    end = tick_end(F.col("tick"), seconds)
    cond = ((F.col("_from").isNull() | (F.col("_from") <= end)) & (F.col("_to").isNull() | (end < F.col("_to")))
            & (F.col("_th") <= F.col("rate")))
    return rates.join(F.broadcast(iv), cond)


def subject_notifications(series: Callable[[bool], DataFrame], key: str, rules_table: DataFrame,
                          history: DataFrame | None = None, scoped: bool = False, stamp: str = "processing",
                          seconds: int = TICK_SECONDS, brand: bool = True, products: bool = True) -> DataFrame:
    """Notifications of series that the column ``key`` tells apart, as ``brand`` or ``product:<id>``.

    ``series`` gives their rates, with all quiet ticks or without, as in
    ``fire_split``. With a ``history`` of thresholds, each tick is judged
    against those in force at its end.
    """
    def brand_rates(dense: bool) -> DataFrame:
        return series(dense).where(F.col(key) == "brand")

    def product_rates(dense: bool) -> DataFrame:
        product_id = F.regexp_extract(key, r"^product:(-?\d+)$", 1)
        return series(dense).where(product_id != "").withColumn("product_id", product_id.cast("bigint"))

    of_brand, of_products = rule_tables.brand_rules(rules_table), rule_tables.product_rules(rules_table)
    found = []
    if brand and history is None:
        found.append(fire_split(brand_rates, of_brand, lambda r, own: fire_brand_rules(r, own, stamp, seconds)))
    elif brand:
        found.append(fire_split(brand_rates, history,
                                lambda r, past: fire_brand_rules_as_of(r, of_brand, past, stamp, seconds)))
    if products and history is None:
        found.append(fire_split(product_rates, of_products,
                                lambda r, own: fire_product_rules(r, own, scoped, stamp, seconds)))
    elif products:
        found.append(fire_split(product_rates, history,
                                lambda r, past: fire_product_rules_as_of(r, of_products, past, stamp, seconds)))
    return reduce(DataFrame.unionByName, found)


def summarize_firings(rates: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule that fires: how often, first and last tick, strongest rate and number of products.

    ``rates`` holds ``tick``, ``rate`` and ``product_id``, which is null for the
    brand. Each rate is placed among the sorted thresholds, which are
    configuration; what is counted in each place is then added up from the top,
    so no row is made for a single firing.
    """
    spark = rates.sparkSession
    judged = rules.where(F.col("threshold").isNotNull() & ~F.isnan("threshold"))
    steps = sorted({row["threshold"] for row in judged.select("threshold").distinct().collect()})
    places = spark.createDataFrame(list(enumerate(steps, 1)), "place int, threshold double")
    reached = F.size(F.filter(F.array(*map(F.lit, steps)), lambda threshold: threshold <= F.col("rate")))
    placed = (rates.withColumn("place", reached).where("place > 0").groupBy("place", "product_id")
              .agg(F.count("*").alias("n"), F.min("tick").alias("first"), F.max("tick").alias("last"),
                   F.max("rate").alias("top")))
    highest = (placed.where("product_id IS NOT NULL").groupBy("product_id").agg(F.max("place").alias("place"))
               .groupBy("place").agg(F.count("*").alias("new_products")))
    totals = placed.groupBy("place").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
                                         F.max("top").alias("top"))
    # One row for each threshold.
    above = Window.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = places.join(totals, "place", "left").join(highest, "place", "left").select(
        "threshold", F.sum("n").over(above).alias("fires"), F.min("first").over(above).alias("first_tick"),
        F.max("last").over(above).alias("last_tick"), F.max("top").over(above).alias("max_rate"),
        F.coalesce(F.sum("new_products").over(above), F.lit(0)).alias("products"))
    return judged.select("rule_id", "threshold").join(summed.where("fires > 0"), "threshold").drop("threshold")
