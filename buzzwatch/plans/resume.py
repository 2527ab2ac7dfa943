"""Restarting trend series from the state an earlier run saved.

The saved state holds, per subject (``brand`` or ``product:<id>``), the
mention sum and tick count since that run started and the last tick counted.
Series continue from there over the ticks after it; a watched subject with no
saved row starts from zero at the latest tick any subject saved.  The final
state of every subject is written back for the next restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.operators.trends import continue_means
from buzzwatch.plans.monitor import BRAND_SUBJECT, Monitor
from buzzwatch.session import new_folder
from buzzwatch.sources import sinks
from buzzwatch.sources.tables import Tables

KEY = "subject_key"


def product_key(product_id) -> F.Column:
    return F.concat(F.lit("product:"), product_id.cast("string"))


def subjects_of(monitor: Monitor) -> DataFrame:
    brand = monitor.spark.range(1).select(F.lit(BRAND_SUBJECT).alias(KEY), F.lit("brand").alias("subject_type"),
                                          F.lit(None).cast("bigint").alias("product_id"))
    products = monitor.watched.select(product_key(F.col("product_id")).alias(KEY),
                                      F.lit("product").alias("subject_type"), "product_id")
    return brand.unionByName(products)


def starting_state(subjects: DataFrame, saved: DataFrame, before: int) -> DataFrame:
    """``(subject_key, s0, n0, t0)`` for every subject, from its saved row or from zero.

    Without any saved row, all series start after the tick ``before``.
    """
    latest = saved.agg(F.max("last_tick").alias("_t")).first()["_t"]
    latest = before if latest is None else latest
    rows = saved.select(KEY, F.col("mention_sum").alias("_s"), F.col("tick_count").alias("_n"),
                        F.col("last_tick").alias("_l"))
    joined = subjects.join(rows, KEY, "left")
    return joined.select(
        *subjects.columns,
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("s0"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n0"),
        F.coalesce("_l", F.lit(latest)).cast("bigint").alias("t0"))


def resume_means(monitor: Monitor, saved: DataFrame, state_path: str) -> DataFrame:
    """Continue every subject's series to the feed's last tick and save the final state."""
    first, last = monitor.tick_range
    state = starting_state(subjects_of(monitor), saved, first - 1)
    events = monitor.brand_events().select(F.col("subject").alias(KEY), "tick", "mentions").unionByName(
        monitor.product_events().select(product_key(F.col("product_id")).alias(KEY), "tick", "mentions"))
    series = continue_means(events, state.select(KEY, "s0", "n0", "t0"), [KEY], last,
                            monitor.options.rate_mode).checkpoint(eager=True)
    # A subject whose saved state is already at the end of the feed keeps it.
    ends = series.where(F.col("tick") == F.lit(last)).select(KEY, "mention_sum", "ticks", "tick")
    final = (state.join(ends, KEY, "left")
             .select(KEY, "subject_type", "product_id", F.coalesce("mention_sum", "s0").alias("mention_sum"),
                     F.coalesce("ticks", "n0").alias("tick_count"), F.coalesce("tick", "t0").alias("last_tick"),
                     F.current_timestamp().alias("saved_at")))
    sinks.append(final, state_path)
    return series


def resume_rates_from_state(spark: SparkSession, root: str) -> DataFrame:
    monitor = Monitor.from_tables(spark, root)
    return resume_means(monitor, Tables(spark, root).trend_state, new_folder(spark, "trend_state"))
