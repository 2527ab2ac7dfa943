"""Tick counts, zero-filled series, running means and increase rates.

With ``x(n)`` the mentions of the n-th tick counted::

    sum(n)  = x(1) + ... + x(n)
    curr(n) = sum(n) / n
    prev(n) = 0 if n = 1 else (sum(n) - x(n)) / (n - 1)
    rate(n) = 0 if prev(n) = 0 else (curr(n) - prev(n)) * 100            (delta)
            = 0 if prev(n) = 0 else (curr(n) - prev(n)) / prev(n) * 100   (percent)

Quiet ticks count in ``n``.  A series may also continue from a saved state
``(s0, n0, t0)``: sums start at ``s0``, counts at ``n0`` and ticks after
``t0``.  A fresh series is the state ``(0, 0, origin - 1)``.

The series is computed sparsely: only ticks holding mentions, plus one zero
seed per subject at the start of every block of ticks, are aggregated and
ordered, and checkpointed to the shared folder.  A running sum within each ``(subject, block)`` window partition plus
the total of all earlier blocks of that subject gives ``sum(n)``, so no
subject is ever one single window partition and the rows per partition are
bounded by the block length.  Each sparse row is then expanded over the quiet
ticks that follow it with ``explode(sequence)``, which yields the dense series
without a spine join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzwatch.config import TICK_SECONDS
from buzzwatch.functions.ticks import tick_of, tick_start
from buzzwatch.operators.joins import broadcast_if_small

RATE_MODES = ("delta", "percent")
# Bounds on the ticks one (subject, block) window partition spans and on the
# number of blocks per subject; the block offsets table is therefore at most
# MAX_BLOCKS rows per subject.
MIN_BLOCK_TICKS = 1024
MAX_BLOCKS = 256

RATE_COLUMNS = ["tick", "mentions", "mention_sum", "ticks", "prev_mean", "curr_mean", "rate"]


def tick_bounds(statuses: DataFrame, seconds: int = TICK_SECONDS) -> tuple[int, int]:
    """The first and last tick over all rows of the feed, any language or text."""
    row = statuses.select(tick_of(F.col("created_at"), seconds).alias("t")).agg(
        F.min("t").alias("first"), F.max("t").alias("last")).first()
    if row["first"] is None:
        raise ValueError("the status feed is empty")
    return int(row["first"]), int(row["last"])


def increase_rate(prev: Column, curr: Column, mode: str = "delta") -> Column:
    if mode == "delta":
        change = (curr - prev) * F.lit(100.0)
    elif mode == "percent":
        change = (curr - prev) / prev * F.lit(100.0)
    else:
        raise ValueError(f"mode must be one of {RATE_MODES}, not {mode!r}")
    return F.when(prev == 0.0, F.lit(0.0)).otherwise(change)


def fresh_state(subjects: DataFrame, origin: int) -> DataFrame:
    """The starting state of series beginning at ``origin``."""
    return subjects.select("*", F.lit(0).cast("bigint").alias("s0"), F.lit(0).cast("bigint").alias("n0"),
                           F.lit(origin - 1).cast("bigint").alias("t0"))


def continue_means(events: DataFrame, state: DataFrame, keys: list[str], last: int, mode: str = "delta",
                   dense: bool = True, emit_from: int | None = None) -> DataFrame:
    """Running means per subject for ticks ``t0 + 1`` to ``last``.

    ``events`` holds ``keys``, ``tick`` and ``mentions`` (raw rows of weight 1
    or pre-counted rows); events at or before a subject's ``t0`` are ignored.
    ``state`` holds one row per subject: ``keys``, ``s0``, ``n0``, ``t0``.  With
    ``dense=False`` only ticks holding mentions are returned.  With
    ``emit_from`` only ticks from that one on are returned (the sums still
    count every earlier tick); the dense expansion then skips the rest.
    """
    return means(running_sums(events, state, keys, last), keys, last, mode, dense, emit_from)


def running_sums(events: DataFrame, state: DataFrame, keys: list[str], last: int) -> DataFrame:
    """The sparse form of the series, from which ``means`` makes any form of it."""
    start = F.col("t0") + 1
    span = F.lit(last) - F.col("t0")
    size = F.greatest(F.lit(MIN_BLOCK_TICKS), F.ceil(span / F.lit(MAX_BLOCKS))).cast("bigint")
    subj = state.where(span > 0).select(*keys, "s0", "n0", "t0", size.alias("_size"))
    n_subjects = subj.count()
    blocks = F.floor((span - 1) / F.col("_size")).cast("bigint")
    seeds = subj.select(*keys, "t0", "_size", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks)).alias("_b"))
    seeds = seeds.select(*keys, (F.col("t0") + 1 + F.col("_b") * F.col("_size")).alias("tick"),
                         F.lit(0).cast("bigint").alias("mentions"))
    inside = (events.join(broadcast_if_small(subj.select(*keys, "t0"), n_subjects), keys)
              .where((F.col("tick") > F.col("t0")) & (F.col("tick") <= F.lit(last)))
              .select(*keys, "tick", F.col("mentions").cast("bigint").alias("mentions")))
    sparse = (inside.unionByName(seeds).groupBy(*keys, "tick").agg(F.sum("mentions").alias("mentions"))
              .join(broadcast_if_small(subj, n_subjects), keys)
              .withColumn("_block", F.floor((F.col("tick") - start) / F.col("_size")).cast("bigint")))
    # The sparse counts are small (subjects x active ticks) and read twice
    # below; checkpointing them runs the scan of the feed once and cuts the
    # lineage back to it.
    sparse = sparse.checkpoint(eager=True)

    local_w = Window.partitionBy(*keys, "_block").orderBy("tick")
    running = sparse.select(
        "*",
        F.sum("mentions").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local"),
        F.lead("tick").over(local_w).alias("_next"))
    totals = running.groupBy(*keys, "_block").agg(F.max("_local").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return running.join(broadcast_if_small(offsets, n_subjects * MAX_BLOCKS), [*keys, "_block"]).withColumn(
        "_sum", F.col("s0") + F.col("_local") + F.col("_offset"))


def stretch_end(last: int) -> Column:
    """The last of the quiet ticks that follow a row of ``running_sums``."""
    block_end = F.least(F.col("t0") + 1 + (F.col("_block") + 1) * F.col("_size"), F.lit(last + 1))
    return F.coalesce(F.col("_next"), block_end) - 1


def means(summed: DataFrame, keys: list[str], last: int, mode: str = "delta", dense: bool = True,
          emit_from: int | None = None) -> DataFrame:
    """Running means and rates from ``running_sums``; the arguments are those of ``continue_means``."""
    start = F.col("t0") + 1
    if dense:
        stop = stretch_end(last)
        first = F.col("tick") if emit_from is None else F.greatest(F.col("tick"), F.lit(emit_from))
        if emit_from is not None:
            summed = summed.where(stop >= F.lit(emit_from))
        rows = summed.select(*keys, "s0", "n0", "t0", "_sum", F.col("tick").alias("_src"),
                             F.col("mentions").alias("_x"), F.explode(F.sequence(first, stop)).alias("tick"))
        mentions = F.when(F.col("tick") == F.col("_src"), F.col("_x")).otherwise(F.lit(0).cast("bigint"))
    else:
        rows = summed.where(F.col("mentions") > 0)
        if emit_from is not None:
            rows = rows.where(F.col("tick") >= F.lit(emit_from))
        mentions = F.col("mentions")
    ticks = F.col("n0") + (F.col("tick") - F.col("t0"))
    curr = F.col("_sum") / ticks
    first_prev = F.when(F.col("n0") == 0, F.lit(0.0)).otherwise(F.col("s0") / F.col("n0"))
    prev = F.when(F.col("tick") == start, first_prev).otherwise((F.col("_sum") - mentions) / (ticks - 1))
    return rows.select(*keys, "tick", mentions.alias("mentions"), F.col("_sum").alias("mention_sum"),
                       ticks.alias("ticks"), prev.alias("prev_mean"), curr.alias("curr_mean"),
                       increase_rate(prev, curr, mode).alias("rate"))


def running_means(events: DataFrame, subjects: DataFrame, keys: list[str], origin: int, last: int,
                  mode: str = "delta", dense: bool = True, emit_from: int | None = None) -> DataFrame:
    """Running mean and increase rate per subject and tick from ``origin`` to ``last``.

    ``subjects`` lists every subject (key columns only), so that a subject
    without any mention still gets its all-zero series.
    """
    return continue_means(events, fresh_state(subjects, origin), keys, last, mode, dense, emit_from)


def dense_counts(events: DataFrame, subjects: DataFrame, keys: list[str], origin: int, last: int,
                 seconds: int = TICK_SECONDS) -> DataFrame:
    """Mentions per subject and tick from ``origin`` to ``last``, quiet ticks as 0."""
    rates = running_means(events, subjects, keys, origin, last)
    return rates.select(*keys, "tick", tick_start(F.col("tick"), seconds).alias("tick_start"), "mentions")
