"""Running means over a live stream, carried across micro-batches.

Analytic windows are not allowed on a stream, so the series is kept in
``foreachBatch`` with explicit, versioned state:

* ``pending``: counts per (subject, tick) of ticks not yet closed;
* ``trend``: per subject the mention sum, tick count and last closed tick;
* ``frontier``: the latest delivery time seen and the last closed tick.

A status reaches the feed at most ``lateness`` after it was created and the
stream is read in delivery order, so once a delivery at time ``R`` has been
seen, every tick ending at or before ``R - lateness`` is complete.  Each batch
adds its counts to ``pending``, closes the ticks the frontier passed, runs the
batch running-mean operator over them from the saved ``trend`` (quiet ticks
included, so they still advance the means) and hands the closed series to
``on_closed``.  Nothing is dropped for lateness and a closed tick is never
revised.  The state is tiny: subjects times the ticks of the lateness window.

While the feed is live, the tick that lies exactly the lateness behind the
latest delivery stays open, since a row of it may still come.  Once the caller
knows that the feed is complete, ``finish`` closes that tick too.  Steps are
numbered so that a micro-batch has an even number and a finish after it the odd
one that follows, and a job that goes on afterwards starts from there.

Subjects that were added to the watch list since the last run start at zero
with the first tick that is open then.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.config import LATENESS_SECONDS, TICK_SECONDS
from buzzwatch.operators.trends import means, running_sums
from buzzwatch.streaming.batches import VersionedState

SUBJECT = "subject"
PENDING_SCHEMA = "subject string, tick bigint, mentions bigint"
TREND_SCHEMA = "subject string, s0 bigint, n0 bigint, t0 bigint"
FRONTIER_SCHEMA = "received_us bigint, closed bigint"


def closed_through(received_micros: int, seconds: int = TICK_SECONDS, lateness: int = LATENESS_SECONDS) -> int:
    """The last tick whose end plus the lateness allowance is not after the frontier."""
    step = seconds * 1_000_000
    return (received_micros - lateness * 1_000_000) // step - 1


def complete_through(received_micros: int, seconds: int = TICK_SECONDS, lateness: int = LATENESS_SECONDS) -> int:
    """The last tick that the allowance has passed when the latest delivery was the feed's last."""
    return received_micros // (seconds * 1_000_000) - lateness // seconds


@dataclass
class ClosedTicks:
    """What one step closed: ticks ``first`` to ``last`` and their counts or series."""

    step: int
    first: int
    last: int
    counts: DataFrame        # (subject, tick, mentions), ticks with mentions only
    trend: DataFrame         # (subject, s0, n0, t0) before these ticks

    @cached_property
    def _sums(self) -> DataFrame:
        # Each kind of rule reads them anew. They are small: subjects times the ticks with mentions.
        return running_sums(self.counts, self.trend, [SUBJECT], self.last).persist()

    def series(self, mode: str = "delta", dense: bool = True) -> DataFrame:
        """Running means of every subject over the closed ticks, with the quiet ones or without."""
        return means(self._sums, [SUBJECT], self.last, mode, dense)

    def release(self) -> None:
        """Free what the series were kept in."""
        if "_sums" in self.__dict__:
            self._sums.unpersist()


class TrendStream:
    """The per-batch state machine behind the streaming counts and alerts.

    ``events`` turns a micro-batch of statuses into ``(subject, tick,
    mentions)`` rows; ``subjects`` lists every subject (it is read when the
    query starts); ``origin`` is the first tick of the series.  With ``start``
    (``subject``, ``s0``, ``n0``, ``t0``), a job without a state of its own
    continues these series instead, each after its own last tick.
    """

    def __init__(self, spark: SparkSession, state_dir: str, events: Callable[[DataFrame], DataFrame],
                 subjects: DataFrame, origin: int, on_closed: Callable[[ClosedTicks], None],
                 seconds: int = TICK_SECONDS, lateness: int = LATENESS_SECONDS, start: DataFrame | None = None):
        self.spark = spark
        self.begun = start
        self.state = VersionedState(spark, state_dir)
        self.events = events
        self.subjects = subjects.select(SUBJECT).distinct().checkpoint(eager=True)
        self.origin = origin
        self.on_closed = on_closed
        self.seconds = seconds
        self.lateness = lateness

    def _new(self, subjects: DataFrame, closed: int) -> DataFrame:
        """Subjects that start at zero after the tick ``closed``."""
        zero = F.lit(0).cast("bigint")
        return subjects.select(SUBJECT, zero.alias("s0"), zero.alias("n0"), F.lit(closed).cast("bigint").alias("t0"))

    def _load(self, step: int) -> tuple[DataFrame, DataFrame, int | None, int]:
        version = self.state.latest_before(step)
        if version is None:
            pending = self.spark.createDataFrame([], PENDING_SCHEMA)
            if self.begun is not None:
                return self.begun, pending, None, int(self.begun.agg(F.min("t0")).first()[0])
            return self._new(self.subjects, self.origin - 1), pending, None, self.origin - 1
        front = self.state.read("frontier", version, FRONTIER_SCHEMA).first()
        closed = int(front["closed"])
        trend = self.state.read("trend", version, TREND_SCHEMA)
        added = self._new(self.subjects.join(trend, SUBJECT, "left_anti"), closed)
        pending = self.state.read("pending", version, PENDING_SCHEMA)
        return trend.unionByName(added), pending, front["received_us"], closed

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take up a micro-batch."""
        self._advance(batch, 2 * batch_id, closed_through)

    def finish(self, last: int | None = None) -> None:
        """Close what is left to close now that the feed is complete; repeating it changes nothing.

        That is all ticks up to ``last`` or, without it, those that the allowance has passed.
        """
        version = self.state.latest_before(1 << 62)
        if version is not None:
            self._advance(None, version | 1, complete_through if last is None else lambda *_: last)

    def saved(self) -> DataFrame:
        """Where each series stands: ``subject``, ``s0``, ``n0`` and ``t0``."""
        version = self.state.latest_before(1 << 62)
        return self._new(self.subjects, self.origin - 1) if version is None else self.state.read("trend", version)

    def _advance(self, batch: DataFrame | None, step: int, through: Callable[[int, int, int], int]) -> None:
        trend, pending, received_us, closed = self._load(step)
        counts = pending
        if batch is not None:
            newest = batch.agg(F.max(F.unix_micros("received_at")).alias("r")).first()["r"]
            if newest is not None:
                received_us = newest if received_us is None else max(received_us, newest)
            new = self.events(batch).select(SUBJECT, "tick", F.col("mentions").cast("bigint"))
            counts = (new.where(F.col("tick") > F.lit(closed)).unionByName(pending)
                      .groupBy(SUBJECT, "tick").agg(F.sum("mentions").alias("mentions")))
        counts = counts.persist()
        now_closed = closed if received_us is None else max(closed, through(received_us, self.seconds, self.lateness))
        if now_closed > closed:
            done = counts.where(F.col("tick") <= F.lit(now_closed))
            ticks = ClosedTicks(step, closed + 1, now_closed, done, trend)
            self.on_closed(ticks)
            ticks.release()
            # A continued series may already have counted some of these ticks.
            added = (done.join(trend.select(SUBJECT, "t0"), SUBJECT).where("tick > t0")
                     .groupBy(SUBJECT).agg(F.sum("mentions").alias("_add")))
            trend = (trend.join(added, SUBJECT, "left")
                     .select(SUBJECT, (F.col("s0") + F.coalesce("_add", F.lit(0))).alias("s0"),
                             (F.col("n0") + F.greatest(F.lit(now_closed) - F.col("t0"), F.lit(0))).alias("n0"),
                             F.greatest(F.lit(now_closed), F.col("t0")).cast("bigint").alias("t0")))
        self.state.write("trend", trend, step)
        self.state.write("pending", counts.where(F.col("tick") > F.lit(now_closed)), step)
        frontier = self.spark.range(0, 1, 1, 1).select(
            F.lit(received_us).cast("bigint").alias("received_us"), F.lit(now_closed).cast("bigint").alias("closed"))
        self.state.write("frontier", frontier, step)
        self.state.commit(step)
        counts.unpersist()
