"""Tick arithmetic: a tick is ``floor(epoch seconds / interval)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzwatch.config import TICK_SECONDS


def tick_of(ts: Column, seconds: int = TICK_SECONDS) -> Column:
    """Floor division of the epoch time by the interval, exact for any sign."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, step)) / step).cast("bigint")


def tick_start(tick: Column, seconds: int = TICK_SECONDS) -> Column:
    """The instant a tick starts."""
    return F.timestamp_seconds(tick * F.lit(seconds))


def tick_end(tick: Column, seconds: int = TICK_SECONDS) -> Column:
    """The instant a tick ends (exclusive)."""
    return F.timestamp_seconds((tick + 1) * F.lit(seconds))
