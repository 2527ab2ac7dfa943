"""Size checks that decide whether a lookup side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rough per-row overhead of a broadcast hash relation, in bytes.
_ROW_OVERHEAD = 64
# Upper bound of the UTF-8 size of one character.
_CHAR_BYTES = 4


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is disabled."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            value = int(text[: -len(suffix)]) * units[suffix]
            break
    else:
        value = int(text)
    return max(value, 0)


def estimated_bytes(rows: int, chars: int) -> int:
    """An upper estimate of the broadcast size of ``rows`` rows holding ``chars`` characters."""
    return rows * _ROW_OVERHEAD + chars * _CHAR_BYTES


def may_broadcast(spark: SparkSession, rows: int, chars: int, factor: int = 1) -> bool:
    """Whether a table fits ``factor`` times the broadcast threshold."""
    return estimated_bytes(rows, chars) <= factor * broadcast_limit(spark)


def broadcast_if_small(df: DataFrame, rows: int, chars: int = 0) -> DataFrame:
    """``df``, marked for broadcasting if ``rows`` rows of it fit; else Spark chooses the join."""
    return F.broadcast(df) if may_broadcast(df.sparkSession, rows, chars) else df
