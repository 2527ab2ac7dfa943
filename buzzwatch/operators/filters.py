"""Row filters over the status feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.config import DEFAULT_LANGUAGES


def filter_languages(statuses: DataFrame, languages: Iterable[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Keep rows whose ``lang`` equals one of ``languages`` exactly.

    The comparison is case-sensitive and region suffixes matter; null is
    dropped.  The predicate reaches the Parquet scan as an ``In`` filter.
    """
    return statuses.where(F.col("lang").isin(list(languages)))


def first_deliveries(statuses: DataFrame) -> DataFrame:
    """One row per ``status_id``: the delivery with the earliest ``received_at``.

    Written as a ``min_by`` aggregate, so each task pre-aggregates its rows
    before the shuffle and a status delivered many times moves one row.
    """
    cols = [c for c in statuses.columns if c != "status_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return statuses.groupBy("status_id").agg(first.alias("_first")).select("status_id", "_first.*")
