"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, for ids that reach a smaller one.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    loops don't matter. The result has a row (``id``, ``component``) for each
    id but the smallest of each component. Each pass moves links towards the smallest
    neighbour, first from the larger and then from the smaller end, until every
    id is linked with the smallest of its component and nothing else. Only
    minima are taken per id, so an id with very many links is no burden to one
    task, and the passes are stored, so a lost executor repeats one at most.
    """
    edges = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high <> low").distinct())
    edges = stored(edges, "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_towards_minimum(_towards_minimum(edges, larger=True), larger=False), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each id with the smallest one."""
    if larger:
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("id"), F.col("high").alias("other")))
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        # Only ids with a larger neighbour have links to move.
        moved = edges.join(least.withColumnRenamed("id", "low"), "low").select("high", F.col("least").alias("low"))
    else:
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(least, "high").select(F.explode(F.array(
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            F.struct(F.col("high"), F.col("least").alias("low")))).alias("link")).select("link.*")
    return moved.where("high <> low").distinct()


def _state(edges: DataFrame) -> tuple:
    """Tells sets of links apart."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
