"""Mixing sources to target weights, measured in words.

Every document gets a random but repeatable key. Within a source, documents
stand in the order of their keys, and the mix takes them from the start until
the source's budget is used up to the word; a budget above the size of the
source takes whole passes first. The running word counts come from two levels
of prefix sums: a source is cut into ranges of keys, about as many as there are
documents in a range, so neither level grows faster than the square root of
the corpus and one large source is spread over many tasks.

Defined cases: a null source is a source of its own, placed last. Null and
empty texts have size 0 and are taken 0 times in words. Repeated rows count as
often as they occur. An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzwatch.llm.common import IN_WORD, words

# Weights of the sources in their order, repeated when there are more sources.
WEIGHTS = (3, 1, 2)
# Words in the mix, as a share of all words.
SHARE = 1.5
# How often the mix may take a source at most.
MAX_PASSES = 2


def source_key(source: Column) -> Column:
    """A source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_passes: float = MAX_PASSES) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    The words of the mix are dealt out by weight; what a source gets beyond
    ``max_passes`` times its size goes to the others by weight, until none is
    above. Sources that reach their limit are those with the smallest limit
    per unit of weight, so running sums in that order give the final level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = (sources.withColumn("weight", F.get(cycle, place % len(weights)))
              .withColumn("limit", F.col("source_size") * float(max_passes)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", left / weight_left)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "limit", "level"))


def mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        max_passes: float = MAX_PASSES) -> DataFrame:
    """Add ``source_size``, ``target``, ``passes`` and ``part`` to documents with ``source``, ``size`` and ``order_key``.

    The mix takes a document ``passes`` times as a whole and then its first
    ``part`` words. ``sized`` is read several times and should be a stored table.
    """
    ranges = math.ceil(math.log2(max(sized.count(), 1)) / 2)
    sized = (sized.withColumn("source_key", source_key(F.col("source")))
             .withColumn("key_range", F.shiftright("order_key", 64 - ranges) if ranges else F.lit(0).cast("long")))
    totals = sized.groupBy("source_key", "key_range").agg(F.first("source").alias("source"),
                                                          F.sum("size").alias("range_size"))
    sources = source_targets(totals.groupBy("source_key").agg(F.first("source").alias("source"),
                                                              F.sum("range_size").alias("source_size")),
                             weights, share, max_passes)
    earlier = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .select("source_key", "key_range", "range_start")
              .join(sources.select("source_key", "source_size", "target"), "source_key"))
    before = (Window.partitionBy("source_key", "key_range").orderBy("order_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(starts, ["source_key", "key_range"]))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("passes") * F.col("source_size") - F.col("range_start") - F.col("start")
    return (placed.withColumn("passes", passes)
            .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), rest)))
            .drop("source_key", "key_range", "range_start", "start"))


def order_key(*columns: Column, seed: int = 1) -> Column:
    """A repeatable random number for the order of documents within a source."""
    return F.xxhash64(F.lit(seed), *columns)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, with the white space between the words."""
    pieces = F.split(text, f"(?<={IN_WORD})(?!{IN_WORD})")
    return F.array_join(F.slice(pieces, 1, n.cast("int")), "")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                    max_passes: float = MAX_PASSES) -> DataFrame:
    """The documents of the mix with their columns as they were.

    A document appears as often as the mix takes it. The last one taken of a
    source ends where the budget does.
    """
    chosen = mix(docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"),
                             F.size(words(F.col(text))).cast("long").alias("size"),
                             order_key(F.col(doc_id), F.col(text)).alias("order_key")), weights, share, max_passes)
    whole = F.array_repeat(F.col("row")[text], F.col("passes").cast("int"))
    cut = F.when(F.col("part") > 0, F.array(first_words(F.col("row")[text], F.col("part"))))
    taken = chosen.select("row", F.explode(F.concat(whole, F.coalesce(cut, F.array().cast("array<string>")))).alias("taken"))
    return taken.select(*(F.col("taken").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
