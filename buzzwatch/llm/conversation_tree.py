"""The prefix tree of conversations: which openings are shared, and what storing them once would save.

Every distinct sequence of first turns is a node; its members are the
conversations that start with it. Totals over subtrees are rolled up in bands of
a fixed depth:

1. A pass over each conversation's turns gives every prefix a key, a digest that
   continues that of the prefix before, and the keys of the nodes above it, no
   further up than the band of its parent.
2. Within a band, each node adds its own figures to the nodes above it.
3. From the deepest band upwards, the finished totals of a band's topmost nodes
   are added to the nodes above them in the next band.

So a node is copied for as many others as a band is deep, at most, and there are
as many rounds as bands. Counts are combined before they are shuffled, which
keeps openings that very many conversations share from weighing on one task.

Defined cases: turns are ordered by their number, null first; a null role or
text is an empty one. Repeated rows are repeated turns. Turns without a
conversation id belong to none. Very long conversations are read turn by turn.
An empty table has no nodes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import stored

# Turns in a band.
BAND = 32
# Ids that agree in all but these last bits are joined to one string before they meet the others of their node.
ID_BITS = 10
# A node with more than this part of all nodes as children is looked up in a table that holds the few such nodes.
MANY = 1000
ROOT = b""

PREFIXES = ("key binary, parent binary, above array<binary>, depth long, n_bytes long, conv_id long, ends boolean")


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns, 0 included."""
    schema = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("above", pa.list_(pa.binary())),
                        ("depth", pa.int64()), ("n_bytes", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.bool_())])

    def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        waiting, conversation = None, None
        for batch in batches:
            for conv_id, digest, n_bytes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != conversation:
                    if waiting:
                        yield *waiting, True
                    conversation, chain, depth = conv_id, [ROOT], 0
                    waiting = (ROOT, None, None, 0, 0, conv_id)
                if digest is None:
                    continue
                yield *waiting, False
                depth += 1
                key = blake2b(chain[-1] + digest, digest_size=16).digest()
                waiting = (key, chain[-1], chain.copy(), depth, n_bytes, conv_id)
                if depth % BAND == 0:
                    chain = []
                chain.append(key)
        if waiting:
            yield *waiting, True

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(rows_of(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                              zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
            .select("conv_id", "digest", "n_bytes").mapInArrow(follow, PREFIXES))


def _turn_digest() -> Column:
    """Tells turns apart by role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))


def _joined_ids(prefixes: DataFrame) -> DataFrame:
    """The digest of the ids of the conversations that end at each node, in order and joined by commas."""
    pieces = (prefixes.where("ends").groupBy("key", F.shiftright("conv_id", ID_BITS).alias("part"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
        found = []
        for key, ids in itertools.groupby(rows, lambda row: row[0]):
            total = sha256(next(ids)[1].encode())
            for _, more in ids:
                total.update(f",{more}".encode())
            found.append((key, total.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=["key", "ends_sha256"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=["key", "ends_sha256"])

    return (pieces.repartition("key").sortWithinPartitions("key", "part").select("key", "ids")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """Per node: ``n_leaves`` and ``saved``, summed over it and all nodes below it."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = carried = None
    for band in range(deepest // BAND, -1, -1):
        own = nodes.where(F.col("depth").between(band * BAND, band * BAND + BAND - 1))
        top = F.col("depth") == band * BAND
        values = ("leaf", "saved")
        # The topmost nodes of a band keep their way into the next one.
        given = own.select("key", F.when(top, F.struct("above")).alias("way"), *values).unionByName(
            own.where(~top).select(F.explode("above").alias("key"), F.lit(None).cast("struct<above:array<binary>>").alias("way"),
                                   *values))
        if carried is not None:
            given = given.unionByName(carried)
        summed = stored(given.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"),
                                                 F.first("way", ignorenulls=True).alias("way")), "subtrees")
        carried = summed.where("way IS NOT NULL").select(
            F.explode("way.above").alias("key"), F.lit(None).cast("struct<above:array<binary>>").alias("way"), *values)
        finished = summed.select("key", F.col("leaf").alias("n_leaves"), "saved")
        totals = finished if totals is None else totals.unionByName(finished)
    return totals


def _parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The smallest member of each node's parent.

    At most MANY nodes can have so many children that their key would be a burden to one task; they are broadcast.
    """
    limit = nodes.count() // MANY
    named = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")).join(
        children, "parent")
    below = nodes.select("key", "parent")
    large, small = named.where(F.col("n_children") > limit), named.where(F.col("n_children") <= limit)
    marked = below.join(F.broadcast(large.drop("n_children")), "parent", "left")
    return (marked.where("parent_conv_id IS NOT NULL").select("key", "parent_conv_id").unionByName(
        marked.where("parent_conv_id IS NULL").drop("parent_conv_id").join(small, "parent").select("key", "parent_conv_id")))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    A node is named by ``conv_id``, the smallest of its members, and ``depth``,
    the number of its turns. ``parent_conv_id`` names its parent, ``n_convs``
    counts its members, ``n_children`` the nodes right below it and ``n_leaves``
    the childless ones in its subtree. ``saved_tokens`` says how many bytes of
    text the subtree holds more than once. ``ends_sha256`` is the digest of the
    ids of the conversations that end at the node. ``conversations`` may list
    the ids of more conversations, which have no turns.
    """
    listed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), _turn_digest().alias("digest"),
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    if conversations is not None:
        none = F.lit(None)
        listed = listed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), none.cast("long").alias("turn"), none.cast("binary").alias("digest"),
            none.cast("long").alias("n_bytes")))
    prefixes = stored(_prefixes(listed), "prefixes")
    counted = prefixes.groupBy("key").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("n_bytes").alias("n_bytes"), F.first(F.struct("parent", "above")).alias("place"))
    counted = stored(counted.select("*", "place.*").drop("place"), "nodes")
    children = counted.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = stored(counted.join(children.withColumnRenamed("parent", "key"), "key", "left").select(
        *counted.columns, F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), "nodes")
    return (nodes.drop("saved").join(_subtree_totals(nodes), "key")
            .join(_parents(nodes, children), "key", "left").join(_joined_ids(prefixes), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
