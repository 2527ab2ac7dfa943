"""Near duplicates among embeddings, found through small-world graphs.

Equal vectors form a class, and one of each class goes on. The vectors are
dealt out into shards, and each shard gets a hierarchical navigable small-world
graph: layers of growing size in which vectors are linked with near but
different ones, so that a search can walk from the top layer down to what is
nearest. Every vector is then looked up in every shard, many vectors at a time.

An audit looks up slightly changed copies of some of a shard's vectors, whose
origin is known, and compares some searches of each pair of shards with a scan
of the whole shard. The beam, the number of vectors that a search keeps in view,
is doubled until the audit finds enough of both, and for single searches as long
as all that they have in view is similar. What is found is confirmed by
cosine in double precision.

The tasks return counts and one link per vector and pair of shards that keeps
its component together, never all pairs of a dense group. A task holds the graph
of one shard, and the vectors to look up in it pass by, a part of a shard at a
time, so its memory doesn't grow with the table. The number of pairs of shards
grows with the square of the table, so shards should be as large as the memory of
a task allows.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components link with nothing, nor do vectors of different lengths. Repeated
rows link with each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import release_memory, stored
from buzzwatch.llm.components import components

SHARD_SIZE = 32768
# Tasks that share the searches in a shard.
PARTS = 4
DEGREE = 16
BEAM = 32
# Searches of either kind in an audit, and the share of links that they must find.
AUDITED, RECALL = 128, 0.98
TOP_LAYER, LAYER_RATIO = 256, 8
# Vectors that a layer takes up at a time, at most.
GROUP = 1024
# Vectors looked up at a time, and vectors whose neighbours a search visits in one step.
LOOKED_UP, STEP = 256, 4
# Places that the beams of the vectors looked up at a time may have in all, vectors that get links back at a time,
# and pairs confirmed at a time.
IN_VIEW, LINKED_BACK, CONFIRMED = 1 << 20, 2048, 1 << 16


@dataclass
class Graph:
    """A shard's unit vectors and, from the smallest layer to all vectors, each vector's links (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def _choose(vectors: np.ndarray, owners: np.ndarray, others: np.ndarray, degree: int) -> np.ndarray:
    """Of each owner's candidates, near ones that are nearer to it than to each other, then the nearest of the rest."""
    near = np.einsum("nkd,nd->nk", vectors[others], vectors[owners])
    near[(others < 0) | (others == owners[:, None])] = -np.inf
    order = np.argsort(-near, axis=1, kind="stable")
    others, near = np.take_along_axis(others, order, 1), np.take_along_axis(near, order, 1)
    repeated = np.zeros(others.shape, bool)
    for k in range(1, others.shape[1]):
        repeated[:, k] = (others[:, :k] == others[:, k:k + 1]).any(axis=1)
    near[repeated] = -np.inf
    found = vectors[others]
    between = np.matmul(found, found.transpose(0, 2, 1))
    chosen = np.zeros(others.shape, bool)
    for k in range(others.shape[1]):
        hidden = (chosen & (between[:, k] >= near[:, k:k + 1])).any(axis=1)
        chosen[:, k] = ~hidden & np.isfinite(near[:, k])
    rank = np.where(np.isfinite(near), np.where(chosen, 0, 1), 2)
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    links = np.full((len(owners), degree), -1, np.int32)
    links[:, :order.shape[1]] = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(others, order, 1), -1)
    return links


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
            beam: int) -> tuple[np.ndarray, np.ndarray]:
    """What a walk from the entries finds nearest to each query: ids (-1: none) and similarities, ``beam`` of each."""
    n = len(queries)
    beam = max(beam, entries.shape[1])
    ids, near, open_ = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32), np.zeros((n, beam), bool)
    seen = np.zeros((n, len(links) + 1), bool)
    width = entries.shape[1]
    ids[:, :width], open_[:, :width] = entries, entries >= 0
    near[:, :width] = np.where(entries >= 0, np.einsum("nkd,nd->nk", vectors[entries], queries), -np.inf)
    np.put_along_axis(seen, entries, True, 1)
    at = np.arange(n)
    while len(at):
        waiting = np.where(open_[at], near[at], -np.inf)
        pick = np.argpartition(-waiting, min(STEP, beam) - 1, axis=1)[:, :STEP]
        good = np.isfinite(np.take_along_axis(waiting, pick, 1))
        more = good.any(axis=1)
        at, pick, good = at[more], pick[more], good[more]
        if not len(at):
            break
        open_[at[:, None], pick] = False
        new = np.where(good[:, :, None], links[ids[at[:, None], pick]], -1).reshape(len(at), -1)
        new = np.sort(new, axis=1)
        fresh = (new >= 0) & ~seen[at[:, None], new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[at[:, None], new] = True
        found = np.where(fresh, np.einsum("nkd,nd->nk", vectors[new], queries[at]), -np.inf)
        all_near = np.concatenate([near[at], found], axis=1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[at] = np.take_along_axis(all_near, best, 1)
        ids[at] = np.take_along_axis(np.concatenate([ids[at], np.where(fresh, new, -1)], axis=1), best, 1)
        open_[at] = np.take_along_axis(np.concatenate([open_[at], fresh], axis=1), best, 1)
    return ids, near


def _descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Good places to enter the layer below the given ones."""
    top = min(TOP_LAYER, len(layers[0]))
    entries = np.argpartition(-(queries @ vectors[:top].T), min(STEP, top) - 1, axis=1)[:, :STEP]
    for links in layers[1:]:
        ids, near = _search(vectors, links, queries, entries, STEP * 2)
        entries = np.take_along_axis(ids, np.argsort(-near, axis=1)[:, :STEP], 1)
    return entries


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> Graph:
    """Link unit vectors in random order; a layer takes up its vectors in growing groups."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP_LAYER:
        sizes.append(max(TOP_LAYER, sizes[-1] // LAYER_RATIO))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * degree), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(max(TOP_LAYER, done // 4), GROUP)))
            near = vectors[new] @ vectors[new].T
            np.fill_diagonal(near, -np.inf)
            count = min(degree, max(len(new) - 1, 1))
            others = new[np.argpartition(-near, count - 1, axis=1)[:, :count]]
            if done:
                entries = _descend(vectors, layers, vectors[new]) if layers else np.zeros((len(new), 1), int)
                others = np.concatenate([others, _search(vectors, links, vectors[new], entries, beam)[0]], axis=1)
            links[new, :degree] = _choose(vectors, new, others, degree)
            _link_back(vectors, links, new, degree)
            done = int(new[-1]) + 1
        layers.append(links)
    return Graph(vectors, layers)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, degree: int) -> None:
    """Give the vectors that new ones link to a link back, within their number of links."""
    source, target = np.repeat(new, degree), links[new, :degree].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    owners, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
    back = np.full((len(owners), degree), -1)
    kept = place < degree
    back[np.searchsorted(owners, target[kept]), place[kept]] = source[kept]
    for start in range(0, len(owners), LINKED_BACK):
        some = owners[start:start + LINKED_BACK]
        others = np.concatenate([links[some], back[start:start + LINKED_BACK]], axis=1)
        links[some] = _choose(vectors, some, others, links.shape[1])


def look_up(graph: Graph, queries: np.ndarray, limit: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) whose similarity is at least ``limit``, some queries at a time."""
    n = len(graph.vectors)
    for start in range(0, len(queries), LOOKED_UP):
        waiting = [(np.arange(start, min(start + LOOKED_UP, len(queries))), beam)]
        while waiting:
            rows, width = waiting.pop()
            at_once = max(1, IN_VIEW // width)
            if len(rows) > at_once:
                waiting.append((rows[at_once:], width))
                rows = rows[:at_once]
            ids, near = _search(graph.vectors, graph.layers[-1], queries[rows],
                                _descend(graph.vectors, graph.layers, queries[rows]), width)
            full = (near >= limit).all(axis=1) & (width < n)
            row, column = np.nonzero((near >= limit) & ~full[:, None])
            yield rows[row], ids[row, column]
            if full.any():
                waiting.append((rows[full], min(width * 4, n)))


def _changed_copies(vectors: np.ndarray, limit: float) -> np.ndarray:
    """Unit vectors whose similarity to the given ones is just above ``limit``, each moved its own way."""
    near = limit + (1 - limit) / 20
    aside = np.random.default_rng(len(vectors)).normal(size=vectors.shape)
    aside -= np.einsum("nd,nd->n", aside, vectors)[:, None] * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return _unit(near * vectors + (1 - near ** 2) ** 0.5 * aside)


def audited_beam(graph: Graph, queries: np.ndarray, limit: float) -> int:
    """The smallest beam that finds enough of what is known to be there.

    Known are the vectors that slightly changed copies were made from, also
    where no query has a link, and the links of some queries by a scan of the
    whole shard. What a query finds of itself doesn't count.
    """
    vectors, n = graph.vectors, len(graph.vectors)
    origins = np.arange(0, n, max(1, n // AUDITED))
    copies = _changed_copies(vectors[origins], limit)
    asked = queries[:: max(1, len(queries) // AUDITED)]

    def others(a: np.ndarray, b: np.ndarray) -> int:
        return int((np.einsum("nd,nd->n", asked[a], vectors[b]) < 1 - 1e-6).sum())

    linked = others(*np.nonzero(asked @ vectors.T >= limit))
    beam = BEAM
    while beam < n:
        known = sum(int((origins[a] == b).sum()) for a, b in look_up(graph, copies, limit, beam))
        if known >= RECALL * len(origins) and (
                not linked or sum(others(a, b) for a, b in look_up(graph, asked, limit, beam)) >= RECALL * linked):
            break
        beam *= 2
    return beam


def find_links(graph: Graph, queries: np.ndarray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``look_up``, with the beam that passes the audit."""
    return look_up(graph, queries, limit, audited_beam(graph, queries, limit))


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the smallest label among them, and all that share it."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


# A graph has layers and no part; the others are the parts of its vectors that are looked up elsewhere.
SHARD = "shard long, part int, ids binary, weights binary, sizes binary, width int, vectors binary, layers array<binary>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, float)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _dense(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as the rows of one array, filled up with zeros, and their lengths."""
    sizes = pc.list_value_length(values).to_numpy().astype(np.int64)
    flat = pc.list_flatten(values).to_numpy()
    vectors = np.zeros((len(sizes), sizes.max()), np.float32 if flat.dtype == np.float32 else float)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = flat
    return vectors, sizes


def _build_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The graph of a shard, and its vectors in parts."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    vectors, sizes = _dense(rows["embedding"])
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    vectors, sizes = vectors[order], sizes[order]
    ids, weights = (rows[name].to_numpy()[order].astype(np.int64) for name in ("id", "weight"))
    graph = build_graph(_unit(vectors))
    schema = pa.schema([("shard", pa.int64()), ("part", pa.int32()), ("ids", pa.binary()), ("weights", pa.binary()),
                        ("sizes", pa.binary()), ("width", pa.int32()), ("vectors", pa.binary()), ("layers", pa.list_(pa.binary()))])
    for part in (None, *range(PARTS)):
        own = slice(part, None, None if part is None else PARTS)
        yield pa.RecordBatch.from_pylist([{
            "shard": rows["shard"][0].as_py(), "part": part, "ids": ids[own].tobytes(), "weights": weights[own].tobytes(),
            "sizes": sizes[own].tobytes(), "width": vectors.shape[1], "vectors": vectors[own].tobytes(),
            "layers": [x.tobytes() for x in graph.layers] if part is None else None}], schema)
    release_memory()


def _read_shard(row: dict) -> tuple[np.ndarray, ...]:
    ids, weights, sizes = (np.frombuffer(row[name], np.int64) for name in ("ids", "weights", "sizes"))
    kind = np.float32 if len(row["vectors"]) == 4 * len(ids) * row["width"] else float
    return ids, weights, sizes, np.frombuffer(row["vectors"], kind).reshape(len(ids), -1)


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return vectors if vectors.shape[1] >= width else np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _compare_shards(batches: Iterable[pa.RecordBatch], limit: float) -> Iterator[pa.RecordBatch]:
    """For each vector with links between two shards: their number, and one vector that its links lead to.

    The rows are a graph and then parts of shards, whose vectors are looked up in it.
    """
    for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
        if row["layers"] is not None:
            shard, (ids, weights, sizes, vectors) = row["shard"], _read_shard(row)
            graph = Graph(_unit(vectors), [np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE) for x in row["layers"]])
            continue
        own, own_weights, own_sizes, queries = _read_shard(row)
        width = max(vectors.shape[1], queries.shape[1])
        if vectors.shape[1] < width:
            vectors, graph = _widened(vectors, width), Graph(_widened(graph.vectors, width), graph.layers)
        queries, same = _widened(queries, width), row["shard"] == shard
        both = ids if same else np.concatenate([ids, own])
        counts, labels = np.zeros(len(both), np.int64), np.arange(len(both))
        for a, b in confirmed_links(graph, vectors, queries, limit):
            true = own_sizes[a] == sizes[b]
            true &= own[a] != ids[b]
            a, b = a[true], b[true]
            places = a * PARTS + row["part"] if same else len(ids) + a
            np.add.at(counts, places, weights[b])
            if not same:
                np.add.at(counts, b, own_weights[a])
            _join(labels, places, b)
        linked = np.flatnonzero((counts > 0) | (labels != np.arange(len(labels))))
        yield pa.RecordBatch.from_arrays([pa.array(both[linked]), pa.array(counts[linked]), pa.array(both[labels[linked]])],
                                         names=["id", "n", "other"])
    release_memory()


def confirmed_links(graph: Graph, vectors: np.ndarray, queries: np.ndarray,
                    limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) whose cosine in double precision is at least ``limit``, a bounded number at a time."""
    for found, known in find_links(graph, _unit(queries), limit - 1e-5):
        for start in range(0, len(found), CONFIRMED):
            a, b = found[start:start + CONFIRMED], known[start:start + CONFIRMED]
            x, y = queries[a].astype(float), vectors[b].astype(float)
            cosine = np.einsum("nd,nd->n", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            yield a[cosine >= limit], b[cosine >= limit]


def embedding_links(vectors: DataFrame, limit: float = 0.9, shard_size: int = SHARD_SIZE, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """For each vector: ``vec_id``, its number of links ``n_links``, and ``component_id``, the smallest id they lead to."""
    value = F.col(embedding)
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    key = F.when(usable, F.concat_ws(" ", F.xxhash64(value), F.xxhash64(F.lit(1), value)))
    keyed = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), value.alias("embedding"), key.alias("key"))
    classes = stored(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")), "vectors")
    shards = max(1, -(-classes.count() // shard_size))
    dealt = classes.select("id", "weight", "embedding", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    graphs = stored(dealt.repartitionById(shards, F.col("shard").cast("int")).mapInArrow(_build_shard, SHARD), "graphs")
    # Of two shards, one is looked up in the other, and each shard takes up about half of the others.
    other, own = F.col("host"), F.col("shard")
    met = F.when((other + own) % 2 == 0, other >= own).otherwise(other < own)
    hosts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asking = graphs.where("part IS NOT NULL").withColumn("host", hosts).where(met)
    asked = graphs.where("part IS NULL").withColumn("host", own).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    task = (other * PARTS + F.col("part")).cast("int")
    found = stored(asked.unionByName(asking).repartitionById(shards * PARTS, task).sortWithinPartitions(F.col("layers").isNull())
                   .mapInArrow(lambda batches: _compare_shards(batches, limit), "id long, n long, other long"), "found")
    labels = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    result = (classes.select("key", "id", "weight").join(counts, "id", "left").join(labels, "id", "left")
              .select("key", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return keyed.select("vec_id", "key").join(result, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
