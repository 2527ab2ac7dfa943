"""Near duplicates by MinHash bands, odd sketches and a comparison of whole shingle sets.

A text is its set of distinct five-word shingles, after A-Z are lower-cased.
Two texts are linked if the Jaccard similarity of their sets reaches a limit.

1. Texts with equal sets form a class, and one of each class goes on.
2. MinHash values in bands put similar texts into common buckets. There are as
   many bands as the limit needs: two texts just as similar as that share no
   bucket in two of a million cases at most.
3. In a bucket, odd sketches say which texts may be linked. An odd sketch folds
   MinHash samples (the smallest hash in each of 1024 ranges) into a bitmap of
   parities; the number of bits in which two bitmaps differ gives the samples
   that the sets don't share.
4. Pairs that pass are compared by their whole sets, and the links give the
   components.

A bucket of n similar texts has n * n / 2 links, of which n - 1 are enough to
connect it. Each component, at first a single text, therefore proposes one
partner in each bucket. Once those links have merged the buckets, only pairs
between different components are left to look at, and a pair only counts in the
first bucket that its texts share. Where sketches leave some of them undecided,
the whole sets come to the bucket and are compared there. So no step passes on
more pairs than it takes to join the texts of a bucket. Large buckets are dealt
out in slices, so that each pair still meets in one of them.

Defined cases: a text with fewer than five words is one shingle. Null texts and
texts without words have an empty set and link with nothing. Repeated rows are
in one class. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import chunks, release_memory, stored
from buzzwatch.llm.components import components

SHINGLE = 5
# MinHash values in a band, and how often two texts at the limit may share no band.
ROWS, MISSED = 6, 2e-6
# Bands of the first round, enough to join most groups of similar texts.
FIRST_BANDS = 4
RANGES, SKETCH_BITS = 1024, 2048
# How far a sketch's estimate may be below the similarity: about five standard deviations, and more for sets of up to
# SMALL shingles, where a single collision counts.
MARGIN, SMALL_MARGIN, SMALL = 0.1, 0.2, 200
# How far above the limit an estimate makes a good partner.
SURE = 0.05
# Packed ids that are sent to all tasks at most, some 50 bytes each.
SENT = 1_000_000
# Texts of a bucket that are compared in one place.
SLICE = 500
# Pairs to hold before each component's best partner is chosen among them.
WAITING = 200_000
# Shingles whose occurrence in all sets of a place is compared at a time.
COLUMNS = 2048

_random = np.random.default_rng(20)
_BYTES = _random.integers(1, 1 << 64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_PLACES = _random.integers(1, 1 << 64, SHINGLE, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BREAK = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose bits all depend on all bits of the given ones."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    A word's hash is a polynomial of its bytes, taken from running sums over all texts at once.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    breaks = _BREAK[data]
    edges = np.flatnonzero(breaks[1:] != breaks[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    n = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, n)[:n])])
    words = _mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), n)[starts])
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first_word = np.searchsorted(starts, begins)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    windows = sum(padded[i:i + len(words)] * _PLACES[i] for i in range(SHINGLE))
    hashes = _mixed(windows)
    sets = []
    for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
        if 0 < b - a < SHINGLE:
            sets.append(_mixed((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.unique(hashes[a:max(a, b - SHINGLE + 1)]))
    return sets


def band_count(limit: float) -> int:
    """The bands that a limit needs: 28 for 0.85, 44 for 0.8."""
    return max(FIRST_BANDS, math.ceil(math.log(MISSED) / math.log1p(-min(limit, 0.99) ** ROWS)))


@lru_cache
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The factors and terms of n hash functions."""
    rng = np.random.default_rng(21)
    return rng.integers(1, 1 << 32, (n, 1), np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, (n, 1), np.uint32)


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of MinHash values."""
    factors, terms = _hash_functions(bands * ROWS)
    least = np.full(bands * ROWS, 0xFFFFFFFF, np.uint32)
    small = (shingles >> np.uint64(16)).astype(np.uint32)
    for start in range(0, len(small), 4096):
        part = small[start:start + 4096] * factors
        part += terms
        np.minimum(least, part.min(axis=1), out=least)
    places = np.arange(1, bands * ROWS + 1, dtype=np.uint64).reshape(bands, ROWS)
    return _mixed(_mixed(least.reshape(bands, ROWS) + (places << np.uint64(32))).sum(axis=1)).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> tuple[int, bytes]:
    """The number of MinHash samples and the bitmap of their parities."""
    ranges = shingles >> np.uint64(54)
    samples = shingles[np.concatenate([[True], ranges[1:] != ranges[:-1]])]
    bits = np.bincount((samples & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(samples), np.packbits(bits.astype(np.uint8)).tobytes()


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    for ids, texts in chunks(batches):
        yield ids, [(text or "").encode() for text in texts]


def signatures(docs: DataFrame, bands: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the size of its set, a digest of the set, its band keys and its odd sketch."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("samples", pa.int32()), ("sketch", pa.binary())])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            rows = []
            for i, found in zip(ids, shingle_sets(texts), strict=True):
                row = {"doc_id": i, "n_shingles": len(found)}
                if len(found):
                    samples, sketch = odd_sketch(found)
                    row |= {"digest": blake2b(found.tobytes(), digest_size=16).digest(),
                            "bands": band_keys(found, bands), "samples": samples, "sketch": sketch}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)
        release_memory()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>, samples int, sketch binary")


def _similarity(n: np.ndarray, samples: np.ndarray, sketch: np.ndarray, i: np.ndarray, j: np.ndarray,
                limit: float) -> np.ndarray:
    """The similarity of sets i and j by their sketches; good near ``limit``."""
    differ = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
    unshared = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9))
    shared = (samples[i] + samples[j] - unshared) / 2
    union = (n[i] + n[j]) / (1 + limit)
    return shared / (RANGES * -np.expm1(-union / RANGES))


def _similar_pairs(rows: pa.Table, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of different components with the same ``place`` whose sketches may reach the limit, and their similarity.

    The rows are sorted by place. Pairs come in portions of at most one for each row.
    """
    place, component, n, samples = (rows[c].to_numpy() for c in ("place", "component", "n_shingles", "samples"))
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(place), -1)
    band, bands = rows["band"].to_numpy(), pc.list_flatten(rows["bands"]).to_numpy().reshape(len(place), -1)
    for step in range(1, len(place)):
        together = place[step:] == place[:-step]
        if not together.any():
            break
        i = np.flatnonzero(together & (component[step:] != component[:-step]))
        i = i[np.minimum(n[i], n[i + step]) >= limit * np.maximum(n[i], n[i + step])]
        i = i[(bands[i] == bands[i + step]).argmax(axis=1) == band[i]]
        near = _similarity(n, samples, sketch, i, i + step, limit)
        passed = near >= limit - np.where(np.maximum(n[i], n[i + step]) <= SMALL, SMALL_MARGIN, MARGIN)
        yield i[passed], i[passed] + step, near[passed]


def _partners(rows: pa.Table, limit: float) -> pa.RecordBatch:
    """One partner for each component: the smallest id among sure partners, else the most similar text."""
    ids, component = rows["id"].to_numpy(), rows["component"].to_numpy()
    own = other = np.zeros(0, np.int64)
    near = np.zeros(0)
    waiting, n_waiting = [], 0

    def best() -> tuple[np.ndarray, ...]:
        mine, theirs, similar = (np.concatenate(x) for x in zip((own, other, near), *waiting, strict=True))
        sure, chooser = similar >= limit + SURE, component[mine]
        order = np.lexsort((ids[mine], np.where(sure, ids[theirs], 0), np.where(sure, 0, -similar), ~sure, chooser))
        first = order[np.append(True, chooser[order][1:] != chooser[order][:-1])[:len(order)]]
        return mine[first], theirs[first], similar[first]

    for i, j, similar in _similar_pairs(rows, limit):
        waiting += [(i, j, similar), (j, i, similar)]
        n_waiting += len(i)
        if n_waiting > WAITING:
            (own, other, near), waiting, n_waiting = best(), [], 0
    own, other, near = best()
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[own], ids[other])), pa.array(np.maximum(ids[own], ids[other]))],
                                      names=["a", "b"])


def _undecided(rows: pa.Table, limit: float) -> pa.RecordBatch:
    """The texts for which a sketch leaves open whether another component's text in the same place is linked."""
    needed = np.zeros(len(rows), bool)
    for i, j, _ in _similar_pairs(rows, limit):
        needed[i] = needed[j] = True
    found = rows.select(["place", "id", "component"]).filter(pa.array(needed)).combine_chunks()
    return pa.RecordBatch.from_arrays([pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.int64())
                                       for column in found.columns], names=found.column_names)


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the limit, as a square table."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    starts = np.arange(0, int((count > 1).sum()), COLUMNS)
    for start, a, b in zip(starts.tolist(), *(np.searchsorted(column, x).tolist() for x in (starts, starts + COLUMNS)), strict=True):
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _joining(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect the same texts as all links do, one fewer than there are texts at most."""
    a, b, left = [], [], linked.any(axis=1)
    while left.any():
        reached = [int(left.argmax())]
        left[reached[0]] = False
        while reached:
            one = reached.pop()
            new = np.flatnonzero(linked[one] & left).tolist()
            left[new] = False
            a += [one] * len(new)
            b += new
            reached += new
    return a, b


def _pieces(rows: pa.Table) -> Iterator[pa.Table]:
    """Rows sorted by place, whole places at a time, in pieces whose pairs fit in memory."""
    place = rows["place"].to_numpy()
    ends = [*(np.flatnonzero(place[1:] != place[:-1]) + 1).tolist(), len(place)]
    start = 0
    for end, following in zip(ends, [*ends[1:], float("inf")], strict=True):
        if following - start > SLICE:
            yield rows.slice(start, end - start)
            start = end


def _by_place(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], columns: str) -> DataFrame:
    """What ``work`` makes of rows that are brought together and sorted by ``place``, whole places at a time."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            place = table["place"].to_numpy()
            last = int(np.searchsorted(place, place[-1])) if len(place) else 0
            if last or waiting and len(place) and waiting[-1]["place"][-1].as_py() != place[0]:
                yield from map(work, _pieces(pa.concat_tables([*waiting, table.slice(0, last)])))
                waiting = []
            waiting += [table.slice(last)] if len(place) else []
        if waiting:
            yield from map(work, _pieces(pa.concat_tables(waiting)))
        release_memory()

    return rows.repartition("place").sortWithinPartitions("place").mapInArrow(compare, columns)


def _chosen(members: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """Links between components, at most one for each component and place."""
    return _confirm(_by_place(members, lambda rows: _partners(rows, limit), "a long, b long").distinct(), sets, limit)


def _remaining(members: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """Links that join all components with linked texts in the same place, found on whole sets."""
    percent = round(100 * limit)

    def links(rows: pa.Table) -> pa.RecordBatch:
        place, ids, component = (rows[c].to_numpy() for c in ("place", "id", "component"))
        cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1])).tolist()
        a, b = [], []
        for start, end in itertools.pairwise([*cuts, len(place)]):
            texts = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"].slice(start, end - start)]
            apart = component[start:end, None] != component[start:end]
            for found, ends in zip((a, b), _joining(_linked(texts, percent) & apart), strict=True):
                found += ids[start:end][ends].tolist()
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    undecided = stored(_by_place(members, lambda rows: _undecided(rows, limit), "place long, id long, component long"),
                       "undecided")
    return _by_place(undecided.join(sets, "id"), links, "a long, b long")


def _members(buckets: DataFrame, classes: DataFrame, found: DataFrame | None, all_pairs: bool) -> DataFrame:
    """The texts of buckets with several components, with the places in which they are compared.

    Without ``all_pairs`` a text is in one slice of its bucket. With it, the
    texts outside the bucket's largest component meet all others.
    """
    if found is None:
        labelled = buckets.withColumn("component", F.col("id"))
    else:
        labelled = buckets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("low <> high").select("bucket", "n")
    slices = F.ceil(F.col("n") / SLICE)
    own = F.pmod(F.xxhash64("id", "bucket"), slices)
    if all_pairs:
        sizes = (labelled.join(mixed.where(F.col("n") > SLICE), "bucket").groupBy("bucket", "component")
                 .agg(F.count("*").alias("size")).groupBy("bucket")
                 .agg(F.max_by("component", "size").alias("main"), F.max("size").alias("main_size")))
        mixed = mixed.join(sizes, "bucket", "left")
        others = F.greatest(F.ceil((F.col("n") - F.coalesce("main_size", F.lit(0))) / SLICE), F.lit(1))
        across = F.transform(F.sequence(F.lit(0).cast("long"), others - 1), lambda x: own * others + x)
        down = F.transform(F.sequence(F.lit(0).cast("long"), slices - 1),
                           lambda x: x * others + F.pmod(F.xxhash64("bucket", "id"), others))
        part = F.explode(F.when(F.col("main_size").isNull(), F.array(F.lit(0).cast("long")))
                         .when(F.col("component") == F.col("main"), across)
                         .otherwise(F.array_distinct(F.concat(across, down))))
    else:
        part = own
    return (labelled.join(mixed, "bucket").select("id", "component", "band", "bucket", part.alias("part"))
            .select("id", "component", "band", F.xxhash64("bucket", "part").alias("place"))
            .join(classes.select("id", "n_shingles", "samples", "sketch", "bands"), "id"))


def _confirm(pairs: DataFrame, sets: DataFrame, limit: float) -> DataFrame:
    """The pairs whose whole sets reach the limit."""
    percent = round(100 * limit)

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
        release_memory()

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(confirm, "a long, b long"))


def _sets(docs: DataFrame) -> DataFrame:
    def list_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in shingle_sets(texts)])],
                                             names=["id", "shingles"])
        release_memory()

    return docs.mapInArrow(list_sets, "id long, shingles binary")


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``.

    64 neighbouring ids are the bits of one number. That makes them small enough to
    be sent to the rows, whose texts would otherwise all be shuffled to meet them.
    """
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(F.lit(63)).cast("int")
    packed = stored(ids.select(word.alias("word"), F.expr("shiftleft(1L, cast(id & 63 AS int))").alias("one"))
                    .groupBy("word").agg(F.bit_or("one").alias("bits")), "ids")
    if packed.count() > SENT:
        return rows.join(ids, "id", "left_semi")
    return rows.withColumn("word", word).join(F.broadcast(packed), "word").where(F.getbit("bits", bit) == 1).select(*rows.columns)


def near_duplicates(docs: DataFrame, limit: float = 0.85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to."""
    signed = stored(signatures(docs, band_count(limit), doc_id, text), "signatures")
    digests = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = F.min_by(F.struct("n_shingles", "bands", "samples", "sketch"), "doc_id")
    classes = stored(signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), first.alias("first")).select("digest", "id", "first.*"), "classes")
    buckets = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(buckets.join(shared, "bucket"), "buckets")
    sets = stored(_sets(_with_ids(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text)),
                                  buckets.select("id").distinct())), "shingles")
    links = found = None
    for chosen, all_pairs, join in ((buckets.where(F.col("band") < FIRST_BANDS), False, _chosen),
                                    (buckets, True, _chosen), (buckets, True, _remaining)):
        new = stored(join(_members(chosen, classes, found, all_pairs), sets, limit), "links")
        links = new if links is None else links.unionAll(new)
        found = components(links)
    whole = digests.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(whole, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, limit: float = 0.85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have an earlier near duplicate, with their columns as they were.

    Of rows with the same doc_id and text, one stays.
    """
    found = near_duplicates(docs, limit, doc_id, text)
    later = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(doc_id))
    return docs.join(later, doc_id, "left_anti").dropDuplicates([doc_id, text]).select(docs.columns)
