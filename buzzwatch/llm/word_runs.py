"""Periodic runs of words, found with an enhanced suffix array, and texts without their repetitions.

A run is a stretch of consecutive words that repeats with a smallest period q
(words q apart are equal), is at least 6 words and 4 periods long, and can't be
extended by a neighbouring word.

1. Any five words of a run occur twice in its text. Only stretches in which all
   do are looked at any further; in ordinary texts there are few.
2. A suffix array with its inverse and the lengths of common prefixes (LCP) is
   built for all stretches of a batch at once.
3. In an LCP interval of depth d, the suffixes i and i + d of different children
   mark a square, a sequence of d words that occurs twice in a row, whose next
   word ends the repetition. Looking up i + d and i - d for the suffixes of the
   smaller child finds every such square, in n log n steps.
4. Squares are rotated to the left as long as the words allow it, and those that
   belong to the same stretch are merged into the run with the smallest period.

Defined cases: a null or empty text has no runs. Repeated rows each get their
result. Very long texts are read whole; memory grows with the longest one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import chunks

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words that must occur twice wherever there is a run.
WINDOW = 5

RUN = "start: bigint, length: bigint, period: bigint"


def _repeated_windows(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which positions start five words that occur twice in their document; a few others may be among them."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return np.zeros(0, np.int64)
    keys = doc[:n].astype(np.uint64)
    for i in range(WINDOW):
        keys = (keys ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return np.flatnonzero(repeated & (doc[:n] == doc[WINDOW - 1:]))


def suffix_array(words: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of many strings in order, their ranks, and the common prefix of each with the one before.

    ``words`` holds the strings one after the other, and ``string`` the number
    of each word's string. Suffixes of a string are ordered among themselves; a
    string's end comes before every word. Prefixes are compared by doubling, and
    only suffixes that still have an equal are sorted again.
    """
    n = len(words)
    order = np.lexsort((words, string))
    new = np.ones(n, bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (string[order][1:] != string[order][:-1])
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    levels, step = [rank[:n].copy()], 1
    while not new.all():
        open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
        open_suffixes = order[open_places]
        after = np.minimum(open_suffixes + step, n)
        following = np.where(string[np.minimum(after, n - 1)] == string[open_suffixes], rank[after], -1)
        first = rank[open_suffixes]
        by = np.lexsort((following, first))
        order[open_places] = open_suffixes[by]
        first, following = first[by], following[by]
        split = (first[1:] != first[:-1]) | (following[1:] != following[:-1])
        new[open_places[1:][split]] = True
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        levels.append(rank[:n].copy())
        step *= 2
    # Neighbours share a prefix of 2 ** level words where their ranks at that level are equal.
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = (left < n) & (right < n)
        equal = np.flatnonzero(inside)
        equal = equal[levels[level][left[equal]] == levels[level][right[equal]]]
        for moved in (left, right):
            moved[equal] += 1 << level
        common[equal + 1] += 1 << level
    return order, rank[:n], common


def _smaller_before(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the last one before with a common prefix that is not longer, and the next one with a shorter one."""
    values = common.tolist()
    before, after, waiting = [0] * len(values), [len(values)] * len(values), []
    for place, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            after[waiting.pop()] = place
        before[place] = waiting[-1] if waiting else 0
        waiting.append(place)
    return np.array(before), np.array(after)


def squares(words: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares that the next word doesn't continue."""
    order, rank, common = suffix_array(words, string)
    n = len(words)
    before, after = _smaller_before(common)
    # Each place with a common prefix parts the suffixes around it into two children.
    at = np.flatnonzero(common)
    low, high, depth = before[at], after[at], common[at]
    left_is_smaller = at - low <= high - at
    first = np.where(left_is_smaller, low, at)
    size = np.where(left_is_smaller, at - low, high - at)
    other, end = np.where(left_is_smaller, at, low), np.where(left_is_smaller, high, at)
    found = []
    for part in np.array_split(np.arange(len(at)), max(1, int(size.sum()) // 4_000_000)):
        node = np.repeat(part, size[part])
        within = np.arange(len(node)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix = order[first[node] + within]
        for partner in (suffix + depth[node], suffix - depth[node]):
            valid = np.flatnonzero((partner >= 0) & (partner < n))
            place = rank[partner[valid]]
            valid = valid[(place >= other[node[valid]]) & (place < end[node[valid]])]
            found.append((np.minimum(suffix[valid], partner[valid]), depth[node[valid]]))
    starts, periods = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, periods


def _rotated(words: np.ndarray, first: int, start: int, period: int) -> int:
    """The start of the repetition that a square belongs to; ``first`` is that of its string."""
    size = 64
    while start > first:
        size = min(size, start - first)
        differ = np.flatnonzero(words[start - size:start] != words[start - size + period:start + period])
        if len(differ):
            return start - size + int(differ[-1]) + 1
        start, size = start - size, 2 * size
    return start


def find_runs(words: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The runs of many documents: document, first word (a position in ``words``), length and period.

    ``words`` holds the numbers of the documents' words one after the other,
    and ``doc`` the number of each word's document.
    """
    windows = _repeated_windows(words, doc)
    if not len(windows):
        return []
    # Stretches of windows that follow one another, with the words that they cover.
    cuts = np.flatnonzero((np.diff(windows) > 1) | (np.diff(doc[windows]) > 0)) + 1
    starts = windows[np.append(0, cuts)]
    ends = windows[np.append(cuts - 1, len(windows) - 1)] + WINDOW
    long_enough = ends - starts >= LEAST_WORDS
    starts, sizes = starts[long_enough], (ends - starts)[long_enough]
    if not len(starts):
        return []
    begins = np.cumsum(sizes) - sizes
    string = np.repeat(np.arange(len(starts)), sizes)
    positions = np.arange(len(string)) - begins[string] + starts[string]
    text = words[positions]
    at, period = squares(text, string)
    # A run of four periods or more also holds the square two periods before.
    first = begins[string[at]]
    enough = at - np.maximum(2 * period, LEAST_WORDS - 2 * period) >= first
    at, period = at[enough], period[enough]
    enough = (text[at - 1] == text[at - 1 + period]) & (text[at - 2 * period] == text[at - period])
    at, period = at[enough], period[enough]
    runs, known = [], defaultdict(list)
    for i in np.lexsort((period, at + 2 * period)).tolist():
        square, q = int(at[i]), int(period[i])
        end = square + 2 * q
        if any(q % smaller == 0 and start <= square for start, smaller in known[end]):
            continue
        start = _rotated(text, int(begins[string[square]]), square, q)
        known[end].append((start, q))
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
            place = int(positions[start])
            runs.append((int(doc[place]), place, end - start, q))
    return sorted(runs, key=lambda run: (run[0], run[1], run[3]))


def _texts_with_runs(texts: list[str | None]) -> Iterator[tuple[list[bytes], list[dict[str, int]]]]:
    """The words and the runs of each text."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    # Bytes split at the same six characters as words do.
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split])
    codes = np.fromiter((numbers[word] for words in split for word in words), np.int64, int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    found = defaultdict(list)
    for doc, start, length, period in find_runs(codes, np.repeat(np.arange(len(split)), sizes)):
        found[doc].append({"start": start - int(begins[doc]), "length": length, "period": period})
    for doc, words in enumerate(split):
        yield words, found[doc]


def collapsed(words: list[bytes], runs: list[dict[str, int]]) -> bytes:
    """The text with one period left of each run, its words joined by one space."""
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """For each document: ``doc_id``, its ``runs`` by start and period, and the text without their repetitions.

    Runs are structs of ``start`` (a word's number, from 0), ``length`` and
    ``period``, all in words. The column ``collapsed`` holds the text, and
    ``collapsed_sha256`` its digest; without ``with_text`` the text is null.
    """
    schema = pa.schema([("doc_id", pa.int64()),
                        ("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                        ("collapsed", pa.string()), ("collapsed_sha256", pa.string())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            rows = []
            for i, (words, runs) in zip(ids, _texts_with_runs(texts), strict=True):
                left = collapsed(words, runs)
                rows.append({"doc_id": i, "runs": runs, "collapsed": left if with_text else None,
                             "collapsed_sha256": sha256(left).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        find, f"doc_id long, runs array<struct<{RUN}>>, collapsed string, collapsed_sha256 string")
