"""Language identification by n-gram filters that answer for all languages at once.

Each language has a set of character n-grams that are typical of it. The sets
are stored in one bit-sliced Bloom filter: a slot holds a bit for each language,
an n-gram sets its language's bit in a few slots, and the bitwise "and" of an
n-gram's slots gives all languages that contain it. The n-grams of a text are
counted by language, the counts are corrected for the filter's false
positives, and the language with the largest share wins.

The filter is learned from a bounded sample of labelled texts. It has a fixed
size and is the only thing that travels to the tasks.

Defined cases: a null text and a text without a letter are ``und`` with score 0.
A text whose n-grams are in no language's set gets the language with the most
training texts, with score 0. If nothing is labelled, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzwatch.llm.common import chunks, stored

UNDETERMINED = "und"
# Labelled texts of each language that the filters are learned from, on average.
SAMPLE = 1500
# Typical n-grams of a language, n-gram lengths in bytes, slots of the filter and slots of an n-gram.
TYPICAL = 6000
LENGTHS = (3, 5)
SLOTS = 1 << 18
HASHES = 3
# Languages in one row of the filter.
BITS = 64

# ASCII characters other than letters count as one space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngrams(text: str) -> np.ndarray:
    """The hashes of a text's n-grams in order, with repeats."""
    plain = b" ".join([b"", *text.lower().encode().translate(_PLAIN).split(), b""])
    data = np.frombuffer(plain, np.uint8).astype(np.uint64)
    found = []
    for length in LENGTHS:
        grams = np.full(max(len(data) - length + 1, 0), length, np.uint64)
        for i in range(length):
            grams = (grams << np.uint64(8)) | data[i:i + len(grams)]
        found.append(grams)
    return np.concatenate(found)


def _slots(grams: np.ndarray, which: int) -> np.ndarray:
    return (grams * _FACTORS[which]) >> np.uint64(64 - SLOTS.bit_length() + 1)


@dataclass(frozen=True)
class Languages:
    """The learned filter, with a row of bitmasks for every 64 languages.

    ``false_rates`` says how often it names a language for an n-gram in no set.
    """

    names: list[str]
    filter: np.ndarray
    false_rates: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams = ngrams(text)
        slots = [_slots(grams, which) for which in range(HASHES)]
        found = []
        for row in self.filter:
            values, counts = np.unique(np.bitwise_and.reduce([row[s] for s in slots]), return_counts=True)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
            found.append(counts @ bits.astype(np.int64))
        named = np.concatenate(found)[:len(self.names)]
        hits = np.maximum(named - self.false_rates * len(grams), 0) / (1 - self.false_rates)
        # Squared, so that n-grams that languages have in common weigh less than the distance between them.
        best, total = int(np.argmax(hits)), float((hits ** 2).sum())
        return self.names[best], float(hits[best] ** 2 / total) if total else 0.0


def learn(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE,
          typical: int = TYPICAL) -> Languages:
    """Learn the filter from labelled texts, of which each language gives about ``sample``."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = sorted(((r["n"], r["name"]) for r in labelled.groupBy(F.col(lang).alias("name"))
                    .agg(F.count("*").alias("n")).collect()),
                   key=lambda x: (-x[0], x[1]))
    names = [name for _, name in sizes]
    if not names:
        return Languages([], np.zeros((0, SLOTS), np.uint64), np.zeros(0))

    def by_language(column: str, value: Callable[[int], float]) -> Column:
        """What the number of its texts gives for a language."""
        return F.element_at(F.create_map(*(F.lit(x) for n, name in sizes for x in (name, value(n)))), F.col(column))

    chance = by_language(lang, lambda n: min(1.0, sample / n))
    drawn = F.pmod(F.xxhash64(F.lit("language"), F.col(doc_id)), F.lit(1_000_000)) < chance * 1_000_000

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many texts of each language have an n-gram, by task."""
        seen: dict[str, list[np.ndarray]] = {}
        for langs, texts in chunks(batches):
            for name, body in zip(langs, texts, strict=True):
                seen.setdefault(name, []).append(np.unique(ngrams(body)))
        for name, found in seen.items():
            grams, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams.view(np.int64)),
                                              pa.array(counts)], names=["name", "gram", "n"])

    counts = (labelled.where(drawn).select(F.col(lang), F.col(text)).mapInArrow(count, "name string, gram long, n long")
              .groupBy("name", "gram").agg(F.sum("n").alias("n")))
    # An n-gram is typical of a language if a larger share of its texts has it than on average over all languages.
    shares = stored(counts.withColumn("share", F.col("n") * by_language("name", lambda n: 1.0 / min(n, sample))), "ngrams")
    means = shares.groupBy("gram").agg((F.sum("share") / len(names)).alias("mean"))
    scored = shares.join(means, "gram").withColumn("score", F.col("share") - F.col("mean") if len(names) > 1 else F.col("share"))
    best = Window.partitionBy("name").orderBy(F.desc("score"), "gram")
    top = (scored.where("score > 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= typical)
           .select("name", "gram").toArrow())
    number = {name: i for i, name in enumerate(names)}
    return build(names, top["gram"].to_numpy().view(np.uint64), np.array([number[x] for x in top["name"].to_pylist()], int))


def build(names: list[str], grams: np.ndarray, languages: np.ndarray) -> Languages:
    """Fill the filter with n-grams and the bits of their languages, which are given by number."""
    rows = np.zeros((-(-len(names) // BITS), SLOTS), np.uint64)
    bits = np.uint64(1) << (languages % BITS).astype(np.uint64)
    for which in range(HASHES):
        np.bitwise_or.at(rows, (languages // BITS, _slots(grams, which).astype(np.int64)), bits)
    filled = [np.count_nonzero(rows[i // BITS] & np.uint64(1 << i % BITS)) / SLOTS for i in range(len(names))]
    return Languages(names, rows, np.array(filled) ** HASHES)


def identify(text: Column, languages: Languages) -> Column:
    """A struct of the predicted language (``lang``) and its ``score`` from 0 to 1."""
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = zip(*(languages.predict(t.as_py()) for t in texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
