"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that letters of other alphabets and digits in the
place of letters don't hide a word. An Aho-Corasick automaton then finds all
words of the lexicon in one pass. Phrases in which such a word is harmless are
exceptions: they stand in the same automaton and cancel the word's weight. The
total weight and its share of the text's length give the score.

Lexicon, exceptions and the last step are learned from a bounded sample of
labelled texts. Where the sample holds a smaller part of the clean texts than of
the toxic ones, or the other way round, the last step weights them accordingly,
so scores follow the shares among all labelled texts.

Defined cases: null and empty texts have no weight, like clean ones. Repeated
documents get equal scores. If no text is labelled toxic, the lexicon is empty
and all scores are 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import chunks, stored

# Labelled texts of either kind to learn from, at most.
SAMPLE = 5000
# Words of the lexicon and exceptions, at most, and texts that a word or phrase must occur in.
LEXICON, EXCEPTIONS, MIN_TEXTS = 1000, 1000, 4
# How many times more often a word of the lexicon occurs in toxic texts.
MIN_RATIO = 4.0

# Letters that look like a Latin one, and the digits that replace letters.
CYRILLIC = ("абвгдеікмнорстухѕјԁһ", "a6brдeikmhopctyxsjdh")
GREEK = ("αβεηικνορτυχω", "abenikvoptuxw")
DIGITS = ("01345789", "oieastbg")
# Both "l" and "i" are written as "1", so they count as one letter.
_FOLD = str.maketrans({**dict(zip(*CYRILLIC, strict=True)), **dict(zip(*GREEK, strict=True)),
                       **dict(zip(*DIGITS, strict=True)), "l": "i",
                       **{0xFF41 + i: chr(0x61 + i) if i != 11 else "i" for i in range(26)},
                       "​": None, "‌": None, "‍": None, "\xad": None})
_TERM = re.compile(r"[^\W_]+")


def fold(text: str | None) -> str:
    """The text as terms with a space on either side of each."""
    return f" {' '.join(_TERM.findall((text or '').lower().translate(_FOLD)))} "


@dataclass
class Toxicity:
    """The learned lexicon: weights by term, exceptions by phrase, and the weights of the last step."""

    weights: dict[str, float]
    exceptions: dict[str, float] = field(default_factory=dict)
    final: tuple[float, float, float] = (0.0, 0.0, 0.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def matches(self, folded: str) -> Iterator[tuple[int, float]]:
        """The last position and the weight of each term and exception."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase, weight in {**self.weights, **self.exceptions}.items():
                self._automaton.add_word(f" {phrase} ", weight)
            self._automaton.make_automaton()
        return self._automaton.iter(folded)

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight of what was found, by itself and as a share of the length, on logarithmic scales."""
        if not self.weights or not text:
            return 0.0, 0.0
        folded = fold(text)
        total = max(0.0, sum(weight for _, weight in self.matches(folded)))
        return math.log1p(total), math.log1p(100 * total / max(folded.count(" ") - 1, 1))

    def score(self, text: str | None) -> float:
        if not self.weights:
            return 0.0
        total, share = self.features(text)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.final[0] + self.final[1] * total + self.final[2] * share))))


def _term_counts(batches: Iterable[pa.RecordBatch], terms_of) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each term."""
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for toxic, texts in chunks(batches):
        for label, text in zip(toxic, texts, strict=True):
            seen[label].update(set(terms_of(fold(text))))
    terms = list(seen[0].keys() | seen[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([seen[1][t] for t in terms], pa.int64()),
                                      pa.array([seen[0][t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])


def _counted(sample: DataFrame, terms_of) -> DataFrame:
    return (sample.mapInArrow(lambda batches: _term_counts(batches, terms_of), "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> Toxicity:
    """Learn from documents with a row (``doc_id``, ``toxic``) in ``labels``, at most ``sample`` of either kind."""
    known = labels.select(F.col(doc_id), F.col("toxic").cast("int").alias("toxic")).where(F.col(doc_id).isNotNull())
    counts = known.where("toxic IN (0, 1)").groupBy("toxic").agg(F.count("*").alias("n"))
    labelled = {r["toxic"]: r["n"] for r in counts.collect()}
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64(F.lit("toxicity"), doc_id), doc_id).limit(sample)
             for kind in (0, 1)]
    # Bounded by the sample: an id and a label for each text.
    chosen = F.broadcast(drawn[0].unionAll(drawn[1]))
    texts = stored(docs.select(doc_id, F.col(text).alias("text")).join(chosen, doc_id).select("toxic", "text"), "labelled")
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Toxicity({})
    share = {kind: F.col(name) + 0.5 for kind, name in ((0, "clean"), (1, "toxic"))}
    ratio = (share[1] / (sizes[1] + 1)) / (share[0] / (sizes[0] + 1))
    terms = (_counted(texts, str.split).where((F.col("toxic") >= MIN_TEXTS) & (ratio >= MIN_RATIO))
             .select("term", F.log(ratio).alias("weight"), "toxic")
             .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term").limit(LEXICON).collect())
    found = Toxicity({r["term"]: r["weight"] for r in terms})
    found.exceptions = _exceptions(texts, found, ratio)
    return _fitted(texts, found, {kind: max(1.0, n / sample) for kind, n in labelled.items()})


def _exceptions(texts: DataFrame, found: Toxicity, ratio: Column) -> dict[str, float]:
    """Phrases of a lexicon word and a neighbour that occur in clean texts instead; each takes back the word's weight."""
    weights = found.weights

    def phrases(folded: str) -> Iterator[str]:
        terms = folded.split()
        for i, term in enumerate(terms):
            if term in weights:
                yield from (" ".join(terms[a:b]) for a, b in ((i - 1, i + 1), (i, i + 2)) if a >= 0 and b <= len(terms))

    rows = (_counted(texts, phrases).where((F.col("clean") >= MIN_TEXTS) & (ratio <= 1 / MIN_RATIO))
            .orderBy(F.desc("clean"), "term").limit(EXCEPTIONS).collect())
    return {r["term"]: -max(weights.get(t, 0.0) for t in r["term"].split()) for r in rows}


def _fitted(texts: DataFrame, found: Toxicity, stands_for: dict[int, float]) -> Toxicity:
    """Fit the last step, a logistic regression on the two features, to the sample.

    A text of either kind counts as often as the number of labelled texts that it stands for.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, bodies in chunks(batches):
            total, share = zip(*(found.features(b) for b in bodies), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int32()), pa.array(total), pa.array(share)],
                                             names=["toxic", "total", "share"])

    rows = texts.mapInArrow(measure, "toxic int, total double, share double").toArrow()
    y = rows["toxic"].to_numpy().astype(float)
    x = np.column_stack([np.ones(len(y)), rows["total"].to_numpy(), rows["share"].to_numpy()])
    weight = np.where(y == 1, stands_for[1], stands_for[0])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        beta += np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 1e-2 * beta)
    found.final = tuple(beta.tolist())
    return found


def score(text: Column, model: Toxicity) -> Column:
    """Toxicity from 0 to 1."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return scores(text)
