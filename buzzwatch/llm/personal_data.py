"""Personal data in texts: fixed patterns, and a conditional random field for the forms that they miss.

The patterns find e-mail addresses, IPv4 addresses, payment card and
international phone numbers. A linear-chain conditional random field (CRF) adds
spans in other forms, such as national phone numbers, disguised addresses, IPv6
and secrets. It reads the shapes of words, learns from a small labelled table
and is decoded by Viterbi for many stretches of text at once. A stretch reaches
from three words before to three words after words with a digit, an "@" or one
of its disguises, such as "(at)" and "[dot]"; words elsewhere are never personal
data to it.

Spans are (kind, start, end) in code points, the end exclusive. Spans of the
CRF that overlap one of a pattern, or have too few digits, are dropped.

Defined cases: null and empty texts have no spans. Repeated documents get equal
spans. An empty table gives an empty result. All steps take time in proportion
to the length of a text; very long ones are decoded piece by piece.
"""

from __future__ import annotations

import itertools
import re
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from buzzwatch.llm.personal_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[int, int, int]  # start, kind, end
# Texts that a task works on at a time.
TEXTS = 500

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
# The possessive repetition keeps no way back, which would take memory for each digit of a long table.
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterable[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_card(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_ip(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.split("."))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if 14 <= m.end() - m.start() < 2 * 19 and _is_card(_NO_DIGIT.sub("", m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


# ------------------------------------------------------------------- CRF

_WORD = re.compile(r"\S+")
# Starts with a set of characters, for which searches are fast.
_TRIGGER = re.compile(r"[0-9@(\[](?:(?<=[0-9@])|(?i:at|dot)[)\]])")
_DISGUISE = re.compile(r"[(\[](at|dot)[)\]]", re.IGNORECASE)
REACH = 3
# Words that are decoded at a time.
CELLS = 1 << 14
# Rows of the weight table; features are hashed into them.
ROWS = 1 << 12
TAGS = ("", *KINDS)
_OUTSIDE = ' .,;:!?"\'()[]{}<>=|'
_SHAPE = str.maketrans({**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"},
                        **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}})
_RUNS = re.compile(r"(.)\1+")


def _row(feature: str) -> int:
    value = 0
    for byte in feature.encode():
        value = (value * 31 + byte) & 0xFFFFFFFF
    return (value * 0x9E3779B1 >> 12) % ROWS


@lru_cache(100_000)
def _features(shape: str, cue: str) -> tuple[int, ...]:
    """Rows of a word's features: its shape with and without lengths, runs, size, digits and marks, and cue words."""
    digits, size = shape.count("0"), len(shape)
    mixed = sum(c in shape for c in "0aA")
    runs = _RUNS.sub(r"\1", shape)
    return tuple(map(_row, (f"shape {runs[:24]}", f"exact {shape[:24]}", f"runs {size >= 16} {min(len(runs), 12) // 4}",
                            f"size {min(size, 40).bit_length()} {min(digits, 20)}",
                            f"long {size >= 16} {mixed}", f"marks {''.join(sorted(set(shape) - set('0aA')))[:8]}",
                            f"cue {cue}")))


def _word_features(word: str) -> tuple[int, ...]:
    plain = _DISGUISE.sub(lambda m: ("@" if len(m[1]) == 2 else ".") * len(m[0]), word).strip(_OUTSIDE)
    return _features(plain[:64].translate(_SHAPE), plain.lower() if plain.isalpha() and len(plain) < 12 else "")


N_FEATURES = len(_word_features("x"))


def _matrix(sentences: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The feature rows of sentences of different lengths, and the lengths."""
    lengths = np.array([len(s) for s in sentences])
    rows = np.zeros((len(sentences), lengths.max(), N_FEATURES), np.int32)
    for i, sentence in enumerate(sentences):
        rows[i, :len(sentence)] = [_word_features(word) for word in sentence]
    return rows, lengths


def _total(scores: np.ndarray) -> np.ndarray:
    """The logarithm of the sum of exponentials over the second axis."""
    most = scores.max(axis=1)
    return most + np.log(np.exp(scores - most[:, None]).sum(axis=1))


def parse_examples(lines: Iterable[str]) -> tuple[list[list[str]], list[list[int]]]:
    """The words and tags of labelled lines."""
    sentences, tags = [], []
    for line in lines:
        words, labels = [], []
        for kind, labelled, plain in re.findall(r"\{(\w+)\|([^}]*)\}|([^{]+)", line):
            new = (labelled or plain).split()
            if labelled and words and not line[line.index("{" + kind + "|" + labelled) - 1].isspace():
                new[0] = words.pop() + new[0]
                labels.pop()
            words += new
            labels += [TAGS.index(kind)] * len(new)
        sentences.append(words)
        tags.append(labels)
    return sentences, tags


def train(lines: Iterable[str] = tuple(EXAMPLES), steps: int = 300, decay: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features by tag and of pairs of tags, by gradient steps on the penalised likelihood."""
    sentences, tags = parse_examples(lines)
    rows, lengths = _matrix(sentences)
    n, longest = rows.shape[:2]
    k = len(TAGS)
    gold = np.zeros((n, longest), int)
    for i, labels in enumerate(tags):
        gold[i, :len(labels)] = labels
    inside = np.arange(longest) < lengths[:, None]
    weights, pairs = np.zeros((ROWS, k)), np.zeros((k, k))
    moments = [np.zeros_like(weights), np.zeros_like(pairs)]
    for _ in range(steps):
        emitted = weights[rows].sum(axis=2)
        ahead, behind = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        ahead[:, 0] = emitted[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(inside[:, t, None], _total(ahead[:, t - 1, :, None] + pairs) + emitted[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = _total((emitted[:, t + 1] + behind[:, t + 1])[:, :, None] + pairs.T)
            behind[:, t] = np.where(inside[:, t + 1, None], step, 0)
        whole = _total(ahead[:, -1])[:, None, None]
        single = np.exp(ahead + behind - whole) * inside[:, :, None]
        joint = np.exp(ahead[:, :-1, :, None] + pairs + (emitted + behind)[:, 1:, None, :] - whole[..., None])
        joint *= inside[:, 1:, None, None]
        wrong = np.eye(k)[gold] * inside[:, :, None] - single
        slope = [np.zeros_like(weights), -joint.sum(axis=(0, 1))]
        np.add.at(slope[0], rows, np.broadcast_to(wrong[:, :, None], (*rows.shape, k)))
        np.add.at(slope[1], (gold[:, :-1][inside[:, 1:]], gold[:, 1:][inside[:, 1:]]), 1)
        for value, gradient, moment in zip((weights, pairs), slope, moments, strict=True):
            gradient -= decay * value
            moment += gradient ** 2
            value += 0.3 * gradient / np.sqrt(moment + 1e-8)
    return weights, pairs


class Stretch(Sequence[str]):
    """Consecutive words of a text, which are only cut out of it where they are asked for."""

    def __init__(self, text: str, places: array):
        self.text, self.places = text, places

    def __len__(self) -> int:
        return len(self.places) // 2

    def __getitem__(self, part: slice) -> list[str]:
        first, last, _ = part.indices(len(self))
        return [self.text[a:b] for a, b in itertools.batched(self.places[2 * first:2 * last], 2)]


def viterbi(weights: np.ndarray, pairs: np.ndarray, sentences: Sequence[Sequence[str]]) -> list[np.ndarray]:
    """The best tags of each sentence.

    Sentences of similar lengths are decoded together, as many as fit in a
    table of CELLS words; a longer sentence goes through it piece by piece.
    """
    best: list[np.ndarray] = [np.zeros(0, np.int8)] * len(sentences)
    order = sorted((i for i in range(len(sentences)) if len(sentences[i])), key=lambda i: len(sentences[i]))
    while order:
        longest = len(sentences[order[-1]])
        group = order[-max(1, CELLS // longest):]
        del order[-len(group):]
        lengths = np.array([len(sentences[i]) for i in group])
        back = np.empty((longest, len(group), len(TAGS)), np.int8)
        score = np.zeros((len(group), len(TAGS)))
        for start in range(0, longest, CELLS):
            rows, _ = _matrix([sentences[i][start:start + CELLS] for i in group])
            emitted = weights[rows].sum(axis=2)
            for t in range(start, start + emitted.shape[1]):
                ways = score[:, :, None] + (pairs if t else 0)
                inside = (t < lengths)[:, None]
                back[t] = np.where(inside, ways.argmax(axis=1), np.arange(len(TAGS)))
                score = np.where(inside, ways.max(axis=1) + emitted[:, t - start], score)
        tags = np.zeros((longest, len(group)), np.int8)
        tags[-1] = score.argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            tags[t - 1] = back[t, np.arange(len(group)), tags[t]]
        for i, column, length in zip(group, range(len(group)), lengths.tolist(), strict=True):
            best[i] = tags[:length, column]
    return best


def _stretches(text: str) -> list[Stretch]:
    """The stretches around words with a digit, an "@" or a disguise of it."""
    found: list[Stretch] = []
    done = 0
    while (trigger := _TRIGGER.search(text, done)) is not None:
        start = trigger.start()
        words = []
        begin = start
        for _ in range(REACH + 1):
            while begin > done and not text[begin - 1].isspace():
                begin -= 1
            words.append(begin)
            while begin > done and text[begin - 1].isspace():
                begin -= 1
            if begin <= done:
                break
        places, left = array("q"), REACH + 1
        for word in _WORD.finditer(text, min(words)):
            places.extend(word.span())
            left = REACH + 1 if _TRIGGER.search(text, *word.span()) else left - (word.end() > start)
            if not left:
                break
        found.append(Stretch(text, places))
        done = places[-1]
    return found


def _accepted(kind: int, words: str) -> bool:
    digits = len(_NO_DIGIT.sub("", words))
    return {"phone": 7 <= digits <= 15, "secret": len(words) >= 16 and digits >= 2, "ip": words.count(":") >= 2,
            "email": len(words) >= 6, "card": False}[KINDS[kind]]


def find_spans(texts: Sequence[str | None], weights: np.ndarray, pairs: np.ndarray) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns, and all spans."""
    texts = [text or "" for text in texts]
    base = [pattern_spans(text) for text in texts]
    places = [(i, stretch) for i, text in enumerate(texts) for stretch in _stretches(text)]
    tagged = viterbi(weights, pairs, [stretch for _, stretch in places])
    more: list[list[Span]] = [[] for _ in texts]
    for (i, stretch), tags in zip(places, tagged, strict=True):
        for first in np.flatnonzero(tags * (np.diff(tags, prepend=0) != 0)).tolist():
            last = first
            while last + 1 < len(tags) and tags[last + 1] == tags[first]:
                last += 1
            start, end = stretch.places[2 * first], stretch.places[2 * last + 1]
            words = texts[i][start:end]
            start, end = end - len(words.lstrip(_OUTSIDE)), start + len(words.rstrip(_OUTSIDE))
            more[i].append((start, int(tags[first]) - 1, end))
    result = []
    for text, own, extra in zip(texts, base, more, strict=True):
        covered = sorted((a, b) for a, _, b in own)
        ends = np.maximum.accumulate([b for _, b in covered]) if covered else []
        kept = []
        for start, kind, end in extra:
            before = np.searchsorted([a for a, _ in covered], end) if covered else 0
            if _accepted(kind, text[start:end]) and not (before and ends[before - 1] > start):
                kept.append((start, kind, end))
        result.append((own, sorted(own + kept)))
    return result


def spans(text: Column, lines: Iterable[str] = tuple(EXAMPLES)) -> Column:
    """A struct of the spans of the patterns (``base``) and all spans (``all``)."""
    weights, pairs = train(lines)
    weights = weights.astype(np.float32)

    @F.arrow_udf(f"base {SPANS}, all {SPANS}")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        listed = [[], []]
        for start in range(0, len(texts), TEXTS):
            for found in find_spans(texts.slice(start, TEXTS).to_pylist(), weights, pairs):
                for into, own in zip(listed, found, strict=True):
                    into.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own])
        return pa.StructArray.from_arrays([pa.array(x, kind) for x in listed], ["base", "all"])

    return find(text)


def redact(text: Column, lines: Iterable[str] = tuple(EXAMPLES)) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    weights, pairs = train(lines)
    weights = weights.astype(np.float32)

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        result = []
        for start in range(0, len(texts), TEXTS):
            values = texts.slice(start, TEXTS).to_pylist()
            found = find_spans(values, weights, pairs)
            result += [replaced(value, own) if own else value for value, (_, own) in zip(values, found, strict=True)]
        return pa.array(result, pa.string())

    return replace(text)


def replaced(text: str, found: Iterable[Span]) -> str:
    parts, done = [], 0
    for start, kind, end in found:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
