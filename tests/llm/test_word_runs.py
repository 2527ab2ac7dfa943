"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from buzzwatch.llm.word_runs import word_runs


def all_runs(words):
    """Every run by start and period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(word for i, word in enumerate(words) if i not in repeated)


def check(docs):
    found = word_runs(docs).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        runs, text = expected(texts[row.doc_id])
        assert [tuple(run) for run in row.runs] == runs
        assert (row.collapsed, row.collapsed_sha256) == (text, sha256(text.encode()).hexdigest())


def test_random_texts(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(1500):
        words = [str(rng.randrange(rng.choice((1, 2, 3, 6)))) for _ in range(rng.randrange(60))]
        cut, unit = rng.randrange(len(words) + 1), words[:rng.randrange(1, 9)]
        texts.append(" ".join(words[:cut] + (unit * 50)[:rng.randrange(50)] + words[cut:]))
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))


def test_long_repetitions(spark):
    phrase = " ".join(f"w{i}" for i in range(4000))
    texts = ["a " * 50_000, "a b " * 30_000 + "a", f"start {phrase} {phrase} {phrase} {phrase} end"]
    found = word_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: [tuple(run) for run in row.runs] for row in found} == {
        0: [(0, 50_000, 1)], 1: [(0, 60_001, 2)], 2: [(1, 16_000, 4000)]}


def test_odd_documents(odd_documents):
    short = odd_documents.where("doc_id IS NOT NULL AND (text IS NULL OR length(text) < 50000)")
    check(short.dropDuplicates(["doc_id"]))
    assert word_runs(odd_documents).count() == odd_documents.count()


def test_no_documents(no_documents):
    assert word_runs(no_documents).collect() == []
