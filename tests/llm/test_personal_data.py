"""Decoding of long texts; all numbers and addresses are made up."""

from __future__ import annotations

import tracemalloc

import numpy as np

from buzzwatch.llm import personal_data


def test_pieces_give_the_tags_of_whole_sentences(monkeypatch):
    weights, pairs = personal_data.train(steps=30)
    sentence = "call 555 010 4477 or write to anna(at)example.org , key a8F3kQ9zLm2Xw7Rt5Vb1 thanks".split()
    sentences = [sentence * n for n in (1, 3, 20)] + [[], sentence[:2]]
    whole = personal_data.viterbi(weights, pairs, sentences)
    monkeypatch.setattr(personal_data, "CELLS", 7)
    pieces = personal_data.viterbi(weights, pairs, sentences)
    assert [len(tags) for tags in whole] == [len(s) for s in sentences] and whole[0].any()
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))


def test_a_long_table_of_numbers_takes_little_memory():
    weights, pairs = personal_data.train(steps=5)
    texts = [f"row {i} of 500" for i in range(500)]
    texts.insert(250, " ".join(str(i % 997) for i in range(100_000)))
    tracemalloc.start()
    found = personal_data.find_spans(texts, weights.astype(np.float32), pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 501
    assert peak < 30_000_000
