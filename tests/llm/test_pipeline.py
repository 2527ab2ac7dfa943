"""The whole pipeline over odd and invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def staged(spark, docs):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(corpus_pipeline.stored(stage(spark, results[-1], ""), "pipeline"))
    return results


def test_decisions_take_effect(spark):
    rng = random.Random(2)

    def text(n=120):
        return " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.choice("abcdefgh")) + rng.choice("xyzuvw")
                        for _ in range(n))

    copied = text()
    # The address is made up for the test.
    rows = [(i, f"{text()} write to jane{i}@example.org today", "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(100, copied, "en", "s0", 1), (101, copied, "en", "s1", 1), (102, "too short", "en", "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    good, single, redacted, mixed, encoded = staged(spark, docs)[1:]
    assert {r.doc_id for r in good.collect()} == {*range(30), 100, 101}
    assert {r.doc_id for r in single.collect()} == {*range(30), 100}
    assert all("@" not in r.text and r.n_chars == len(r.text) for r in redacted.collect())
    assert all("[email]" in r.text for r in redacted.where("doc_id < 100").collect())
    assert mixed.columns == docs.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert abs(words - 1.5 * sum(len(r.text.split()) for r in redacted.collect())) <= 3
    assert sorted((r.doc_id, r.text) for r in encoded.collect()) == sorted((r.doc_id, r.text) for r in mixed.collect())


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    def copies(name, changed):
        """Two texts of 100 shingles, of which the last ones differ."""
        words = [f"{name}{i}" for i in range(104)]
        return [" ".join(words), " ".join(words[:-changed] + [f"new{w}" for w in words[-changed:]])]

    # Similarities of 89/111 = 0.802 and 88/112 = 0.786.
    texts = [text for i in range(20) for text in copies(f"near{i}x", 11)] + copies("far", 12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {*range(0, 40, 2), 40, 41}


def test_odd_and_no_documents(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        results = staged(spark, docs)
        assert all(r.columns == docs.columns for r in results[:-1])
        assert results[-1].count() == results[-2].count()
