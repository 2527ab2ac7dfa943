"""Quality rules, mixing and licences on small made-up documents."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from buzzwatch.llm import licence_texts, licences, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measurements_equal_brute_force(odd_documents):
    rows = quality.with_ledger(odd_documents, "ledger").select("text", "ledger.*").collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert {k: row[k] for k in measured(row.text)} == measured(row.text)


def test_policies_read_the_same_bits(spark, odd_documents):
    rng = random.Random(1)
    good = " ".join(f"word{rng.randrange(10 ** 6)}" for _ in range(80))
    texts = [good, good.upper(), good.replace(" ", " ## "), "short", "a b c " * 40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, ledger int")
    assert {r.doc_id for r in quality.keep_good(docs, "base").collect()} == {0, 1, 2}
    kept = quality.keep_good(docs, "v1")
    assert {r.doc_id for r in kept.collect()} == {0} and kept.columns == docs.columns
    ledger = quality.with_ledger(docs, "own").select("own.failures")
    counts = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality.ablation(ledger).collect()}
    assert counts["shouting"] == (1, 1) and counts["few_words"] == (1, 1) and counts["many_symbols"][0] == 1


def dealt_out(sizes, weights=mixing.WEIGHTS):
    """Deal the mix out by weight, again and again while a source has too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    limit = {s: 2.0 * sizes[s] for s in names}
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(limit[s] for s in full)
        open_ = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if share[s] > limit[s]}
        if not above:
            return {s: limit[s] if s in full else share[s] for s in names}
        full |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "d", None]), rng.randrange(0, 50)) for i in range(500)] + [(900, "z", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn(
        "order_key", mixing.order_key(F.col("doc_id")))
    found = mixing.mix(sized).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = dealt_out(dict(sizes))
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        assert r.passes * r.size + r.part <= 2 * r.size
        taken[r.source] += r.passes * r.size + r.part
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in targets)
    assert sorted(map(repr, mixing.mix(sized.repartition(7)).collect())) == sorted(map(repr, found))


def test_mixed_documents_keep_their_columns(odd_documents, no_documents):
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    words = sum(len(WORD.findall(r.text or "")) for r in odd_documents.collect())
    assert abs(sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) - 1.5 * words) <= 3
    assert mixing.mixed_documents(no_documents).collect() == []


def test_licences_by_canonical_text(spark, odd_documents):
    mit = licence_texts.TEXTS["MIT"]
    texts = [mit, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,"), mit + " and more",
             "A text.\nreleased under the MIT Licence", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan(docs).collect()}
    assert found == {0: ("MIT", []), 1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, [])}
    assert licences.scan(odd_documents).count() == odd_documents.count()


def test_licence_files_in_their_usual_form(spark):
    def file(name):
        return (Path(licence_texts.__file__).parent / "licence_files" / f"{name}.txt").read_text()

    # The owners are made up for the test.
    owner = "Copyright (c) 2020, Someone\nAll rights reserved."
    apache = file("Apache-2.0")
    texts = [(name, f"{title}\n\n{owner}\n\n{licence_texts.TEXTS[name]}\n") for name, title in (
        ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
        ("BSD-3-Clause", "BSD 3-Clause License"), ("Zlib", "zlib License"))]
    texts += [(name, file(name)) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")]
    texts += [("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Someone")),
              ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("Apache-2.0", " ".join(apache.split())),
              ("GPL-3.0", file("GPL-3.0").replace("https:", "http:")), (None, apache[:5000])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.licence for r in licences.scan(docs).collect()}
    assert found == {i: name for i, (name, _) in enumerate(texts)}


def test_licences_under_any_copyright_line_and_with_any_line_breaks(spark):
    # The owners are made up for the test.
    owners = ["Copyright The Example Authors", "Copyright Jane Doe and others.", "Portions copyright Example Ltd", "COPYRIGHT BY SOMEONE",
              "Copyright: Example Foundation", "(c) Someone", "\u00a9 2020 Someone", "Copyright 1999-2020, Someone", "Copyright (C) Someone"]
    texts = [("MIT", f"MIT License\n\n{owner}\n\n{licence_texts.TEXTS['MIT']}") for owner in owners]

    def broken(part, width):
        # Copyright lines end where they end.
        return part if re.search(r"(?i)copyright \(c\)|\(c\) \S*\d{4}|rights reserved|yyyy", part) else textwrap.fill(part, width, break_long_words=False)

    texts += [(name, "\n\n".join(broken(part, width) for part in text.split("\n\n")))
              for name, text in licence_texts.forms() for width in (31, 60, 77)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.licence for r in licences.scan(docs).collect()}
    assert {i: (found[i], name) for i, (name, _) in enumerate(texts) if found[i] != name} == {}


def test_licences_equal_a_plain_comparison(spark, odd_documents):
    def plain(text):
        return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()

    known = {plain(text): name for name, text in licence_texts.TEXTS.items()}
    docs = odd_documents.select("text").unionByName(
        spark.createDataFrame([(t,) for text in licence_texts.TEXTS.values() for t in (text, text.upper(), text[:-9], "x " + text)], "text string"))
    rows = licences.scan(docs, known_texts=list(licence_texts.TEXTS.items())).collect()
    assert [r.licence for r in rows] == [known.get(plain(r.text)) for r in rows]
    assert len({r.licence for r in rows}) == len(known) + 1
    assert licences.scan(docs.limit(0)).collect() == []
