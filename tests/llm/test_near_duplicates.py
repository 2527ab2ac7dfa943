"""Near duplicates and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from buzzwatch.llm import near_duplicates
from buzzwatch.llm.components import components


def brute_components(nodes, linked):
    """The smallest node that each one reaches."""
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {n: root(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = [(i, shingles(text)) for i, text in rows if i is not None]
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[k + 1:]
             if x and 100 * len(x & y) >= 85 * len(x | y)]
    found = brute_components([i for i, _ in sets], links)
    return {(i, len(s), found[i]) for i, s in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((6, 40, 150, 400)))]
        texts += [edited(rng, base, rng.choice((0, 1, 2, 3, 6))) for _ in range(12)]
    # Copies that are similar to one text only, and a passage that many texts share.
    hub = [f"h{i}" for i in range(300)]
    texts += [" ".join(hub), *(edited(rng, hub, 4) for _ in range(60))]
    shared = " ".join(f"p{i}" for i in range(60))
    texts += [f"{shared} {' '.join(f'q{rng.randrange(10 ** 6)}' for _ in range(25))}" for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = near_duplicates.near_duplicates(docs)
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_no_link_is_lost_to_a_sketch(spark):
    # Pairs of 50 shingles each, 46 of them shared: a similarity of 0.852.
    texts = []
    for i in range(1000):
        words = [f"w{i}x{k}" for k in range(54)]
        texts += [" ".join(words), " ".join(words[:-4] + ["other"] * 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(2000)}


def test_large_buckets_are_compared_in_slices(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE", 8)
    rng = random.Random(5)
    hub = [f"h{i}" for i in range(200)]
    rows = list(enumerate([*(edited(rng, hub, 3) for _ in range(80)), " ".join(hub)]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_odd_documents(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = {tuple(r) for r in near_duplicates.near_duplicates(odd_documents).where("doc_id IS NOT NULL").collect()}
    assert found == expected(rows)


def test_no_documents(no_documents):
    assert near_duplicates.near_duplicates(no_documents).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    ids = list(range(400))
    rng.shuffle(ids)
    links = [(ids[i], ids[i + 1]) for i in range(150)] + [(ids[200], ids[i]) for i in range(201, 300)]
    links += [(5, 5), links[0], links[0][::-1]]
    found = components(spark.createDataFrame(links, "a long, b long"))
    linked = {x for a, b in links if a != b for x in (a, b)}
    wanted = {(n, c) for n, c in brute_components(range(400), links).items() if n in linked and n != c}
    assert {tuple(r) for r in found.collect()} == wanted


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_similar_texts_without_links_give_no_pairs(spark):
    # Each text keeps about two thirds of a common one's shingles, so no two of them reach the limit.
    rng = random.Random(9)
    base = [f"b{i}" for i in range(120)]
    texts = [" ".join([*base, *(f"x{rng.randrange(10 ** 9)}" for _ in range(30))]) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signed = near_duplicates.signatures(docs, near_duplicates.band_count(0.85)).withColumnRenamed("doc_id", "id")
    sets = near_duplicates._sets(docs)
    buckets = signed.selectExpr("id", "posexplode(bands) AS (band, bucket)")
    members = near_duplicates._members(buckets, signed, None, True)
    assert near_duplicates._by_place(members, lambda rows: near_duplicates._undecided(rows, 0.85),
                                     "place long, id long, component long").count() > 1500
    assert near_duplicates._remaining(members, sets, 0.85).count() == 0


def test_links_join_what_all_links_join():
    linked = np.zeros((7, 7), bool)
    for i, j in ((0, 3), (3, 5), (0, 5), (1, 2), (2, 6)):
        linked[i, j] = linked[j, i] = True
    joined = brute_components(range(7), zip(*near_duplicates._joining(linked), strict=True))
    assert joined == {0: 0, 3: 0, 5: 0, 1: 1, 2: 1, 6: 1, 4: 4}
    assert len(near_duplicates._joining(linked)[0]) == 4


def test_rows_with_given_ids_are_found_without_a_shuffle_of_texts(spark):
    rng = random.Random(3)
    ids = [-(1 << 63), -65, -64, -1, 0, 63, 64, (1 << 63) - 1, *(rng.randrange(-5000, 5000) for _ in range(500))]
    docs = spark.createDataFrame([(i, "text") for i in [*ids, *range(-5000, 5000, 7)]], "id long, text string")
    found = near_duplicates._with_ids(docs, spark.createDataFrame([(i,) for i in set(ids)], "id long"))
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in docs.collect() if r.id in set(ids))
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
