"""Learned operators on small made-up documents: languages, toxicity, personal data and embeddings."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from buzzwatch.llm import embedding_links, languages, personal_data, toxicity
from tests.llm.test_near_duplicates import brute_components

STEMS = {"aa": ["kor", "mun", "tal", "vek"], "bb": ["ish", "ole", "pra", "zun"], "cc": ["éta", "çor", "ûm", "lèn"]}


def sentences(rng, lang, n):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(spark, odd_documents, no_documents):
    rng = random.Random(8)
    rows = [(i, sentences(rng, lang, 30), lang) for i in range(240) for lang in [rng.choice(list(STEMS))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = languages.learn(docs.where("doc_id < 120"))
    found = docs.where("doc_id >= 120").select("lang", languages.identify(F.col("text"), learned).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 0.97 * len(found)
    odd = odd_documents.select("text", languages.identify(F.col("text"), learned).alias("f")).collect()
    for r in odd:
        assert 0 <= r.f.score <= 1
        assert (r.f.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert learned.predict("½ + ² = 3")[0] == "und"
    nothing = languages.learn(no_documents)
    assert {r[0] for r in odd_documents.select(languages.identify(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_more_languages_than_bits_in_a_mask(spark):
    rng = random.Random(6)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)] for _ in range(70)]
    rows = [(i, " ".join(rng.choices(words[i % 70], k=40)), f"l{i % 70}") for i in range(700)]
    learned = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(learned.names) == 70
    assert all(learned.predict(" ".join(rng.choices(own, k=40)))[0] == f"l{i}" for i, own in enumerate(words))


def test_toxicity_sees_through_disguises(spark, odd_documents, no_documents):
    rng = random.Random(9)
    plain = [f"word{c}{d}" for c in "abcdefgh" for d in "xyzuvw"]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=40)
        if toxic:
            words[rng.randrange(40)] = "grumblot"
        elif i % 20 == 1:
            words[5:7] = ["mild", "grumblot"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learned = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert "grumbiot" in learned.weights
    text = " ".join(plain[:30])
    assert learned.score(f"{text} GRUMBL0T") > 0.5 and learned.score(f"{text} grumblоt") > 0.5
    assert learned.score(f"{text} mild grumblot") < 0.5 and learned.score(text) < 0.5 and learned.score(None) < 0.5
    scores = odd_documents.select(toxicity.score(F.col("text"), learned)).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r[0] <= 1 for r in scores)
    assert toxicity.learn(docs, no_documents.select("doc_id", F.lit(1).alias("toxic"))).score("grumblot") == 0


def test_toxicity_follows_the_shares_of_all_labels(spark):
    # A word in all 60 toxic texts and in 60 of 540 clean ones.
    rng = random.Random(12)
    rows = [(i, " ".join([*rng.choices("abcdefgh", k=20), "grumblot" if i < 120 else "other"]), int(i < 60)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for sample in (1000, 60):
        learned = toxicity.learn(docs.drop("toxic"), docs.drop("text"), sample=sample)
        assert "grumbiot" in learned.weights
        assert abs(sum(learned.score(text) for _, text, _ in rows) / len(rows) - 0.1) < 0.04


# Patterns in their plain form; the library finds the same in linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_patterns_equal_their_plain_form():
    rng = random.Random(10)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "b@", "@", ".", "-", "_", " ", "+", "(", ")", "1", "25", "0.", "9.8.7.6", "+49 1234",
                                    "x@y.z", "é", "4111 1111 1111 1111", "300"], k=rng.randrange(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_the_field_adds_forms_and_leaves_numbers_alone(odd_documents):
    weights, pairs = personal_data.train()
    texts = ["please call (212) 555-0199 tomorrow", "the key = \"77de68daecd823babbb58edb1c8e14d7106e83bb\" was lost",
             "in 2004 we sold 120 of 300 boxes", "no numbers at all", "mail me@example.org or +1 (212) 555-0123", None]
    found = [[(personal_data.KINDS[k], (t or "")[a:b]) for a, k, b in own]
             for t, (_, own) in zip(texts, personal_data.find_spans(texts, weights, pairs), strict=True)]
    assert found == [[("phone", "212) 555-0199")],
                     [("secret", "77de68daecd823babbb58edb1c8e14d7106e83bb")], [], [],
                     [("email", "me@example.org"), ("phone", "+1 (212) 555-0123")], []]
    rows = odd_documents.select(personal_data.spans(F.col("text")).alias("s"), personal_data.redact(F.col("text"))).collect()
    assert len(rows) == odd_documents.count()


def test_disguised_addresses_in_texts_without_digits():
    weights, pairs = personal_data.train()
    # The addresses are made up for the test.
    addresses = ["jane.doe(at)example.org", "info[at]example.com", "sales(at)example(dot)net", "Office(AT)Example(DOT)com"]
    texts = [f"please write to {address} for details" for address in addresses] + ["we looked (at) the house [sic] again"]
    found = [[text[a:b] for a, _, b in own] for text, (_, own) in zip(texts, personal_data.find_spans(texts, weights, pairs),
                                                                        strict=True)]
    assert found == [*([a] for a in addresses), []]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 24))
    vectors = [(centres[i % 60] + rng.normal(size=24) * rng.choice([0.05, 0.2, 0.4])).astype(np.float32).tolist()
               for i in range(1500)]
    vectors += [vectors[3]] * 40 + [[0.0] * 24, None, [], [float("nan")] * 24, [None] * 24, vectors[5][:20]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in embedding_links.embedding_links(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, key string"), shard_size=500).collect()}
    usable = [i for i in range(1540)]
    x = np.array([vectors[i] for i in usable], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(found) == len(rows)
    counts = np.array([found[i].n_links for i in usable])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.95 * linked.sum()
    expected = brute_components(usable, np.argwhere(linked).tolist())
    assert sum(found[i].component_id == expected[i] for i in usable) >= 0.97 * len(usable)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(1540, len(rows)))


def test_no_embeddings(spark):
    assert embedding_links.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_audit_widens_the_beam_without_natural_links():
    rng = np.random.default_rng(3)
    vectors, queries = (embedding_links._unit(rng.normal(size=(n, 48))) for n in (3000, 200))
    assert not (queries @ vectors.T >= 0.9).any()
    good = embedding_links.build_graph(vectors)
    # Of each vector's links only two are left.
    poor = embedding_links.Graph(vectors, [np.where(np.arange(x.shape[1]) < 2, x, -1) for x in good.layers])
    assert embedding_links.audited_beam(good, queries, 0.9) == embedding_links.BEAM
    assert embedding_links.audited_beam(poor, queries, 0.9) > 4 * embedding_links.BEAM


def test_a_search_task_holds_one_graph_and_parts_of_other_shards(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    # Every vector has one changed copy, which may lie in any shard.
    vectors = np.concatenate([vectors, vectors * 2 + rng.normal(size=vectors.shape).astype(np.float32) * 0.02])
    rows = pa.RecordBatch.from_pydict({
        "id": range(1400), "weight": [1] * 1400, "embedding": pa.array(vectors.tolist(), pa.list_(pa.float32())), "shard": [0] * 1400})
    graph, *parts = embedding_links._build_shard([rows])
    assert [len(part["ids"][0].as_py()) // 8 for part in parts] == [1400 // embedding_links.PARTS] * embedding_links.PARTS
    found = [r["id"] for batch in embedding_links._compare_shards([graph, *parts], 0.9) for r in batch.to_pylist()]
    assert len(set(found)) >= 0.98 * 1400
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    linked = embedding_links.embedding_links(table, shard_size=200).collect()
    assert sum(r.n_links >= 1 and r.component_id == r.vec_id % 700 for r in linked) >= 0.97 * 1400


def test_pairs_of_a_dense_group_are_confirmed_some_at_a_time(monkeypatch):
    monkeypatch.setattr(embedding_links, "CONFIRMED", 1000)
    rng = np.random.default_rng(5)
    vectors = (1 + rng.normal(size=(200, 16)) * 0.05).astype(np.float32)
    graph = embedding_links.build_graph(embedding_links._unit(vectors))
    sizes = [len(a) for a, _ in embedding_links.confirmed_links(graph, vectors, vectors, 0.9)]
    assert max(sizes) <= 1000 and sum(sizes) >= 0.98 * 200 ** 2
