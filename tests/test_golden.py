"""Golden cases of the matchers and the rate arithmetic, on small rows built here.

All posts, products, rules and words below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from buzzwatch.operators import alerts, keywords, lexicon, matching, trends

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)

PRODUCTS = [(1, "Red Ring"), (2, "The Blue Bolt"), (3, "Coca-Cola"), (4, "Salt & Pepper"), (5, "Café de Colombia")]

LEXICON = [("en", "a"), ("en", "and"), ("en", "of"), ("en", "the"),
           ("es", "de"), ("es", "el"), ("es", "en"), ("es", "la")]

TERMS = [("brand-name", "Velmora"), ("product-name", "Velmora dash")]

# post_id, lang, text, brand match, full-name products, keyword products
POSTS = [
    (1, "en", "Velmora", True, [], [4]),
    (2, "es", "VELMORA DASH", True, [], [4]),
    (3, "en", "I love Velmora", False, [], [4]),
    (4, "fr", "Velmora", False, [], []),
    (5, None, "Velmora", False, [], []),
    (6, "en", "new red ring!", False, [1], [1, 4]),
    (7, "en", "RED RING", False, [1], [4]),
    (8, "en", "red ring\nagain", False, [], []),
    (9, "en", "blue bolt", False, [], [2, 4]),
    (10, "en", "coca-cola", False, [], [4]),
    (11, "en", "cocacola", False, [3], [3, 4]),
    (12, "en", "salt & pepper", False, [], [4]),
    (13, "es", "un café de colombia", False, [5], [4, 5]),
    (14, "en", "red rings", False, [], [1, 4]),
    (15, "en", "!!!", False, [], []),
]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(pid, "x", T0, T0, lang, text) for pid, lang, text, *_ in POSTS]
    df = spark.createDataFrame(rows, "status_id bigint, author_id string, created_at timestamp, "
                                     "received_at timestamp, lang string, text string")
    return df.where(F.col("lang").isin("en", "es"))


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(PRODUCTS, "product_id bigint, name string")


@pytest.fixture(scope="module")
def lex(spark):
    return spark.createDataFrame(LEXICON, "language string, word string")


def test_keywords_keep_empty_keyword_from_lone_ampersand(catalog, lex):
    got = {(r.product_id, r.keyword) for r in keywords.product_keywords(catalog, lex).collect()}
    assert got == {(1, "red"), (1, "ring"), (2, "blue"), (2, "bolt"), (3, "cocacola"),
                   (4, "salt"), (4, ""), (4, "pepper"), (5, "café"), (5, "colombia")}


def test_clean_keywords_have_no_empty_keyword(catalog, lex):
    got = {(r.product_id, r.keyword) for r in keywords.product_keywords(catalog, lex, clean=True).collect()}
    assert (4, "") not in got and (4, "salt") in got and (3, "cocacola") in got


def test_brand_whole_text_match(spark, posts):
    terms = spark.createDataFrame(TERMS, "setting string, term string")
    got = {r.status_id for r in matching.brand_matches(posts, terms).collect()}
    assert got == {pid for pid, _, _, brand, *_ in POSTS if brand}


def test_brand_contains_match(spark, posts):
    terms = spark.createDataFrame(TERMS, "setting string, term string")
    got = {r.status_id for r in matching.brand_matches(posts, terms, "contains").collect()}
    assert got == {1, 2, 3}


def test_full_name_matches(posts, catalog):
    got = sorted((r.status_id, r.product_id) for r in matching.product_name_matches(posts, catalog).collect())
    want = sorted((pid, p) for pid, lang, _, _, names, _ in POSTS if lang in ("en", "es") for p in names)
    assert got == want


def test_keyword_hits_count_each_product_once(posts, catalog, lex):
    kw = keywords.product_keywords(catalog, lex)
    got = sorted((r.status_id, r.product_id) for r in matching.keyword_hits(posts, kw).collect())
    want = sorted((pid, p) for pid, lang, _, _, _, hits in POSTS if lang in ("en", "es") for p in hits)
    assert got == want


def test_keyword_hits_ignore_case_and_multiline(posts, catalog, lex):
    kw = keywords.product_keywords(catalog, lex)
    got = {(r.status_id, r.product_id) for r in matching.keyword_hits(posts, kw, ignore_case=True).collect()}
    assert (7, 1) in got
    got = {(r.status_id, r.product_id) for r in matching.keyword_hits(posts, kw, multiline=True).collect()}
    assert (8, 1) in got and (8, 4) in got


def test_repeated_posts_stay_repeated(spark, catalog, lex):
    rows = [(1, T0, "en", "red ring"), (1, T0, "en", "red ring")]
    twice = spark.createDataFrame(rows, "status_id bigint, created_at timestamp, lang string, text string")
    assert matching.keyword_hits(twice, keywords.product_keywords(catalog, lex)).where("product_id = 1").count() == 2
    assert matching.product_name_matches(twice, catalog).count() == 2


def test_stopwords_keep_order_and_repeats(spark, lex):
    names = spark.createDataFrame([(1, "  The Red  the, red "), (2, "the of")], "product_id bigint, name string")
    tokens = {r.product_id: r.tokens for r in lexicon.name_tokens(names).collect()}
    assert tokens[1] == ["", "", "the", "red", "", "the,", "red"]
    words = {r.product_id: r.words for r in lexicon.remove_stopwords(lexicon.name_tokens(names), lex).collect()}
    assert words == {1: ["red", "the,", "red"], 2: []}


# One subject over six 5-second ticks: mentions, expected rate (delta), (percent).
SERIES = [(0, 0.0, 0.0), (2, 0.0, 0.0), (4, 100.0, 100.0), (0, -50.0, -25.0), (9, 150.0, 100.0), (3, 0.0, 0.0)]


@pytest.mark.parametrize("mode,col", [("delta", 1), ("percent", 2)])
def test_rates_follow_the_recurrence(spark, mode, col):
    origin = 1000
    events = spark.createDataFrame([("s", origin + i, x) for i, (x, _, _) in enumerate(SERIES) if x],
                                   "subject string, tick bigint, mentions bigint")
    subjects = spark.createDataFrame([("s",)], "subject string")
    rates = trends.running_means(events, subjects, ["subject"], origin, origin + len(SERIES) - 1, mode)
    got = [r.rate for r in rates.orderBy("tick").collect()]
    assert got == [s[col] for s in SERIES]


def test_inclusive_thresholds_fire_every_tick(spark):
    origin = 1000
    events = spark.createDataFrame([("brand", origin + i, x) for i, (x, _, _) in enumerate(SERIES) if x],
                                   "subject string, tick bigint, mentions bigint")
    subjects = spark.createDataFrame([("brand",)], "subject string")
    rates = trends.running_means(events, subjects, ["subject"], origin, origin + 5)
    rules = spark.createDataFrame([("a", 0.0), ("b", 100.0), ("c", 125.0), ("d", None)],
                                  "rule_id string, threshold double")
    fired = {(r.tick - origin + 1, r.brand_rule_id) for r in alerts.fire_brand_rules(rates, rules).collect()}
    assert fired == {(1, "a"), (2, "a"), (3, "a"), (3, "b"), (5, "a"), (5, "b"), (5, "c"), (6, "a")}


def test_scoped_product_rules_fire_only_their_product(spark):
    origin = 1000
    events = spark.createDataFrame([(1, origin + i, x) for i, (x, _, _) in enumerate(SERIES) if x],
                                   "product_id bigint, tick bigint, mentions bigint")
    subjects = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    rates = trends.running_means(events, subjects, ["product_id"], origin, origin + 5)
    rules = spark.createDataFrame([("r1", 100.0, 1), ("r2", 100.0, 2)], "rule_id string, threshold double, product_id bigint")
    unscoped = {(r.tick - origin + 1, r.product_rule_id) for r in alerts.fire_product_rules(rates, rules).collect()}
    assert unscoped == {(3, "r1"), (3, "r2"), (5, "r1"), (5, "r2")}
    scoped = {(r.tick - origin + 1, r.product_rule_id)
              for r in alerts.fire_product_rules(rates, rules, scoped=True).collect()}
    assert scoped == {(3, "r1"), (5, "r1")}
