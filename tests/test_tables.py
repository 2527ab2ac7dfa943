"""Stored tables that outlive a run, and feeds that lack one kind of line. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from buzzwatch import schemas
from buzzwatch.functions.ids import read_int_id
from buzzwatch.operators import filters, matching
from buzzwatch.plans import jobs
from buzzwatch.session import new_folder
from buzzwatch.sources.tables import Tables

DAY = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)


def mentions(spark, rows):
    return spark.createDataFrame(rows, "status_id long, subject string, product_id long, received_at timestamp, text string")


def test_products_of_one_name_are_matched_once(spark):
    posts = spark.createDataFrame([(1, "a Red Ring"), (2, "red ringlet")], "status_id long, text string")
    catalog = spark.createDataFrame([(1, "Red Ring"), (2, "red ring!"), (3, None)], "product_id long, name string")
    (found,) = matching.name_matches(posts, catalog).collect()
    assert (found.status_id, found.normalized, sorted(found.product_ids)) == (1, "red ring", [1, 2])
    assert sorted(r.product_id for r in matching.product_name_matches(posts, catalog).collect()) == [1, 2]


def test_texts_are_paired_with_names_they_hold_in_a_row(spark):
    posts = spark.createDataFrame([("ring 7 red, ring 12 of six blue stones",)], "text string")
    names = spark.createDataFrame([(f"ring {i}",) for i in range(100)] + [("ring 12 of six blue moons",), ("red",)], "normalized string")
    keys = matching._with_phrase_keys(posts, "text", [1, 2, 4])
    paired = [r.normalized for r in keys.join(matching._name_keys(names), "key").collect()]
    # Only a long name is left to the exact test.
    assert sorted(paired) == ["red", "ring 12", "ring 12 of six blue moons", "ring 7"]


@pytest.mark.parametrize("payload", ["broken", '{"id": 5, "text": "x", "created_at": "Mon Mar 02 10:15:03 +0000 2026"}', None])
def test_feeds_with_one_kind_of_line_or_none(spark, payload):
    root = new_folder(spark, "feed_tables")
    rows = [(1, DAY, payload)] if payload else []
    spark.createDataFrame(rows, schemas.FEED_PAYLOADS).write.parquet(f"{root}/feed_payloads.parquet")
    good = payload is not None and payload.startswith("{")
    assert jobs.posts_from_json(spark, root).count() == int(good)
    assert jobs.feed_quarantine(spark, root).count() == len(rows) - int(good)


def test_ids_and_keywords_end_where_the_text_does(spark):
    texts = spark.createDataFrame([("7",), ("7\n",), ("\n7",), ("+7",)], "t string")
    assert [r[0] for r in texts.coalesce(1).select(read_int_id(F.col("t"))).collect()] == [7, None, None, 7]
    posts = spark.createDataFrame([(1, "red\nring"), (2, "red ring")], "status_id long, text string")
    keywords = spark.createDataFrame([(1, "red\n")], "product_id long, keyword string")
    assert [r.status_id for r in matching.keyword_hits(posts, keywords, multiline=True).collect()] == [1]


def test_names_match_alike_however_the_catalog_is_joined(spark, sf0001):
    tables = Tables(spark, sf0001)

    def found():
        posts = filters.filter_languages(tables.statuses)
        return matching.product_name_matches(posts, tables.catalog).select("status_id", "received_at", "product_id").collect()

    small = found()
    try:
        # At 300 bytes the keys of the names are broadcast, but not the names.
        for threshold in ("-1", "300"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            assert sorted(found()) == sorted(small)
        # Then the words of the texts are neither stored nor shuffled.
        matches = matching.product_name_matches(filters.filter_languages(tables.statuses), tables.catalog)
        assert not [file for file in matches.inputFiles() if "numbered_posts" in file]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
    assert len(small) > 100


def test_ten_thousand_brand_terms(spark):
    terms = spark.createDataFrame([("brand-name", f"term{i}") for i in range(10_001)], "setting string, term string")
    posts = spark.createDataFrame([(1, "see term10000 here"), (2, "term"), (3, "TERM7")], "status_id long, text string")
    assert {r.status_id for r in matching.brand_matches(posts, terms, "contains").collect()} == {1, 3}
