"""Laws of the jobs, and the fast plans checked against brute-force forms."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from buzzwatch.config import WORD_BOUNDARY
from buzzwatch.functions.text import normalize
from buzzwatch.operators import filters, matching, trends
from buzzwatch.plans import jobs
from buzzwatch.plans.monitor import Monitor
from buzzwatch.sources.tables import Tables


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_dedup_keeps_one_input_row_per_status(spark, odd_root):
    statuses = Tables(spark, odd_root).statuses
    out = filters.first_deliveries(statuses)
    assert out.count() == statuses.select("status_id").distinct().count()
    assert out.exceptAll(statuses.select(*out.columns)).count() == 0
    earliest = statuses.groupBy("status_id").agg(F.min("received_at").alias("first"))
    assert out.join(earliest, "status_id").where(F.col("received_at") != F.col("first")).count() == 0


def test_every_feed_line_is_parsed_or_quarantined(spark, odd_root):
    lines = Tables(spark, odd_root).feed_payloads.select("line_id")
    parsed = jobs.posts_from_json(spark, odd_root).select("line_id")
    rejected = jobs.feed_quarantine(spark, odd_root).select("line_id")
    assert parsed.join(rejected, "line_id").count() == 0
    assert parsed.unionByName(rejected).exceptAll(lines).count() == 0
    assert lines.exceptAll(parsed.unionByName(rejected)).count() == 0


def _brute_force_names(posts, catalog):
    """Every post against every name with the boundary pattern: the nested loop the token join replaces."""
    names = catalog.select("product_id", normalize(F.col("name")).alias("nn")).where(F.col("nn").isNotNull())
    text = F.lower(F.col("text"))
    single = posts.where(F.col("text").isNotNull() & ~F.col("text").rlike(r"[\n\r\x{85}\x{2028}\x{2029}]"))
    pattern = F.concat(F.lit(WORD_BOUNDARY), F.lit(r"\Q"), F.col("nn"), F.lit(r"\E"), F.lit(WORD_BOUNDARY))
    return single.crossJoin(names).where(F.regexp_like(text, pattern)).select("status_id", "product_id")


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
def test_token_join_equals_brute_force(spark, odd_root, threshold):
    t = Tables(spark, odd_root)
    posts = filters.filter_languages(t.statuses).checkpoint(eager=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        fast = matching.product_name_matches(posts, t.catalog).select("status_id", "product_id")
        slow = _brute_force_names(posts, t.catalog)
        assert fast.exceptAll(slow).count() == 0
        assert slow.exceptAll(fast).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")


def test_keyword_hits_shuffle_plan_equals_broadcast_plan(spark, odd_root):
    m = Monitor.from_tables(spark, odd_root)
    small = m.hits.checkpoint(eager=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = Monitor.from_tables(spark, odd_root).hits.checkpoint(eager=True)
        assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")


def _recurrence(xs, mode):
    out, total = [], 0
    for n, x in enumerate(xs, start=1):
        prev = 0.0 if n == 1 else total / (n - 1)
        total += x
        curr = total / n
        if prev == 0.0:
            rate = 0.0
        elif mode == "delta":
            rate = (curr - prev) * 100.0
        else:
            rate = (curr - prev) / prev * 100.0
        out.append((x, total, n, prev, curr, rate))
    return out


@pytest.mark.parametrize("mode", ["delta", "percent"])
def test_blocked_running_means_equal_the_recurrence(spark, monkeypatch, mode):
    monkeypatch.setattr(trends, "MIN_BLOCK_TICKS", 7)
    monkeypatch.setattr(trends, "MAX_BLOCKS", 9)
    rng = random.Random(7)
    origin, span = 5000, 120
    series = {k: [rng.choice([0, 0, 0, 1, 2, 5]) for _ in range(span)] for k in ("a", "b")}
    series["quiet"] = [0] * span
    rows = [(k, origin + i, x) for k, xs in series.items() for i, x in enumerate(xs) for _ in range(x)]
    events = spark.createDataFrame(rows, "subject string, tick bigint, mentions bigint").withColumn(
        "mentions", F.lit(1))
    subjects = spark.createDataFrame([(k,) for k in series], "subject string")
    got = trends.running_means(events, subjects, ["subject"], origin, origin + span - 1, mode)
    table = {(r.subject, r.tick): (r.mentions, r.mention_sum, r.ticks, r.prev_mean, r.curr_mean, r.rate)
             for r in got.collect()}
    assert len(table) == 3 * span
    for k, xs in series.items():
        for i, want in enumerate(_recurrence(xs, mode)):
            assert table[(k, origin + i)] == want
    sparse = trends.running_means(events, subjects, ["subject"], origin, origin + span - 1, mode, dense=False)
    assert sparse.exceptAll(got.where("mentions > 0")).count() == 0
    assert got.where("mentions > 0").exceptAll(sparse).count() == 0
