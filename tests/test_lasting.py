"""Tables that last from run to run: daily runs, rebuilds, merged mentions and series that go on from saved state.

All statuses, rules and products are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from buzzwatch import schemas
from buzzwatch.operators.trends import tick_bounds
from buzzwatch.plans import resume
from buzzwatch.plans.monitor import Monitor
from buzzwatch.plans.rebuild import RebuiltTables
from buzzwatch.session import new_folder
from buzzwatch.sources.tables import Tables

from .test_streams import ORIGIN, START, batches, feed, job, tables

FIRST_DAY = START.date()


def all_rows(df):
    return sorted(map(repr, df.drop("moment", "date", "day", "run_day").collect()))


def monitor_of(spark, tables, rows):
    t = Tables(spark, tables)
    return Monitor(spark, spark.createDataFrame(rows, schemas.STATUSES), t.catalog, t.alert_rules, t.stop_terms, t.brand_terms)


def test_a_rebuild_replaces_all_tables_or_none(spark, tables):
    line = '{{"id": {0}, "text": "{1}", "created_at": "Mon Mar 02 00:0{0}:00 +0000 2026", "lang": "en", "user": {{"id": 1}}}}'
    lines = [(i, START, line.format(i, text)) for i, text in enumerate(("Nuvora", "my red ring", "Nuvora"))]
    payloads = spark.createDataFrame([*lines, (9, START, "not json")], schemas.FEED_PAYLOADS)
    folder, inputs = new_folder(spark, "rebuilt"), Tables(spark, tables)
    with pytest.raises(ValueError):
        RebuiltTables(spark, folder).read("statuses")
    for _ in range(2):
        RebuiltTables(spark, folder).rebuild(payloads, inputs)
        rebuilt = RebuiltTables(spark, folder)
        assert [rebuilt.read(name).count() for name in ("statuses", "quarantine", "brand_mentions", "product_mentions")] == [
            3, 1, 2, 1]
    notes = all_rows(rebuilt.read("notifications"))
    assert notes
    with pytest.raises(AttributeError):
        RebuiltTables(spark, folder).rebuild(payloads, None)
    assert all_rows(RebuiltTables(spark, folder).read("notifications")) == notes
    rebuilt.rebuild(payloads.where("line_id = 9"), inputs)
    assert [rebuilt.read(name).count() for name in ("statuses", "quarantine", "notifications")] == [0, 1, 0]


def test_a_stream_goes_on_from_saved_state(spark, tables):
    monitor = Monitor.from_tables(spark, tables)
    first, last = tick_bounds(monitor.statuses)
    saved = spark.createDataFrame([("brand", "brand", None, 40, 9000, first + 500, START),
                                   ("product:1", "product", 1, 7, 9000, first + 700, START)], schemas.INPUTS["trend_state"])
    for state in (saved, saved.limit(0)):
        running = job(spark, tables, new_folder(spark, "out"), brand_alerts=True, product_alerts=True)
        running.trends.begun = running._continued(state)
        for i, batch in enumerate(batches(spark, 3)):
            running.handle(batch, i)
        running.finish(last)
        series = resume.resume_means(monitor, state, new_folder(spark, "state"))
        ends = {tuple(r) for r in series.where(F.col("tick") == last).select("subject_key", "mention_sum", "ticks").collect()}
        found = running.saved_state()
        assert {tuple(r) for r in found.select("subject_key", "mention_sum", "tick_count").collect()} == ends
        assert found.where(F.col("last_tick") != last).count() == 0
    assert all_rows(running.notifications()) == all_rows(monitor.notifications())


def test_ticks_close_by_the_clock_while_no_status_comes(spark, tables):
    out = new_folder(spark, "out")
    arrived = spark.createDataFrame(feed()[:40], schemas.STATUSES)
    end = arrived.agg(F.max("received_at")).first()[0]

    def clock(seconds):
        return spark.createDataFrame([(end + dt.timedelta(seconds=seconds),)], "received_at timestamp").select(
            *(F.col(n) if n == "received_at" else F.lit(None).alias(n) for n in schemas.STATUSES.names))

    for i, batch in enumerate((arrived, clock(1800), clock(3605))):
        running = job(spark, tables, out, brand_alerts=True, product_alerts=True, by_arrival=True)
        running.handle(batch, i)
        running.handle(batch, i)
    # The same feed, created when it arrived, with a row of no language an hour later.
    by_arrival = arrived.withColumn("created_at", F.col("received_at")).unionAll(
        clock(3600).withColumn("created_at", F.col("received_at")))
    expected = monitor_of(spark, tables, by_arrival.collect())
    expected.bounds = (ORIGIN, tick_bounds(by_arrival)[1])
    assert all_rows(running.notifications()) == all_rows(expected.notifications())
