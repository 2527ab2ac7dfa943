"""Stream jobs against the batch jobs on the same feed, with stops, replays, late rows and edited tables.

All statuses, rules and products are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from buzzwatch import schemas
from buzzwatch.operators import mentions
from buzzwatch.plans.monitor import Monitor
from buzzwatch.session import folder_names, new_folder
from buzzwatch.streaming import monitor as sm

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ORIGIN = int(START.timestamp()) // 5
LATE = 6 * 3600
PRODUCTS = [(1, "Red Ring", "toys"), (2, "Blue Lamp", "home"), (3, "Green Tea", "food")]
RULES = [("b1", "BrandRule", 0.0001, None), ("b2", "BrandRule", None, None), ("p1", "ProductRule", 0.0001, "1"),
         ("p2", "ProductRule", 0.0, "2")]


def feed(hours=9, n=300):
    """Statuses in delivery order, some up to six hours late; the last one is delivered in the tick it was made in."""
    rng = random.Random(4)
    texts = ["Nuvora", "a red ring", "blue skies", "my lamp is blue", "nothing here", "Red Ring for all", "NUVORA"]
    rows = []
    for i in range(n):
        made = int(i * hours * 3600 / n)
        late = rng.choice([0, 0, 0, 1, 30, LATE])
        rows.append((i, 1, START + dt.timedelta(seconds=made), START + dt.timedelta(seconds=made + late),
                     rng.choice(["en", "es", "fr"]), rng.choice(texts)))
    end = START + dt.timedelta(seconds=hours * 3600 + LATE)
    rows.append((n, 1, end, end, "en", "Nuvora"))
    return sorted(rows, key=lambda r: r[3])


@pytest.fixture
def tables(spark):
    root = new_folder(spark, "tables")
    write_table(spark, root, "product_catalog", PRODUCTS)
    write_table(spark, root, "alert_rules", RULES)
    write_table(spark, root, "rule_edits", [(1, "b1", None, START + dt.timedelta(hours=2))])
    write_table(spark, root, "stop_terms", [("en", "a")])
    write_table(spark, root, "brand_terms", [("brand-name", "Nuvora")])
    write_table(spark, root, "statuses", feed())
    return root


def write_table(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.INPUTS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def batches(spark, parts=4):
    rows = feed()
    size = -(-len(rows) // parts)
    return [spark.createDataFrame(rows[i:i + size], schemas.STATUSES) for i in range(0, len(rows), size)]


def settled(df):
    last = (int(START.timestamp()) + 9 * 3600 + LATE) // 5
    return df.where(F.col("tick") <= last - LATE // 5)


def rows_of(df):
    return sorted(map(repr, settled(df).drop("moment").collect()))


def job(spark, tables, out, **settings):
    return sm.StreamMonitor(spark, tables, out, ORIGIN, sm.StreamSettings(**settings))


def test_alerts_equal_the_batch_through_restarts_and_replays(spark, tables):
    out = new_folder(spark, "out")
    for i, batch in enumerate(batches(spark)):
        running = job(spark, tables, out, brand_alerts=True, product_alerts=True)
        running.handle(batch, i)
        running.handle(batch, i)
    running.finish()
    running.finish()
    expected = Monitor.from_tables(spark, tables).notifications()
    assert rows_of(running.notifications()) == rows_of(expected)
    assert len(rows_of(expected)) > 100


def test_threshold_edits_equal_the_batch(spark, tables):
    running = job(spark, tables, new_folder(spark, "out"), brand_alerts=True, product_alerts=True, rule_history=True)
    for i, batch in enumerate(batches(spark, 2)):
        running.handle(batch, i)
    running.finish()
    edits = spark.read.parquet(f"{tables}/rule_edits.parquet")
    assert rows_of(running.notifications()) == rows_of(Monitor.from_tables(spark, tables).notifications_as_of(edits))


def test_a_replay_after_a_rule_was_removed_leaves_no_old_alert(spark, tables):
    running = job(spark, tables, new_folder(spark, "out"), brand_alerts=True)
    whole = spark.createDataFrame(feed(), schemas.STATUSES)
    running.handle(whole, 0)
    assert running.notifications().count() > 0
    write_table(spark, tables, "alert_rules", RULES[2:])
    spark.catalog.refreshByPath(f"{tables}/alert_rules.parquet")
    running.handle(whole, 0)
    assert running.notifications().count() == 0


def test_a_product_watched_since_a_restart_raises_alerts(spark, tables):
    out = new_folder(spark, "out")
    first, second = batches(spark, 2)
    write_table(spark, tables, "alert_rules", RULES[:3])
    job(spark, tables, out, product_alerts=True).handle(first, 0)
    write_table(spark, tables, "alert_rules", RULES)
    spark.catalog.refreshByPath(f"{tables}/alert_rules.parquet")
    running = job(spark, tables, out, product_alerts=True)
    running.handle(second, 1)
    running.finish()
    assert running.notifications().where("product_id = 2").count() > 0


def test_tick_counts_hold_late_rows(spark, tables):
    running = job(spark, tables, new_folder(spark, "out"), tick_counts=True)
    for i, batch in enumerate(batches(spark)):
        running.handle(batch, i)
    running.finish()
    counts = settled(running.tick_counts())
    expected = settled(spark.createDataFrame(feed(), schemas.STATUSES).withColumn(
        "tick", F.floor(F.unix_seconds("created_at") / 5)))
    assert counts.agg(F.sum("statuses")).first()[0] == expected.count()
    assert counts.count() == expected.select("tick").distinct().count()


def test_state_does_not_grow_with_the_number_of_batches(spark, tables):
    out = new_folder(spark, "out")
    running = job(spark, tables, out, brand_alerts=True)
    for i, batch in enumerate(batches(spark, 8)):
        running.handle(batch, i)
    for name in ("trend", "pending", "frontier", "_committed"):
        assert len([n for n in folder_names(spark, f"{out}/state/{name}") if n.startswith("batch_id=")]) <= 3


def test_the_series_of_a_step_are_computed_once_for_all_rules(spark, tables):
    plans, kept = [], spark.sparkContext._jsc.getPersistentRDDs().size()
    running = job(spark, tables, new_folder(spark, "out"), brand_alerts=True, product_alerts=True)
    write = running.trends.on_closed

    def noted(closed):
        plans.extend(closed.series(dense=dense)._jdf.queryExecution().toString() for dense in (True, False))
        write(closed)

    running.trends.on_closed = noted
    running.handle(spark.createDataFrame(feed(), schemas.STATUSES), 0)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_stored_mentions_do_not_repeat_the_products_of_a_name(spark, tables):
    running = job(spark, tables, new_folder(spark, "out"), mentions=True)
    running.handle(spark.createDataFrame(feed(), schemas.STATUSES), 0)
    assert "product_ids" not in spark.read.parquet(f"{running.out}/product_mentions").columns
    assert running.mention_rows().where("product_id = 1").count() > 0
