"""Rule checks, alerts once per rise and threshold tests against plain loops over the batch results."""

from __future__ import annotations

from collections import Counter

import pytest

from buzzwatch.plans import tuning
from buzzwatch.plans.monitor import Monitor
from buzzwatch.sources.tables import Tables


@pytest.fixture(scope="module")
def monitor(spark, sf0001):
    return Monitor.from_tables(spark, sf0001)


def test_cooldown_keeps_the_first_tick_of_each_rise(monitor, spark, sf0001):
    fired = {(r.product_id, r.product_rule_id, r.tick) for r in monitor.product_alerts().where(
        "percentage_exceeded > 0").select("product_id", "product_rule_id", "tick").collect()}
    positive = {r.rule_id for r in monitor.rules_table.where("threshold > 0").collect()}
    found = tuning.product_alerts_cooldown(spark, sf0001).select("product_id", "product_rule_id", "tick").collect()
    expected = {(p, r, t) for p, r, t in fired if r in positive and (p, r, t - 1) not in fired}
    assert Counter(map(tuple, (r for r in found if r.product_rule_id in positive))) == Counter(expected)


def test_backtest_counts_fires_and_rises(monitor, spark, sf0001):
    found = {(r.subject_key, r.threshold): (r.fires, r.rises) for r in tuning.threshold_backtest(spark, sf0001).collect()}
    rates = [r.rate for r in monitor.brand_rates().orderBy("tick").select("rate").collect()]
    thresholds = {t for _, t in found}
    assert 0.0 in thresholds or min(thresholds) > 0
    for t in thresholds:
        fires = [t <= rate for rate in rates]
        rises = sum(now and not (i and fires[i - 1]) for i, now in enumerate(fires))
        assert found["brand", t] == (sum(fires), rises)
    assert len(found) == len(thresholds) * (monitor.watched.select("product_id").distinct().count() + 1)


def test_preflight_lists_every_problem(spark, odd):
    found = {tuple(r) for r in tuning.monitor_preflight(spark, odd).collect()}
    tables = Tables(spark, odd)
    for r in tables.alert_rules.collect():
        assert (("alert_rules", r.rule_id, "no_threshold") in found) == (r.threshold is None)
        assert (("alert_rules", r.rule_id, "unknown_type") in found) == (r.rule_type not in ("BrandRule", "ProductRule"))
        assert (("alert_rules", r.rule_id, "no_product") in found) == (r.rule_type == "ProductRule" and r.product_id is None)
    for r in tables.product_catalog.collect():
        assert (("product_catalog", str(r.product_id), "no_name") in found) == (r.name is None)
