"""Batch jobs of the monitor, one function per result.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Jobs whose result is a stored table write it under a fresh
folder of the shared folder (``spark.checkpoint.dir``) and return it read
back, so the returned rows are exactly the rows stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.config import TICK_SECONDS
from buzzwatch.functions.ticks import tick_of
from buzzwatch.operators import filters, lexicon, matching, mentions, rules, trends
from buzzwatch.plans.monitor import Monitor, MonitorOptions
from buzzwatch.session import new_folder
from buzzwatch.sources import feed, sinks
from buzzwatch.sources.tables import Tables

# ------------------------------------------------------------------ feed


def ingest_feed(payloads: DataFrame, folder: str) -> DataFrame:
    """Parse the feed once and store its status and quarantine rows.

    Both tables come out of one pass: every line is parsed a single time and
    routed by a ``kind`` partition column, by which a reader of the returned
    table gets either, also when the feed has no line of that kind.
    """
    classified = feed.classify_feed(payloads).withColumn(
        "kind", F.when(F.col("reason").isNull(), "status").otherwise("quarantine")).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    classified.write.mode("overwrite").partitionBy("kind").parquet(folder)
    return payloads.sparkSession.read.schema(classified.schema).parquet(folder)


def posts_from_json(spark: SparkSession, root: str) -> DataFrame:
    rows = ingest_feed(Tables(spark, root).feed_payloads, new_folder(spark, "feed"))
    return rows.where("kind = 'status'").select(
        "line_id", "status_id", "author_id", "created_at", "lang", "text", "received_at")


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    rows = ingest_feed(Tables(spark, root).feed_payloads, new_folder(spark, "feed"))
    return rows.where("kind = 'quarantine'").select("line_id", "reason", "payload", "received_at")


def dedup_statuses(spark: SparkSession, root: str) -> DataFrame:
    return filters.first_deliveries(Tables(spark, root).statuses)


def language_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_languages(Tables(spark, root).statuses).select("status_id", "created_at", "lang", "text")


# ----------------------------------------------------------------- rules


def coerced_rules(spark: SparkSession, root: str) -> DataFrame:
    """The typed rules; those with an unreadable product id are also stored as a report."""
    table = Tables(spark, root).alert_rules
    rules.unreadable_product_ids(table).write.parquet(new_folder(spark, "unreadable_product_ids"))
    return rules.coerce_rules(table)


def orphan_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.orphan_rules(t.alert_rules, t.catalog)


def watched_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.watched_products(t.catalog, t.alert_rules)


def rule_thresholds_asof(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rules.threshold_history(t.alert_rules, t.rule_edits)


# ------------------------------------------------------------------- text


def stopword_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return lexicon.stopword_lexicon(Tables(spark, root).stop_terms)


def normalized_terms(spark: SparkSession, root: str) -> DataFrame:
    return matching.normalized_terms(Tables(spark, root).brand_terms)


def normalized_product_names(spark: SparkSession, root: str) -> DataFrame:
    return matching.normalized_names(Tables(spark, root).catalog)


def name_tokens(spark: SparkSession, root: str) -> DataFrame:
    return lexicon.name_tokens(Tables(spark, root).catalog)


def _stopwords_removed(spark: SparkSession, root: str, language: str) -> DataFrame:
    t = Tables(spark, root)
    tokens = lexicon.name_tokens(t.catalog)
    return lexicon.remove_stopwords(tokens, lexicon.stopword_lexicon(t.stop_terms), language)


def stopwords_removed_en(spark: SparkSession, root: str) -> DataFrame:
    return _stopwords_removed(spark, root, "en")


def stopwords_removed_es(spark: SparkSession, root: str) -> DataFrame:
    return _stopwords_removed(spark, root, "es")


def stopwords_removed_any(spark: SparkSession, root: str) -> DataFrame:
    return _stopwords_removed(spark, root, "any")


def product_keywords(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).keywords


def product_keywords_clean(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(clean_keywords=True)).keywords


# --------------------------------------------------------------- matching


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_folder(spark, name)
    sinks.append(df, path)
    return sinks.read_back(spark, path)


def brand_mentions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Monitor.from_tables(spark, root).brand_mention_rows(), "brand_mentions")


def brand_mentions_contains(spark: SparkSession, root: str) -> DataFrame:
    m = Monitor.from_tables(spark, root, MonitorOptions(brand_mode="contains"))
    return _stored(spark, m.brand_mention_rows(), "brand_mentions")


def product_mentions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Monitor.from_tables(spark, root).product_mention_rows(), "product_mentions")


def product_mentions_multiline(spark: SparkSession, root: str) -> DataFrame:
    m = Monitor.from_tables(spark, root, MonitorOptions(names_multiline=True))
    return m.product_mention_rows()


def _hits(spark: SparkSession, root: str, **options) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(**options)).hits


def keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root)


def keyword_hits_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root, ignore_case=True)


def keyword_hits_multiline(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root, multiline=True)


def keyword_hits_clean(spark: SparkSession, root: str) -> DataFrame:
    return _hits(spark, root, clean_keywords=True)


def mentions_event_time(spark: SparkSession, root: str) -> DataFrame:
    m = Monitor.from_tables(spark, root)
    return mentions.tagged_mentions(m.brand_mention_rows("event"), m.product_mention_rows("event"))


def product_mention_daily(spark: SparkSession, root: str) -> DataFrame:
    m = Monitor.from_tables(spark, root)
    # Products of one name have equal counts, so names are counted.
    counts = m.name_matches.groupBy("normalized", _utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("status_id").alias("distinct_posts"))
    return counts.join(matching.products_by_name(m.catalog), "normalized").select(
        F.explode("product_ids").alias("product_id"), "day", "mentions", "distinct_posts")


def _utc_day(ts):
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


# ----------------------------------------------------------------- series


def brand_counts(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).brand_counts()


def product_counts(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).product_counts()


def brand_rates(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).brand_rates()


def brand_rates_percent(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(rate_mode="percent")).brand_rates()


def brand_rates_hourly(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(seconds=3600)).brand_rates()


def product_rates(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).product_rates()


def product_rates_percent(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(rate_mode="percent")).product_rates()


def product_rates_active(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).product_rates(dense=False)


# ----------------------------------------------------------------- alerts


def brand_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Monitor.from_tables(spark, root).brand_alerts(), "notifications")


def brand_alerts_percent(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(rate_mode="percent")).brand_alerts()


def brand_alerts_intended(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions.intended_brand()).brand_alerts()


def product_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Monitor.from_tables(spark, root).product_alerts(), "notifications")


def product_alerts_scoped(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions(scoped=True)).product_alerts()


def product_alerts_intended(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root, MonitorOptions.intended_products()).product_alerts()


def notifications(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, Monitor.from_tables(spark, root).notifications(), "notifications")


def brand_alerts_rule_history(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).brand_alerts_as_of(Tables(spark, root).rule_edits)


def notifications_rule_history(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).notifications_as_of(Tables(spark, root).rule_edits)


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return Monitor.from_tables(spark, root).alert_summary()
