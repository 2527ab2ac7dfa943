"""The monitor as one lazily built plan over the feed and its lookup tables.

``Monitor`` wires the operators together: language filter, brand and
product matchers, tick counts, running means and rule firing.  Options select
the reference behaviour (the defaults) or its corrected forms:

* ``brand_mode``: ``whole`` (the whole text is a brand term) or ``contains``;
* ``rate_mode``: ``delta`` (difference of means times 100) or ``percent``;
* ``clean_keywords``: strip punctuation before stop words, so no empty keyword;
* ``ignore_case``: lower-case texts before keyword matching;
* ``multiline``: also match texts holding line terminators;
* ``scoped``: a product rule fires only for the product it names.

Every property returns a DataFrame; nothing runs until an action.  The first
and last tick are the only values computed eagerly (one small aggregate over
the creation times) because every series is laid out between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.config import TICK_SECONDS
from buzzwatch.functions.ticks import tick_of
from buzzwatch.operators import alerts, filters, keywords, lexicon, matching, mentions, rules, trends
from buzzwatch.session import stored
from buzzwatch.sources.tables import Tables

BRAND_SUBJECT = "brand"


@dataclass
class MonitorOptions:
    brand_mode: str = "whole"
    rate_mode: str = "delta"
    clean_keywords: bool = False
    ignore_case: bool = False
    multiline: bool = False
    scoped: bool = False
    names_multiline: bool = False
    seconds: int = TICK_SECONDS
    stamp: str = "processing"

    @classmethod
    def intended_products(cls, **kw) -> "MonitorOptions":
        return cls(rate_mode="percent", clean_keywords=True, ignore_case=True, multiline=True, scoped=True, **kw)

    @classmethod
    def intended_brand(cls, **kw) -> "MonitorOptions":
        return cls(brand_mode="contains", rate_mode="percent", **kw)


@dataclass
class Monitor:
    spark: SparkSession
    statuses: DataFrame
    catalog: DataFrame
    rules_table: DataFrame
    stop_terms: DataFrame
    brand_terms: DataFrame
    options: MonitorOptions = field(default_factory=MonitorOptions)
    bounds: tuple[int, int] | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, options: MonitorOptions | None = None) -> "Monitor":
        t = Tables(spark, root)
        return cls(spark, t.statuses, t.catalog, t.alert_rules, t.stop_terms, t.brand_terms,
                   options or MonitorOptions())

    def with_stored_posts(self, *columns: str) -> "Monitor":
        """The same monitor on a stored copy of the posts, so that several results read the feed once.

        ``columns`` names what the copy holds besides the columns that the monitor needs.
        """
        copy = replace(self, bounds=self.tick_range)
        copy.posts = stored(self.posts.select("status_id", "created_at", "received_at", "text", *columns), "posts")
        return copy

    # --------------------------------------------------------------- inputs
    @cached_property
    def posts(self) -> DataFrame:
        """English and Spanish statuses."""
        return filters.filter_languages(self.statuses)

    @cached_property
    def lexicon(self) -> DataFrame:
        return lexicon.stopword_lexicon(self.stop_terms)

    @cached_property
    def watched(self) -> DataFrame:
        return rules.watched_products(self.catalog, self.rules_table)

    @cached_property
    def keywords(self) -> DataFrame:
        return keywords.product_keywords(self.watched, self.lexicon, clean=self.options.clean_keywords)

    @cached_property
    def tick_range(self) -> tuple[int, int]:
        return self.bounds or trends.tick_bounds(self.statuses, self.options.seconds)

    # ------------------------------------------------------------- matching
    @cached_property
    def brand_matches(self) -> DataFrame:
        return matching.brand_matches(self.posts, self.brand_terms, self.options.brand_mode)

    @cached_property
    def name_matches(self) -> DataFrame:
        """Posts with each distinct product name that they hold, and its products."""
        return matching.name_matches(self.posts, self.catalog, multiline=self.options.names_multiline)

    @cached_property
    def product_matches(self) -> DataFrame:
        return matching.product_name_matches(self.posts, self.catalog, multiline=self.options.names_multiline)

    @cached_property
    def hits(self) -> DataFrame:
        """Keyword hits: ``(status_id, product_id, created_at, tick)``, one per (post row, product)."""
        found = matching.keyword_hits(self.posts.select("status_id", "created_at", "text"), self.keywords,
                                      ignore_case=self.options.ignore_case, multiline=self.options.multiline)
        return found.select("status_id", "product_id", "created_at",
                            tick_of(F.col("created_at"), self.options.seconds).alias("tick"))

    def brand_mention_rows(self, stamp: str | None = None) -> DataFrame:
        return mentions.brand_mention_rows(self.brand_matches, stamp or self.options.stamp)

    def product_mention_rows(self, stamp: str | None = None) -> DataFrame:
        return mentions.product_mention_rows(self.product_matches, stamp or self.options.stamp)

    def listed_mention_rows(self, stamp: str | None = None) -> DataFrame:
        """The product mentions as tables keep them, all products of a name in one row."""
        return mentions.listed_mention_rows(self.name_matches, stamp or self.options.stamp)

    # --------------------------------------------------------------- series
    def _brand_subject(self) -> DataFrame:
        return self.spark.range(1).select(F.lit(BRAND_SUBJECT).alias("subject"))

    def brand_events(self) -> DataFrame:
        return self.brand_matches.select(F.lit(BRAND_SUBJECT).alias("subject"),
                                         tick_of(F.col("created_at"), self.options.seconds).alias("tick"),
                                         F.lit(1).alias("mentions"))

    def product_events(self) -> DataFrame:
        return self.hits.select("product_id", "tick", F.lit(1).alias("mentions"))

    @cached_property
    def _brand_sums(self) -> DataFrame:
        first, last = self.tick_range
        return trends.running_sums(self.brand_events(), trends.fresh_state(self._brand_subject(), first), ["subject"], last)

    @cached_property
    def _product_sums(self) -> DataFrame:
        first, last = self.tick_range
        return trends.running_sums(self.product_events(), trends.fresh_state(self.watched.select("product_id"), first),
                                   ["product_id"], last)

    def brand_rates(self, dense: bool = True, emit_from: int | None = None) -> DataFrame:
        return trends.means(self._brand_sums, ["subject"], self.tick_range[1], self.options.rate_mode, dense,
                            emit_from).drop("subject")

    def product_rates(self, dense: bool = True, emit_from: int | None = None) -> DataFrame:
        return trends.means(self._product_sums, ["product_id"], self.tick_range[1], self.options.rate_mode, dense,
                            emit_from)

    def brand_counts(self) -> DataFrame:
        first, last = self.tick_range
        return trends.dense_counts(self.brand_events(), self._brand_subject(), ["subject"], first, last,
                                   self.options.seconds).drop("subject")

    def product_counts(self) -> DataFrame:
        first, last = self.tick_range
        return trends.dense_counts(self.product_events(), self.watched.select("product_id"), ["product_id"],
                                   first, last, self.options.seconds)

    # --------------------------------------------------------------- alerts
    def brand_alerts(self, emit_from: int | None = None) -> DataFrame:
        return alerts.fire_split(
            lambda dense: self.brand_rates(dense, emit_from), rules.brand_rules(self.rules_table),
            lambda rates, own: alerts.fire_brand_rules(rates, own, self.options.stamp, self.options.seconds))

    def product_alerts(self, emit_from: int | None = None) -> DataFrame:
        return alerts.fire_split(
            lambda dense: self.product_rates(dense, emit_from), rules.product_rules(self.rules_table),
            lambda rates, own: alerts.fire_product_rules(rates, own, self.options.scoped, self.options.stamp,
                                                         self.options.seconds))

    def notifications(self, emit_from: int | None = None) -> DataFrame:
        return self.brand_alerts(emit_from).unionByName(self.product_alerts(emit_from))

    def alert_summary(self) -> DataFrame:
        """Per rule: how often, first and last tick, strongest rate and distinct products."""
        def of(rates: Callable[[bool], DataFrame], own: DataFrame) -> DataFrame:
            found = alerts.summarize_firings(rates(False), own.where("threshold > 0"))
            others = own.where("threshold <= 0")
            return found.unionByName(alerts.summarize_firings(rates(True), others)) if others.limit(1).count() else found

        brand = of(lambda dense: self.brand_rates(dense).withColumn("product_id", F.lit(None).cast("bigint")),
                   rules.brand_rules(self.rules_table))
        return brand.unionByName(of(self.product_rates, rules.product_rules(self.rules_table)))

    def brand_alerts_as_of(self, edits: DataFrame) -> DataFrame:
        own = rules.brand_rules(self.rules_table)
        return alerts.fire_split(
            self.brand_rates, rules.threshold_history(self.rules_table, edits),
            lambda rates, history: alerts.fire_brand_rules_as_of(rates, own, history, self.options.stamp, self.options.seconds))

    def product_alerts_as_of(self, edits: DataFrame) -> DataFrame:
        own = rules.product_rules(self.rules_table)
        return alerts.fire_split(
            self.product_rates, rules.threshold_history(self.rules_table, edits),
            lambda rates, history: alerts.fire_product_rules_as_of(rates, own, history, self.options.stamp,
                                                                   self.options.seconds))

    def notifications_as_of(self, edits: DataFrame) -> DataFrame:
        return self.brand_alerts_as_of(edits).unionByName(self.product_alerts_as_of(edits))
