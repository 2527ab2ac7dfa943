"""The monitor as Structured Streaming jobs over a live status feed.

Each job reads the feed as a file stream and does its work in
``foreachBatch`` with the batch operators of ``buzzwatch.operators``; every
write is keyed by the micro-batch id (see ``buzzwatch.streaming.batches``)
and the source offsets are checkpointed, so a job can be stopped and
restarted at any point, and a replayed micro-batch adds nothing.

Lookup tables are static Parquet tables under ``tables``: the watch list and
keywords are read when a job starts or restarts, while rules (and their threshold edits)
and the catalog are re-read in every micro-batch, so edits take effect
without a restart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzwatch import schemas
from buzzwatch.config import DEFAULT_LANGUAGES, LATENESS_SECONDS, TICK_SECONDS
from buzzwatch.functions.ticks import tick_of, tick_start
from buzzwatch.operators import alerts, filters, keywords, lexicon, matching, mentions, rules
from buzzwatch.plans import resume
from buzzwatch.sources import feed
from buzzwatch.sources.tables import Tables
from buzzwatch.streaming.batches import read_all, write_batch
from buzzwatch.streaming.trends import SUBJECT, ClosedTicks, TrendStream

BRAND = "brand"
PRODUCT_PREFIX = "product:"


def _product_subject(product_id) -> F.Column:
    return F.concat(F.lit(PRODUCT_PREFIX), product_id.cast("string"))


def _subject_product(subject) -> F.Column:
    return F.substring(subject, len(PRODUCT_PREFIX) + 1, 1 << 20).cast("bigint")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
          name: str | None = None, keep: bool = True) -> StreamingQuery:
    """Start ``handler`` on every micro-batch, with offsets kept at ``checkpoint``.

    A batch is kept in memory while it is handled, unless ``keep`` is false,
    which is faster for a handler that hardly reads it more than once.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist() if keep else batch
        try:
            handler(batch, batch_id)
        finally:
            if keep:
                batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------------ ingest


def ingest_handler(out: str):
    """Parse feed lines once per batch into a status table and a quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_feed(batch).persist()
        try:
            write_batch(feed.valid_statuses(classified), f"{out}/statuses", batch_id)
            write_batch(feed.quarantined(classified), f"{out}/quarantine", batch_id)
        finally:
            classified.unpersist()
    return handle


def ingest_feed(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    return start(stream, ingest_handler(out), checkpoint, trigger)


def ingested_statuses(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, f"{out}/statuses", schemas.FEED_STATUSES)


def ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, f"{out}/quarantine", schemas.FEED_QUARANTINE)


# ----------------------------------------------------------------- the monitor


@dataclass
class StreamSettings:
    """What a streaming monitor job produces and how it judges ticks.

    With ``by_arrival``, a status belongs to the tick in which it arrives, so
    none is late and a tick closes as soon as the clock has passed its end (see
    ``buzzwatch.streaming.sources.with_clock``).
    """

    mentions: bool = False
    brand_alerts: bool = False
    product_alerts: bool = False
    tick_counts: bool = False
    rule_history: bool = False
    by_arrival: bool = False
    rate_mode: str = "delta"
    seconds: int = TICK_SECONDS
    lateness: int = LATENESS_SECONDS


class StreamMonitor:
    """One live status stream driving mentions, tick counts and notifications."""

    def __init__(self, spark: SparkSession, tables: str, out: str, origin: int, settings: StreamSettings,
                 saved: DataFrame | None = None):
        self.spark = spark
        self.tables = tables
        self.out = out.rstrip("/")
        self.origin = origin
        self.settings = settings
        t = Tables(spark, tables)
        self.brand_terms = t.brand_terms.checkpoint(eager=True)
        # The watch list and its keywords are fixed for the life of the query.
        watched = rules.watched_products(t.catalog, t.alert_rules)
        self.watched = watched.checkpoint(eager=True)
        self.keywords = keywords.product_keywords(
            self.watched, lexicon.stopword_lexicon(t.stop_terms)).checkpoint(eager=True)
        self.trends = None
        if settings.brand_alerts or settings.product_alerts or settings.tick_counts:
            self.trends = TrendStream(spark, f"{self.out}/state", self._events, self._subjects(), origin,
                                      self._on_closed, settings.seconds, 0 if settings.by_arrival else settings.lateness,
                                      None if saved is None else self._continued(saved))

    # ------------------------------------------------------------ subjects
    def _subjects(self) -> DataFrame:
        names = []
        if self.settings.tick_counts:
            names += ["statuses", "en_es", BRAND]
        if self.settings.brand_alerts:
            names.append(BRAND)
        base = self.spark.createDataFrame([(n,) for n in sorted(set(names))], "subject string")
        if self.settings.product_alerts:
            base = base.unionByName(self.watched.select(_product_subject(F.col("product_id")).alias(SUBJECT)))
        return base

    def _continued(self, saved: DataFrame) -> DataFrame:
        """The state from which the series of an earlier run go on, those of new subjects from zero."""
        subjects = self._subjects().select(F.col(SUBJECT).alias(resume.KEY)).distinct()
        state = resume.starting_state(subjects, saved, self.origin - 1)
        return state.select(F.col(resume.KEY).alias(SUBJECT), "s0", "n0", "t0").checkpoint(eager=True)

    def _tick(self) -> F.Column:
        return tick_of(F.col("received_at" if self.settings.by_arrival else "created_at"), self.settings.seconds)

    def _events(self, batch: DataFrame) -> DataFrame:
        parts = []
        posts = filters.filter_languages(batch)
        if self.settings.tick_counts:
            # One pass over the batch gives each status a row for every count that it adds to.
            kept = F.col("lang").isin(*DEFAULT_LANGUAGES)
            counted = F.array_compact(F.array(
                F.when(F.col("status_id").isNotNull(), "statuses"), F.when(kept, "en_es"), F.when(kept & F.col("is_brand"), BRAND)))
            flagged = matching.with_brand_flag(batch, self.brand_terms)
            parts.append(flagged.select(F.explode(counted).alias(SUBJECT), self._tick().alias("tick")))
        elif self.settings.brand_alerts:
            brand = matching.brand_matches(posts, self.brand_terms, "whole")
            parts.append(brand.select(F.lit(BRAND).alias(SUBJECT), self._tick().alias("tick")))
        if self.settings.product_alerts:
            hits = matching.keyword_hits(posts.select("status_id", "created_at", "received_at", "text"), self.keywords)
            parts.append(hits.select(_product_subject(F.col("product_id")).alias(SUBJECT), self._tick().alias("tick")))
        events = parts[0]
        for p in parts[1:]:
            events = events.unionByName(p)
        return events.withColumn("mentions", F.lit(1))

    # ------------------------------------------------------------ outputs
    def _on_closed(self, closed: ClosedTicks) -> None:
        if self.settings.tick_counts:
            self._write_tick_counts(closed)
        if self.settings.brand_alerts or self.settings.product_alerts:
            self._write_notifications(closed)

    def _write_tick_counts(self, closed: ClosedTicks) -> None:
        counts = closed.counts.groupBy("tick").agg(*[
            F.sum(F.when(F.col(SUBJECT) == name, F.col("mentions"))).alias(name) for name in ("statuses", "en_es", BRAND)])
        rows = counts.where(F.col("statuses") > 0).select(
            "tick", tick_start(F.col("tick"), self.settings.seconds).alias("tick_start"),
            F.col("statuses").cast("bigint").alias("statuses"),
            F.coalesce("en_es", F.lit(0)).cast("bigint").alias("en_es"),
            F.coalesce(BRAND, F.lit(0)).cast("bigint").alias("brand"))
        write_batch(rows, f"{self.out}/tick_counts", closed.step)

    def _write_notifications(self, closed: ClosedTicks) -> None:
        t = Tables(self.spark, self.tables)
        rule_rows = t.alert_rules
        history = rules.threshold_history(rule_rows, t.rule_edits) if self.settings.rule_history else None
        result = alerts.subject_notifications(
            lambda dense: closed.series(self.settings.rate_mode, dense), SUBJECT, rule_rows, history,
            seconds=self.settings.seconds, brand=self.settings.brand_alerts, products=self.settings.product_alerts)
        write_batch(result, f"{self.out}/notifications", closed.step)

    def _write_mentions(self, batch: DataFrame, batch_id: int) -> None:
        posts = filters.filter_languages(batch)
        brand = mentions.brand_mention_rows(matching.brand_matches(posts, self.brand_terms, "whole"))
        catalog = Tables(self.spark, self.tables).catalog
        # The catalog may change between batches, so each keeps the products that its names stood for.
        names = matching.products_by_name(catalog).select(F.col("normalized").alias("name"), "product_ids")
        product = mentions.named_mention_rows(matching.name_matches(posts, catalog))
        write_batch(brand, f"{self.out}/brand_mentions", batch_id)
        write_batch(names, f"{self.out}/product_names", batch_id)
        write_batch(product, f"{self.out}/product_mentions", batch_id)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        steps = []
        if self.settings.mentions:
            steps.append(self._write_mentions)
        if self.trends is not None:
            steps.append(self.trends.process)
        # The steps write tables of their own, so one can use the cores while the other plans its next job.
        with ThreadPoolExecutor(max(len(steps), 1)) as pool:
            for done in [pool.submit(inheritable_thread_target(step), batch, batch_id) for step in steps]:
                done.result()

    def finish(self, last: int | None = None) -> None:
        """Emit the last ticks of a feed that is known to be complete, up to ``last`` if it is given."""
        if self.trends is not None:
            self.trends.finish(last)

    def saved_state(self) -> DataFrame:
        """Where each series stands, in the layout from which a later job can go on."""
        product_id = F.when(F.col(SUBJECT).startswith(PRODUCT_PREFIX), _subject_product(F.col(SUBJECT)))
        return self.trends.saved().select(
            F.col(SUBJECT).alias(resume.KEY), F.when(product_id.isNull(), F.col(SUBJECT)).otherwise("product").alias("subject_type"),
            product_id.alias("product_id"), F.col("s0").alias("mention_sum"), F.col("n0").alias("tick_count"),
            F.col("t0").alias("last_tick"), F.current_timestamp().alias("saved_at"))

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return start(stream, self.handle, checkpoint, trigger, keep=self.settings.mentions or self.settings.product_alerts)

    # ------------------------------------------------------------ results
    def notifications(self) -> DataFrame:
        return read_all(self.spark, f"{self.out}/notifications", schemas.NOTIFICATIONS)

    def tick_counts(self) -> DataFrame:
        return read_all(self.spark, f"{self.out}/tick_counts", schemas.TICK_COUNTS)

    def mention_rows(self) -> DataFrame:
        brand = read_all(self.spark, f"{self.out}/brand_mentions", schemas.BRAND_MENTIONS)
        named = read_all(self.spark, f"{self.out}/product_mentions", schemas.NAMED_MENTIONS)
        names = read_all(self.spark, f"{self.out}/product_names", schemas.MENTIONED_NAMES)
        return mentions.tagged_mentions(brand, mentions.unlisted(named.join(names, ["batch_id", "name"])))
