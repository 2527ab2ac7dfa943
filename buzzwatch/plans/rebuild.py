"""All tables of the monitor, rebuilt from the archived raw feed.

The tables of a run belong together: they become the current ones all at once,
when the last of them is written. A run that fails leaves the old ones in place,
and running again replaces them and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzwatch import schemas
from buzzwatch.operators import mentions
from buzzwatch.plans.monitor import Monitor
from buzzwatch.session import new_folder, stored
from buzzwatch.sources import feed
from buzzwatch.sources.tables import Tables
from buzzwatch.streaming.batches import VersionedState

LATEST = 1 << 62
RESULTS = {"brand_mentions": schemas.BRAND_MENTIONS, "product_mentions": schemas.LISTED_MENTIONS,
           "notifications": schemas.NOTIFICATIONS}


class RebuiltTables:
    """The tables ``statuses``, ``quarantine``, ``brand_mentions``, ``product_mentions`` and ``notifications``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = VersionedState(spark, folder)

    def read(self, name: str) -> DataFrame:
        """A table as the last complete run has left it."""
        version = self.versions.latest_before(LATEST)
        if version is None:
            raise ValueError("the tables have never been built")
        rows = self.versions.read(name, version)
        return mentions.unlisted(rows) if name == "product_mentions" else rows

    def rebuild(self, payloads: DataFrame, tables: Tables) -> None:
        """Replace all tables by those of the given feed lines."""
        last = self.versions.latest_before(LATEST)
        version = 0 if last is None else last + 1
        classified = stored(feed.classify_feed(payloads), "feed")
        self.versions.write("quarantine", feed.quarantined(classified), version)
        self.versions.write("statuses", feed.valid_statuses(classified), version)
        statuses = self.versions.read("statuses", version)
        if statuses.isEmpty():
            results = {name: self.spark.createDataFrame([], schema) for name, schema in RESULTS.items()}
        else:
            monitor = Monitor(self.spark, statuses, tables.catalog, tables.alert_rules, tables.stop_terms,
                              tables.brand_terms).with_stored_posts()
            results = {"brand_mentions": monitor.brand_mention_rows(), "product_mentions": monitor.listed_mention_rows(),
                       "notifications": monitor.notifications()}
        for name, rows in results.items():
            self.versions.write(name, rows, version)
        self.versions.commit(version)


def monitor_raw_feed(spark: SparkSession, root: str) -> DataFrame:
    """The notifications of the statuses in the raw feed."""
    tables = Tables(spark, root)
    rebuilt = RebuiltTables(spark, new_folder(spark, "rebuilt"))
    rebuilt.rebuild(tables.feed_payloads, tables)
    return rebuilt.read("notifications")
