"""Readers of the monitor's tables, each with its declared schema.

A table ``name`` lives at ``<root>/<name>.parquet``.  Only the columns a job
selects are read: the readers return lazy DataFrames and Catalyst prunes the
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzwatch import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal a table that is a single file split out to all cores.

    One split is at most ``spark.sql.files.maxPartitionBytes`` (or one row
    group), so the shuffle is small, but without it all the work on the texts
    would be one task. A table of several splits is left as it is.
    """
    if df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_statuses(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "statuses"))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "feed_payloads"))


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog").select("product_id", "name")


def read_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_rules")


def read_rule_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_edits")


def read_stop_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_terms")


def read_brand_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_terms")


def read_trend_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trend_state")


class Tables:
    """The monitor's inputs under one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def statuses(self) -> DataFrame:
        return read_statuses(self.spark, self.root)

    @property
    def feed_payloads(self) -> DataFrame:
        return read_feed(self.spark, self.root)

    @property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.root)
