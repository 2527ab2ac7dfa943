"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a monitor session runs with; timestamps are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Tables are partitioned by few days or ranges, whose files can be written side by side instead of sorting the rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Mention tables repeat a text for each product of a name, which this codec stores in less than half the space.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the monitor's runtime settings to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a folder every executor can reach")
    return str(value).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/buzzwatch/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and return it read back, cut off from what produced it."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _located(spark: SparkSession, path: str):
    """A path and its file system, which may be any that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    location, system = _located(spark, path)
    return system.exists(location)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    location, system = _located(spark, path)
    return [status.getPath().getName() for status in system.listStatus(location)] if system.exists(location) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the caller has written in this run."""
    location, system = _located(spark, path)
    system.delete(location, True)
