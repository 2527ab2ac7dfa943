"""Mention rows written for brand and product matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp_column(stamp: str = "processing") -> Column:
    """The ``date`` of a mention: the write time, or the status's ``created_at`` with ``stamp='event'``."""
    if stamp == "processing":
        return F.current_timestamp()
    if stamp == "event":
        return F.col("created_at")
    raise ValueError(f"stamp must be 'processing' or 'event', not {stamp!r}")


def brand_mention_rows(matches: DataFrame, stamp: str = "processing") -> DataFrame:
    """``(post_id, date, description)``; the text keeps its original case."""
    return matches.select(F.col("status_id").alias("post_id"), stamp_column(stamp).alias("date"),
                          F.col("text").alias("description"))


def product_mention_rows(matches: DataFrame, stamp: str = "processing") -> DataFrame:
    """``(post_id, date, description, product_id)``."""
    return matches.select(F.col("status_id").alias("post_id"), stamp_column(stamp).alias("date"),
                          F.col("text").alias("description"), F.col("product_id").cast("bigint").alias("product_id"))


def listed_mention_rows(matches: DataFrame, stamp: str = "processing") -> DataFrame:
    """``(post_id, date, description, product_ids)``: the form in which tables keep product mentions.

    ``matches`` comes from ``name_matches``. Many products may share a name, so
    the text is stored once for all of them, and ``unlisted`` gives each its row.
    """
    return matches.select(F.col("status_id").alias("post_id"), stamp_column(stamp).alias("date"),
                          F.col("text").alias("description"), F.col("product_ids").cast("array<bigint>").alias("product_ids"))


def named_mention_rows(matches: DataFrame, stamp: str = "processing") -> DataFrame:
    """``(post_id, date, description, name)``: product mentions whose products are listed by name elsewhere.

    ``matches`` comes from ``name_matches``. A table of these rows grows with the
    statuses alone, however many products share a name.
    """
    return matches.select(F.col("status_id").alias("post_id"), stamp_column(stamp).alias("date"),
                          F.col("text").alias("description"), F.col("normalized").alias("name"))


def unlisted(rows: DataFrame) -> DataFrame:
    """Stored product mentions with a row for each product."""
    return rows.withColumn("product_id", F.explode("product_ids")).drop("product_ids")


def tagged_mentions(brand_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Brand and product mention rows in one layout, told apart by ``kind``."""
    brand = brand_rows.select(F.lit("brand").alias("kind"), "post_id", "date", "description",
                              F.lit(None).cast("bigint").alias("product_id"))
    product = product_rows.select(F.lit("product").alias("kind"), "post_id", "date", "description", "product_id")
    return brand.unionByName(product)
