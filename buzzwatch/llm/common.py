"""What the corpus operators share: the definition of a word, free column names and stored tables."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.session import new_folder

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"

# Bytes of text that a Python task works on at a time; a longer text comes alone.
CHUNK_BYTES = 2_000_000


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each with as many underscores in front as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps and lost executors start from it."""
    spark: SparkSession = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """The ids and texts (the first two columns) of Arrow batches, a bounded amount of text at a time."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ids):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, side="right")))
            yield ids[start:end], texts.slice(start, end - start).to_pylist()
            start = end


def release_memory() -> None:
    """Give memory that a finished task no longer needs back to the system.

    Spark keeps Python workers for later tasks. What they hold on to would
    otherwise add up beside the workers of those tasks.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
