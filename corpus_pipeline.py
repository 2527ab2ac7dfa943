"""From raw documents to the token ids of a training mix.

Each stage takes the session, the documents that the stage before has kept and
the folder of the input tables. Its result is stored before the next one starts,
so a failed run costs one stage at most. All stages but the last return the
documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.llm import bpe, mixing, near_duplicates, personal_data, quality
from buzzwatch.llm.common import stored
from buzzwatch.llm.queries import read_documents
from buzzwatch.llm.wordpieces import tokenizer_path


# The similarity from which on two documents count as copies of one text.
NEAR = 0.8


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the stated length of changed texts up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail a rule of the current quality policy."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, NEAR)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(docs.withColumn("text", personal_data.redact(F.col("text"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source up to its share of the mix, repeating them where it asks for more."""
    return _measured(mixing.mixed_documents(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the mix, and the text that they decode to."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    return bpe.encode(docs, tokenizer).withColumn("text", bpe.decode(F.col("ids"), tokenizer))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
