"""The corpus jobs: each applies one operator to a whole table and returns a row for each of its rows.

A job takes a session and the folder that holds the tables. Texts, spans and
files stay with the operators; the jobs return ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.llm import (
    bpe,
    embedding_links,
    languages,
    licences,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    quality,
    token_files,
    toxicity,
    word_runs,
)
from buzzwatch.llm.common import stored, words
from buzzwatch.llm.wordpieces import tokenizer_path
from buzzwatch.session import new_folder


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A fixed random fold for each document."""
    return F.crc32(doc_id.cast("string")) % folds


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document stands in the token files written for the corpus, and the checksum of its ids there."""
    folder = new_folder(spark, "token_files")
    manifest = token_files.write_token_files(read_documents(spark, root), folder, tokenizer_path("word_bpe_49k.json"),
                                             end_id=1)
    return token_files.read_token_files(manifest, folder)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode(read_documents(spark, root), tokenizer)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, its failure bits and the verdict of the current policy."""
    judged = quality.with_ledger(read_documents(spark, root).select("doc_id", "text"), "ledger")
    failures = F.col("ledger.failures")
    return judged.select(
        "doc_id", *(F.col(f"ledger.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~quality.passes(failures, "base")).alias("base_failed"), quality.passes(failures, "v1").alias("kept"), failures)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with the target weights takes."""
    sized = stored(read_documents(spark, root).select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        mixing.order_key(F.col("doc_id"), F.col("text")).alias("order_key")), "mix")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target",
                                    (F.col("passes") * F.col("size") + F.col("part")).alias("taken"), "source")


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by a filter learned from two thirds of them."""
    docs = read_documents(spark, root)
    held_out = fold_of(F.col("doc_id"), 3) == 1
    learned = languages.learn(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), learned).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The number of near duplicates of every vector, and the first vector of its group."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return embedding_links.embedding_links(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = read_documents(spark, root).select("doc_id", personal_data.spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed("found.base"), 256).alias("base_sha256"), listed("found.all").alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs, labels = read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    learned = toxicity.learn(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), learned).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence that every document consists of, and those that its lines name."""
    return licences.scan(read_documents(spark, root).select("doc_id", "text")).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document's shingle set, and the first document of its group of near duplicates."""
    found = near_duplicates.near_duplicates(read_documents(spark, root))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return pages.select("page_id", "url", page_text.page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def repetitions(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of every document, the strongest one, and digests of all runs and of the text without them."""
    def stronger(a: Column, b: Column) -> Column:
        """Orders runs by their repetitions, then by start and period."""
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"])
                        .otherwise(a["period"] - b["period"])).cast("int")

    found = word_runs.word_runs(docs, with_text=False).withColumn("best", F.get(F.array_sort("runs", stronger), F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "collapsed_sha256")
