"""Stop-word lexicon and stop-word removal from product-name tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzwatch.functions.text import space_tokens, strip_punctuation

LEXICON_LANGUAGES = ("en", "es")


def stopword_lexicon(stop_terms: DataFrame) -> DataFrame:
    """Distinct ``(language, word)`` for the languages ``en`` and ``es`` exactly.

    Words are kept verbatim: entries fused by a tab or holding a space stay as
    they are and simply never equal a token split at single spaces.
    """
    return stop_terms.where(F.col("language").isin(list(LEXICON_LANGUAGES))).select("language", "word").distinct()


def name_tokens(catalog: DataFrame) -> DataFrame:
    """``(product_id, tokens)``: lower-cased names split at single spaces."""
    return catalog.where(F.col("name").isNotNull()).select("product_id", space_tokens(F.col("name")).alias("tokens"))


def stop_languages(language: str) -> list[str]:
    if language == "any":
        return list(LEXICON_LANGUAGES)
    if language in LEXICON_LANGUAGES:
        return [language]
    raise ValueError(f"language must be 'en', 'es' or 'any', not {language!r}")


def remove_stopwords(tokens: DataFrame, lexicon: DataFrame, language: str = "any", key: str = "product_id",
                     col: str = "tokens", out: str = "words") -> DataFrame:
    """Drop empty tokens and exact, case-sensitive stop words; keep order and repeats.

    Tokens are exploded with their position and outer-joined to the stop
    words on equality (the lexicon is a small fixed table, so the join is a
    broadcast hash join); the kept tokens are gathered again in position
    order.  Rows whose tokens are all dropped keep an empty list.
    """
    stop = (lexicon.where(F.col("language").isin(stop_languages(language)))
            .select(F.col("word").alias("_token")).distinct().withColumn("_stop", F.lit(True)))
    exploded = tokens.select(key, F.posexplode_outer(col).alias("_pos", "_token"))
    marked = exploded.join(F.broadcast(stop), "_token", "left")
    keep = F.col("_token").isNotNull() & (F.col("_token") != "") & F.col("_stop").isNull()
    gathered = marked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(keep, F.struct("_pos", "_token")))).alias("_kept"))
    return gathered.select(key, F.transform("_kept", lambda s: s["_token"]).alias(out))


def clean_tokens(tokens: DataFrame, col: str = "tokens") -> DataFrame:
    """Delete ASCII punctuation from every token, before stop words are removed."""
    return tokens.withColumn(col, F.transform(F.col(col), lambda t: strip_punctuation(t)))
