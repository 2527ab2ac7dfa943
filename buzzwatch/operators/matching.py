"""Matchers: brand terms, full product names and product keywords.

The naive form of the product matchers is a nested loop of every status
against every catalog name with a regular expression.  Here both are
equi-joins on word tokens, which Spark runs as hash joins:

* every maximal run of word characters inside a term is also a maximal run
  of the text wherever the term occurs between word boundaries, so joining
  the text's distinct word runs with one run of the term yields a superset of
  the true matches, which the exact boundary test then narrows;
* for full names the join key is a hash of the name's first word runs in a row,
  which the text must hold in a row too. Catalogs repeat few words in many
  names, so a single word would pair each text with ever more names;
* terms with no word character at all are keyed on their first character and
  joined with the distinct non-word characters of the texts;
* products share names, so each distinct name is matched once, and its products
  only get their rows at the end, after all joins.

The lookup side is broadcast only when its measured size fits the session's
broadcast threshold (for names, a multiple of it). If only the keys of the
names fit, they are broadcast to leave out all other words before the shuffle.
Otherwise the join shuffles on the token and the status text is joined back by
row id, so no text is copied once per token into a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzwatch.config import WORD_CHAR
from buzzwatch.functions.text import (
    distinct_word_tokens,
    first_word_token,
    has_line_terminator,
    has_word_char,
    is_word_string,
    normalize,
    occurs_as_word,
    word_pattern,
    word_tokens,
)
from buzzwatch.operators.joins import may_broadcast
from buzzwatch.session import stored

_NON_WORD_CHAR = r"[^\p{L}\p{Nd}_]"
_FIRST_CHAR = r"(?s)^."
ROW = "_row"
# How much larger than other lookup tables the names may be to be broadcast: the
# other way, every word of every text is shuffled.
NAMES_FACTOR = 12
# Word runs that a name's key covers at most. Longer names are told apart by the exact test.
KEY_WORDS = 4


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag rows with a unique id so that repeated input rows stay apart.

    The id comes from the partition index and the row's position in it, both
    fixed for a given scan, so a recomputed partition gets the same ids.
    """
    return df.withColumn(ROW, F.monotonically_increasing_id())


def _symbols(text: Column) -> Column:
    """The distinct non-word characters of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_NON_WORD_CHAR), 0))


# ---------------------------------------------------------------- brand terms

def normalized_terms(brand_terms: DataFrame) -> DataFrame:
    """``(setting, term, normalized)``: lower-cased terms without ASCII punctuation."""
    return brand_terms.select("setting", "term", normalize(F.col("term")).alias("normalized"))


def collect_terms(brand_terms: DataFrame) -> list[str]:
    """The distinct normalized brand terms, which are configuration values."""
    rows = normalized_terms(brand_terms).where("normalized IS NOT NULL").select("normalized").distinct().collect()
    return [r["normalized"] for r in rows]


def brand_matches(posts: DataFrame, brand_terms: DataFrame, mode: str = "whole") -> DataFrame:
    """Posts matching a brand term; each input row at most once.

    ``whole``: the lower-cased text equals a normalized term, a broadcast
    hash semi-join on ``lower(text)`` (the term table is fixed and tiny).
    ``contains``: a term occurs as a word anywhere in the lower-cased text,
    tested with one constant pattern compiled once per task.
    """
    lowered = F.lower(F.col("text"))
    if mode == "whole":
        terms = normalized_terms(brand_terms).select(F.col("normalized").alias("_term")).distinct()
        return posts.join(F.broadcast(terms), lowered == F.col("_term"), "left_semi")
    if mode == "contains":
        terms = collect_terms(brand_terms)
        if not terms:
            return posts.where(F.lit(False))
        return posts.where(lowered.rlike(word_pattern(terms)))
    raise ValueError(f"mode must be 'whole' or 'contains', not {mode!r}")


def with_brand_flag(posts: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """All posts, with ``is_brand`` true for those that ``brand_matches`` finds by their whole text, else null."""
    terms = normalized_terms(brand_terms).select(F.col("normalized").alias("_term")).distinct()
    flagged = F.broadcast(terms.withColumn("is_brand", F.lit(True)))
    return posts.join(flagged, F.lower(F.col("text")) == F.col("_term"), "left").drop("_term")


# ------------------------------------------------------------- product names

def normalized_names(catalog: DataFrame) -> DataFrame:
    """``(product_id, name, normalized)`` for every catalog row; null names stay null."""
    return catalog.select("product_id", "name", normalize(F.col("name")).alias("normalized"))


@dataclass(frozen=True)
class _LookupStats:
    rows: int
    chars: int
    symbols: int
    symbol_chars: int
    empty: int


def _lookup_stats(terms: DataFrame, col: str) -> _LookupStats:
    """Size of a term table and how many terms have no word character (one small action)."""
    value = F.col(col)
    symbolic = (value != "") & ~has_word_char(value)
    row = terms.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.length(value)), F.lit(0)).alias("chars"),
        F.count_if(symbolic).alias("symbols"),
        F.coalesce(F.sum(F.when(symbolic, F.length(value))), F.lit(0)).alias("symbol_chars"),
        F.count_if(value == "").alias("empty"),
    ).first()
    return _LookupStats(int(row["rows"]), int(row["chars"]), int(row["symbols"]), int(row["symbol_chars"]),
                        int(row["empty"]))


def _single_line(posts: DataFrame, text: Column, multiline: bool) -> DataFrame:
    kept = posts.where(F.col("text").isNotNull())
    return kept if multiline else kept.where(~has_line_terminator(text))


def products_by_name(catalog: DataFrame) -> DataFrame:
    """``(normalized, product_ids)``: each distinct normalized name with all catalog products that have it."""
    # A list in a list, because a plain one leaves out nulls.
    return normalized_names(catalog).where("normalized IS NOT NULL").groupBy("normalized").agg(
        F.flatten(F.collect_list(F.array("product_id"))).alias("product_ids"))


def _word_hashes(text: Column) -> Column:
    return F.transform(word_tokens(text), lambda word: F.xxhash64(word))


def _name_keys(names: DataFrame) -> DataFrame:
    """Add ``length``, how many of a name's word runs its key covers, and ``key``; the empty name has 0 for both."""
    hashed = names.withColumn("_hashes", F.slice(_word_hashes(F.col("normalized")), 1, KEY_WORDS))
    length = F.size("_hashes")
    key = F.aggregate(F.slice("_hashes", 2, KEY_WORDS), F.get("_hashes", F.lit(0)), lambda key, word: F.xxhash64(key, word))
    return hashed.select(*names.columns, length.alias("length"), F.when(length == 0, 0).otherwise(key).alias("key"))


def _with_phrase_keys(texts: DataFrame, text: str, lengths: list[int]) -> DataFrame:
    """Add ``key``, with a row for each distinct key of a name of the given lengths that the text may hold, or null."""
    # The steps are columns of their own, so that none is computed twice.
    hashed = texts.withColumn("_hashes", _word_hashes(F.col(text)))
    keys, phrases = [], F.col("_hashes")
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            shorter = F.slice(phrases, 1, F.greatest(F.size(phrases) - 1, F.lit(0)))
            hashed = hashed.withColumn(f"_phrases{length}", F.zip_with(
                shorter, F.slice("_hashes", length, F.size(shorter)), lambda key, word: F.xxhash64(key, word)))
            phrases = F.col(f"_phrases{length}")
        if length in lengths:
            keys.append(phrases)
    if 0 in lengths:
        # The empty name occurs in every text with a word.
        keys.append(F.transform(F.slice("_hashes", 1, 1), lambda _: F.lit(0).cast("bigint")))
    keys = F.array_distinct(F.concat(*keys)) if keys else F.array().cast("array<bigint>")
    # Spark would compute all of them once more to leave out texts without keys. The join leaves those out anyway.
    return hashed.select(*texts.columns, keys.alias("_keys")).select(*texts.columns, F.explode_outer("_keys").alias("key"))


def name_matches(posts: DataFrame, catalog: DataFrame, multiline: bool = False) -> DataFrame:
    """One row per (post row, distinct normalized product name) that occurs in the text as a word.

    The text is lower-cased, punctuation stays in it, stop words are kept, a
    name occurring twice gives one row and null names never match.  Unless
    ``multiline``, texts holding a line terminator match nothing.  Returns
    the post columns plus ``normalized`` and ``product_ids``.
    """
    spark = posts.sparkSession
    text = F.lower(F.col("text"))
    names = products_by_name(catalog)
    stats = _lookup_stats(names, "normalized")
    candidates_posts = _single_line(posts, text, multiline).withColumn("_text", text)
    found_cols = [c for c in candidates_posts.columns if c != "_text"] + ["normalized", "product_ids"]
    word_names = names.where((F.col("normalized") == "") | has_word_char(F.col("normalized")))
    word_names = _name_keys(word_names)
    lengths = sorted(row["length"] for row in word_names.select("length").distinct().collect())
    word_names = word_names.drop("length")
    small = may_broadcast(spark, stats.rows, stats.chars, NAMES_FACTOR)
    few_keys = may_broadcast(spark, stats.rows, 0, NAMES_FACTOR)

    verify = (F.instr(F.col("_text"), F.col("normalized")) > 0) & occurs_as_word(F.col("_text"), F.col("normalized"))
    if small:
        keyed = _with_phrase_keys(candidates_posts, "_text", lengths)
        matched = keyed.join(F.broadcast(word_names), "key").where(verify)
    elif few_keys:
        # The keys alone leave hardly more than the matches, so only those are shuffled to meet the names.
        keyed = _with_phrase_keys(candidates_posts, "_text", lengths)
        met = keyed.join(F.broadcast(word_names.select("key").distinct()), "key", "left_semi")
        matched = met.join(word_names, "key").where(verify)
    else:
        # Keys and texts meet again by row id, so both must come from one stored copy of the numbered rows.
        candidates_posts = stored(with_row_id(candidates_posts), "numbered_posts")
        keyed = _with_phrase_keys(candidates_posts.select(ROW, "_text"), "_text", lengths).select(ROW, "key")
        matched = keyed.join(word_names, "key").drop("key").join(candidates_posts, ROW).where(verify)
    out = matched.select(*found_cols)

    if stats.symbols:
        symbol_names = (names.where((F.col("normalized") != "") & ~has_word_char(F.col("normalized")))
                        .withColumn("token", F.regexp_extract("normalized", _FIRST_CHAR, 0)))
        by_symbol = candidates_posts.select("*", F.explode(_symbols(F.col("_text"))).alias("token"))
        few = may_broadcast(spark, stats.symbols, stats.symbol_chars, NAMES_FACTOR)
        joined = by_symbol.join(F.broadcast(symbol_names) if few else symbol_names, "token")
        out = out.unionByName(joined.where(verify).select(*found_cols))
    return out


def product_name_matches(posts: DataFrame, catalog: DataFrame, multiline: bool = False) -> DataFrame:
    """One row per (post row, catalog product) whose normalized full name occurs as a word.

    As ``name_matches``, with the post columns plus ``product_id``.
    """
    return name_matches(posts, catalog, multiline).select(*posts.columns, F.explode("product_ids").alias("product_id"))


# ----------------------------------------------------------------- keywords

def keyword_hits(posts: DataFrame, keywords: DataFrame, ignore_case: bool = False,
                 multiline: bool = False) -> DataFrame:
    """One row per (post row, product) where any keyword of the product occurs as a word.

    The text keeps its case unless ``ignore_case``; unless ``multiline``,
    texts holding a line terminator hit nothing.  Keywords made only of word
    characters (and the empty keyword) are exact token equalities and need no
    pattern; other keywords are verified with the boundary test.  Returns the
    post columns plus ``product_id``; repeated input rows stay repeated.
    """
    spark = posts.sparkSession
    text = F.lower(F.col("text")) if ignore_case else F.col("text")
    stats = _lookup_stats(keywords, "keyword")
    kw = F.col("keyword")
    plain = keywords.where((kw == "") | is_word_string(kw)).select("product_id", kw.alias("token"))
    small = may_broadcast(spark, stats.rows, stats.chars)
    lines = _single_line(posts, text, multiline)
    if not stats.rows or not _has_rows(keywords.where((kw != "") & ~is_word_string(kw))):
        return _plain_hits(lines, text, plain, small)

    base = with_row_id(lines).withColumn("_text", text)
    if not small:
        base = stored(base, "numbered_posts")
    post_cols = [c for c in base.columns if c not in (ROW, "_text")]
    carried = base.select(ROW, *post_cols, F.explode(distinct_word_tokens(F.col("_text"))).alias("token"))
    hits = carried.join(F.broadcast(plain) if small else plain, "token").select(ROW, *post_cols, "product_id")

    other = keywords.where((kw != "") & ~is_word_string(kw))
    verify = occurs_as_word(F.col("_text"), kw)
    worded = other.where(has_word_char(kw)).select("product_id", "keyword", first_word_token(kw).alias("token"))
    by_word = base.select("*", F.explode(distinct_word_tokens(F.col("_text"))).alias("token"))
    found = by_word.join(F.broadcast(worded) if small else worded, "token").where(verify)
    hits = hits.unionByName(found.select(ROW, *post_cols, "product_id"))
    if stats.symbols:
        symbolic = other.where(~has_word_char(kw)).select(
            "product_id", "keyword", F.regexp_extract(kw, _FIRST_CHAR, 0).alias("token"))
        by_symbol = base.select("*", F.explode(_symbols(F.col("_text"))).alias("token"))
        found = by_symbol.join(F.broadcast(symbolic) if small else symbolic, "token").where(verify)
        hits = hits.unionByName(found.select(ROW, *post_cols, "product_id"))
    return hits.dropDuplicates([ROW, "product_id"]).drop(ROW)


def _plain_hits(posts: DataFrame, text: Column, plain: DataFrame, small: bool) -> DataFrame:
    """Hits of keywords that are word strings.

    A text may hold several keywords of a product. Only the smallest of those
    counts as the hit. Each row can tell by itself, from the words of its text,
    which are taken once more for the few rows that it matters to.
    """
    keywords = plain.groupBy("product_id").agg(F.collect_set("token").alias("all"))
    # Wherever another keyword hits, the empty one does too.
    least = F.when(F.array_contains("all", ""), F.array(F.lit(""))).otherwise(F.col("all"))
    lookup = keywords.select("product_id", least.alias("_keywords")).select("*", F.explode("_keywords").alias("token"))
    texts = posts.select("*", F.explode(distinct_word_tokens(text)).alias("token"))
    hits = texts.join(F.broadcast(lookup) if small else lookup, "token")
    smallest = F.array_min(F.array_intersect(distinct_word_tokens(text), F.col("_keywords")))
    return hits.where((F.size("_keywords") == 1) | (F.col("token") == smallest)).select(*posts.columns, "product_id")


def _has_rows(df: DataFrame) -> bool:
    return bool(df.limit(1).count())

