"""Licence scans by the digest of a canonical text.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright line. The canonical text leaves these out, so equal licences have
equal digests, and a hash join with the digests of known licences names them.
The whole text of a document is looked up this way, and so is each of its
lines, among known one-line notices.

Defined cases: null and empty texts have no licence and no notices. Very long
texts are read whole, and an empty table gives an empty result. Repeated
documents are all kept. Columns of the documents keep their names and values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzwatch.llm.common import free_names
from buzzwatch.llm.licence_texts import NOTICES, forms

# Equivalent spellings, after case and punctuation are gone.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
             "acknowledgement": "acknowledgment", "organisation": "organization", "favour": "favor",
             "merchantibility": "merchantability", "per cent": "percent", "copyright owner": "copyright holder",
             "https": "http"}


@cache
def copyright_line() -> str:
    """A pattern of copyright lines in lower case.

    Owners are named with a year or a sign, or with neither. A line of a licence
    may also begin with the word or with "(c)", the third item of a list, wherever
    it was broken; such lines go on with words that follow in a known text.
    """
    gap = r"[^\p{L}\p{N}\n]"
    follow: dict[str, set[str]] = {}
    for _, text in forms():
        for first, second in re.findall(r"(?:(?<![^\W_])copyright|\(c\))[\W_]+([^\W_]+)[\W_]+([^\W_]+)", text.lower()):
            follow.setdefault(first, set()).add(second)
    inside = "|".join(f"{first}(?:{gap}*$|{gap}+(?:{'|'.join(sorted(seconds))})(?![\\p{{L}}\\p{{N}}]))"
                      for first, seconds in sorted(follow.items()))
    # A long line without a year or a sign is an item of a list or a sentence.
    return (rf"(?m)^{gap}*(?:\(c\)(?={gap}*\d{{4}})|\(c\){gap}++(?!{inside})(?=[^\n]*\d{{4}}|[^\n]{{0,50}}$)|©|"
            rf"(?:portions\s+)?copyright(?:\s+(?:\(c\)|©|\d)|{gap}++(?!{inside})(?=\p{{L}}[^\n]{{0,99}}$))|"
            r"all rights reserved)[^\n]*$")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty lines and copyright lines."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), copyright_line(), "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one text, in which spellings of two words may have been broken over two lines."""
    text = F.array_join(lines, " ")
    for spelling, usual in SPELLINGS.items():
        if " " in spelling:
            text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_digests(spark: SparkSession, texts: Iterable[tuple[str, str]], notices: Mapping[str, Iterable[str]]) -> DataFrame:
    """The digests of known texts, as many rows as the caller names."""
    rows = [*texts] + [(n, line) for n, lines in notices.items() for line in lines]
    known = spark.createDataFrame(rows, "licence string, text string")
    return known.select(digest(canonical_text(canonical_lines(F.col("text")))).alias("digest"), "licence").dropDuplicates(["digest"])


def scan(docs: DataFrame, licence: str = "licence", notices: str = "notices", text: str = "text",
         known_texts: Iterable[tuple[str, str]] | None = None, known_notices: Mapping[str, Iterable[str]] = NOTICES) -> DataFrame:
    """Add the licence that a document consists of (or null), and the licences that single lines name.

    ``known_texts`` are pairs of a licence and its text, by default all forms of the known licences.
    """
    known = known_digests(docs.sparkSession, forms() if known_texts is None else known_texts, known_notices)
    lines, key = free_names(docs, "canonical_lines", "canonical_digest")
    found = (docs.withColumn(lines, canonical_lines(F.col(text)))
             .withColumn(key, digest(canonical_text(F.col(lines))))
             .join(F.broadcast(known.select(F.col("digest").alias(key), F.col("licence").alias(licence))), key, "left"))
    # The notices are a few dozen, so the lines are looked up in a constant; only lines as short as a notice can be one.
    longest = max((len(line) for group in known_notices.values() for line in group), default=0)
    entries = [x for row in known_digests(docs.sparkSession, (), known_notices).collect() for x in (F.lit(row["digest"]), F.lit(row["licence"]))]
    of_lines = F.transform(F.filter(F.col(lines), lambda line: F.length(line) <= longest),
                           lambda line: F.element_at(F.create_map(*entries), digest(line)))
    return found.withColumn(notices, F.array_sort(F.array_distinct(F.array_compact(of_lines)))).drop(lines, key)
