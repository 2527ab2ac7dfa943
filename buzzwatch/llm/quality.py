"""Quality rules as a ledger: every rule is evaluated once, and policies only read the stored bits.

The ledger holds the measurements of a text and one bit for each rule that it
fails. A policy names the rules that reject a document, so a new policy, or the
question what a policy would do without one of its rules, needs no second look
at the texts: it is a bitwise test on the ledger.

Defined cases: a null or empty text has no words, all its measurements are 0
and it fails ``few_words``. Repeated documents are judged alike. An empty table
gives an empty ledger. Columns of the documents keep their names and values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzwatch.llm.common import IN_WORD, free_names, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """One reason to doubt a text; ``fails`` reads the measurements by name."""

    name: str
    fails: Callable[[dict[str, Column]], Column]


# The position of a rule is its bit in the ledger: append new rules, never reorder them.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
)

# Versions of the policy, by the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "odd_word_length", "shouting"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy names."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(failures: Column, policy: str) -> Column:
    """Whether no rule of the policy is among the failure bits."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def with_ledger(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Add the struct column ``ledger`` with all ``MEASURES`` and the failure bits (``failures``)."""
    word, line, window, measured = free_names(docs, "word_list", "line_list", "window_list", "measured")
    body = F.coalesce(F.col(text), F.lit(""))
    listed = docs.withColumns({word: words(F.col(text)),
                               line: F.filter(F.split(body, "\n"), lambda x: x.rlike(IN_WORD))})
    # Three-word windows as (hash, position), sorted, so that equal windows are neighbours.
    listed = listed.withColumn(window, F.sort_array(F.transform(
        F.slice(F.col(word), 1, F.greatest(F.size(word) - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get(F.col(word), i + 1), F.get(F.col(word), i + 2)).alias("key"),
                              i.alias("at")))))
    repeated = F.filter(F.col(window), lambda x, i: (F.get(F.col(window), i + 1)["key"] == x["key"])
                        | (F.get(F.col(window), i - 1)["key"] == x["key"]))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    values = {
        "n_words": F.size(word),
        "word_chars": F.length(F.array_join(F.col(word), "")),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(line),
        "n_dup_lines": F.size(line) - F.size(F.array_distinct(F.col(line))),
        "n_repeat_words": F.size(covered),
        "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")),
    }
    # A generator is where the optimizer stops to move expressions: in a filter they would sort the windows for each word.
    judged = listed.select("*", F.explode(F.array(F.struct(*(values[m].cast("long").alias(m) for m in MEASURES))))
                           .alias(measured))
    fields = {m: F.col(measured)[m] for m in MEASURES}
    failures = sum((F.when(rule.fails(fields), F.lit(1 << bit)).otherwise(0).cast("long")
                    for bit, rule in enumerate(RULES)), F.lit(0).cast("long"))
    return (judged.withColumn(ledger, F.struct(*(fields[m].alias(m) for m in MEASURES), failures.alias("failures")))
            .drop(word, line, window, measured))


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their columns as they were."""
    (ledger,) = free_names(docs, "ledger")
    return with_ledger(docs, ledger, text).filter(passes(F.col(ledger)["failures"], policy)).drop(ledger)


def ablation(failures: DataFrame, policy: str = "v1", column: str = "failures") -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only the policy's other rules would keep.

    Documents are first counted by their failure bits, of which there are few
    different ones, and the rules are then judged on those counts.
    """
    mask = policy_mask(policy)
    counts = failures.groupBy(F.col(column).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, r in enumerate(RULES) if r.name in POLICIES[policy]))
    broken = F.col("bits").bitwiseAND(F.lit(mask).cast("long"))
    return (counts.select("bits", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(broken == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))
