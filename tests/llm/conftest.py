"""A table of documents with everything that may be odd about one."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, ledger int"

# Texts made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n\t ", "one", "  two  words \r\n", "a \n\nb   c   d", "x\x1c!\x1c y\x0b\x0c z",
    "it's we'll DON'T I'M", "<|endoftext|> in <|endoftext|>the<|startoftext|> middle", "é ́x Σσ İ",
    "12345 67 8.9 +1 (234) 555-0100", "\U0001f600\U0001f469‍\U0001f4bb emoji 你好", "\x00null\x00 byte",
    "tail spaces   ", "same words same words same words " * 40, "long" * 20_000, "a " * 30_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", 1, "extra", i)
            for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[11], rows[11], (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
