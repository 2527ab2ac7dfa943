"""Token files and BPE round trips against the tokenizers library itself."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buzzwatch.llm import bpe, token_files
from buzzwatch.llm.wordpieces import tokenizer_path
from buzzwatch.session import new_folder


@pytest.fixture
def word_bpe():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")


def encoded(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_every_text_in_order(spark, odd_documents, word_bpe):
    folder = new_folder(spark, "token_files")
    manifest = token_files.write_token_files(odd_documents, folder, word_bpe, end_id=1)
    found = token_files.read_token_files(manifest, folder).collect()
    texts = sorted(((r.doc_id, r.text) for r in odd_documents.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    start, expected = 0, []
    for doc_id, text in texts:
        ids = [*encoded(word_bpe, text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert Counter(map(tuple, found)) == Counter(expected)


def test_token_files_of_no_documents(spark, no_documents, word_bpe):
    folder = new_folder(spark, "token_files")
    manifest = token_files.write_token_files(no_documents, folder, word_bpe, end_id=1)
    assert token_files.read_token_files(manifest, folder).collect() == []


def test_ids_must_fit_the_files(byte_bpe):
    with pytest.raises(ValueError):
        token_files.TextEncoder(open(byte_bpe, encoding="utf-8").read(), "<u1")


def test_bpe_equals_the_library_and_decodes_back(odd_documents, byte_bpe):
    result = bpe.encode(odd_documents, byte_bpe).select("doc_id", "ids", bpe.decode(F.col("ids"), byte_bpe).alias("back"))
    library = Tokenizer.from_file(byte_bpe)
    expected = []
    for row in odd_documents.collect():
        ids = encoded(byte_bpe, row.text)
        expected.append((row.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)))
    assert Counter((r.doc_id, tuple(r.ids), r.back) for r in result.collect()) == Counter(expected)


def test_small_blocks_give_the_same_ids(odd_documents, byte_bpe):
    whole = {(r.doc_id, tuple(r.ids)) for r in bpe.encode(odd_documents, byte_bpe).collect()}
    cut = bpe.encode(odd_documents, byte_bpe, block_words=3)
    assert {(r.doc_id, tuple(r.ids)) for r in cut.collect()} == whole


def test_bpe_of_no_documents(no_documents, byte_bpe):
    assert bpe.encode(no_documents, byte_bpe).collect() == []


def test_cut_characters_decode_as_the_library_does(spark, byte_bpe):
    ids = [encoded(byte_bpe, "\U0001f469你")[:n] for n in range(5)]
    rows = spark.createDataFrame([(x,) for x in [*ids, None]], "ids array<int>")
    library = Tokenizer.from_file(byte_bpe)
    found = [r[0] for r in rows.coalesce(1).select(bpe.decode(F.col("ids"), byte_bpe)).collect()]
    assert found == [*(library.decode(x, skip_special_tokens=False) for x in ids), ""]
