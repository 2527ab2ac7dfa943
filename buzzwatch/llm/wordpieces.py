"""Encoding of single words with a byte-level tokenizer file of the ``tokenizers`` library.

Texts consist of few different words, so the operators that turn texts into
ids encode each word once and look it up from then on. The tokenizer is read
once by the caller and travels to the tasks as text; the executors need no
file of their own.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Letters whose case and composition are the same to all libraries, then punctuation other than the apostrophe.
# Byte-level tokenizers cut such a word between the two and nowhere else.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@cache
def byte_alphabet() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte.

    The 188 printable bytes stand for themselves and the other 68, in ascending
    order, for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes words without added special tokens, truncation or padding.

    Most words are plain: the tokenizer's model alone gives their ids, in a
    third of the time that its whole chain of steps takes. All others go
    through that chain.
    """

    def __init__(self, definition: str, dtype: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.lower_case = '"Lowercase"' in json.dumps(json.loads(definition)["normalizer"])
        if self.tokenizer.get_vocab_size() > np.iinfo(np.dtype(dtype)).max + 1:
            raise ValueError(f"{dtype} can't hold the ids of this vocabulary")
        letter = np.dtype(dtype).char
        self.pack = cache(lambda n: struct.Struct(f"<{n}{letter}").pack)
        self.marks = cache(self._piece)

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word as the bytes of an array of ``dtype``."""
        found, others = {}, []
        for word in words:
            plain = PLAIN.fullmatch(word)
            if plain:
                found[word] = self._piece(plain[1]) + (self.marks(plain[2]) if plain[2] else b"")
            else:
                others.append(word)
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[word] = self.pack(len(encoding.ids))(*encoding.ids)
        return found

    def _piece(self, piece: str) -> bytes:
        """The ids of what the tokenizer doesn't cut before it merges."""
        if self.lower_case:
            piece = piece.lower()
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(byte_alphabet()))
        return self.pack(len(tokens))(*[token.id for token in tokens])
