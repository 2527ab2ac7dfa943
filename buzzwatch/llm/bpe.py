"""Byte-level BPE encoding through a table of distinct words, and decoding through a table of pieces.

A byte-level tokenizer never joins what stands before white space with what
follows, so a text is the sequence of its words, each with the white space
before it, and its ids are theirs in the same order. Encoding therefore takes
three steps:

1. Texts are split into words, block by block, and each block lists its
   distinct words.
2. The words of all blocks meet by their hash, and each distinct word is
   encoded once.
3. The ids return to their blocks. There, the texts arrive as positions in the
   list of words, and are put together.

Only the lists of distinct words and the compressed positions move between
tasks, which is about as much as the input. Blocks are bounded, so a very long
text or a large table needs no more memory than a small one. The documents are
read twice, once for the words and once for the positions, and a block is known
by a digest of its texts. They must therefore come in the same order both
times, as they do from a stored table; if not, the job fails.

Defined cases: a null or empty text has no ids, and null or no ids decode to
the empty text. Repeated rows are all kept. An empty table gives an empty
result. Special tokens that stand in a text count as such, as the tokenizer
reads them.
"""

from __future__ import annotations

import itertools
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from buzzwatch.llm.common import chunks, release_memory
from buzzwatch.llm.wordpieces import WordEncoder, byte_alphabet, read_tokenizer

# The 25 characters with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A block ends with the text in which it reaches one of these.
BLOCK_WORDS = 400_000
BLOCK_DISTINCT = 100_000
# This byte occurs in no UTF-8 text.
BETWEEN = b"\xff"
# Texts decoded at a time.
DECODED = 500

TEXTS = pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                   ("codes", pa.binary())])
WORDS = pa.schema([("block", pa.string()), ("part", pa.int32()), ("slots", pa.binary()), ("words", pa.binary())])
IDS = pa.schema([("block", pa.string()), ("slots", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary())])


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
    return _squeeze(planes)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_expand(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _blocks(batches: Iterable[pa.RecordBatch], most_words: int) -> Iterator[tuple[str, list[dict], list[str]]]:
    """Blocks of texts: a digest, the texts as positions of their words, and the distinct words in order."""
    slots: defaultdict[str, int] = defaultdict()
    slots.default_factory = slots.__len__
    rows, n_words, digest = [], 0, blake2b(digest_size=16)
    for ids, texts in chunks(batches):
        split = [WORD.findall(text or "") for text in texts]
        counts = [len(words) for words in split]
        codes = np.fromiter(map(slots.__getitem__, itertools.chain.from_iterable(split)), np.uint32, sum(counts))
        rows.append({"doc_ids": ids, "counts": counts, "codes": _pack(codes)})
        digest.update(BETWEEN.join([(text or "").encode() for text in texts] + [b""]))
        n_words += len(codes)
        if n_words >= most_words or len(slots) >= BLOCK_DISTINCT:
            yield digest.hexdigest(), rows, list(slots)
            slots.clear()
            rows, n_words, digest = [], 0, blake2b(digest_size=16)
    if rows:
        yield digest.hexdigest(), rows, list(slots)


def code_texts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The texts (the second column) of each block as positions of their words."""
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows, _ in _blocks(batches, block_words):
            yield pa.RecordBatch.from_pylist([{"block": block, **row} for row in rows], TEXTS)
        release_memory()

    return docs.mapInArrow(code, from_arrow_schema(TEXTS))


def list_words(docs: DataFrame, parts: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The distinct words of each block with their positions, dealt out by hash."""
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, listed in _blocks(batches, block_words):
            words = [word.encode() for word in listed]
            part_of = np.fromiter((zlib.crc32(word) % parts for word in words), np.int64, len(words))
            order = np.argsort(part_of, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(part_of[order])) + 1) if words else [order]
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "part": int(part_of[slots[0]]) if words else 0, "slots": _pack(np.diff(slots, prepend=0)),
                  "words": _squeeze(BETWEEN.join([words[i] for i in slots.tolist()]))} for slots in groups], WORDS)
        release_memory()

    return docs.mapInArrow(split, from_arrow_schema(WORDS))


def encode_words(words: DataFrame, definition: str, parts: int) -> DataFrame:
    """The ids of the blocks' words; words that are equal meet in one task, which encodes them once."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = None, {}
        for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            encoder = encoder or WordEncoder(definition)
            joined = _expand(row["words"])
            listed = joined.split(BETWEEN) if joined else []
            new = set(listed) - known.keys()
            known.update((word.encode(), ids) for word, ids in encoder.encode([w.decode() for w in new]).items())
            found = [known[word] for word in listed]
            yield pa.RecordBatch.from_pylist(
                [{"block": row["block"], "slots": row["slots"], "counts": _pack(np.array([len(x) // 4 for x in found])),
                  "ids": _pack(np.frombuffer(b"".join(found), "<u4"))}], IDS)
        encoder = known = None
        release_memory()

    return words.repartition(parts, "part").mapInArrow(encode, from_arrow_schema(IDS))


def _assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a block's texts from the ids of its words."""
    if len(texts) and not len(words) or len(words) and not len(texts):
        raise ValueError("the documents came in another order when they were read again; store them first")
    slots, counts, ids = [], [], []
    for row in words.to_pylist():
        slots.append(np.cumsum(_unpack(row["slots"]), dtype=np.int64))
        counts.append(_unpack(row["counts"]))
        ids.append(_unpack(row["ids"]).view("<i4"))
    ids_of = _lists(np.concatenate([np.zeros(0, int), *counts]), np.concatenate([np.zeros(0, "<i4"), *ids]))
    place = np.empty(len(ids_of), np.int64)
    place[np.concatenate([np.zeros(0, int), *slots])] = np.arange(len(ids_of))
    doc_ids, parts = [], []
    for row in texts.to_pylist():
        listed = ids_of.take(pa.array(place[_unpack(row["codes"])]))
        ends = np.cumsum([0, *row["counts"]])
        offsets = listed.offsets.to_numpy()[ends] - listed.offsets[0].as_py()
        parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed.flatten()))
        doc_ids += row["doc_ids"]
    release_memory()
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.chunked_array(parts, pa.list_(pa.int32()))})


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(values))


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
           block_words: int = BLOCK_WORDS) -> DataFrame:
    """A row with ``doc_id`` and the array ``ids`` for each document, by the tokenizer file at a path."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = docs.select(F.col(doc_id).cast("long"), F.col(text))
    ids = encode_words(list_words(listed, parts, block_words), read_tokenizer(tokenizer), parts)
    return (code_texts(listed, block_words).groupBy("block").cogroup(ids.groupBy("block"))
            .applyInArrow(_assemble, "doc_id long, ids array<int>"))


def piece_bytes(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    byte_of = {chr(c): b for b, c in byte_alphabet().items()}
    content = json.loads(definition)
    pieces = {i: piece for piece, i in content["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"] for token in content["added_tokens"]}
    return [bytes(byte_of[c] for c in p) if all(c in byte_of for c in p) else p.encode()
            for p in (pieces.get(i, "") for i in range(max(pieces) + 1))]


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array of ids; the table of pieces is as large as the vocabulary and goes to every task."""
    pieces = piece_bytes(read_tokenizer(tokenizer))

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        table, texts = pa.array(pieces, pa.binary()), []
        for start in range(0, len(arrays), DECODED):
            part = arrays.slice(start, DECODED)
            bytes_of = table.take(part.flatten())
            _, offsets, data = bytes_of.buffers()
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()])
            cuts = np.frombuffer(offsets, np.int32)[ends].tolist() if len(bytes_of) else [0] * len(ends)
            data = memoryview(data or b"")
            texts.append(pa.array((str(data[a:b], "utf-8", "replace") for a, b in itertools.pairwise(cuts)), pa.string()))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())

    return text_of(ids)
