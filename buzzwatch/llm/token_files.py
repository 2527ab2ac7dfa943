"""Token ids as flat binary files that training jobs map into memory.

A shard is two files: ``<name>.bin`` holds the ids of its documents one after
the other as unsigned little-endian integers, ``<name>.idx`` holds a pair of
64-bit integers for each document, its doc_id and the position in the shard at
which its ids end. Shards and the documents in them are in ascending order of
doc_id. The manifest, a small table, lists each shard with its base: the number
of ids in all shards before it, from prefix sums over the shards' totals. A
document's position in the whole corpus is its shard's base plus its offset.

A task names its files anew each time that it runs and reports them in the
manifest, so a repeated task leaves files that nothing refers to, never half a
shard. The folder must be one that all executors reach, by a mounted path or a
file system that pyarrow knows.

Defined cases: a null or empty text is a document of the end id alone.
Documents with the same doc_id are all kept, next to each other; those without
one come first. An empty table gives an empty manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzwatch.llm.common import chunks, stored
from buzzwatch.llm.wordpieces import WordEncoder, read_tokenizer

# Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000
# Stands for a null doc_id in the shards.
NO_ID = -(1 << 63)


class TextEncoder:
    """Encodes texts whose words the tokenizer treats apart from the white space between them."""

    def __init__(self, definition: str, dtype: str):
        self.words = WordEncoder(definition, dtype)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as the bytes of an array."""
        split = [(text or "").encode().split() for text in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known = {}
                new = set().union(*split)
            found = self.words.encode([word.decode() for word in new])
            self.known.update((word.encode(), ids) for word, ids in found.items())
        return [b"".join(map(self.known.__getitem__, text)) for text in split]


@lru_cache(1)
def text_encoder(definition: str, dtype: str) -> TextEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return TextEncoder(definition, dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, dtype: str = "<u2",
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` to each and write the shards; returns the manifest.

    The texts must be in a form that the tokenizer at the path ``tokenizer``
    cuts at white space. ``dtype`` is the type of the stored ids.
    """
    definition = read_tokenizer(tokenizer)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = None, np.array([end_id], dtype).tobytes()
        width, position, n_docs, first = len(end), 0, 0, None
        system, base = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        for ids, texts in chunks(batches):
            if encoder is None:
                encoder, first = text_encoder(definition, dtype), ids[0]
                system.create_dir(base, recursive=True)
                data, index = (system.open_output_stream(f"{base}/{name}.{kind}") for kind in ("bin", "idx"))
            encoded = encoder.encode(texts)
            ends = position + np.cumsum([len(x) // width + 1 for x in encoded])
            data.write(end.join([*encoded, b""]))
            index.write(np.column_stack([np.array(ids, "<i8"), ends.astype("<i8")]).tobytes())
            position, n_docs = int(ends[-1]), n_docs + len(ids)
        if encoder is not None:
            data.close()
            index.close()
            yield pa.RecordBatch.from_pydict({"shard": [name], "first_doc": [first], "n_docs": [n_docs],
                                              "n_tokens": [position]}, schema=pa.schema(
                [("shard", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text))
               .repartitionByRange("id").sortWithinPartitions("id"))
    shards = stored(ordered.mapInArrow(write, "shard string, first_doc long, n_docs long, n_tokens long"), "shards")
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def map_file(uri: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the file system is mounted, read where it is not."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with system.open_input_file(path) as file:
        return file.read_buffer()


def read_token_files(manifest: DataFrame, folder: str, dtype: str = "<u2") -> DataFrame:
    """Each document of the shards: doc_id, its start in the corpus, its number of ids and their checksum.

    The checksum is the crc32 of the ids as unsigned little-endian 32-bit integers.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch["shard"].to_pylist(), batch["base"].to_pylist(), strict=True):
                index = np.frombuffer(map_file(f"{folder}/{shard}.idx"), "<i8").reshape(-1, 2)
                tokens = np.frombuffer(map_file(f"{folder}/{shard}.bin"), dtype)
                ends = index[:, 1]
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index[:, 0]), pa.array(base + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, manifest.count())
    rows = (manifest.select("shard", "base").repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
