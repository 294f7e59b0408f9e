"""Token ids stored with the fewest bits that the vocabulary needs.

A store is a folder of Parquet files. Each row is a block of whole documents:

- ``part``, ``block``: the place in the order of documents,
- ``first_token``: the tokens of this part before the block,
- ``doc_ids``, ``ends``: the documents, and where in the block each one ends,
- ``width``, ``packed``: ids of ``width`` bits each, lowest bit first, without gaps.

Token k of a block sits at bit ``k * width``, so any run of tokens can be read without
unpacking what comes before it, and a whole block unpacks in a few numpy steps. Documents
are in ascending order of id over parts and blocks. Spark's own writer commits the
files, so a task that is lost and run again leaves no half-written or doubled block.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelake.llm.chunks import ChunkCache, in_groups

_STORE = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("width", pa.int32()), ("packed", pa.binary()),
])
_STORE_SQL = "part int, block int, first_token long, doc_ids array<long>, ends array<long>, width int, packed binary"


def width_of(vocabulary: int) -> int:
    """The bits that an id below ``vocabulary`` needs, at least 1."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as one string of bits, ``width`` for each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a packed block, as unsigned 32-bit integers."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(packed, f"<u{size}", stop - start, start * size).astype("<u4")
    first = start * width // 8
    raw = np.frombuffer(packed, np.uint8)[first : -(-stop * width // 8)]
    skip = start * width - first * 8
    bits = np.unpackbits(raw, bitorder="little")[skip : skip + (stop - start) * width].reshape(-1, width)
    return (bits.astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


def chunk_cache(own: Tokenizer) -> ChunkCache:
    """A cache before a byte-level tokenizer."""
    vocabulary = own.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens that begin with a space
    spaced[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode(texts: list[str]) -> list[bytes]:
        found = own.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (one.ids for one in found)]

    def encode_run(chunks: list[str]) -> list[bytes]:
        """One long string costs the library less than many short ones. Its ids are cut where a token has the space of a chunk."""
        ids = np.array(own.encode_batch_fast(["".join(chunks)], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(spaced[ids])
        if len(starts) != len(chunks):  # not split at spaces alone
            return encode(chunks)
        packed, at = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [packed[a:b] for a, b in zip(at, at[1:])]

    return ChunkCache(encode, encode_run)


_caches: dict[str, tuple[ChunkCache, int]] = {}


def _tokenizer(name: str) -> tuple[ChunkCache, int]:
    """The tokenizer behind a chunk cache, and its vocabulary; one per worker process."""
    if name not in _caches:
        # Every core already has a task; the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        own = Tokenizer.from_file(SparkFiles.get(name))
        own.encode_special_tokens = True  # their strings in a text are ordinary text
        _caches[name] = chunk_cache(own), own.get_vocab_size()
    return _caches[name]


def _packed(name: str, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, vocabulary = _tokenizer(name)
        width, end = width_of(max(vocabulary, end_id + 1)), np.array([end_id], "<u4").tobytes()
        part, block, before = TaskContext.get().partitionId(), 0, 0
        docs, ends, found, held = [], [], [], 0

        def full() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(found), "<u4"), width)
            row = [[part], [block], [before], [docs], [ends], [width], [packed]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _STORE)], schema=_STORE)

        for batch in batches:
            ids = iter(batch.column("id").to_pylist())
            for texts in in_groups(t.as_py() for t in batch.column("text")):
                for one in cache.ids(texts):
                    found += (one, end)
                    held += len(one) // 4 + 1
                    docs.append(next(ids))
                    ends.append(held)
                    if held >= block_tokens:
                        yield full()
                        block, before = block + 1, before + held
                        docs, ends, found, held = [], [], [], 0
        if docs:
            yield full()

    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, block_tokens: int = 1 << 18, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the packed ids to the folder ``path``.

    ``tokenizer`` is the path of a tokenizer file that Spark can read. ``end_id``
    follows each document; a null or empty text has that id alone. Other columns are left
    out. Rows that repeat an id are stored one after the other, and rows with a null id
    come first. An empty table gives a store without blocks.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_packed(name, end_id, block_tokens), _STORE_SQL).write.mode("errorifexists").option("compression", "none").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store, each with ``start``: the tokens of all documents before it."""
    blocks = spark.read.schema(_STORE_SQL).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))  # a row for each file
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return blocks.join(F.broadcast(before), "part").select("*", (F.col("before") + F.col("first_token")).alias("start"))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.array([0, *row["ends"]], np.int64)
            ids = unpack(row["packed"], row["width"], 0, int(ends[-1]))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            columns = [row["doc_ids"], row["start"] + ends[:-1], np.diff(ends), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def token_sums(spark: SparkSession, path: str) -> DataFrame:
    """Rows (id, start, n_tokens, ids_crc32) of all documents, from the ids in a store."""
    blocks = read_blocks(spark, path).select("doc_ids", "ends", "width", "packed", "start")
    return blocks.mapInArrow(_sums, "id long, start long, n_tokens long, ids_crc32 long")
