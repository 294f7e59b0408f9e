"""Byte-level BPE encoding and decoding, with a segment tree over each piece's bytes.

A piece starts as single bytes. The tree's leaves hold, for every position where a token
starts, the rank of the pair that begins there; each inner node holds the smallest rank
below it with its position, the leftmost on ties. The root thus names the next merge. A
merge takes one token out of the chain and changes the ranks at three positions, each
updated along its path to the root. Many pieces of similar length are processed side by
side in numpy arrays.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.chunks import ChunkCache, in_groups

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int64(1) << np.int64(60)


class BytePairCodec:
    """Encodes and decodes with the ranks of a .tiktoken file; ids are ranks."""

    def __init__(self, lines: bytes, pattern: str = SPLIT):
        self.rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.token = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            self.token[rank] = token
        pairs = {
            (self.rank[token[:k]] << 32) | self.rank[token[k:]]: rank
            for token, rank in self.rank.items()
            for k in range(1, len(token))
            if token[:k] in self.rank and token[k:] in self.rank
        }
        self.pair = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pair.tolist()], np.int64)
        self.single = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(pattern).findall
        self.cache = ChunkCache(self.encode_many, most=300_000)

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or _NONE where the pair is no token."""
        key = (a << 32) | b
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where((self.pair[at] == key) & (a >= 0) & (b >= 0), self.pair_rank[at], _NONE)

    def _merged(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """The ids of pieces of at most ``width`` bytes, ``width`` being a power of two."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        size = np.array([len(p) for p in pieces])
        token = np.full((n, width + 2), -1, np.int64)  # one place on either side that never joins
        token[:, 1:-1] = np.where(np.arange(width) < size[:, None], self.single[raw], -1)
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        before[:, 0] = 0
        tree = np.full((n, 2 * width), _NONE, np.int64)
        rank = self._ranks(token[:, 1:-1].ravel(), token[:, 2:].ravel()).reshape(n, width)
        tree[:, width:] = np.where(rank < _NONE, rank * width + np.arange(width), _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            best = tree[live, 1]
            at = best % width + 1
            gone = after[live, at]
            beyond = after[live, gone]
            token[live, at] = best // width
            token[live, gone] = -1
            after[live, at] = beyond
            before[live, np.minimum(beyond, width + 1)] = at
            left = before[live, at]
            self._put(tree, width, live, gone - 1, np.full(len(live), _NONE))
            self._put(tree, width, live, at - 1, self._ranks(token[live, at], token[live, np.minimum(beyond, width + 1)]))
            has = left > 0
            self._put(tree, width, live[has], left[has] - 1, self._ranks(token[live[has], left[has]], token[live[has], at[has]]))
            live = live[tree[live, 1] < _NONE]
        return [row[row >= 0] for row in token]

    @staticmethod
    def _put(tree: np.ndarray, width: int, rows: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
        """Set one leaf in each of the given trees and renew its path to the root."""
        node = at + width
        tree[rows, node] = np.where(rank < _NONE, rank * width + at, _NONE)
        while width > 1:
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width //= 2

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece of the split, as little-endian unsigned 32-bit integers."""
        found, groups = {}, {}
        for piece in pieces:
            if piece in self.rank:
                found[piece] = self.rank[piece].to_bytes(4, "little")
            else:
                groups.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, group in groups.items():
            step = max(1, 400_000 // width)
            for at in range(0, len(group), step):
                part = group[at : at + step]
                found.update((p, ids.astype("<u4").tobytes()) for p, ids in zip(part, self._merged(part, width)))
        return found

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, which is split by the pattern first."""
        pieces = [[p.encode() for p in self.split(t)] for t in texts]
        ids = self.encode_pieces(list(dict.fromkeys(p for some in pieces for p in some)))
        return [b"".join(map(ids.__getitem__, some)) for some in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, BytePairCodec] = {}


def _codec(name: str) -> BytePairCodec:
    """One codec per worker process, with its cache, from a file that Spark has sent along."""
    if name not in _codecs:
        with open(SparkFiles.get(name), "rb") as file:
            _codecs[name] = BytePairCodec(file.read())
    return _codecs[name]


def _encoded(name: str, back: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            at = 0
            for texts in in_groups(t.as_py() for t in batch.column("text")):
                ids = list(codec.cache.ids(texts))
                columns = {"id": batch.column("id").slice(at, len(texts)), "ids": pa.array(ids, pa.binary())}
                if back:
                    columns["bytes"] = pa.array([codec.decode(one) for one in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
                at += len(texts)

    return run


def _decoded(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                raw = pa.array([codec.decode(ids.as_py()) for ids in part.column("ids")], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("ids"), raw], names=["id", "ids", "bytes"])

    return run


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", back: bool = False) -> DataFrame:
    """Rows (id, ids) with the ids of each whole text as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a .tiktoken file that Spark can read. Each match of the split
    pattern is encoded by itself, without special tokens. A null or empty text has no ids.
    Repeated ids, null ids and other columns do no harm: there is one row per input row.
    ``back`` also decodes the ids at once, into a column ``bytes`` as ``decode`` gives it.
    """
    name = _sent(docs, ranks)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, ids binary" + ", bytes binary" * back
    return docs.mapInArrow(_encoded(name, back), schema)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Rows (id, ids, bytes): the rows of ``encode`` with the bytes that their ids stand for."""
    name = _sent(encoded, ranks)
    return encoded.mapInArrow(_decoded(name), f"id {encoded.schema['id'].dataType.simpleString()}, ids binary, bytes binary")


def _sent(df: DataFrame, path: str) -> str:
    """Send a file to every executor; the name under which tasks find it."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Rows (id, n_tokens, ids_sha256, decoded_sha256) from the rows of ``decode``, with the columns ``more``."""
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("id", *more, n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
