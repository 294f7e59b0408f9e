"""Token output and byte-level BPE against the libraries, text by text."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.conftest import DOCS, ODD
from tracelake.llm import byte_bpe, packed_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = ODD + [" lead", "tail  ", "a\n b", "\t\ta b\r\n c", "don't we'll", "é  b", "<|endoftext|> is text"]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packing_gives_back_any_part(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 1001).astype("<u4")
    packed = packed_tokens.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for a, b in ((0, 1001), (5, 6), (333, 900), (1000, 1001), (4, 4)):
        assert (packed_tokens.unpack(packed, width, a, b) == ids[a:b]).all()


def test_store_holds_the_library_ids(spark, documents, tmp_path):
    path = str(tmp_path / "store")
    tokenizer = os.path.join(FOLDER, "byte_bpe_50k.json")
    packed_tokens.write_tokens(documents(TEXTS).repartition(3), tokenizer, path, end_id=2, block_tokens=40)
    own = Tokenizer.from_file(tokenizer)
    own.encode_special_tokens = True
    start, want = 0, []
    for k, text in enumerate(TEXTS):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, packed_tokens.token_sums(spark, path).collect())) == want


def test_encoding_starts_no_threads(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "")  # so that the value from before is put back
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    monkeypatch.setattr(packed_tokens, "_caches", {})
    monkeypatch.setattr(packed_tokens.SparkFiles, "get", lambda name: os.path.join(FOLDER, name))
    cache, _ = packed_tokens._tokenizer("byte_bpe_50k.json")
    before = len(os.listdir("/proc/self/task"))
    list(cache.ids([f"word{k} other{k}" for k in range(1000)]))
    assert len(os.listdir("/proc/self/task")) == before


def test_new_words_are_encoded_as_one_string():
    own = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    own.encode_special_tokens = True

    class Counted:
        strings = 0
        get_vocab = own.get_vocab

        def encode_batch_fast(self, texts, **options):
            self.strings += len(texts)
            return own.encode_batch_fast(texts, **options)

    rng = random.Random(3)
    mixed = ["".join(rng.choice("ab1.é\u00a0日\n\t  ") for _ in range(rng.randint(1, 30))) for _ in range(500)]
    cache = packed_tokens.chunk_cache(Counted())
    for texts in (TEXTS, mixed, mixed[:9]):
        for text, ids in zip(texts, cache.ids(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == own.encode(text or "", add_special_tokens=False).ids, text
    counted = Counted()
    list(packed_tokens.chunk_cache(counted).ids([" ".join(f"word{k}" for k in range(1000))]))
    assert counted.strings == 2  # the first word, and all others


def test_empty_store(spark, tmp_path):
    path = str(tmp_path / "store")
    packed_tokens.write_tokens(spark.createDataFrame([], DOCS), os.path.join(FOLDER, "byte_bpe_50k.json"), path, end_id=2)
    assert packed_tokens.token_sums(spark, path).count() == 0


def test_ids_equal_the_library_and_decode_back(documents):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(" \n\tab1.é'") for _ in range(40)) for _ in range(300)]
    with open(RANKS, "rb") as file:
        codec = byte_bpe.BytePairCodec(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.rank, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(documents(texts), RANKS), RANKS).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()
