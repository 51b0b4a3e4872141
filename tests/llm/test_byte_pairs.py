"""Byte-level tokens against the tokenizer library, and back."""

from __future__ import annotations

import hashlib
import random
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: "ids" and "bytes" clash with names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, ids string, bytes int"


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.load_ranks(ranks).ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of characters at which slices begin or end, and odd ones."""
    draw = random.Random(1)
    parts = [*"aabst'' '  \n\t1re2vlmd!?.　\x1c\x85é漢²٠🙂\x00", "'s", "'re", "'ll", "  ", " '"]
    found = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)]
    return [*found, None, "", " ", "'", "s", "it'", "a" * 5000, "ab" * 3000 + "'", "漢字" * 2000, " ".join(found) * 5, "same", "same"]


def test_tokens_are_those_of_the_library(spark, ranks, library, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    decoded = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, ranks), ranks)
    rows = {r.doc_id: r for r in decoded.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        data, row = (text or "").encode(), rows[i]
        assert row.ids == library.encode_ordinary(text or "") and bytes(row.bytes) == data
        sizes = [len(library.decode_single_token_bytes(token)) for token in row.ids]
        assert row.starts == [0, *accumulate(sizes)][: len(sizes)]


def test_every_character_is_cut_as_by_the_library(ranks, library):
    every = "".join(f"{chr(i)}a1" for i in [*range(0xD800), *range(0xE000, 0x30000)])
    data = np.frombuffer(every.encode(), dtype=np.uint8)
    ids, _, _ = byte_pairs.load_ranks(ranks).encode(data, np.array([0, len(data)]))
    assert ids.tolist() == library.encode_ordinary(every)


def test_bytes_that_are_not_utf8_and_empty_tables(spark, ranks):
    broken = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("cast(X'61FF62' as string)").alias("text"))
    assert bytes(byte_pairs.decode_bytes(byte_pairs.encode_bytes(broken, ranks), ranks).first()["bytes"]).decode() == "a�b"
    assert byte_pairs.decode_bytes(byte_pairs.encode_bytes(broken.limit(0), ranks), ranks).count() == 0


def test_stored_documents(spark, small_dir, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.byte_pair_tokens(spark, small_dir)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and dict(found.dtypes)["n_tokens"] == "bigint"
    expected = {}
    for doc, text in docs.items():
        ids = library.encode_ordinary(text)
        expected[doc] = (len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
