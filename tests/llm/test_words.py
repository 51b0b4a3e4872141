"""Hashing words takes little memory, and a hash doesn't depend on where its word stands."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tidemark.llm.words import text_blocks, word_hashes, word_spans


def hashes(texts: list[str]) -> np.ndarray:
    return np.concatenate([word_hashes(data, *word_spans(data, offsets)[:2]) for _, data, offsets in text_blocks(pa.array(texts))])


def test_memory_does_not_follow_the_size_of_a_batch():
    column = pa.array(["one more text of some words " * 40] * 4000)
    tracemalloc.start()
    try:
        for _, data, offsets in text_blocks(column):
            word_hashes(data, *word_spans(data, offsets)[:2])
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()


def test_long_text_has_the_hashes_of_its_words():
    words = hashes(["alpha", "Beta", "gamma"])
    assert (hashes(["alpha beta gamma " * 40_000]) == np.tile(words, 40_000)).all()
