"""Byte-level pair encoding of texts, and back.

A text is first cut into slices: a contraction, a run of letters, of numbers or of
other marks (each with one blank before it, if there is one), or a run of white
space.  Every character is a function from the slice that is open before it to the
one open after it.  Such functions compose associatively, so a prefix scan over
whole arrays finds all cuts at once, without a regular expression.  The slices are
then merged by the ranks of the vocabulary, once for each slice that a worker meets.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_blocks

#: What is open after a character: nothing, a run, a blank that may lead one, or a contraction that lacks one or two letters.
CLOSED, LETTERS, NUMBERS, MARKS, SPACES, BLANK, ONE, TWO = range(8)
#: Kinds of characters.  The last white space before other text stands alone or, if it is a blank, leads what follows.
LETTER, NUMBER, MARK, SPACE, LAST_SPACE, LAST_BLANK, SHORT, LONG = range(8)
#: Per kind: what it leaves open if it begins a slice, and the open slices it continues with what they become.
RULES = {
    LETTER: (LETTERS, {LETTERS: LETTERS, BLANK: LETTERS, TWO: ONE, ONE: CLOSED}),
    NUMBER: (NUMBERS, {NUMBERS: NUMBERS, BLANK: NUMBERS}),
    MARK: (MARKS, {MARKS: MARKS, BLANK: MARKS}),
    SPACE: (SPACES, {SPACES: SPACES}),
    LAST_SPACE: (CLOSED, {}),
    LAST_BLANK: (BLANK, {}),
    SHORT: (ONE, {MARKS: MARKS, BLANK: MARKS}),
    LONG: (TWO, {MARKS: MARKS, BLANK: MARKS}),
}
#: Letters that make a contraction with an apostrophe.
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]
#: Characters that are composed one after the other, in all rows of a block at once.
ROW = 64
#: Slices that a worker remembers, and the bytes of the longest of them.
REMEMBERED, LONGEST = 400_000, 64


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point: letters, numbers and white space as the tokenizer library knows them."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, MARK, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        single = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(single.encode_ordinary(every)).decode("utf-8")
        kinds[np.frombuffer(found.encode("utf-32-le"), dtype="<u4")] = kind
    return kinds


class Transitions:
    """All functions that texts can compose from single characters, and how they compose."""

    def __init__(self) -> None:
        states = range(len(RULES))
        steps = [tuple(joins.get(s, opens) for s in states) for opens, joins in RULES.values()]
        self.begins = np.array([[s not in joins for s in states] for _, joins in RULES.values()])
        # The first character of a text doesn't depend on what was open before it.
        steps += [(step[CLOSED],) * len(states) for step in steps]
        known = {step: i for i, step in enumerate(dict.fromkeys(steps))}
        self.of_kind = np.array([known[step] for step in steps], dtype=np.uint16)
        found = list(known)
        for step in found:
            for single in steps:
                both = tuple(single[s] for s in step)
                if both not in known:
                    known[both] = len(known)
                    found.append(both)
        self.count = len(found)
        self.both = np.array([known[tuple(g[s] for s in f)] for f in found for g in found], dtype=np.uint16)
        self.after = np.array([f[CLOSED] for f in found], dtype=np.uint8)

    def compose(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        return self.both.take(first.astype(np.uint32) * self.count + then)

    def scan(self, steps: np.ndarray) -> np.ndarray:
        """For each place the composition of all functions up to it."""
        if len(steps) <= 1:
            return steps
        rows = -(-len(steps) // ROW)
        grid = np.zeros(rows * ROW, dtype=np.uint16)
        grid[: len(steps)] = steps
        grid = np.ascontiguousarray(grid.reshape(rows, ROW).T)
        for i in range(1, ROW):
            grid[i] = self.compose(grid[i - 1], grid[i])
        if rows > 1:
            before = self.scan(grid[-1])[:-1]
            grid[:, 1:] = self.compose(before, grid[:, 1:])
        return grid.T.ravel()[: len(steps)]


transitions = lru_cache(maxsize=1)(Transitions)


def slice_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places where a slice begins; ``firsts`` are the places of the texts' first characters."""
    table = transitions()
    kinds = character_kinds()[codes]
    last = np.zeros(len(codes), dtype=bool)
    last[firsts[1:] - 1] = last[-1:] = True
    ahead = np.zeros(len(codes) + 2, dtype=codes.dtype)
    ahead[: len(codes) - 1] = codes[1:]
    ahead[: len(codes)][last] = 0
    space = kinds == SPACE
    leading = space & ~last
    leading[:-1] &= ~space[1:]
    blank = codes == ord(" ")
    at = np.flatnonzero(codes == ord("'"))
    for end in CONTRACTIONS:
        fits = ahead[at] == ord(end[0])
        if len(end) == 2:
            fits &= ahead[at + 1] == ord(end[1])
        kinds[at[fits]] = SHORT if len(end) == 1 else LONG
    kinds[leading] = np.where(blank[leading], LAST_BLANK, LAST_SPACE)
    symbols = kinds.copy()
    symbols[firsts] += len(RULES)
    state = np.zeros(len(codes), dtype=np.uint8)
    state[1:] = table.after[table.scan(table.of_kind[symbols])[:-1]]
    state[firsts] = CLOSED
    return np.flatnonzero(table.begins[kinds, state])


class BytePairs(dict):
    """A vocabulary of byte strings by rank; as a mapping, the packed ids of the slices met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        if any(bytes([i]) not in ranks for i in range(256)):
            raise ValueError("the vocabulary lacks some single bytes, so some texts could not be encoded")
        self.ranks = ranks
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.sizes, self.begins = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), dtype=np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        rank = self.ranks.get(piece)
        if len(piece) > LONGEST:
            ids = self.merge_long(piece) if rank is None else [rank]
            return pack(f"<{len(ids)}i", *ids)
        ids = self.merge(piece) if rank is None else [rank]
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = pack(f"<{len(ids)}i", *ids)
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Ids after joining neighbours of the least rank, leftmost first, while any pair is in the vocabulary."""
        get, never = self.ranks.get, len(self.sizes)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < never:
            i = pairs.index(least)
            del pairs[i]
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            if i:
                pairs[i - 1] = get(parts[i - 1] + joined, never)
            if i < len(pairs):
                pairs[i] = get(joined + parts[i + 1], never)
        return [self.ranks[part] for part in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """As ``merge``, with the open pairs in a heap, so that time grows hardly faster than the piece."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, i, upto = heappop(pairs)
            # A part that has grown or gone since the pair was seen no longer ends where it did.
            middle = end[i]
            if middle in (0, n, upto) or end[middle] != upto:
                continue
            end[i], end[middle] = upto, 0
            if upto < n:
                before[upto] = i
                if (rank := ranks.get(piece[i : end[upto]])) is not None:
                    heappush(pairs, (rank, i, end[upto]))
            if i and (rank := ranks.get(piece[before[i] : upto])) is not None:
                heappush(pairs, (rank, before[i], upto))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in ``data``, the byte where each token begins, and the tokens before each text."""
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype="<u4")
        places = np.flatnonzero((data & 0xC0) != 0x80)
        firsts = np.searchsorted(places, np.unique(offsets[offsets < len(data)]))
        cuts = [*places[slice_starts(codes, firsts)].tolist(), len(raw)] if len(codes) else [0]
        ids = np.frombuffer(b"".join([self[raw[a:b]] for a, b in zip(cuts, cuts[1:])]), dtype="<i4")
        ends = np.cumsum(self.sizes[ids])
        return ids, ends - self.sizes[ids], np.searchsorted(ends, offsets, "right")

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, each put where its token begins."""
        sizes = self.sizes[ids]
        return self.bytes[np.repeat(self.begins[ids] - starts, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(maxsize=1)
def load_ranks(content: bytes) -> BytePairs:
    """Vocabulary from a rank file: lines with a token in base 64 and its rank."""
    lines = (line.split() for line in content.splitlines() if line)
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in lines})


def default_ranks(folder: str | None = None) -> bytes:
    """Content of the rank file ``byte_bpe_multi_50k.tiktoken`` in a folder, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


def _pieces_of(data: bytes, bounds: np.ndarray) -> pa.Array:
    """``data`` cut at ``bounds`` as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


#: Columns that the encoding can return, and their types.
COLUMNS = {"ids": "array<int>", "starts": "array<int>", "packed": "binary", "bytes": "binary"}


def encode_bytes(docs: DataFrame, ranks: bytes, text: str = "text", key: str = "doc_id", columns: tuple[str, ...] = ("ids", "starts")) -> DataFrame:
    """Token ids of whole texts.

    Returns a row for each of ``docs`` with ``key`` and the wanted ``columns``: ``ids``, ``starts`` (the byte of the
    text where each token begins), ``packed`` (the ids as 32-bit numbers, lowest byte first) and ``bytes`` (decoded from the
    ids).  NULL and empty texts have no tokens.  Bytes that aren't UTF-8 count as the
    replacement character.  ``ranks`` is the content of a rank file, so no task needs the file.
    A worker holds a few megabytes of text at a time, or one text if that is longer.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_ranks(ranks)
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                ids, starts, before = vocabulary.encode(data, offsets)
                lists = before.astype(np.int32)
                make = {
                    "ids": lambda: pa.ListArray.from_arrays(lists, ids),
                    "starts": lambda: pa.ListArray.from_arrays(lists, (starts - np.repeat(offsets[:-1], np.diff(before))).astype(np.int32)),
                    "packed": lambda: _pieces_of(ids.tobytes(), 4 * before),
                    "bytes": lambda: _pieces_of(vocabulary.decode(ids, starts), np.append(starts, vocabulary.sizes[ids].sum())[before]),
                }
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(offsets) - 1), *(make[c]() for c in columns)], names=[key, *columns])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.make_valid_utf8(text)).mapInArrow(compute, f"`{key}` {kind}, {', '.join(f'{c} {COLUMNS[c]}' for c in columns)}")


def decode_bytes(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``bytes``: what the ``ids`` of each row stand for."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_ranks(ranks)
        for batch in batches:
            ids, starts = batch.column("ids"), batch.column("starts")
            texts = [vocabulary.decode(np.asarray(i.values), np.asarray(s.values)) if i.is_valid else None for i, s in zip(ids, starts, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "bytes"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(compute, f"{kinds}, bytes binary")
