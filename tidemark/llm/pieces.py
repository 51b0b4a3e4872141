"""Encoding texts into vocabulary pieces, and back, with the n best segmentations.

A text is cut before white space, where no piece continues, into chunks.  For each chunk
a forward Viterbi pass over the lattice of pieces gives the best score up to
every position.  A backward A* search from the chunk's end uses these scores as
its estimate of what remains; as they are exact, it puts out the segmentations in order.
The best segmentations of a text combine those of its chunks.  Short chunks, nearly all,
go through both passes together; long ones, as in texts without spaces, one by one.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, heapreplace
from itertools import chain
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.lattices import LONGEST, Trie, cut_to_arrays

SPACE = "▁"
#: A run of spaces with the word after it, without other white space in front.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Added to ranks before their logarithm, as the most frequent pieces are nearly equally frequent.
SHIFT = 50.0
#: A piece found in a text: its length, score and ids.
Match = tuple[int, float, tuple[int, ...]]
#: Bytes of chunks that a worker remembers before it starts anew, and about what one takes besides its characters.
REMEMBERED, ENTRY = 200_000_000, 300
#: Characters of texts, and of new chunks, that are worked on together.
TOGETHER = 300_000


class Known(dict):
    """Chunks, numbered when they are first looked up, and their best segmentations in arrays.

    ``first`` gives the best segmentation of each chunk, which its others follow, and ``cost`` what the second one costs.
    """

    def __init__(self):
        self.new: list[str] = []
        self.first, self.count, self.cost = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.score, self.start, self.length, self.ids = np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ways = self.pieces = 0

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = number = len(self)
        return number

    def size(self) -> int:
        return ENTRY * len(self) + 8 * self.pieces

    def add(self, numbers: list[int], count: np.ndarray, score: np.ndarray, start: np.ndarray, length: np.ndarray, ids: np.ndarray) -> None:
        """Keep the segmentations of some chunks, given as by ``cut_to_arrays``."""
        self.first, self.count, self.cost = (_with_room(column, len(self)) for column in (self.first, self.count, self.cost))
        ways, pieces = self.ways + len(score), self.pieces + len(ids)
        self.score, self.start, self.length = (_with_room(column, ways) for column in (self.score, self.start, self.length))
        self.ids = _with_room(self.ids, pieces)
        first = np.cumsum(count) - count
        self.first[numbers], self.count[numbers] = self.ways + first, count
        self.cost[numbers] = np.where(count > 1, score[first] - score[np.minimum(first + 1, len(score) - 1)], np.inf)
        self.score[self.ways : ways], self.start[self.ways : ways], self.length[self.ways : ways] = score, self.pieces + start, length
        self.ids[self.pieces : pieces] = ids
        self.ways, self.pieces = ways, pieces

    def scores(self, number: int) -> list[float]:
        """Scores of all segmentations of a chunk."""
        return self.score[self.first[number] :][: self.count[number]].tolist()

    def spell(self, ways: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some segmentations, end to end, and where among these each begins (and the last ends)."""
        length = self.length[ways]
        edges = np.concatenate([[0], np.cumsum(length)])
        return self.ids[np.repeat(self.start[ways] - edges[:-1], length) + np.arange(edges[-1])], edges


def _with_room(column: np.ndarray, size: int) -> np.ndarray:
    """The column, or a copy with room to grow if it is shorter than ``size``."""
    if size <= len(column):
        return column
    more = np.empty(2 * size, column.dtype)
    more[: len(column)] = column
    return more


class Pieces:
    """A vocabulary of pieces with scores, bytes standing in for characters it lacks.

    ``entries`` are (piece, score) in order of id; pieces like ``<0x0A>`` stand for bytes.
    """

    def __init__(self, entries: list[tuple[str, float]], special: frozenset[int] = frozenset()):
        self.ids, self.bytes = {}, {}
        low = min((score for _, score in entries), default=0.0) - 10.0
        for i, (piece, score) in enumerate(entries):
            if m := re.fullmatch(r"<0x([0-9A-F]{2})>", piece):
                self.bytes[int(m[1], 16)] = i
            elif i not in special:
                self.ids[piece] = (i, score)
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no piece for some bytes, so some texts could not be restored")
        spelling = [piece.encode("utf-8", "surrogatepass") for piece, _ in entries]
        for b, i in self.bytes.items():
            spelling[i] = bytes([b])
        self.spelling = pa.array(spelling, pa.large_binary())
        self.byte_score = low
        self.letters = frozenset(piece for piece in self.ids if len(piece) == 1)
        self.finder = ahocorasick.Automaton()
        for piece, (i, _) in self.ids.items():
            self.finder.add_word(piece, i)
        self.finder.make_automaton()
        self.matches: list[Match] = [(len(piece), score, (i,)) for i, (piece, score) in enumerate(entries)]
        self.trie = Trie(self.ids, [self.bytes[b] for b in range(256)], low)
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.memory: dict[int, Known] = {}

    def lattice(self, chunk: str) -> tuple[list[float], list[Match | None], list[list[Match]]]:
        """For each position the best score up to it, the last piece of that way, and all pieces that end there."""
        best, last, ending = [0.0] + [-math.inf] * len(chunk), [None] * (len(chunk) + 1), [[] for _ in range(len(chunk) + 1)]
        found = ((end, self.matches[i]) for end, i in self.finder.iter(chunk))
        if not self.letters.issuperset(chunk):
            found = sorted([*found, *self._spelt(chunk)], key=lambda match: match[0])
        for end, piece in found:
            end += 1
            score = best[end - piece[0]] + piece[1]
            ending[end].append(piece)
            if score > best[end]:
                best[end], last[end] = score, piece
        return best, last, ending

    def _spelt(self, chunk: str) -> Iterator[tuple[int, Match]]:
        """Characters that are no piece, as bytes."""
        for at, letter in enumerate(chunk):
            if letter not in self.letters:
                ids = tuple(self.bytes[b] for b in letter.encode("utf-8"))
                yield at, (1, self.byte_score * len(ids), ids)

    def best_of_chunk(self, chunk: str, n: int) -> list[tuple[float, bytes]]:
        """Scores and ids (as 32-bit numbers) of a chunk's ``n`` best segmentations, best first.

        The estimate of an open way is the exact score of the best segmentation it
        leads to, so a way that ``n - 1`` others already beat is never opened.
        """
        best, last, ending = self.lattice(chunk)
        heap = [(-best[-1], 0, len(chunk), 0.0, ())]
        found, order, others = [], 0, [-math.inf] * (n - 1)
        while heap and len(found) < n:
            _, _, at, behind, path = heappop(heap)
            more = len(found) < n - 1
            while at:
                onward = last[at]
                for piece in ending[at] if more else ():
                    estimate = best[at - piece[0]] + piece[1] + behind
                    if estimate > others[0] and piece is not onward:
                        heapreplace(others, estimate)
                        order += 1
                        heappush(heap, (-estimate, order, at - piece[0], piece[1] + behind, (piece[2], path)))
                at -= onward[0]
                behind += onward[1]
                path = (onward[2], path)
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            found.append((behind, pack(f"<{len(ids)}i", *ids)))
        return found

    def _cut_new(self, known: Known, n: int) -> None:
        """Find the segmentations of chunks that were numbered but not cut yet."""
        new, known.new = known.new, []
        numbers, short, size = [], [], 0
        for number, chunk in enumerate(new, len(known) - len(new)):
            if len(chunk) > LONGEST:
                ways = self.best_of_chunk(chunk, n)
                ids = [np.frombuffer(way, "<i4") for _, way in ways]
                length = np.array([len(way) for way in ids])
                known.add([number], np.array([len(ways)]), np.array([score for score, _ in ways]), np.cumsum(length) - length, length, np.concatenate(ids))
                continue
            numbers.append(number)
            short.append(chunk)
            size += len(chunk)
            if size > TOGETHER:
                known.add(numbers, *cut_to_arrays(self.trie, short, n))
                numbers, short, size = [], [], 0
        if short:
            known.add(numbers, *cut_to_arrays(self.trie, short, n))

    def chunks(self, text: str) -> list[str]:
        text = SPACE + text.replace(" ", SPACE)
        return CHUNK.findall(text) if self.apart else [text]

    def encode(self, text: str, n: int = 1) -> list[tuple[float, bytes]]:
        """Scores and ids of a text's ``n`` best segmentations (fewer if there are no more).

        An empty text has one segmentation without pieces.
        """
        return next(self.encode_all([text], n))

    def encode_all(self, texts: list[str], n: int = 1) -> Iterator[list[tuple[float, bytes]]]:
        """``encode`` for each text, with the new chunks of several texts cut together."""
        at = 0
        while at < len(texts):
            parts, size = [], 0
            while at < len(texts) and size <= TOGETHER:
                parts.append(self.chunks(texts[at]) if texts[at] else [])
                size += len(texts[at])
                at += 1
            if sum(known.size() for known in self.memory.values()) > REMEMBERED:
                self.memory.clear()
            known = self.memory.setdefault(n, Known())
            numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(parts)), np.int64, sum(map(len, parts)))
            self._cut_new(known, n)
            yield from self._combine(known, numbers, [len(part) for part in parts], n)

    @staticmethod
    def _combine(known: Known, numbers: np.ndarray, counts: list[int], n: int) -> Iterator[list[tuple[float, bytes]]]:
        """The ``n`` best segmentations of texts from those of their chunks, of which each text has ``counts``."""
        best, costs = known.first[numbers], known.cost[numbers]
        ids, edges = known.spell(best)
        scores, b = known.score[best].tolist(), 0
        for count in counts:
            a, b = b, b + count
            ways = [(math.fsum(scores[a:b]), ids[edges[a] : edges[b]].tobytes())]
            if n > 1 and count:
                # Only the chunks whose second choice costs least can differ from the best.
                cheap = [costs[a:b].argmin()] if n == 2 else np.argsort(costs[a:b], kind="stable")[: n - 1]
                options = {a + int(i): known.scores(numbers[a + i]) for i in cheap}
                for score, choice in _next_best(options, ways[0][0], n - 1):
                    parts, done = [], edges[a]
                    for i, k in sorted(choice.items()):
                        parts += [ids[done : edges[i]], known.spell(best[i : i + 1] + k)[0]]
                        done = edges[i + 1]
                    ways.append((score, b"".join([*parts, ids[done : edges[b]]])))
            yield ways

    def decode(self, ids: list[int]) -> str:
        """The text that a list of ids stands for."""
        return next(self.decode_all(pa.array([ids], pa.list_(pa.int32()))))

    def decode_all(self, lists: pa.ListArray) -> Iterator[str | None]:
        """``decode`` for each list; None for NULL."""
        spelt = self.spelling.take(lists.flatten())
        _, ends, data = spelt.buffers()
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        edges = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(counts)])] if len(spelt) else np.zeros(len(lists) + 1, np.int64)
        data = memoryview(data or b"")
        for a, b, known in zip(edges[:-1].tolist(), edges[1:].tolist(), lists.is_valid().to_pylist(), strict=True):
            yield str(data[a:b], "utf-8", "surrogatepass").replace(SPACE, " ")[1:] if known else None


def _next_best(options: dict[int, list[float]], total: float, n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` best combinations after the first, of choices with the scores in ``options`` at each place."""
    heap, seen, found = [(-total, ())], {()}, []
    while heap and len(found) <= n:
        score, choice = heappop(heap)
        found.append((-score, dict(choice)))
        for i, ways in options.items():
            now = dict(choice)
            k = now.get(i, 0)
            if k + 1 < len(ways):
                key = tuple(sorted((now | {i: k + 1}).items()))
                if key not in seen:
                    seen.add(key)
                    heappush(heap, (score + ways[k] - ways[k + 1], key))
    return found[1 : n + 1]


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> Pieces:
    """Vocabulary of a SentencePiece model.

    Models trained by merging pairs hold the order of the merges in place of scores.
    Their pieces get the probabilities of Zipf's law with a shifted rank, which sum to
    one.  The best segmentation then is mostly, not always, that of merging pairs.
    """
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_proto=model)
    ids = range(source.get_piece_size())
    scores = [source.get_score(i) for i in ids]
    if all(s <= 0 and s == int(s) for s in scores):
        whole = math.log(sum(1 / (SHIFT - s) for s in scores if s > -len(scores)))
        scores = [-math.log(SHIFT - s) - whole for s in scores]
    special = frozenset(i for i in ids if source.is_control(i) or source.is_unknown(i) or source.is_unused(i))
    return Pieces([(source.id_to_piece(i), s) for i, s in zip(ids, scores, strict=True)], special)


def default_model(folder: str | None = None) -> bytes:
    """Content of the vocabulary file ``piece_bpe_32k.model`` in a folder, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def _lists(parts: list[bytes], missing: pa.Array | None = None) -> pa.ListArray:
    """Lists of 32-bit numbers from their bytes."""
    edges = np.concatenate([[0], np.cumsum([len(part) // 4 for part in parts])]).astype(np.int32)
    numbers = pa.Array.from_buffers(pa.int32(), int(edges[-1]), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(edges, numbers, mask=missing)


def encode_texts(docs: DataFrame, model: bytes, n: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Piece ids of whole texts, and how the ``n`` best segmentations score.

    Returns ``key``, ``ids`` (best segmentation), ``pieces`` (their number), ``scores``
    (of the ``n`` best, falling), ``segmentations`` (the piece ids of each of these, the
    best one first) and ``restored``: whether decoding the ids gives the
    text back, which fails only for texts that hold the vocabulary's own mark
    for a space.  NULL texts have NULL ids; empty ones none.  ``model`` is the
    content of a model file, so no task needs the file.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = part.column(1).to_pylist()
                encoded = pieces.encode_all([value for value in values if value is not None], n)
                ways = [next(encoded) if value is not None else [] for value in values]
                missing = pa.array([not found for found in ways])
                ids = _lists([found[0][1] if found else b"" for found in ways], missing)
                edges = np.concatenate([[0], np.cumsum([len(found) for found in ways])]).astype(np.int32)
                segmentations = pa.ListArray.from_arrays(edges, _lists([cut for found in ways for _, cut in found]), mask=missing)
                scores = pa.ListArray.from_arrays(edges, pa.array([score for found in ways for score, _ in found], pa.float64()), mask=missing)
                restored = [text == value if value is not None else None for text, value in zip(pieces.decode_all(ids), values, strict=True)]
                columns = [ids, pc.list_value_length(ids), scores, segmentations, pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[key, "ids", "pieces", "scores", "segmentations", "restored"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, ids array<int>, pieces int, scores array<double>, segmentations array<array<int>>, restored boolean"
    return docs.select(key, text).mapInArrow(compute, schema)


def decode_texts(encoded: DataFrame, model: bytes, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """``key`` and ``text`` restored from piece ids; NULL ids give a NULL text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            texts = pa.array(pieces.decode_all(batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=[key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(compute, f"`{key}` {kind}, text string")
