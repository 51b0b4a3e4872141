"""Passages that repeat a few words over and over.

A run is a stretch of words in which words a fixed number apart are the same, over at
least four such periods.  The words are read in order, and each earlier
occurrence continues the match on its diagonal, that is at its distance; a diagonal that
isn't continued ends, and is a run if the match was long enough.

Only few occurrences need a look.  In a run of period ``q`` the nearest earlier copy of
any ``q`` or more words lies exactly ``q`` back, or the period would be shorter.  So for stretches
of 1, 2, 4, 8 ... words ending at a word only the nearest copy counts, and only at a distance
of more than half the stretch, up to the whole.  Work is ``n log n`` at worst, also where one word makes up the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_blocks

#: A run has at least so many periods, and so many words.
PERIODS, WORDS = 4, 6


def earlier_copies(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, distance and stretch of the nearest earlier copies that may belong to a run, by word.

    ``words`` are numbers, equal for equal words.  Stretches without a copy can't be
    part of a longer one that has a copy, so most words drop out at once.
    """
    n, span, found = len(words), 1, []
    places, stretch = np.arange(n), words
    while len(places):
        order = np.argsort(stretch, kind="stable")
        at, value = places[order], stretch[order]
        again = np.zeros(len(at) + 1, dtype=bool)
        again[1:-1] = value[1:] == value[:-1]
        distance = np.diff(at, prepend=0)
        near = again[:-1] & (distance <= span) & (2 * distance > span)
        found.append((at[near], distance[near], np.full(near.sum(), span)))
        shared = again[:-1] | again[1:]
        number = np.zeros(n, dtype=np.int64)
        number[at[shared]] = np.cumsum(~again[:-1])[shared]
        places = np.flatnonzero((number[span:] > 0) & (number[:-span] > 0)) + span
        stretch = number[places - span] * (n + 1) + number[places]
        span *= 2
    at, distance, span = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, dtype=np.int64),) * 3
    order = np.argsort(at, kind="stable")
    return at[order], distance[order], span[order]


def find_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """First word, length and period of every run, as soon as it ends."""

    def ended(diagonals: dict[int, tuple[int, int]], upto: int) -> Iterator[tuple[int, int, int]]:
        for period, (since, span) in diagonals.items():
            first = since - span + 1 - period
            if upto - first >= max(PERIODS * period, WORDS):
                yield first, upto - first, period

    active: dict[int, tuple[int, int]] = {}
    last = -1
    copies = zip(*(part.tolist() for part in earlier_copies(words)), strict=True)
    for at, found in groupby(copies, key=itemgetter(0)):
        going = {period: active.pop(period, (at, span)) if at == last + 1 else (at, span) for _, period, span in found}
        yield from ended(active, last + 1)
        active, last = going, at
    yield from ended(active, last + 1)


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Runs of whole texts, and the texts with one period of each run left.

    A word is a run of characters other than ASCII white space, numbered from 0.  Returns a row for each of ``docs`` with ``key``,
    ``words`` (their number), ``runs`` (first word ``start``, ``length`` and ``period``, by start and period)
    and ``collapsed``: the words, joined by one space, that no run holds after its first period.  A NULL text
    has no words.  Runs that overlap are all listed.  A worker holds a few megabytes of text at a time, or one text if that is longer.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                raw, number = data.tobytes(), count()
                texts = [raw[a:b].split() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                ids = [list(map(defaultdict(number.__next__).__getitem__, words)) for words in texts]
                begins = np.cumsum([0, *map(len, texts)])
                found = sorted(find_runs(np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=begins[-1])), key=itemgetter(0, 2))
                starts, lengths, periods = np.array(found, dtype=np.int64).reshape(-1, 3).T
                edges = np.zeros(begins[-1] + 1, dtype=np.int64)
                np.add.at(edges, starts + periods, 1)
                np.add.at(edges, starts + lengths, -1)
                kept = np.cumsum(edges) == 0
                before = np.searchsorted(starts, begins)
                own = np.repeat(begins[:-1], np.diff(before))
                collapsed = [b" ".join(compress(words, kept[a : a + len(words)].tolist()) if r else words) for words, a, r in zip(texts, begins.tolist(), np.diff(before).tolist())]
                runs = pa.StructArray.from_arrays([pa.array(starts - own), pa.array(lengths), pa.array(periods)], names=["start", "length", "period"])
                columns = [pa.array(np.diff(begins)), pa.ListArray.from_arrays(before.astype(np.int32), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *columns], names=[key, "words", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(key, F.make_valid_utf8(text)).mapInArrow(compute, schema)
