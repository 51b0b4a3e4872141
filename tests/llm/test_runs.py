"""Runs of repeated words against brute force."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from tidemark.llm.queries import run_summary
from tidemark.llm.runs import periodic_runs

#: "runs" and "words" clash with names that the operator uses itself.
SCHEMA = "doc_id bigint, text string, runs string, words int"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            run = range(first - period, i)
            shorter = any(all(words[j] == words[j - p] for j in run[p:]) for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((run[0], len(run), period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in which groups of words repeat, also within each other, and odd ones."""
    draw, found = random.Random(3), []
    for _ in range(1500):
        words = []
        while len(words) < draw.randint(1, 70):
            group = [f"w{draw.randrange(draw.choice([1, 2, 3, 9]))}" for _ in range(draw.randint(1, 8))]
            words += (group * draw.randint(1, 7))[: draw.randint(1, 45)]
        found.append(draw.choice([" ", "\n", " \t "]).join(words))
    return [*found, None, "", " \n", "one", "a A a A a A a A", "x x " * 8, "same same same same same same", "same same same same same same"]


def test_runs_are_those_of_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    summary = {r.doc_id: tuple(r)[1:] for r in run_summary(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(rows) == len(summary) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        left = " ".join(w for at, w in enumerate(words) if not any(s + p <= at < s + n for s, n, p in runs))
        assert (rows[i].words, [tuple(r) for r in rows[i].runs], rows[i].collapsed) == (len(words), runs, left)
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        best = (*most, 1000 * most[1] // most[2]) if most else (None,) * 4
        assert summary[i] == (len(runs), *best, digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(left))


def test_very_long_texts_and_empty_tables(spark):
    once = [f"u{i}" for i in range(50_000)]
    rows = [(1, "a " * 300_000, None, None), (2, " ".join(once * 4), None, None), (3, " ".join(once * 3), None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [tuple(run) for run in r.runs] for r in periodic_runs(docs).collect()}
    assert found == {1: [(0, 300_000, 1)], 2: [(0, 200_000, 50_000)], 3: []}
    assert run_summary(docs.limit(0)).count() == 0
