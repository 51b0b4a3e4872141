"""Whitened embeddings against a plain decomposition of the whole table."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.queries import whitened_embeddings
from tidemark.llm.whitening import spectral_components, whiten

#: "x" and "count" clash with names that the operator uses itself.
SCHEMA = "vec_id bigint, embedding array<float>, x int, count string"


def expected(vectors: np.ndarray, k: int = 4):
    """Count, deviations, projections (of any sign) and shares of the variance, by the library's own decomposition."""
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    distinct = np.unique(whole, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1][:, :k]
    return count, ((count * whole - sums) ** 2).sum(axis=1), (whole - sums / count) @ directions / np.sqrt(values[:k]), values[:k] / values.sum()


def same_up_to_sign(found: np.ndarray, true: np.ndarray) -> bool:
    return all(np.allclose(f, t, atol=1e-9) or np.allclose(f, -t, atol=1e-9) for f, t in zip(found.T, true.T, strict=True))


@pytest.mark.parametrize(
    "values",
    [[3.0], [2.0, 2.0], [0.0] * 5, [1.0, 1, 1, 2, 2, 5, 0, 0], [2.0**-i for i in range(40)], [1 + 1e-9, 1e6, *[1.0] * 30], list(range(100))],
)
def test_components_of_known_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectral_components(matrix)
    scale = max(values) or 1.0
    assert np.allclose(found / scale, np.sort(values)[::-1] / scale, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors / scale, vectors * found / scale, atol=1e-13)


def test_whitened_rows_match_a_plain_decomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(700, 12)) * np.arange(1, 13) + 500).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:1].repeat(300, axis=0)])
    short = draw.normal(size=(50, 2)).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(2000 + i, v.tolist(), 1, "x") for i, v in enumerate(short)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf"), *[0.0] * 11]]
    table = spark.createDataFrame([*rows, rows[3], *((5000 + i, v, None, None) for i, v in enumerate(odd))], SCHEMA)
    found = whiten(table).collect()
    assert len(found) == len(rows) + 1
    for group, first in ((vectors, 0), (short, 2000)):
        own = {r.id: r for r in found if first <= r.id < first + len(group)}
        count, deviation, whitened, explained = expected(group)
        assert {r["count"] for r in own.values()} == {count} and [own[first + i].deviation for i in range(len(group))] == deviation.tolist()
        assert same_up_to_sign(np.array([own[first + i].whitened for i in range(len(group))]), whitened)
        assert np.allclose(own[first].explained, explained) and own[first].error < 1e-10


def test_tables_without_variance_and_empty_ones(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0, 3.0], None, None) for i in range(3)], SCHEMA)
    assert [(r["count"], r.deviation, r.whitened, r.error) for r in whiten(same).collect()] == [(1, 0, [None] * 3, 0.0)] * 3
    assert whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0], None, None) for i in range(10)], SCHEMA)
    assert all(r.whitened[1] is None and r.whitened[0] is not None and r.error < 1e-12 for r in whiten(line).collect())


def test_deviations_beyond_64_bits_are_exact(spark):
    table = spark.createDataFrame([(0, [2.0**40]), (1, [-(2.0**40)])], "vec_id bigint, embedding array<double>")
    assert {int(r.deviation) for r in whiten(table).collect()} == {(2 * 2**48) ** 2}


def test_stored_embeddings(spark, small_dir):
    found = whitened_embeddings(spark, small_dir)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    rows = {(r.vec_id, r.component): r for r in found.collect()}
    count, deviation, whitened, explained = expected(np.array(list(stored.values())))
    assert rows.keys() == {(v, c) for v in stored for c in range(1, 5)}
    assert same_up_to_sign(np.array([[rows[v, c].whitened for c in range(1, 5)] for v in stored]), whitened)
    assert [rows[v, 1].deviation for v in stored] == deviation.tolist() and {r.n for r in rows.values()} == {count}
    assert np.allclose([rows[0, c].explained for c in range(1, 5)], explained) and max(r.identity_error for r in rows.values()) < 1e-4
