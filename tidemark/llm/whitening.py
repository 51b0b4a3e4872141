"""Whitening of embeddings along the leading components of their covariance.

The covariance is split by spectral divide and conquer: the polar factor of the matrix
less a shift is +1 on the directions that vary more than the shift and -1 on the others,
so it gives the projectors on both.  Each half is split again until single directions
remain.  Spark sums the covariance; only it and the components, never rows, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stage

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors."""
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), EPS / size
    while True:
        square = least * least
        root = math.sqrt(1 + (d := (4 * (1 - square) / (square * square)) ** (1 / 3)))
        a = root + math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([math.sqrt(c) * x, np.eye(size)]))
        now = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        now = (now + now.T) / 2
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if 1 - least < 10 * EPS and np.linalg.norm(now - x) < 1e-6:
            return now
        x = now


def _shifts(matrix: np.ndarray) -> Iterator[float]:
    """Values between the least and the largest eigenvalue, the most promising first."""
    diagonal = np.diagonal(matrix)
    yield float(np.median(diagonal))
    yield float(diagonal.mean())
    draw = np.random.default_rng(7)
    for _ in range(50):
        direction = draw.normal(size=len(matrix))
        yield float(direction @ matrix @ direction / (direction @ direction))


def spectral_components(matrix: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Directions whose eigenvalues differ by rounding only are taken as they come.
    """
    size = len(matrix)
    scale = np.linalg.norm(matrix) if scale is None else scale
    level = np.trace(matrix) / max(size, 1)
    if size > 1 and np.linalg.norm(matrix - level * np.eye(size)) > 4 * size * EPS * scale:
        for shift in _shifts(matrix):
            sign = polar_factor(matrix - shift * np.eye(size))
            above = round((np.trace(sign) + size) / 2)
            if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-12 * size:
                basis = np.random.default_rng(size).normal(size=(size, size))
                for _ in range(3):  # projecting again removes what rounding left of the other half
                    upper, _ = np.linalg.qr(basis[:, :above] + sign @ basis[:, :above])
                    lower, _ = np.linalg.qr(basis[:, above:] - sign @ basis[:, above:])
                    basis = np.concatenate([upper, lower], axis=1)
                basis, _ = np.linalg.qr(basis)
                halves = [basis[:, :above], basis[:, above:]]
                split = [spectral_components(half.T @ matrix @ half, scale) for half in halves]
                return np.concatenate([values for values, _ in split]), np.concatenate([half @ vectors for half, (_, vectors) in zip(halves, split, strict=True)], axis=1)
    order = np.argsort(-np.diagonal(matrix), kind="stable")
    return np.diagonal(matrix)[order], np.eye(size)[:, order]


@dataclass
class Whitening:
    """Number and sums of the vectors it was fitted to, and directions (columns) already divided by their deviation."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]
    error: float = 0.0


def whole_vectors(table: DataFrame, vector: str, key: str, scale: int) -> DataFrame:
    """``id`` and ``x``, the components times ``scale`` rounded down, of rows without a NULL or non-finite component."""
    vectors = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("vector").isNotNull() & sound).select("id", F.transform("vector", lambda c: F.floor(c * scale).cast("long")).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch apart by the length of their vector."""
    lengths = np.asarray(batch.column(column).value_lengths())
    for length in np.unique(lengths):
        yield int(length), batch if (lengths == length).all() else batch.take(pa.array(np.flatnonzero(lengths == length)))


def _covariances(distinct: DataFrame, centres: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance (divisor n) of the vectors of each length.

    They are centred by the mean rounded to whole numbers, so products and sums are exact while they stay
    below 2^53 and don't depend on the order of tasks; what rounding left of the mean is taken off at the end.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, part in _by_length(batch, "x"):
                count, sums = centres[length]
                rows = (_matrix(part.column("x")) - np.rint(sums / count).astype(np.int64)).astype(float)
                totals[length] = totals.get(length, 0.0) + rows.T @ rows
        yield from _rows(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, row, values in zip(*(batch.column(i) for i in range(3)), strict=True):
                place = length.as_py(), row.as_py()
                totals[place] = totals.get(place, 0.0) + np.asarray(values.values)
        for (length, row), values in totals.items():
            yield _row(length, [row], [values])

    def _row(length: int, rows: list[int], values: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([length] * len(rows), pa.int32()), pa.array(rows, pa.int32()), pa.array(values, pa.list_(pa.float64()))], names=["length", "row", "total"])

    def _rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for length, total in totals.items():
            yield _row(length, list(range(length)), list(total))

    schema = "length int, row int, total array<double>"
    summed = distinct.mapInArrow(products, schema).repartition("length", "row").mapInArrow(add, schema)
    found = {length: np.zeros((length, length)) for length in centres}
    for r in summed.toLocalIterator():
        found[r.length][r.row] = r.total
    for length, (count, sums) in centres.items():
        rest = (sums - count * np.rint(sums / count).astype(np.int64)) / count
        found[length] = found[length] / count - np.outer(rest, rest)
    return found


def fit_whitening(distinct: DataFrame, most: int) -> dict[int, Whitening]:
    """The whitening for each length of the vectors ``x``, with ``most`` components or fewer."""
    sums = distinct.select(F.size("x").alias("length"), F.posexplode("x")).groupBy("length", "pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    centres: dict[int, tuple[int, np.ndarray]] = {}
    for r in sums.toLocalIterator():
        centres.setdefault(r.length, (r.n, np.zeros(r.length, dtype=np.int64)))[1][r.pos] = r["sum"]
    found = {}
    for length, covariance in _covariances(distinct, centres).items():
        values, vectors = spectral_components(covariance)
        values, vectors = values[:most], vectors[:, :most]
        total = np.trace(covariance)
        varied = values > length * EPS * total
        directions = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1.0)), np.nan)
        found[length] = Whitening(*centres[length], directions, [float(v / total) if total else 0.0 for v in np.maximum(values, 0)])
    return found


def _squares(rows: np.ndarray) -> list[int]:
    """Exact sums of squares, also beyond 64 bits."""
    if (np.square(rows.astype(float)).sum(axis=1) < 2.0**62).all():
        return np.square(rows).sum(axis=1).tolist()
    return [sum(v * v for v in row) for row in rows.tolist()]


def apply_whitening(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """Adds the columns that ``whiten`` describes; what holds for all vectors of a length comes along in the model."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch, "x"):
                if model := fitted.get(length):
                    away = model.count * _matrix(part.column("x")) - model.sums
                    whitened = (away / model.count) @ model.directions
                    same = [(model.count, pa.int64()), (model.explained, pa.list_(pa.float64())), (model.error, pa.float64())]
                    columns = [pa.array(_squares(away), pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))]
                    columns += [pa.array([value] * part.num_rows, kind) for value, kind in same]
                    yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, "deviation", "whitened", "count", "explained", "error"])

    return vectors.mapInArrow(compute, f"{kinds}, deviation decimal(38,0), whitened array<double>, count bigint, explained array<double>, error double")


def whiten(table: DataFrame, components: int = 4, scale: int = 256, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Embeddings projected on their leading components, each with variance 1.

    Components are multiplied by ``scale`` and rounded down; mean and covariance are over the distinct results, so
    copies don't count.  Returns ``id``, ``length`` (of the vector), ``count`` (distinct vectors of that length), ``deviation``
    (the squared distance from the mean times the squared count, exact), ``whitened`` and ``explained`` (shares of the
    variance), both with ``components`` numbers or as many as the vector has, and ``error``: the largest entry by
    which the covariance of ``whitened`` over the distinct vectors differs from the identity.

    Rows with a NULL vector, or a NULL or non-finite component in it, are left out, as are empty vectors; others stay, repeated ones too.
    Vectors of different lengths are whitened apart.  Along a direction without variance ``whitened`` is NULL.
    """
    vectors = whole_vectors(table, vector, key, scale).where(F.size("x") > 0)
    distinct = stage(vectors.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    length = F.size("x").alias("length")
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    known = F.transform("whitened", lambda w: F.when(~F.isnan(w), w))
    spread = apply_whitening(distinct, fitted).select(length, known.alias("w")).groupBy("length").agg(
        *(F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))).alias(f"c{i}_{j}") for i, j in pairs)
    )
    for r in spread.toLocalIterator():
        fitted[r.length].error = max((abs(r[f"c{i}_{j}"] - (i == j)) for i, j in pairs if r[f"c{i}_{j}"] is not None), default=0.0)
    return apply_whitening(vectors, fitted).select("id", length, "count", "deviation", known.alias("whitened"), "explained", "error")
