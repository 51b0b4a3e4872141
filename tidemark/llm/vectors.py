"""Embedding tables cut into lists around centroids, and lists into blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import among_least

#: Vectors that centroids are fitted to, at most; lists, at most; rows of a list that one task holds, about.
SAMPLE, LISTS, BLOCK = 20_000, 1024, 4096


def usable_vectors(table: DataFrame, vector: str, key: str) -> DataFrame:
    """``id`` and ``vector`` (double) of the rows that can be compared.

    Left out are NULL keys and vectors that are NULL, zero, or hold a NULL or non-finite
    component.  Of rows that repeat a key the least vector stays.
    """
    vectors = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = vectors.where(F.col("vector").isNotNull() & sound)
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def by_length(vectors: DataFrame) -> list[tuple[DataFrame, int]]:
    """The vectors of each length and their number; only those of one length can be compared."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()
    return [(vectors.where(F.size("vector") == r.length), r["count"]) for r in lengths]


def draw_rows(vectors: DataFrame, most: int, total: int, seed: int = 0) -> pd.DataFrame:
    """At most ``most`` of ``total`` rows, those with the least hashes of their id."""
    lot = F.xxhash64("id", F.lit(seed)) if seed else F.xxhash64("id")
    return vectors.where(among_least(lot, most, total)).orderBy(lot, "id").limit(most).toPandas()


def sample_vectors(vectors: DataFrame, total: int, most: int = SAMPLE) -> np.ndarray:
    """At most ``most`` of ``total`` vectors."""
    rows = draw_rows(vectors.select("id", "vector"), most, total)
    return np.stack(rows["vector"]) if len(rows) else np.zeros((0, 1))


def unit_vectors(found: np.ndarray) -> np.ndarray:
    """The same directions with length 1."""
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-300)


def fit_centroids(sample: np.ndarray, lists: int, passes: int = 6, seed: int = 11) -> np.ndarray:
    """Directions around which the sample gathers, by k-means on unit vectors."""
    lists = max(1, min(lists, len(sample)))
    centroids = sample[np.random.default_rng(seed).choice(len(sample), lists, replace=False)]
    for _ in range(passes):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.maximum(size, 1e-300), centroids)
    return centroids


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centroids of each vector, nearest first."""
    return np.argsort(-(vectors @ centroids.T), axis=1, kind="stable")[:, :n]


def assign_lists(vectors: DataFrame, centroids: np.ndarray, n: int) -> DataFrame:
    """Adds ``list``: a row for each of a vector's ``n`` nearest centroids."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lists = nearest_lists(np.stack(batch["vector"]), centroids, n)
                yield batch.loc[np.repeat(batch.index, lists.shape[1])].assign(list=lists.ravel().astype(np.int32))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(compute, f"{kinds}, list int")


def list_sizes(assigned: DataFrame, lists: int) -> list[int]:
    """Rows of each list; there are ``LISTS`` at most."""
    sizes = dict(assigned.groupBy("list").count().collect())
    return [sizes.get(i, 0) for i in range(lists)]


def in_blocks(rows: DataFrame, own: str, own_sizes: list[int], other: str, other_sizes: list[int]) -> DataFrame:
    """Deal the rows of each list to blocks, and repeat them for each block of the other side.

    Every row so meets all rows of the other side's list, while no task holds
    more than about one block of either, however large a list is.
    """
    counts = [F.array(*(F.lit(math.ceil(max(n, 1) / BLOCK)) for n in sizes)) for sizes in (own_sizes, other_sizes)]
    own_blocks, other_blocks = (F.element_at(count, F.col("list") + 1) for count in counts)
    return rows.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), own_blocks).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), other_blocks - 1))
    )
