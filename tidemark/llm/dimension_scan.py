"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors lie in lists around centroids, and a query looks into the nearest lists.
All vectors are turned by one random rotation, so that the first dimensions tell
about the whole.  A list is scanned in blocks of dimensions; after each block a
test on the partial inner products gives up the candidates that will hardly
reach the query's best so far.  What remains is scored on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import stage
from tidemark.llm.vectors import LISTS, assign_lists, by_length, draw_rows, fit_centroids, in_blocks, list_sizes, nearest_lists, sample_vectors, unit_vectors, usable_vectors
from tidemark.sources.sinks import materialize

#: Dimensions scanned at a time, standard errors that a candidate may lack, queries held against a list at once.
DIMENSIONS, ERRORS, QUERIES = 16, 3.0, 256
#: Lists that are searched before there is a score to reach.
FIRST = 4


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def scan(queries: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int, own: np.ndarray, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of the candidates that outlast the scan.

    ``own`` (queries x vectors) marks pairs that don't count; ``reached`` is the value that a
    candidate of each query must have at least.  Each query's ``k``
    best that have it are among the result unless the test gave one up by mistake.
    """
    size = vectors.shape[1]
    q, x = queries @ turn, vectors @ turn
    reach = np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1)
    seen = min(DIMENSIONS, size)
    part = q[:, :seen] @ x[:, :seen].T
    part[own] = -np.inf
    # The exact products of the most promising candidates give the value to reach.
    few = min(2 * k, len(vectors))
    first = np.argpartition(-part, few - 1, axis=1)[:, :few]
    exact = np.einsum("qd,qcd->qc", queries, vectors[first])
    exact[np.take_along_axis(own, first, axis=1)] = -np.inf
    bar = np.sort(exact, axis=1)[:, -k] if few >= k else np.full(len(queries), -np.inf)
    bar = np.maximum(bar, reached)
    rows, columns = np.nonzero(~own)
    values = part[rows, columns]
    while True:
        slack = ERRORS * reach[rows, columns] * math.sqrt((1 - seen / size) / seen)
        alive = values * (size / seen) + slack >= bar[rows] - 1e-9 * reach[rows, columns]
        rows, columns, values = rows[alive], columns[alive], values[alive]
        if seen >= size:
            values = np.einsum("cd,cd->c", queries[rows], vectors[columns])
            good = values >= reached[rows]
            return rows[good], columns[good], values[good]
        upto = min(seen + DIMENSIONS, size)
        values = values + np.einsum("cd,cd->c", q[rows, seen:upto], x[columns, seen:upto])
        seen = upto


def probes_needed(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float, queries: int = 400) -> int:
    """Lists to look into so that they hold a share ``recall`` of the sample's true neighbours by inner product."""
    asked = sample[:queries]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    home = nearest_lists(sample, centroids, 1)[:, 0]
    order = nearest_lists(asked, centroids, len(centroids))
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(place, home[best], axis=1).ravel()
    return int(np.quantile(needed, recall, method="higher")) + 1 if needed.size else len(centroids)


def list_extents(indexed: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each list the length of its longest vector, and the widest angle between a vector and the centroid."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, own = np.stack(batch["vector"]), batch["list"].to_numpy()
                size = np.linalg.norm(x, axis=1)
                cosine = np.einsum("cd,cd->c", x, centroids[own]) / (size * np.linalg.norm(centroids[own], axis=1))
                yield pd.DataFrame({"list": own, "size": size, "angle": np.arccos(np.clip(cosine, -1, 1))}).groupby("list", as_index=False).max()

    longest, widest = np.zeros(len(centroids)), np.zeros(len(centroids))
    for r in indexed.mapInPandas(measure, "list int, size double, angle double").groupBy("list").agg(F.max("size"), F.max("angle")).collect():
        longest[r[0]], widest[r[0]] = r[1], r[2]
    return longest, widest


def ask_lists(asked: DataFrame, centroids: np.ndarray, extents: tuple[np.ndarray, np.ndarray], since: int, upto: int) -> DataFrame:
    """Queries with each of their lists from the ``since``-th to the ``upto``-th nearest that can hold a product of ``reached`` or more."""
    longest, widest = extents

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                q = np.stack(batch["vector"])
                lists = nearest_lists(q, centroids, upto)[:, since:]
                cosine = unit_vectors(q) @ unit_vectors(centroids).T
                apart = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - widest, 0)
                most = np.linalg.norm(q, axis=1)[:, None] * longest * np.maximum(np.cos(apart), 0)
                rows, places = np.nonzero(np.take_along_axis(most, lists, axis=1) * (1 + 1e-9) + 1e-300 >= batch["reached"].to_numpy()[:, None])
                yield batch.iloc[rows].assign(list=lists[rows, places].astype(np.int32))

    kind = asked.schema["id"].dataType.simpleString()
    return asked.mapInPandas(compute, f"id {kind}, vector array<double>, reached double, list int")


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, rows_per_list: int = 1024, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product for each of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (computed in double
    precision on the original vectors); equal scores go by the smaller id.  A row
    is no neighbour of the query with its own key.  Vectors of different lengths can't be
    neighbours, and rows that can't be compared at all take no part (see ``usable_vectors``).

    The nearest lists are searched first.  The ``k``-th score found so far is what later
    lists must reach: those that can't by the length and angle of their vectors are
    skipped, and only candidates that do are returned.  Each pass takes as many lists as all before.
    Centroids are fitted to at most 20,000 sampled vectors; every row is indexed.  The result is
    held against all rows for some queries, and further lists are searched while it has
    less than a share ``recall`` of their true neighbours.
    """
    vectors = stage(usable_vectors(table, vector, key), "vectors")
    wanted = queries.select(F.col(key).alias("id")).distinct()
    found = [_nearest_of_length(own, own.join(wanted, "id", "left_semi"), total, k, recall, rows_per_list) for own, total in by_length(vectors)]
    if not found:
        kind = vectors.schema["id"].dataType.simpleString()
        return table.sparkSession.createDataFrame([], f"query_id {kind}, rank int, id {kind}, score double")
    return reduce(DataFrame.union, found)


def _nearest_of_length(vectors: DataFrame, asked: DataFrame, total: int, k: int, recall: float, rows_per_list: int) -> DataFrame:
    """``nearest_neighbours`` among ``total`` vectors of one length."""
    kind = vectors.schema["id"].dataType.simpleString()
    sample = sample_vectors(vectors, total)
    centroids = fit_centroids(unit_vectors(sample), min(LISTS, math.ceil(total / rows_per_list)))
    probes = probes_needed(sample, centroids, k, recall)
    indexed = stage(assign_lists(vectors, centroids, 1), "lists")
    sizes, extents = list_sizes(indexed, len(centroids)), list_extents(indexed, centroids)
    # However the lists are filled, those looked into hold k others if there are as many.
    least = np.cumsum(np.sort(sizes))
    probes = min(len(centroids), max(probes, int(np.searchsorted(least, min(k + 1, total))) + 1))
    turn = rotation(centroids.shape[1])

    def search(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(asking):
            x, ids = np.stack(members["vector"]), members["id"].to_numpy()
            for at in range(0, len(asking), QUERIES):
                part = asking.iloc[at : at + QUERIES]
                own = part["id"].to_numpy()[:, None] == ids
                rows, columns, scores = scan(np.stack(part["vector"]), x, turn, k, own, part["reached"].to_numpy())
                frame = pd.DataFrame({"query_id": part["id"].to_numpy()[rows], "id": ids[columns], "score": scores})
                found.append(frame.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    blocks = ["list", "block", "part"]
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    true = materialize(true_neighbours(vectors, asked, k))
    expected = true.count()
    found, since, upto = None, 0, min(FIRST, len(centroids))
    while True:
        if found is None:
            barred = asked.select("id", "vector", F.lit(float("-inf")).alias("reached"))
        else:
            bars = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bar"))
            barred = asked.join(bars, "id", "left").select("id", "vector", F.coalesce("bar", F.lit(float("-inf"))).alias("reached"))
        asking = stage(ask_lists(barred, centroids, extents, since, upto), "asking")
        asking_sizes = list_sizes(asking, len(centroids))
        left = in_blocks(indexed, "block", sizes, "part", asking_sizes)
        right = in_blocks(asking, "part", asking_sizes, "block", sizes)
        new = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(search, f"query_id {kind}, id {kind}, score double")
        both = new if found is None else new.union(found.select("query_id", "id", "score"))
        ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = stage(ranked.select("query_id", "rank", "id", "score"), "neighbours")
        if upto >= len(centroids) or (upto >= probes and true.join(found, ["query_id", "id"], "left_semi").count() >= recall * expected):
            return found
        since, upto = upto, min(2 * upto, len(centroids))


def true_neighbours(vectors: DataFrame, asked: DataFrame, k: int, queries: int = 100) -> DataFrame:
    """``query_id`` and ``id`` of the true neighbours of at most ``queries`` of ``asked``, held against all rows."""
    drawn = draw_rows(asked, queries, asked.count())

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(drawn):
                scores = np.stack(drawn["vector"]) @ np.stack(batch["vector"]).T
                for row, query in enumerate(drawn["id"]):
                    frame = pd.DataFrame({"query_id": query, "id": batch["id"], "score": scores[row]})
                    yield frame[frame["id"] != query].nlargest(k, "score")

    kind = vectors.schema["id"].dataType.simpleString()
    true = vectors.mapInPandas(best, f"query_id {kind}, id {kind}, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return true.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "id")


def measured_recall(found: DataFrame, table: DataFrame, k: int = 20, queries: int = 100, vector: str = "embedding", key: str = "vec_id") -> float:
    """Share of the true neighbours of at most ``queries`` queries in ``found``, held against all rows."""
    asked = found.select(F.col("query_id").alias("id")).distinct()
    lengths = [own for own, _ in by_length(usable_vectors(table, vector, key))]
    true = materialize(reduce(DataFrame.union, [true_neighbours(own, own.join(asked, "id", "left_semi"), k, queries) for own in lengths]))
    n = true.count()
    return true.join(found, ["query_id", "id"], "left_semi").count() / n if n else 1.0
