"""Near-duplicate embeddings by searching a pruned neighbour graph.

Vectors go to the shards of their nearest centroids, so shards overlap.  In each
shard every vector is joined to near ones that lie in different directions (robust
pruning), and the adjacency lists from all its shards are united.  Every vector is
then searched for: greedily from the shard's medoids towards it, and from there on
through all vectors within the wanted similarity.  Links are verified on the
original vectors.  The recall is measured against brute force on a sample; if it is
too low, more shards are searched for each vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stage
from tidemark.llm.graph import connected_components
from tidemark.llm.vectors import LISTS, assign_lists, by_length, draw_rows, fit_centroids, in_blocks, list_sizes, sample_vectors, usable_vectors

#: Edges per vector and shard, and the candidates they are chosen from.
EDGES, CANDIDATES = 16, 64
#: How much nearer to a chosen neighbour than to the vector itself a candidate must be to be left out.
ALPHA = 1.2
#: Beam of the greedy search, and how far below the wanted similarity it still goes on from a vector.
BEAM, SLACK = 8, 0.1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_edges(x: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each unit vector: the nearest first, without those that a chosen one is much nearer to."""
    edges = []
    for at in range(0, len(x), 512):
        near = x[at : at + 512] @ x.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        few = min(CANDIDATES, len(x) - 1)
        if not few:
            return [np.zeros(0, dtype=np.int64)]
        best = np.argpartition(-near, few - 1, axis=1)[:, :few]
        value = np.take_along_axis(near, best, axis=1)
        order = np.argsort(-value, axis=1, kind="stable")
        best, distance = np.take_along_axis(best, order, axis=1), 1 - np.take_along_axis(value, order, axis=1)
        between = 1 - np.einsum("rad,rbd->rab", x[best], x[best])
        open_, chosen = np.ones(best.shape, dtype=bool), np.zeros(best.shape, dtype=bool)
        for _ in range(min(EDGES, few)):
            rows = np.flatnonzero(open_.any(axis=1))
            pick = open_[rows].argmax(axis=1)
            chosen[rows, pick] = True
            open_[rows] &= ALPHA * between[rows, pick] > distance[rows]
            open_[rows, pick] = False
        edges += [row[on] for row, on in zip(best, chosen, strict=True)]
    return edges


def range_search(queries: np.ndarray, x: np.ndarray, edges: list[np.ndarray], start: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector with a similarity of ``radius`` or more, all queries at once.

    The search begins at medoids of the shard's parts and, unless it is -1, at the vector in ``start``.
    """
    counts = np.array([len(e) for e in edges])
    flat, first = np.concatenate([*edges, np.zeros(0, dtype=np.int64)]).astype(np.int64), np.concatenate([[0], np.cumsum(counts)])
    seen = np.zeros((len(queries), len(x)), dtype=bool)
    medoids = np.unique((fit_centroids(x, 2 * math.isqrt(len(x)), passes=3) @ x.T).argmax(axis=1))
    own = np.flatnonzero(start >= 0)
    rows = np.concatenate([np.repeat(np.arange(len(queries)), len(medoids)), own])
    at = np.concatenate([np.tile(medoids, len(queries)), start[own]])
    best = np.full((len(queries), BEAM), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rows):
        pairs = np.unique(rows * len(x) + at)
        rows, at = pairs // len(x), pairs % len(x)
        new = ~seen[rows, at]
        rows, at = rows[new], at[new]
        seen[rows, at] = True
        near = np.concatenate([np.einsum("cd,cd->c", queries[rows[i : i + 65536]], x[at[i : i + 65536]]) for i in range(0, len(rows), 65536)] or [np.zeros(0)])
        inside = near >= radius
        found.append((rows[inside], at[inside]))
        # The search goes on from vectors about as near as wanted, and from the best so far.
        close = near >= radius - SLACK
        order = np.lexsort((-near, rows))
        place = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order], "left")
        top = order[place < BEAM]
        fresh = np.full_like(best, -np.inf)
        fresh[rows[top], place[place < BEAM]] = near[top]
        best = np.sort(np.concatenate([best, fresh], axis=1), axis=1)[:, -BEAM:]
        ahead = close | (near >= best[rows, 0])
        rows, at = rows[ahead], at[ahead]
        n = counts[at]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        rows, at = np.repeat(rows, n), flat[np.repeat(first[at], n) + step]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _graph(vectors: DataFrame, centroids: np.ndarray, overlap: int) -> tuple[DataFrame, list[int]]:
    """Members of the shards with their united adjacency lists, and the shards' sizes."""
    kind = vectors.schema["id"].dataType.simpleString()
    assigned = stage(assign_lists(vectors, centroids, overlap), "shards")
    sizes = list_sizes(assigned, len(centroids))
    members = in_blocks(assigned, "block", sizes, "part", [1] * len(sizes))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": [ids[e] for e in pruned_edges(_unit(np.stack(shard["vector"])))]})

    edges = members.groupBy("list", "block").applyInPandas(build, f"id {kind}, near array<{kind}>")
    # Edges run both ways, else vectors that are nobody's nearest could not be reached.
    edges = edges.select("id", F.explode("near").alias("other"))
    edges = edges.union(edges.select("other", "id")).groupBy("id").agg(F.collect_set("other").alias("near"))
    alone = F.coalesce("near", F.array().cast(f"array<{kind}>")).alias("near")
    return stage(assigned.join(edges, "id", "left").select("id", "vector", "list", alone), "vector-graph"), sizes


def _links(graph: DataFrame, sizes: list[int], vectors: DataFrame, centroids: np.ndarray, probes: int, radius: float) -> DataFrame:
    """Verified links ``a`` < ``b``, each vector searched for in its ``probes`` nearest shards."""
    kind = vectors.schema["id"].dataType.simpleString()
    asking = assign_lists(vectors, centroids, probes)
    asking_sizes = list_sizes(asking, len(centroids))

    def search(shard: pd.DataFrame, queried: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queried):
            return pd.DataFrame({"a": [], "b": []})
        ids, raw = shard["id"].to_numpy(), np.stack(shard["vector"])
        place = {v: i for i, v in enumerate(ids)}
        near = [np.array([place[v] for v in e if v in place], dtype=np.int64) for e in shard["near"]]
        asked, queries = queried["id"].to_numpy(), np.stack(queried["vector"])
        start = np.array([place.get(v, -1) for v in asked])
        rows, at = range_search(_unit(queries), _unit(raw), near, start, radius - 1e-9)
        cosine = np.einsum("cd,cd->c", queries[rows], raw[at]) / (np.linalg.norm(queries, axis=1)[rows] * np.linalg.norm(raw, axis=1)[at])
        a, b = asked[rows], ids[at]
        good = (cosine >= radius) & (a != b)
        return pd.DataFrame({"a": np.minimum(a, b)[good], "b": np.maximum(a, b)[good]}).drop_duplicates()

    blocks = ["list", "block", "part"]
    left, right = in_blocks(graph, "block", sizes, "part", asking_sizes), in_blocks(asking, "part", asking_sizes, "block", sizes)
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(search, f"a {kind}, b {kind}")
    return stage(found.distinct(), "vector-links")


def link_recall(links: DataFrame, vectors: DataFrame, total: int, radius: float, queries: int = 1024) -> float:
    """Share of the links of at most ``queries`` sampled vectors, found by brute force over all rows, that ``links`` holds."""
    asked = draw_rows(vectors, queries, total, seed=1)
    ids, sample = asked["id"].to_numpy(), _unit(np.stack(asked["vector"]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = (sample @ _unit(np.stack(batch["vector"])).T >= radius) & (ids[:, None] != batch["id"].to_numpy())
                yield pd.DataFrame({"n": [int(near.sum())]})

    true = vectors.mapInPandas(count, "n bigint").agg(F.sum("n")).first()[0] or 0
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).join(vectors.sparkSession.createDataFrame(asked[["id"]]), "id", "left_semi")
    return min(1.0, ends.count() / true) if true else 1.0


def _links_of_length(vectors: DataFrame, total: int, radius: float, recall: float) -> DataFrame:
    """Links between vectors of one length; more shards are searched while too few are found."""
    centroids = fit_centroids(_unit(sample_vectors(vectors, total)), min(LISTS, math.ceil(total / 256)))
    graph, sizes = _graph(vectors, centroids, min(2, len(centroids)))
    probes = min(3, len(centroids))
    links = _links(graph, sizes, vectors, centroids, probes, radius)
    while link_recall(links, vectors, total, radius) < recall and probes < len(centroids):
        probes = min(2 * probes, len(centroids))
        links = _links(graph, sizes, vectors, centroids, probes, radius)
    return links


def near_duplicate_vectors(table: DataFrame, radius: float = 0.9, recall: float = 0.95, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Links between vectors with a cosine of ``radius`` or more, as one row per row of ``table``.

    Returns ``id``, ``n_links`` (other vectors linked directly) and ``component``
    (least id reachable over links, its own included).  Equal vectors are searched
    for once and linked to each other, however many there are.  Only vectors of one length are compared; those that
    can't be compared at all (see ``usable_vectors``) have no links.
    """
    ids = table.select(F.col(key).alias("id"))
    rows = stage(usable_vectors(table, vector, key), "vectors")
    distinct = stage(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = [_links_of_length(vectors, total, radius, recall) for vectors, total in by_length(distinct.select("id", "vector"))]
    if not found:
        return ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    links = reduce(DataFrame.union, found)

    copies = distinct.select("id", "copies")
    both = links.union(links.select("b", "a")).toDF("id", "other")
    linked = both.join(copies.toDF("other", "weight"), "other").groupBy("id").agg(F.sum("weight").alias("others"))
    roots = connected_components(links).toDF("id", "root")
    classes = distinct.join(linked, "id", "left").join(roots, "id", "left")
    classes = classes.select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component"))
    named = rows.join(classes, "vector").select("id", "n_links", "component")
    return ids.join(named, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
