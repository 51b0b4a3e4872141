"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sinks import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _stars(edges: DataFrame) -> DataFrame:
    """Join every node to the least of its smaller neighbours, and those neighbours too."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return _canonical(edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the least node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return _canonical(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it can reach) of every node with an edge.

    ``edges`` has two columns of one ordered type.  Edges are rewritten in
    alternating passes until each component is a star around its least node;
    the number of passes grows with the logarithm of the component's length.
    Rows per pass never exceed twice the edges.
    """
    edges = materialize(_canonical(edges.toDF("a", "b")))
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    last, now = None, edges.select(mark).first()[0]
    while now != last and now[0]:
        edges = materialize(_stars(_large_stars(edges)))
        last, now = now, edges.select(mark).first()[0]
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
