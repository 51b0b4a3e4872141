"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the mix by its weight.  A document's expected
number of copies is its source's target over the source's size; the expected
copies are summed along the source, one random offset is added, and the
document is emitted once for every whole number that the running sum crosses.
Documents lie in order of size, so each size is represented in proportion and
the words taken stay close to the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import running_before, uniform, word_count
from tidemark.sources.sinks import materialize

#: Classes of size per doubling, and blocks that each class is numbered in.
SIZE_CLASSES, BLOCKS = 16, 32
#: Random offsets drawn for each source.
DRAWS = 16


def weights_in_turn(weights: tuple[float, ...]) -> Column:
    """Weights dealt to the sources in turn, in code-point order, NULL last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, weight: Column, most: float) -> DataFrame:
    """Target size of each source: its weighted share of all sizes, at most ``most`` times its own.

    ``sources`` has one row per source (``source``, ``source_size``).  What a
    source can't take is shared among the others by weight, until none is above
    its limit: all sources end at ``level * weight`` or at their limit, and the
    sources reach their limits in the order of limit over weight.
    """
    limit = F.col("source_size") * F.lit(float(most))
    ordered = W.orderBy("full_at", "source")
    before, rest = ordered.rowsBetween(W.unboundedPreceding, -1), ordered.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("open_level", F.when(F.col("level") <= F.col("full_at"), F.col("level")))
        .withColumn("level", F.first("open_level", ignorenulls=True).over(W.orderBy("full_at", "source").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def crossed(offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies crosses at a document."""
    return F.floor(F.col("place") * F.col("rate") + offset) - F.floor((F.col("place") - 1) * F.col("rate") + offset)


def draw_offsets(placed: DataFrame, seed: int) -> DataFrame:
    """One random offset per source: of ``DRAWS`` drawn, the one whose mix comes nearest to the target.

    A source with few documents, one of them very long, would miss its target
    widely under most offsets.  The price is that a document's chance of another copy
    is only about the fraction of its expected copies, not exactly that.
    """
    draws = [uniform(F.col("stratum"), F.lit(seed), F.lit(i)) for i in range(DRAWS)]
    sums = placed.groupBy("stratum").agg(
        F.first("target").alias("target"), *(F.sum(crossed(draw) * F.col("size")).alias(f"taken{i}") for i, draw in enumerate(draws))
    )
    tries = F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), draw.alias("offset")) for i, draw in enumerate(draws)))
    return materialize(sums.select("stratum", F.array_min(tries)["offset"].alias("offset")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    most: float = 3.0,
    seed: int = 17,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Number of copies of each document in a mix as large as the corpus.

    Returns ``row`` (a struct of all columns of ``docs``, whatever their names),
    ``size`` (words), ``source_size``, ``target`` and ``copies``, one row per
    row of ``docs``.  No document gets more than ``most`` copies (rounded up).
    A NULL source is a source of its own; NULL and empty texts have size 0 and
    are dealt copies like others; repeated rows are separate documents.  A rerun
    gives the same mix.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-")).alias("stratum"),
        word_count(F.col(text)).alias("size"),
        # With the text, since rows may lack a key or repeat it.
        F.xxhash64(F.col(key), F.col(text), F.lit(seed)).alias("lot"),
    ).select(
        "*",
        F.floor(F.log2(F.col("size") + 1.0) * SIZE_CLASSES).cast("int").alias("size_class"),
        F.pmod("lot", F.lit(BLOCKS)).cast("int").alias("block"),
    )
    cell = ["stratum", "size_class", "block"]
    cells = materialize(sized.groupBy("source", *cell).agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("size").alias("source_size")), weights_in_turn(weights), most
    ).withColumn("stratum", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-")))
    places = cells.select(*cell, running_before(F.col("n"), ["stratum"], ["size_class", "block"]).alias("before")).join(
        targets.drop("source"), "stratum"
    )
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    place = F.col("before") + F.row_number().over(W.partitionBy(*cell).orderBy("size", "lot"))
    placed = sized.drop("source").join(places, cell).withColumn("place", place).withColumn("rate", rate)
    offsets = draw_offsets(placed, seed)
    return placed.join(offsets, "stratum").select(
        "row", "size", "source_size", "target", F.least(crossed(F.col("offset")), F.lit(math.ceil(most))).cast("int").alias("copies")
    )


def emit_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it was dealt copies."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
