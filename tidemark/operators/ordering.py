"""Positions in one order over a table too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sinks import materialize

#: Spark's increasing ids hold the partition above this many bits, and the row's place in it below.
PLACE_BITS = 33


def with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, counted from 1 without gaps in the order of columns that have no ties.

    Rows are dealt to ranges of the order and sorted within each; a row's position is
    its place there plus the rows of all ranges before.  No task sees more than its
    range, and only one count per range is summed up apart.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", PLACE_BITS)
    counts = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, ranges = 0, []
    for r in counts:
        ranges.append((r.part, before))
        before += r["count"]
    offsets = df.sparkSession.createDataFrame(ranges, "_part bigint, _before bigint")
    # One row per range, that is per partition.
    joined = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return joined.select(position.alias("position"), *df.columns)
