"""Alignment of many series on a shared date axis.

The wide form (one column per series) is built from the deduplicated long
table with one conditional aggregate per series grouped by date: a single
shuffle, where a chain of full outer joins would reshuffle once per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import materialize



def standard_series(catalog: DataFrame) -> list[str]:
    """Names of the series of the standard wide table, in ``silver_order``.

    Only the catalog rows that carry a ``silver_order`` are read; that subset is
    the configuration of the wide table's columns, a handful of names.
    """
    rows = (
        catalog.where(F.col("silver_order").isNotNull())
        .select("variable", "silver_order")
        .orderBy("silver_order", "variable")
        .collect()
    )
    return [r["variable"] for r in rows]


def align_wide(dedup: DataFrame, series: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per date any of ``series`` has (a surviving NULL counts), no fill."""
    series = list(series)
    return (
        dedup.where(F.col("variable").isin(series))
        .groupBy(*keys, "date")
        .agg(*[F.max(F.when(F.col("variable") == s, F.col("value"))).alias(s) for s in series])
        .select(*keys, "date", *series)
    )


def align_frames(frames: dict[str, DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Align separately held series ``(date, value)`` on the dates any of them has.

    The form for series that arrive as separate frames rather than one long
    table: a chain of full outer equi-joins on (keys, date).  Each join
    reshuffles, so for many series prefer ``align_wide`` on the long table,
    which gives the same rows with one shuffle.
    """
    out = None
    for name, frame in frames.items():
        f = frame.select(*keys, "date", F.col("value").alias(name))
        out = f if out is None else out.join(f, [*keys, "date"], "full")
    return out.select(*keys, "date", *frames.keys())


def unpivot_wide(wide: DataFrame, series: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Wide table -> one row per date and series: ``date, variable, value``."""
    return wide.unpivot([*keys, "date"], list(series), "variable", "value")


def align_long_filled(dedup: DataFrame) -> DataFrame:
    """Every series forward-filled on the union of all series' dates, long form.

    One row per (variable, date) with date in the union axis and not before the
    variable's first date.  The deduplicated input feeds three branches (axis,
    first dates, values), so it is computed once and checkpointed.  ``value`` is the observed value or the last earlier
    non-NULL one; ``observed`` tells which.

    The axis is numbered once (``date_idx``); each variable then expands the
    index range from its first date to the end of the axis, which is an equi-join
    on the index instead of a join on a date inequality.  The axis holds one row
    per distinct calendar day; adaptive execution broadcasts it once its
    materialized size is known to be small and keeps the shuffle join otherwise.
    """
    dedup = materialize(dedup.select("variable", "date", "value"))
    axis = dedup.select("date").distinct()
    axis = materialize(
        axis.select(
            "date",
            (F.row_number().over(Window.orderBy("date")) - 1).alias("date_idx"),
            (F.count(F.lit(1)).over(Window.partitionBy()) - 1).alias("last_idx"),
        )
    )
    firsts = (
        dedup.groupBy("variable")
        .agg(F.min("date").alias("first_date"))
        .join(axis.withColumnRenamed("date", "first_date"), "first_date")
        .select("variable", F.explode(F.sequence("date_idx", "last_idx")).alias("date_idx"))
    )
    grid = firsts.join(axis.select("date_idx", "date"), "date_idx").select("variable", "date")
    observed = dedup.select("variable", "date", "value")
    joined = grid.join(observed, ["variable", "date"], "left")
    w = Window.partitionBy("variable").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "variable",
        "date",
        F.last("value", ignorenulls=True).over(w).alias("value"),
        F.col("value").isNotNull().alias("observed"),
    )
