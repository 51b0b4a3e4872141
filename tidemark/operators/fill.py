"""Gap filling on an ordered date axis.

Forward fill carries the last earlier non-NULL value however old it is and
never invents dates; leading NULLs stay NULL.  With ``keys`` the fill runs per
entity (``Window.partitionBy(*keys)``); without keys it runs over the single
aligned timeline, which holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import days_between


def _running(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def forward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), order: str = "date"
) -> DataFrame:
    """Replace NULL in ``columns`` by the last earlier non-NULL value."""
    w = _running(keys, order)
    fill = set(columns)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in fill else F.col(c) for c in df.columns]
    )


def forward_fill_with_source(
    df: DataFrame, value: str = "value", keys: Sequence[str] = ("variable",), order: str = "date"
) -> DataFrame:
    """Forward fill one column and record the date the value was observed on.

    Adds ``filled_from``: the row's own date when the value is present, the
    date of the carried value when filled, NULL while nothing was observed yet.
    """
    w = _running(keys, order)
    observed_on = F.when(F.col(value).isNotNull(), F.col(order))
    return df.select(
        *[c for c in df.columns if c != value],
        F.last(value, ignorenulls=True).over(w).alias(value),
        F.last(observed_on, ignorenulls=True).over(w).alias("filled_from"),
    ).select(*df.columns, "filled_from")


def calendar_fill(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put a filled wide table on a full daily calendar.

    One row per day from the first to the last date; every column holds the
    row of the latest date on or before that day.  ``is_observed_date`` marks
    the days that were rows of the input.  Each input row expands to the days
    until the next row, so the work stays with the row that owns those days.
    """
    w = Window.orderBy("date")
    nxt = F.lead("date").over(w)
    spans = silver.select(
        *[F.col(c) for c in silver.columns],
        F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_until"),
    )
    cols = list(columns)
    return spans.select(
        F.explode(F.sequence(F.col("date"), F.col("_until"))).alias("day"),
        F.col("date").alias("_row_date"),
        *cols,
    ).select(
        F.col("day").alias("date"),
        *cols,
        (F.col("day") == F.col("_row_date")).alias("is_observed_date"),
    )


def linear_interpolate(wide: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Fill inner NULL gaps by straight lines between the nearest known rows.

    ``t`` counts days.  Leading and trailing NULLs stay NULL; known cells are
    unchanged.
    """
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    out = []
    for c in columns:
        known_day = F.when(F.col(c).isNotNull(), F.col("date"))
        t0 = F.last(known_day, ignorenulls=True).over(before)
        v0 = F.last(c, ignorenulls=True).over(before)
        t1 = F.first(known_day, ignorenulls=True).over(after)
        v1 = F.first(c, ignorenulls=True).over(after)
        span = days_between(t1, t0)
        step = days_between(F.col("date"), t0)
        line = v0 + (v1 - v0) * F.try_divide(step.cast("double"), span.cast("double"))
        out.append(F.when(F.col(c).isNotNull(), F.col(c)).otherwise(line).alias(c))
    return wide.select(*keys, "date", *out)
