"""Ordered windows over one long timeline without gathering it in one task.

With entity keys a window is partitioned by entity.  A single timeline (the
standard wide table) has no key, and Spark would sort all of it in one task.
These operators split it instead:

* ``forward_fill_bucketed`` fills within time buckets in parallel, then
  carries each column's last value across buckets through a per-bucket
  summary (one row per bucket) and fills the leading NULLs of each bucket
  from it;
* ``number_rows`` gives every row its global 0-based position from per-bucket
  counts, without a global sort;
* ``with_halo`` copies each row into the row blocks of the ``halo`` rows after
  it, so lags and rolling frames of up to ``halo`` rows run per block.

The summaries hold one row per bucket, a count fixed by the time span and the
bucket width, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(order: str, width_days: int) -> Column:
    return F.floor(F.unix_date(F.col(order)) / F.lit(width_days)).cast("long")


def forward_fill_bucketed(df: DataFrame, columns: Sequence[str], width_days: int = 366,
                          order: str = "date") -> DataFrame:
    """Same result as a global forward fill over ``order``, computed per time bucket."""
    cols = list(columns)
    staged = df.select("*", _bucket(order, width_days).alias("_bucket"))
    inner = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        *[F.last(c, ignorenulls=True).over(inner).alias(c) if c in cols else F.col(c) for c in df.columns],
        "_bucket",
    )
    summary = staged.groupBy("_bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols]
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_bucket", *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    # One row per bucket: at most (span in days / width_days) + 1 rows.
    joined = local.join(F.broadcast(carry), "_bucket", "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def number_rows(df: DataFrame, width_days: int = 366, order: str = "date") -> DataFrame:
    """Add ``_idx``: the row's 0-based position in ``order`` over the whole frame."""
    staged = df.select("*", _bucket(order, width_days).alias("_bucket"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) - 1
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per bucket, as above.
    return staged.select("*", local.alias("_local")).join(F.broadcast(offsets), "_bucket").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias("_idx")
    )


def with_halo(numbered: DataFrame, halo: int, block_rows: int) -> DataFrame:
    """Copy rows into the blocks that need them as history.

    Adds ``_block`` (the block a copy belongs to) and ``_own`` (True for the
    row's own block).  A window partitioned by ``_block`` and ordered by
    ``_idx`` then sees, for every own row, at least ``halo`` rows before it.
    """
    targets = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(halo)), lambda j: F.floor((F.col("_idx") + j) / F.lit(block_rows)))
    )
    return numbered.select(
        "*",
        F.explode(targets).alias("_block"),
    ).select("*", (F.col("_block") == F.floor(F.col("_idx") / F.lit(block_rows))).alias("_own"))
