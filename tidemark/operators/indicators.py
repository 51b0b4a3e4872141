"""Exchange-rate and money indicators over the aligned, filled table.

All frames count rows of the table, not calendar days: a "24h" change compares
a row with the previous row and a "7d" statistic covers the row and up to six
before it, filled rows included.  Incomplete rows are dropped only after every
window ran, so they still feed later changes and frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import pct_change, safe_div

GOLD_INDICATORS = [
    "brecha",
    "spread",
    "variacion24hs_oficial",
    "variacion24hs_blue",
    "variacion24hs_emision",
    "oficial_promedio7d",
    "volatilidad7d",
]


def relative_gap(other: Column, base: Column) -> Column:
    """(other - base) / base as a fraction; NULL when base is 0 or missing."""
    return safe_div(other - base, base)


def absolute_spread(other: Column, base: Column) -> Column:
    """Signed difference other - base, in currency units."""
    return other - base


def gold_indicators(
    silver: DataFrame,
    official: str = "dolar_oficial",
    parallel: str = "dolar_blue",
    money: str = "base_monetaria",
    window_rows: int = 7,
    keys: Sequence[str] = (),
    drop_incomplete: bool = True,
) -> DataFrame:
    """Silver columns followed by the seven gold indicators.

    ``brecha`` and ``spread`` compare the parallel with the official rate;
    the three ``variacion24hs_*`` are row-over-row changes of the official
    rate, the parallel rate and the monetary base; ``oficial_promedio7d`` and
    ``volatilidad7d`` are the mean and sample standard deviation of the
    official rate over the row and up to ``window_rows - 1`` earlier rows.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    frame = w.rowsBetween(-(window_rows - 1), 0)
    of, bl, bm = F.col(official), F.col(parallel), F.col(money)
    out = silver.select(
        *silver.columns,
        relative_gap(bl, of).alias("brecha"),
        absolute_spread(bl, of).alias("spread"),
        pct_change(of, F.lag(of).over(w)).alias("variacion24hs_oficial"),
        pct_change(bl, F.lag(bl).over(w)).alias("variacion24hs_blue"),
        pct_change(bm, F.lag(bm).over(w)).alias("variacion24hs_emision"),
        F.avg(of).over(frame).alias("oficial_promedio7d"),
        F.stddev_samp(of).over(frame).alias("volatilidad7d"),
    )
    if drop_incomplete:
        out = out.where(of.isNotNull() & bl.isNotNull())
    return out


def gold_indicators_blocked(
    silver: DataFrame,
    official: str = "dolar_oficial",
    parallel: str = "dolar_blue",
    money: str = "base_monetaria",
    window_rows: int = 7,
    block_rows: int = 4096,
    width_days: int = 366,
    drop_incomplete: bool = True,
) -> DataFrame:
    """``gold_indicators`` for one long timeline, computed per block of rows.

    Rows are numbered globally (``timeline.number_rows``), each block receives
    the ``window_rows - 1`` rows before it, and the row-step changes and
    rolling statistics run per block; only each block's own rows are kept.
    """
    from tidemark.operators.timeline import number_rows, with_halo

    numbered = number_rows(silver, width_days)
    blocks = with_halo(numbered, window_rows - 1, block_rows)
    w = Window.partitionBy("_block").orderBy("_idx")
    frame = w.rowsBetween(-(window_rows - 1), 0)
    of, bl, bm = F.col(official), F.col(parallel), F.col(money)
    out = blocks.select(
        *silver.columns,
        "_own",
        relative_gap(bl, of).alias("brecha"),
        absolute_spread(bl, of).alias("spread"),
        pct_change(of, F.lag(of).over(w)).alias("variacion24hs_oficial"),
        pct_change(bl, F.lag(bl).over(w)).alias("variacion24hs_blue"),
        pct_change(bm, F.lag(bm).over(w)).alias("variacion24hs_emision"),
        F.avg(of).over(frame).alias("oficial_promedio7d"),
        F.stddev_samp(of).over(frame).alias("volatilidad7d"),
    ).where("_own").drop("_own")
    if drop_incomplete:
        out = out.where(of.isNotNull() & bl.isNotNull())
    return out
