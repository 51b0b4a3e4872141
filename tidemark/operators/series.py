"""Per-series analytics over the deduplicated long table.

Inputs are long frames ``(variable, date, value)`` with one row per series and
date (the output of ``latest_observation``).  Windows are partitioned by
``variable``; after deduplication a series has at most one row per calendar
day, so a window partition stays small however many snapshot rows the series
had in bronze.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import pct_change, safe_div
from tidemark.operators.fill import forward_fill_with_source


def _by_series(order: str = "date") -> Window:
    return Window.partitionBy("variable").orderBy(order)


def observed(dedup: DataFrame) -> DataFrame:
    """Deduplicated rows with a value: ``variable, date, value``."""
    return dedup.where(F.col("value").isNotNull()).select("variable", "date", "value")


def fill_by_series(dedup: DataFrame) -> DataFrame:
    """Each series forward-filled over its own dates: ``variable, date, value, filled_from``."""
    return forward_fill_with_source(dedup.select("variable", "date", "value"), "value", ["variable"])


def change_by_series(filled: DataFrame) -> DataFrame:
    """Row-over-row relative change of each filled series: adds ``prev`` and ``change``."""
    prev = F.lag("value").over(_by_series())
    return filled.select(
        "variable", "date", "value", prev.alias("prev")
    ).select("variable", "date", "value", "prev", pct_change("value", "prev").alias("change"))


def rolling_stats(filled: DataFrame, n: int = 7) -> DataFrame:
    """Mean, sample deviation and count of the non-NULL values over the last ``n`` rows."""
    frame = _by_series().rowsBetween(-(n - 1), 0)
    return filled.select(
        "variable",
        "date",
        "value",
        F.avg("value").over(frame).alias("mean_n"),
        F.stddev_samp("value").over(frame).alias("stddev_n"),
        F.count("value").over(frame).cast("int").alias("count_n"),
    )


def weekly_ohlc(obs: DataFrame) -> DataFrame:
    """Monday-to-Sunday open, high, low, close, mean and count per series."""
    return obs.groupBy("variable", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.min_by("value", "date").alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", "date").alias("close"),
        F.avg("value").alias("mean"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def monthly_resample(obs: DataFrame) -> DataFrame:
    """Month-end value, monthly mean, count and change of the month-end value.

    ``mom_change`` compares with the previous calendar month only; a missing
    month gives NULL.
    """
    months = obs.groupBy("variable", F.trunc("date", "month").alias("month")).agg(
        F.max_by("value", "date").alias("last_value"),
        F.avg("value").alias("mean_value"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    w = _by_series("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag("last_value").over(w)
    consecutive = prev_month == F.add_months("month", -1)
    return months.select(
        "variable",
        "month",
        "last_value",
        "mean_value",
        "n_obs",
        F.when(consecutive, pct_change("last_value", prev_value)).alias("mom_change"),
    )


def asof_lookup(probes: DataFrame, known: DataFrame, probe_key: str, keys: Sequence[str] = ()) -> DataFrame:
    """Attach to each probe row the latest known row at or before its key.

    ``probes`` has columns ``*keys, <probe_key>, ...``; ``known`` has
    ``*keys, ref_date, ref_value``.  Both are stacked into one frame ordered by
    date (a known row sorts before a probe on the same date) and the last
    known row seen is carried forward onto each probe, an as-of join expressed
    as one window instead of a range join.
    """
    probe_cols = [c for c in probes.columns]
    ref = known.select(
        *keys,
        F.col("ref_date").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("ref_date", "ref_value").alias("_ref"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols if c not in keys],
    )
    prb = probes.select(
        *keys,
        F.col(probe_key).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<ref_date: date, ref_value: double>").alias("_ref"),
        *[c for c in probe_cols if c not in keys],
    )
    w = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    stacked = ref.unionByName(prb)
    return stacked.select(
        *probe_cols,
        "_kind",
        F.last("_ref", ignorenulls=True).over(w).alias("_found"),
    ).where(F.col("_kind") == 1).select(
        *probe_cols, F.col("_found.ref_date").alias("ref_date"), F.col("_found.ref_value").alias("ref_value")
    )


def yoy_change(obs: DataFrame) -> DataFrame:
    """Change against the latest value known on or before the same day a year earlier.

    ``add_months(date, -12)`` maps 29 February to 28 February.  Each row is
    emitted twice in one pass, once as a known value at its date and once as
    a probe at its date a year back; a window per series ordered by that time
    carries the last known value onto each probe (an as-of join without a range
    join and without reading the input twice).
    """
    ref = F.struct(F.col("date").alias("ref_date"), F.col("value").alias("ref_value"))
    both = obs.select(
        "variable",
        "date",
        "value",
        F.explode(
            F.array(
                F.struct(F.col("date").alias("t"), F.lit(0).alias("kind"), ref.alias("ref")),
                F.struct(
                    F.add_months("date", -12).alias("t"),
                    F.lit(1).alias("kind"),
                    F.lit(None).cast("struct<ref_date: date, ref_value: double>").alias("ref"),
                ),
            )
        ).alias("e"),
    )
    w = Window.partitionBy("variable").orderBy("e.t", "e.kind").rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(
        "variable", "date", "value", "e.kind", F.last("e.ref", ignorenulls=True).over(w).alias("found")
    ).where(F.col("kind") == 1)
    return found.select(
        "variable",
        "date",
        "value",
        F.col("found.ref_date").alias("ref_date"),
        F.col("found.ref_value").alias("ref_value"),
        safe_div(F.col("value") - F.col("found.ref_value"), F.col("found.ref_value")).alias("yoy"),
    )


def max_drawdown(obs: DataFrame) -> DataFrame:
    """Worst fall from a running peak per series, with the trough and peak dates."""
    running = _by_series().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("value").over(running)
    peak_date = F.min_by("date", F.struct(-F.col("value"), F.col("date"))).over(running)
    rows = obs.select("variable", "date", "value", peak.alias("peak"), peak_date.alias("peak_date"))
    rows = rows.select(
        "variable",
        "date",
        "peak_date",
        F.when(F.col("peak") > 0, safe_div(F.col("value") - F.col("peak"), F.col("peak"))).alias("drawdown"),
    )
    worst = F.min_by(
        F.struct("drawdown", "date", "peak_date"),
        F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "date")),
    )
    return rows.groupBy("variable").agg(worst.alias("_w"), F.count(F.lit(1)).alias("n_obs")).select(
        "variable",
        F.col("_w.drawdown").alias("max_drawdown"),
        F.col("_w.peak_date").alias("peak_date"),
        F.col("_w.date").alias("trough_date"),
        "n_obs",
    )


def linear_trend(obs: DataFrame) -> DataFrame:
    """Least-squares line ``value = intercept + slope * t`` per series, t in days since 1970."""
    t = F.unix_date("date").cast("double")
    y = F.col("value")
    return obs.groupBy("variable").agg(
        F.regr_slope(y, t).alias("slope_per_day"),
        F.regr_intercept(y, t).alias("intercept"),
        F.when(F.max(y) != F.min(y), F.regr_r2(y, t)).alias("r2"),
        F.count(F.lit(1)).alias("n_obs"),
    ).select(
        "variable",
        F.when(F.col("n_obs") >= 2, F.col("slope_per_day")).alias("slope_per_day"),
        F.when(F.col("n_obs") >= 2, F.col("intercept")).alias("intercept"),
        F.when(F.col("n_obs") >= 2, F.col("r2")).alias("r2"),
        "n_obs",
    )


EWMA_SCHEMA = "variable string, date date, change double, ewma_vol double"


def ewma_volatility(changes: DataFrame, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of each series' non-NULL changes.

    The variance follows ``v_1 = r_1^2`` and ``v_k = lam * v_(k-1) + (1 - lam) * r_k^2``.
    The recursion is sequential within a series, so it runs per series with
    pandas' exponentially weighted mean (``adjust=False`` is exactly this
    recursion); a series holds at most one row per calendar day.
    """
    alpha = 1.0 - lam

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        sq = pdf["change"].astype("float64") ** 2
        var = sq.ewm(alpha=alpha, adjust=False).mean()
        return pd.DataFrame(
            {"variable": pdf["variable"], "date": pdf["date"], "change": pdf["change"], "ewma_vol": var ** 0.5}
        )

    return (
        changes.where(F.col("change").isNotNull())
        .select("variable", "date", "change")
        .groupBy("variable")
        .applyInPandas(per_series, EWMA_SCHEMA)
    )


def change_outliers(changes: DataFrame, k: float = 4.0, n: int = 30, min_history: int = 10) -> DataFrame:
    """Changes more than ``k`` sample deviations from the mean of the ``n`` rows before.

    The comparison frame excludes the row itself; at least ``min_history``
    non-NULL earlier changes and a positive deviation are required.
    """
    before = _by_series().rowsBetween(-n, -1)
    stats = changes.select(
        "variable",
        "date",
        "change",
        F.avg("change").over(before).alias("m"),
        F.stddev_samp("change").over(before).alias("s"),
        F.count("change").over(before).alias("_n"),
    )
    z = (F.col("change") - F.col("m")) / F.col("s")
    return (
        stats.where(F.col("change").isNotNull() & (F.col("_n") >= min_history) & (F.col("s") > 0))
        .select("variable", "date", "change", "m", "s", z.alias("z"))
        .where(F.abs("z") > k)
    )


def top_movers(changes: DataFrame, k: int = 5) -> DataFrame:
    """Per date the ``k`` series with the largest absolute change (ties by name)."""
    w = Window.partitionBy("date").orderBy(F.abs("change").desc(), F.col("variable").asc())
    return (
        changes.where(F.col("change").isNotNull())
        .select("date", F.row_number().over(w).alias("rank"), "variable", "change")
        .where(F.col("rank") <= k)
    )


def change_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count and approximate 1st, 50th and 99th percentile of each series' changes.

    ``percentile_approx`` merges per-partition sketches, so a series with many
    rows is summarised without gathering its values in one place; its rank
    error is at most ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("change", [0.01, 0.5, 0.99], accuracy)
    return (
        changes.where(F.col("change").isNotNull())
        .groupBy("variable")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("variable", "n", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99"))
    )


def running_index(obs: DataFrame, base: float = 100.0) -> DataFrame:
    """Chain monthly percentage changes into an index starting at ``base``.

    The running product is a running sum of the factors' logarithms, with their
    signs and zeros counted beside it: from a change of -100% on the index is 0, and a
    change below -100% turns its sign.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    factor = F.lit(1.0) + F.col("value") / F.lit(100.0)
    zeros, negatives = F.count_if(factor == 0).over(w), F.count_if(factor < 0).over(w)
    size = F.exp(F.coalesce(F.sum(F.log(F.abs(F.when(factor != 0, factor)))).over(w), F.lit(0.0)))
    idx = F.when(zeros > 0, 0.0).when(negatives % 2 == 1, -base * size).otherwise(base * size)
    return obs.select(
        "date",
        F.col("value").alias("monthly_pct"),
        idx.alias("index"),
    ).select("date", "monthly_pct", "index", (F.col("index") - F.lit(base)).alias("cumulative_pct"))
