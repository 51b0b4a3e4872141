"""Signals on series histories: level shifts, next-row forecasts, seasonality, co-movement.

All inputs are long frames ``(variable, date, value)`` with one row per series
and date; every computation is a window partitioned by series (a series holds
at most one row per calendar day) or a grouped aggregate, except clustering,
which uses Spark ML's distributed k-means on one feature vector per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import safe_div
from tidemark.sources.sinks import materialize

#: Partitions that the vectors of ``comovement_clusters`` are dealt to, whatever the session's settings.
VECTOR_PARTITIONS = 32


def level_shifts(series: DataFrame, k: int = 10, threshold: float = 6.0) -> DataFrame:
    """Dates where a series' level jumps beyond its local drift and noise.

    For each row ``t`` the mean of the ``k`` rows before it is compared with
    the mean of ``t`` and the ``k - 1`` rows after it.  Under a steady trend
    that difference is ``k`` times the typical row-to-row step, so the steps
    around ``t`` (the step at ``t`` excluded) give the expected drift, and
    their standard deviation, times ``sqrt(k)``, the noise of the difference.
    ``score`` is the excess over the drift in units of that noise, so a
    devaluation step stands out while a steady crawl does not.  A date is
    reported when its score exceeds ``threshold`` and is the largest score
    within ``k`` rows on either side.
    """
    w = Window.partitionBy("variable").orderBy("date")
    before = w.rowsBetween(-k, -1)
    after = w.rowsBetween(0, k - 1)
    steps_before = w.rowsBetween(-k + 1, -1)
    steps_after = w.rowsBetween(1, k - 1)
    around = w.rowsBetween(-k, k - 1)
    step = F.col("value") - F.lag("value").over(w)
    staged = series.where(F.col("value").isNotNull()).select("variable", "date", "value", step.alias("_step"))
    scored = staged.select(
        "variable",
        "date",
        "value",
        F.avg("value").over(before).alias("level_before"),
        F.avg("value").over(after).alias("level_after"),
        F.count("value").over(before).alias("_nb"),
        F.count("value").over(after).alias("_na"),
        F.avg("_step").over(steps_before).alias("_mb"),
        F.avg("_step").over(steps_after).alias("_ma"),
        F.stddev_samp("_step").over(steps_before).alias("_sb"),
        F.stddev_samp("_step").over(steps_after).alias("_sa"),
    )
    drift = F.lit(float(k)) * (F.coalesce("_mb", F.lit(0.0)) + F.coalesce("_ma", F.lit(0.0))) / F.lit(2.0)
    # A series without any noise would have no scale to measure a shift by, so noise counts as
    # a thousandth of the level at least.
    spread = F.greatest(F.coalesce("_sb", F.lit(0.0)), F.coalesce("_sa", F.lit(0.0)), F.abs("level_before") / 1000.0)
    noise = spread * F.lit(float(k) ** 0.5)
    bend = F.abs(F.coalesce("_ma", F.lit(0.0)) - F.coalesce("_mb", F.lit(0.0))) * F.lit((k / 2.0) ** 0.5)
    shift = F.col("level_after") - F.col("level_before")
    scored = scored.where((F.col("_nb") == k) & (F.col("_na") == k)).select(
        "variable", "date", "level_before", "level_after",
        safe_div(shift, F.col("level_before")).alias("shift_pct"),
        F.when(noise > 0, F.greatest(F.abs(shift - drift) / noise, bend / spread)).alias("score"),
    )
    peak = F.max("score").over(around)
    return scored.select("*", peak.alias("_peak")).where(
        (F.col("score") > threshold) & (F.col("score") == F.col("_peak"))
    ).drop("_peak")


def drift_forecasts(series: DataFrame, n: int = 30, z: float = 1.96) -> DataFrame:
    """For every row, the forecast of the next row from the ``n`` rows up to it.

    A random walk with drift on log levels: the next value is the current one
    times ``exp(mean log change)`` over the last ``n`` rows, with a band of
    ``z`` standard deviations of those changes.  Rows need a positive value.
    """
    w = Window.partitionBy("variable").orderBy("date")
    frame = w.rowsBetween(-(n - 1), 0)
    logret = F.log(F.col("value")) - F.log(F.lag("value").over(w))
    staged = series.where(F.col("value") > 0).select("variable", "date", "value", logret.alias("_r"))
    stats = staged.select(
        "variable", "date", "value",
        F.avg("_r").over(frame).alias("_mu"),
        F.stddev_samp("_r").over(frame).alias("_sd"),
        F.count("_r").over(frame).alias("n_obs"),
        F.lead("value").over(w).alias("actual_next"),
    )
    sd = F.coalesce("_sd", F.lit(0.0))
    return stats.select(
        "variable", "date", "value",
        (F.col("value") * F.exp("_mu")).alias("forecast"),
        (F.col("value") * F.exp(F.col("_mu") - F.lit(z) * sd)).alias("lower"),
        (F.col("value") * F.exp(F.col("_mu") + F.lit(z) * sd)).alias("upper"),
        "n_obs", "actual_next",
    ).where(F.col("n_obs") >= 2)


def seasonal_decomposition(monthly: DataFrame) -> DataFrame:
    """Additive decomposition of monthly series: trend, seasonal factor and adjusted value.

    The trend is the centred 2x12 moving average (13 months, half weight at both
    ends), defined where all 13 months have a value; a missing month leaves a
    gap and shifts nothing.  The seasonal factor of a
    calendar month is the mean of ``value - trend`` over the years, centred so
    the twelve factors sum to zero; the adjusted value is ``value - factor``.
    """
    w = Window.partitionBy("variable").orderBy(F.year("date") * 12 + F.month("date"))
    outer, inner = w.rangeBetween(-6, 6), w.rangeBetween(-5, 5)
    trend = (F.sum("value").over(outer) + F.sum("value").over(inner)) / F.lit(24.0)
    rows = monthly.where(F.col("value").isNotNull()).select(
        "variable", "date", "value", F.month("date").alias("_m"),
        F.when(F.count("value").over(outer) == 13, trend).alias("trend"),
    )
    raw = rows.where(F.col("trend").isNotNull()).groupBy("variable", "_m").agg(
        F.avg(F.col("value") - F.col("trend")).alias("_raw")
    )
    factors = raw.select(
        "variable", "_m", (F.col("_raw") - F.avg("_raw").over(Window.partitionBy("variable"))).alias("seasonal")
    )
    return rows.join(factors, ["variable", "_m"], "left").select(
        "variable", "date", "value", "trend", "seasonal",
        (F.col("value") - F.coalesce("seasonal", F.lit(0.0))).alias("adjusted"),
    )


def comovement_clusters(changes: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group series whose normalised weekly change histories move together.

    Each series becomes one vector: its weekly relative changes on the common
    weekly calendar, z-scored per series (missing weeks count as 0 after
    scaling).  Spark ML's k-means groups the vectors; ``distance`` is the
    Euclidean distance to the cluster centre.  Vector length is the number of
    weeks, bounded by the calendar, and the model trains distributed.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    weekly = changes.where(F.col("change").isNotNull()).groupBy(
        "variable", F.date_trunc("week", "date").cast("date").alias("week")
    ).agg(F.sum(F.log1p("change")).alias("_w"))
    per = Window.partitionBy("variable")
    scaled = weekly.select(
        "variable", "week",
        F.coalesce(
            safe_div(F.col("_w") - F.avg("_w").over(per), F.stddev_pop("_w").over(per)), F.lit(0.0)
        ).alias("_z"),
    )
    weeks = scaled.select("week").distinct().select(
        "week", (F.row_number().over(Window.orderBy("week")) - 1).alias("_i")
    )
    width = weeks.agg(F.count(F.lit(1))).first()[0]
    if not width:
        return changes.sparkSession.createDataFrame([], "variable string, cluster int, distance double")
    cells = scaled.join(weeks, "week")
    vectors = cells.groupBy("variable").agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_z"))).alias("_cells")
    ).select(
        "variable",
        array_to_vector(
            F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.col("_cells")[i], F.lit(0.0)))
        ).alias("features"),
    )
    # Starting centres are drawn by partition and place, so both must follow from the names alone.
    vectors = materialize(vectors.repartition(VECTOR_PARTITIONS, "variable").sortWithinPartitions("variable"))
    n_series = vectors.count()
    model = KMeans(k=max(1, min(k, n_series)), seed=seed, featuresCol="features").fit(vectors)
    centres = model.clusterCenters()
    out = model.transform(vectors).select("variable", F.col("prediction").cast("int").alias("cluster"), "features")
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(centre_arr, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x,
    ))
    return out.select("variable", "cluster", dist.alias("distance"))
