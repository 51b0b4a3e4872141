"""Signal reports: level shifts, next-row rate forecasts, seasonal adjustment, co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import signals
from tidemark.operators.dedup import latest_observation
from tidemark.operators.series import change_by_series, fill_by_series, observed
from tidemark.plans.conform import silver_from_tables
from tidemark.sources import tables


def changepoint_detection(spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 6.0) -> DataFrame:
    """Dates where a series' level jumps well beyond its local row-to-row noise.

    Runs on every series' deduplicated, forward-filled history.  Columns:
    ``variable, date, level_before, level_after, shift_pct, score``.
    """
    filled = fill_by_series(latest_observation(tables.read_bronze(spark, tables_dir)))
    return signals.level_shifts(filled.select("variable", "date", "value"), k, threshold)


def next_day_rate_forecast(spark: SparkSession, tables_dir: str, n: int = 30,
                           rates: tuple[str, ...] = ("dolar_oficial", "dolar_blue")) -> DataFrame:
    """Forecast of the next silver row of the official and parallel rates.

    Random walk with drift on the last ``n`` silver rows; one row per rate:
    ``variable, date`` (last silver date), ``value``, ``forecast``, ``lower``,
    ``upper`` (95% band) and ``n_obs``.
    """
    silver = silver_from_tables(spark, tables_dir)
    long = silver.unpivot(["date"], list(rates), "variable", "value")
    fc = signals.drift_forecasts(long, n)
    last = Window.partitionBy("variable").orderBy(F.col("date").desc())
    return fc.select("*", F.row_number().over(last).alias("_rn")).where(F.col("_rn") == 1).select(
        "variable", "date", "value", "forecast", "lower", "upper", F.col("n_obs").cast("long").alias("n_obs")
    )


def seasonal_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonally adjusted monthly series (catalog frequency ``monthly``).

    Columns: ``variable, date, value, trend, seasonal, adjusted``.
    """
    monthly = tables.read_catalog(spark, tables_dir).where(F.col("frequency") == "monthly").select("variable")
    bronze = tables.read_bronze(spark, tables_dir).join(monthly, "variable", "left_semi")
    return signals.seasonal_decomposition(observed(latest_observation(bronze)))


def series_clustering(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Groups of series whose normalised weekly changes move together.

    Columns: ``variable, cluster, distance`` (to the cluster centre).
    """
    changes = change_by_series(fill_by_series(latest_observation(tables.read_bronze(spark, tables_dir))))
    return signals.comovement_clusters(changes, k)
