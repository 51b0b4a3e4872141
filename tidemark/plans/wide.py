"""Reports on the standard wide table (silver) and its unfilled alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import safe_div
from tidemark.operators.align import align_wide, standard_series, unpivot_wide
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, latest_observation
from tidemark.operators.fill import calendar_fill, linear_interpolate
from tidemark.plans.conform import SILVER_SQL, silver_from_tables
from tidemark.sources import tables


def _series(spark: SparkSession, tables_dir: str) -> list[str]:
    return standard_series(tables.read_catalog(spark, tables_dir))


def _aligned(spark: SparkSession, tables_dir: str, series: list[str]) -> DataFrame:
    bronze = tables.read_bronze(spark, tables_dir).where(F.col("variable").isin(series))
    return align_wide(latest_observation(bronze), series)


def align_series_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard series side by side on the dates any of them has, without filling."""
    return _aligned(spark, tables_dir, _series(spark, tables_dir))


def silver_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Silver rebuilt from the snapshots landed on or before ``as_of``."""
    return silver_from_tables(spark, tables_dir, as_of)


def silver_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest silver rows, ordered by date (a quick look after conform)."""
    return silver_from_tables(spark, tables_dir).orderBy("date").limit(n)


def silver_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver unpivoted to one row per date and series."""
    series = _series(spark, tables_dir)
    return unpivot_wide(silver_from_tables(spark, tables_dir), series)


def calendar_filled_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver on every calendar day between its first and last date."""
    series = _series(spark, tables_dir)
    return calendar_fill(silver_from_tables(spark, tables_dir), series)


def cross_series_ratio(spark: SparkSession, tables_dir: str, numerator: str = "reservas",
                       denominator: str = "base_monetaria") -> DataFrame:
    """Ratio of two standard series on the silver dates where both are known."""
    silver = silver_from_tables(spark, tables_dir)
    n, d = F.col(numerator), F.col(denominator)
    return silver.where(n.isNotNull() & d.isNotNull()).select(
        "date", n.alias("numerator_value"), d.alias("denominator_value"), safe_div(n, d).alias("ratio")
    )


def linear_interpolation_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner gaps of the aligned standard series filled by straight lines in time."""
    series = _series(spark, tables_dir)
    return linear_interpolate(_aligned(spark, tables_dir, series), series)


def fill_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every filled silver cell: where its value was observed and how long it was carried.

    ``rows_carried`` counts silver rows after the observation up to the cell;
    ``days_carried`` counts calendar days.  Both are 0 for observed cells.
    """
    series = _series(spark, tables_dir)
    aligned = _aligned(spark, tables_dir, series)
    numbered = aligned.select("*", F.row_number().over(Window.orderBy("date")).alias("_rn"))
    cells = numbered.unpivot(["date", "_rn"], series, "variable", "_raw")
    w = Window.partitionBy("variable").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.col("_raw").isNotNull()
    carried = cells.select(
        "date",
        "variable",
        "_rn",
        F.last("_raw", ignorenulls=True).over(w).alias("value"),
        F.last(F.when(seen, F.col("date")), ignorenulls=True).over(w).alias("observed_on"),
        F.last(F.when(seen, F.col("_rn")), ignorenulls=True).over(w).alias("_obs_rn"),
    )
    return carried.where(F.col("value").isNotNull()).select(
        "date",
        "variable",
        "value",
        "observed_on",
        (F.col("_rn") - F.col("_obs_rn")).cast("int").alias("rows_carried"),
        F.datediff("date", "observed_on").cast("int").alias("days_carried"),
    )


# DuckDB statements of the reports above.
_UNFILLED = """
    SELECT date,
           max(value) FILTER (WHERE variable = 'dolar_oficial') AS dolar_oficial,
           max(value) FILTER (WHERE variable = 'reservas') AS reservas,
           max(value) FILTER (WHERE variable = 'base_monetaria') AS base_monetaria,
           max(value) FILTER (WHERE variable = 'inflacion') AS inflacion,
           max(value) FILTER (WHERE variable = 'dolar_blue') AS dolar_blue
    FROM dedup
    WHERE variable IN (SELECT variable FROM series_catalog WHERE silver_order IS NOT NULL)
    GROUP BY date
"""

ALIGN_SERIES_WIDE_SQL = f"WITH dedup AS ({LATEST_OBSERVATION_SQL}) {_UNFILLED}"

SILVER_AS_OF_SQL = SILVER_SQL.replace(
    "FROM bronze_observations", "FROM bronze_observations WHERE ingestion_date <= DATE '2025-06-30'"
)

SILVER_PREVIEW_SQL = f"SELECT * FROM ({SILVER_SQL}) ORDER BY date LIMIT 20"

SILVER_LONG_SQL = f"""
SELECT date, variable, value FROM ({SILVER_SQL})
UNPIVOT INCLUDE NULLS (value FOR variable IN (dolar_oficial, reservas, base_monetaria, inflacion, dolar_blue))
"""

CALENDAR_FILLED_SILVER_SQL = f"""
WITH s AS ({SILVER_SQL}),
days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM s
)
SELECT d.day AS date, s.dolar_oficial, s.reservas, s.base_monetaria, s.inflacion, s.dolar_blue,
       s.date = d.day AS is_observed_date
FROM days d ASOF JOIN s ON d.day >= s.date
"""

CROSS_SERIES_RATIO_SQL = f"""
SELECT date, reservas AS numerator_value, base_monetaria AS denominator_value,
       reservas / NULLIF(base_monetaria, 0) AS ratio
FROM ({SILVER_SQL}) WHERE reservas IS NOT NULL AND base_monetaria IS NOT NULL
"""

LINEAR_INTERPOLATION_FILL_SQL = f"""
WITH a AS ({ALIGN_SERIES_WIDE_SQL}),
cells AS (
    SELECT date, variable, v FROM a
    UNPIVOT INCLUDE NULLS (v FOR variable IN (dolar_oficial, reservas, base_monetaria, inflacion, dolar_blue))
), n AS (
    SELECT date, variable, v,
           last_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER b AS t0,
           last_value(v IGNORE NULLS) OVER b AS v0,
           first_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER f AS t1,
           first_value(v IGNORE NULLS) OVER f AS v1
    FROM cells
    WINDOW b AS (PARTITION BY variable ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           f AS (PARTITION BY variable ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
    SELECT date, variable,
           coalesce(v, v0 + (v1 - v0) * CAST(date - t0 AS DOUBLE) / CAST(t1 - t0 AS DOUBLE)) AS v
    FROM n
)
SELECT * FROM filled
PIVOT (max(v) FOR variable IN ('dolar_oficial', 'reservas', 'base_monetaria', 'inflacion', 'dolar_blue'))
"""

FILL_AGE_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (ORDER BY date) AS rn FROM ({ALIGN_SERIES_WIDE_SQL})),
cells AS (
    SELECT date, rn, variable, v FROM a
    UNPIVOT INCLUDE NULLS (v FOR variable IN (dolar_oficial, reservas, base_monetaria, inflacion, dolar_blue))
), c AS (
    SELECT date, variable, rn,
           last_value(v IGNORE NULLS) OVER w AS value,
           last_value(CASE WHEN v IS NOT NULL THEN date END IGNORE NULLS) OVER w AS observed_on,
           last_value(CASE WHEN v IS NOT NULL THEN rn END IGNORE NULLS) OVER w AS obs_rn
    FROM cells WINDOW w AS (PARTITION BY variable ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, variable, value, observed_on, CAST(rn - obs_rn AS INTEGER) AS rows_carried,
       CAST(date - observed_on AS INTEGER) AS days_carried
FROM c WHERE value IS NOT NULL
"""
