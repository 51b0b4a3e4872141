"""Conform job: bronze snapshots -> the silver table.

Reads every snapshot of the standard series with a fixed schema, resolves
revisions (newest snapshot wins), aligns the series on the dates any of them
has and forward-fills each column.  The silver table has one row per such
date and one DOUBLE column per series, in the catalog's ``silver_order``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.align import align_wide, standard_series
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, clean_observations, latest_observation
from tidemark.operators.fill import forward_fill
from tidemark.operators.timeline import forward_fill_bucketed
from tidemark.sources import tables
from tidemark.sources.sinks import materialize, new_output_dir, write_table

log = logging.getLogger(__name__)


def silver_frame(bronze: DataFrame, series: Sequence[str], bucket_days: int | None = None) -> DataFrame:
    """Silver from a bronze DataFrame: dedup -> align -> forward fill.

    The aligned table has at most one row per calendar day, so by default the
    fill is one ordered window.  For a timeline too long for one task, pass
    ``bucket_days``: the aligned table is checkpointed once and filled per
    time bucket with the last values carried across buckets (same result).
    """
    series = list(series)
    dedup = latest_observation(bronze.where(F.col("variable").isin(series)))
    aligned = align_wide(dedup, series)
    if bucket_days is None:
        return forward_fill(aligned, series)
    return forward_fill_bucketed(materialize(aligned), series, bucket_days)


def silver_from_tables(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Silver built from the stored bronze and catalog tables.

    ``as_of`` (a date) rebuilds silver from the snapshots landed on or before
    that day only.
    """
    series = standard_series(tables.read_catalog(spark, tables_dir))
    bronze = tables.read_bronze(spark, tables_dir)
    if as_of is not None:
        bronze = bronze.where(F.col("ingestion_date") <= F.lit(as_of).cast("date"))
    return silver_frame(bronze, series)


def conform_counts(bronze: DataFrame, series: Sequence[str], silver: DataFrame) -> DataFrame:
    """Row counts per series before and after deduplication, and silver's rows.

    Returns ``(stage, variable, n_rows)`` with stages ``bronze`` (rows read,
    repeats included), ``deduplicated`` (distinct valid (variable, date)) and
    ``silver`` (variable NULL).
    """
    series = list(series)
    picked = bronze.where(F.col("variable").isin(series))
    read = picked.groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"))
    dedup = (
        clean_observations(picked)
        .groupBy("variable")
        .agg(F.count_distinct("date").alias("n_rows"))
    )
    rows = silver.agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        read.select(F.lit("bronze").alias("stage"), "variable", "n_rows")
        .unionByName(dedup.select(F.lit("deduplicated").alias("stage"), "variable", "n_rows"))
        .unionByName(
            rows.select(F.lit("silver").alias("stage"), F.lit(None).cast("string").alias("variable"), "n_rows")
        )
    )


def build_silver(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run the conform job: write silver (replacing it) and return the stored table.

    ``output`` defaults to a fresh folder below the work root.  The row counts
    per series before and after deduplication, and silver's row count, are
    observed while silver is written (no extra pass over bronze), then
    written beside the table (``<output>_row_counts``) and logged.
    """
    series = standard_series(tables.read_catalog(spark, tables_dir))
    bronze = tables.read_bronze(spark, tables_dir).where(F.col("variable").isin(series))
    read_obs, dedup_obs, silver_obs = Observation("bronze"), Observation("deduplicated"), Observation("silver")

    def per_series(df: DataFrame, obs: Observation) -> DataFrame:
        return df.observe(obs, *[F.count_if(F.col("variable") == s).alias(s) for s in series])

    dedup = per_series(latest_observation(per_series(bronze, read_obs)), dedup_obs)
    silver = forward_fill(align_wide(dedup, series), series).observe(silver_obs, F.count(F.lit(1)).alias("rows"))
    path = output or new_output_dir(spark, "silver")
    write_table(silver.coalesce(1), path)
    counts = [("bronze", s, int(read_obs.get[s])) for s in series]
    counts += [("deduplicated", s, int(dedup_obs.get[s])) for s in series]
    counts.append(("silver", None, int(silver_obs.get["rows"])))
    for stage, variable, n in counts:
        log.info("conform %s %s: %d rows", stage, variable or "-", n)
    counts_df = spark.createDataFrame(counts, "stage string, variable string, n_rows long")
    write_table(counts_df.coalesce(1), f"{path.rstrip('/')}_row_counts")
    return spark.read.parquet(path)


STANDARD_SERIES = ["dolar_oficial", "reservas", "base_monetaria", "inflacion", "dolar_blue"]

# DuckDB statement of silver over ``bronze_observations`` and ``series_catalog``.
SILVER_SQL = f"""
WITH dedup AS ({LATEST_OBSERVATION_SQL}),
wide AS (
    SELECT date,
           max(value) FILTER (WHERE variable = 'dolar_oficial') AS dolar_oficial,
           max(value) FILTER (WHERE variable = 'reservas') AS reservas,
           max(value) FILTER (WHERE variable = 'base_monetaria') AS base_monetaria,
           max(value) FILTER (WHERE variable = 'inflacion') AS inflacion,
           max(value) FILTER (WHERE variable = 'dolar_blue') AS dolar_blue
    FROM dedup
    WHERE variable IN (SELECT variable FROM series_catalog WHERE silver_order IS NOT NULL)
    GROUP BY date
)
SELECT date,
       last_value(dolar_oficial IGNORE NULLS) OVER w AS dolar_oficial,
       last_value(reservas IGNORE NULLS) OVER w AS reservas,
       last_value(base_monetaria IGNORE NULLS) OVER w AS base_monetaria,
       last_value(inflacion IGNORE NULLS) OVER w AS inflacion,
       last_value(dolar_blue IGNORE NULLS) OVER w AS dolar_blue
FROM wide
WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def scan_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row of the standard series, read with the fixed bronze schema.

    The filter on ``variable`` reaches the Parquet scan (and prunes partitions
    of a partitioned bronze store).
    """
    series = standard_series(tables.read_catalog(spark, tables_dir))
    return tables.read_bronze(spark, tables_dir).where(F.col("variable").isin(series))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows typed for the conform step: DATE dates, NaN values as NULL.

    Rows whose date text is not a real ``yyyy-MM-dd`` day are dropped.
    """
    return clean_observations(tables.read_bronze(spark, tables_dir))


def project_series(spark: SparkSession, tables_dir: str, series: str = "dolar_oficial") -> DataFrame:
    """One series' deduplicated values as ``date`` and a column named after the series."""
    bronze = tables.read_bronze(spark, tables_dir).where(F.col("variable") == series)
    return latest_observation(bronze).select("date", F.col("value").alias(series))


SCAN_SERIES_SQL = """
SELECT * FROM bronze_observations
WHERE variable IN (SELECT variable FROM series_catalog WHERE silver_order IS NOT NULL)
"""

PARSE_DATES_SQL = """
SELECT * FROM (
    SELECT variable,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           ingestion_date
    FROM bronze_observations
) WHERE date IS NOT NULL
"""

PROJECT_SERIES_SQL = f"""
SELECT date, value AS dolar_oficial FROM ({LATEST_OBSERVATION_SQL}) WHERE variable = 'dolar_oficial'
"""
