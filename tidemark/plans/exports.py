"""Exports for tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, latest_observation
from tidemark.operators.ordering import with_position
from tidemark.sources import tables
from tidemark.sources.sinks import new_output_dir, swap_in


def paged_series_export(spark: SparkSession, tables_dir: str, page_size: int = 1000, output: str | None = None) -> DataFrame:
    """The deduplicated history of all series as numbered pages, for tools that fetch page by page.

    Rows are ordered by series name (byte order), then date, over all series at once; the
    files hold them in this order.  Equal observations always give equal pages.
    """
    observations = latest_observation(tables.read_bronze(spark, tables_dir)).select("variable", "date", "value", "ingestion_date")
    numbered = with_position(observations, ["variable", "date"])
    page = (F.floor((F.col("position") - 1) / page_size) + 1).cast("long").alias("page")
    staged = new_output_dir(spark, "paged_export")
    numbered.select("position", page, "variable", "date", "value", "ingestion_date").orderBy("position").write.parquet(staged)
    if output is None:
        return spark.read.parquet(staged)
    swap_in(spark, staged, output)
    return spark.read.parquet(output)


PAGED_SERIES_EXPORT_SQL = f"""
WITH d AS (SELECT row_number() OVER (ORDER BY encode(variable), date) AS position, * FROM ({LATEST_OBSERVATION_SQL}))
SELECT position, CAST((position - 1) // 1000 + 1 AS BIGINT) AS page, variable, date, value, ingestion_date FROM d
"""
