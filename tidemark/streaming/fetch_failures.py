"""Hourly counts of fetch outcomes as fetch-log rows stream in.

A streaming aggregation keeps, per one-hour window, status and series, the
number of attempts and of unfinished ones; Spark's state store checkpoints it,
so a restart neither loses nor double counts rows.  No watermark is set: a row
is counted however late it arrives.  Each micro-batch emits the groups it
changed (update mode); the sink replaces them by key in a stored table, then
rebuilds the per-(window, status) result for the months it touched, where the
number of distinct series is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sinks import new_output_dir
from tidemark.sources.tables import FETCH_ATTEMPTS_SCHEMA
from tidemark.streaming.common import (
    overwrite_partitions,
    read_or_empty,
    remove_staged,
    run_to_end,
    stage,
    stream_files,
    table_files,
)

PER_SERIES_SCHEMA = "window_start timestamp, status string, variable string, n long, unfinished long, month date"


def hourly_counts(log: DataFrame) -> DataFrame:
    """Attempts per one-hour window (UTC), status and series."""
    return log.groupBy(F.window("started_at", "1 hour").start.alias("window_start"), "status", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("finished_at").isNull()).alias("unfinished")
    )


class HourlyFailuresSink:
    """``foreachBatch`` function maintaining the per-series and the result tables."""

    def __init__(self, root: str):
        self.per_series = f"{root}/per_series"
        self.result = f"{root}/hourly"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.trunc(F.to_date(F.col("window_start")), "month")
        changed = batch.select("*", month.alias("month"))
        months = changed.select("month").distinct()
        keys = ["window_start", "status", "variable"]
        old = read_or_empty(spark, self.per_series, PER_SERIES_SCHEMA).join(months, "month", "left_semi")
        kept = old.join(changed.select(*keys), keys, "left_anti")
        merged = kept.unionByName(changed.select(*old.columns))
        staged, path = stage(merged, f"hourly-{batch_id}")
        overwrite_partitions(staged, self.per_series, "month")
        result = staged.groupBy("window_start", "status", "month").agg(
            F.sum("n").alias("n_attempts"),
            F.count_distinct("variable").alias("n_variables"),
            F.sum("unfinished").alias("n_unfinished"),
        )
        overwrite_partitions(result, self.result, "month")
        remove_staged(spark, path)


def run_hourly_failures(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    source = stream_files(spark, landing, FETCH_ATTEMPTS_SCHEMA, pattern, max_files_per_trigger)
    writer = hourly_counts(source).writeStream.outputMode("update").foreachBatch(HourlyFailuresSink(root))
    run_to_end(writer, f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/hourly").select(
        "window_start", "status", "n_attempts", "n_variables", "n_unfinished"
    )


def stream_fetch_failures_hourly(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the fetch log of ``tables_dir`` into hourly outcome counts."""
    root = root or new_output_dir(spark, "stream_failures")
    landing, pattern = table_files(spark, tables_dir, "fetch_attempts")
    return run_hourly_failures(spark, landing, root, pattern)


# DuckDB statement of the final result over the whole fetch log.
HOURLY_FAILURES_SQL = """
SELECT date_trunc('hour', started_at) AS window_start, status, count(*) AS n_attempts,
       count(DISTINCT variable) AS n_variables, count(*) FILTER (WHERE finished_at IS NULL) AS n_unfinished
FROM fetch_attempts GROUP BY ALL
"""
