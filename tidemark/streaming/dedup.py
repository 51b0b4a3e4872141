"""Deduplicated long table maintained as bronze snapshot rows stream in.

Rows may arrive in any order, old snapshots after newer ones.  Two stored
tables, both partitioned by ``variable`` and ``year`` (of the date), carry the state between
micro-batches:

* ``snapshots``: one resolved value per (variable, date, ingestion_date);
* ``latest``: the deduplicated table, one row per (variable, date).

Each batch resolves its rows per snapshot, merges them into the snapshot
values of the years it touches (max of non-NULL values is idempotent), and
recomputes the latest rows of those years; other years of a series are not
rewritten.  A late older snapshot only adds to the snapshot count; it
cannot win against a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import resolve_snapshots, snapshot_values
from tidemark.sources.sinks import new_output_dir, path_exists
from tidemark.sources.tables import BRONZE_SCHEMA
from tidemark.streaming.common import (
    overwrite_partitions,
    remove_staged,
    run_to_end,
    stage,
    stream_files,
    table_files,
)

#: Columns that both stored tables are partitioned by.
PARTITIONS = ["variable", "year"]


class LatestObservationSink:
    """``foreachBatch`` function keeping ``latest`` up to date under ``root``."""

    def __init__(self, root: str):
        self.snapshots = f"{root}/snapshots"
        self.latest = f"{root}/latest"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        resolved = snapshot_values(batch).select("variable", "date", "ingestion_date", "value")
        resolved, new_path = stage(resolved.withColumn("year", F.year("date")), f"dedup-new-{batch_id}")
        if path_exists(spark, self.snapshots):
            touched = resolved.select(*PARTITIONS).distinct()
            old = spark.read.parquet(self.snapshots).join(touched, PARTITIONS, "left_semi")
            merged = resolve_snapshots(old.select(*resolved.columns).unionByName(resolved), ["year"])
            # The merge reads the partitions it replaces: stage it first.
            staged, path = stage(merged, f"dedup-{batch_id}")
        else:
            staged, path = resolved, None
        if not staged.isEmpty():
            overwrite_partitions(staged.select("date", "ingestion_date", "value", *PARTITIONS).repartition(*PARTITIONS), self.snapshots, *PARTITIONS)
            latest = staged.repartition(*PARTITIONS).groupBy("date", *PARTITIONS).agg(
                F.max_by("value", "ingestion_date").alias("value"),
                F.max("ingestion_date").alias("ingestion_date"),
                F.count(F.lit(1)).alias("n_snapshots"),
            )
            overwrite_partitions(latest.select("date", "value", "ingestion_date", "n_snapshots", *PARTITIONS), self.latest, *PARTITIONS)
        for staging in filter(None, (path, new_path)):
            remove_staged(spark, staging)


def run_dedup_stream(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the bronze files landed in ``landing``; return the stored latest table."""
    source = stream_files(spark, landing, BRONZE_SCHEMA, pattern, max_files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(LatestObservationSink(root)), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/latest").select("variable", "date", "value", "ingestion_date", "n_snapshots")


def stream_dedup_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the bronze table of ``tables_dir`` into a deduplicated long table."""
    root = root or new_output_dir(spark, "stream_dedup")
    landing, pattern = table_files(spark, tables_dir, "bronze_observations")
    return run_dedup_stream(spark, landing, root, pattern)
