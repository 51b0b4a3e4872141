"""Continuous ingest of landed responses into the bronze store.

Both response feeds are read as file streams and processed together.  Per
micro-batch, each body is decoded once into a staged table, and then:

1. rejected payloads go to a quarantine table with their reason;
2. each usable payload with in-range records is a candidate snapshot of its
   (variable, run day); the batch keeps its latest-landed candidate per pair;
3. a registry table records which payload defines each stored snapshot; a
   candidate replaces the stored snapshot only if it landed later
   (``fetched_at``, then ``response_id``), so an earlier payload arriving
   afterwards changes nothing;
4. the winners' rows overwrite their (variable, ingestion_date) partitions of
   bronze, and then the registry is updated.

Replaying a batch after a failure finds the same winners or, once the
registry is updated, none, so no response is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources import tables
from tidemark.sources.responses import DEFAULT_START, in_range, monetary_payloads, quote_payloads
from tidemark.sources.sinks import new_output_dir, write_snapshot_partitions
from tidemark.sources.tables import (
    BRONZE_COLUMNS,
    MONETARY_RESPONSES_SCHEMA,
    QUOTE_RESPONSES_SCHEMA,
    read_partitioned_bronze,
)
from tidemark.streaming.common import (
    overwrite_partitions,
    read_or_empty,
    remove_staged,
    run_to_end,
    stage,
    stream_files,
    table_files,
)

REGISTRY_SCHEMA = "variable string, run_date date, fetched_at timestamp, response_id long"


def _normalise(mon: DataFrame, quo: DataFrame) -> DataFrame:
    """Both feeds as one frame: ``kind, response_id, series_id, feed, run_date, fetched_at, http_status, body``."""
    m = mon.select(
        F.lit("monetary").alias("kind"), "response_id", "series_id", F.lit(None).cast("string").alias("feed"),
        "run_date", "fetched_at", "http_status", "body",
    )
    q = quo.select(
        F.lit("quote").alias("kind"), "response_id", F.lit(None).cast("long").alias("series_id"), "feed",
        "run_date", "fetched_at", "http_status", "body",
    )
    return m.unionByName(q)


class IngestSink:
    """``foreachBatch`` function applying landed responses to the bronze store."""

    def __init__(self, root: str, catalog: DataFrame, start: str = DEFAULT_START):
        self.bronze = f"{root}/bronze"
        self.registry = f"{root}/registry"
        self.quarantine = f"{root}/quarantine"
        self.catalog = catalog.where(F.col("series_id").isNotNull()).select("series_id", "variable")
        self.start = start

    def decode(self, batch: DataFrame) -> DataFrame:
        """One row per response: its series, the reason if it is rejected, and its records (``fecha``, ``value``)."""
        meta = ["response_id", "variable", "run_date", "fetched_at", "http_status"]

        def records(value: str):
            return F.arrays_zip(F.col("records.fecha").alias("fecha"), F.col(f"records.{value}").alias("value")).alias("records")

        mon = monetary_payloads(batch.where(F.col("kind") == "monetary")).join(self.catalog, "series_id", "left")
        reason = F.coalesce("reason", F.when(F.col("variable").isNull(), F.lit("unknown_series")))
        quo = quote_payloads(batch.where(F.col("kind") == "quote")).withColumn("variable", F.concat(F.lit("dolar_"), F.col("feed")))
        return mon.select(F.lit("monetary").alias("source"), *meta, reason.alias("reason"), records("value")).unionByName(
            quo.select(F.lit("quote").alias("source"), *meta, "reason", records("mid"))
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        meta = ["variable", "run_date", "fetched_at", "response_id"]
        payloads, decoded = stage(self.decode(batch), f"payloads-{batch_id}")
        rejects = payloads.where(F.col("reason").isNotNull())
        rejects.select("response_id", "source", "variable", "run_date", "http_status", "reason").write.mode("overwrite").parquet(
            f"{self.quarantine}/batch={batch_id}"
        )
        rows = payloads.where(F.col("reason").isNull()).select(*meta, F.inline("records"))
        rows = rows.where(in_range(F.col("fecha"), self.start, F.col("run_date")))
        landed = F.struct("fetched_at", "response_id")
        w = Window.partitionBy("variable", "run_date")
        best = rows.select("*", F.max(landed).over(w).alias("_pick")).where(landed == F.col("_pick")).drop("_pick")

        registry = read_or_empty(spark, self.registry, REGISTRY_SCHEMA).select(*meta)
        stored = registry.select("variable", "run_date", F.struct("fetched_at", "response_id").alias("_stored"))
        winners = best.join(stored, ["variable", "run_date"], "left").where(
            F.col("_stored").isNull() | (landed > F.col("_stored"))
        ).drop("_stored")
        staged, path = stage(winners, f"ingest-{batch_id}")
        write_snapshot_partitions(
            staged.select(F.col("fecha").alias("date"), "value", "variable", F.col("run_date").alias("ingestion_date")),
            self.bronze,
        )
        won = staged.select(*meta).distinct()
        touched = won.select("variable").distinct()
        kept = registry.join(touched, "variable", "left_semi").join(
            won.select("variable", "run_date"), ["variable", "run_date"], "left_anti"
        )
        updated, reg_path = stage(kept.select(*meta).unionByName(won), f"registry-{batch_id}")
        overwrite_partitions(updated.select("run_date", "fetched_at", "response_id", "variable"), self.registry, "variable")
        remove_staged(spark, reg_path)
        remove_staged(spark, path)
        remove_staged(spark, decoded)


def run_ingest_stream(spark: SparkSession, monetary_landing: str, quote_landing: str, catalog: DataFrame,
                      root: str, monetary_pattern: str = "*.parquet", quote_pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None, start: str = DEFAULT_START) -> DataFrame:
    """Process the responses landed so far; return the bronze store's content."""
    mon = stream_files(spark, monetary_landing, MONETARY_RESPONSES_SCHEMA, monetary_pattern, max_files_per_trigger)
    quo = stream_files(spark, quote_landing, QUOTE_RESPONSES_SCHEMA, quote_pattern, max_files_per_trigger)
    writer = _normalise(mon, quo).writeStream.foreachBatch(IngestSink(root, catalog, start))
    run_to_end(writer, f"{root}/_checkpoint")
    return read_partitioned_bronze(spark, f"{root}/bronze").select(*BRONZE_COLUMNS)


def stream_ingest_responses(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the response tables of ``tables_dir`` into a bronze store."""
    root = root or new_output_dir(spark, "stream_ingest")
    catalog = tables.read_catalog(spark, tables_dir)
    monetary, monetary_pattern = table_files(spark, tables_dir, "monetary_responses")
    quotes, quote_pattern = table_files(spark, tables_dir, "quote_responses")
    return run_ingest_stream(
        spark, monetary, quotes, catalog, root, monetary_pattern=monetary_pattern, quote_pattern=quote_pattern,
    )
