"""Streaming jobs: final tables equal the batch results, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL
from tidemark.plans.ingest import BUILD_BRONZE_SQL
from tidemark.sources import tables
from tidemark.sources.sinks import new_output_dir
from tidemark.operators.align import standard_series
from tidemark.plans.indicators import GOLD_SQL
from tidemark.streaming import dedup, fetch_failures, gold, ingest, quotes

CASES = [
    (dedup.stream_dedup_latest, LATEST_OBSERVATION_SQL, ["variable", "date"]),
    (fetch_failures.stream_fetch_failures_hourly, fetch_failures.HOURLY_FAILURES_SQL, ["window_start", "status"]),
    (quotes.stream_latest_quote_mid, quotes.LATEST_QUOTE_MID_SQL, ["feed"]),
    (ingest.stream_ingest_responses, BUILD_BRONZE_SQL, None),
    (gold.stream_gold, GOLD_SQL, ["date"]),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, oracle, data_root, name, job, sql, key):
    d = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, d)), oracle.query(d, sql), key=key)


def _land_in_chunks(df, folder: str, n: int, seed: int) -> list[str]:
    """Write ``df`` as ``n`` files in random row order; return the file folders in landing order."""
    shuffled = df.select("*", F.rand(seed).alias("_r"), (F.abs(F.hash(F.rand(seed + 1))) % n).alias("_chunk"))
    parts = []
    for i in range(n):
        part = f"{folder}/part-{i:03d}"
        shuffled.where(F.col("_chunk") == i).drop("_r", "_chunk").coalesce(1).write.parquet(part)
        parts.append(part)
    return parts


def _move_files(spark, parts: list[str], landing: str) -> None:
    """Land the parquet files of ``parts`` into ``landing`` (the files were written by this test)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, part in enumerate(parts):
        src_dir = jvm.org.apache.hadoop.fs.Path(part)
        fs = src_dir.getFileSystem(conf)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
        for st in fs.listStatus(src_dir):
            name = st.getPath().getName()
            if name.endswith(".parquet"):
                fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{k:03d}-{name}"))


def test_dedup_stream_survives_restart_and_disorder(spark, oracle, small_dir):
    work = new_output_dir(spark, "dedup_restart")
    parts = _land_in_chunks(tables.read_bronze(spark, small_dir), f"{work}/staging", 6, seed=7)
    landing, root = f"{work}/landing", f"{work}/state"
    _move_files(spark, parts[:3], landing)
    dedup.run_dedup_stream(spark, landing, root, max_files_per_trigger=1)
    _move_files(spark, parts[3:], landing)
    final = dedup.run_dedup_stream(spark, landing, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), oracle.query(small_dir, LATEST_OBSERVATION_SQL), key=["variable", "date"])


def test_gold_stream_survives_restart_and_disorder(spark, oracle, small_dir):
    work = new_output_dir(spark, "gold_restart")
    bronze, series = tables.read_bronze(spark, small_dir), standard_series(tables.read_catalog(spark, small_dir))
    parts = _land_in_chunks(bronze.where(F.col("variable").isin(series)), f"{work}/staging", 3, seed=17)
    parts += _land_in_chunks(bronze.where(~F.col("variable").isin(series)), f"{work}/others", 1, seed=18)
    landing, root = f"{work}/landing", f"{work}/state"
    _move_files(spark, parts[:2], landing)
    gold.run_gold_stream(spark, landing, root, series, max_files_per_trigger=1)
    _move_files(spark, parts[2:], landing)
    final = gold.run_gold_stream(spark, landing, root, series, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), oracle.query(small_dir, GOLD_SQL), key=["date"], rel=1e-7)


def test_dedup_stream_rewrites_only_years_that_a_batch_touches(spark):
    root = new_output_dir(spark, "dedup_years")
    sink = dedup.LatestObservationSink(root)
    day = dt.date(2024, 5, 1)
    sink(spark.createDataFrame([(f"{y}-01-02", float(y), "a", day) for y in (2021, 2022, 2023)], tables.BRONZE_SCHEMA), 0)
    files = {r.year: r.name for r in spark.read.parquet(sink.latest).select("year", F.col("_metadata.file_name").alias("name")).collect()}
    sink(spark.createDataFrame([("2022-01-02", 5.0, "a", day + dt.timedelta(1)), ("bad", 1.0, "a", day)], tables.BRONZE_SCHEMA), 1)
    now = {r.year: (r.name, r.value) for r in spark.read.parquet(sink.latest).select("year", "value", F.col("_metadata.file_name").alias("name")).collect()}
    assert {y for y in files if now[y][0] != files[y]} == {2022} and now[2022][1] == 5.0


def test_ingest_stream_survives_restart_and_disorder(spark, oracle, data_root):
    d = os.path.join(data_root, "sf0.01")
    work = new_output_dir(spark, "ingest_restart")
    mon = _land_in_chunks(tables.read_monetary_responses(spark, d), f"{work}/m", 4, seed=3)
    quo = _land_in_chunks(tables.read_quote_responses(spark, d), f"{work}/q", 2, seed=5)
    ml, ql, root = f"{work}/ml", f"{work}/ql", f"{work}/state"
    catalog = tables.read_catalog(spark, d)
    _move_files(spark, mon[2:], ml)
    _move_files(spark, quo[1:], ql)
    ingest.run_ingest_stream(spark, ml, ql, catalog, root, max_files_per_trigger=1)
    _move_files(spark, mon[:2], ml)
    _move_files(spark, quo[:1], ql)
    final = ingest.run_ingest_stream(spark, ml, ql, catalog, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), oracle.query(d, BUILD_BRONZE_SQL))


def test_hourly_failures_stream_survives_restart(spark, oracle, small_dir):
    work = new_output_dir(spark, "hourly_restart")
    parts = _land_in_chunks(tables.read_fetch_attempts(spark, small_dir), f"{work}/staging", 4, seed=11)
    landing, root = f"{work}/landing", f"{work}/state"
    _move_files(spark, parts[:2], landing)
    fetch_failures.run_hourly_failures(spark, landing, root, max_files_per_trigger=1)
    _move_files(spark, parts[2:], landing)
    final = fetch_failures.run_hourly_failures(spark, landing, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), oracle.query(small_dir, fetch_failures.HOURLY_FAILURES_SQL),
                     key=["window_start", "status"])


def test_latest_quote_mid_survives_restart(spark, oracle, data_root):
    d = os.path.join(data_root, "sf0.01")
    work = new_output_dir(spark, "quote_mid_restart")
    parts = _land_in_chunks(tables.read_quote_responses(spark, d), f"{work}/staging", 3, seed=13)
    landing, root = f"{work}/landing", f"{work}/state"
    _move_files(spark, parts[1:], landing)
    quotes.run_latest_mid(spark, landing, root, max_files_per_trigger=1)
    _move_files(spark, parts[:1], landing)
    final = quotes.run_latest_mid(spark, landing, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(final), oracle.query(d, quotes.LATEST_QUOTE_MID_SQL), key=["feed"])


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_reads_tables_stored_as_folders(spark, oracle, small_dir, tmp_path, job, sql, key):
    for name in tables.SCHEMAS:
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(tables.table_path(str(tmp_path), name))
    assert_same_rows(spark_rows(job(spark, str(tmp_path))), oracle.query(small_dir, sql), key=key)
