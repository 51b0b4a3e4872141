"""Sinks: partition replacement, empty writes, table swaps and the work folder."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from tidemark.sources.sinks import new_output_dir, path_exists, swap_in, work_root, write_snapshot_partitions
from tidemark.sources.tables import BRONZE_SCHEMA, read_partitioned_bronze


def _rows(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _digest(folder: str) -> str:
    h = hashlib.sha256()
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.endswith(".parquet"):
                with open(os.path.join(root, name), "rb") as f:
                    h.update(f.read())
    return h.hexdigest()


def test_rerun_replaces_only_its_partitions(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    store = new_output_dir(spark, "sink_store")
    write_snapshot_partitions(_rows(spark, [
        ("2023-12-29", 1.0, "a", d1), ("2023-12-29", 2.0, "a", d2), ("2023-12-29", 3.0, "b", d2),
    ]), store)
    local = store.replace("file:", "")
    untouched = _digest(os.path.join(local, "variable=a", "ingestion_date=2024-01-01"))
    write_snapshot_partitions(_rows(spark, [("2023-12-29", 9.0, "a", d2)]), store)
    got = sorted(tuple(r) for r in read_partitioned_bronze(spark, store).collect())
    assert got == [("2023-12-29", 1.0, "a", d1), ("2023-12-29", 3.0, "b", d2), ("2023-12-29", 9.0, "a", d2)]
    assert _digest(os.path.join(local, "variable=a", "ingestion_date=2024-01-01")) == untouched


def test_zero_rows_write_nothing(spark):
    d1 = dt.date(2024, 1, 1)
    store = new_output_dir(spark, "sink_empty")
    write_snapshot_partitions(_rows(spark, [("2023-12-29", 1.0, "a", d1)]), store)
    write_snapshot_partitions(_rows(spark, []), store)
    assert [tuple(r) for r in read_partitioned_bronze(spark, store).collect()] == [("2023-12-29", 1.0, "a", d1)]


def test_one_task_writes_a_year_of_a_series(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(30)]
    rows = [("2023-12-29", float(n), name, day) for name in "ab" for n, day in enumerate(days)]
    store = new_output_dir(spark, "sink_tasks")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_snapshot_partitions(_rows(spark, rows), store)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in read_partitioned_bronze(spark, store).collect()) == sorted(rows)
    for name in "ab":
        files = [f for _, _, found in os.walk(os.path.join(store.replace("file:", ""), f"variable={name}")) for f in found if f.endswith(".parquet")]
        assert len(files) == 30
        assert len({f.split("-")[1] for f in files}) == 1


def test_swap_keeps_previous_table_aside(spark):
    target = new_output_dir(spark, "swap_target")
    spark.range(3).write.parquet(target)
    staged = new_output_dir(spark, "swap_staged")
    spark.range(5).write.parquet(staged)
    swap_in(spark, staged, target)
    assert spark.read.parquet(target).count() == 5
    assert not path_exists(spark, staged)
    parent = os.path.dirname(target.replace("file:", ""))
    aside = [n for n in os.listdir(parent) if n.startswith(os.path.basename(target) + ".replaced-")]
    assert len(aside) == 1


def test_work_root_is_the_checkpoint_folder(spark):
    assert work_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
