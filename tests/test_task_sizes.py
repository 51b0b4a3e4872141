"""Tasks keep their size as the snapshots grow: more rows make more tasks, not larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import dedup
from tidemark.plans import exports, quality, refresh, revisions, series, vintages
from tidemark.sources import tables



def compacted(spark, tables_dir):
    return refresh.compact_bronze(tables.read_bronze(spark, tables_dir))


QUERIES = [
    compacted,
    quality.bronze_quality_report,
    revisions.revision_summary,
    vintages.value_versions,
    revisions.revision_history,
    revisions.vintage_first_release_gap,
    series.dedup_latest_observation,
    exports.paged_series_export,
    series.linear_trend_by_series,
    series.series_summary,
    revisions.snapshot_diff,
    series.aligned_filled_long,
    series.approx_change_quantiles,
    series.change_outliers,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_number_of_tasks_follows_the_rows(spark, small_dir, monkeypatch, query):
    rows = tables.read_bronze(spark, small_dir).count()
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", -(-rows // 20), raising=False)
    sc, group = spark.sparkContext, f"task-sizes-{query.__name__}"
    sc.setJobGroup(group, query.__name__)
    try:
        query(spark, small_dir).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) >= 20


def test_tasks_that_read_write_each_row_at_once(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1)
    assert dedup.tasks_for(spark.range(150)) == 150
    # Above 200 partitions Spark keeps the rows of a task in memory to sort them.
    assert dedup.tasks_for(spark.range(1000)) == 200


def test_upsert_writes_one_file_per_series(spark, small_dir, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh.silver_upsert_from_snapshots(spark, small_dir, table=str(tmp_path / "table"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(str(tmp_path / "table")).select("variable", F.input_file_name()).distinct()
    assert {r["count"] for r in files.groupBy("variable").count().collect()} == {1}
