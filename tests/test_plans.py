"""Physical plan shape of the core flow."""

from __future__ import annotations

import re

from tidemark.operators.dedup import latest_observation
from tidemark.plans import conform, indicators
from tidemark.sources import tables
from tidemark.sources.sinks import new_output_dir, write_snapshot_partitions
from tidemark.sources.tables import read_partitioned_bronze

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_has_no_python_evaluation(spark, mid_dir):
    plan = _plan(indicators.gold_from_tables(spark, mid_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedup_shuffles_raw_rows_once(spark, mid_dir):
    plan = _plan(latest_observation(tables.read_bronze(spark, mid_dir)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_filters_reach_the_bronze_scan(spark, mid_dir):
    plan = _plan(conform.silver_from_tables(spark, mid_dir))
    assert "PushedFilters: [In(variable" in plan


def test_series_filter_prunes_store_partitions(spark, small_dir):
    store = new_output_dir(spark, "plan_store")
    write_snapshot_partitions(tables.read_bronze(spark, small_dir), store)
    series = ["dolar_oficial", "dolar_blue"]
    silver = conform.silver_frame(read_partitioned_bronze(spark, store), series)
    plan = _plan(silver)
    assert re.search(r"PartitionFilters: \[[^\]]*variable", plan)
    assert silver.count() > 0
