"""Bucketed and blocked timeline operators equal the single ordered window."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.align import align_wide, standard_series
from tidemark.operators.dedup import latest_observation
from tidemark.operators.fill import forward_fill
from tidemark.operators.indicators import gold_indicators, gold_indicators_blocked
from tidemark.operators.timeline import forward_fill_bucketed
from tidemark.sources import tables


def _aligned(spark, d):
    series = standard_series(tables.read_catalog(spark, d))
    bronze = tables.read_bronze(spark, d).where(tables_filter(series))
    return align_wide(latest_observation(bronze), series), series


def tables_filter(series):
    from pyspark.sql import functions as F

    return F.col("variable").isin(series)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("width", [7, 31, 366])
def test_bucketed_fill_equals_global_fill(spark, data_root, name, width):
    aligned, series = _aligned(spark, os.path.join(data_root, name))
    assert_same_rows(
        spark_rows(forward_fill_bucketed(aligned, series, width)),
        spark_rows(forward_fill(aligned, series)),
        key=["date"],
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_rows", [3, 50, 4096])
def test_blocked_gold_equals_global_gold(spark, data_root, name, block_rows):
    aligned, series = _aligned(spark, os.path.join(data_root, name))
    silver = forward_fill(aligned, series)
    assert_same_rows(
        spark_rows(gold_indicators_blocked(silver, block_rows=block_rows, width_days=31)),
        spark_rows(gold_indicators(silver)),
        key=["date"],
        rel=1e-9,
    )


def test_silver_with_buckets_equals_default(spark, data_root):
    from tidemark.plans.conform import silver_frame

    d = os.path.join(data_root, "odd")
    series = standard_series(tables.read_catalog(spark, d))
    bronze = tables.read_bronze(spark, d)
    assert_same_rows(
        spark_rows(silver_frame(bronze, series, bucket_days=90)),
        spark_rows(silver_frame(bronze, series)),
        key=["date"],
    )
