"""Silver and gold against their SQL statements, on every table set."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, latest_observation
from tidemark.plans import conform, indicators
from tidemark.sources import tables

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_latest_observation_matches_sql(spark, oracle, data_root, name):
    d = os.path.join(data_root, name)
    got = latest_observation(tables.read_bronze(spark, d))
    assert_same_rows(spark_rows(got), oracle.query(d, LATEST_OBSERVATION_SQL), key=["variable", "date"])


@pytest.mark.parametrize("name", SETS)
def test_silver_matches_sql(spark, oracle, data_root, name):
    d = os.path.join(data_root, name)
    got = conform.silver_from_tables(spark, d)
    assert_same_rows(spark_rows(got), oracle.query(d, conform.SILVER_SQL), key=["date"])


@pytest.mark.parametrize("name", SETS)
def test_gold_matches_sql(spark, oracle, data_root, name):
    d = os.path.join(data_root, name)
    got = indicators.gold_from_tables(spark, d).select(*indicators.GOLD_COLUMNS)
    assert_same_rows(spark_rows(got), oracle.query(d, indicators.GOLD_SQL), key=["date"], rel=1e-7)


def test_build_silver_stores_table_and_row_counts(spark, small_dir):
    from tidemark.sources.sinks import new_output_dir

    out = new_output_dir(spark, "silver_test")
    stored = conform.build_silver(spark, small_dir, output=out)
    n_silver = stored.count()
    counts = {(r["stage"], r["variable"]): r["n_rows"] for r in spark.read.parquet(out + "_row_counts").collect()}
    assert counts[("silver", None)] == n_silver
    bronze = tables.read_bronze(spark, small_dir)
    assert counts[("bronze", "dolar_oficial")] == bronze.where("variable = 'dolar_oficial'").count()
    assert counts[("deduplicated", "dolar_oficial")] <= counts[("bronze", "dolar_oficial")]
    # A second run replaces the table instead of adding to it.
    assert conform.build_silver(spark, small_dir, output=out).count() == n_silver
