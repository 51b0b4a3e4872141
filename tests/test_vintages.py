"""Versions of values and the replay of past run days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.versions import newest_gold_by_run_day, value_versions
from tidemark.plans import vintages
from tidemark.plans.indicators import GOLD_SQL
from tidemark.sources.tables import BRONZE_SCHEMA

DAY = dt.date(2024, 1, 1)
SERIES = ["dolar_oficial", "reservas", "base_monetaria", "inflacion", "dolar_blue"]


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def bronze(spark, rows):
    """Rows (date number, value, variable, run day number)."""
    return spark.createDataFrame([(str(day(d)), v, s, day(i)) for d, v, s, i in rows], BRONZE_SCHEMA)


def test_versions_by_hand(spark):
    nan = float("nan")
    rows = [(0, 1.0, "a", 10), (0, 1.0, "a", 11), (0, 2.0, "a", 13), (0, 2.0, "a", 13), (0, 1.0, "a", 14), (0, None, "a", 15), (0, nan, "a", 16), (0, 5.0, "b", 12), (0, 4.0, "b", 12)]
    bad = spark.createDataFrame([("2024-02-30", 1.0, "a", DAY)], BRONZE_SCHEMA)
    found = value_versions(bronze(spark, rows).union(bad)).orderBy("variable", "version").collect()
    assert [tuple(r) for r in found] == [
        ("a", DAY, 1, 1.0, day(10), day(13), 2),
        ("a", DAY, 2, 2.0, day(13), day(14), 1),
        ("a", DAY, 3, 1.0, day(14), day(15), 1),
        ("a", DAY, 4, None, day(15), None, 2),
        ("b", DAY, 1, 5.0, day(12), None, 1),
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_versions_match_sql(spark, oracle, data_root, name):
    tables = os.path.join(data_root, name)
    assert_same_rows(spark_rows(vintages.value_versions(spark, tables)), oracle.query(tables, vintages.VALUE_VERSIONS_SQL), key=["variable", "date", "version"])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_published_rows_are_those_of_gold_on_each_run_day(spark, oracle, data_root, name):
    tables = os.path.join(data_root, name)
    found = {r.run_day: r for r in vintages.published_indicators(spark, tables).collect()}
    now = {r.date.date(): r for r in oracle.query(tables, GOLD_SQL).itertuples()}
    days = oracle.query(tables, f"SELECT DISTINCT ingestion_date AS d FROM bronze_observations WHERE variable IN {tuple(SERIES)} ORDER BY d")["d"]
    for run_day in {*days[:12], *days[::9], *days[-5:]}:
        then = oracle.query(tables, GOLD_SQL.replace("FROM bronze_observations", f"FROM bronze_observations WHERE ingestion_date <= DATE '{run_day.date()}'") + " ORDER BY date DESC LIMIT 1")
        row = found.pop(run_day.date(), None)
        assert (row is None) == then.empty
        if row:
            expected = then.iloc[0]
            assert row.date == expected.date.date()
            columns = row.asDict().keys() - {"run_day", "date", "brecha_now", "volatilidad7d_now"}
            assert all((row[c] is None and expected[c] != expected[c]) or row[c] == pytest.approx(expected[c], rel=1e-7, abs=1e-9) for c in columns)
            assert row.brecha_now == pytest.approx(now[row.date].brecha)
    assert set(found) <= {d.date() for d in days}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_origins_match_sql(spark, oracle, data_root, name):
    tables = os.path.join(data_root, name)
    found = spark_rows(vintages.trace_gold_inputs(spark, tables))
    assert_same_rows(found, oracle.query(tables, vintages.TRACE_GOLD_INPUTS_SQL), key=["date", "variable"])
    assert found["response_id"].notna().any() and found["response_id"].isna().any()


def test_values_are_carried_over_long_gaps_and_revisions(spark):
    rows = [(0, 100.0, "dolar_blue", 30), (1, 7.0, "base_monetaria", 30), *((d, 10.0 + d, "dolar_oficial", 30) for d in range(12))]
    rows += [(0, None, "dolar_blue", 31), (0, 120.0, "dolar_blue", 32), (12, None, "dolar_oficial", 33), (11, None, "dolar_oficial", 34), (3, 1.0, "other", 35)]
    found = newest_gold_by_run_day(bronze(spark, rows), SERIES).orderBy("run_day").collect()
    assert [(r.run_day, r.date, r.dolar_oficial, r.dolar_blue) for r in found] == [
        (day(30), day(11), 21.0, 100.0),
        (day(32), day(11), 21.0, 120.0),
        (day(33), day(12), 21.0, 120.0),
        (day(34), day(12), 20.0, 120.0),
    ]
    assert found[0].oficial_promedio7d == 18.0 and found[0].variacion24hs_emision == 0.0


def test_no_run_days(spark):
    assert newest_gold_by_run_day(bronze(spark, [(0, 1.0, "other", 1)]).where(F.lit(False)), SERIES).count() == 0
