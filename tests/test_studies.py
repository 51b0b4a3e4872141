"""Studies and exports against SQL and rows written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.ordering import with_position
from tidemark.plans import exports, studies

CASES = [
    (studies.devaluation_event_study, studies.DEVALUATION_EVENT_STUDY_SQL, ["event_date", "row_offset"]),
    (studies.leading_indicators, studies.LEADING_INDICATORS_SQL, ["variable", "lead"]),
    (studies.monthly_macro_report, studies.MONTHLY_MACRO_REPORT_SQL, ["month"]),
    (studies.restate_peso_series, studies.RESTATE_PESO_SERIES_SQL, ["variable", "date"]),
    (exports.paged_series_export, exports.PAGED_SERIES_EXPORT_SQL, ["position"]),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, oracle, data_root, name, job, sql, key):
    tables = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, tables)), oracle.query(tables, sql), key=key, rel=1e-7)


def test_events_close_together_keep_their_whole_windows(spark):
    rates = [10.0, 10.0, 20.0, 20.0, 40.0, 40.0, 40.0]
    rows = [(dt.date(2024, 1, 1 + i), r, None if i == 1 else 5.0, 0.0, 1.0, 2 * r) for i, r in enumerate(rates)]
    silver = spark.createDataFrame(rows, "date date, dolar_oficial double, reservas double, base_monetaria double, inflacion double, dolar_blue double")
    found = studies.event_windows(silver, 0.05, 2, 3).orderBy("event_date", "row_offset").collect()
    assert [(r.event_date.day, r.row_offset, r.date.day, r.official) for r in found] == [
        *[(3, o, 3 + o, v) for o, v in zip(range(-2, 4), [1.0, 1.0, 2.0, 2.0, 4.0, 4.0])],
        *[(5, o, 5 + o, v) for o, v in zip(range(-2, 3), [1.0, 1.0, 2.0, 2.0, 2.0])],
    ]
    assert {r.reserves for r in found if r.event_date.day == 3} == {None} and {r.money for r in found} == {None} and {r.brecha for r in found} == {1.0}


def test_a_series_two_months_ahead_leads_by_two(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(36)]
    moves = [((i * 7919) % 31) / 31 for i in range(40)]
    rows = [("target", m, moves[i]) for i, m in enumerate(months) if i != 20]
    rows += [("ahead", m, 3 * moves[i + 2] + 1) for i, m in enumerate(months)]
    rows += [("flat", m, 0.5) for m in months] + [("short", m, moves[i]) for i, m in enumerate(months[:5])] + [("never", months[0], None)]
    monthly = spark.createDataFrame(rows, "variable string, month date, mom_change double")
    found = {(r.variable, r.lead): r for r in studies.lead_correlations(monthly, "target", 6, 12).collect()}
    assert len(found) == 4 * 7 and [k for k, r in found.items() if r.best] == [("ahead", 2)]
    assert found["ahead", 2].corr == pytest.approx(1.0) and found["ahead", 2].n_pairs == 33
    assert found["flat", 0].corr is None and found["flat", 0].n_pairs == 35
    assert found["short", 0].corr is None and found["never", 3].n_pairs == 0


def test_positions_have_no_gap_over_many_ranges(spark):
    rows = spark.range(50_000).select((F.col("id") * 7919 % 50_000).alias("n"), F.lit("x").alias("_part")).repartition(13)
    found = with_position(rows, ["n"])
    assert found.count() == 50_000 and found.where("position <> n + 1").count() == 0 and found.columns == ["position", "n", "_part"]
    assert with_position(rows.limit(0), ["n"]).count() == 0
    plan = found._jdf.queryExecution().toString()
    assert "Window" not in plan


def test_pages_are_written_in_order(spark, small_dir):
    found = exports.paged_series_export(spark, small_dir, page_size=7)
    files = found.groupBy(F.col("_metadata.file_name").alias("name")).agg(F.min("position").alias("a"), F.max("position").alias("b"), F.count("*").alias("n")).orderBy("name").collect()
    assert all(r.b - r.a + 1 == r.n for r in files) and [r.a for r in files] == sorted(r.a for r in files)
    assert found.where("page <> floor((position - 1) / 7) + 1").isEmpty()
