"""Jobs over stored tables: results against SQL, reruns and repeated runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.dedup import latest_observation
from tidemark.plans import refresh
from tidemark.plans.ingest import changed_run_days, payload_rejects
from tidemark.sources.sinks import new_output_dir

CASES = [
    (refresh.refresh_all, refresh.REFRESH_ALL_SQL, ["date"]),
    (refresh.rerun_run_day, refresh.RERUN_RUN_DAY_SQL, None),
    (refresh.catch_up_missing_days, refresh.CATCH_UP_MISSING_DAYS_SQL, ["variable", "run_date"]),
    (refresh.stage_row_counts, refresh.STAGE_ROW_COUNTS_SQL, ["stage", "variable"]),
    (refresh.silver_upsert_from_snapshots, refresh.SILVER_UPSERT_FROM_SNAPSHOTS_SQL, ["variable", "date"]),
    (refresh.gold_incremental_upsert, refresh.GOLD_INCREMENTAL_UPSERT_SQL, ["date"]),
    (refresh.bronze_compaction, refresh.BRONZE_COMPACTION_SQL, None),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, oracle, data_root, name, job, sql, key):
    d = os.path.join(data_root, name)
    assert_same_rows(spark_rows(job(spark, d)), oracle.query(d, sql), key=key, rel=1e-9)


def test_rerun_twice_equals_once(spark, small_dir):
    store = new_output_dir(spark, "rerun_store")
    once = spark_rows(refresh.rerun_run_day(spark, small_dir, store=store))
    twice = spark_rows(refresh.rerun_run_day(spark, small_dir, store=store))
    assert_same_rows(twice, once)


def test_catch_up_second_run_adds_nothing(spark, small_dir):
    from tidemark.sources import tables

    store = new_output_dir(spark, "catch_store")
    history = tables.read_bronze(spark, small_dir)
    first = refresh.catch_up_missing_days(spark, small_dir, store=store).count()
    before = refresh.current_bronze(spark, history, store).count()
    assert refresh.catch_up_missing_days(spark, small_dir, store=store).count() == 0
    assert refresh.current_bronze(spark, history, store).count() == before
    assert first > 0


def test_gold_upsert_repeated_run_finds_no_changes(spark, small_dir):
    table = new_output_dir(spark, "gold_table")
    refresh.gold_incremental_upsert(spark, small_dir, table=table)
    assert refresh.gold_incremental_upsert(spark, small_dir, table=table).count() == 0


def test_silver_upsert_repeated_merge_changes_nothing(spark, small_dir):
    table = new_output_dir(spark, "dedup_table")
    first = spark_rows(refresh.silver_upsert_from_snapshots(spark, small_dir, table=table))
    second = spark_rows(refresh.silver_upsert_from_snapshots(spark, small_dir, table=table))
    assert_same_rows(second, first)


def test_compaction_keeps_silver(spark, small_dir):
    from tidemark.operators.align import standard_series
    from tidemark.plans.conform import silver_frame
    from tidemark.sources import tables

    series = standard_series(tables.read_catalog(spark, small_dir))
    bronze = tables.read_bronze(spark, small_dir)
    compacted = refresh.compact_bronze(bronze, keep_days=1)
    assert_same_rows(spark_rows(silver_frame(compacted, series)), spark_rows(silver_frame(bronze, series)))


def test_refresh_fails_without_a_standard_series(spark, tmp_path, small_dir):
    from tidemark.sources import tables

    # A copy of the small tables with every dolar_blue row removed and no quote responses.
    d = tmp_path / "tables"
    for name in ["series_catalog", "monetary_responses", "fetch_attempts"]:
        tables.read_table(spark, small_dir, name).write.parquet(str(d / f"{name}.parquet"))
    tables.read_bronze(spark, small_dir).where(F.col("variable") != "dolar_blue").write.parquet(
        str(d / "bronze_observations.parquet")
    )
    tables.read_quote_responses(spark, small_dir).limit(0).write.parquet(str(d / "quote_responses.parquet"))
    root = new_output_dir(spark, "refresh_fail")
    with pytest.raises(refresh.MissingSeriesError):
        refresh.refresh_all(spark, str(d), root=root)
    from tidemark.sources.sinks import path_exists

    assert not path_exists(spark, f"{root}/silver")


def test_refresh_decodes_only_new_run_days(spark, tmp_path, small_dir):
    from tidemark.plans.ingest import payload_log_path
    from tidemark.sources import tables
    from tidemark.sources.tables import SCHEMAS

    # A copy of the small tables; the newest response lands only after the first refresh.
    d = tmp_path / "tables"
    for name in SCHEMAS:
        if name != "monetary_responses":
            tables.read_table(spark, small_dir, name).write.parquet(str(d / f"{name}.parquet"))
    landed = tables.read_monetary_responses(spark, small_dir)
    newest = landed.orderBy(F.desc("run_date"), F.desc("response_id")).first()
    landed.where(F.col("response_id") != newest.response_id).write.parquet(str(d / "monetary_responses.parquet"))
    root = new_output_dir(spark, "refresh")
    refresh.refresh_all(spark, str(d), root=root)
    landed.where(F.col("response_id") == newest.response_id).write.mode("append").parquet(str(d / "monetary_responses.parquet"))
    assert changed_run_days(spark, str(d), f"{root}/bronze") == [str(newest.run_date)]
    again = spark_rows(refresh.refresh_all(spark, str(d), root=root))
    assert changed_run_days(spark, str(d), f"{root}/bronze") == []
    assert_same_rows(again, spark_rows(refresh.refresh_all(spark, small_dir)), key=["date"])
    log = spark.read.parquet(payload_log_path(f"{root}/bronze"))
    assert log.where("reason is not null").count() == payload_rejects(spark, small_dir).count()


def test_compacted_bronze_stays_compacted(spark, small_dir):
    from tidemark.sources import tables

    store = new_output_dir(spark, "compacted")
    snapshots = ["variable", "ingestion_date"]
    history = tables.read_bronze(spark, small_dir)
    kept = refresh.bronze_compaction(spark, small_dir, keep_days=1, store=store).select(*snapshots).distinct()
    dropped = {tuple(r) for r in history.select(*snapshots).distinct().subtract(kept).collect()}
    assert dropped
    refresh.rerun_run_day(spark, small_dir, store=store)
    refresh.catch_up_missing_days(spark, small_dir, store=store)
    now = {tuple(r) for r in refresh.current_bronze(spark, history, store).select(*snapshots).distinct().collect()}
    newest = max(day for _, day in now)
    assert not {(variable, day) for variable, day in dropped & now if day != newest}


def test_first_silver_merge_resolves_the_history_once(spark, tmp_path, monkeypatch):
    from tidemark.sources import tables

    first, second = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    # A payload and its bronze, made up for the test: repeated rows, a series without a name and one that nothing lands for.
    body = '{"results":[{"detalle":[{"fecha":"2024-01-01","valor":12},{"fecha":"2024-01-02","valor":null}]}]}'
    rows = {
        "series_catalog": [("a", 1, "x", "daily", "u", "", 1), ("b", 2, "x", "daily", "u", "", 2)],
        "monetary_responses": [(1, 1, second, dt.datetime(2024, 2, 2, 9), 200, body)],
        "quote_responses": [],
        "bronze_observations": [
            ("2024-01-01", 10.0, "a", first), ("2024-01-01", 11.0, "a", second), ("2024-01-01", 11.0, "a", second),
            ("2024-01-02", 5.0, "a", first), ("no date", 1.0, "a", first), ("2024-01-01", None, "b", second), ("2024-01-01", 7.0, None, first),
        ],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, tables.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    resolved = []
    monkeypatch.setattr(refresh, "latest_observation", lambda bronze: resolved.append(bronze) or latest_observation(bronze))
    table = new_output_dir(spark, "dedup_table")
    day = dt.date(2024, 1, 1)
    expected = {("a", day, 12.0, second, 2), ("a", dt.date(2024, 1, 2), None, second, 2), ("b", day, None, second, 1), (None, day, 7.0, first, 1)}
    merged = refresh.silver_upsert_from_snapshots(spark, str(tmp_path), table=table).collect()
    assert len(merged) == len(expected) and {tuple(r) for r in merged} == expected
    assert len(resolved) == 2  # the history and what has landed
    again = refresh.silver_upsert_from_snapshots(spark, str(tmp_path), table=table).collect()
    assert sorted(map(str, again)) == sorted(map(str, merged))
