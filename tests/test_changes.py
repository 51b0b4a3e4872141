"""Snapshots taken out of the lake and series added to it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.plans import changes, refresh
from tidemark.plans.conform import silver_from_tables
from tidemark.sources import tables
from tidemark.sources.sinks import new_output_dir, path_exists

ADDED = "dolar_mayorista_informal_0000"


def test_withdrawn_cells_match_sql_and_return(spark, oracle, small_dir):
    root = new_output_dir(spark, "lake")
    before = spark_rows(silver_from_tables(spark, small_dir))
    history = tables.read_bronze(spark, small_dir)
    day = history.where("variable = 'dolar_oficial'").agg(F.max("ingestion_date")).first()[0]
    found = spark_rows(changes.withdraw_snapshot(spark, small_dir, root=root))
    assert_same_rows(found, oracle.query(small_dir, changes.WITHDRAW_SNAPSHOT_SQL), key=["date", "series"])
    assert len(found) and set(found["series"]) == {"dolar_oficial"}
    left = refresh.current_bronze(spark, history, f"{root}/bronze")
    gone = history.where((F.col("variable") == "dolar_oficial") & (F.col("ingestion_date") == F.lit(day)))
    assert left.count() == history.count() - gone.count()
    # The faulty payload stays out when its run day is ingested again.
    again = refresh.rerun_run_day(spark, small_dir, run_day=str(day), store=f"{root}/bronze")
    assert again.where((F.col("variable") == "dolar_oficial") & (F.col("ingestion_date") == F.lit(day))).isEmpty()

    root = new_output_dir(spark, "lake")
    changes.withdraw_snapshot(spark, small_dir, run_day=day, root=root)
    changes.restore_snapshot(spark, small_dir, "dolar_oficial", day, root)
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/silver")), before, key=["date"])
    assert refresh.current_bronze(spark, history, f"{root}/bronze").exceptAll(history).isEmpty()
    # Now the snapshot lies in the store and can be withdrawn from there.
    assert_same_rows(spark_rows(changes.withdraw_snapshot(spark, small_dir, root=root)), found, key=["date", "series"])
    with pytest.raises(ValueError):
        changes.restore_snapshot(spark, small_dir, "reservas", day, root)


def test_withdrawing_other_series_and_missing_snapshots(spark, small_dir):
    root = new_output_dir(spark, "lake")
    history = tables.read_bronze(spark, small_dir)
    assert changes.withdraw_snapshot(spark, small_dir, "reservas", "1999-01-01", root).isEmpty() and not path_exists(spark, root)
    assert changes.withdraw_snapshot(spark, small_dir, ADDED, root=root).isEmpty()
    assert refresh.current_bronze(spark, history, f"{root}/bronze").count() < history.count()


def test_an_added_series_reaches_all_tables(spark, oracle, small_dir):
    root = new_output_dir(spark, "lake")
    gold = spark_rows(changes.onboard_series(spark, small_dir, root=root))
    assert_same_rows(gold, oracle.query(small_dir, changes.ONBOARD_SERIES_SQL), key=["date"], rel=1e-7)
    assert refresh.configured_series(spark, small_dir, root)[-1] == ADDED
    assert_same_rows(spark_rows(changes.onboard_series(spark, small_dir, root=root)), gold, key=["date"])
    assert refresh.refresh_all(spark, small_dir, root=root).columns == list(gold.columns)


def test_a_refused_series_changes_no_table(spark, tmp_path, small_dir):
    folder = str(tmp_path / "tables")
    catalog = tables.read_catalog(spark, small_dir)
    listed = catalog.limit(1).withColumns({"variable": F.lit("listed_only"), "silver_order": F.lit(None).cast("int")})
    catalog.union(listed).write.parquet(f"{folder}/series_catalog.parquet")
    tables.read_bronze(spark, small_dir).write.parquet(f"{folder}/bronze_observations.parquet")
    root = new_output_dir(spark, "lake")
    for name in ("unheard_of", "listed_only"):
        with pytest.raises(changes.UnknownSeriesError):
            changes.onboard_series(spark, folder, name, root)
    assert not path_exists(spark, root)
