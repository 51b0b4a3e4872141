"""Expected rows written by hand: response decoding, number syntax, indexes, shifts and merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.functions.numbers import text_to_double
from tidemark.operators.series import running_index
from tidemark.operators.signals import level_shifts
from tidemark.plans import indicators, refresh
from tidemark.sources.responses import monetary_payloads, quote_payloads
from tidemark.sources.sinks import new_output_dir

RECORD = '{"fecha":"2024-01-02","valor":7}'


@pytest.mark.parametrize(
    "body,reason",
    [
        ('{"results":[{"detalle":[%s]}]}' % RECORD, None),
        ('{"status":1,"status":2,"results":[{"detalle":[%s]}]}' % RECORD, None),
        ('{"results":[{"detalle":[null,7,%s]}]}' % RECORD, None),
        ('{"results":[{"detalle":[null,%s]}]}' % RECORD, None),
        ('{"results":[{"detalle":[%s]}]} <html>' % RECORD, "not_json"),
        ('{"results":[{"detalle":[%s]}]}]' % RECORD, "not_json"),
        ('{"results":[{"detalle":[%s' % RECORD, "not_json"),
        ('{"results":[{"detalle":[%s]}]},0]' % RECORD, "not_json"),
        ('{"results":[{"detalle":[%s]}]},{}] trailing' % RECORD, "not_json"),
        ('{"results":[{"detalle":[%s]}]},"other":1}' % RECORD, "not_json"),
        ('{"results":[{"detalle":[%s]}]},' % RECORD, "not_json"),
        ("", "not_json"),
        (None, "not_json"),
    ],
)
def test_monetary_bodies(spark, body, reason):
    found = monetary_payloads(spark.createDataFrame([(body,)], "body string")).first()
    assert found.reason == reason
    assert [tuple(r) for r in found.records or []] == ([] if reason else [("2024-01-02", "7", 7.0)])


def test_null_elements_are_no_quote_records(spark):
    body = '[null,{"casa":"x","compra":1,"venta":3,"fecha":"2024-01-02"}]'
    found = quote_payloads(spark.createDataFrame([(body,)], "body string")).first()
    assert found.n_records == 2
    assert [tuple(r) for r in found.records] == [("2024-01-02", 1.0, 3.0, 2.0)]


def test_a_very_large_body_is_decoded(spark):
    # White space makes it large without filling the memory with records.
    body = F.concat(F.repeat(F.lit(" "), 135_000_000), F.lit('{"results":[{"detalle":[%s]}]}' % RECORD)).alias("body")
    assert monetary_payloads(spark.range(1).select(body)).select("reason", F.size("records")).first() == (None, 1)


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12", " -1.5e3 ", ".5", "5.", "12d", "3f", "0x1p3", "Infinity", "NaN", "n/a", "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in found.select(text_to_double("t")).collect()] == [12.0, -1500.0, 0.5, 5.0] + [None] * 8


def test_index_after_a_total_loss_and_a_change_of_sign(spark):
    rows = [(dt.date(2024, m, 1), v) for m, v in enumerate([10.0, -150.0, 100.0, -100.0, 50.0], 1)]
    found = running_index(spark.createDataFrame(rows, "date date, value double")).orderBy("date").collect()
    assert [r["index"] for r in found] == pytest.approx([110.0, -55.0, -110.0, 0.0, 0.0])


def _daily(spark, values):
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([("x", start + dt.timedelta(i), float(v)) for i, v in enumerate(values)], "variable string, date date, value double")


def test_a_clean_jump_and_a_new_trend_are_reported(spark):
    jump = level_shifts(_daily(spark, [800] * 60 + [1000] * 60)).collect()
    assert [r.date for r in jump] == [dt.date(2024, 1, 1) + dt.timedelta(60)]
    bend = [r.date for r in level_shifts(_daily(spark, [800] * 60 + [800 + 5 * i for i in range(1, 60)])).collect()]
    assert bend and all(abs((d - dt.date(2024, 1, 1)).days - 60) <= 5 for d in bend)


def test_gold_keeps_further_series_of_silver(spark, small_dir):
    silver = new_output_dir(spark, "wider_silver")
    indicators.silver_from_tables(spark, small_dir).withColumn("sixth", F.lit(1.0)).write.parquet(silver)
    assert "sixth" in indicators.build_gold(spark, small_dir, silver_path=silver).columns


def test_a_later_payload_gives_the_table_of_a_merge_from_scratch(spark, small_dir, tmp_path):
    path = os.path.join(small_dir, "monetary_responses.parquet")
    table = new_output_dir(spark, "dedup_table")
    refresh.silver_upsert_from_snapshots(spark, small_dir, table=table)
    landed = spark.read.parquet(path)
    # A payload made up for the test, landed a day after the newest good one of its series and run day.
    last = landed.where("http_status = 200 and body like '%detalle%'").orderBy(F.desc("run_date"), "response_id").first()
    body = '{"results":[{"detalle":[{"fecha":"2023-02-01","valor":42.5}]}]}'
    later = spark.createDataFrame([(10**9, last.series_id, last.run_date, last.fetched_at + dt.timedelta(days=1), 200, body)], landed.schema)
    changed = str(tmp_path / "changed")
    for name in ("series_catalog", "bronze_observations", "quote_responses"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(changed, f"{name}.parquet"))
    landed.union(later).write.parquet(os.path.join(changed, "monetary_responses.parquet"))
    again = spark_rows(refresh.silver_upsert_from_snapshots(spark, changed, table=table))
    assert_same_rows(again, spark_rows(refresh.silver_upsert_from_snapshots(spark, changed)))
