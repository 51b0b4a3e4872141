"""Column expressions on odd inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.functions import clean_double, iso_date, pct_change, safe_div, text_to_double, utc_day, utc_hour, week_start


def test_iso_date_accepts_only_real_days_written_exactly(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-1-05", "31/12/2024", "n/d", "", " 2024-01-01",
             "2024-01-01T00:00", "12024-01-01", "2024-01-01\n", "2024-01-01 ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_date("t").alias("d")).collect()
    got = {r["t"]: r["d"] for r in rows}
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert all(v is None for k, v in got.items() if k != "2024-02-29")


def test_dates_are_read_without_a_date_format(spark):
    plan = spark.range(1).select(iso_date(F.col("id").cast("string")))._jdf.queryExecution().executedPlan().toString()
    assert "as date" in plan and "yyyy-MM-dd" not in plan


def test_numbers_from_text_and_nan(spark):
    df = spark.createDataFrame(
        [("800",), ("810.50",), (" 7 ",), ("n/a",), ("NaN",), ("",), (None,), ("1e3",)], "t string"
    )
    got = [r[0] for r in df.select(text_to_double("t")).collect()]
    assert got == [800.0, 810.5, 7.0, None, None, None, None, 1000.0]
    nan = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "v double")
    assert [r[0] for r in nan.select(clean_double("v")).collect()] == [None, 1.5, None]


def test_division_never_raises(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 2.0), (3.0, 2.0), (2.0, None)], "a double, b double")
    got = [tuple(r) for r in df.select(safe_div("a", "b"), pct_change("a", "b")).collect()]
    assert got[0] == (None, None) and got[1] == (None, None) and got[2] == (None, None) and got[4] == (None, None)
    assert math.isclose(got[3][0], 1.5) and math.isclose(got[3][1], 0.5)


def test_utc_calendar_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(1_704_157_200,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        # 2024-01-02 01:00:00 UTC is still 2024-01-01 at UTC-3.
        row = df.select(utc_day("ts").alias("d"), F.unix_seconds(utc_hour("ts")).alias("h")).first()
        assert row["d"] == dt.date(2024, 1, 2)
        assert row["h"] == 1_704_157_200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(week_start("d")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
