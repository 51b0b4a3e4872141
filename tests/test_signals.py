"""Signal operators on series built by the tests, whose answers are known."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from tidemark.operators import signals
from tidemark.plans import signals as jobs

LONG = "variable string, date date, value double"


def days(start: str, n: int):
    d0 = dt.date.fromisoformat(start)
    return [d0 + dt.timedelta(days=i) for i in range(n)]


def test_level_shift_found_at_the_jump(spark):
    rng = random.Random(1)
    rows = []
    for i, day in enumerate(days("2024-01-01", 120)):
        level = 100.0 if i < 60 else 130.0
        rows.append(("jumpy", day, level + rng.uniform(-0.5, 0.5)))
        rows.append(("calm", day, 50.0 + 0.01 * i + rng.uniform(-0.5, 0.5)))
    rows.append(("calm", dt.date(2024, 6, 1), None))  # a NULL observation is ignored
    got = signals.level_shifts(spark.createDataFrame(rows, LONG)).collect()
    assert [(r["variable"], r["date"]) for r in got] == [("jumpy", days("2024-01-01", 61)[60])]
    assert math.isclose(got[0]["shift_pct"], 0.30, abs_tol=0.02)


def test_drift_forecast_is_exact_for_constant_growth(spark):
    rows = [("r", day, 100.0 * 1.01 ** i) for i, day in enumerate(days("2024-01-01", 50))]
    fc = signals.drift_forecasts(spark.createDataFrame(rows, LONG), n=10).collect()
    for r in fc:
        if r["actual_next"] is not None:
            assert math.isclose(r["forecast"], r["actual_next"], rel_tol=1e-9)
            assert math.isclose(r["lower"], r["upper"], rel_tol=1e-9)


def test_drift_forecast_beats_nothing_on_held_out_rows(spark, data_root):
    # Held-out check on the stored tables: the mean absolute error of the
    # one-step forecast stays within a few percent of the level.
    from tidemark.plans.conform import silver_from_tables

    d = os.path.join(data_root, "sf0.01")
    silver = silver_from_tables(spark, d)
    long = silver.unpivot(["date"], ["dolar_oficial", "dolar_blue"], "variable", "value")
    fc = signals.drift_forecasts(long, 30).where("actual_next IS NOT NULL").collect()
    errs = [abs(r["forecast"] - r["actual_next"]) / r["actual_next"] for r in fc]
    assert errs and sum(errs) / len(errs) < 0.05


def test_seasonal_factors_recovered(spark):
    pattern = [0.5, -0.3, 0.2, 0.1, -0.4, 0.0, 0.3, -0.2, 0.1, -0.1, 0.2, -0.4]
    mean = sum(pattern) / 12
    rows = []
    for y in range(2015, 2021):
        for m in range(1, 13):
            day = dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)
            t = (y - 2015) * 12 + m
            rows.append(("infl", day, 2.0 + 0.05 * t + pattern[m - 1]))
    out = signals.seasonal_decomposition(spark.createDataFrame(rows, LONG)).collect()
    for r in out:
        assert math.isclose(r["seasonal"], pattern[r["date"].month - 1] - mean, abs_tol=1e-9)
        assert math.isclose(r["adjusted"], r["value"] - r["seasonal"], abs_tol=1e-12)


def test_clusters_separate_two_groups(spark):
    rng = random.Random(3)
    dates = days("2023-01-02", 7 * 60)
    f1 = [rng.gauss(0, 0.01) for _ in dates]
    f2 = [rng.gauss(0, 0.01) for _ in dates]
    rows = []
    for name, factor in [("a1", f1), ("a2", f1), ("a3", f1), ("b1", f2), ("b2", f2), ("b3", f2)]:
        for day, f in zip(dates, factor):
            rows.append((name, day, f + rng.gauss(0, 0.001)))
    changes = spark.createDataFrame(rows, "variable string, date date, change double")
    got = {r["variable"]: r["cluster"] for r in signals.comovement_clusters(changes, k=2).collect()}
    assert got["a1"] == got["a2"] == got["a3"] != got["b1"] == got["b2"] == got["b3"]


def test_clusters_do_not_depend_on_the_layout(spark):
    draw = random.Random(4)
    rows = [(f"s{i}", day, draw.gauss(0, 0.01)) for i in range(40) for day in days("2023-01-02", 7 * 12)]
    changes = spark.createDataFrame(rows, "variable string, date date, change double")
    layouts = [changes.coalesce(1), changes.repartition(7), changes.repartition(13, "date").orderBy(F.desc("variable"))]
    groups = [{r["variable"]: r["cluster"] for r in signals.comovement_clusters(df, k=5).collect()} for df in layouts]
    assert groups[0] == groups[1] == groups[2] and len(set(groups[0].values())) == 5


def test_signal_jobs_run_on_tables(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert jobs.changepoint_detection(spark, d).columns == [
        "variable", "date", "level_before", "level_after", "shift_pct", "score"]
    fc = jobs.next_day_rate_forecast(spark, d).collect()
    assert sorted(r["variable"] for r in fc) == ["dolar_blue", "dolar_oficial"]
    assert jobs.seasonal_adjustment(spark, d).count() > 0
    assert jobs.series_clustering(spark, d).count() > 0


def test_steady_crawl_is_not_a_level_shift(spark):
    rng = random.Random(5)
    # A crawling rate: 1% a row with small noise, no jump.
    rows = [("crawl", day, 100.0 * 1.01 ** i * (1 + rng.uniform(-0.001, 0.001)))
            for i, day in enumerate(days("2024-01-01", 200))]
    assert signals.level_shifts(spark.createDataFrame(rows, LONG)).count() == 0


def test_missing_month_shifts_no_season(spark):
    # A made-up series that rises by 1 a month and is 10 higher each December; June 2021 is missing.
    months = [(y, m) for y in range(2018, 2024) for m in range(1, 13) if (y, m) != (2021, 6)]
    rows = [("x", dt.date(y, m, 1), float(12 * (y - 2018) + m + 10 * (m == 12))) for y, m in months]
    found = signals.seasonal_decomposition(spark.createDataFrame(rows, "variable string, date date, value double")).collect()
    for r in found:
        level = 12 * (r.date.year - 2018) + r.date.month + 10 / 12
        assert r.trend is None or abs(r.trend - level) < 1e-9
        assert abs(r.adjusted - level) < 1e-9
    assert sum(r.trend is None for r in found) == 24
