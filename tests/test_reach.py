"""Gold kept up to date from changed dates only, against full builds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.fill import forward_fill
from tidemark.operators.indicators import gold_indicators
from tidemark.operators.reach import gold_between, reached_dates
from tidemark.plans.refresh import update_gold
from tidemark.sources.sinks import new_output_dir

SERIES = ["dolar_oficial", "reservas", "base_monetaria", "inflacion", "dolar_blue"]
SCHEMA = "date date, " + ", ".join(f"{s} double" for s in SERIES)
DAY = dt.date(2024, 1, 1)


def aligned(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(d), *values) for d, values in sorted(rows.items())], SCHEMA)


def sample(draw, days=60):
    return {d: [draw.choice([None, 1.0, 2.0, 3.5, 10.0]) for _ in SERIES] for d in range(0, 2 * days, 2)}


def span(found):
    return found and tuple((day - DAY).days for day in found)


def test_one_late_value_reaches_only_what_it_fills_and_six_rows_more(spark):
    rows = {d: [float(d), 1.0, 1.0, 1.0, 2.0] for d in range(40)}
    rows[12][0] = rows[13][0] = None
    late = rows | {11: [99.0, *rows[11][1:]]}
    assert span(reached_dates(aligned(spark, rows), aligned(spark, late), SERIES)) == (11, 19)
    more = {d: v for d, v in rows.items() if d != 20}
    assert span(reached_dates(aligned(spark, more), aligned(spark, rows), SERIES)) == (20, 26)
    assert span(reached_dates(aligned(spark, rows), aligned(spark, more), SERIES)) == (20, 26)
    assert reached_dates(aligned(spark, rows), aligned(spark, rows), SERIES) is None
    found = gold_between(aligned(spark, late), SERIES, DAY + dt.timedelta(11), DAY + dt.timedelta(19))
    assert [(r.date - DAY).days for r in found.orderBy("date").collect()] == list(range(11, 20))


@pytest.mark.parametrize("seed", range(6))
def test_updates_equal_a_full_build(spark, seed):
    draw = random.Random(seed)
    rows, table = sample(draw), new_output_dir(spark, "gold")
    for step in range(4):
        now = aligned(spark, rows)
        stored = spark_rows(spark.read.parquet(table)) if step else None
        changes = update_gold(spark, table, now, SERIES)
        full = spark_rows(gold_indicators(forward_fill(now, SERIES)))
        assert_same_rows(spark_rows(spark.read.parquet(table)), full, key=["date"], rel=0, abs_=0)
        if step:
            dates = {r.date for r in changes.collect()}
            same = full[~full["date"].isin(dates)]
            assert_same_rows(same, stored[~stored["date"].isin(dates)], key=["date"], rel=0, abs_=0)
        assert update_gold(spark, table, now, SERIES).count() == 0
        for _ in range(draw.randint(1, 3)):
            d = draw.randrange(120)
            if draw.random() < 0.3:
                rows.pop(d, None)
            else:
                rows[d] = [draw.choice([None, 5.0, 7.0]) for _ in SERIES]


def test_a_further_series_and_an_empty_table(spark):
    table, rows = new_output_dir(spark, "gold"), sample(random.Random(9))
    assert update_gold(spark, table, aligned(spark, {}), SERIES).count() == 0 and spark.read.parquet(table).count() == 0
    update_gold(spark, table, aligned(spark, rows), SERIES)
    wider = aligned(spark, rows).selectExpr("*", "reservas * 2 as sixth")
    update_gold(spark, table, wider, [*SERIES, "sixth"])
    full = gold_indicators(forward_fill(wider, [*SERIES, "sixth"]))
    assert_same_rows(spark_rows(spark.read.parquet(table)), spark_rows(full), key=["date"])
