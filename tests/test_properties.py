"""Properties of deduplication and alignment on random inputs, against brute force."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.align import align_frames, align_wide
from tidemark.operators.dedup import latest_observation
from tidemark.sources.tables import BRONZE_SCHEMA

SERIES = ["a", "b", "c"]
DATE_TEXTS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-02-29", "2023-02-29", "n/d", "", "2024-1-5"]
VALUES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 2.5, -3.0, 1e6]))
SNAPSHOTS = [dt.date(2024, 3, d) for d in (1, 2, 3)]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(DATE_TEXTS), VALUES, st.sampled_from(SERIES), st.sampled_from(SNAPSHOTS)),
    min_size=0, max_size=40,
)


def brute_latest(rows):
    """Newest snapshot wins per (variable, valid date); within it the largest non-NULL value."""
    groups = {}
    for text, value, var, ing in rows:
        try:
            if len(text) != 10:
                continue
            day = dt.date.fromisoformat(text)
        except ValueError:
            continue
        if value is not None and math.isnan(value):
            value = None
        groups.setdefault((var, day), {}).setdefault(ing, []).append(value)
    out = []
    for (var, day), snaps in groups.items():
        newest = max(snaps)
        present = [v for v in snaps[newest] if v is not None]
        out.append((var, day, max(present) if present else None, newest, len(snaps)))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_observation_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    got = spark_rows(latest_observation(df))
    import pandas as pd

    exp = pd.DataFrame(brute_latest(rows), columns=["variable", "date", "value", "ingestion_date", "n_snapshots"],
                       dtype=object)
    assert_same_rows(got, exp, key=["variable", "date"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_dedup_is_idempotent_and_order_free(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    once = latest_observation(df)
    as_bronze = once.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "value", "variable", "ingestion_date"
    )
    twice = latest_observation(as_bronze).drop("n_snapshots")
    assert_same_rows(spark_rows(twice), spark_rows(once.drop("n_snapshots")), key=["variable", "date"])
    shuffled = df.unionByName(df).repartition(3).orderBy(F.rand(1))
    assert_same_rows(spark_rows(latest_observation(shuffled).drop("n_snapshots")),
                     spark_rows(once.drop("n_snapshots")), key=["variable", "date"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_both_alignment_forms_agree(spark, rows):
    dedup = latest_observation(spark.createDataFrame(rows, BRONZE_SCHEMA))
    by_agg = align_wide(dedup, SERIES)
    by_joins = align_frames({s: dedup.where(F.col("variable") == s) for s in SERIES})
    assert_same_rows(spark_rows(by_joins), spark_rows(by_agg), key=["date"])
