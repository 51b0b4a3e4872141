"""Operators with entity keys: entities never affect each other and no step runs in one task."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tidemark.operators.align import align_wide
from tidemark.operators.dedup import latest_observation
from tidemark.operators.fill import forward_fill
from tidemark.operators.indicators import gold_indicators

SERIES = ["click", "view", "purchase", "signup", "error"]


def _keyed_bronze(spark, d):
    """Bronze-shaped rows per user built from the events table: event type as series.

    Each event becomes an observation of its day; its snapshot day is one of
    the three days after it, so days carry several snapshots.
    """
    ev = spark.read.parquet(os.path.join(d, "events.parquet"))
    day = F.to_date("ts")
    return ev.select(
        "user_id",
        F.date_format(day, "yyyy-MM-dd").alias("date"),
        F.col("value"),
        F.col("event_type").alias("variable"),
        F.date_add(day, (F.col("event_id") % 3).cast("int") + 1).alias("ingestion_date"),
    )


def _wide_gold(bronze, keys):
    dedup = latest_observation(bronze, keys)
    filled = forward_fill(align_wide(dedup, SERIES, keys), SERIES, keys)
    return gold_indicators(filled, official="click", parallel="view", money="purchase", keys=keys)


def test_keyed_equals_each_entity_alone(spark, data_root):
    bronze = _keyed_bronze(spark, os.path.join(data_root, "sf0.01"))
    keyed = _wide_gold(bronze, ["user_id"])
    for user in [1, 7, 42]:
        alone = _wide_gold(bronze.where(F.col("user_id") == user).drop("user_id"), [])
        mine = keyed.where(F.col("user_id") == user).drop("user_id")
        assert_same_rows(spark_rows(mine), spark_rows(alone), key=["date"])


def test_keyed_plan_has_no_single_partition_exchange(spark, data_root):
    bronze = _keyed_bronze(spark, os.path.join(data_root, "sf0.01"))
    plan = _wide_gold(bronze, ["user_id"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
