"""Revision resolution across snapshots.

Every run of the ingest re-fetches a series' history, so the long table holds
the same (variable, date) in many snapshots, and recent values are revised by
later ones.  The rule used throughout the library:

* only dates written exactly ``yyyy-MM-dd`` that are real days count;
* NaN is "no observation" (NULL);
* within one snapshot the largest non-NULL value wins (NULL only if all are);
* across snapshots the newest ``ingestion_date`` wins, even when its value is
  NULL, so a stale value never beats its revision.

Plan shape: the raw rows are hash-partitioned once on (variable, date text);
the per-snapshot and the per-date aggregation then both run inside that
partitioning with no second exchange.  The key is fine grained, so a series holding a large
share of all rows still spreads over every partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import clean_double, iso_date


#: Snapshot rows that one task groups or sorts at a time.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """Number of partitions that keeps the rows of one task, and so its memory, small.

    Snapshots repeat so much that a stored or shuffled row takes only a few bytes.  Partitions sized
    by bytes would hold ever more rows as the table grows.  With more partitions than
    ``spark.shuffle.sort.bypassMergeThreshold`` (200), the tasks that read the table would keep all their rows in
    memory to sort them by partition; up to that number they write each row at once.
    """
    sc = rows.sparkSession.sparkContext
    most = int(sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(most, max(sc.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK)))


def clean_observations(bronze: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Typed bronze rows: DATE dates (invalid ones dropped), NaN values as NULL."""
    return bronze.select(
        *keys,
        "variable",
        iso_date("date").alias("date"),
        clean_double("value").alias("value"),
        "ingestion_date",
    ).where(F.col("date").isNotNull())


def resolve_snapshots(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One value per (variable, date, ingestion_date): largest non-NULL, else NULL."""
    return clean.groupBy(*keys, "variable", "date", "ingestion_date").agg(
        F.max("value").alias("value")
    )


def snapshot_values(bronze: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One resolved value per (variable, date, ingestion_date), valid dates only.

    Columns: ``variable, _text, date, ingestion_date, value``; ``_text`` is the
    date as written (canonical for a valid date).  The output is
    hash-partitioned on (variable, _text), so windows and aggregates keyed by
    (variable, _text) need no further shuffle.
    """
    spread = bronze.repartition(tasks_for(bronze), *keys, "variable", "date")
    typed = spread.select(
        *keys,
        "variable",
        F.col("date").alias("_text"),
        iso_date("date").alias("_date"),
        clean_double("value").alias("value"),
        "ingestion_date",
    )
    snaps = typed.groupBy(*keys, "variable", "_text", "ingestion_date").agg(
        F.max("value").alias("value"), F.any_value("_date").alias("date")
    )
    return snaps.where(F.col("date").isNotNull()).select(*keys, "variable", "_text", "date", "ingestion_date", "value")


def latest_observation(bronze: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicated long table: one row per (variable, date).

    Columns: ``variable, date, value, ingestion_date, n_snapshots`` where
    ``ingestion_date`` is the newest snapshot holding the pair and
    ``n_snapshots`` the number of distinct snapshots holding it.

    Rows are shuffled on the raw date text (for a valid date the text is
    canonical, so grouping on it equals grouping on the date), and the date is
    parsed after the shuffle, in parallel, whatever the layout of the input
    files.  Rows with invalid dates are dropped after the aggregation.
    """
    spread = bronze.repartition(tasks_for(bronze), *keys, "variable", "date")
    typed = spread.select(
        *keys,
        "variable",
        F.col("date").alias("_text"),
        iso_date("date").alias("_date"),
        clean_double("value").alias("value"),
        "ingestion_date",
    )
    snaps = typed.groupBy(*keys, "variable", "_text", "ingestion_date").agg(
        F.max("value").alias("value"), F.any_value("_date").alias("_date")
    )
    latest = snaps.groupBy(*keys, "variable", "_text").agg(
        F.any_value("_date").alias("date"),
        F.max_by("value", "ingestion_date").alias("value"),
        F.max("ingestion_date").alias("ingestion_date"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    return latest.where(F.col("date").isNotNull()).select(
        *keys, "variable", "date", "value", "ingestion_date", "n_snapshots"
    )


# DuckDB statement of the same rule, over the table ``bronze_observations``.
LATEST_OBSERVATION_SQL = """
WITH clean AS (
    SELECT variable,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
           ingestion_date
    FROM bronze_observations
), snap AS (
    SELECT variable, d, ingestion_date, max(v) AS v
    FROM clean WHERE d IS NOT NULL
    GROUP BY variable, d, ingestion_date
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY variable, d ORDER BY ingestion_date DESC) AS rn,
           count(*) OVER (PARTITION BY variable, d) AS n_snapshots
    FROM snap
)
SELECT variable, d AS date, v AS value, ingestion_date, n_snapshots
FROM ranked WHERE rn = 1
"""
