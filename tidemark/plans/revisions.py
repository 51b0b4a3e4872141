"""How published values move across snapshots.

Each snapshot first resolves to one value per series and date (largest
non-NULL, NULL if all are NULL, NaN as NULL, valid ISO dates only).  The
reports then compare snapshots of the same (series, date).  Rows are
hash-partitioned once on (variable, date); resolution, the ordered window
over a date's snapshots and the final aggregate all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import snapshot_values, tasks_for
from tidemark.sources import tables
from tidemark.sources.sinks import materialize


def resolved_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``variable, _text, date, ingestion_date, value``: one resolved value per snapshot.

    Partitioned on (variable, _text), the date as written; windows below are
    keyed on it so they reuse that partitioning.
    """
    return snapshot_values(tables.read_bronze(spark, tables_dir))


def _changed(value, prev):
    """NULL-safe inequality: NULL against a number is a change, NULL against NULL is not."""
    return ~value.eqNullSafe(prev)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and date: first and latest published value, snapshots and changes."""
    r = resolved_snapshots(spark, tables_dir)
    w = Window.partitionBy("variable", "_text").orderBy("ingestion_date")
    prev = F.lag("value").over(w)
    first = F.row_number().over(w) == 1
    steps = r.select(
        "variable", "_text", "date", "ingestion_date", "value",
        F.when(~first & _changed(F.col("value"), prev), 1).otherwise(0).alias("_chg"),
    )
    h = steps.groupBy("variable", "_text").agg(
        F.any_value("date").alias("date"),
        F.min("ingestion_date").alias("first_ingestion"),
        F.max("ingestion_date").alias("last_ingestion"),
        F.min_by("value", "ingestion_date").alias("first_value"),
        F.max_by("value", "ingestion_date").alias("last_value"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.sum("_chg").cast("long").alias("n_changes"),
    )
    return h.drop("_text").select("*", (F.col("last_value") - F.col("first_value")).alias("revision"))


def revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: share of dates revised after first publication and by how much."""
    h = revision_history(spark, tables_dir)
    rel = F.when(
        F.col("revision").isNotNull() & (F.col("first_value") != 0),
        F.abs("revision") / F.abs("first_value"),
    )
    s = h.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("n_changes") > 0).alias("revised_dates"),
        F.avg(rel).alias("mean_abs_rel_revision"),
        F.max(F.abs("revision")).alias("max_abs_revision"),
    )
    return s.select(
        "variable", "n_dates", "revised_dates",
        (F.col("revised_dates") / F.col("n_dates")).alias("share_revised"),
        "mean_abs_rel_revision", "max_abs_revision",
    )


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot of a series against the previous one: dates added, dropped, revised, unchanged.

    The previous and next snapshot of every snapshot come from the small table
    of distinct (variable, ingestion_date).  Each resolved row then only needs
    the neighbouring snapshots of its own (variable, date), found by lag/lead,
    to know whether it was added or carried over, and whether the next
    snapshot dropped it.
    """
    r = materialize(resolved_snapshots(spark, tables_dir))
    ws = Window.partitionBy("variable").orderBy("ingestion_date")
    snaps = r.select("variable", "ingestion_date").distinct().select(
        "variable", "ingestion_date",
        F.lag("ingestion_date").over(ws).alias("previous_ingestion"),
        F.lead("ingestion_date").over(ws).alias("next_ingestion"),
    )
    wd = Window.partitionBy("variable", "_text").orderBy("ingestion_date")
    rows = r.select(
        "variable", "_text", "ingestion_date", "value",
        F.lag("ingestion_date").over(wd).alias("_prev_ing"),
        F.lag("value").over(wd).alias("_prev_val"),
        F.lead("ingestion_date").over(wd).alias("_next_ing"),
    )
    rows = materialize(rows.repartition(tasks_for(r), "variable", "ingestion_date").join(snaps, ["variable", "ingestion_date"]))
    carried = F.col("_prev_ing").eqNullSafe(F.col("previous_ingestion"))
    per_snapshot = rows.where(F.col("previous_ingestion").isNotNull()).groupBy("variable", "ingestion_date").agg(
        F.count_if(~carried).alias("added"),
        F.count_if(carried & _changed(F.col("value"), F.col("_prev_val"))).alias("revised"),
        F.count_if(carried & ~_changed(F.col("value"), F.col("_prev_val"))).alias("unchanged"),
    )
    dropped = (
        rows.where(F.col("next_ingestion").isNotNull() & ~F.col("_next_ing").eqNullSafe(F.col("next_ingestion")))
        .groupBy("variable", F.col("next_ingestion").alias("ingestion_date"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    base = snaps.where(F.col("previous_ingestion").isNotNull()).select("variable", "ingestion_date", "previous_ingestion")
    return (
        base.join(per_snapshot, ["variable", "ingestion_date"], "left")
        .join(dropped, ["variable", "ingestion_date"], "left")
        .select(
            "variable", "ingestion_date", "previous_ingestion",
            F.coalesce("added", F.lit(0)).alias("added"),
            F.coalesce("dropped", F.lit(0)).alias("dropped"),
            F.coalesce("revised", F.lit(0)).alias("revised"),
            F.coalesce("unchanged", F.lit(0)).alias("unchanged"),
        )
    )


def vintage_first_release_gap(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """First published value against the value published up to ``lag_days`` later."""
    r = resolved_snapshots(spark, tables_dir)
    w = Window.partitionBy("variable", "_text")
    staged = r.select("*", F.min("ingestion_date").over(w).alias("first_ingestion"))
    within = F.col("ingestion_date") <= F.date_add("first_ingestion", lag_days)
    g = staged.groupBy("variable", "_text", "first_ingestion").agg(
        F.any_value("date").alias("date"),
        F.min_by("value", "ingestion_date").alias("first_value"),
        F.max(F.when(within, F.col("ingestion_date"))).alias("later_ingestion"),
        F.max_by("value", F.when(within, F.col("ingestion_date"))).alias("later_value"),
    )
    return g.select(
        "variable", "date", "first_ingestion", "first_value", "later_ingestion", "later_value",
        (F.col("later_value") - F.col("first_value")).alias("diff"),
    )


_RESOLVED = """
WITH clean AS (
    SELECT variable,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
           ingestion_date
    FROM bronze_observations
), r AS (
    SELECT variable, date, ingestion_date, max(v) AS value FROM clean WHERE date IS NOT NULL GROUP BY ALL
)"""

# DuckDB statements of the reports above.
REVISION_HISTORY_SQL = f"""
{_RESOLVED},
s AS (
    SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn,
           row_number() OVER (PARTITION BY variable, date ORDER BY ingestion_date DESC) AS rd
    FROM r WINDOW w AS (PARTITION BY variable, date ORDER BY ingestion_date)
), h AS (
    SELECT variable, date, min(ingestion_date) AS first_ingestion, max(ingestion_date) AS last_ingestion,
           max(value) FILTER (WHERE rn = 1) AS first_value,
           max(value) FILTER (WHERE rd = 1) AS last_value,
           count(*) AS n_snapshots,
           count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM prev) AS n_changes
    FROM s GROUP BY variable, date
)
SELECT *, last_value - first_value AS revision FROM h
"""

REVISION_SUMMARY_SQL = f"""
WITH h AS ({REVISION_HISTORY_SQL})
SELECT variable, count(*) AS n_dates, count(*) FILTER (WHERE n_changes > 0) AS revised_dates,
       count(*) FILTER (WHERE n_changes > 0) / count(*) AS share_revised,
       avg(abs(revision) / abs(first_value)) FILTER (WHERE revision IS NOT NULL AND first_value <> 0) AS mean_abs_rel_revision,
       max(abs(revision)) AS max_abs_revision
FROM h GROUP BY variable
"""

SNAPSHOT_DIFF_SQL = f"""
{_RESOLVED},
snaps AS (
    SELECT variable, ingestion_date, lag(ingestion_date) OVER (PARTITION BY variable ORDER BY ingestion_date) AS prev
    FROM (SELECT DISTINCT variable, ingestion_date FROM r)
)
SELECT s.variable, s.ingestion_date, s.prev AS previous_ingestion,
       (SELECT count(*) FROM r c WHERE c.variable = s.variable AND c.ingestion_date = s.ingestion_date
          AND NOT EXISTS (SELECT 1 FROM r p WHERE p.variable = s.variable AND p.ingestion_date = s.prev AND p.date = c.date)) AS added,
       (SELECT count(*) FROM r p WHERE p.variable = s.variable AND p.ingestion_date = s.prev
          AND NOT EXISTS (SELECT 1 FROM r c WHERE c.variable = s.variable AND c.ingestion_date = s.ingestion_date AND c.date = p.date)) AS dropped,
       (SELECT count(*) FROM r c JOIN r p ON p.variable = c.variable AND p.date = c.date
          WHERE c.variable = s.variable AND c.ingestion_date = s.ingestion_date AND p.ingestion_date = s.prev
            AND c.value IS DISTINCT FROM p.value) AS revised,
       (SELECT count(*) FROM r c JOIN r p ON p.variable = c.variable AND p.date = c.date
          WHERE c.variable = s.variable AND c.ingestion_date = s.ingestion_date AND p.ingestion_date = s.prev
            AND c.value IS NOT DISTINCT FROM p.value) AS unchanged
FROM snaps s WHERE s.prev IS NOT NULL
"""

VINTAGE_FIRST_RELEASE_GAP_SQL = f"""
{_RESOLVED},
f AS (SELECT variable, date, min(ingestion_date) AS first_ingestion FROM r GROUP BY ALL),
firstv AS (SELECT f.*, r.value AS first_value FROM f JOIN r USING (variable, date) WHERE r.ingestion_date = f.first_ingestion),
later AS (
    SELECT f.variable, f.date, max(r.ingestion_date) AS later_ingestion
    FROM f JOIN r USING (variable, date)
    WHERE r.ingestion_date <= f.first_ingestion + INTERVAL 30 DAY GROUP BY ALL
)
SELECT firstv.variable, firstv.date, firstv.first_ingestion, firstv.first_value, later.later_ingestion,
       r.value AS later_value, r.value - firstv.first_value AS diff
FROM firstv JOIN later USING (variable, date)
JOIN r ON r.variable = later.variable AND r.date = later.date AND r.ingestion_date = later.later_ingestion
"""
