"""Jobs that maintain the stored tables: refresh, reruns, catch-up, upserts, compaction.

The bronze store is a Parquet table partitioned by ``variable`` and
``ingestion_date``: one folder per series snapshot.  Replacing a snapshot is a
dynamic partition overwrite, which rewrites only the partitions present in the
new rows; appending new snapshots never touches existing folders.  Tables that
are rebuilt as a whole (silver, gold, compacted bronze) are written to a fresh
folder first and swapped in only once complete.

Bronze as it stands is the store plus, when the older history lives in another
table (the long ``bronze_observations`` table), the history rows of every
(variable, ingestion_date) group the store does not hold.  Jobs write only the
partitions they change; the history is read, never copied or rewritten.  A
compacted store stands on its own: it lists the snapshots it covers, and
the history is no longer read beside it.  Withdrawn snapshots lie beside the store
and count in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.align import align_wide, standard_series
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, clean_observations, latest_observation, tasks_for
from tidemark.operators.indicators import gold_indicators
from tidemark.operators.reach import gold_between, reached_dates
from tidemark.plans.conform import SILVER_SQL, silver_frame
from tidemark.plans.indicators import GOLD_COLUMNS, GOLD_SQL
from tidemark.plans.ingest import BUILD_BRONZE_SQL, ingest, payload_rejects, snapshot_rows, without_withdrawn
from tidemark.sources import tables
from tidemark.sources.responses import DEFAULT_START
from tidemark.sources.sinks import (
    append_snapshot_partitions,
    new_output_dir,
    path_exists,
    swap_in,
    write_snapshot_partitions,
    write_table,
)
from tidemark.sources.tables import BRONZE_COLUMNS, read_partitioned_bronze


class MissingSeriesError(RuntimeError):
    """A standard series has no row at all in bronze; silver would be incomplete."""


def load_bronze_store(spark: SparkSession, tables_dir: str, store: str) -> str:
    """Import the stored long bronze table into a partitioned bronze store."""
    write_snapshot_partitions(tables.read_bronze(spark, tables_dir), store)
    return store


def covered_path(store: str) -> str:
    """Table inside a compacted store with the (variable, ingestion_date) groups that it was made from.

    Spark passes over names with a leading underscore when it reads the store.
    """
    return f"{store.rstrip('/')}/_covered"


def current_bronze(spark: SparkSession, history: DataFrame | None, store: str) -> DataFrame:
    """Bronze as it stands: the store's partitions plus the history groups it does not replace.

    The group list of the store (one row per snapshot) is small next to the
    history; adaptive execution broadcasts it for the anti-join, so the history
    is filtered where it is read.
    """
    if history is not None:
        history = without_withdrawn(spark, history, store)
    if not path_exists(spark, store):
        if history is None:
            raise ValueError(f"no bronze at {store}")
        return history.select(*BRONZE_COLUMNS)
    stored = read_partitioned_bronze(spark, store)
    if history is None or path_exists(spark, covered_path(store)):
        return stored
    groups = stored.select("variable", "ingestion_date").distinct()
    kept = history.join(groups, ["variable", "ingestion_date"], "left_anti")
    return kept.select(*BRONZE_COLUMNS).unionByName(stored)


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, cutting its lineage.

    Later steps then read a fixed result even when they change the tables
    ``df`` was computed from.
    """
    path = new_output_dir(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write a small table in full, then put it in the place of the one at ``path``."""
    staged = new_output_dir(spark, "staged")
    write_table(df.coalesce(1), staged)
    swap_in(spark, staged, path)


def _latest_run_day(spark: SparkSession, tables_dir: str):
    mon = tables.read_monetary_responses(spark, tables_dir).select("run_date")
    quo = tables.read_quote_responses(spark, tables_dir).select("run_date")
    return mon.unionByName(quo).agg(F.max("run_date")).first()[0]


def rerun_run_day(spark: SparkSession, tables_dir: str, run_day: str | None = None,
                  start: str = DEFAULT_START, store: str | None = None) -> DataFrame:
    """Re-ingest one run day into the bronze store; return bronze as it then stands.

    Only the (variable, run day) partitions that receive new rows are
    overwritten; a series with no usable payload for the day keeps its old
    rows, and every other partition and history row stays as it is.  The day's
    rejected payloads are written next to the store.  ``run_day`` defaults to
    the latest run day among the landed responses.
    """
    store = store or new_output_dir(spark, "bronze_store")
    day = run_day or _latest_run_day(spark, tables_dir)
    rows = without_withdrawn(spark, snapshot_rows(spark, tables_dir, start, run_days=[str(day)]), store)
    write_snapshot_partitions(rows.select(*BRONZE_COLUMNS), store, repartition=False)
    rejects = payload_rejects(spark, tables_dir).where(F.col("run_date") == F.lit(str(day)).cast("date"))
    rejects.write.mode("overwrite").parquet(f"{store.rstrip('/')}_rejects/run_day={day}")
    return current_bronze(spark, tables.read_bronze(spark, tables_dir), store)


def catch_up_missing_days(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          store: str | None = None) -> DataFrame:
    """Ingest the snapshots whose responses landed but that never reached bronze.

    Candidates are the (variable, run day) snapshots the ingest makes from the
    landed responses; those already present in bronze (history or store) are
    skipped, so a second run adds nothing.  The missing snapshots are staged,
    appended to the store as new partitions (existing ones are never
    rewritten) and recorded in a catch-up log next to the store.  Returns what
    this run caught up.
    """
    store = store or new_output_dir(spark, "bronze_store")
    history = tables.read_bronze(spark, tables_dir)
    existing = current_bronze(spark, history, store).select("variable", "ingestion_date").distinct()
    if path_exists(spark, covered_path(store)):
        existing = existing.union(spark.read.parquet(covered_path(store))).distinct()
    todo = without_withdrawn(spark, snapshot_rows(spark, tables_dir, start), store).join(existing, ["variable", "ingestion_date"], "left_anti")
    staged = _stage(spark, todo, "catch_up")
    append_snapshot_partitions(staged.select(*BRONZE_COLUMNS), store)
    caught = staged.groupBy("variable", F.col("ingestion_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("response_id").alias("response_id")
    )
    caught.write.mode("append").parquet(f"{store.rstrip('/')}_catch_up_log")
    return caught


def combined_bronze(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                    store: str | None = None) -> DataFrame:
    """Land the snapshots of new responses into the store and return bronze as it then stands."""
    store = store or new_output_dir(spark, "bronze_store")
    ingest(spark, tables_dir, store, start)
    return current_bronze(spark, tables.read_bronze(spark, tables_dir), store)


def check_standard_series(bronze: DataFrame, series: list[str]) -> None:
    """Fail when a standard series has no row at all in bronze."""
    present = {
        r["variable"]
        for r in bronze.where(F.col("variable").isin(series)).select("variable").distinct().collect()
    }
    missing = [s for s in series if s not in present]
    if missing:
        raise MissingSeriesError(f"no bronze rows for {', '.join(missing)}")


def catalog_path(root: str) -> str:
    """The flow's own catalog, written once a series has been added to the standard ones."""
    return f"{root.rstrip('/')}/series_catalog"


def read_flow_catalog(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The catalog that the flow at ``root`` follows: its own, or the stored one."""
    own = catalog_path(root)
    return spark.read.schema(tables.CATALOG_SCHEMA).parquet(own) if path_exists(spark, own) else tables.read_catalog(spark, tables_dir)


def configured_series(spark: SparkSession, tables_dir: str, root: str) -> list[str]:
    """Standard series of the flow at ``root``, in silver order."""
    return standard_series(read_flow_catalog(spark, tables_dir, root))


def rebuild_tables(spark: SparkSession, bronze: DataFrame, series: list[str], root: str) -> DataFrame:
    """Build silver and gold anew from bronze, each swapped in once complete; return the stored gold."""
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    replace_table(spark, silver_frame(bronze, series), silver_path)
    replace_table(spark, gold_indicators(spark.read.parquet(silver_path)), gold_path)
    return spark.read.parquet(gold_path)


def refresh_all(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                root: str | None = None) -> DataFrame:
    """The daily flow: ingest into bronze, rebuild silver, rebuild gold; return gold.

    A repeated run decodes only run days with new responses.  Rejected payloads
    are listed beside the bronze store and never stop the other series.
    If a standard series is wholly absent from bronze the job stops before
    writing silver.  Silver and gold are swapped in once complete.
    """
    root = root or new_output_dir(spark, "refresh")
    bronze = combined_bronze(spark, tables_dir, start, f"{root}/bronze")
    series = configured_series(spark, tables_dir, root)
    check_standard_series(bronze, series)
    return rebuild_tables(spark, bronze, series, root)


def stage_row_counts(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Rows per series at each stage: fetched, bronze, deduplicated, silver."""
    bronze = tables.read_bronze(spark, tables_dir)
    fetched = snapshot_rows(spark, tables_dir, start).groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"))
    stored = bronze.groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"))
    dedup = latest_observation(bronze).groupBy("variable").agg(F.count(F.lit(1)).alias("n_rows"))
    series = standard_series(tables.read_catalog(spark, tables_dir))
    silver = silver_frame(bronze, series).agg(F.count(F.lit(1)).alias("n_rows"))

    def tag(df, stage):
        return df.select(F.lit(stage).alias("stage"), "variable", "n_rows")

    return (
        tag(fetched, "fetched")
        .unionByName(tag(stored, "bronze"))
        .unionByName(tag(dedup, "deduplicated"))
        .unionByName(silver.select(F.lit("silver").alias("stage"), F.lit(None).cast("string").alias("variable"), "n_rows"))
        .where(F.col("n_rows") > 0)
    )


def merge_latest(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge two deduplicated long tables key by key.

    Per (variable, date) the side with the newer ``ingestion_date`` wins; on
    equal days the source wins.  ``n_snapshots`` adds up both sides, less the
    source's ``n_shared``: the days on which the target holds the pair too.
    """
    t = target.select("variable", "date", *[F.col(c).alias(f"t_{c}") for c in ("value", "ingestion_date", "n_snapshots")])
    s = source.select("variable", "date", "n_shared", *[F.col(c).alias(f"s_{c}") for c in ("value", "ingestion_date", "n_snapshots")])
    j = t.join(s, ["variable", "date"], "full")
    use_source = F.col("t_ingestion_date").isNull() | (
        F.col("s_ingestion_date").isNotNull() & (F.col("s_ingestion_date") >= F.col("t_ingestion_date"))
    )

    def pick(c):
        return F.when(use_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))

    return j.select(
        "variable",
        "date",
        pick("value").alias("value"),
        pick("ingestion_date").alias("ingestion_date"),
        (F.coalesce("t_n_snapshots", F.lit(0)) + F.coalesce("s_n_snapshots", F.lit(0)) - F.coalesce("n_shared", F.lit(0))).alias("n_snapshots"),
    )


def silver_upsert_from_snapshots(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                                 table: str | None = None) -> DataFrame:
    """Merge newly landed snapshots into the stored deduplicated long table.

    The stored table is partitioned by ``variable``; only the series that the
    landed snapshots touch are rewritten (dynamic partition overwrite), each from its
    bronze history and what has landed by now.  So a repeated merge, also after
    a run that was stopped, changes nothing, and a later payload for a day merged
    before gives the same table as a merge from scratch.
    """
    table = table or new_output_dir(spark, "dedup_table")
    bronze = tables.read_bronze(spark, tables_dir)
    first_run = not path_exists(spark, table)
    if first_run:
        history = _stage(spark, latest_observation(bronze), "dedup_history")
        history.repartition("variable").write.mode("overwrite").partitionBy("variable").parquet(table)
    new = _stage(spark, snapshot_rows(spark, tables_dir, start).select(*BRONZE_COLUMNS), "upsert_source")
    # One row per series and one per calendar day, however many snapshots there are.
    touched = F.broadcast(new.select("variable").distinct())
    days = F.broadcast(new.select("ingestion_date").distinct())
    if first_run:
        target = history.join(touched, "variable", "left_semi")
    else:
        target = latest_observation(bronze.join(touched, "variable", "left_semi"))
    pair_day = ["variable", "date", "ingestion_date"]
    landed_days = bronze.join(touched, "variable", "left_semi").join(days, "ingestion_date", "left_semi")
    held = landed_days.join(new.select(*pair_day), pair_day, "left_semi").select(*pair_day).distinct()
    shared = clean_observations(held.withColumn("value", F.lit(None).cast("double"))).groupBy("variable", "date")
    source = latest_observation(new).join(shared.agg(F.count("*").alias("n_shared")), ["variable", "date"], "left")
    merged = merge_latest(target, source)
    merged.select("date", "value", "ingestion_date", "n_snapshots", "variable").repartition("variable").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("variable").parquet(table)
    return spark.read.parquet(table).select("variable", "date", "value", "ingestion_date", "n_snapshots")


def gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to insert, update or delete to turn gold ``old`` into ``new``.

    Values are compared exactly, NULL equal to NULL.  Deletes carry the old row.  A
    column that ``old`` lacks counts as NULL there.
    """
    cols = [c for c in new.columns if c != "date"]
    held = [F.col(c) if c in old.columns else F.lit(None).cast("double") for c in cols]
    o = old.select("date", *[h.alias(f"o_{c}") for h, c in zip(held, cols, strict=True)], F.lit(True).alias("_old"))
    n = new.select("date", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_new"))
    j = o.join(n, "date", "full")
    differs = None
    for c in cols:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = d if differs is None else differs | d
    action = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    return j.select(
        "date",
        action.alias("action"),
        *[F.when(F.col("_new").isNull(), F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in cols],
    ).where(F.col("action").isNotNull())


def aligned_path(table: str) -> str:
    """The aligned, unfilled values beside a gold table that it was last made from."""
    return f"{table.rstrip('/')}_aligned"


def update_gold(spark: SparkSession, table: str, aligned: DataFrame, series: list[str]) -> DataFrame:
    """Bring the gold table at ``table`` up to date with ``aligned`` and return the changed rows with their action.

    Only the dates that a difference from the last aligned values can reach are
    computed (see ``operators.reach``); all others keep their stored rows.  The
    aligned values are replaced last, so a run that stops before is simply repeated.
    """
    aligned = _stage(spark, aligned, "aligned")
    columns = gold_indicators(aligned.limit(0)).columns
    if path_exists(spark, aligned_path(table)):
        stored, before = spark.read.parquet(table), spark.read.parquet(aligned_path(table))
    else:
        before = aligned.limit(0)
        stored = gold_indicators(before)
    reached = reached_dates(before, aligned, series)
    if reached is None:
        first = last = None
        changes = gold_changes(stored, stored).limit(0)
    else:
        first, last = reached
        within = stored.where(F.col("date").between(F.lit(first), F.lit(last)))
        changes = _stage(spark, gold_changes(within, gold_between(aligned, series, first, last)), "gold_changes")
    if reached or not path_exists(spark, table):
        kept = stored.join(changes.select("date"), "date", "left_anti")
        upserts = changes.where(F.col("action") != "delete").select(*columns)
        replace_table(spark, kept.unionByName(upserts, allowMissingColumns=True).select(*columns), table)
        replace_table(spark, aligned, aligned_path(table))
    return changes.select("date", "action", *[c for c in changes.columns if c not in ("date", "action")])


def gold_incremental_upsert(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                            table: str | None = None) -> DataFrame:
    """Merge what new snapshots change in gold into the stored gold table.

    The first run stores the gold of the existing bronze.  New snapshots are then
    landed, and only the dates that they can reach are computed anew and merged;
    a repeated run finds no changes.  Returns the changes.
    """
    table = table or new_output_dir(spark, "gold_table")
    series = standard_series(tables.read_catalog(spark, tables_dir))

    def aligned(bronze: DataFrame) -> DataFrame:
        return align_wide(latest_observation(bronze.where(F.col("variable").isin(series))), series)

    if not path_exists(spark, table):
        update_gold(spark, table, aligned(tables.read_bronze(spark, tables_dir)), series)
    return update_gold(spark, table, aligned(combined_bronze(spark, tables_dir, start, f"{table.rstrip('/')}_bronze")), series)


def compact_bronze(bronze: DataFrame, keep_days: int = 30) -> DataFrame:
    """Bronze without repeated rows and without snapshots superseded long ago.

    A row stays when its snapshot is among the last ``keep_days`` days before
    the newest snapshot, or when its snapshot is the newest one holding its
    (variable, date text).  Every pair therefore keeps its newest snapshot, so
    silver is unchanged.  The window and the final ``distinct`` share one
    hash partitioning on (variable, date).  Its partitions are sized by rows, since
    the window sorts all rows of one at a time.
    """
    last_day = bronze.agg(F.max("ingestion_date")).first()[0]
    if last_day is None:
        return bronze.select(*BRONZE_COLUMNS)
    newest_for_pair = F.max("ingestion_date").over(Window.partitionBy("variable", "date"))
    recent = F.col("ingestion_date") > F.date_sub(F.lit(last_day), keep_days)
    spread = bronze.select(*BRONZE_COLUMNS).repartition(tasks_for(bronze), "variable", "date")
    return (
        spread.select(*BRONZE_COLUMNS, newest_for_pair.alias("_newest"))
        .where(recent | (F.col("ingestion_date") == F.col("_newest")))
        .select(*BRONZE_COLUMNS)
        .distinct()
    )


def bronze_compaction(spark: SparkSession, tables_dir: str, keep_days: int = 30,
                      store: str | None = None) -> DataFrame:
    """Rewrite bronze compacted into the store, swapping it in only once complete.

    The compacted table replaces bronze as a whole, so it is the new store on
    its own; the history it was computed from is not read again.
    """
    store = store or new_output_dir(spark, "bronze_store")
    history = tables.read_bronze(spark, tables_dir)
    bronze = current_bronze(spark, history, store)
    covered = bronze.select("variable", "ingestion_date")
    if path_exists(spark, covered_path(store)):
        covered = covered.union(spark.read.parquet(covered_path(store)))
    staged = new_output_dir(spark, "bronze_compacted")
    write_snapshot_partitions(compact_bronze(bronze, keep_days), staged)
    write_table(covered.distinct(), covered_path(staged))
    swap_in(spark, staged, store)
    return read_partitioned_bronze(spark, store)


# DuckDB statements of the jobs' results, built from the ingest and gold statements.
_DEDUP = f"dedup AS ({LATEST_OBSERVATION_SQL})"
_NEW_ROWS = f"new_rows AS ({BUILD_BRONZE_SQL})"
_COMBINED = f"""{_NEW_ROWS},
combined_bronze AS (
    SELECT * FROM bronze_observations b
    WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.variable = b.variable AND n.ingestion_date = b.ingestion_date)
    UNION ALL SELECT * FROM new_rows
)"""


def combined_statement() -> str:
    """Common table expressions ``new_rows`` and ``combined_bronze``."""
    return _COMBINED


REFRESH_ALL_SQL = f"""
WITH {_COMBINED}
SELECT * FROM ({GOLD_SQL.replace("FROM bronze_observations", "FROM combined_bronze")})
"""

RERUN_RUN_DAY_SQL = f"""
WITH day AS (
    SELECT max(run_date) AS d FROM (SELECT run_date FROM monetary_responses UNION ALL SELECT run_date FROM quote_responses)
), new_rows AS (SELECT n.* FROM ({BUILD_BRONZE_SQL}) n, day WHERE n.ingestion_date = day.d)
SELECT * FROM bronze_observations b
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.variable = b.variable AND n.ingestion_date = b.ingestion_date)
UNION ALL SELECT * FROM new_rows
"""

CATCH_UP_MISSING_DAYS_SQL = f"""
WITH c AS (
    SELECT * FROM ({BUILD_BRONZE_SQL.replace("SELECT c.fecha AS date,", "SELECT c.response_id, c.fecha AS date,")})
)
SELECT variable, ingestion_date AS run_date, count(*) AS n_rows, max(response_id) AS response_id
FROM c
WHERE NOT EXISTS (SELECT 1 FROM bronze_observations b WHERE b.variable = c.variable AND b.ingestion_date = c.ingestion_date)
GROUP BY variable, ingestion_date
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {_NEW_ROWS}, {_DEDUP}
SELECT 'fetched' AS stage, variable, count(*) AS n_rows FROM new_rows GROUP BY variable
UNION ALL SELECT 'bronze', variable, count(*) FROM bronze_observations GROUP BY variable
UNION ALL SELECT 'deduplicated', variable, count(*) FROM dedup GROUP BY variable
UNION ALL SELECT 'silver', NULL, count(*) FROM ({SILVER_SQL})
"""

SILVER_UPSERT_FROM_SNAPSHOTS_SQL = f"""
WITH {_NEW_ROWS},
t AS ({LATEST_OBSERVATION_SQL}),
s AS ({LATEST_OBSERVATION_SQL.replace("FROM bronze_observations", "FROM new_rows")}),
both_sides AS (SELECT * FROM bronze_observations UNION ALL SELECT date, value, variable, ingestion_date FROM new_rows),
days AS ({LATEST_OBSERVATION_SQL.replace("FROM bronze_observations", "FROM both_sides")})
SELECT coalesce(s.variable, t.variable) AS variable, coalesce(s.date, t.date) AS date,
       CASE WHEN t.ingestion_date IS NULL OR s.ingestion_date >= t.ingestion_date THEN s.value ELSE t.value END AS value,
       CASE WHEN t.ingestion_date IS NULL OR s.ingestion_date >= t.ingestion_date THEN s.ingestion_date ELSE t.ingestion_date END AS ingestion_date,
       days.n_snapshots
FROM t FULL OUTER JOIN s ON s.variable = t.variable AND s.date = t.date
JOIN days ON days.variable = coalesce(s.variable, t.variable) AND days.date = coalesce(s.date, t.date)
"""

_GOLD_VALUES = [c for c in GOLD_COLUMNS if c != "date"]
GOLD_INCREMENTAL_UPSERT_SQL = f"""
WITH {_COMBINED},
o AS ({GOLD_SQL}),
n AS ({GOLD_SQL.replace("FROM bronze_observations", "FROM combined_bronze")})
SELECT coalesce(n.date, o.date) AS date,
       CASE WHEN o.date IS NULL THEN 'insert' WHEN n.date IS NULL THEN 'delete' ELSE 'update' END AS action,
       {", ".join(f"CASE WHEN n.date IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _GOLD_VALUES)}
FROM o FULL OUTER JOIN n ON o.date = n.date
WHERE o.date IS NULL OR n.date IS NULL
   OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _GOLD_VALUES)}
"""

BRONZE_COMPACTION_SQL = """
WITH t AS (
    SELECT *, max(ingestion_date) OVER (PARTITION BY variable, date) AS newest,
           max(ingestion_date) OVER () AS last_day
    FROM bronze_observations
)
SELECT DISTINCT date, value, variable, ingestion_date FROM t
WHERE ingestion_date > last_day - INTERVAL 30 DAY OR ingestion_date = newest
"""
