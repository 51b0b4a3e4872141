"""Planned changes to the stored tables: faulty snapshots out, further series in.

Both work on a flow's root folder as ``refresh.refresh_all`` fills it: ``bronze``,
``silver``, ``gold`` and, once a series was added, the flow's own ``series_catalog``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.align import standard_series
from tidemark.plans.conform import SILVER_SQL, silver_frame
from tidemark.plans.indicators import GOLD_SQL
from tidemark.plans.ingest import withdrawn_path
from tidemark.plans.refresh import catalog_path, configured_series, current_bronze, read_flow_catalog, rebuild_tables, replace_table
from tidemark.sources import tables
from tidemark.sources.sinks import materialize, new_output_dir, path_exists, set_partitions_aside, write_snapshot_partitions
from tidemark.sources.tables import read_partitioned_bronze


def cell_changes(old: DataFrame, new: DataFrame, series: list[str]) -> DataFrame:
    """Cells that differ between two wide tables: ``date, series, old_value, new_value``; a missing date has NULL cells."""
    sides = [df.select("date", F.struct(*series).alias(name)) for df, name in ((old, "old"), (new, "new"))]
    cells = F.array(*[F.struct(F.lit(s).alias("series"), F.col(f"old.{s}").alias("old_value"), F.col(f"new.{s}").alias("new_value")) for s in series])
    both = sides[0].join(sides[1], "date", "full").select("date", F.inline(cells))
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _snapshot(variable: str, run_day: date):
    return (F.col("variable") == variable) & (F.col("ingestion_date") == F.lit(run_day))


def take_out(spark: SparkSession, bronze: DataFrame, store: str, variable: str, run_day: date) -> None:
    """Move one snapshot from bronze to the withdrawn ones beside the store.

    The rows are written there before their partition leaves the store, so they are never only in memory.
    """
    write_snapshot_partitions(bronze.where(_snapshot(variable, run_day)), withdrawn_path(store))
    if path_exists(spark, store):
        set_partitions_aside(spark, store, _snapshot(variable, run_day))


def withdraw_snapshot(spark: SparkSession, tables_dir: str, variable: str = "dolar_oficial", run_day: str | date | None = None,
                      root: str | None = None) -> DataFrame:
    """Take a faulty snapshot of one series out of the lake; return the silver cells that change.

    Only the partition of that series and run day (by default its newest) leaves
    bronze.  Its rows are kept apart for ``restore_snapshot``, and no later ingest
    brings them back.  Silver and gold are rebuilt without them.  Where older
    snapshots hold a date, their newest value returns.  Without such a snapshot nothing is written.
    """
    root = root or new_output_dir(spark, "lake")
    store, history = f"{root}/bronze", tables.read_bronze(spark, tables_dir)
    series = configured_series(spark, tables_dir, root)
    bronze = current_bronze(spark, history, store)
    days = bronze.where(F.col("variable") == variable)
    if run_day is not None:
        days = days.where(F.col("ingestion_date") == F.lit(str(run_day)).cast("date"))
    day = days.agg(F.max("ingestion_date")).first()[0]
    old = materialize(silver_frame(bronze, series))
    if day is not None:
        take_out(spark, bronze, store, variable, day)
        rebuild_tables(spark, current_bronze(spark, history, store), series, root)
        return cell_changes(old, spark.read.parquet(f"{root}/silver"), series)
    return cell_changes(old, old, series)


def restore_snapshot(spark: SparkSession, tables_dir: str, variable: str, run_day: str | date, root: str) -> DataFrame:
    """Put a withdrawn snapshot back into bronze and rebuild silver and gold; return gold.

    The rows go to the store, where they stand in for the same snapshot of the history table.
    """
    store, day = f"{root}/bronze", date.fromisoformat(str(run_day))
    apart = withdrawn_path(store)
    rows = read_partitioned_bronze(spark, apart).where(_snapshot(variable, day)) if path_exists(spark, apart) else None
    if rows is None or rows.isEmpty():
        raise ValueError(f"no withdrawn snapshot of {variable} on {day}")
    write_snapshot_partitions(rows, store)
    set_partitions_aside(spark, apart, _snapshot(variable, day))
    bronze = current_bronze(spark, tables.read_bronze(spark, tables_dir), store)
    return rebuild_tables(spark, bronze, configured_series(spark, tables_dir, root), root)


class UnknownSeriesError(ValueError):
    """A series to be added isn't in the catalog, or bronze has no row of it."""


def onboard_series(spark: SparkSession, tables_dir: str, added: str = "dolar_mayorista_informal_0000", root: str | None = None) -> DataFrame:
    """Make a catalog series one of the standard ones and rebuild silver and gold with its column; return gold.

    All checks come before the first write, so a refused series changes no table.
    The catalog, which later refreshes of ``root`` follow, is replaced last: a run
    that stops before is simply repeated.  A series that is standard already changes nothing.
    """
    root = root or new_output_dir(spark, "lake")
    catalog = read_flow_catalog(spark, tables_dir, root)
    series = standard_series(catalog)
    bronze = current_bronze(spark, tables.read_bronze(spark, tables_dir), f"{root}/bronze")
    if catalog.where(F.col("variable") == added).isEmpty():
        raise UnknownSeriesError(f"{added} is not in the catalog")
    if bronze.where(F.col("variable") == added).isEmpty():
        raise UnknownSeriesError(f"no bronze rows for {added}")
    if added in series:
        stored = f"{root}/gold"
        return spark.read.parquet(stored) if path_exists(spark, stored) else rebuild_tables(spark, bronze, series, root)
    last = catalog.agg(F.max("silver_order")).first()[0] or 0
    order = F.when(F.col("variable") == added, F.lit(last + 1)).otherwise(F.col("silver_order"))
    gold = rebuild_tables(spark, bronze, [*series, added], root)
    replace_table(spark, catalog.withColumn("silver_order", order.cast("int")), catalog_path(root))
    return gold


def _wider(statement: str, added: str) -> str:
    """A silver or gold statement with one more series after the parallel rate."""
    column = "max(value) FILTER (WHERE variable = 'dolar_blue') AS dolar_blue"
    filled = "last_value(dolar_blue IGNORE NULLS) OVER w AS dolar_blue"
    wider = statement.replace(column, f"{column}, {column.replace('dolar_blue', added)}").replace(filled, f"{filled}, {filled.replace('dolar_blue', added)}")
    wider = wider.replace("WHERE silver_order IS NOT NULL)", f"WHERE silver_order IS NOT NULL OR variable = '{added}')")
    return wider.replace("inflacion, dolar_blue, brecha", f"inflacion, dolar_blue, {added}, brecha")


ONBOARD_SERIES_SQL = _wider(GOLD_SQL, "dolar_mayorista_informal_0000")

_REMAINING = """FROM (
    SELECT b.* FROM bronze_observations b
    WHERE variable <> 'dolar_oficial' OR ingestion_date < (SELECT max(ingestion_date) FROM bronze_observations WHERE variable = 'dolar_oficial')
)"""

WITHDRAW_SNAPSHOT_SQL = f"""
WITH o AS ({SILVER_SQL}), n AS ({SILVER_SQL.replace("FROM bronze_observations", _REMAINING)}),
cells AS (
    {" UNION ALL ".join(f"SELECT coalesce(o.date, n.date) AS date, '{s}' AS series, o.{s} AS old_value, n.{s} AS new_value FROM o FULL JOIN n ON o.date = n.date" for s in ("dolar_oficial", "reservas", "base_monetaria", "inflacion", "dolar_blue"))}
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
"""
