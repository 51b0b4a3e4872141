"""Values with the run days on which they held, and the past replayed from them.

Snapshots repeat a series' history, so most of their rows say nothing new.  A
version is a value of one (variable, date) from the run day that brought it to the
one that changed it.  All versions together hold every past state of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.align import align_wide
from tidemark.operators.dedup import snapshot_values
from tidemark.operators.fill import forward_fill
from tidemark.operators.indicators import gold_indicators
from tidemark.sources.sinks import materialize

#: Rows that the seven-row statistics look at.
ROWS = 7


def value_versions(bronze: DataFrame) -> DataFrame:
    """One row per version: ``variable, date, version, value, valid_from, valid_to, n_snapshots``.

    A (variable, date) has one value per snapshot (see ``dedup``); snapshots without it
    are passed over.  Neighbours with equal values, NULL equal to NULL, are one
    version.  ``valid_to`` is the next version's ``valid_from``, NULL for the last.
    Everything after the first shuffle keeps its partitioning on (variable, date).
    """
    pair = Window.partitionBy("variable", "_text")
    by_day = pair.orderBy("ingestion_date")
    first = F.lag("ingestion_date").over(by_day).isNull()
    changed = first | ~F.col("value").eqNullSafe(F.lag("value").over(by_day))
    marked = snapshot_values(bronze).withColumn("changed", changed.cast("int"))
    numbered = marked.withColumn("version", F.sum("changed").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.groupBy("variable", "_text", "version").agg(
        F.any_value("date").alias("date"),
        F.any_value("value").alias("value"),
        F.min("ingestion_date").alias("valid_from"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    valid_to = F.lead("valid_from").over(pair.orderBy("version")).alias("valid_to")
    return versions.select("variable", "date", "version", "value", "valid_from", valid_to, "n_snapshots")


def newest_gold_by_run_day(bronze: DataFrame, series: Sequence[str]) -> DataFrame:
    """For every run day the newest gold row as it stood then, with two of today's figures for its date.

    The newest row needs the last seven rows of silver and, for the fill, one earlier
    value per series.  So every version is spread over the run days on which it held,
    and what lies before the seventh newest date of a run day is summed up to its
    last known value before anything is shuffled.  The rest is the usual fill and
    indicators with the run day as key.
    """
    standard = bronze.where(F.col("variable").isin(list(series)))
    versions = materialize(value_versions(standard).select("variable", "date", "value", "valid_from", "valid_to"))
    by_day = Window.orderBy("run_day")
    days = standard.select(F.col("ingestion_date").alias("run_day")).distinct()
    days = materialize(days.select("run_day", F.row_number().over(by_day).alias("at"), F.count("*").over(Window.partitionBy()).cast("int").alias("last")))

    # Tables of run days have one row per calendar day at most.
    since = F.broadcast(days.select(F.col("run_day").alias("valid_from"), F.col("at").alias("since"), "last"))
    until = F.broadcast(days.select(F.col("run_day").alias("valid_to"), (F.col("at") - 1).alias("until")))
    lives = versions.join(since, "valid_from").join(until, "valid_to", "left")
    lives = lives.select("variable", "date", "value", "since", F.coalesce("until", "last").alias("until"), "last")

    born = lives.groupBy("date").agg(F.min("since").alias("since"), F.max("last").alias("last"))
    known = born.select("date", F.explode(F.sequence("since", "last")).alias("at")).groupBy("at")
    seventh = known.agg(F.get(F.sort_array(F.collect_list("date"), asc=False), F.lit(ROWS - 1)).alias("seventh"))
    spread = lives.select("variable", "date", "value", F.explode(F.sequence("since", "until")).alias("at")).join(F.broadcast(seventh), "at")
    kept = F.when(F.col("date") < F.col("seventh"), F.date_sub("seventh", 1)).otherwise(F.col("date"))
    cells = spread.groupBy("at", "variable", kept.alias("day")).agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("date"))).alias("value")
    )

    silver = forward_fill(align_wide(cells.withColumnRenamed("day", "date"), series, ["at"]), series, ["at"])
    gold = gold_indicators(silver, keys=["at"], drop_incomplete=False)
    newest = gold.groupBy("at").agg(F.max_by(F.struct(*gold.drop("at").columns), "date").alias("row"))
    newest = newest.select("at", "row.*").where("dolar_oficial is not null and dolar_blue is not null")

    today = forward_fill(align_wide(versions.where(F.col("valid_to").isNull()), series), series)
    now = gold_indicators(today).select("date", F.col("brecha").alias("brecha_now"), F.col("volatilidad7d").alias("volatilidad7d_now"))
    return newest.join(days.select("at", "run_day"), "at").join(now, "date", "left")
