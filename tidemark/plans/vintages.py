"""Jobs on the past of the tables: versions of values, and what was published when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import versions
from tidemark.operators.align import align_wide, standard_series
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, latest_observation
from tidemark.operators.indicators import GOLD_INDICATORS
from tidemark.plans.conform import STANDARD_SERIES
from tidemark.plans.ingest import LATEST_PAYLOAD_PER_RUN_DAY_SQL, payload_log_path
from tidemark.plans.refresh import REFRESH_ALL_SQL, check_standard_series, combined_bronze, combined_statement, configured_series
from tidemark.sources import tables
from tidemark.sources.responses import DEFAULT_START
from tidemark.sources.sinks import materialize, new_output_dir, swap_in, write_table


def value_versions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write all snapshots as one table of value versions with their validity, replacing the previous one.

    The state of any past day D is a filter: ``valid_from <= D`` and ``valid_to`` NULL or after D.
    """
    staged = new_output_dir(spark, "value_versions")
    write_table(versions.value_versions(tables.read_bronze(spark, tables_dir)), staged)
    if output is None:
        return spark.read.parquet(staged)
    swap_in(spark, staged, output)
    return spark.read.parquet(output)


def published_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day the newest gold row as published then, beside today's gap and volatility for its date.

    For backtests without hindsight.  All run days are replayed in one pass; a run day
    on which either rate was still unknown has no row.
    """
    series = standard_series(tables.read_catalog(spark, tables_dir))
    found = versions.newest_gold_by_run_day(tables.read_bronze(spark, tables_dir), series)
    return found.select("run_day", "date", "dolar_oficial", "dolar_blue", *GOLD_INDICATORS, "brecha_now", "volatilidad7d_now")


def trace_gold_inputs(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, root: str | None = None) -> DataFrame:
    """Where every input of every gold row comes from: observation date, snapshot and landed response.

    Runs the ingest as the daily flow does.  Per gold date and standard series: the value, the date it was
    observed on, the snapshot that held it last and the response that snapshot was made
    from (NULL for snapshots of the stored history).  A NULL value has no origin.
    """
    root = root or new_output_dir(spark, "lake")
    series = configured_series(spark, tables_dir, root)
    bronze = combined_bronze(spark, tables_dir, start, f"{root}/bronze")
    check_standard_series(bronze, series)
    latest = materialize(latest_observation(bronze.where(F.col("variable").isin(series))))
    aligned = align_wide(latest, series)
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cells = [
        F.struct(F.lit(s).alias("variable"), F.last(s, True).over(upto).alias("value"), F.last(F.when(F.col(s).isNotNull(), F.col("date")), True).over(upto).alias("observed_on"))
        for s in series
    ]
    complete = F.last("dolar_oficial", True).over(upto).isNotNull() & F.last("dolar_blue", True).over(upto).isNotNull()
    filled = aligned.select("date", complete.alias("complete"), F.array(*cells).alias("cells")).where("complete").select("date", F.inline("cells"))
    held = latest.select("variable", F.col("date").alias("observed_on"), "ingestion_date")
    log = spark.read.parquet(payload_log_path(f"{root}/bronze")).where("chosen")
    landed = log.select("variable", F.col("run_date").alias("ingestion_date"), "response_id")
    traced = filled.join(held, ["variable", "observed_on"], "left").join(landed, ["variable", "ingestion_date"], "left")
    return traced.select("date", "variable", "value", "observed_on", "ingestion_date", "response_id")


VALUE_VERSIONS_SQL = """
WITH snap AS (
    SELECT variable, d AS date, ingestion_date, max(v) AS value
    FROM (
        SELECT variable, ingestion_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
               CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
        FROM bronze_observations
    ) WHERE d IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS changed
    FROM snap WINDOW w AS (PARTITION BY variable, date ORDER BY ingestion_date)
), numbered AS (
    SELECT *, CAST(sum(changed) OVER (PARTITION BY variable, date ORDER BY ingestion_date) AS INTEGER) AS version FROM marked
), v AS (
    SELECT variable, date, version, any_value(value) AS value, min(ingestion_date) AS valid_from, count(*) AS n_snapshots
    FROM numbered GROUP BY variable, date, version
)
SELECT variable, date, version, value, valid_from,
       lead(valid_from) OVER (PARTITION BY variable, date ORDER BY version) AS valid_to, n_snapshots
FROM v
"""

TRACE_GOLD_INPUTS_SQL = f"""
WITH {combined_statement()},
d AS ({LATEST_OBSERVATION_SQL.replace("FROM bronze_observations", "FROM combined_bronze")}),
g AS ({" UNION ALL ".join(f"SELECT date, '{s}' AS variable, {s} AS value FROM ({REFRESH_ALL_SQL})" for s in STANDARD_SERIES)}),
o AS (SELECT variable, date AS observed_on, ingestion_date FROM d WHERE value IS NOT NULL),
p AS ({LATEST_PAYLOAD_PER_RUN_DAY_SQL})
SELECT g.date, g.variable, g.value, o.observed_on, o.ingestion_date, p.response_id
FROM g ASOF LEFT JOIN o ON g.variable = o.variable AND g.date >= o.observed_on
LEFT JOIN p ON p.variable = o.variable AND p.run_date = o.ingestion_date
"""
