"""Indicators job: silver -> gold, and the reports that read gold.

Gold is silver plus seven indicators, kept only for dates where both the
official and the parallel rate are known.  The windows run over silver's row
axis, which has one row per aligned date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.indicators import gold_indicators
from tidemark.plans.conform import SILVER_SQL, silver_from_tables
from tidemark.sources.sinks import new_output_dir, write_table

#: Gold's columns for the five standard series; further series in silver come along.
GOLD_COLUMNS = [
    "date",
    "dolar_oficial",
    "reservas",
    "base_monetaria",
    "inflacion",
    "dolar_blue",
    "brecha",
    "spread",
    "variacion24hs_oficial",
    "variacion24hs_blue",
    "variacion24hs_emision",
    "oficial_promedio7d",
    "volatilidad7d",
]


def gold_from_tables(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Gold computed from the stored bronze and catalog tables."""
    return gold_indicators(silver_from_tables(spark, tables_dir, as_of))


def build_gold(spark: SparkSession, tables_dir: str, silver_path: str | None = None,
               output: str | None = None) -> DataFrame:
    """Run the indicators job: read the stored silver table, write gold, return it.

    Without ``silver_path`` the conform job runs first and its stored output is
    read back, so gold always comes from a stored silver table.
    """
    if silver_path is None:
        silver_path = new_output_dir(spark, "silver")
        write_table(silver_from_tables(spark, tables_dir).coalesce(1), silver_path)
    silver = spark.read.parquet(silver_path)
    gold = gold_indicators(silver)
    path = output or new_output_dir(spark, "gold")
    write_table(gold.coalesce(1), path)
    return spark.read.parquet(path)


def gap_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: both rates, their relative gap and the official rate's 7-row volatility."""
    return gold_from_tables(spark, tables_dir).select(
        "date", "dolar_oficial", "dolar_blue", "brecha", "volatilidad7d"
    )


def gold_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Gold as it stood on ``as_of``: only snapshots landed by then are used."""
    return gold_from_tables(spark, tables_dir, as_of)


def gold_sorted_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Gold with a gap-free 1-based ``position`` by date, written sorted by date."""
    gold = gold_from_tables(spark, tables_dir)
    ranked = gold.select(
        F.row_number().over(Window.orderBy("date")).cast("long").alias("position"), *gold.columns
    )
    path = output or new_output_dir(spark, "gold_export")
    ranked.orderBy("date").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rolling_correlation(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Pearson correlation of the two rates' row changes over the last ``n`` silver rows.

    Pairs where either change is NULL are skipped; ``corr`` is NULL with fewer
    than two pairs or a zero variance.  Rows are those of gold.
    """
    g = gold_indicators(silver_from_tables(spark, tables_dir), drop_incomplete=False)
    frame = Window.orderBy("date").rowsBetween(-(n - 1), 0)
    both = F.col("variacion24hs_oficial").isNotNull() & F.col("variacion24hs_blue").isNotNull()
    x = F.when(both, F.col("variacion24hs_oficial"))
    y = F.when(both, F.col("variacion24hs_blue"))
    # Pearson correlation as covariance over the product of deviations: zero
    # variance gives NULL through try_divide (corr itself raises under ANSI mode).
    spread = F.stddev_samp(x).over(frame) * F.stddev_samp(y).over(frame)
    out = g.select(
        "date",
        "dolar_oficial",
        "dolar_blue",
        F.try_divide(F.covar_samp(x, y).over(frame), spread).alias("corr"),
        F.count(x).over(frame).cast("int").alias("n_pairs"),
    )
    out = out.where(F.col("dolar_oficial").isNotNull() & F.col("dolar_blue").isNotNull())
    corr = F.when((F.col("n_pairs") >= 2) & ~F.isnan("corr"), F.col("corr"))
    return out.select("date", corr.alias("corr"), "n_pairs")


def gap_regimes(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Maximal runs of consecutive gold rows whose gap stays above ``threshold``.

    A row whose ``brecha`` is NULL or not above the threshold ends a run.  Runs
    are numbered by counting the rows that break them (a running sum), then
    aggregated per run.
    """
    gold = gold_from_tables(spark, tables_dir).select("date", "brecha")
    above = F.col("brecha").isNotNull() & (F.col("brecha") > F.lit(threshold))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    tagged = gold.select(
        "date",
        "brecha",
        above.alias("above"),
        F.sum(F.when(above, 0).otherwise(1)).over(w).alias("run_id"),
    ).where("above")
    return tagged.groupBy("run_id").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("brecha").alias("max_brecha"),
        F.avg("brecha").alias("mean_brecha"),
        F.min_by("date", F.struct(-F.col("brecha"), F.col("date"))).alias("peak_date"),
    ).drop("run_id")


def approx_monthly_gap_median(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per calendar month: count, approximate median and 90th percentile of ``brecha``.

    ``percentile_approx`` with ``accuracy`` 10,000 has a rank error of at most
    1/10,000 of the month's count, and it always returns an observed value.
    """
    gold = gold_from_tables(spark, tables_dir).where(F.col("brecha").isNotNull())
    q = F.percentile_approx("brecha", [0.5, 0.9], accuracy)
    return (
        gold.groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
    )


# DuckDB statement of gold over ``bronze_observations`` and ``series_catalog``.
GOLD_SQL = f"""
WITH silver AS ({SILVER_SQL}),
g AS (
    SELECT *,
        (dolar_blue - dolar_oficial) / NULLIF(dolar_oficial, 0) AS brecha,
        dolar_blue - dolar_oficial AS spread,
        (dolar_oficial - lag(dolar_oficial) OVER w) / NULLIF(lag(dolar_oficial) OVER w, 0) AS variacion24hs_oficial,
        (dolar_blue - lag(dolar_blue) OVER w) / NULLIF(lag(dolar_blue) OVER w, 0) AS variacion24hs_blue,
        (base_monetaria - lag(base_monetaria) OVER w) / NULLIF(lag(base_monetaria) OVER w, 0) AS variacion24hs_emision,
        avg(dolar_oficial) OVER w7 AS oficial_promedio7d,
        stddev_samp(dolar_oficial) OVER w7 AS volatilidad7d
    FROM silver
    WINDOW w AS (ORDER BY date), w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT date, dolar_oficial, reservas, base_monetaria, inflacion, dolar_blue, brecha, spread,
       variacion24hs_oficial, variacion24hs_blue, variacion24hs_emision, oficial_promedio7d, volatilidad7d
FROM g WHERE dolar_oficial IS NOT NULL AND dolar_blue IS NOT NULL
"""

GAP_VOLATILITY_SQL = f"""
SELECT date, dolar_oficial, dolar_blue, brecha, volatilidad7d FROM ({GOLD_SQL})
"""

GOLD_AS_OF_SQL = GOLD_SQL.replace(
    "FROM bronze_observations", "FROM bronze_observations WHERE ingestion_date <= DATE '2025-06-30'"
)

GOLD_SORTED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY date) AS position, * FROM ({GOLD_SQL})
"""

ROLLING_CORRELATION_SQL = f"""
WITH silver AS ({SILVER_SQL}),
g AS (
    SELECT date, dolar_oficial, dolar_blue,
        (dolar_oficial - lag(dolar_oficial) OVER w) / NULLIF(lag(dolar_oficial) OVER w, 0) AS x,
        (dolar_blue - lag(dolar_blue) OVER w) / NULLIF(lag(dolar_blue) OVER w, 0) AS y
    FROM silver WINDOW w AS (ORDER BY date)
), p AS (
    SELECT date, dolar_oficial, dolar_blue,
           CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
           CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y
    FROM g
), c AS (
    SELECT date, dolar_oficial, dolar_blue, corr(x, y) OVER f AS corr, CAST(count(x) OVER f AS INTEGER) AS n_pairs
    FROM p WINDOW f AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT date, CASE WHEN n_pairs >= 2 AND NOT isnan(corr) THEN corr END AS corr, n_pairs
FROM c WHERE dolar_oficial IS NOT NULL AND dolar_blue IS NOT NULL
"""

GAP_REGIMES_SQL = f"""
WITH g AS (SELECT date, brecha, coalesce(brecha > 0.5, false) AS above FROM ({GOLD_SQL})),
r AS (SELECT *, sum(CASE WHEN above THEN 0 ELSE 1 END) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM g)
SELECT min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, max(brecha) AS max_brecha,
       avg(brecha) AS mean_brecha, arg_min(date, (-brecha, date)) AS peak_date
FROM r WHERE above GROUP BY run_id
"""


def lag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous silver row's official rate, parallel rate and monetary base."""
    silver = silver_from_tables(spark, tables_dir)
    w = Window.orderBy("date")
    return silver.select(
        "date",
        F.lag("dolar_oficial").over(w).alias("lag_oficial"),
        F.lag("dolar_blue").over(w).alias("lag_blue"),
        F.lag("base_monetaria").over(w).alias("lag_base"),
    )


def rolling_mean(spark: SparkSession, tables_dir: str, rows: int = 7) -> DataFrame:
    """Mean official rate over each silver row and up to ``rows - 1`` before it."""
    silver = silver_from_tables(spark, tables_dir)
    frame = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    return silver.select("date", "dolar_oficial", F.avg("dolar_oficial").over(frame).alias("oficial_promedio7d"))


def rolling_volatility(spark: SparkSession, tables_dir: str, rows: int = 7) -> DataFrame:
    """Sample standard deviation of the official rate's level over the same frame."""
    silver = silver_from_tables(spark, tables_dir)
    frame = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    return silver.select("date", "dolar_oficial", F.stddev_samp("dolar_oficial").over(frame).alias("volatilidad7d"))


LAG_VALUES_SQL = f"""
SELECT date, lag(dolar_oficial) OVER w AS lag_oficial, lag(dolar_blue) OVER w AS lag_blue,
       lag(base_monetaria) OVER w AS lag_base
FROM ({SILVER_SQL}) WINDOW w AS (ORDER BY date)
"""

ROLLING_MEAN_SQL = f"""
SELECT date, dolar_oficial, avg(dolar_oficial) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS oficial_promedio7d
FROM ({SILVER_SQL})
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT date, dolar_oficial,
       stddev_samp(dolar_oficial) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatilidad7d
FROM ({SILVER_SQL})
"""
