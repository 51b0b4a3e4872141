"""Bronze quality, quarantine, snapshot coverage and quote-record checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.operators.dedup import tasks_for
from tidemark.plans.ingest import decode_quote_records
from tidemark.sources import tables
from tidemark.sources.responses import quote_payloads
from tidemark.sources.sinks import new_output_dir
from tidemark.sources.tables import BRONZE_COLUMNS


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: rows the conform job must repair or ignore.

    ``repeated`` counts rows beyond the first copy of rows equal in all four
    columns (Spark's grouping treats NULL as NULL and NaN as NaN);
    ``conflicting`` counts (valid date, snapshot) pairs with two or more
    distinct values, NULL and NaN counting as one value.

    One shuffle of bronze: rows are hash-partitioned on (variable,
    ingestion_date), so a snapshot lies in one task and all groupings below
    happen there; only one summary per series and task moves afterwards.
    """
    bronze = tables.read_bronze(spark, tables_dir)
    b = bronze.repartition(tasks_for(bronze), "variable", "ingestion_date")
    copies = b.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    valid = iso_date("date").isNotNull()
    missing = F.col("value").isNull() | F.isnan("value")
    pairs = copies.groupBy("variable", "date", "ingestion_date").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeated"),
        F.sum(F.when(~valid, F.col("_copies")).otherwise(0)).alias("_bad_date"),
        F.sum(F.when(F.col("value").isNull(), F.col("_copies")).otherwise(0)).alias("_null"),
        F.sum(F.when(F.isnan("value"), F.col("_copies")).otherwise(0)).alias("_nan"),
        (F.count_distinct(F.when(~missing, F.col("value"))) + F.max(F.when(missing, 1).otherwise(0))).alias("_values"),
        F.first(valid).alias("_valid"),
    )
    return pairs.groupBy("variable").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_bad_date").alias("bad_date"),
        F.sum("_null").alias("null_value"),
        F.sum("_nan").alias("nan_value"),
        F.sum("_repeated").alias("repeated"),
        F.count_distinct("ingestion_date").alias("snapshots"),
        F.count_if(F.col("_valid") & (F.col("_values") >= 2)).alias("conflicting"),
    ).select(
        "variable",
        *[F.col(c).cast("long").alias(c) for c in
          ["n_rows", "bad_date", "null_value", "nan_value", "repeated", "snapshots", "conflicting"]],
    )


def quarantine_frame(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every bronze row with the first reason it cannot be used (NULL if usable)."""
    names = catalog.select("variable").distinct().select("variable", F.lit(True).alias("_known"))
    d = iso_date("date")
    reason = (
        F.when(d.isNull(), F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_variable"))
        .when(F.isnan("value"), F.lit("nan_value"))
        .when(d > F.col("ingestion_date"), F.lit("future_date"))
    )
    return bronze.join(names, "variable", "left").select(*BRONZE_COLUMNS, reason.alias("reason"))


def quarantine_bronze_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Split off unusable bronze rows into a quarantine table written next to the bronze store (``<store>_quarantine``).

    Usable rows continue unchanged; the quarantine table holds the rest with
    their reason.  Returns the stored quarantine table.
    """
    tagged = quarantine_frame(tables.read_bronze(spark, tables_dir), tables.read_catalog(spark, tables_dir))
    path = f"{(store or new_output_dir(spark, 'bronze_store')).rstrip('/')}_quarantine"
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*BRONZE_COLUMNS, "reason")


def cap_newest_per_snapshot(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Keep the newest ``n`` rows of each series in each snapshot (date text descending)."""
    b = tables.read_bronze(spark, tables_dir)
    w = Window.partitionBy("variable", "ingestion_date").orderBy(
        F.col("date").desc(), F.col("value").desc_nulls_last()
    )
    return b.select("*", F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= n).select(*BRONZE_COLUMNS)


def snapshot_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and month of run days: snapshots landed and rows they carried."""
    b = tables.read_bronze(spark, tables_dir)
    per_snapshot = b.groupBy("variable", "ingestion_date").agg(F.count(F.lit(1)).alias("_rows"))
    return per_snapshot.groupBy("variable", F.trunc("ingestion_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("_rows").alias("rows"),
        F.min("_rows").alias("min_rows"),
        F.max("_rows").alias("max_rows"),
    ).select(
        "*", F.dayofmonth(F.last_day("month")).cast("int").alias("days_in_month")
    )


def missing_snapshots(spark: SparkSession, tables_dir: str, from_day=None, to_day=None) -> DataFrame:
    """Run days on which a catalog series has no snapshot, with the length of each gap.

    Each series' existing snapshot days are sorted; the missing days are the
    holes between consecutive snapshots (and before the first / after the last
    within the range), expanded with ``sequence`` -- the work is proportional
    to the missing days, not to series x calendar.
    """
    b = tables.read_bronze(spark, tables_dir)
    catalog = tables.read_catalog(spark, tables_dir).select("variable").distinct()
    snaps = b.select("variable", "ingestion_date").distinct()
    bounds = b.agg(F.min("ingestion_date").alias("lo"), F.max("ingestion_date").alias("hi"))
    lo = F.lit(from_day).cast("date") if from_day is not None else None
    hi = F.lit(to_day).cast("date") if to_day is not None else None
    if lo is None or hi is None:
        row = bounds.collect()[0]
        lo = lo if lo is not None else F.lit(row["lo"])
        hi = hi if hi is not None else F.lit(row["hi"])
    in_range = snaps.where((F.col("ingestion_date") >= lo) & (F.col("ingestion_date") <= hi))
    # Sentinels one day outside the range close the holes at both ends.
    sentinels = catalog.select(
        "variable", F.explode(F.array(F.date_sub(lo, 1), F.date_add(hi, 1))).alias("ingestion_date")
    )
    marks = in_range.join(catalog, "variable", "left_semi").unionByName(sentinels)
    w = Window.partitionBy("variable").orderBy("ingestion_date")
    holes = marks.select(
        "variable",
        F.date_add("ingestion_date", 1).alias("gap_start"),
        F.date_sub(F.lead("ingestion_date").over(w), 1).alias("gap_end"),
    ).where(F.col("gap_end") >= F.col("gap_start"))
    return holes.select(
        "variable",
        F.explode(F.sequence("gap_start", "gap_end")).alias("run_day"),
        (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("gap_days"),
    )


def quote_side_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and date text: records with a missing, non-numeric or inverted side."""
    recs = decode_quote_records(spark, tables_dir)
    missing_buy = F.col("compra").isNull()
    missing_sell = F.col("venta").isNull()
    inverted = ~missing_buy & ~missing_sell & (F.col("compra") > F.col("venta"))
    anomalous = missing_buy | missing_sell | inverted
    return recs.groupBy("feed", "fecha").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(missing_buy).alias("missing_buy"),
        F.count_if(missing_sell).alias("missing_sell"),
        F.count_if(inverted).alias("inverted"),
        F.count_distinct(F.when(anomalous, F.col("response_id"))).alias("n_responses"),
    ).where(F.col("n_responses") > 0)


def quote_feed_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid-ask spread per feed and date from the latest landed body holding that date."""
    payloads = quote_payloads(tables.read_quote_responses(spark, tables_dir))
    recs = payloads.where(F.col("reason").isNull()).select(
        "response_id", "feed", "fetched_at", F.inline("records")
    )
    good = recs.where(F.col("compra").isNotNull() & F.col("venta").isNotNull() & iso_date("fecha").isNotNull())
    pick = F.max_by(
        F.struct("compra", "venta"),
        F.struct("fetched_at", "response_id", "venta", "compra"),
    )
    best = good.groupBy("feed", iso_date("fecha").alias("date")).agg(pick.alias("_q"))
    buy, sell = F.col("_q.compra"), F.col("_q.venta")
    mid = (buy + sell) / F.lit(2.0)
    return best.select(
        "feed", "date", buy.alias("compra"), sell.alias("venta"), (sell - buy).alias("spread"),
        F.try_divide(sell - buy, mid).alias("rel_spread"),
    )


_VALID_DATE = """CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"""

# DuckDB statements of the reports above.
BRONZE_QUALITY_REPORT_SQL = f"""
WITH b AS (SELECT *, {_VALID_DATE} AS d, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM bronze_observations),
rows_ AS (
    SELECT variable, count(*) AS n_rows, count(*) FILTER (WHERE d IS NULL) AS bad_date,
           count(*) FILTER (WHERE value IS NULL) AS null_value,
           count(*) FILTER (WHERE isnan(value)) AS nan_value,
           count(DISTINCT ingestion_date) AS snapshots
    FROM b GROUP BY variable
), dist AS (
    SELECT variable, count(*) AS n FROM (SELECT DISTINCT date, value, variable, ingestion_date FROM bronze_observations)
    GROUP BY variable
), conf AS (
    SELECT variable, count(*) AS conflicting FROM (
        SELECT variable, date, ingestion_date FROM (SELECT DISTINCT variable, date, ingestion_date, v FROM b WHERE d IS NOT NULL)
        GROUP BY ALL HAVING count(*) >= 2
    ) GROUP BY variable
)
SELECT r.variable, r.n_rows, r.bad_date, r.null_value, r.nan_value, r.n_rows - d.n AS repeated, r.snapshots,
       coalesce(c.conflicting, 0) AS conflicting
FROM rows_ r JOIN dist d USING (variable) LEFT JOIN conf c USING (variable)
"""

QUARANTINE_BRONZE_ROWS_SQL = f"""
SELECT * FROM (
    SELECT date, value, variable, ingestion_date,
           CASE WHEN {_VALID_DATE} IS NULL THEN 'bad_date'
                WHEN variable NOT IN (SELECT variable FROM series_catalog) THEN 'unknown_variable'
                WHEN isnan(value) THEN 'nan_value'
                WHEN {_VALID_DATE} > ingestion_date THEN 'future_date' END AS reason
    FROM bronze_observations
) WHERE reason IS NOT NULL
"""

CAP_NEWEST_PER_SNAPSHOT_SQL = """
SELECT date, value, variable, ingestion_date FROM (
    SELECT *, row_number() OVER (PARTITION BY variable, ingestion_date ORDER BY date DESC, value DESC NULLS LAST) AS rn
    FROM bronze_observations
) WHERE rn <= 1000
"""

SNAPSHOT_COVERAGE_BY_MONTH_SQL = """
WITH s AS (SELECT variable, ingestion_date, count(*) AS n FROM bronze_observations GROUP BY ALL)
SELECT variable, CAST(date_trunc('month', ingestion_date) AS DATE) AS month, count(*) AS snapshots,
       CAST(sum(n) AS BIGINT) AS rows, min(n) AS min_rows, max(n) AS max_rows,
       CAST(dayofmonth(last_day(min(ingestion_date))) AS INTEGER) AS days_in_month
FROM s GROUP BY ALL
"""

MISSING_SNAPSHOTS_SQL = """
WITH bounds AS (SELECT min(ingestion_date) AS lo, max(ingestion_date) AS hi FROM bronze_observations),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS run_day FROM bounds),
grid AS (SELECT DISTINCT c.variable, d.run_day FROM series_catalog c, days d),
miss AS (
    SELECT g.* FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM bronze_observations b WHERE b.variable = g.variable AND b.ingestion_date = g.run_day)
), runs AS (
    SELECT *, run_day - CAST(row_number() OVER (PARTITION BY variable ORDER BY run_day) AS INTEGER) AS grp FROM miss
)
SELECT variable, run_day, CAST(count(*) OVER (PARTITION BY variable, grp) AS INTEGER) AS gap_days FROM runs
"""

_QUOTE_RECORDS = """
    SELECT q.response_id, q.feed, q.fetched_at, json_extract_string(rec, '$.fecha') AS fecha,
           CASE WHEN isnan(TRY_CAST(trim(json_extract_string(rec, '$.compra')) AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(trim(json_extract_string(rec, '$.compra')) AS DOUBLE) END AS compra,
           CASE WHEN isnan(TRY_CAST(trim(json_extract_string(rec, '$.venta')) AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(trim(json_extract_string(rec, '$.venta')) AS DOUBLE) END AS venta
    FROM (
        SELECT response_id, feed, fetched_at, CAST(json_extract(body, '$[*]') AS JSON[]) AS recs
        FROM quote_responses WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    ) q, unnest(q.recs) AS t(rec)
    WHERE json_type(rec) = 'OBJECT'
"""

QUOTE_SIDE_ANOMALIES_SQL = f"""
WITH r AS ({_QUOTE_RECORDS}),
f AS (SELECT *, compra IS NULL OR venta IS NULL OR compra > venta AS bad FROM r)
SELECT feed, fecha, count(*) AS n_records, count(*) FILTER (WHERE compra IS NULL) AS missing_buy,
       count(*) FILTER (WHERE venta IS NULL) AS missing_sell,
       count(*) FILTER (WHERE compra > venta) AS inverted,
       count(DISTINCT response_id) FILTER (WHERE bad) AS n_responses
FROM f GROUP BY feed, fecha HAVING count(*) FILTER (WHERE bad) > 0
"""

QUOTE_FEED_SPREAD_SQL = f"""
WITH r AS (
    SELECT *, {_VALID_DATE.replace('date', 'fecha').replace("'%Y-%m-%d'", "'%Y-%m-%d'")} AS d
    FROM ({_QUOTE_RECORDS}) WHERE compra IS NOT NULL AND venta IS NOT NULL
), b AS (
    SELECT feed, d AS date, arg_max((compra, venta), (fetched_at, response_id, venta, compra)) AS q
    FROM r WHERE d IS NOT NULL GROUP BY feed, d
)
SELECT feed, date, q[1] AS compra, q[2] AS venta, q[2] - q[1] AS spread,
       (q[2] - q[1]) / NULLIF((q[1] + q[2]) / 2, 0) AS rel_spread
FROM b
"""
