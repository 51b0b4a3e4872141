"""Series reports: each reads the stored tables and returns one DataFrame.

All of them start from the deduplicated long table (newest snapshot wins per
series and date) and work per series, so they cover every series in bronze at
once rather than the five of the standard wide table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import clean_double, iso_date, safe_div
from tidemark.operators import series as ops
from tidemark.operators.align import align_long_filled, align_wide
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, latest_observation
from tidemark.operators.fill import forward_fill
from tidemark.sources import tables
from tidemark.sources.sinks import materialize


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observation(tables.read_bronze(spark, tables_dir))


def _dedup_of(spark: SparkSession, tables_dir: str, variables: list[str]) -> DataFrame:
    bronze = tables.read_bronze(spark, tables_dir).where(F.col("variable").isin(variables))
    return latest_observation(bronze)


def dedup_latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series and date: the value of the newest snapshot holding it."""
    return _dedup(spark, tables_dir)


def forward_fill_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' NULL gaps filled from its own earlier dates, with the source date."""
    return ops.fill_by_series(_dedup(spark, tables_dir))


def pct_change_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-over-row change of every series over its deduplicated, filled history."""
    return ops.change_by_series(ops.fill_by_series(_dedup(spark, tables_dir)))


def rolling_stats_by_series(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    """``n``-row rolling mean, sample deviation and count of every filled series."""
    return ops.rolling_stats(ops.fill_by_series(_dedup(spark, tables_dir)), n)


def weekly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly open, high, low, close, mean and count of every series."""
    return ops.weekly_ohlc(ops.observed(_dedup(spark, tables_dir)))


def monthly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month resample of every series with the month-over-month change."""
    return ops.monthly_resample(ops.observed(_dedup(spark, tables_dir)))


def yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of every series against the value known a year earlier."""
    return ops.yoy_change(ops.observed(_dedup(spark, tables_dir)))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst drawdown of every series with its peak and trough dates."""
    return ops.max_drawdown(ops.observed(_dedup(spark, tables_dir)))


def linear_trend_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend per series against days since 1970-01-01."""
    return ops.linear_trend(ops.observed(_dedup(spark, tables_dir)))


def ewma_volatility(spark: SparkSession, tables_dir: str, lam: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of every series' changes."""
    return ops.ewma_volatility(pct_change_by_series(spark, tables_dir), lam)


def change_outliers(spark: SparkSession, tables_dir: str, k: float = 4.0, n: int = 30) -> DataFrame:
    """Changes far outside the recent behaviour of their series, for review."""
    return ops.change_outliers(pct_change_by_series(spark, tables_dir), k, n)


def top_movers_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per date the ``k`` series with the largest absolute change."""
    return ops.top_movers(pct_change_by_series(spark, tables_dir), k).select(
        "date", F.col("rank").cast("int").alias("rank"), "variable", "change"
    )


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of every series' changes."""
    return ops.change_quantiles(pct_change_by_series(spark, tables_dir))


def approx_distinct_dates(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct valid dates and distinct values per series, exact row count.

    HyperLogLog sketches are merged across partitions, so a series holding a
    large share of bronze is counted without shuffling its rows together.
    """
    b = tables.read_bronze(spark, tables_dir)
    return b.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(iso_date("date"), rsd).alias("distinct_dates"),
        F.approx_count_distinct(clean_double("value"), rsd).alias("distinct_values"),
    )


def aligned_filled_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series forward-filled on the union of all series' dates, in long form."""
    return align_long_filled(_dedup(spark, tables_dir))


def rate_gap(dedup: DataFrame, base: str, other: str) -> DataFrame:
    """Two series aligned on the dates either has, filled, with gap and spread."""
    wide = forward_fill(align_wide(dedup, [base, other]), [base, other])
    b, o = F.col(base), F.col(other)
    return wide.where(b.isNotNull() & o.isNotNull()).select(
        "date",
        b.alias("base_value"),
        o.alias("other_value"),
        safe_div(o - b, b).alias("gap"),
        (o - b).alias("spread"),
    )


def rate_gap_spread(spark: SparkSession, tables_dir: str, base: str = "dolar_oficial",
                    other: str = "dolar_blue") -> DataFrame:
    """Relative gap and signed spread between two series on their aligned, filled dates."""
    return rate_gap(_dedup_of(spark, tables_dir, [base, other]), base, other)


def _quote_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_catalog(spark, tables_dir).where(F.col("source") == "quote").select("variable")


def parallel_gaps_all_feeds(spark: SparkSession, tables_dir: str, official: str = "dolar_oficial") -> DataFrame:
    """Gap and spread of every quote feed against the official rate, each on its own axis.

    Each feed is aligned with the official rate on the dates either of the two
    has.  The feed names come from the catalog (configuration, a handful of
    rows); every official row is emitted once per feed with ``explode``, since
    the output holds the official dates once per feed anyway.  The fill then
    runs per feed.
    """
    feed_names = [
        r["variable"]
        for r in _quote_feeds(spark, tables_dir).where(F.col("variable") != official).collect()
    ]
    if not feed_names:
        return spark.createDataFrame(
            [], "variable string, date date, official double, quote double, gap double, spread double"
        )
    dedup = materialize(_dedup_of(spark, tables_dir, [official, *feed_names]).select("variable", "date", "value"))
    quotes = dedup.where(F.col("variable").isin(feed_names)).select(
        "variable", "date", F.col("value").alias("quote"), F.lit(None).cast("double").alias("official")
    )
    base = dedup.where(F.col("variable") == official).select(
        F.explode(F.array(*[F.lit(n) for n in feed_names])).alias("variable"),
        "date",
        F.lit(None).cast("double").alias("quote"),
        F.col("value").alias("official"),
    )
    merged = quotes.unionByName(base).groupBy("variable", "date").agg(
        F.max("quote").alias("quote"), F.max("official").alias("official")
    )
    filled = forward_fill(merged, ["quote", "official"], keys=["variable"])
    o, q = F.col("official"), F.col("quote")
    return filled.where(o.isNotNull() & q.isNotNull()).select(
        "variable", "date", "official", "quote", safe_div(q - o, o).alias("gap"), (q - o).alias("spread")
    )


def asof_official_for_quotes(spark: SparkSession, tables_dir: str, official: str = "dolar_oficial") -> DataFrame:
    """Every quote-feed observation with the latest official rate on or before its date.

    The as-of lookup runs once per distinct date on the shared calendar (at most
    one row per day), then joins back to the quote rows on the date.
    """
    feeds = _quote_feeds(spark, tables_dir)
    names = feeds.select("variable").union(spark.createDataFrame([(official,)], "variable string"))
    bronze = tables.read_bronze(spark, tables_dir).join(names, "variable", "left_semi")
    dedup = materialize(ops.observed(latest_observation(bronze)))
    quotes = dedup.join(feeds, "variable", "left_semi")
    off = dedup.where(F.col("variable") == official).select(
        F.col("date").alias("ref_date"), F.col("value").alias("ref_value")
    )
    probe_dates = quotes.select("date").distinct()
    found = ops.asof_lookup(probe_dates, off, "date")
    return quotes.join(found, "date").select(
        "variable",
        "date",
        "value",
        F.col("ref_date").alias("official_date"),
        F.col("ref_value").alias("official"),
        safe_div(F.col("value"), F.col("ref_value")).alias("ratio"),
    )


def cumulative_inflation_index(spark: SparkSession, tables_dir: str, series: str = "inflacion") -> DataFrame:
    """Monthly inflation chained into a price index, base 100 at its first month."""
    obs = ops.observed(_dedup_of(spark, tables_dir, [series]))
    return ops.running_index(obs)


def real_official_rate(spark: SparkSession, tables_dir: str, official: str = "dolar_oficial",
                       inflation: str = "inflacion") -> DataFrame:
    """Official rate deflated by the cumulative inflation index known on each date."""
    dedup = materialize(ops.observed(_dedup_of(spark, tables_dir, [official, inflation])))
    index = ops.running_index(dedup.where(F.col("variable") == inflation))
    rate = dedup.where(F.col("variable") == official).select("date", "value")
    found = ops.asof_lookup(
        rate, index.select(F.col("date").alias("ref_date"), F.col("index").alias("ref_value")), "date"
    )
    return found.select(
        "date",
        "value",
        F.col("ref_date").alias("index_date"),
        F.col("ref_value").alias("index"),
        safe_div(F.col("value") * F.lit(100.0), F.col("ref_value")).alias("real_rate"),
    )


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per series in bronze or the catalog: span, counts and value range."""
    bronze = tables.read_bronze(spark, tables_dir)
    catalog = tables.read_catalog(spark, tables_dir).select("variable", "source", "frequency")
    stats = latest_observation(bronze).groupBy("variable").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("date"))).alias("last_value"),
    )
    names = bronze.select("variable").distinct().unionByName(catalog.select("variable")).distinct()
    return names.join(catalog, "variable", "left").join(stats, "variable", "left").select(
        "variable",
        "source",
        "frequency",
        "first_date",
        "last_date",
        F.coalesce("n_dates", F.lit(0)).alias("n_dates"),
        F.coalesce("n_null", F.lit(0)).alias("n_null"),
        "min_value",
        "max_value",
        "mean_value",
        "last_value",
    )


def series_freshness(spark: SparkSession, tables_dir: str, today=None, stale_after_days: int = 3) -> DataFrame:
    """Per catalog series: newest snapshot and observation, their ages and a stale flag.

    ``today`` defaults to the newest ingestion date in bronze.
    """
    bronze = tables.read_bronze(spark, tables_dir)
    catalog = tables.read_catalog(spark, tables_dir).select("variable")
    d, v = iso_date("date"), clean_double("value")
    last = bronze.groupBy("variable").agg(
        F.max("ingestion_date").alias("last_snapshot"),
        F.max(F.when(v.isNotNull(), d)).alias("last_observation"),
    )
    if today is None:
        today_col = F.max("last_snapshot").over(Window.partitionBy())
    else:
        today_col = F.lit(today).cast("date")
    out = last.select("variable", "last_snapshot", "last_observation", today_col.alias("_today"))
    out = catalog.join(out, "variable", "left").select(
        "variable",
        "last_snapshot",
        "last_observation",
        F.coalesce("_today", F.first("_today", ignorenulls=True).over(Window.partitionBy())).alias("_today"),
    )
    snap_age = F.datediff("_today", "last_snapshot")
    obs_age = F.datediff("_today", "last_observation")
    return out.select(
        "variable",
        "last_snapshot",
        "last_observation",
        snap_age.alias("snapshot_age_days"),
        obs_age.alias("observation_age_days"),
        (snap_age.isNull() | (snap_age > stale_after_days)).alias("stale"),
    )


# DuckDB statements of the reports above, over the tables registered as views
# under their names.  Each builds on the deduplication statement.
_DEDUP = f"dedup AS ({LATEST_OBSERVATION_SQL})"
_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

FORWARD_FILL_BY_SERIES_SQL = f"""
WITH {_DEDUP}
SELECT variable, date,
       last_value(value IGNORE NULLS) OVER w AS value,
       last_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) OVER w AS filled_from
FROM dedup
WINDOW w AS (PARTITION BY variable ORDER BY date {_RUNNING})
"""

PCT_CHANGE_BY_SERIES_SQL = f"""
WITH f AS ({FORWARD_FILL_BY_SERIES_SQL}),
p AS (SELECT variable, date, value, lag(value) OVER (PARTITION BY variable ORDER BY date) AS prev FROM f)
SELECT variable, date, value, prev, (value - prev) / NULLIF(prev, 0) AS change FROM p
"""

ROLLING_STATS_BY_SERIES_SQL = f"""
WITH f AS ({FORWARD_FILL_BY_SERIES_SQL})
SELECT variable, date, value,
       avg(value) OVER w AS mean_n,
       stddev_samp(value) OVER w AS stddev_n,
       CAST(count(value) OVER w AS INTEGER) AS count_n
FROM f
WINDOW w AS (PARTITION BY variable ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

_OBSERVED = f"WITH {_DEDUP}, obs AS (SELECT variable, date, value FROM dedup WHERE value IS NOT NULL)"

WEEKLY_OHLC_SQL = f"""
{_OBSERVED}
SELECT variable, CAST(date_trunc('week', date) AS DATE) AS week_start,
       arg_min(value, date) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, date) AS close, avg(value) AS mean, count(*) AS n_obs
FROM obs GROUP BY ALL
"""

MONTHLY_RESAMPLE_SQL = f"""
{_OBSERVED},
m AS (
    SELECT variable, CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max(value, date) AS last_value, avg(value) AS mean_value, count(*) AS n_obs
    FROM obs GROUP BY ALL
)
SELECT a.variable, a.month, a.last_value, a.mean_value, a.n_obs,
       (a.last_value - b.last_value) / NULLIF(b.last_value, 0) AS mom_change
FROM m a LEFT JOIN m b
  ON a.variable = b.variable AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

YOY_CHANGE_SQL = f"""
{_OBSERVED}
SELECT o.variable, o.date, o.value, r.date AS ref_date, r.value AS ref_value,
       (o.value - r.value) / NULLIF(r.value, 0) AS yoy
FROM obs o ASOF LEFT JOIN obs r
  ON o.variable = r.variable AND CAST(o.date - INTERVAL 1 YEAR AS DATE) >= r.date
"""

MAX_DRAWDOWN_SQL = f"""
{_OBSERVED},
run AS (
    SELECT variable, date, value,
           max(value) OVER (PARTITION BY variable ORDER BY date {_RUNNING}) AS peak
    FROM obs
), dd AS (
    SELECT variable, date, peak,
           CASE WHEN peak > 0 THEN (value - peak) / peak END AS drawdown
    FROM run
), worst AS (
    SELECT variable, count(*) AS n_obs,
           arg_min(date, (drawdown, date)) FILTER (WHERE drawdown IS NOT NULL) AS trough_date,
           min(drawdown) AS max_drawdown
    FROM dd GROUP BY variable
)
SELECT w.variable, w.max_drawdown,
       (SELECT min(o.date) FROM obs o
         WHERE o.variable = w.variable AND o.date <= w.trough_date
           AND o.value = (SELECT d.peak FROM dd d WHERE d.variable = w.variable AND d.date = w.trough_date)
       ) AS peak_date,
       w.trough_date, w.n_obs
FROM worst w
"""

LINEAR_TREND_BY_SERIES_SQL = f"""
{_OBSERVED},
t AS (SELECT variable, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x, value AS y FROM obs)
SELECT variable,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope_per_day,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND max(y) <> min(y) THEN regr_r2(y, x) END AS r2,
       count(*) AS n_obs
FROM t GROUP BY variable
"""

CHANGE_OUTLIERS_SQL = f"""
WITH c AS ({PCT_CHANGE_BY_SERIES_SQL}),
s AS (
    SELECT variable, date, change,
           avg(change) OVER w AS m, stddev_samp(change) OVER w AS s, count(change) OVER w AS n
    FROM c
    WINDOW w AS (PARTITION BY variable ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT variable, date, change, m, s, (change - m) / s AS z
FROM s WHERE change IS NOT NULL AND n >= 10 AND s > 0 AND abs((change - m) / s) > 4
"""

TOP_MOVERS_PER_DAY_SQL = f"""
WITH c AS ({PCT_CHANGE_BY_SERIES_SQL}),
r AS (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(change) DESC, variable ASC) AS INTEGER) AS rank,
           variable, change
    FROM c WHERE change IS NOT NULL
)
SELECT * FROM r WHERE rank <= 5
"""

ALIGNED_FILLED_LONG_SQL = f"""
WITH {_DEDUP},
axis AS (SELECT DISTINCT date FROM dedup),
firsts AS (SELECT variable, min(date) AS first_date FROM dedup GROUP BY variable),
grid AS (SELECT f.variable, a.date FROM firsts f JOIN axis a ON a.date >= f.first_date),
j AS (SELECT g.variable, g.date, d.value FROM grid g LEFT JOIN dedup d USING (variable, date))
SELECT variable, date,
       last_value(value IGNORE NULLS) OVER (PARTITION BY variable ORDER BY date {_RUNNING}) AS value,
       value IS NOT NULL AS observed
FROM j
"""

RATE_GAP_SPREAD_SQL = f"""
WITH {_DEDUP},
w AS (
    SELECT date,
           max(value) FILTER (WHERE variable = 'dolar_oficial') AS b,
           max(value) FILTER (WHERE variable = 'dolar_blue') AS o
    FROM dedup WHERE variable IN ('dolar_oficial', 'dolar_blue') GROUP BY date
), f AS (
    SELECT date,
           last_value(b IGNORE NULLS) OVER (ORDER BY date {_RUNNING}) AS b,
           last_value(o IGNORE NULLS) OVER (ORDER BY date {_RUNNING}) AS o
    FROM w
)
SELECT date, b AS base_value, o AS other_value, (o - b) / NULLIF(b, 0) AS gap, o - b AS spread
FROM f WHERE b IS NOT NULL AND o IS NOT NULL
"""

PARALLEL_GAPS_ALL_FEEDS_SQL = f"""
WITH {_DEDUP},
feeds AS (SELECT variable FROM series_catalog WHERE source = 'quote' AND variable <> 'dolar_oficial'),
q AS (SELECT d.variable, d.date, d.value FROM dedup d JOIN feeds USING (variable)),
o AS (SELECT date, value FROM dedup WHERE variable = 'dolar_oficial'),
axis AS (
    SELECT variable, date FROM q
    UNION SELECT f.variable, o.date FROM feeds f, o
), j AS (
    SELECT a.variable, a.date, q.value AS quote, o.value AS official
    FROM axis a LEFT JOIN q USING (variable, date) LEFT JOIN o ON o.date = a.date
), f AS (
    SELECT variable, date,
           last_value(official IGNORE NULLS) OVER w AS official,
           last_value(quote IGNORE NULLS) OVER w AS quote
    FROM j WINDOW w AS (PARTITION BY variable ORDER BY date {_RUNNING})
)
SELECT variable, date, official, quote, (quote - official) / NULLIF(official, 0) AS gap, quote - official AS spread
FROM f WHERE official IS NOT NULL AND quote IS NOT NULL
"""

ASOF_OFFICIAL_FOR_QUOTES_SQL = f"""
{_OBSERVED},
q AS (SELECT o.* FROM obs o JOIN series_catalog c ON c.variable = o.variable AND c.source = 'quote'),
off AS (SELECT date, value FROM obs WHERE variable = 'dolar_oficial')
SELECT q.variable, q.date, q.value, off.date AS official_date, off.value AS official,
       q.value / NULLIF(off.value, 0) AS ratio
FROM q ASOF LEFT JOIN off ON q.date >= off.date
"""

CUMULATIVE_INFLATION_INDEX_SQL = f"""
{_OBSERVED},
i AS (
    SELECT date, value AS monthly_pct,
           100 * product(1 + value / 100) OVER (ORDER BY date {_RUNNING}) AS index
    FROM obs WHERE variable = 'inflacion'
)
SELECT date, monthly_pct, index, index - 100 AS cumulative_pct FROM i
"""

REAL_OFFICIAL_RATE_SQL = f"""
WITH idx AS ({CUMULATIVE_INFLATION_INDEX_SQL}),
{_DEDUP},
off AS (SELECT date, value FROM dedup WHERE variable = 'dolar_oficial' AND value IS NOT NULL)
SELECT off.date, off.value, idx.date AS index_date, idx.index,
       off.value * 100 / NULLIF(idx.index, 0) AS real_rate
FROM off ASOF LEFT JOIN idx ON off.date >= idx.date
"""

SERIES_SUMMARY_SQL = f"""
WITH {_DEDUP},
names AS (SELECT variable FROM bronze_observations UNION SELECT variable FROM series_catalog),
s AS (
    SELECT variable, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates,
           count(*) FILTER (WHERE value IS NULL) AS n_null,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS last_value
    FROM dedup GROUP BY variable
)
SELECT n.variable, c.source, c.frequency, s.first_date, s.last_date,
       coalesce(s.n_dates, 0) AS n_dates, coalesce(s.n_null, 0) AS n_null,
       s.min_value, s.max_value, s.mean_value, s.last_value
FROM names n LEFT JOIN series_catalog c USING (variable) LEFT JOIN s USING (variable)
"""

SERIES_FRESHNESS_SQL = """
WITH b AS (
    SELECT variable, ingestion_date,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS v
    FROM bronze_observations
), last AS (
    SELECT variable, max(ingestion_date) AS last_snapshot, max(d) FILTER (WHERE v IS NOT NULL) AS last_observation
    FROM b GROUP BY variable
), t AS (SELECT max(ingestion_date) AS today FROM bronze_observations)
SELECT c.variable, l.last_snapshot, l.last_observation,
       CAST(t.today - l.last_snapshot AS INTEGER) AS snapshot_age_days,
       CAST(t.today - l.last_observation AS INTEGER) AS observation_age_days,
       (l.last_snapshot IS NULL OR t.today - l.last_snapshot > 3) AS stale
FROM series_catalog c LEFT JOIN last l USING (variable), t
"""
