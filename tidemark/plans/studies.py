"""Studies on the stored series: what moves around, ahead of and beside the exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import safe_div
from tidemark.functions.dates import month_start
from tidemark.functions.numbers import pct_change
from tidemark.operators import series as ops
from tidemark.operators.align import align_wide
from tidemark.operators.dedup import LATEST_OBSERVATION_SQL, latest_observation
from tidemark.operators.fill import forward_fill
from tidemark.operators.indicators import gold_indicators
from tidemark.plans.conform import SILVER_SQL, silver_from_tables
from tidemark.plans.indicators import GOLD_SQL
from tidemark.plans.series import CUMULATIVE_INFLATION_INDEX_SQL, MONTHLY_RESAMPLE_SQL, monthly_resample
from tidemark.sources import tables
from tidemark.sources.sinks import materialize

#: Columns of the event study and the silver series that they follow.
FOLLOWED = {"official": "dolar_oficial", "blue": "dolar_blue", "reserves": "reservas", "money": "base_monetaria"}


def event_windows(silver: DataFrame, threshold: float, rows_before: int, rows_after: int) -> DataFrame:
    """Silver rows around each jump of the official rate, each series relative to the row just before the jump.

    An event is a row on which the official rate rose by ``threshold`` or more.  Rows are
    numbered once, and every event asks for the numbers around its own, so windows may
    overlap and each stays whole.
    """
    numbered = gold_indicators(silver, drop_incomplete=False).withColumn("at", F.row_number().over(Window.orderBy("date")))
    numbered = numbered.select("at", "date", "brecha", "variacion24hs_oficial", *FOLLOWED.values())
    before = Window.orderBy("at")
    bases = [F.lag(c).over(before).alias(f"base_{name}") for name, c in FOLLOWED.items()]
    events = numbered.select(F.col("date").alias("event_date"), "at", "variacion24hs_oficial", *bases).where(F.col("variacion24hs_oficial") >= threshold)
    offsets = F.explode(F.sequence(F.lit(-rows_before), F.lit(rows_after))).alias("row_offset")
    wanted = events.select("*", offsets).withColumn("at", F.col("at") + F.col("row_offset")).drop("variacion24hs_oficial")
    relative = [safe_div(c, f"base_{name}").alias(name) for name, c in FOLLOWED.items()]
    return wanted.join(numbered, "at").select("event_date", "row_offset", "date", *relative, "brecha")


def devaluation_event_study(spark: SparkSession, tables_dir: str, threshold: float = 0.05, rows_before: int = 10, rows_after: int = 30) -> DataFrame:
    """How the rates, the gap, reserves and the monetary base moved around each jump of the official rate."""
    return event_windows(materialize(silver_from_tables(spark, tables_dir)), threshold, rows_before, rows_after)


def lead_correlations(monthly: DataFrame, target: str, max_lead: int, min_pairs: int) -> DataFrame:
    """Correlation of each series' monthly changes with those of ``target`` 0 to ``max_lead`` months later.

    Each change is offered to the months it may lead, and one aggregation sums up all series and
    leads.  ``corr`` is NULL with fewer than ``min_pairs`` pairs or a side that never varies.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(max_lead))).alias("lead")
    offered = monthly.where(F.col("variable") != target).select("variable", "month", F.col("mom_change").alias("x"), later)
    # The target has one row per calendar month.
    followed = F.broadcast(monthly.where(F.col("variable") == target).select(F.col("month").alias("then"), F.col("mom_change").alias("y")))
    pairs = offered.withColumn("then", F.expr("cast(add_months(month, lead) as date)")).join(followed, "then", "left")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    sums = pairs.groupBy("variable", "lead").agg(
        F.count(x).alias("n_pairs"),
        F.covar_pop(x, y).alias("together"),
        (F.stddev_pop(x) * F.stddev_pop(y)).alias("apart"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varied"),
    )
    corr = F.when((F.col("n_pairs") >= min_pairs) & F.col("varied"), safe_div("together", "apart"))
    found = sums.select("variable", "lead", "n_pairs", corr.alias("corr"))
    closest = Window.partitionBy("variable").orderBy(F.abs("corr").desc_nulls_last(), "lead")
    return found.select("*", (F.col("corr").isNotNull() & (F.row_number().over(closest) == 1)).alias("best"))


def leading_indicators(spark: SparkSession, tables_dir: str, target: str = "dolar_blue", max_lead: int = 6, min_pairs: int = 12) -> DataFrame:
    """For every series, how closely its monthly changes go ahead of the parallel rate's."""
    return lead_correlations(materialize(monthly_resample(spark, tables_dir)), target, max_lead, min_pairs)


def monthly_macro_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: devaluation, parallel rate, money emission, reserves, inflation and the exchange-rate gap.

    Changes compare the last silver rows of neighbouring calendar months.  Inflation counts
    only if it was published for a date of the month itself.
    """
    silver = materialize(silver_from_tables(spark, tables_dir))
    last = silver.groupBy(month_start("date").alias("month")).agg(*[F.max_by(c, "date").alias(c) for c in FOLLOWED.values()])
    ordered = Window.orderBy("month")
    follows = F.lag("month").over(ordered) == F.add_months("month", -1)
    names = {"devaluation": "dolar_oficial", "blue_change": "dolar_blue", "emission": "base_monetaria", "reserves_change": "reservas"}
    changes = last.select("month", *[F.when(follows, pct_change(c, F.lag(c).over(ordered))).alias(name) for name, c in names.items()])

    published = latest_observation(tables.read_bronze(spark, tables_dir).where("variable = 'inflacion'"))
    inflation = ops.observed(published).groupBy(month_start("date").alias("month")).agg((F.max_by("value", "date") / 100).alias("inflation"))
    gaps = gold_indicators(silver).groupBy(month_start("date").alias("month")).agg(
        F.avg("brecha").alias("brecha_mean"), F.max("brecha").alias("brecha_max"), F.max_by("brecha", "date").alias("brecha_end")
    )
    real = safe_div(1 + F.col("devaluation"), 1 + F.col("inflation")) - 1
    return changes.join(inflation, "month", "left").join(gaps, "month", "left").select(
        "month", *names, "inflation", real.alias("real_devaluation"), "brecha_mean", "brecha_max", "brecha_end"
    )


#: Units of series held in pesos, in any case and with any space around.
PESOS = r"(?i)^\s*(millones de )?ARS\s*$"


def restate_peso_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every peso series in dollars at both rates and in pesos of the last month with known inflation.

    Each rate and the price index count from their latest date on or before the row's.
    They are filled once on the dates that any row has, one row per calendar day, and joined by date.
    """
    catalog = tables.read_catalog(spark, tables_dir).where(F.col("unit").rlike(PESOS)).select("variable").distinct()
    known = materialize(ops.observed(latest_observation(tables.read_bronze(spark, tables_dir))))
    pesos = known.join(catalog, "variable", "left_semi")
    index = ops.running_index(known.where("variable = 'inflacion'")).select(F.lit("index").alias("variable"), "date", F.col("index").alias("value"))
    rates = known.where("variable in ('dolar_oficial', 'dolar_blue')").unionByName(index)
    dates = pesos.select(F.lit("dates").alias("variable"), "date", F.lit(None).cast("double").alias("value")).distinct()
    names = ["dolar_oficial", "dolar_blue", "index"]
    axis = forward_fill(align_wide(rates.unionByName(dates), [*names, "dates"]), names)
    axis = axis.withColumn("last", F.last("index", ignorenulls=True).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return pesos.join(axis, "date").select(
        "variable",
        "date",
        "value",
        safe_div("value", "dolar_oficial").alias("usd_official"),
        safe_div("value", "dolar_blue").alias("usd_blue"),
        safe_div(F.col("value") * F.col("last"), "index").alias("constant_pesos"),
    )


DEVALUATION_EVENT_STUDY_SQL = f"""
WITH s AS (
    SELECT *, row_number() OVER w AS at, (dolar_blue - dolar_oficial) / NULLIF(dolar_oficial, 0) AS brecha,
           lag(dolar_oficial) OVER w AS b1, lag(dolar_blue) OVER w AS b2, lag(reservas) OVER w AS b3, lag(base_monetaria) OVER w AS b4
    FROM ({SILVER_SQL}) WINDOW w AS (ORDER BY date)
)
SELECT e.date AS event_date, CAST(r.at - e.at AS INTEGER) AS row_offset, r.date, r.dolar_oficial / NULLIF(e.b1, 0) AS official,
       r.dolar_blue / NULLIF(e.b2, 0) AS blue, r.reservas / NULLIF(e.b3, 0) AS reserves, r.base_monetaria / NULLIF(e.b4, 0) AS money, r.brecha
FROM s e JOIN s r ON r.at BETWEEN e.at - 10 AND e.at + 30
WHERE (e.dolar_oficial - e.b1) / NULLIF(e.b1, 0) >= 0.05
"""

LEADING_INDICATORS_SQL = f"""
WITH m AS ({MONTHLY_RESAMPLE_SQL}),
p AS (
    SELECT a.variable, l.lead, a.mom_change AS x, t.mom_change AS y
    FROM m a CROSS JOIN range(7) l(lead)
    LEFT JOIN m t ON t.variable = 'dolar_blue' AND t.month = a.month + to_months(CAST(l.lead AS INTEGER))
    WHERE a.variable <> 'dolar_blue'
), c AS (
    SELECT variable, CAST(lead AS INTEGER) AS lead, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
           CASE WHEN min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL)
                 AND min(y) FILTER (WHERE x IS NOT NULL) < max(y) FILTER (WHERE x IS NOT NULL) THEN corr(x, y) END AS corr
    FROM p GROUP BY ALL
), d AS (SELECT variable, lead, n_pairs, CASE WHEN n_pairs >= 12 THEN corr END AS corr FROM c)
SELECT *, corr IS NOT NULL AND row_number() OVER (PARTITION BY variable ORDER BY abs(corr) DESC NULLS LAST, lead) = 1 AS best FROM d
"""

MONTHLY_MACRO_REPORT_SQL = f"""
WITH l AS (
    SELECT date_trunc('month', date)::DATE AS month, arg_max_null(dolar_oficial, date) AS o, arg_max_null(dolar_blue, date) AS b,
           arg_max_null(base_monetaria, date) AS e, arg_max_null(reservas, date) AS r
    FROM ({SILVER_SQL}) GROUP BY 1
), i AS (SELECT month, last_value / 100 AS inflation FROM ({MONTHLY_RESAMPLE_SQL}) WHERE variable = 'inflacion'),
g AS (
    SELECT date_trunc('month', date)::DATE AS month, avg(brecha) AS brecha_mean, max(brecha) AS brecha_max, arg_max_null(brecha, date) AS brecha_end
    FROM ({GOLD_SQL}) GROUP BY 1
), c AS (
    SELECT l.month, (l.o - p.o) / NULLIF(p.o, 0) AS devaluation, (l.b - p.b) / NULLIF(p.b, 0) AS blue_change,
           (l.e - p.e) / NULLIF(p.e, 0) AS emission, (l.r - p.r) / NULLIF(p.r, 0) AS reserves_change
    FROM l LEFT JOIN l p ON p.month = l.month - INTERVAL 1 MONTH
)
SELECT c.*, i.inflation, (1 + devaluation) / NULLIF(1 + inflation, 0) - 1 AS real_devaluation, brecha_mean, brecha_max, brecha_end
FROM c LEFT JOIN i USING (month) LEFT JOIN g USING (month)
"""

RESTATE_PESO_SERIES_SQL = rf"""
WITH obs AS (SELECT variable, date, value FROM ({LATEST_OBSERVATION_SQL}) WHERE value IS NOT NULL),
i AS (SELECT date, index, last_value(index) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last FROM ({CUMULATIVE_INFLATION_INDEX_SQL})),
o AS (SELECT date, value AS o FROM obs WHERE variable = 'dolar_oficial'),
b AS (SELECT date, value AS b FROM obs WHERE variable = 'dolar_blue'),
p AS (SELECT * FROM obs WHERE variable IN (SELECT variable FROM series_catalog WHERE regexp_full_match(unit, '(?i)\s*(millones de )?ARS\s*')))
SELECT p.variable, p.date, p.value, p.value / NULLIF(o.o, 0) AS usd_official, p.value / NULLIF(b.b, 0) AS usd_blue,
       p.value * i.last / NULLIF(i.index, 0) AS constant_pesos
FROM p ASOF LEFT JOIN o ON p.date >= o.date ASOF LEFT JOIN b ON p.date >= b.date ASOF LEFT JOIN i ON p.date >= i.date
"""
