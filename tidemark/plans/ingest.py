"""Ingest job: landed responses -> bronze snapshot rows, and reports on the landings.

A run day's snapshot of a series is defined by one payload: among the usable
payloads landed for that (series, run day) that hold at least one record in
the requested date range, the latest landed one (``fetched_at``, then the
larger ``response_id``).  Its in-range records become bronze rows
``date, value, variable, ingestion_date``, repeats kept.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import utc_day
from tidemark.sources import tables
from tidemark.sources.responses import (
    DEFAULT_START,
    count_in_range,
    in_range,
    is_object,
    monetary_payloads,
    monetary_record_texts,
    quote_payloads,
)
from tidemark.sources.sinks import new_output_dir, path_exists, write_snapshot_partitions
from tidemark.sources.tables import BRONZE_COLUMNS, read_partitioned_bronze


def _catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("series_id").isNotNull()).select("series_id", "variable")


def _of_days(responses: DataFrame, run_days: list[str] | None) -> DataFrame:
    """Responses of the given run days, or all; the filter reaches the scan."""
    return responses if run_days is None else responses.where(F.col("run_date").isin([date.fromisoformat(d) for d in run_days]))


def monetary_named(spark: SparkSession, tables_dir: str, run_days: list[str] | None = None) -> DataFrame:
    """Decoded monetary payloads named after their catalog series (``variable`` NULL if unknown)."""
    payloads = monetary_payloads(_of_days(tables.read_monetary_responses(spark, tables_dir), run_days))
    catalog = _catalog_ids(tables.read_catalog(spark, tables_dir))
    return payloads.join(catalog, "series_id", "left")


def quotes_named(spark: SparkSession, tables_dir: str, run_days: list[str] | None = None) -> DataFrame:
    """Decoded quote payloads with ``variable = 'dolar_' + feed``."""
    payloads = quote_payloads(_of_days(tables.read_quote_responses(spark, tables_dir), run_days))
    return payloads.select("*", F.concat(F.lit("dolar_"), F.col("feed")).alias("variable"))


def decode_monetary_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every usable monetary payload, repeated landings included."""
    payloads = monetary_payloads(tables.read_monetary_responses(spark, tables_dir))
    return payloads.where(F.col("reason").isNull()).select(
        "response_id", "series_id", "run_date", F.inline("records")
    )


def decode_quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object record of every quote body that is a JSON array."""
    payloads = quote_payloads(tables.read_quote_responses(spark, tables_dir))
    return payloads.where(F.col("reason").isNull()).select(
        "response_id", "feed", "run_date", F.inline("records")
    )


def quote_mids_in_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Quote records between ``start`` and the run day as parallel-rate observations."""
    recs = quotes_named(spark, tables_dir).where(F.col("reason").isNull()).select(
        "response_id", "variable", "run_date", F.inline("records")
    )
    return recs.where(in_range(F.col("fecha"), start, F.col("run_date"))).select(
        "response_id",
        F.col("fecha").alias("date"),
        F.col("mid").alias("value"),
        "variable",
        F.col("run_date").alias("ingestion_date"),
    )


def catalog_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monetary response with its catalog series name and whether the id is known."""
    responses = tables.read_monetary_responses(spark, tables_dir).select("response_id", "series_id", "run_date")
    catalog = _catalog_ids(tables.read_catalog(spark, tables_dir))
    return responses.join(catalog, "series_id", "left").select(
        "response_id", "series_id", "run_date", "variable", F.col("variable").isNotNull().alias("known")
    )


def payload_reasons(spark: SparkSession, tables_dir: str, run_days: list[str] | None = None) -> DataFrame:
    """Every landed response with the first reason why it can't be used, or NULL."""
    mon = monetary_named(spark, tables_dir, run_days)
    mon_reason = F.coalesce(F.col("reason"), F.when(F.col("variable").isNull(), F.lit("unknown_series")))
    mon = mon.select(
        "response_id", F.lit("monetary").alias("source"), "variable", "run_date", "http_status",
        mon_reason.alias("reason"),
    )
    quo = quotes_named(spark, tables_dir, run_days).select(
        "response_id", F.lit("quote").alias("source"), "variable", "run_date", "http_status", "reason"
    )
    return mon.unionByName(quo)


def decoded_payloads(spark: SparkSession, tables_dir: str, start: str, run_days: list[str] | None = None) -> DataFrame:
    """Every landed response with its reason if it can't be used, its ``records`` (``date, value``) if it can, and whether any is ``in_range``."""
    columns = ["response_id", "source", "variable", "run_date", "fetched_at", "http_status", "reason"]

    def records(value: str):
        # The range is tested on the first record that meets it here, and on single rows once the records are spread.
        inside = F.exists("records", lambda r: in_range(r["fecha"], start, F.col("run_date"))).alias("in_range")
        return F.arrays_zip(F.col("records.fecha").alias("date"), F.col(f"records.{value}").alias("value")).alias("records"), inside

    mon = monetary_named(spark, tables_dir, run_days).withColumns({
        "source": F.lit("monetary"), "reason": F.coalesce("reason", F.when(F.col("variable").isNull(), F.lit("unknown_series"))),
    })
    quo = quotes_named(spark, tables_dir, run_days).withColumn("source", F.lit("quote"))
    return mon.select(*columns, *records("value")).unionByName(quo.select(*columns, *records("mid")))


def chosen_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``chosen``: whether the payload defines its series' snapshot of the run day.  Only keys are compared, no records."""
    usable = F.col("reason").isNull() & F.col("in_range")
    landed = F.struct("fetched_at", "response_id")
    latest = payloads.where(usable).groupBy("variable", "run_date").agg(F.max(landed).alias("latest"))
    found = payloads.join(latest, ["variable", "run_date"], "left")
    return found.withColumn("chosen", F.coalesce(usable & (landed == F.col("latest")), F.lit(False))).drop("latest")


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response that cannot be used, with the first reason that applies."""
    return payload_reasons(spark, tables_dir).where(F.col("reason").isNotNull())


def _usable_with_counts(spark: SparkSession, tables_dir: str, start: str) -> DataFrame:
    """Usable payloads of both feeds with their number of in-range records (metadata only)."""
    mon = monetary_named(spark, tables_dir).where(F.col("reason").isNull() & F.col("variable").isNotNull())
    quo = quotes_named(spark, tables_dir).where(F.col("reason").isNull())
    cols = ["variable", "run_date", "response_id", "fetched_at"]
    n = count_in_range(F.col("records"), start, F.col("run_date")).alias("n_in_range")
    return mon.select(*cols, n).unionByName(quo.select(*cols, n))


def latest_payload_per_run_day(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """The payload that defines each (series, run day) snapshot, and how many competed."""
    cands = _usable_with_counts(spark, tables_dir, start).where(F.col("n_in_range") > 0)
    return cands.groupBy("variable", "run_date").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("_pick"),
        F.count(F.lit(1)).alias("n_landed"),
    ).select(
        "variable",
        "run_date",
        F.col("_pick.response_id").alias("response_id"),
        F.col("_pick.fetched_at").alias("fetched_at"),
        "n_landed",
    )


def snapshot_rows(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                  run_days: list[str] | None = None) -> DataFrame:
    """Bronze rows decoded from the landed responses, plus the ``response_id`` used.

    Only in-range records of usable payloads are expanded; the choice of the
    latest-landed payload per (variable, run day) is a window partitioned by
    exactly those keys, which is also the layout bronze is written in, so the
    whole ingest needs one shuffle of records and none of bodies.
    ``run_days`` restricts the decode to the responses of some run days.
    """
    mon_resp = _of_days(tables.read_monetary_responses(spark, tables_dir), run_days)
    quo_resp = _of_days(tables.read_quote_responses(spark, tables_dir), run_days)
    catalog = _catalog_ids(tables.read_catalog(spark, tables_dir))
    mon = monetary_payloads(mon_resp).where(F.col("reason").isNull()).join(catalog, "series_id")
    mon = mon.select(
        "variable", "run_date", "fetched_at", "response_id",
        F.inline(F.transform("records", lambda r: F.struct(r["fecha"].alias("fecha"), r["value"].alias("value")))),
    )
    quo = quote_payloads(quo_resp).where(F.col("reason").isNull()).select(
        F.concat(F.lit("dolar_"), F.col("feed")).alias("variable"),
        "run_date", "fetched_at", "response_id",
        F.inline(F.transform("records", lambda r: F.struct(r["fecha"].alias("fecha"), r["mid"].alias("value")))),
    )
    recs = mon.unionByName(quo).where(in_range(F.col("fecha"), start, F.col("run_date")))
    w = Window.partitionBy("variable", "run_date")
    landed = F.struct("fetched_at", "response_id")
    return (
        recs.select("*", F.max(landed).over(w).alias("_pick"))
        .where(landed == F.col("_pick"))
        .select(
            F.col("fecha").alias("date"),
            "value",
            "variable",
            F.col("run_date").alias("ingestion_date"),
            "response_id",
        )
    )


def payload_log_path(store: str) -> str:
    """Folder beside a bronze store that lists the responses it was made from."""
    return f"{store.rstrip('/')}_payloads"


def withdrawn_path(store: str) -> str:
    """Folder beside a bronze store with the snapshots taken out of bronze, partitioned like the store."""
    return f"{store.rstrip('/')}_withdrawn"


def without_withdrawn(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """Bronze rows less those of withdrawn snapshots, so that no repeated ingest brings a faulty one back."""
    path = withdrawn_path(store)
    if not path_exists(spark, path):
        return rows
    return rows.join(read_partitioned_bronze(spark, path).select("variable", "ingestion_date").distinct(), ["variable", "ingestion_date"], "left_anti")


def changed_run_days(spark: SparkSession, tables_dir: str, store: str, start: str = DEFAULT_START) -> list[str] | None:
    """Run days with a response that the store's payload log lacks; None if there is no log.

    A response counts as new also when the catalog has named its series
    differently since, or when the log was made for another ``start``.  Only
    ids are read, no bodies; the result has one entry per calendar day at most.
    """
    log = payload_log_path(store)
    if not path_exists(spark, log):
        return None
    catalog = _catalog_ids(tables.read_catalog(spark, tables_dir))
    mon = tables.read_monetary_responses(spark, tables_dir).join(catalog, "series_id", "left")
    quo = tables.read_quote_responses(spark, tables_dir).withColumn("variable", F.concat(F.lit("dolar_"), F.col("feed")))
    landed = mon.select(F.lit("monetary").alias("source"), "response_id", "variable", "run_date").unionByName(
        quo.select(F.lit("quote").alias("source"), "response_id", "variable", "run_date")
    )
    seen = spark.read.parquet(log).where(F.col("start") == start)
    same = [landed[c].eqNullSafe(seen[c]) for c in ("source", "response_id", "variable")]
    new = landed.where(F.col("run_date").isNotNull()).join(seen, same, "left_anti")
    return sorted(str(r[0]) for r in new.select("run_date").distinct().collect())


def ingest(spark: SparkSession, tables_dir: str, store: str, start: str = DEFAULT_START) -> list[str] | None:
    """Write the snapshots of newly landed responses into the partitioned bronze store at ``store``.

    Run days with new responses are decoded anew as a whole, others are not
    read.  Only the (variable, ingestion_date) partitions that receive rows are
    replaced, and a payload with zero in-range records writes nothing.  Each body is
    decoded once, into a staged table that both the rows and the log come from.  The
    payload log beside the store (``<store>_payloads``) lists every response with
    the reason if it was rejected, and whether a snapshot was made from it.  It is written last, so a run that
    stops before that is simply repeated.  Returns the run days decoded, None for all.
    """
    days = changed_run_days(spark, tables_dir, store, start)
    if days != []:
        staged = new_output_dir(spark, "payloads")
        decoded_payloads(spark, tables_dir, start, days).write.parquet(staged)
        payloads = chosen_payloads(spark.read.parquet(staged))
        rows = payloads.where("chosen").select(
            F.inline("records"), "variable", F.col("run_date").alias("ingestion_date")
        ).where(in_range(F.col("date"), start, F.col("ingestion_date")))
        write_snapshot_partitions(without_withdrawn(spark, rows, store).select(*BRONZE_COLUMNS), store)
        log = payloads.drop("records", "in_range", "fetched_at").withColumn("start", F.lit(start))
        log.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "run_date"
        ).parquet(payload_log_path(store))
    return days


def build_bronze(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                 store: str | None = None) -> DataFrame:
    """Run the ingest into a bronze store and return the store's content."""
    store = store or new_output_dir(spark, "bronze")
    ingest(spark, tables_dir, store, start)
    return read_partitioned_bronze(spark, store)


def payload_shape_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable monetary payloads whose shape differs from what the ingest expects.

    Counts, over the first result's records: records with keys other than
    ``fecha`` and ``valor``, records whose ``valor`` is a JSON string, and
    records whose ``valor`` is null or absent.
    """
    ok = monetary_record_texts(tables.read_monetary_responses(spark, tables_dir))

    def extra(rec):
        keys = F.map_keys(F.from_json(rec, "map<string,string>"))
        return F.exists(keys, lambda k: ~k.isin("fecha", "valor"))

    def text_valor(rec):
        v = F.try_variant_get(F.try_parse_json(rec), "$.valor", "variant")
        return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))

    def null_valor(rec):
        return is_object(rec) & F.from_json(rec, "map<string,string>")["valor"].isNull()

    def count(pred):
        return F.size(F.filter("raw_records", pred)).cast("int")

    out = ok.select(
        "response_id",
        F.col("n_results").cast("int").alias("n_results"),
        F.size("raw_records").cast("int").alias("n_records"),
        count(extra).alias("extra_field_records"),
        count(text_valor).alias("text_valor_records"),
        count(null_valor).alias("null_valor_records"),
    )
    drifted = (
        (F.col("n_results") > 1)
        | (F.col("extra_field_records") > 0)
        | (F.col("text_valor_records") > 0)
        | (F.col("null_valor_records") > 0)
    )
    return out.select("*", drifted.alias("drifted"))


def _landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    mon = tables.read_monetary_responses(spark, tables_dir).select(
        "response_id", F.lit("monetary").alias("source"), F.col("series_id").cast("string").alias("series"),
        "run_date", "fetched_at", "body",
    )
    quo = tables.read_quote_responses(spark, tables_dir).select(
        "response_id", F.lit("quote").alias("source"), F.col("feed").alias("series"),
        "run_date", "fetched_at", "body",
    )
    return mon.unionByName(quo)


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and run days with more than one landed response, and whether the copies differ.

    Bodies are compared through their SHA-256 digest and length, so only
    32-byte digests travel through the shuffle instead of whole bodies.
    """
    land = _landings(spark, tables_dir).select(
        "source", "series", "run_date", "fetched_at",
        F.struct(F.sha2("body", 256), F.length("body")).alias("_digest"),
    )
    return land.groupBy("source", "series", "run_date").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("_digest").alias("n_distinct_bodies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).where(F.col("n_responses") >= 2)


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that landed on a UTC calendar day after their run day."""
    land = _landings(spark, tables_dir).select("response_id", "source", "run_date", "fetched_at")
    late = F.datediff(utc_day("fetched_at"), F.col("run_date"))
    return land.select("*", late.cast("int").alias("days_late")).where(F.col("days_late") >= 1)


# DuckDB statements of the ingest queries, decoding with DuckDB's JSON functions.
_MONETARY_CLASSIFIED = """
    SELECT m.*,
           CASE WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(json_extract(body, '$.results')) IS DISTINCT FROM 'ARRAY'
                     OR json_array_length(json_extract(body, '$.results')) = 0 THEN 'no_results'
                WHEN json_type(json_extract(body, '$.results[0].detalle')) IS DISTINCT FROM 'ARRAY' THEN 'no_detalle'
           END AS reason
    FROM monetary_responses m
"""

_MONETARY_RECORDS = f"""
    SELECT a.response_id, a.series_id, a.run_date, a.fetched_at, rec
    FROM (
        SELECT response_id, series_id, run_date, fetched_at,
               CAST(json_extract(body, '$.results[0].detalle[*]') AS JSON[]) AS recs
        FROM ({_MONETARY_CLASSIFIED}) WHERE reason IS NULL
    ) a, unnest(a.recs) AS t(rec)
    WHERE json_type(rec) = 'OBJECT'
"""

_TO_DOUBLE = "CASE WHEN isnan(TRY_CAST(trim({x}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({x}) AS DOUBLE) END"

DECODE_MONETARY_OBSERVATIONS_SQL = f"""
SELECT response_id, series_id, run_date,
       json_extract_string(rec, '$.fecha') AS fecha,
       json_extract_string(rec, '$.valor') AS valor_text,
       {_TO_DOUBLE.format(x="json_extract_string(rec, '$.valor')")} AS value
FROM ({_MONETARY_RECORDS})
"""

_QUOTE_CLASSIFIED = """
    SELECT q.*,
           CASE WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
    FROM quote_responses q
"""

DECODE_QUOTE_RECORDS_SQL = f"""
WITH r AS (
    SELECT a.response_id, a.feed, a.run_date, rec
    FROM (
        SELECT response_id, feed, run_date, CAST(json_extract(body, '$[*]') AS JSON[]) AS recs
        FROM ({_QUOTE_CLASSIFIED}) WHERE reason IS NULL
    ) a, unnest(a.recs) AS t(rec)
    WHERE json_type(rec) = 'OBJECT'
), d AS (
    SELECT response_id, feed, run_date, json_extract_string(rec, '$.fecha') AS fecha,
           {_TO_DOUBLE.format(x="json_extract_string(rec, '$.compra')")} AS compra,
           {_TO_DOUBLE.format(x="json_extract_string(rec, '$.venta')")} AS venta
    FROM r
)
SELECT response_id, feed, run_date, fecha, compra, venta, (compra + venta) / 2 AS mid FROM d
"""

QUOTE_MIDS_IN_RANGE_SQL = f"""
SELECT response_id, fecha AS date, mid AS value, 'dolar_' || feed AS variable, run_date AS ingestion_date
FROM ({DECODE_QUOTE_RECORDS_SQL})
WHERE fecha >= '2022-12-01' AND fecha <= strftime(run_date, '%Y-%m-%d')
"""

CATALOG_LOOKUP_SQL = """
SELECT m.response_id, m.series_id, m.run_date, c.variable, c.variable IS NOT NULL AS known
FROM monetary_responses m
LEFT JOIN (SELECT series_id, variable FROM series_catalog WHERE series_id IS NOT NULL) c USING (series_id)
"""

PAYLOAD_REJECTS_SQL = f"""
WITH mon AS (
    SELECT m.response_id, 'monetary' AS source, c.variable, m.run_date, m.http_status,
           coalesce(m.reason, CASE WHEN c.variable IS NULL THEN 'unknown_series' END) AS reason
    FROM ({_MONETARY_CLASSIFIED}) m
    LEFT JOIN (SELECT series_id, variable FROM series_catalog WHERE series_id IS NOT NULL) c USING (series_id)
), quo AS (
    SELECT response_id, 'quote' AS source, 'dolar_' || feed AS variable, run_date, http_status, reason
    FROM ({_QUOTE_CLASSIFIED})
)
SELECT * FROM (SELECT * FROM mon UNION ALL SELECT * FROM quo) WHERE reason IS NOT NULL
"""

_SNAPSHOT_CANDIDATES = f"""
    SELECT c.variable, r.run_date, r.fetched_at, r.response_id,
           json_extract_string(r.rec, '$.fecha') AS fecha,
           {_TO_DOUBLE.format(x="json_extract_string(r.rec, '$.valor')")} AS value
    FROM ({_MONETARY_RECORDS}) r
    JOIN (SELECT series_id, variable FROM series_catalog WHERE series_id IS NOT NULL) c USING (series_id)
    UNION ALL
    SELECT 'dolar_' || d.feed, d.run_date, q.fetched_at, q.response_id, d.fecha, d.mid
    FROM ({DECODE_QUOTE_RECORDS_SQL}) d JOIN quote_responses q USING (response_id)
"""

LATEST_PAYLOAD_PER_RUN_DAY_SQL = f"""
WITH c AS (
    SELECT DISTINCT variable, run_date, fetched_at, response_id
    FROM ({_SNAPSHOT_CANDIDATES})
    WHERE fecha >= '2022-12-01' AND fecha <= strftime(run_date, '%Y-%m-%d')
)
SELECT variable, run_date, arg_max(response_id, (fetched_at, response_id)) AS response_id,
       max(fetched_at) AS fetched_at, count(*) AS n_landed
FROM c GROUP BY variable, run_date
"""

BUILD_BRONZE_SQL = f"""
WITH c AS (
    SELECT * FROM ({_SNAPSHOT_CANDIDATES})
    WHERE fecha >= '2022-12-01' AND fecha <= strftime(run_date, '%Y-%m-%d')
), pick AS (
    SELECT variable, run_date, max((fetched_at, response_id)) AS k FROM c GROUP BY ALL
)
SELECT c.fecha AS date, c.value, c.variable, c.run_date AS ingestion_date
FROM c JOIN pick p ON c.variable = p.variable AND c.run_date = p.run_date
                   AND (c.fetched_at, c.response_id) = p.k
"""

LATE_LANDINGS_SQL = """
SELECT * FROM (
    SELECT response_id, 'monetary' AS source, run_date, fetched_at,
           CAST(CAST(timezone('UTC', fetched_at) AS DATE) - run_date AS INTEGER) AS days_late
    FROM monetary_responses
    UNION ALL
    SELECT response_id, 'quote', run_date, fetched_at,
           CAST(CAST(timezone('UTC', fetched_at) AS DATE) - run_date AS INTEGER)
    FROM quote_responses
) WHERE days_late >= 1
"""

DUPLICATE_LANDINGS_SQL = """
WITH l AS (
    SELECT 'monetary' AS source, CAST(series_id AS VARCHAR) AS series, run_date, fetched_at, body
    FROM monetary_responses
    UNION ALL
    SELECT 'quote', feed, run_date, fetched_at, body FROM quote_responses
)
SELECT source, series, run_date, count(*) AS n_responses, count(DISTINCT body) AS n_distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM l GROUP BY ALL HAVING count(*) >= 2
"""

PAYLOAD_SHAPE_DRIFT_SQL = f"""
WITH ok AS (SELECT * FROM ({_MONETARY_CLASSIFIED}) WHERE reason IS NULL),
recs AS (
    SELECT a.response_id, rec
    FROM (SELECT response_id, CAST(json_extract(body, '$.results[0].detalle[*]') AS JSON[]) AS recs FROM ok) a,
         unnest(a.recs) AS t(rec)
    WHERE json_type(rec) = 'OBJECT'
), per AS (
    SELECT response_id,
           count(*) FILTER (WHERE len(list_filter(json_keys(rec), lambda k: k NOT IN ('fecha', 'valor'))) > 0) AS extra,
           count(*) FILTER (WHERE json_type(rec, '$.valor') = 'VARCHAR') AS text_valor,
           count(*) FILTER (WHERE json_type(rec, '$.valor') IS NULL OR json_type(rec, '$.valor') = 'NULL') AS null_valor
    FROM recs GROUP BY response_id
)
SELECT ok.response_id,
       CAST(json_array_length(json_extract(ok.body, '$.results')) AS INTEGER) AS n_results,
       CAST(json_array_length(json_extract(ok.body, '$.results[0].detalle')) AS INTEGER) AS n_records,
       CAST(coalesce(per.extra, 0) AS INTEGER) AS extra_field_records,
       CAST(coalesce(per.text_valor, 0) AS INTEGER) AS text_valor_records,
       CAST(coalesce(per.null_valor, 0) AS INTEGER) AS null_valor_records,
       (json_array_length(json_extract(ok.body, '$.results')) > 1 OR coalesce(per.extra, 0) > 0
        OR coalesce(per.text_valor, 0) > 0 OR coalesce(per.null_valor, 0) > 0) AS drifted
FROM ok LEFT JOIN per USING (response_id)
"""


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response labelled ``ok`` or ``rejected`` with the reason."""
    status = F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    return payload_reasons(spark, tables_dir).select(
        "response_id", "source", "variable", "run_date", status.alias("status"), "reason"
    )


def canonical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every usable payload under canonical names: ``date`` and ``value``.

    Monetary ``fecha``/``valor`` and quote ``fecha``/mid of ``compra`` and
    ``venta`` become ``date``/``value``; each row keeps its ``response_id``.
    """
    mon = monetary_named(spark, tables_dir).where(F.col("reason").isNull() & F.col("variable").isNotNull())
    quo = quotes_named(spark, tables_dir).where(F.col("reason").isNull())
    m = mon.select("response_id", "variable", "run_date", F.inline(
        F.transform("records", lambda r: F.struct(r["fecha"].alias("date"), r["value"].alias("value")))))
    q = quo.select("response_id", "variable", "run_date", F.inline(
        F.transform("records", lambda r: F.struct(r["fecha"].alias("date"), r["mid"].alias("value")))))
    return m.unionByName(q)


def rename_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both feeds as ``response_id, date, value``."""
    return canonical_records(spark, tables_dir).select("response_id", "date", "value")


def tag_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records tagged with their series and snapshot day, as bronze rows plus ``response_id``."""
    return canonical_records(spark, tables_dir).select(
        "date", "value", "variable", F.col("run_date").alias("ingestion_date"), "response_id"
    )


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Tagged records whose date text lies between ``start`` and the run day, inclusive."""
    rows = tag_lineage(spark, tables_dir)
    return rows.where(in_range(F.col("date"), start, F.col("ingestion_date")))


def format_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run day of every landed response as ``yyyy-MM-dd`` text (the snapshot label)."""
    mon = tables.read_monetary_responses(spark, tables_dir).select("response_id", "run_date")
    quo = tables.read_quote_responses(spark, tables_dir).select("response_id", "run_date")
    return mon.unionByName(quo).select(
        "response_id", "run_date", F.date_format("run_date", "yyyy-MM-dd").alias("run_day")
    )


VALIDATE_PAYLOADS_SQL = f"""
SELECT response_id, source, variable, run_date,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM (
    SELECT m.response_id, 'monetary' AS source, c.variable, m.run_date,
           coalesce(m.reason, CASE WHEN c.variable IS NULL THEN 'unknown_series' END) AS reason
    FROM ({_MONETARY_CLASSIFIED}) m
    LEFT JOIN (SELECT series_id, variable FROM series_catalog WHERE series_id IS NOT NULL) c USING (series_id)
    UNION ALL
    SELECT response_id, 'quote', 'dolar_' || feed, run_date, reason FROM ({_QUOTE_CLASSIFIED})
)
"""

_TAGGED = f"""
    SELECT c.fecha AS date, c.value, c.variable, c.run_date AS ingestion_date, c.response_id
    FROM ({_SNAPSHOT_CANDIDATES}) c
"""

RENAME_CANONICAL_SQL = f"SELECT response_id, date, value FROM ({_TAGGED})"

TAG_LINEAGE_SQL = f"SELECT * FROM ({_TAGGED})"

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM ({_TAGGED})
WHERE date >= '2022-12-01' AND date <= strftime(ingestion_date, '%Y-%m-%d')
"""

FORMAT_RUN_DATE_SQL = """
SELECT response_id, run_date, strftime(run_date, '%Y-%m-%d') AS run_day FROM monetary_responses
UNION ALL
SELECT response_id, run_date, strftime(run_date, '%Y-%m-%d') FROM quote_responses
"""
