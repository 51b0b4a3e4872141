"""Latest known mid rate per quote feed as quote responses land.

A streaming aggregation keeps one row of state per feed: the maximum of
``(date, fetched_at, response_id, mid)`` over the usable records, which is the
newest valid date, taken from the latest-landed response holding it and, within
that response, the largest mid.  Each micro-batch rewrites the small result
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import iso_date
from tidemark.sources.responses import quote_payloads
from tidemark.sources.sinks import new_output_dir
from tidemark.sources.tables import QUOTE_RESPONSES_SCHEMA
from tidemark.streaming.common import run_to_end, stream_files, table_files


def latest_mid(responses: DataFrame) -> DataFrame:
    recs = quote_payloads(responses).where(F.col("reason").isNull()).select(
        "feed", "response_id", "fetched_at", "run_date", F.inline("records")
    )
    d = iso_date("fecha")
    usable = recs.where(
        d.isNotNull() & (d <= F.col("run_date")) & F.col("compra").isNotNull() & F.col("venta").isNotNull()
    )
    best = F.max(F.struct(d.alias("last_date"), "fetched_at", "response_id", "mid"))
    return usable.groupBy("feed").agg(best.alias("_b")).select(
        "feed", F.col("_b.last_date").alias("last_date"), F.col("_b.mid").alias("mid"),
        F.col("_b.response_id").alias("response_id"),
    )


def run_latest_mid(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    source = stream_files(spark, landing, QUOTE_RESPONSES_SCHEMA, pattern, max_files_per_trigger)
    result = f"{root}/latest_mid"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    writer = latest_mid(source).writeStream.outputMode("complete").foreachBatch(write)
    run_to_end(writer, f"{root}/_checkpoint")
    return spark.read.parquet(result)


def stream_latest_quote_mid(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the quote responses of ``tables_dir`` into the latest mid per feed."""
    root = root or new_output_dir(spark, "stream_quote_mid")
    landing, pattern = table_files(spark, tables_dir, "quote_responses")
    return run_latest_mid(spark, landing, root, pattern)


# DuckDB statement of the final result over the whole quote-response table.
LATEST_QUOTE_MID_SQL = """
WITH r AS (
    SELECT q.feed, q.response_id, q.fetched_at, q.run_date,
           CASE WHEN regexp_full_match(json_extract_string(rec, '$.fecha'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(json_extract_string(rec, '$.fecha'), '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN isnan(TRY_CAST(trim(json_extract_string(rec, '$.compra')) AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(trim(json_extract_string(rec, '$.compra')) AS DOUBLE) END AS compra,
           CASE WHEN isnan(TRY_CAST(trim(json_extract_string(rec, '$.venta')) AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(trim(json_extract_string(rec, '$.venta')) AS DOUBLE) END AS venta
    FROM (
        SELECT response_id, feed, fetched_at, run_date, CAST(json_extract(body, '$[*]') AS JSON[]) AS recs
        FROM quote_responses WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    ) q, unnest(q.recs) AS t(rec)
    WHERE json_type(rec) = 'OBJECT'
), b AS (
    SELECT feed, max((d, fetched_at, response_id, (compra + venta) / 2)) AS k
    FROM r WHERE d IS NOT NULL AND d <= run_date AND compra IS NOT NULL AND venta IS NOT NULL
    GROUP BY feed
)
SELECT feed, k[1] AS last_date, k[4] AS mid, k[3] AS response_id FROM b
"""
