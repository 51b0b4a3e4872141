"""Fixed-schema readers for the stored tables.

Each table lives as Parquet under a tables directory (``<dir>/<name>.parquet``
or a directory of that name).  Reading with an explicit schema keeps a drifted
file from changing types downstream and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("variable", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("silver_order", T.IntegerType()),
    ]
)

MONETARY_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

QUOTE_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FETCH_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("variable", T.StringType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("rows_returned", T.IntegerType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

SCHEMAS = {
    "bronze_observations": BRONZE_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "monetary_responses": MONETARY_RESPONSES_SCHEMA,
    "quote_responses": QUOTE_RESPONSES_SCHEMA,
    "fetch_attempts": FETCH_ATTEMPTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_observations")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


def read_monetary_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monetary_responses")


def read_quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_responses")


def read_fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def read_partitioned_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Read a bronze table stored partitioned by ``variable`` and ``ingestion_date``.

    The partition values come from the directory names; the schema is fixed so
    a partition written by another tool cannot change the column types.
    """
    return spark.read.schema(BRONZE_SCHEMA).parquet(root).select(*BRONZE_COLUMNS)
