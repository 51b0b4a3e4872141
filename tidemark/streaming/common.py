"""Shared pieces of the streaming jobs: sources, staging and partition upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.sinks import is_folder, path_exists, work_root
from tidemark.sources.tables import table_path


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a stored table's files, be the table one file or a folder of them."""
    path = table_path(tables_dir, name)
    return (path, "*") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/tidemark/stage/{label}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this process created with ``stage``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
