"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.sources.sinks import new_output_dir

#: A word is a run of characters other than ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored corpus table, whose columns may be more than the operators need."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a table on the shared work folder and read it back.

    Unlike ``checkpoint()`` the table is compressed and readers take only the
    columns they use; it survives the loss of any executor.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def running_before(value: Column, partition: list[str], order: list[str]) -> Column:
    """Sum of ``value`` over the rows before this one."""
    window = W.partitionBy(*partition).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def among_least(hashed: Column, most: int, total: int) -> Column:
    """Whether a 64-bit hash may be one of the ``most`` least among ``total``.

    Used before sorting for a sample: nearly all other rows are passed over, so that
    partitions don't each send ``most`` rows to the driver.
    """
    share = min(1.0, (1.2 * most + 50) / max(total, 1))
    return hashed <= F.lit(min(int(share * 2.0**64) - (1 << 63), (1 << 63) - 1))
