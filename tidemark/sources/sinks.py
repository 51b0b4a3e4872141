"""Table sinks and the shared work folder.

Jobs that store tables (bronze snapshots, silver, gold, quarantine, state of
streaming queries) write below one shared root.  On a cluster that root is the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach; a machine-local temporary folder is only used when Spark runs in local
mode and no checkpoint folder is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and state written by the jobs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def _by_series_and_year(df: DataFrame) -> DataFrame:
    """Cluster rows so that one task writes each snapshot, and a series' folder is created by few tasks.

    A task makes at most one folder per day of a year for each of its series.
    """
    return df.repartition("variable", F.year("ingestion_date"))


def write_snapshot_partitions(df: DataFrame, root: str, repartition: bool = True) -> None:
    """Write rows partitioned by ``variable`` and ``ingestion_date``.

    Dynamic partition overwrite replaces only the (variable, ingestion_date)
    partitions present in ``df``; every other partition stays as it is, so a
    same-day rerun replaces that day and nothing else.  A new table has nothing to
    replace, so its partitions are not moved into place one after the other.  A frame with no rows
    writes nothing.  ``repartition`` clusters the rows by partition first so
    each partition is written by one task; pass False when the frame is
    already partitioned that way.
    """
    if repartition:
        df = _by_series_and_year(df)
    writer = df.write.partitionBy("variable", "ingestion_date")
    if path_exists(df.sparkSession, root):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(root)


def append_snapshot_partitions(df: DataFrame, root: str) -> None:
    """Append rows as new (variable, ingestion_date) partitions."""
    (
        _by_series_and_year(df)
        .write.mode("append")
        .partitionBy("variable", "ingestion_date")
        .parquet(root)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Make the completely written table at ``staged`` the table at ``target``.

    The previous table, if any, is moved aside to a sibling folder with a
    unique suffix rather than deleted, so readers holding it keep working and
    it can be restored.  Both moves are file-system renames of folders.
    """
    fs, target_path = _fs(spark, target)
    _, staged_path = _fs(spark, staged)
    if fs.exists(target_path):
        retired = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
        )
        if not fs.rename(target_path, retired):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(staged_path, target_path):
        raise OSError(f"could not move {staged} to {target}")


def set_partitions_aside(spark: SparkSession, root: str, condition) -> None:
    """Take the partitions whose rows meet ``condition`` out of the table at ``root``.

    Their folders are moved next to the table under a unique name rather than
    deleted.  ``condition`` is on partition columns, so only those partitions are listed.
    """
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    found = [r[0] for r in spark.read.parquet(root).where(condition).select(folder).distinct().collect()]
    jvm = spark.sparkContext._jvm
    for name in found:
        fs, aside = _fs(spark, f"{root.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)), aside):
            raise OSError(f"could not move {name} aside")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used where one intermediate (for example the deduplicated long table)
    feeds several branches of a plan: without it every branch would recompute
    the intermediate from bronze, shuffle included.  The checkpoint folder is
    the shared one the cluster names, so the result survives executor loss.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
