"""Gold kept current while bronze snapshot rows stream in.

Each batch updates the deduplicated values of the standard series (see ``dedup``) and
then the gold dates that the changed values can reach, however old they are: a late date
shifts the rows after it, a revision also changes the rows filled from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.align import align_wide, standard_series
from tidemark.plans.refresh import update_gold
from tidemark.sources import tables
from tidemark.sources.sinks import new_output_dir, path_exists
from tidemark.sources.tables import BRONZE_SCHEMA
from tidemark.streaming.common import run_to_end, stream_files, table_files
from tidemark.streaming.dedup import LatestObservationSink


class GoldSink:
    """``foreachBatch`` function keeping the gold table at ``<root>/gold`` up to date.

    Every step finds the same result when a batch is repeated after a stop: the
    snapshot values are merged by key, and gold is compared with the values it was last made from.
    """

    def __init__(self, root: str, series: list[str]):
        self.series, self.gold = series, f"{root}/gold"
        self.observations = LatestObservationSink(f"{root}/observations")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.observations(batch.where(F.col("variable").isin(self.series)), batch_id)
        if path_exists(batch.sparkSession, self.observations.latest):
            latest = batch.sparkSession.read.parquet(self.observations.latest)
            update_gold(batch.sparkSession, self.gold, align_wide(latest, self.series), self.series)


def run_gold_stream(spark: SparkSession, landing: str, root: str, series: list[str], pattern: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the bronze files landed in ``landing``; return the stored gold table."""
    source = stream_files(spark, landing, BRONZE_SCHEMA, pattern, max_files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(GoldSink(root, series)), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/gold")


def stream_gold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the bronze table of ``tables_dir`` into a gold table."""
    series = standard_series(tables.read_catalog(spark, tables_dir))
    landing, pattern = table_files(spark, tables_dir, "bronze_observations")
    return run_gold_stream(spark, landing, root or new_output_dir(spark, "stream_gold"), series, pattern)
