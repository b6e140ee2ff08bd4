"""The arriving sales feed as a Structured Streaming source, and idempotent sinks.

Sales arrive in a landing folder as parquet tables named
``product_sales_fact*.parquet``, each a single file or a folder of part files;
the file source picks up new files in arrival order and
records what it has read in the query's checkpoint, so a restarted job resumes
where it stopped. Each job writes through a sink that makes a replayed
micro-batch harmless: the file sink (which commits files per batch in its own
log), or ``foreachBatch`` writes that overwrite exactly the data of that batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema as S

SALES_FEED = "sales_feed"


def sales_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, table: str = S.SALES
) -> DataFrame:
    """Raw sales rows from the landing folder's ``<table>*.parquet`` as an unbounded DataFrame."""
    reader = spark.readStream.schema(S.RAW_SCHEMAS[S.SALES])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, surfacing its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start(writer, checkpoint: str, once: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start a stream writer; ``once`` processes what is available and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def overwrite_batch_partition(path: str):
    """A ``foreachBatch`` function appending each batch under ``batch_id=<id>``.

    The batch's partition is overwritten, so a batch replayed after a failure
    replaces its earlier output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def paths(target_dir: str, job: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of one streaming job."""
    return os.path.join(target_dir, job), os.path.join(target_dir, "_checkpoints", job)
