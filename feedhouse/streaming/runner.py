"""Start streaming jobs and backfill them from existing tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.session import scratch_folder, temporary_stages
from feedhouse.warehouse.store import Warehouse

Job = Callable[[DataFrame], StreamingQuery]

BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# Compaction interval, in batches, for jobs that append to a change log.
COMPACT_EVERY = 100


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that runs ``load_batch`` on each micro-batch.

    The query triggers every ``trigger_interval``, such as '1 minute'. Without one, it processes all available
    input and stops. The checkpoint is stored in the warehouse under ``name``. The last batch may be replayed after
    a restart, so ``load_batch`` must be idempotent. Each batch's staged data and superseded table versions are removed.
    """

    def load_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(warehouse.spark):
            load_batch(batch_df, batch_id)
        warehouse.discard_own_versions()

    writer = stream_df.writeStream.foreachBatch(load_and_clean_up)
    writer = writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def backfill(df: DataFrame, job: Job, batches: int = BATCHES) -> None:
    """Run a streaming job over a static DataFrame in about ``batches`` micro-batches, or more for very large inputs.

    A file stream reads whole files, so the rows are first split by hash into new files, without a shuffle. Select
    and filter ``df`` down to what the job needs before calling this.
    """
    spark = df.sparkSession
    temp_dir = scratch_folder(spark, "backfill")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(batches))
    df.withColumn("portion", bucket).write.partitionBy("portion").parquet(temp_dir)
    num_files = len(spark.read.schema(df.schema).parquet(temp_dir).inputFiles())
    files_per_batch = min(math.ceil(num_files / batches), MAX_FILES_PER_BATCH) or 1
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    job(reader.parquet(temp_dir, recursiveFileLookup=True)).awaitTermination()
