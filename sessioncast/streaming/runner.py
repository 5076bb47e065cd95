"""Read file streams and write them to versioned tables idempotently across restarts."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessioncast.sources import folders
from sessioncast.sources.versioned import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

type BatchWriter = Callable[[VersionedTable, DataFrame, int], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and then stops, which suits a scheduled job. With an
    ``interval`` such as ``"5 minutes"`` it keeps running on a processing-time trigger.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


def read_file_stream(
    spark: SparkSession, path: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        folder, _, filename = path.rpartition("/")
        path = f"{folder}/{{{filename}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(path)
    )


def read_latest_files(
    spark: SparkSession, path: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    """Read up to one micro-batch of the most recently modified files as a static sample of the stream's input."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .orderBy("modificationTime", ascending=False)
        .select("path")
    )
    # Escape special characters, because Spark treats each path as a glob.
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
        for file in files_df.take(pace.files_per_batch)
    ]
    return spark.read.schema(schema).parquet(*escaped_paths)


def write_stream_to_table(
    stream_df: DataFrame, path: str, write_batch: BatchWriter, pace: TriggerConfig
) -> VersionedTable:
    """Pass each micro-batch's new and updated rows to ``write_batch`` and return the table when the query terminates.

    The checkpoint is stored with the table, so a later call resumes where this one stopped. Any in-flight
    batch is then replayed with the same batch ID, so ``write_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/progress")
        .trigger(
            **(
                {"processingTime": pace.interval}
                if pace.interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                VersionedTable.open(batch_df.sparkSession, path), batch_df, batch_id
            )
        )
    )
    # Without a watermark, state is never evicted, so default to RocksDB to keep it off the JVM heap.
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_SETTING)
    query.awaitTermination()
    return VersionedTable.open(spark, path)


def make_upsert_writer(keys: Sequence[str]) -> BatchWriter:
    """Return a batch writer that upserts on ``keys``. It is idempotent, as a replayed batch writes the same rows."""
    return lambda table, batch_df, _: (
        table.upsert(batch_df) if table.version else table.replace_all(batch_df, keys)
    )
