"""Spark session setup, checkpointing, caching and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These let generated code be reused across the many short jobs of a model fit.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task reading a disk cache buffers up to 100 batches, and Spark does not track that memory.
_ROWS_PER_DISK_BATCH = 500
_BATCH_SETTING = "spark.sql.inMemoryColumnarStorage.batchSize"
_BATCH_SETTING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("sessioncast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def without_whole_stage_codegen(column: Column) -> Column:
    """Wrap a column in a no-op lambda condition to disable whole-stage codegen for its projection.

    Spark does not fuse projections that contain a lambda, and splits their generated code into short methods.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), column)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sessioncast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/sessioncast-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is cheap to reuse and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` for the duration of the context and delete the checkpoint files on exit."""
    checkpointed_df = materialize(df)
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but disk-only to leave memory for other caches. No-op if ``df`` is already cached."""
    conf = df.sparkSession.conf
    with _BATCH_SETTING_LOCK:
        should_persist = df.storageLevel == StorageLevel.NONE
        if should_persist:
            original_batch_size = conf.get(_BATCH_SETTING)
            conf.set(_BATCH_SETTING, _ROWS_PER_DISK_BATCH)
            try:
                df.persist(StorageLevel.DISK_ONLY)
            finally:
                conf.set(_BATCH_SETTING, original_batch_size)
    try:
        yield df
    finally:
        if should_persist:
            df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or metrics, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]], at_once: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(at_once or len(jobs) or 1)
    try:
        return [future.result() for future in [pool.submit(job) for job in jobs]]
    finally:
        pool.shutdown(cancel_futures=True)
