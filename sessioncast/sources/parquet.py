"""Read and write the Parquet tables passed between pipeline stages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessioncast.runtime import run_concurrently
from sessioncast.sources import folders

DEFAULT_COMPRESSION = "zstd"

# Parquet reads split only at row group boundaries, and a file of this size may have just one row group.
_ROW_GROUP_BYTES = 64 * 1024**2


def read_parquet(
    spark: SparkSession, path: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet table.

    Pass a unique column as ``spread_by`` if rows are expensive to process. A table too small to use all
    cores is then repartitioned by that column to the default parallelism. Larger tables are not shuffled.
    """
    df = spark.read.parquet(path)
    if spread_by is None:
        return df
    parallelism = spark.sparkContext.defaultParallelism
    is_small = folders.is_within_size_limits(
        spark, path, files=parallelism // 2, size=parallelism * _ROW_GROUP_BYTES
    )
    return df.repartition(parallelism, spread_by) if is_small else df


def parquet_sink(
    df: DataFrame, path: str, compression: str = DEFAULT_COMPRESSION
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous output, and return a DataFrame that reads it back."""
    folders.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    folder: str, tables: Mapping[str, DataFrame], compression: str = DEFAULT_COMPRESSION
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``, and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = [
        partial(parquet_sink, df, f"{folder}/{name}", compression)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_jobs), strict=True))
