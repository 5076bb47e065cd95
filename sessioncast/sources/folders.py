"""File system helpers and a commit log for any Hadoop-compatible storage (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_within_size_limits(
    spark: SparkSession, path: str, files: int, size: int
) -> bool:
    """Return whether a table has at most ``files`` non-empty files and ``size`` bytes.

    File listing stops as soon as either limit is exceeded.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while files >= 0 and size >= 0 and statuses.hasNext():
        file_size = statuses.next().getLen()
        files = files - (file_size > 0)
        size = size - file_size
    return files >= 0 and size >= 0


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything other than Spark output, to prevent data loss from a mistyped path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _, spark_output_glob = _resolve_hadoop_path(spark, f"{path}/{{part-*,_*,.*}}")
        if len(fs.listStatus(hadoop_path)) != len(fs.globStatus(spark_output_glob)):
            raise FileExistsError(
                f"{path} holds something other than an earlier output, and is left as it is"
            )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Hash the path, size and modification time of every file at or under ``paths``, without reading contents."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return None
    files_df = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


class Journal:
    """An append-only directory of versioned JSON records, where the highest version is current.

    Records are immutable and committed atomically by rename. Versions are consecutive and start
    at 1, so the latest is found by binary search without listing the directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its record, or ``(0, None)`` if the log is empty."""
        upper_bound = 1
        while exists(self._spark, self._path(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not exists(self._spark, self._path(v)),
        )
        if not version:
            return 0, None
        fs, latest_path = _resolve_hadoop_path(self._spark, self._path(version))
        stream = fs.open(latest_path)
        try:
            return version, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, version: int, record: dict[str, Any]) -> None:
        """Commit a record. Raise if another writer has already committed this version."""
        fs, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        _, final_path = _resolve_hadoop_path(self._spark, self._path(version))
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise RuntimeError(
                f"Record {version} of {self._folder} was written by another job in the meantime"
            )

    def append(self, record: dict[str, Any]) -> None:
        self.write(self.latest()[0] + 1, record)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
