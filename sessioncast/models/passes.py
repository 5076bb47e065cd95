"""Distributed passes over the training data for learners that are not built on MLlib.

In each pass, every task reduces its partition to a fixed-shape NumPy array and emits it as a few binary rows.
The partial results are combined by tree aggregation, so no task or collect receives more than a few arrays.

Between passes, the data is kept in shared storage as compressed matrices. Caching is unsuitable: once the cache
spills to disk, each task that reads it holds up to a hundred 4 MB batches that Spark does not account for.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.models.matrix import FEATURES, feature_values
from sessioncast.runtime import materialized

# Pickle executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_ARRAYS_PER_MERGE = 8
_CELLS_PER_ROW = 1_000_000
_PACKED_SCHEMA = "task long, chunk long, figures binary"

# Spark limits buffers by row count rather than byte size, so each matrix is stored in small chunks.
_PIECE_BYTES = 1_024
_PIECES_SCHEMA = "piece binary, is_last boolean, height int, width int"
_CODEC = "zstd"

# Reduces one partition's blocks to an array. Each block is a feature matrix with the label as its last column.
type TaskReduction = Callable[[Iterator[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class PassRunner:
    """Runs aggregation passes over ``rows``, a DataFrame of numeric arrays with ``tasks`` partitions.

    Data with ``features`` and ``label`` columns is instead read from ``pieces``, written by ``passes_over``.
    """

    rows: DataFrame
    tasks: int
    pieces: DataFrame | None = None

    def total(
        self, reduce_partition: TaskReduction, shape: tuple[int, ...]
    ) -> np.ndarray:
        return self._merged(reduce_partition, np.add, np.zeros(shape))

    def least(
        self, reduce_partition: TaskReduction, shape: tuple[int, ...]
    ) -> np.ndarray:
        return self._merged(reduce_partition, np.minimum, np.full(shape, np.inf))

    def packed(self, reduce_partition: TaskReduction) -> DataFrame:
        """Reduce each partition and return the results as binary chunks keyed by partition ID and offset."""
        df, to_blocks = (
            (self.rows, _arrays_to_blocks)
            if self.pieces is None
            else (self.pieces, _deserialize_blocks)
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = reduce_partition(to_blocks(batches)).ravel()
            for offset in range(0, len(values), _CELLS_PER_ROW):
                yield _pack_row(
                    TaskContext.get().partitionId(),
                    offset,
                    values[offset : offset + _CELLS_PER_ROW],
                )

        return df.mapInArrow(process_partition, _PACKED_SCHEMA)

    def _merged(
        self, reduce_partition: TaskReduction, merge: np.ufunc, result: np.ndarray
    ) -> np.ndarray:
        def merge_group(group: pa.Table) -> pa.Table:
            arrays = [
                np.frombuffer(buffer)
                for buffer in group.sort_by("task")["figures"].to_pylist()
            ]
            return pa.table(
                _pack_row(
                    group["merger"][0].as_py(),
                    group["chunk"][0].as_py(),
                    merge.reduce(arrays),
                )
            )

        df = self.packed(reduce_partition)
        num_arrays = self.tasks
        while num_arrays > _ARRAYS_PER_MERGE:
            groups = df.withColumn(
                "merger", F.expr(f"task DIV {_ARRAYS_PER_MERGE}")
            ).groupBy("merger", "chunk")
            df = groups.applyInArrow(merge_group, _PACKED_SCHEMA)
            num_arrays = math.ceil(num_arrays / _ARRAYS_PER_MERGE)
        for row in df.toArrow().sort_by("task").to_pylist():
            result_slice = result.reshape(-1)[row["chunk"] :][:_CELLS_PER_ROW]
            merge(result_slice, np.frombuffer(row["figures"]), out=result_slice)
        return result


@contextmanager
def passes_over(rows: DataFrame, label: str) -> Iterator[PassRunner]:
    """Yield a ``PassRunner`` whose input stays materialized until the context exits."""
    labelled_df = rows.select(FEATURES, F.col(label).cast("double").alias("label"))
    values_df = labelled_df.select(feature_values().alias("values"), "label")
    with materialized(
        values_df.mapInArrow(_serialize_blocks, _PIECES_SCHEMA)
    ) as chunks_df:
        yield PassRunner(labelled_df, chunks_df.rdd.getNumPartitions(), chunks_df)


def predict_blocks(predict: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``predict`` to the feature matrix of each batch using an Arrow UDF."""
    predict_udf = F.arrow_udf(
        lambda vectors: pa.array(predict(_as_matrix(vectors))), "double"
    )
    return predict_udf(feature_values())


def _arrays_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (_as_matrix(batch.column(0)) for batch in batches)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = np.column_stack(
            [_as_matrix(batch["values"]), batch["label"].to_numpy()]
        )
        compressed = pa.compress(block.tobytes(), _CODEC, asbytes=True)
        chunks = [
            compressed[start : start + _PIECE_BYTES]
            for start in range(0, len(compressed), _PIECE_BYTES)
        ]
        height, width = (np.full(len(chunks), size, np.int32) for size in block.shape)
        is_last = np.arange(len(chunks)) == len(chunks) - 1
        yield pa.record_batch(
            {"piece": chunks, "is_last": is_last, "height": height, "width": width}
        )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    chunks = []
    for batch in batches:
        columns = [
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        ]
        for chunk, is_last, height, width in zip(*columns, strict=True):
            chunks.append(chunk)
            if is_last:
                yield np.frombuffer(
                    pa.decompress(b"".join(chunks), 8 * height * width, _CODEC)
                ).reshape(height, width)
                chunks = []


def _pack_row(task_id: int, offset: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"task": [task_id], "chunk": [offset], "figures": [values.tobytes()]}
    )


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
