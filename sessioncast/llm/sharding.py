"""Deterministic shuffling into evenly sized shards, using a Feistel permutation of the row indices.

A Feistel network permutes the integers below a power of four. Reapplying it until the result is below the row
count (cycle walking; Black and Rogaway, 2002) gives a permutation of the rows. The permutation is never
materialized: the seed and the row count are enough to map a row index to its position and back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.naming import deduplicate_names
from sessioncast.runtime import resolve_output_folder
from sessioncast.sources.parquet import DEFAULT_COMPRESSION, parquet_sink

_FEISTEL_ROUNDS = 8
# The shifts and multipliers of the SplitMix64 finalizer.
_MIXER = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Rows are indexed in ``doc_id`` order, so the result depends on the data
    and the seed but not on the input partitioning. Null ids sort first, ties are broken by the hash of ``text``,
    and duplicate rows each get their own slot. Texts may be null or of any length, and identical texts are
    shuffled like any others. All columns are preserved, except that existing ``shard`` and ``slot`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    indexed_df, row_count, index_col = _with_row_index(docs)
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute_indices(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(indices.to_numpy()))

    shard_columns = {
        "shard": F.expr(f"int({index_col} % {shards})"),
        "slot": F.expr(f"{index_col} DIV {shards}"),
    }
    return (
        indexed_df.withColumn(index_col, permute_indices(index_col))
        .withColumns(shard_columns)
        .drop(index_col)
    )


def write_shards(
    sharded_df: DataFrame, folder: str, rows_per_file: int = 50_000
) -> None:
    """Write a new Parquet table where partition ``shard=S/file=F`` holds shard S's F-th slot range, sorted by slot.

    Rows are repartitioned by shard and file, so even a few very large shards are written in parallel across the
    cluster. An existing ``file`` column is overwritten. Fails without modifying the folder if it already exists.
    """
    partitioned_df = sharded_df.withColumn(
        "file", F.expr(f"slot DIV {rows_per_file}")
    ).repartition("shard", "file")
    writer = partitioned_df.sortWithinPartitions(
        "shard", "file", "slot"
    ).write.partitionBy("shard", "file")
    writer.parquet(folder, compression=DEFAULT_COMPRESSION)


@dataclass(frozen=True)
class FeistelPermutation:
    """A bijection from row indices in ``[0, rows)`` to positions, where a position is ``slot * shards + shard``."""

    rows: int
    seed: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys()))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS),
            "<u8",
        )

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"Only the numbers from 0 to {self.rows - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds, then swap the halves so that reversing the keys inverts the permutation."""
        half_bits = max(1, ((self.rows - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in keys:
            mixed = right + key
            for shift, multiplier in _MIXER:
                mixed = (mixed ^ mixed >> shift) * multiplier
            left, right = right, left ^ mixed & mask
        return right << half_bits | left


def _with_row_index(docs: DataFrame) -> tuple[DataFrame, int, str]:
    """Add a zero-based row index, and return the DataFrame, its row count and the index column name.

    Each sorted range partition is indexed independently and then offset. Range boundaries are sampled and can
    change on recomputation, so the rows are written to compressed Parquet first. The partition counts can then be
    computed without reading the text column.
    """
    partition_col, index_col, offset_col = deduplicate_names(
        ["slice", "number", "shift"], docs.columns
    )
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_df = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.withColumns(
        {
            partition_col: F.spark_partition_id(),
            index_col: F.monotonically_increasing_id(),
        }
    )
    sorted_df = parquet_sink(sorted_df, resolve_output_folder(docs.sparkSession, None))

    partition_stats = sorted_df.groupBy(partition_col).agg(
        F.count("*").alias("rows"), F.min(index_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(partition_col)) - F.col("rows")
    offsets = partition_stats.select(
        partition_col, (preceding_rows - F.col("first")).alias(offset_col)
    )
    indexed_df = sorted_df.join(F.broadcast(offsets), partition_col).withColumn(
        index_col, F.col(index_col) + F.col(offset_col)
    )
    return indexed_df.drop(partition_col, offset_col), sorted_df.count(), index_col
