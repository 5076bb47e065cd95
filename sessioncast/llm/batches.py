"""Utilities for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 1024**2


def broadcast_with_worker_cache[D, T](
    spark: SparkSession, data: D, factory: Callable[[D], T]
) -> Callable[[], T]:
    """Broadcast ``data`` and return an executor-side getter that caches ``factory(data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["data"])
        return state["built"]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a string or binary column holds at most ``SLICE_BYTES``, excluding its last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            sizes_to_offsets(sizes)[:-1] // SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[np.ndarray]:
    """Regroup integer batches, sorted by their first column, into blocks that keep equal keys together.

    Each block has shape ``(n_columns, n_records)``, where ``n_records`` is approximately ``rows``.
    """
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(np.stack([column.to_numpy() for column in batch.columns]))
        row_count += batch.num_rows
        if row_count >= rows:
            block = np.hstack(buffered)
            last_key_start = np.searchsorted(block[0], block[0, -1])
            buffered = [block[:, last_key_start:]]
            row_count = 0
            if last_key_start:
                yield block[:, :last_key_start]
    if buffered:
        yield np.hstack(buffered)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        repaired = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        return pa.array(repaired, pa.large_string())
    return texts.fill_null("")


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data bytes of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, items: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of ``items`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_by_offsets(
    values: pa.Array, group_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the values between each pair of consecutive ``group_offsets``."""
    offsets, data = unpack_binary_array(values)
    return pack_binary_array(offsets[group_offsets], data)
