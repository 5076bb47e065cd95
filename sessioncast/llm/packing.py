"""Pack documents into fixed-length training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm keeps open sequences spread over many fill levels, so that most documents exactly fill a remaining gap.
It runs online: each document is placed on arrival without buffering, which keeps per-task memory usage low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.batches import (
    slice_batches,
    sizes_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from sessioncast.llm.tokenizing import broadcast_encoder
from sessioncast.llm.words import ID

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.005,
    stream_docs: int = 4096,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text``, append ``eos_id``, and pack into sequences of ``window`` tokens.

    Returns one row per document piece, with ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id``, its ``offset`` in that sequence, and the token ``ids``. Long documents
    are split into full sequences and a remainder. Further splits occur only while the overall padding ratio exceeds
    ``max_padding``; a value of 1 disables them. Documents are hash-partitioned by id and text into streams of about
    ``stream_docs`` documents. Each stream is packed independently in hash order, so the result does not depend on
    the cluster.

    A null or empty text produces only the EOS token. Duplicate rows and null ids are packed like any other row.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if window < 1 or max_padding < 0:
        raise ValueError(
            "window must be positive, and max_padding must not be negative"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, open_sequences = None, None
        for batch in slice_batches(batches, "text"):
            offsets, data = unpack_binary_array(encoder().encode(batch["text"]))
            counts = np.diff(offsets) // ID.itemsize
            pieces = []
            for row, (stream, num_tokens) in enumerate(
                zip(batch["stream"].to_pylist(), counts.tolist(), strict=True)
            ):
                if stream != current_stream:
                    current_stream = stream
                    open_sequences = OpenSequenceIndex(
                        window, first_sequence=stream << _SEQUENCE_BITS
                    )
                start = 0
                while start < num_tokens:
                    length = open_sequences.next_length(num_tokens - start, max_padding)
                    pieces.append(
                        (row, start, length, num_tokens, *open_sequences.place(length))
                    )
                    start += length
            rows, starts, lengths, *placement = np.array(pieces, np.int64).T
            ids = pack_binary_array(sizes_to_offsets(lengths), data.view(ID)).cast(
                pa.binary()
            )
            names = [
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
                "ids",
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(rows), starts, lengths, *placement, ids],
                names=names,
            )

    num_streams = max(1, math.ceil(docs.count() / stream_docs))
    num_partitions = min(
        num_streams, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    doc_hash = F.xxhash64("doc_id", "text")
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .withColumn("stream", F.pmod(doc_hash, F.lit(num_streams)).cast("int"))
        .repartitionById(num_partitions, "stream")
        .sortWithinPartitions("stream", doc_hash, "doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` padded to ``window`` tokens.

    ``length`` excludes padding. ``doc_ids`` and ``offsets`` mark where each piece starts, for masking
    cross-document attention.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, window * ID.itemsize, F.lit(np.array([pad_id], ID).tobytes())
    )
    boundary_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select(
        "sequence_id", "length", *boundary_cols, padded.alias("ids")
    )


class OpenSequenceIndex:
    """Partially filled sequences, indexed by fill level."""

    def __init__(self, window: int, first_sequence: int = 0):
        self._window = window
        self._first_sequence = first_sequence
        self._sequences = 0
        self._tokens = 0
        self._open: list[list[int]] = [[] for _ in range(window)]
        # Change in the sum of squared counts when a sequence leaves or enters a level. Empty and full levels cost 0.
        self._leaving = np.concatenate([[0], np.full(window - 1, np.inf)])
        self._entering = np.concatenate([np.ones(window), [0]])

    def next_length(self, remaining: int, max_padding: float) -> int:
        """Return the next piece's length. If padding exceeds the limit, a remainder is capped at the largest gap."""
        if (
            remaining >= self._window
            or self._tokens >= (1 - max_padding) * self._sequences * self._window
        ):
            return min(remaining, self._window)
        lowest_level = 1 + int(np.isfinite(self._leaving[1:]).argmax())
        return min(remaining, self._window - lowest_level)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece the sequence id and offset that minimize the sum of squares. Ties go to the fullest."""
        max_level = self._window - length
        level = max_level - int(
            (self._leaving[: max_level + 1] + self._entering[length:])[::-1].argmin()
        )
        if level:
            sequence_id = self._open[level].pop()
            self._recount(level)
        else:
            sequence_id = self._first_sequence + self._sequences
            self._sequences += 1
        self._tokens += length
        if level + length < self._window:
            self._open[level + length].append(sequence_id)
            self._recount(level + length)
        return sequence_id, level

    def _recount(self, level: int) -> None:
        count = len(self._open[level])
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._entering[level] = 1 + 2 * count
