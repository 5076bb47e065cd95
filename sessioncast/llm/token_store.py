"""On-disk storage for token ids, with each document compressed independently using a shared zstandard dictionary.

The dictionary lets even short documents compress well, and any document can be read without decompressing its
neighbours. A store is a folder of three Parquet tables, so Spark's commit protocol protects it from task failures:

``header``  one row: the ``dictionary``, its ``dictionary_sha256``, and ``id_bytes``, the width of a little-endian id
``blocks``  one row per block of documents in id order: the concatenated zstandard ``frames``, the index (``doc_ids``,
            ``frame_offsets``, and ``token_offsets`` relative to the block's ``part``), and the dictionary hash
``parts``   the starting token offset of each partition; written last, so its presence marks the store as complete
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from sessioncast.llm.batches import (
    slice_batches,
    sizes_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from sessioncast.llm.tokenizing import (
    DocumentEncoder,
    read_vocabulary,
    broadcast_encoder,
)
from sessioncast.llm.words import ID
from sessioncast.runtime import create_small_dataframe

_BLOCKS = pa.schema(
    {
        "part": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "token_offsets": pa.list_(pa.int64()),
        "frame_offsets": pa.list_(pa.int64()),
        "frames": pa.binary(),
    }
)
_BLOCK_BYTES = 64 * 1024
_ROW_GROUP_BYTES = 8 * 1024**2
_SHORT_TEXT_BYTES = 4096


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    compression_level: int = 3,
    dictionary_bytes: int = 112 * 1024,
    max_samples: int = 2000,
) -> None:
    """Tokenize each row's ``text``, append ``end_id``, and write a new token store sorted by ``doc_id``.

    The dictionary is trained on the token ids of at most ``max_samples`` short documents. With too few samples it
    is empty, which affects only the compression ratio. A null or empty text is stored as just the end id, and each
    document is one frame regardless of length. Null ids sort first, ties are broken by text hash, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces an empty store. Fails without modifying
    the folder if it already contains a store.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    vocabulary = Tokenizer.from_buffer(
        read_vocabulary(spark, tokenizer_path)
    ).get_vocab()
    id_dtype = np.dtype("<u2") if max(end_id, *vocabulary.values()) < 1 << 16 else ID

    dictionary = _train_dictionary(
        _sample_ids(texts, get_encoder, id_dtype, max_samples),
        dictionary_bytes,
        compression_level,
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    header = [(dictionary, digest, id_dtype.itemsize)]
    create_small_dataframe(
        spark, header, "dictionary binary, dictionary_sha256 string, id_bytes int"
    ).write.parquet(f"{folder}/header")

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        tokens_before = 0
        for batch in slice_batches(batches, "text"):
            serialized_docs = _encode_and_serialize(
                get_encoder(), batch["text"], id_dtype
            )
            token_offsets = (
                tokens_before
                + sizes_to_offsets(list(map(len, serialized_docs))) // id_dtype.itemsize
            )
            tokens_before = token_offsets[-1]
            yield _build_blocks(
                batch, list(map(compressor.compress, serialized_docs)), token_offsets
            )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        compress_batches, from_arrow_schema(_BLOCKS)
    )
    metadata = {
        "first_id": F.array_min("doc_ids"),
        "last_id": F.array_max("doc_ids"),
        "dictionary_sha256": F.lit(digest),
    }
    writer = blocks.withColumns(metadata).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(f"{folder}/blocks", compression="none")

    token_count = F.max(F.array_max("token_offsets")).alias("tokens")
    partition_counts = (
        spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(token_count)
    )
    start_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_counts.select("part", start_offset.alias("tokens_before")).write.parquet(
        f"{folder}/parts"
    )


def read_token_store(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, its global token offset as ``start``, and its 32-bit token ``ids``.

    If an inclusive ``id_range`` of document ids is given, row groups outside it are skipped and only matching
    frames are decompressed. A corrupt frame or a dictionary hash mismatch raises an error.
    """
    header = spark.read.parquet(f"{folder}/header").first()
    dictionary = bytes(header["dictionary"])
    id_dtype = np.dtype(f"<u{header['id_bytes']}")
    digest = hashlib.sha256(dictionary).hexdigest()

    def is_in_range(doc_id: int | None) -> bool:
        return id_range is None or (
            doc_id is not None and id_range[0] <= doc_id <= id_range[1]
        )

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in slice_batches(batches, "frames"):
            doc_ids, starts, serialized_docs = [], [], []
            for block in batch.to_pylist():
                if block["dictionary_sha256"] != digest:
                    raise ValueError(
                        f"The dictionary in {folder} is not the one that its blocks were written with"
                    )
                index = (
                    block["doc_ids"],
                    block["token_offsets"][:-1],
                    pairwise(block["frame_offsets"]),
                )
                for doc_id, start, frame_bounds in zip(*index, strict=True):
                    if is_in_range(doc_id):
                        doc_ids.append(doc_id)
                        starts.append(block["tokens_before"] + start)
                        serialized_docs.append(
                            decompressor.decompress(
                                block["frames"][slice(*frame_bounds)]
                            )
                        )
            offsets = (
                sizes_to_offsets(list(map(len, serialized_docs))) // id_dtype.itemsize
            )
            ids = pack_binary_array(
                offsets, np.frombuffer(b"".join(serialized_docs), id_dtype).astype(ID)
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": pa.array(starts, pa.int64()),
                    "ids": ids,
                }
            )

    blocks = spark.read.parquet(f"{folder}/blocks")
    if id_range is not None:
        blocks = blocks.where(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )
    partition_offsets = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    return blocks.join(partition_offsets, "part").mapInArrow(
        decompress_batches, "doc_id long, start long, ids binary"
    )


def _encode_and_serialize(
    encoder: DocumentEncoder, texts: pa.Array, id_dtype: np.dtype
) -> list[bytes]:
    offsets, data = unpack_binary_array(encoder.encode(texts))
    return pack_binary_array(
        offsets // ID.itemsize, data.view(ID).astype(id_dtype)
    ).to_pylist()


def _sample_ids(
    texts: DataFrame,
    get_encoder: Callable[[], DocumentEncoder],
    id_dtype: np.dtype,
    max_samples: int,
) -> list[bytes]:
    """Return the serialized token ids of up to ``max_samples`` distinct short texts, sampled by hash."""

    @F.arrow_udf("binary")
    def encode_texts(column: pa.Array) -> pa.Array:
        return pa.array(
            _encode_and_serialize(get_encoder(), column, id_dtype), pa.binary()
        )

    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(1, texts.count())))
    sampled_df = (
        texts.where(
            (hash_bucket < max_samples) & (F.octet_length("text") <= _SHORT_TEXT_BYTES)
        )
        .select("text")
        .distinct()
    )
    return sorted(
        sampled_df.orderBy("text")
        .limit(max_samples)
        .select(encode_texts("text"))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def _train_dictionary(samples: list[bytes], size: int, compression_level: int) -> bytes:
    try:
        return (
            zstandard.train_dictionary(
                size, samples, k=256, d=6, level=compression_level
            ).as_bytes()
            if samples
            else b""
        )
    except zstandard.ZstdError:
        # zstandard raises this error when there are too few training samples.
        return b""


def _build_blocks(
    batch: pa.RecordBatch, frames: list[bytes], token_offsets: np.ndarray
) -> pa.RecordBatch:
    frame_offsets = sizes_to_offsets(list(map(len, frames)))
    doc_ids = batch["doc_id"].to_pylist()
    _, starts = np.unique(frame_offsets[:-1] // _BLOCK_BYTES, return_index=True)
    blocks = [
        {
            "part": batch["part"][0].as_py(),
            "doc_ids": doc_ids[start:end],
            "token_offsets": token_offsets[start : end + 1],
            "frame_offsets": frame_offsets[start : end + 1] - frame_offsets[start],
            "frames": b"".join(frames[start:end]),
        }
        for start, end in pairwise([*starts, len(frames)])
    ]
    return pa.RecordBatch.from_pylist(blocks, _BLOCKS)
