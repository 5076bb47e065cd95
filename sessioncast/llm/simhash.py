"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), bucketed by Golay-code keys.

For a Hamming distance of d, a fingerprint is split into more than d segments, treated cyclically. For any two
fingerprints within that distance, some segment matches exactly while the next differs in at most two bits and
therefore shares a nearby Golay codeword. Combining each segment with each codeword index of the next yields
bucket keys with no false negatives. At distance two there are about 16 keys of 33 bits; keying on three plain
segments would put 4,096 times as many rows in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.llm import golay
from sessioncast.llm.batches import rebatch_by_key
from sessioncast.llm.components import LINK_SCHEMA, to_star_links, propagate_min_leader
from sessioncast.naming import deduplicate_names
from sessioncast.operators.joins import lookup
from sessioncast.runtime import materialize

MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_SHINGLES_PER_BLOCK = 60_000
_KEYS_PER_BLOCK = 200_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Buckets with more than ``max_bucket_size`` fingerprints use an
    exact alternative to pairwise comparison, so that setting affects only performance.

    Null, empty and blank texts have fingerprint 0 and are linked like any others. Texts are never truncated, and
    duplicate rows are preserved. Rows with a null id are linked too, but ``component_id`` is null only if every
    id in the component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance, max_bucket_size)
    return grouped_df.selectExpr(
        "identity.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` component, preserving all columns.

    Ties are broken by the smallest text hash, and exact duplicates are reduced to one row.
    """
    key_col, row_number_col = deduplicate_names(["identity", "copy"], docs.columns)
    leaders = _assign_groups(docs, shingle_words, max_distance, max_bucket_size).filter(
        "identity = leader"
    )
    leader_docs = docs.withColumn(key_col, _row_identity()).join(
        leaders.select(F.col("identity").alias(key_col)), key_col, "semi"
    )
    ranked_df = leader_docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer: the bitwise majority of its word shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build links between the distinct fingerprints in ``node``.

    The links form the same connected components as linking every pair within ``max_distance`` would.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    keyed_df = _with_bucket_keys(fingerprints.select("node"), max_distance)
    skewed_keys = (
        keyed_df.groupBy("key").count().filter(F.col("count") > max_bucket_size)
    )
    keyed_df = lookup(keyed_df, skewed_keys, ["key"])
    regular_links = _verify_buckets(
        keyed_df.filter("count IS NULL").select("key", "node"), max_distance
    )
    skewed_links = _link_skewed_buckets(
        keyed_df.filter("count IS NOT NULL").select("node").distinct(), max_distance
    )
    return regular_links.union(skewed_links)


def _row_identity() -> Column:
    """Build a compact row key from the id and the text hash. Null ids sort last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``identity``, its fingerprint as ``node``, and its group's minimum identity as ``leader``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    text = F.col("text").cast("binary")
    hashed_df = materialize(
        docs.select(
            _row_identity().alias("identity"), compute_fingerprints(text).alias("node")
        )
    )
    nodes = materialize(
        hashed_df.groupBy("node").agg(F.min("identity").alias("leader"))
    )
    return lookup(
        hashed_df,
        propagate_min_leader(
            nodes, link_fingerprints(nodes, max_distance, max_bucket_size)
        ),
        ["node"],
    )


def _with_bucket_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    num_segments = max(3, max_distance + 1)
    spans = [
        (start, end - start)
        for start, end in pairwise(
            _BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    error_table = golay.build_error_table()

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            segments = [
                fingerprints >> start & (1 << width) - 1 for start, width in spans
            ]
            for i, (_, width) in enumerate(spans):
                # Put the padding in the check bits so that every bit of the codeword index varies.
                rows, codeword_indices = golay.find_nearby_codewords(
                    segments[i] << golay.WORD_BITS - width, error_table
                )
                key_prefix = i << golay.WORD_BITS | segments[i - 1][rows]
                yield pa.record_batch(
                    {
                        "key": key_prefix << golay.INDEX_BITS | codeword_indices,
                        "node": fingerprints[rows],
                    }
                )

    return nodes.mapInArrow(generate_keys, "key long, node long")


def _verify_buckets(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    """Check the Hamming distance of every pair in each bucket, and emit only spanning links for the matches."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, fingerprints in rebatch_by_key(batches, _KEYS_PER_BLOCK):
            pairs = [np.empty((2, 0), np.int64)]
            num_buffered = 0
            rows = np.flatnonzero(keys[1:] == keys[:-1]) + 1
            lag = 1
            while len(rows):
                matches = rows[
                    np.bitwise_count(
                        (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
                    )
                    <= max_distance
                ]
                pairs.append(
                    np.stack([fingerprints[matches], fingerprints[matches - lag]])
                )
                num_buffered += len(matches)
                if num_buffered > _KEYS_PER_BLOCK:
                    pairs = [np.stack(to_star_links(*np.hstack(pairs)).columns)]
                    num_buffered = 0
                lag += 1
                rows = rows[(rows >= lag) & (keys[rows] == keys[rows - lag])]
            yield to_star_links(*np.hstack(pairs))

    return (
        keyed_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(verify_pairs, LINK_SCHEMA)
    )


def _link_skewed_buckets(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints from skewed buckets in linear time by grouping on shared midpoints in Hamming space.

    The number of fingerprints per midpoint is bounded (65 at distance two), regardless of bucket size.
    """
    inner_radius = max_distance // 2
    masks = F.lit(golay.bit_flip_masks(_BITS, max_distance - inner_radius))
    neighbours = nodes.select("node", F.explode(masks).alias("mask")).withColumn(
        "point", F.expr("node ^ mask")
    )
    root = F.min(F.when(F.bit_count("mask") <= inner_radius, F.col("node"))).over(
        Window.partitionBy("point")
    )
    return neighbours.select("node", root.alias("root")).filter("node != root")
