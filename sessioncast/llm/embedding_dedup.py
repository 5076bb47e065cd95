"""Semantic deduplication of embeddings by cosine similarity within k-means cells, following Abbas et al. (2023).

Exact duplicates are first collapsed into one vector with a count. Each vector is then assigned to several of its
nearest cells (multi-probe), so that pairs near a cell boundary are still compared. Large cells are split into blocks,
and each pair of blocks (a tile) is processed independently. Candidate pairs are never shuffled: each task emits a
match count per vector, and only enough edges to preserve the connected components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.components import merge_labels, propagate_min_leader
from sessioncast.llm.kmeans import fit_centroids, normalize_rows, with_nearest_cells
from sessioncast.operators.joins import lookup
from sessioncast.runtime import materialize

# Two hashes with different seeds form a composite key for each vector.
_DIGEST = ["digest_a", "digest_b"]
_PRODUCTS_PER_STRIP = 1_000_000
_KMEANS_PASSES = 4


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    num_probes: int = 6,
    rows_per_cell: int = 256,
    rows_per_block: int = 4096,
    samples_per_cell: int = 64,
    max_centroid_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Two rows are linked if they share a cell and their double-precision cosine similarity is at least ``threshold``.
    Returns each row's ``vec_id``, ``n_links`` (its number of direct links), ``component_id`` (the minimum id in its
    component) and ``kept`` (whether it has that id). There are no false positives, and increasing ``num_probes``
    (cells per vector) improves recall.

    There is at most one cell per ``rows_per_cell`` distinct vectors, subject to ``max_centroid_bytes``. Centroids are
    fitted on about ``samples_per_cell`` vectors each, but all vectors are compared. A task holds at most two blocks
    of about ``rows_per_block`` rows.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked. Vectors of
    different dimensions are not linked to each other. Duplicate rows count as copies, and all rows whose id equals
    the component id are kept. A component id is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    hashed = _with_digests(vectors)
    by_vector = hashed.dropna(subset=_DIGEST).groupBy(*_DIGEST, "vector")
    distinct = by_vector.agg(
        F.min("vec_id").alias("leader"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    centroids = _train_centroids(
        distinct, num_probes, rows_per_cell, samples_per_cell, max_centroid_bytes
    )
    assigned = materialize(
        with_nearest_cells(
            distinct.select("node", "copies", "vector"), centroids, num_probes
        )
    )
    tiles = _replicate_to_tiles(assigned, rows_per_block).groupBy(
        "width", "cell", "first_block", "second_block"
    )
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold), "node long, root long, links long"
    )
    edges = materialize(edges)

    nodes = distinct.drop("vector").join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    groups = propagate_min_leader(nodes, edges.filter("node != root"))
    groups = groups.selectExpr(
        *_DIGEST, "leader", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    component_id = F.coalesce("leader", "vec_id")
    return lookup(hashed.drop("vector"), groups, _DIGEST).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Return each id and vector with its digests, which are null if the vector cannot be normalized."""
    vector = F.col("embedding")
    # Spark orders NaN above infinity, so a single comparison excludes both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~F.exists(vector, F.isnull)
    digests = [
        F.when(is_valid, F.xxhash64(F.lit(seed), vector)).alias(name)
        for seed, name in enumerate(_DIGEST)
    ]
    return vectors.select("vec_id", vector.alias("vector"), *digests)


def _train_centroids(
    distinct: DataFrame,
    num_probes: int,
    rows_per_cell: int,
    samples_per_cell: int,
    max_bytes: int,
) -> np.ndarray:
    count, dim = distinct.agg(
        F.count("*"), F.mode(F.size("vector"), deterministic=True)
    ).first()
    # Above the square-root bound, cell assignment would cost more than the comparisons it saves.
    num_cells = (
        min(
            count // rows_per_cell,
            num_probes * math.isqrt(count),
            max_bytes // (4 * dim),
        )
        if count
        else 0
    )
    if num_cells <= num_probes:
        # Every vector would be assigned to every cell, so a single cell is equivalent.
        return np.ones((1, 1), np.float32)
    sample = distinct.filter(
        F.pmod(_DIGEST[0], F.lit(count)) < num_cells * samples_per_cell
    )
    return fit_centroids(sample, num_cells, dim, _KMEANS_PASSES)


def _replicate_to_tiles(assigned: DataFrame, rows_per_block: int) -> DataFrame:
    """Replicate each vector to every block pair that includes its own block, in each of its cells."""
    members = assigned.withColumns(
        {"cell": F.explode("cells"), "width": F.size("vector")}
    )
    one_row_per_cell = members.groupBy("cell").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    return (
        members.join(F.broadcast(one_row_per_cell), "cell")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
        .drop("blocks", "other")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute a tile's cosine similarities in row strips, and return ``root`` and ``links`` per linked vector."""
    num_rows = tile.num_rows
    cell = tile["cell"][0].as_py()
    min_cells = (
        pc.list_flatten(tile["cells"]).to_numpy().reshape(num_rows, -1).min(axis=1)
    )
    tile = tile.take(np.lexsort([min_cells, tile["block"].to_numpy()]))
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors, cells = (
        pc.list_flatten(tile[name]).to_numpy().reshape(num_rows, -1)
        for name in ("vector", "cells")
    )
    unit_vectors = normalize_rows(vectors)
    left_end = np.searchsorted(blocks, tile["first_block"][0].as_py(), side="right")
    right_start = np.searchsorted(blocks, tile["second_block"][0].as_py())

    link_counts = np.zeros(num_rows, np.int64)
    labels = np.arange(num_rows)
    strip_size = max(1, _PRODUCTS_PER_STRIP // num_rows)
    for start in range(0, left_end, strip_size):
        strip = slice(start, min(start + strip_size, left_end))
        first_column = max(start, right_start)
        columns = first_column + np.flatnonzero(
            ~_strip_shares_earlier_cell(cells[first_column:], cell, cells[strip])
        )
        left, right = np.nonzero(
            unit_vectors[strip] @ unit_vectors[columns].T >= threshold
        )
        left, right = left + start, columns[right]
        is_new_pair = (left < right) & ~_pairs_share_earlier_cell(
            cells, cell, left, right
        )
        left = left[is_new_pair]
        right = right[is_new_pair]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        merge_labels(labels, left, right)
    return pa.table(
        {"node": nodes, "root": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)


def _strip_shares_earlier_cell(
    cells: np.ndarray, cell: int, strip_cells: np.ndarray
) -> np.ndarray:
    """Flag vectors that share a lower-numbered cell with the whole strip, as dense clusters do in all but one cell."""
    cell_ids, counts = np.unique(strip_cells, return_counts=True)
    return np.isin(
        cells, cell_ids[(cell_ids < cell) & (counts == len(strip_cells))]
    ).any(axis=1)


def _pairs_share_earlier_cell(
    cells: np.ndarray, cell: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell, where they are counted instead."""
    shares_cell = np.zeros(len(left), bool)
    right_cells = np.ascontiguousarray(cells[right].T)
    for left_cells in cells[left].T:
        shares_cell |= (left_cells < cell) & (right_cells == left_cells).any(axis=0)
    return shares_cell
