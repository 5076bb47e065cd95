"""Spherical k-means (Dhillon and Modha, 2001), which clusters vectors into cells by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.batches import sizes_to_offsets
from sessioncast.models.passes import PassRunner
from sessioncast.runtime import cached

_SCORES_PER_BLOCK = 2_000_000
_SCORES_PER_TASK = 200_000_000


def fit_centroids(
    sample: DataFrame, num_cells: int, dim: int, num_passes: int
) -> np.ndarray:
    """Fit up to ``num_cells`` unit-length centroids. ``sample`` must contain at least one ``vector``.

    Centroids are initialized from vectors sampled by hash. In each pass, tasks sum their vectors per cell and only
    the merged sums are collected. An empty cell keeps its previous centroid.
    """

    @F.arrow_udf("array<float>")
    def normalize(column: pa.Array) -> pa.Array:
        return _to_list_array(_to_unit_vectors(column, dim))

    num_rows = sample.count()
    num_tasks = math.ceil(num_rows * num_cells / _SCORES_PER_TASK)
    with cached(
        sample.select("vector")
        .repartition(num_tasks)
        .select(normalize("vector").alias("values"))
    ) as unit_vectors:
        hash_bucket = F.pmod(F.xxhash64("values"), F.lit(num_rows))
        seeds = (
            unit_vectors.filter(hash_bucket < 2 * num_cells + 100)
            .orderBy(hash_bucket, "values")
            .limit(num_cells)
            .toArrow()
        )
        centroids = _to_unit_vectors(seeds["values"].combine_chunks(), dim)
        for _ in range(num_passes):
            sums = PassRunner(unit_vectors, num_tasks).total(
                partial(_sums_per_cell, centroids), centroids.shape
            )
            centroids = np.where(
                sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
            ).astype(np.float32)
    return centroids


def with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, top_k: int
) -> DataFrame:
    """Add ``cells``, the indices of the ``top_k`` centroids most similar to ``vector``."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    top_k, dim = min(top_k, len(centroids)), centroids.shape[1]

    @F.arrow_udf("array<int>")
    def find_nearest_cells(column: pa.Array) -> pa.Array:
        return _to_list_array(
            _find_nearest_centroids(
                _to_unit_vectors(column, dim), centroids_bc.value, top_k
            )
        )

    # Mark the expensive UDF as nondeterministic so that Spark does not re-evaluate it in inferred filters.
    return vectors.withColumn(
        "cells", find_nearest_cells.asNondeterministic()("vector")
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return unit vectors of size ``dim``, zero-padding short inputs and folding long ones so that all get a cell."""
    row_indices = pc.list_parent_indices(vectors).to_numpy()
    positions = (
        np.arange(len(row_indices))
        - sizes_to_offsets(vectors.value_lengths().to_numpy())[row_indices]
    )
    folded = np.bincount(
        row_indices * dim + positions % dim,
        vectors.flatten().to_numpy(),
        len(vectors) * dim,
    )
    return normalize_rows(folded.reshape(-1, dim)).astype(np.float32)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, top_k: int
) -> np.ndarray:
    nearest = np.empty((len(unit_vectors), top_k), np.int32)
    block_size = max(1, _SCORES_PER_BLOCK // len(centroids))
    for start in range(0, len(unit_vectors), block_size):
        scores = unit_vectors[start : start + block_size] @ centroids.T
        for rank in range(top_k):
            nearest[start : start + block_size, rank] = best = scores.argmax(axis=1)
            scores[np.arange(len(best)), best] = -np.inf
    return nearest


def _sums_per_cell(centroids: np.ndarray, blocks: Iterator[np.ndarray]) -> np.ndarray:
    sums = np.zeros(centroids.shape)
    for unit_vectors in blocks:
        np.add.at(
            sums,
            _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0],
            unit_vectors,
        )
    return sums


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    values = pa.array(matrix.ravel())
    return pa.FixedSizeListArray.from_arrays(values, matrix.shape[1]).cast(
        pa.list_(values.type)
    )
