"""Distributed connected components, computed without collecting the edges on one machine.

Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), whose iteration count is roughly
logarithmic in the longest path. Each task also merges its local edges, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.batches import rebatch_by_key
from sessioncast.operators.joins import lookup
from sessioncast.runtime import materialize

LINK_SCHEMA = "node long, root long"

_LINKS_PER_BLOCK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    stars = materialize(
        _merge_local_components(
            edges.select("node", "root").repartition("node", "root")
        )
    )
    while not _is_star_forest(stars):
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        shortcut_edges = lookup(stars, parents, ["root"]).selectExpr(
            "node", "coalesce(parent, root) AS root"
        )
        stars = materialize(_merge_local_components(shortcut_edges.repartition("node")))
    return stars


def propagate_min_leader(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``leader`` with its minimum over each connected component. Expects one row per ``node``."""
    components = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = materialize(components)
    leaders = components.groupBy("root").agg(
        F.min("leader").alias("smallest"), F.count("*").alias("members")
    )
    joined = lookup(components, leaders.filter("members > 1").drop("members"), ["root"])
    return joined.withColumn("leader", F.coalesce("smallest", "leader")).drop(
        "root", "smallest"
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each index pair in place. ``labels`` maps each index to its component's smallest."""
    while len(left):
        left, right = labels[left], labels[right]
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def to_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(nodes))
    merge_labels(labels, *np.split(positions, 2))
    roots = nodes[labels]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _merge_local_components(edges: DataFrame) -> DataFrame:
    """Merge edges to at most one per node per block, so high-degree nodes do not skew a shuffle by ``node``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_star_links(*block) for block in rebatch_by_key(batches, _LINKS_PER_BLOCK)
        )

    return edges.sortWithinPartitions("node").mapInArrow(merge_partition, LINK_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one root and no root has a parent."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (member, has_root, is_root)"
    )
    return (
        roles.groupBy("member")
        .agg(F.expr("sum(has_root) + max(is_root) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
