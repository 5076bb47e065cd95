"""Extremely randomized trees (Geurts, Ernst and Wehenkel, 2006), which MLlib does not provide.

All trees are grown together, level by level. Each step takes two passes over the data: one to compute the range of
every feature in every frontier node, and one to aggregate the rows at or below a random threshold in each range.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.models.learners import (
    MAX_DEPTH,
    MAX_NODES,
    Learner,
    Model,
    ModelTooLarge,
    check_node_limit,
)
from sessioncast.models.matrix import feature_values, estimate_fit_parallelism
from sessioncast.models.passes import PassRunner, passes_over, predict_blocks
from sessioncast.runtime import run_concurrently

logger = logging.getLogger(__name__)

# A forest is a flat array of these records, roots first. The right child is at index left + 1.
_NODE = np.dtype(
    [
        ("tree", "i4"),
        ("depth", "i4"),
        ("feature", "i4"),
        ("left", "i4"),
        ("threshold", "f8"),
        ("mean", "f8"),
    ]
)
_LEAF = -1

# Maximum nodes times features per pass. Bounds both task memory and result size.
_CELLS_PER_PASS = 2_000_000
# Sized so that a batch fits in the CPU cache.
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class ExtraTrees(Learner):
    """Extra-trees regressor without bootstrapping. Each node draws one threshold per feature and uses the best.

    Deep trees with small leaves scale with the data size, so fitting fails once the forest exceeds ``max_nodes``.
    """

    trees: int = 500
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    max_nodes: int = MAX_NODES
    seed: int = 1

    def fit(self, rows: DataFrame, label_col: str) -> ExtraTreesModel:
        with passes_over(rows, label_col) as runner:
            (state,) = _grow_forests([self], runner, at_once=1)
        check_node_limit(len(state.nodes), self.max_nodes)
        return ExtraTreesModel(state.nodes, self.trees)

    @classmethod
    def try_variants[T](
        cls,
        variants: Sequence[Self],
        rows: DataFrame,
        label_col: str,
        evaluate: Callable[[Model], T],
    ) -> list[T | None]:
        """Fit and evaluate the variants on one copy of the data, sharing passes while their forests are identical."""
        scores = {}
        with passes_over(rows, label_col) as runner:
            for state in _grow_forests(
                variants, runner, estimate_fit_parallelism(rows)
            ):
                learner = state.variants[0]
                try:
                    check_node_limit(len(state.nodes), learner.max_nodes)
                    scores |= dict.fromkeys(
                        state.variants,
                        evaluate(ExtraTreesModel(state.nodes, learner.trees)),
                    )
                except ModelTooLarge as exc:
                    logger.warning("No score for %s: %s", state.variants, exc)
        return [scores.get(variant) for variant in variants]

    def _split(self, candidates: _SplitCandidates) -> tuple[np.ndarray, np.ndarray]:
        """Apply each node's best split. Return the updated forest and the indices of the splittable children."""
        counts, sums, (low, high) = (
            candidates.counts,
            candidates.label_sums,
            candidates.label_range,
        )
        is_valid = (counts >= self.min_leaf_rows).all(axis=2) & (low < high)
        split_scores = np.where(
            is_valid, (sums**2 / np.maximum(counts, 1)).sum(axis=2), -np.inf
        )
        splittable = np.flatnonzero(is_valid.any(axis=1))
        best = splittable, split_scores[splittable].argmax(axis=1)

        nodes = candidates.nodes
        parents = candidates.chosen[splittable]
        means = np.clip(sums[best] / counts[best], low[splittable], high[splittable])
        children = _create_leaves(
            nodes["tree"][parents].repeat(2),
            nodes["depth"][parents].repeat(2) + 1,
            means.ravel(),
        )
        forest = np.concatenate([nodes, children])
        forest["feature"][parents] = best[1]
        forest["threshold"][parents] = candidates.thresholds[best]
        forest["left"][parents] = np.arange(len(nodes), len(forest), 2)
        has_min_rows = counts[best].ravel() >= max(
            self.min_split_rows, 2 * self.min_leaf_rows
        )
        return forest, len(nodes) + np.flatnonzero(
            has_min_rows & (children["depth"] < self.max_depth)
        )


@dataclass(frozen=True)
class ExtraTreesModel:
    nodes: np.ndarray
    trees: int

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(
            name, predict_blocks(partial(_predict_forest, self.nodes, self.trees))
        )


@dataclass(frozen=True)
class _ForestState:
    """A partially built forest shared by ``variants``. ``waiting`` holds the indices of nodes still to be split."""

    variants: list[ExtraTrees]
    nodes: np.ndarray
    waiting: np.ndarray
    random: np.random.Generator

    @property
    def goes_on(self) -> bool:
        return len(self.waiting) > 0 and len(self.nodes) <= self.variants[0].max_nodes

    def step(self, runner: PassRunner, num_cols: int) -> list[_ForestState]:
        """Split the next batch of nodes. Variants whose splits diverge get separate states."""
        chosen, remaining = np.split(self.waiting, [_CELLS_PER_PASS // num_cols])
        candidates = _SplitCandidates.draw(
            runner, num_cols, self.nodes, chosen, self.random
        )
        next_states = {}
        for variant in self.variants:
            nodes, children = variant._split(candidates)
            state = _ForestState(
                [], nodes, np.concatenate([remaining, children]), deepcopy(self.random)
            )
            next_states.setdefault(
                (nodes.tobytes(), children.tobytes()), state
            ).variants.append(variant)
        return list(next_states.values())


def _grow_forests(
    variants: Sequence[ExtraTrees], runner: PassRunner, at_once: int
) -> Iterator[_ForestState]:
    """Train the variants, yielding each distinct forest as soon as it is complete or exceeds ``max_nodes``."""
    num_cols, mean = runner.rows.agg(
        F.max(F.size(feature_values())) + 1, F.avg("label")
    ).first()
    variant_groups = defaultdict(list)
    for variant in variants:
        variant_groups[variant.trees, variant.seed, variant.max_nodes].append(variant)
    pending = [
        _ForestState(
            group,
            _create_leaves(np.arange(trees), depth=0, mean=mean),
            np.arange(trees),
            np.random.default_rng(seed),
        )
        for (trees, seed, _), group in variant_groups.items()
    ]
    while pending:
        jobs = [partial(state.step, runner, num_cols) for state in pending[:at_once]]
        next_states = [
            state
            for states in run_concurrently(runner.pieces.sparkSession, jobs)
            for state in states
        ]
        pending[:at_once] = [state for state in next_states if state.goes_on]
        yield from (state for state in next_states if not state.goes_on)


@dataclass(frozen=True)
class _SplitCandidates:
    """One threshold per chosen node and feature, with the row count and label sum on each side of the split."""

    nodes: np.ndarray
    chosen: np.ndarray
    thresholds: np.ndarray
    counts: np.ndarray
    label_sums: np.ndarray
    label_range: tuple[np.ndarray, np.ndarray]

    @classmethod
    def draw(
        cls,
        runner: PassRunner,
        num_cols: int,
        nodes: np.ndarray,
        chosen: np.ndarray,
        rng: np.random.Generator,
    ) -> _SplitCandidates:
        shape = (2, len(chosen), num_cols)
        subforest = _select_trees(nodes, chosen)
        low, negated_high = runner.least(
            partial(_task_ranges, *subforest, shape), shape
        )
        thresholds = low + rng.random(low.shape) * (-negated_high - low)
        # An infinite threshold matches every row, so the label column yields the totals for the whole node.
        thresholds[:, -1] = np.inf
        left_totals = runner.total(
            partial(_task_totals_below, *subforest, thresholds), shape
        )
        counts, label_sums = np.stack(
            [left_totals[..., :-1], left_totals[..., -1:] - left_totals[..., :-1]],
            axis=-1,
        )
        return cls(
            nodes,
            chosen,
            thresholds,
            counts,
            label_sums,
            (low[:, -1:], -negated_high[:, -1:]),
        )


def _select_trees(
    nodes: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return only the trees a pass needs (those containing a chosen node) and the remapped ``chosen`` indices."""
    tree_ids = np.unique(nodes["tree"][chosen])
    node_ids = np.flatnonzero(np.isin(nodes["tree"], tree_ids))
    forest = nodes[node_ids]
    forest["tree"], forest["left"] = np.searchsorted(
        tree_ids, forest["tree"]
    ), np.searchsorted(node_ids, forest["left"])
    return forest, np.searchsorted(node_ids, chosen)


def _task_ranges(
    nodes: np.ndarray, chosen: np.ndarray, shape: tuple, blocks: Iterator[np.ndarray]
) -> np.ndarray:
    """Compute the minimum and negated maximum of each column for each chosen node."""
    low = np.full(shape[1:], np.inf)
    high = np.full(shape[1:], -np.inf)
    for position, batch in _rows_by_node(blocks, nodes, chosen):
        np.minimum(low[position], batch.min(axis=0), out=low[position])
        np.maximum(high[position], batch.max(axis=0), out=high[position])
    return np.stack([low, -high])


def _task_totals_below(
    nodes: np.ndarray,
    chosen: np.ndarray,
    thresholds: np.ndarray,
    blocks: Iterator[np.ndarray],
) -> np.ndarray:
    """Compute the count and label sum of the rows at or below each threshold."""
    totals = np.zeros((2, *thresholds.shape))
    for position, batch in _rows_by_node(blocks, nodes, chosen):
        totals[:, position] += np.array([np.ones(len(batch)), batch[:, -1]]) @ (
            batch <= thresholds[position]
        )
    return totals


def _rows_by_node(
    blocks: Iterator[np.ndarray], nodes: np.ndarray, chosen: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (position in ``chosen``, row batch) pairs for the rows routed to each chosen node."""
    position_by_node = np.full(len(nodes), -1)
    position_by_node[chosen] = np.arange(len(chosen))
    for block in blocks:
        for root in np.unique(nodes["tree"][chosen]):
            positions = position_by_node[_find_leaves(nodes, root, block)]
            order = np.argsort(positions, kind="stable")[
                np.count_nonzero(positions < 0) :
            ]
            unique_positions, starts = np.unique(positions[order], return_index=True)
            for position, row_indices in zip(
                unique_positions, np.split(order, starts)[1:], strict=True
            ):
                for start in range(0, len(row_indices), _ROWS_PER_BATCH):
                    yield position, block.take(
                        row_indices[start : start + _ROWS_PER_BATCH], axis=0
                    )


def _predict_forest(nodes: np.ndarray, trees: int, features: np.ndarray) -> np.ndarray:
    return (
        sum(nodes["mean"][_find_leaves(nodes, root, features)] for root in range(trees))
        / trees
    )


def _find_leaves(nodes: np.ndarray, root: int, rows: np.ndarray) -> np.ndarray:
    """Traverse the tree at ``root`` and return the leaf index for each row."""
    node_ids = np.full(len(rows), root)
    active = np.arange(len(rows))
    while len(active := active[nodes["feature"][node_ids[active]] != _LEAF]):
        current = node_ids[active]
        node_ids[active] = nodes["left"][current] + (
            rows[active, nodes["feature"][current]] > nodes["threshold"][current]
        )
    return node_ids


def _create_leaves(
    tree_ids: np.ndarray, depth: np.ndarray | int, mean: np.ndarray | float
) -> np.ndarray:
    leaves = np.zeros(len(tree_ids), dtype=_NODE)
    leaves["tree"], leaves["depth"], leaves["mean"], leaves["feature"] = (
        tree_ids,
        depth,
        mean,
        _LEAF,
    )
    return leaves
