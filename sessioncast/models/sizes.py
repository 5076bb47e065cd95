"""Model size presets: ``FULL`` (the default) for production and ``COMPACT`` for quick test runs.

Both run the same procedures on all rows and features, with the same folds, search spaces and trial counts.
``COMPACT`` uses fewer and shallower trees, so boosting reaches the tree limit before early stopping triggers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from sessioncast.models import tuning
from sessioncast.models.boosting import BoostedTrees
from sessioncast.models.extra_trees import ExtraTrees
from sessioncast.models.factorization import FactorizationMachine
from sessioncast.models.learners import RandomForest, Ridge
from sessioncast.models.stacking import StackingEnsemble
from sessioncast.models.tuning import Search

# Early stopping: boosting ends after this many consecutive trees with no improvement in validation loss.
CLASSIFIER_PATIENCE = 25
REGRESSOR_PATIENCE = 50


@dataclass(frozen=True)
class ModelSizes:
    """Learner configurations for jobs, full size by default. The budget fields cap the trees per tuning trial."""

    classifier: BoostedTrees = BoostedTrees(trees=10_000, classify=True)
    regressor: BoostedTrees = BoostedTrees(trees=2_500)
    curve_length: int = 2_500
    fixed_booster: BoostedTrees = BoostedTrees()
    forest: RandomForest = RandomForest()
    extra_trees: ExtraTrees = ExtraTrees()
    factorization: FactorizationMachine = FactorizationMachine()
    ridge: Ridge = Ridge()
    boosting_trials: int = 50
    boosting_budget: int | None = None
    forest_budget: int | None = None
    trials_per_family: int = 25

    def regressor_search(self) -> Search:
        return Search(
            self.regressor,
            tuning.BOOSTED_SPACE,
            self.boosting_trials,
            tree_budget=self.boosting_budget,
        )

    def stack(self) -> StackingEnsemble:
        base_learners = {
            "forest_pred": self.forest,
            "extra_trees_pred": self.extra_trees,
            "boosted_pred": self.fixed_booster,
            "factorization_pred": self.factorization,
            "ridge_pred": self.ridge,
        }
        return StackingEnsemble(base_learners, final=replace(self.forest, seed=42))


FULL = ModelSizes()

_SHALLOW = BoostedTrees(trees=10, learning_rate=0.3, max_depth=3, max_bins=100)
COMPACT = ModelSizes(
    classifier=replace(_SHALLOW, learning_rate=1.0, classify=True),
    regressor=_SHALLOW,
    curve_length=60,
    fixed_booster=_SHALLOW,
    forest=RandomForest(trees=12, max_depth=7, min_leaf_rows=20),
    extra_trees=ExtraTrees(trees=12, max_depth=6),
    factorization=FactorizationMachine(passes=20),
    boosting_budget=3,
    forest_budget=8,
)
