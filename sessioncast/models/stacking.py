"""Stacked generalization (Wolpert, 1992): a meta-learner trained on the predictions of base learners."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.models.cross_validation import FoldModels, fold_splits
from sessioncast.models.learners import Learner, Model
from sessioncast.models.matrix import (
    FEATURES,
    estimate_fit_parallelism,
    append_features,
)
from sessioncast.operators.folds import FOLD, hash_fold
from sessioncast.operators.metrics import root_mean_squared_error
from sessioncast.runtime import materialize, run_concurrently, create_small_dataframe

_ALL_ROWS = None


@dataclass(frozen=True)
class StackingEnsemble(Learner):
    """Trains the meta-learner ``final`` on out-of-fold predictions from the base learners in ``members``.

    With ``restack``, the meta-learner also receives the original features. With ``retrain``, new rows are
    scored by base learners refitted on all rows; otherwise the fold models' predictions are averaged. An
    ensemble is itself a learner, so it can be another ensemble's meta-learner to add a third level.
    """

    members: Mapping[str, Learner]
    final: Learner
    folds: int = 3
    restack: bool = True
    retrain: bool = True
    fold_key: str = "row_id"
    seed: int = 12345

    def fit(self, df: DataFrame, label: str) -> StackingModel:
        splits = fold_splits(
            df.withColumn(FOLD, hash_fold(self.fold_key, self.folds, self.seed))
        )
        train_sets = {fold: train_df for fold, (train_df, _) in splits.items()}
        if self.retrain:
            train_sets[_ALL_ROWS] = df
        fits = {
            (name, fold): partial(learner.fit, train_df, label)
            for name, learner in self.members.items()
            for fold, train_df in train_sets.items()
        }
        models = dict(
            zip(
                fits,
                run_concurrently(
                    df.sparkSession, fits.values(), estimate_fit_parallelism(df)
                ),
                strict=True,
            )
        )

        fold_predictions = [
            _add_member_predictions(
                {name: models[name, fold] for name in self.members}, validation_df
            )
            for fold, (_, validation_df) in splits.items()
        ]
        oof_df = materialize(reduce(DataFrame.unionByName, fold_predictions))
        rmse_exprs = [
            root_mean_squared_error(F.col(label), F.col(name)).alias(name)
            for name in self.members
        ]
        meta_train_df = append_features(oof_df, list(self.members), self.restack).drop(
            *self.members
        )
        base_models = {
            name: (
                models[name, _ALL_ROWS]
                if self.retrain
                else FoldModels({fold: models[name, fold] for fold in splits})
            )
            for name in self.members
        }
        meta_model = self.final.fit(meta_train_df, label)
        return StackingModel(
            base_models,
            meta_model,
            self.restack,
            oof_df.agg(*rmse_exprs).first().asDict(),
        )


@dataclass(frozen=True)
class StackingModel:
    members: Mapping[str, Model]
    final: Model
    restack: bool
    held_out_rmse: Mapping[str, float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.predict_with_members(df, output_col).drop(*self.members)

    def predict_with_members(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column named after each base model, and the final prediction as ``output_col``."""
        backup_col = f"_features_of_{'_'.join(self.members)}"
        predictions_df = _add_member_predictions(self.members, df).withColumn(
            backup_col, F.col(FEATURES)
        )
        scored_df = self.final.predict(
            append_features(predictions_df, list(self.members), self.restack),
            output_col,
        )
        return scored_df.withColumn(FEATURES, F.col(backup_col)).drop(backup_col)

    def member_errors(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.held_out_rmse.items(), "member string, held_out_rmse double"
        )


def _add_member_predictions(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    for name, model in models.items():
        df = model.predict(df, name)
    return df
