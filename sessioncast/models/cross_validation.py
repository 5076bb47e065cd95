"""K-fold cross-validation: out-of-fold predictions for training data and averaged predictions for new data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.models.boosting import BoostedTrees, Gains
from sessioncast.models.learners import Model
from sessioncast.models.matrix import estimate_fit_parallelism
from sessioncast.operators.folds import FOLD
from sessioncast.runtime import (
    resolve_output_folder,
    run_concurrently,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

type Conversion = Callable[[Column], Column]


def _identity(prediction: Column) -> Column:
    return prediction


@dataclass(frozen=True)
class FoldModels:
    """One model per fold, each trained with that fold held out."""

    by_fold: Mapping[int, Model]

    def held_out(
        self, rows: DataFrame, name: str, convert: Conversion = _identity
    ) -> DataFrame:
        """Add out-of-fold predictions, scoring each training row with the model that held out its ``fold``."""
        partitioned_df = store_partitioned_by_fold(rows)
        fold_dfs = [
            model.predict(partitioned_df.filter(F.col(FOLD) == fold), name)
            for fold, model in self.by_fold.items()
        ]
        return reduce(DataFrame.unionByName, fold_dfs).withColumn(
            name, convert(F.col(name))
        )

    def predict(
        self, rows: DataFrame, name: str, convert: Conversion = _identity
    ) -> DataFrame:
        """Score new rows with every fold model, applying ``convert`` to each prediction before averaging."""
        columns = [f"_fold_{fold}" for fold in self.by_fold]
        for column, model in zip(columns, self.by_fold.values(), strict=True):
            rows = model.predict(rows, column)
        return rows.withColumn(
            name, sum(convert(F.col(column)) for column in columns) / len(columns)
        ).drop(*columns)


def store_partitioned_by_fold(df: DataFrame) -> DataFrame:
    """Write the data to Parquet partitioned by ``fold`` and read it back, enabling partition pruning."""
    path = resolve_output_folder(df.sparkSession, None)
    df.write.partitionBy(FOLD).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def fold_splits(df: DataFrame) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Return the (training, validation) split for each non-empty fold."""
    folds = sorted(row[FOLD] for row in df.select(FOLD).distinct().collect())
    if len(folds) < 2:
        raise ValueError("Cross-validation needs rows in at least two folds")
    return {
        fold: (df.filter(F.col(FOLD) != fold), df.filter(F.col(FOLD) == fold))
        for fold in folds
    }


def fit_boosted_per_fold(
    df: DataFrame, label_col: str, learner: BoostedTrees, patience: int
) -> FoldModels:
    """Fit one boosted model per fold and truncate it to its best iteration on the held-out fold.

    Early stopping uses the held-out fold, so out-of-fold scores are slightly optimistic.
    """
    splits = fold_splits(df)
    jobs = [
        partial(learner.fit_until_stalled, *split, label_col, patience)
        for split in splits.values()
    ]
    results = run_concurrently(df.sparkSession, jobs, estimate_fit_parallelism(df))
    logger.info(
        "Trees kept per fold for %s, of %d: %s",
        label_col,
        learner.trees,
        [result.best_length for result in results],
    )
    return FoldModels(
        {
            fold: result.best_model()
            for fold, result in zip(splits, results, strict=True)
        }
    )


def fold_gains(
    models: FoldModels, df: DataFrame, sources: Sequence[str]
) -> dict[int, Gains]:
    """Compute the feature gains of each fold's boosted regressor on its own training split."""
    fold_stats = df.agg(
        *[
            model.label_spread(F.col(FOLD) != fold)
            for fold, model in models.by_fold.items()
        ]
    ).first()
    jobs = [
        partial(model.gains, df.filter(F.col(FOLD) != fold), sources, label_stats)
        for (fold, model), label_stats in zip(
            models.by_fold.items(), fold_stats, strict=True
        )
    ]
    return dict(
        zip(
            models.by_fold,
            run_concurrently(df.sparkSession, jobs, estimate_fit_parallelism(df)),
            strict=True,
        )
    )


def fold_feature_importance(
    models: FoldModels, df: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return ``gain`` (SSE reduction) and ``gain_share`` for each ``feature`` and 1-based ``fold``."""
    records = [
        (fold + 1, feature, gain, gains.share(feature))
        for fold, gains in fold_gains(models, df, sources).items()
        for feature, gain in gains.by_source.items()
    ]
    return create_small_dataframe(
        df.sparkSession,
        records,
        f"{FOLD} int, feature string, gain double, gain_share double",
    )
