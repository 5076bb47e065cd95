"""Target encoding diagnostics for detecting leakage and tuning smoothing.

All rows in a category share an encoded value, so their squared error can be computed from the target's
count, mean and variance. This avoids joining the encodings back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.operators.folds import FOLD
from sessioncast.operators.joins import CATEGORY, FIELD, stack_fields
from sessioncast.operators.target_encoding import (
    KeySets,
    Smoothing,
    categories,
    per_fold,
)
from sessioncast.operators.target_stats import fold_cells, other_fold_means
from sessioncast.runtime import materialize


def leakage_report(df: DataFrame, key_sets: KeySets, target: str) -> DataFrame:
    """Return the in-sample and out-of-fold RMSE of unsmoothed mean encoding per ``field``, with a global-mean baseline.

    A large gap means the encoding mostly leaks the row's own target. Null and unseen categories fall back to
    the target mean of the rows used to fit the encoding.
    """
    global_stats = df.agg(F.avg(target), F.stddev_pop(target)).first()
    global_mean, global_stddev = (F.lit(value).cast("double") for value in global_stats)
    oof_prior = per_fold(other_fold_means(df, target), F.col(FOLD))
    stats_df = fold_cells(
        stack_fields(df, categories(key_sets), [FOLD, target]),
        [FIELD, CATEGORY],
        target,
    )
    window = Window.partitionBy(FIELD, CATEGORY)
    category_mean = F.try_divide(
        F.sum(F.expr("count * mean")).over(window), F.sum("count").over(window)
    )
    has_category = F.isnotnull(CATEGORY)
    encodings = {
        "in_sample": F.coalesce(F.when(has_category, category_mean), global_mean),
        "out_of_fold": F.coalesce(F.when(has_category, F.col("other_mean")), oof_prior),
    }
    rmse_exprs = [_rmse(F.col(name)).alias(f"{name}_rmse") for name in encodings]
    return (
        stats_df.withColumns(encodings)
        .groupBy(FIELD)
        .agg(*rmse_exprs, global_stddev.alias("baseline_rmse"))
    )


def score_smoothings(
    df: DataFrame,
    column: str,
    target: str,
    is_train: Column,
    candidates: Sequence[Smoothing],
) -> DataFrame:
    """Return one row per smoothing candidate with its validation ``rmse`` and row count (``valid_rows``)."""
    train_target = F.when(is_train, F.col(target))
    validation_target = F.when(~is_train, F.col(target))
    stats_df = materialize(
        df.groupBy(column).agg(
            F.count(train_target).alias("fitting_count"),
            F.avg(train_target).alias("fitting_mean"),
            F.count(validation_target).alias("count"),
            F.avg(validation_target).alias("mean"),
            F.var_pop(validation_target).alias("variance"),
        )
    )
    prior = stats_df.selectExpr(
        "try_divide(sum(fitting_count * fitting_mean), sum(fitting_count))"
    ).first()[0]
    category_mean = F.when(F.isnotnull(column), F.col("fitting_mean"))
    scores = [
        F.struct(
            F.lit(candidate.min_samples_leaf).alias("min_leaf"),
            F.lit(candidate.smoothing).alias("smoothing"),
            F.expr("coalesce(sum(count), 0) AS valid_rows"),
            _rmse(
                candidate.blend(
                    F.col("fitting_count"), category_mean, F.lit(prior).cast("double")
                )
            ).alias("rmse"),
        )
        for candidate in candidates
    ]
    return stats_df.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def _rmse(encoding: Column) -> Column:
    squared_error = F.col("count") * (
        F.col("variance") + F.pow(F.col("mean") - encoding, 2)
    )
    return F.sqrt(F.try_divide(F.sum(squared_error), F.sum("count")))
