"""Model evaluation metrics per group. Null, NaN and infinite scores are skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.functions.numeric import finite
from sessioncast.operators.folds import FOLD
from sessioncast.runtime import materialize

SCOPE = "scope"
POOLED = "all"

# Bins per unit of ln(score). Doubles span fewer than 1,500 such units, which bounds the number of bins.
_BINS_PER_E = 256
_SMALLEST_LOG = -746


def per_fold_and_pooled(df: DataFrame) -> DataFrame:
    """Duplicate each row with two ``scope`` values: its fold number and ``all``."""
    return df.withColumn(
        SCOPE, F.explode(F.array(F.col(FOLD).cast("string"), F.lit(POOLED)))
    )


def root_mean_squared_error(label: Column, prediction: Column) -> Column:
    """Build the RMSE aggregate expression, for evaluating several predictions in one pass."""
    return F.sqrt(F.avg(F.pow(label - prediction, 2)))


def rmse(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of ``rows`` with a label and a finite prediction, and their ``rmse``."""
    rmse_expr = root_mean_squared_error(F.col(label), F.col(prediction))
    return (
        _filter_scorable_rows(df, label, prediction)
        .groupBy(*by)
        .agg(F.count("*").alias("rows"), rmse_expr.alias("rmse"))
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``positives`` and ``negatives`` and compute the exact area under the ROC curve.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties counting
    as half. It is null if either class is empty. Pairs are counted without being materialized: first within
    each range partition of the scores, then across partitions. No task holds more than one partition's scores.
    """
    score_counts = _count_ties(
        _filter_scorable_rows(df, label, score), label, [*by, score]
    )
    partitioned = score_counts.repartitionByRange(*by, score).withColumn(
        "slice", F.spark_partition_id()
    )
    partition_counts = _merge_in_order(partitioned, [*by, "slice"], score)
    return _merge_in_order(partition_counts, by, "slice").select(
        *by, "positives", "negatives", _pair_fraction("wins").alias("auc")
    )


def approx_roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, using a histogram instead of a sort.

    Bins are log-spaced to separate scores clustered near 0. Only pairs within a bin that contains distinct
    scores contribute error. Falls back to the exact AUC if the error bound exceeds the tolerance.
    """
    magnitude_bin = F.floor((F.log(F.abs(score)) - _SMALLEST_LOG) * _BINS_PER_E)
    binned = _filter_scorable_rows(df, label, score).withColumn(
        "bin", F.coalesce(F.signum(score) * magnitude_bin, F.lit(0.0))
    )
    bin_counts = _count_ties(
        binned, label, [*by, "bin"], (F.min(score) < F.max(score)).alias("is_mixed")
    )
    totals = materialize(
        _merge_in_order(
            bin_counts, by, "bin", F.expr("sum(if(is_mixed, wins, 0)) AS uncertain")
        )
    )
    if not totals.filter(_pair_fraction("uncertain") > tolerance).isEmpty():
        return roc_auc(df, label, score, by)
    return totals.select(
        *by, "positives", "negatives", _pair_fraction("wins").alias("auc")
    )


def _filter_scorable_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.filter(F.isnotnull(label) & finite(F.col(score)).isNotNull())


def _count_ties(
    df: DataFrame, label: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count both classes per group of tied rows. Each tied positive-negative pair adds 0.5 to ``wins``."""
    is_positive = F.col(label) > 0
    class_counts = F.count_if(is_positive).alias("positives"), F.count_if(
        ~is_positive
    ).alias("negatives")
    return (
        df.groupBy(*keys)
        .agg(*class_counts, *extra_aggs)
        .withColumn("wins", F.expr("0.5D * positives * negatives"))
    )


def _merge_in_order(
    partial_counts: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Merge partial counts in ascending score order. Each row's positives also outrank all preceding negatives."""
    preceding_window = (
        Window.partitionBy(*keys or [F.lit(0)])
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_counts.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(positives), 0) AS positives"),
            F.expr("coalesce(sum(negatives), 0) AS negatives"),
            F.expr("sum(wins + double(positives) * coalesce(beaten, 0)) AS wins"),
            *extra_aggs,
        )
    )


def _pair_fraction(count_column: str) -> Column:
    return F.expr(f"try_divide({count_column}, double(positives) * negatives)")
