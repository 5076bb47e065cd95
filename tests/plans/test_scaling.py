"""Check scalability and fault-tolerance properties that matter on a cluster but do not affect small results."""

import re

import pytest

from sessioncast.plans import (
    evaluation,
    features,
    folds,
    forecasts,
    loading,
    target_codes,
)
from tests.support import assert_rows, simulate_executor_loss, physical_plan


@pytest.mark.parametrize(
    "job",
    [
        loading.sessions_in_date_order,
        folds.row_folds,
        folds.visitor_folds,
        folds.visitor_fold_target_codes,
        target_codes.group_target_stats,
        target_codes.noisy_target_codes,
        evaluation.fold_auc,
        forecasts.prediction_file_check,
    ],
)
def test_result_stays_distributed_and_survives_executor_loss(
    spark, awkward, as_on_a_cluster, job
):
    result_df = job(spark, awkward)
    expected = result_df.collect()
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython",
        physical_plan(result_df),
    )
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (loading.revenue_targets, {"row_id", "full_visitor_id", "totals"}),
        (features.keyword_groups, {"row_id", "traffic_source"}),
        (evaluation.fold_auc, {"row_id", "totals", "fold", "purchase_proba"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward, job, columns):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>", physical_plan(job(spark, awkward))
    )
    assert {
        name for schema in read_schemas for name in re.findall(r"(\w+):", schema)
    } == columns
