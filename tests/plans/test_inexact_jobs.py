"""Check that approximate and randomized jobs stay within tolerance of the exact result."""

from collections import Counter
from math import ceil, exp, floor
from statistics import fmean

import numpy as np
from pytest import approx

from sessioncast.plans import evaluation, features, folds, profiling, target_codes
from sessioncast.plans.evaluation_sql import FOLD_AUC_SQL
from sessioncast.plans.inputs_sql import SESSIONS_CTE
from sessioncast.plans.profiling_sql import COLUMN_CARDINALITY_SQL
from tests.support import group_by_key, run_sql


def read_session_rows(data_dir, table="sessions"):
    return run_sql(f"WITH {SESSIONS_CTE} SELECT * FROM {table}", data_dir).to_pylist()


def expected_smoothed_encodings(data_dir, key_fn, agg_fn):
    """Return the smoothed target encoding of each session's category, keyed by split and row ID."""
    train_rows = read_session_rows(data_dir, "train")
    prior = fmean(row["y"] for row in train_rows)
    encodings = {}
    for value, targets in group_by_key(
        (key_fn(row), row["y"]) for row in train_rows if key_fn(row) is not None
    ).items():
        weight = 1 / (1 + exp((100 - len(targets)) / 2))
        encodings[value] = prior * (1 - weight) + agg_fn(targets) * weight
    return {
        (row["split"], row["row_id"]): encodings.get(key_fn(row), prior)
        for row in read_session_rows(data_dir)
    }


def test_approx_column_cardinality_is_within_tolerance(spark, awkward):
    exact = {
        row["column_name"]: row
        for row in run_sql(COLUMN_CARDINALITY_SQL, awkward).to_pylist()
    }
    estimates = {
        row.column_name: row
        for row in profiling.approx_column_cardinality(spark, awkward).collect()
    }
    assert estimates.keys() == exact.keys()
    for name, row in exact.items():
        assert estimates[name].filled_rows == row["total_rows"] - row["null_rows"]
        assert estimates[name].approx_distinct == approx(
            row["distinct_values"], rel=0.05
        )
    advice = [
        estimates[name].advice
        for name in ("device.plugins", "totals.visits", "device.browser", "session_id")
    ]
    assert advice == ["drop", "drop", "one_hot", "label"]


def test_approx_calendar_visitors_are_within_tolerance(spark, awkward, tmp_path):
    dated_visits = [
        (row["date"], row["full_visitor_id"])
        for row in read_session_rows(awkward)
        if row["date"]
    ]
    visitors_by_period = group_by_key(
        (key, visitor)
        for day, visitor in dated_visits
        for key in (("month", day.month), ("day", day.day), ("weekday", day.weekday()))
    )
    estimates = features.approx_calendar_visitors(
        spark, awkward, str(tmp_path)
    ).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        key: (len(visitors), approx(len(set(visitors)), rel=0.05))
        for key, visitors in visitors_by_period.items()
    }
    assert spark.read.parquet(f"{tmp_path}/daily_visitors").count() == len(
        dict(dated_visits)
    )


def test_approx_group_medians_are_within_tolerance(spark, awkward):
    def is_approx_median(estimate, values):
        values, count = sorted(values), len(values)
        if not values:
            return estimate is None
        return (
            values[max(1, floor(0.49 * count)) - 1]
            <= estimate
            <= values[min(count, ceil(0.51 * count) + 1) - 1]
        )

    targets = group_by_key(
        (row["network_domain"], row["y"]) for row in read_session_rows(awkward, "train")
    )
    estimates = target_codes.approx_group_medians(spark, awkward).collect()
    assert {row.network_domain for row in estimates} == targets.keys() - {None}
    for (
        domain,
        session_count,
        purchase_count,
        session_median,
        purchase_median,
    ) in estimates:
        positive_targets = [y for y in targets[domain] if y > 0]
        assert (session_count, purchase_count) == (
            len(targets[domain]),
            len(positive_targets),
        )
        assert is_approx_median(session_median, targets[domain]) and is_approx_median(
            purchase_median, positive_targets
        )


def test_approx_fold_auc_is_within_tolerance(spark, awkward):
    assert {
        row.scope: row[1:]
        for row in evaluation.approx_fold_auc(spark, awkward).collect()
    } == {
        row["scope"]: (
            row["positives"],
            row["negatives"],
            approx(row["auc"], abs=0.002),
        )
        for row in run_sql(FOLD_AUC_SQL, awkward).to_pylist()
    }


def test_noisy_target_encodings_have_one_percent_relative_noise(spark, awkward):
    rows = target_codes.noisy_target_codes(spark, awkward).collect()
    assert {row[:2]: row.code for row in rows} == approx(
        expected_smoothed_encodings(awkward, lambda row: row["country"], fmean)
    )
    noise = np.array([(row.noisy_code / row.code - 1) / 0.01 for row in rows])
    assert (noise.mean(), noise.std()) == approx((0, 1), abs=0.12) and len(
        set(noise)
    ) == len(rows)


def test_each_session_and_visitor_is_assigned_one_fold(spark, awkward):
    train_rows = read_session_rows(awkward, "train")
    row_folds = folds.row_folds(spark, awkward).collect()
    assert sorted(row.row_id for row in row_folds) == sorted(
        row["row_id"] for row in train_rows
    )
    assert np.ptp(np.bincount([row.fold for row in row_folds], minlength=10)) <= 1

    visitor_folds = folds.visitor_folds(spark, awkward).collect()
    assert {row.full_visitor_id: row.sessions for row in visitor_folds} == Counter(
        row["full_visitor_id"] for row in train_rows
    )
    fold_counts = group_by_key(
        (row.fold, row.sessions) for row in visitor_folds
    ).values()
    assert len(fold_counts) == 10 and all(
        sum(counts) - min(counts) <= min(map(sum, fold_counts))
        for counts in fold_counts
    )
