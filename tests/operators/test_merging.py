from datetime import UTC, datetime

import pytest

from sessioncast.operators.merging import (
    TargetTotals,
    upsert_deliveries,
    store_sessions,
)
from sessioncast.sources.folders import Journal
from tests.support import assert_rows, make_df

PAYLOAD_SCHEMA = "session_id string, visit_date int, domain string, y double"
EARLY = datetime(2018, 1, 1, tzinfo=UTC)
LATE = datetime(2018, 1, 2, tzinfo=UTC)

EXPORT_ROWS = [
    (1, "repeated", 2017_01_05, "a", 1.0),
    (2, "repeated", 2017_01_05, "a", 2.0),
    (3, "restated", 2017_02_05, "b", 3.0),
    (4, "restated", 2017_02_06, "a", 4.0),
]
NEWER_DELIVERIES = [
    (5, LATE, "restated", 2017_02_05, "a", 9.0),
    (4, LATE, "restated", 2017_02_05, "c", 8.0),
]
OLDER_DELIVERIES = [
    (9, EARLY, "restated", 2017_02_05, "c", 7.0),
    (1, EARLY, "new", 2017_03_00, None, 6.0),
]
EXPECTED_CURRENT_ROWS = [
    EXPORT_ROWS[1][1:],
    EXPORT_ROWS[3][1:],
    NEWER_DELIVERIES[0][2:],
    OLDER_DELIVERIES[1][2:],
]


def export(spark):
    return make_df(spark, f"row_id long, {PAYLOAD_SCHEMA}", *EXPORT_ROWS)


def make_deliveries_df(spark, rows):
    return make_df(
        spark, f"update_id long, delivered_at timestamp, {PAYLOAD_SCHEMA}", *rows
    )


@pytest.mark.parametrize(
    "batches",
    [
        [OLDER_DELIVERIES, NEWER_DELIVERIES],
        [NEWER_DELIVERIES, OLDER_DELIVERIES, OLDER_DELIVERIES],
    ],
    ids=["in_order", "reversed_and_repeated"],
)
def test_upsert_keeps_latest_version(spark, tmp_path, batches):
    store_sessions(export(spark), str(tmp_path))
    for batch in batches:
        table = upsert_deliveries(make_deliveries_df(spark, batch), str(tmp_path))
    assert_rows(
        table.read().select("session_id", "visit_date", "domain", "y"),
        EXPECTED_CURRENT_ROWS,
    )
    assert_rows(table.read().select("row_id"), [(2,), (3,), (4,), (None,)])


def test_upsert_writes_only_new_and_updated_rows(spark, tmp_path, at_either_size):
    payload_exprs = (
        "string(id) AS session_id",
        "int(20170101 + id % 28) AS visit_date",
        "'a' AS domain",
        "0.0D AS y",
    )
    store_sessions(
        spark.range(5_000).selectExpr("id AS row_id", *payload_exprs), str(tmp_path)
    )
    batch_df = make_deliveries_df(
        spark,
        [
            (n, LATE, str(n), 2017_01_01 + n % 28, "b", 1.0)
            for n in (3, 700, 4_999, 8_000)
        ],
    )
    for _ in range(2):
        table = upsert_deliveries(batch_df, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/data", recursiveFileLookup=True).count()
        == 5_000 + 4
    )
    assert_rows(table.read().groupBy("domain").count(), [("a", 4_997), ("b", 4)])


def test_incremental_totals_match_refit_after_failed_commit_and_redelivery(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    totals = TargetTotals(spark, str(tmp_path), ["domain"], "y")
    totals.fit(export(spark))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", fail_commit)
        totals.update(make_deliveries_df(spark, NEWER_DELIVERIES))
    assert_rows(totals.read(), [("a", 2, 3.0), ("b", 1, 3.0)])

    for batch in (NEWER_DELIVERIES, NEWER_DELIVERIES + OLDER_DELIVERIES):
        totals.update(make_deliveries_df(spark, batch))
        assert_rows(totals.read(), [("a", 3, 5.0)])
