from sessioncast.operators.sessions import ValidatedSessions
from sessioncast.presets import JSON_FIELDS, SESSION_SCHEMA
from tests.made_up import session


def make_checked_sessions(spark, *rows):
    return ValidatedSessions.of(
        spark.createDataFrame(rows, f"row_id bigint, {SESSION_SCHEMA}"), JSON_FIELDS
    )


def test_reports_all_validation_errors_per_session(spark):
    # Synthetic sessions, deliberately corrupted.
    sessions = make_checked_sessions(
        spark,
        session(1),
        session(2, visit_id=None, visit_date=2017_02_29, device=None),
        session(3, totals='{"hits": "x"'),
        session(4, totals={"pageviews": "-1"}),
    )
    assert [row.row_id for row in sessions.cleaned().collect()] == [1]
    assert {
        row.row_id: set(map(tuple, row.problems))
        for row in sessions.rejected().collect()
    } == {
        2: {
            ("visit_id", "missing", None),
            ("visit_date", "bad_date", "20170229"),
            ("device", "missing", None),
        },
        3: {("totals", "bad_json", '{"hits": "x"')},
        4: {("totals.hits", "missing", None), ("totals.pageviews", "bad_number", "-1")},
    }


def test_missing_fields_use_defaults(spark):
    cleaned_row = (
        make_checked_sessions(spark, session(1))
        .cleaned()
        .select(*JSON_FIELDS)
        .first()
        .asDict()
    )
    assert {
        name: value for name, value in cleaned_row.items() if value is not None
    } == {
        "hits": 1,
        "pageviews": 0,
        "transaction_revenue": 0,
        "bounces": "0",
        "new_visits": "0",
        "is_true_direct": False,
        "is_video_ad": True,
    }
