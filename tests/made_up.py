"""Synthetic input tables for tests. All ids, domains and keywords are fictitious, and invalid values are deliberate."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from sessioncast.functions.dates import date_to_int
from sessioncast.presets import JSON_COLUMNS, PLACEHOLDER

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_SESSION = {
    "session_id": _TEXT,
    "full_visitor_id": _TEXT,
    "visit_id": _LONG,
    "visit_number": _LONG,
    "visit_start_time": _LONG,
    "visit_date": pa.int32(),
    "channel_grouping": _TEXT,
    **dict.fromkeys(JSON_COLUMNS, _TEXT),
}
_SCORE = {"row_id": _LONG, "fold": pa.int32(), "purchase_proba": _DOUBLE}
_FORECAST = {"full_visitor_id": _TEXT, "predicted_log_revenue": _DOUBLE}
SCHEMAS = {
    "train_sessions": {"row_id": _LONG, **_SESSION},
    "test_sessions": {"row_id": _LONG, **_SESSION},
    "late_sessions": {
        "update_id": _LONG,
        "delivered_at": pa.timestamp("us", "UTC"),
        **_SESSION,
    },
    "holdout_scores": {**_SCORE, "log_pred_a": _DOUBLE, "log_pred_b": _DOUBLE},
    "fold_scores": {**_SCORE, "log_pred": _DOUBLE},
    "submission_template": _FORECAST,
    "base_predictions": _FORECAST,
    "extra_predictions": _FORECAST,
}

MALFORMED_JSON_VALUES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "export error",
    '{"hits": "3"',
    "{'hits': '3'}",
    "{} {}",
]
INVALID_NUMBERS = ["n/a", "-1", "+1", "1,204", "", " 7", "7\n", "1.5", "٣", "9" * 19]
INVALID_SCORES = [None, math.nan, math.inf, -math.inf]
KEYWORDS = [
    *[
        "(not provided)",
        "nan",
        "NaN",
        " nan",
        "None",
        "",
        "a",
        "ab",
        "mug",
        "Mug",
        "mugs",
        "new york",
        "eagle",
    ],
    *[
        "t u b",
        "go\no",
        'say "hi", `now`',
        "back\\slash",
        "${name}",
        "кружка",
        "～",
        "\U0001f600 mug",
    ],
    "a long keyword " * 400 + "tube",
]


def write_tables(directory, **tables):
    """Write each list of rows to ``<name>.parquet`` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_file(Path(directory) / f"{name}.parquet", name, rows)
    return str(directory)


def write_file(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def session(row_id, **overrides):
    """Build a session row from valid defaults and overrides. Dictionary values are serialized to JSON."""
    row = {
        "row_id": row_id,
        "session_id": f"{row_id:019d}_1500000000",
        "full_visitor_id": f"{row_id:019d}",
        "visit_id": 1_500_000_000,
        "visit_number": 1,
        "visit_start_time": 1_500_000_000,
        "visit_date": 2017_01_15,
        "channel_grouping": "Direct",
        "device": {},
        "geo_network": {},
        "totals": {"hits": "1"},
        "traffic_source": {},
    } | overrides
    return {
        name: json.dumps(value) if isinstance(value, dict) else value
        for name, value in row.items()
    }


def make_edge_case_tables(seed=7):
    rng = Random(seed)
    train = _sessions(rng, 600, date(2016, 12, 20), labelled=True)
    test = _sessions(rng, 250, date(2017, 9, 20), labelled=False)
    visitors = sorted({row["full_visitor_id"] for row in test})
    fold_scores = [
        _random_scores(rng, row_id, fold)
        for row_id in range(-20, 780)
        for fold in (1, 2, 3)
    ]
    return {
        "train_sessions": train,
        "test_sessions": test,
        "late_sessions": _random_deliveries(rng, train),
        "holdout_scores": [
            _random_scores(rng, row_id, row_id % 10 + 1)
            for row_id in rng.sample(range(1900), 1700)
        ],
        "fold_scores": rng.choices(fold_scores, k=3000),
        "submission_template": [
            {"full_visitor_id": visitor, "predicted_log_revenue": 0.0}
            for visitor in visitors
        ],
        "base_predictions": _random_forecast(rng, visitors),
        "extra_predictions": _random_forecast(rng, visitors),
    }


def make_invalid_tables():
    """Build input tables with no valid sessions, parseable JSON fields or usable scores."""
    bad_fields = {
        "device": None,
        "geo_network": "?",
        "totals": "[]",
        "traffic_source": "{",
        "channel_grouping": None,
    }
    train = [
        session(row_id, **bad_fields, visit_date=2017_05_00 + 100 * row_id)
        for row_id in range(2)
    ]
    visitors = [{"full_visitor_id": row["full_visitor_id"]} for row in train]
    return {
        **dict.fromkeys(["train_sessions", "test_sessions"], train),
        "late_sessions": [
            train[0]
            | {"update_id": 1, "delivered_at": datetime(2018, 1, 1, tzinfo=UTC)}
        ],
        **dict.fromkeys(["holdout_scores", "fold_scores"], [{"row_id": 0, "fold": 1}]),
        **dict.fromkeys(["submission_template", "base_predictions"], visitors),
        "extra_predictions": [],
    }


def _sessions(rng, count, start_date, labelled):
    rows = [
        _corrupt_row(rng, _random_session(rng, start_date, labelled))
        for _ in range(count)
    ]
    rows += rng.sample(rows, count // 50)
    rows_with_ids = [row | {"row_id": 3 * index - 10} for index, row in enumerate(rows)]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _random_session(rng, start_date, labelled):
    def maybe_include(probability, **fields):
        return fields if rng.random() < probability else {}

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    visitor_id = f"{sample_skewed(7, range(200)):019d}"
    visit_date = start_date + timedelta(rng.randrange(240))
    start_time = (visit_date - date(1970, 1, 1)).days * 86_400 + rng.randrange(86_400)
    hits = rng.choice([1, 1, 2, 5, 20, 40])
    revenue = rng.choice(
        [0, 5_000_000, 9_000_000_000, 10**18 - 1, rng.randrange(10**8)]
    )
    ad_info = {
        "page": rng.choice("12"),
        "slot": rng.choice(["Top", "top"]),
        "adNetworkType": "Search",
    }
    return session(
        0,
        session_id=f"{visitor_id}_{start_time}",
        full_visitor_id=visitor_id,
        visit_id=start_time - rng.choice([0, 0, 1]),
        visit_number=rng.choice([1, 1, 2, 30, 0, -4]),
        visit_start_time=start_time,
        visit_date=date_to_int(visit_date),
        channel_grouping=rng.choice(
            ["Direct", "direct", "Paid, Search", "(other)", None]
        ),
        device={
            "browser": rng.choice(["Kite", "kite", "Kite_2", None]),
            "operatingSystem": rng.choice(["2_Pine", "Pine", None]),
            "deviceCategory": rng.choice(["desktop", "mobile"]),
            "isMobile": rng.choice([True, False, False, "true", 1]),
            "language": PLACEHOLDER,
            "plugins": None,
            "extras": {},
            **maybe_include(
                0.1,
                screen={"size": {"width": rng.choice([800, "wide"])}, "modes": [1, 2]},
            ),
            **maybe_include(0 if labelled else 0.5, onlyLater="x"),
        },
        geo_network={
            "continent": rng.choice(["North", "South"]),
            "country": sample_skewed("Avalon", ["Brill", "Corve", "(not set)", None]),
            "city": rng.choice(["10", "9", "Bree", "ash", PLACEHOLDER, None]),
            "networkDomain": sample_skewed(
                "(not set)", [None, "None", "", *(f"n{i}.example" for i in range(60))]
            ),
            **maybe_include(0.5, carrier=PLACEHOLDER),
        },
        totals={
            "visits": "1",
            "hits": str(hits),
            **maybe_include(0.9, pageviews=str(hits // 2)),
            **maybe_include(hits == 1, bounces="1"),
            **maybe_include(0.5, newVisits="1"),
            **maybe_include(
                0.7 if labelled and hits >= 20 else 0, transactionRevenue=str(revenue)
            ),
        },
        traffic_source={
            "campaign": rng.choice(["(not set)", "it's `on`", "it s on", "春", ""]),
            "source": rng.choice(["(direct)", "a.example", "b.example", None]),
            "medium": rng.choice(["(none)", "organic", "cpc", None]),
            **maybe_include(0.7, keyword=rng.choice([*KEYWORDS, None])),
            **maybe_include(0.3, isTrueDirect=True),
            **maybe_include(0.02 if labelled else 0, campaignCode="c1"),
            "adwordsClickInfo": maybe_include(
                0.2, **ad_info, gclId=f"{rng.getrandbits(40):x}", isVideoAd=False
            ),
        },
    )


def _corrupt_row(rng, row):
    numeric_field = rng.choice(["hits", "pageviews", "transactionRevenue"])
    corruptions = [
        {rng.choice(JSON_COLUMNS): rng.choice([*MALFORMED_JSON_VALUES, "{}"])},
        {
            "totals": json.dumps(
                json.loads(row["totals"])
                | {numeric_field: rng.choice([*INVALID_NUMBERS, None])}
            )
        },
        {
            "visit_date": rng.choice(
                [2017_01_00, 2017_01_32, 2017_02_29, 2017_13_01, 2017_011, 0]
            )
        },
        {rng.choice(["visit_id", "visit_number", "visit_start_time"]): None},
    ]
    for corruption in corruptions:
        if rng.random() < 0.06:
            row = row | corruption
    return row


def _random_deliveries(rng, train):
    updates = []
    for update_id, row in enumerate(
        _sessions(rng, 150, date(2017, 3, 1), labelled=True)
    ):
        target_session = rng.choice(train[:40]) if update_id % 2 else row
        delivered_at = datetime(2018, 1, rng.randint(1, 3), tzinfo=UTC)
        key = {name: target_session[name] for name in ("session_id", "visit_date")}
        updates.append(
            row | key | {"update_id": update_id, "delivered_at": delivered_at}
        )
    updates += rng.sample(updates, 20)
    return rng.sample(updates, len(updates))


def _maybe_invalid_score(rng, valid_score):
    return rng.choice(INVALID_SCORES) if rng.random() < 0.1 else valid_score


def _random_scores(rng, row_id, fold):
    predictions = {
        name: _maybe_invalid_score(rng, rng.uniform(-1, 4))
        for name in ("log_pred", "log_pred_a", "log_pred_b")
    }
    return {
        "row_id": row_id,
        "fold": fold,
        "purchase_proba": _maybe_invalid_score(rng, rng.randrange(20) / 20),
        **predictions,
    }


def _random_forecast(rng, visitors):
    ids = rng.choices(visitors, k=2 * len(visitors)) + [
        visitor.lstrip("0") for visitor in visitors[1:5]
    ]
    values = [-1.0, 0.0, 0.004, 0.5, 7.25]
    return [
        {
            "full_visitor_id": visitor,
            "predicted_log_revenue": _maybe_invalid_score(rng, rng.choice(values)),
        }
        for visitor in ids
    ]
