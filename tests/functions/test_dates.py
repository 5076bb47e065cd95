from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from sessioncast.functions.dates import (
    calendar_flags,
    calendar_parts,
    date_to_int,
    parse_compact_date,
    time_of_day,
)
from tests.support import evaluate_column_function, make_df, settings


def test_compact_dates_are_parsed_strictly(spark):
    date_ints = [
        2016_02_29,
        2017_02_29,
        2017_01_00,
        2017_01_32,
        2017_13_01,
        2017_011,
        0,
        -2017_01_01,
        None,
    ]
    assert evaluate_column_function(spark, parse_compact_date, "int", date_ints) == [
        date(2016, 2, 29),
        *[None] * 8,
    ]
    assert date_to_int(date(2016, 2, 29)) == 2016_02_29


def test_calendar_features_match_pandas_over_three_years(spark):
    days = pd.date_range("2015-01-01", "2017-12-31")
    features = calendar_parts(F.col("date")) | calendar_flags(F.col("date"))
    actual = (
        make_df(spark, "date date", *[(day,) for day in days.date])
        .withColumns(features)
        .toPandas()
    )

    assert len(features) == 12
    for name in features:
        expected = (
            days.isocalendar().week if name == "weekofyear" else getattr(days, name)
        )
        assert list(actual[name]) == list(expected), name


def test_time_of_day_uses_utc_regardless_of_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        times = evaluate_column_function(
            spark,
            lambda t: F.array(*time_of_day(t).values()),
            "long",
            [1483277400, 0, -1, None],
        )
    assert times == [[13, 30], [0, 0], [23, 59], [None, None]]
