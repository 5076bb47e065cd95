"""Jobs that derive features which do not depend on revenue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast import presets
from sessioncast.functions.dates import (
    calendar_flags,
    calendar_parts,
    parse_compact_date,
    time_of_day,
)
from sessioncast.functions.numeric import log_features, mismatch_flag, smoothed_ratio
from sessioncast.functions.text import KeywordRules, category_cross, keyword_group
from sessioncast.operators.cleaning import fill_defaults
from sessioncast.operators.group_features import (
    day_stats,
    domain_stats,
    fitted_group_stats,
    group_stats,
    medium_stats,
)
from sessioncast.operators.splits import (
    TEST,
    TRAIN,
    separate_splits,
    split_count_conditions,
    union_splits,
)
from sessioncast.operators.visitor_counts import (
    CalendarVisitors,
    daily_visitor_sketches,
    estimate_calendar_visitors,
)
from sessioncast.plans.cleaning import clean_sessions
from sessioncast.plans.inputs import (
    read_train_and_test,
    select_session_columns,
    read_raw_sessions,
    read_table,
)
from sessioncast.plans.stages import CLEANED, STATIC_FEATURES, read_stage, write_stage
from sessioncast.presets import REVENUE, ROW_KEY, VISITOR_ID
from sessioncast.runtime import materialize, resolve_output_folder, run_concurrently
from sessioncast.sources.parquet import parquet_sink

# Input columns required by ``with_group_features``.
GROUP_FEATURE_INPUTS = (
    VISITOR_ID,
    "visit_date",
    "hits",
    "pageviews",
    "network_domain",
    "campaign",
    "medium",
)


def static_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive calendar, time, visitor-count, keyword, crossed and numeric features for every valid session.

    This cleans the raw sessions and then runs ``derive_static_features``.
    """
    folder = resolve_output_folder(spark, output_dir)
    clean_sessions(spark, data_dir, folder)
    return derive_static_features(spark, folder)


def derive_static_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add calendar, time, visitor-count, keyword, crossed and numeric features to the stored cleaned tables.

    Visitors are counted over train and test combined. The tables written to ``static_features`` keep
    all cleaned columns except ``visit_id``, ``session_id`` and ``visit_start_time``.
    Returns only the row key and the new columns.
    """
    cleaned = read_stage(spark, folder, CLEANED)
    features = with_static_features(cleaned, count_visitors(cleaned))
    new_columns = [name for name in features.columns if name not in cleaned.columns]
    return write_stage(
        folder, STATIC_FEATURES, *separate_splits(features, [REVENUE])
    ).select(*ROW_KEY, *new_columns)


def count_visitors(sessions: DataFrame) -> CalendarVisitors:
    return CalendarVisitors.fit(sessions, VISITOR_ID, _visit_date())


def with_static_features(
    cleaned: DataFrame, visitor_counts: CalendarVisitors
) -> DataFrame:
    """Add static features to cleaned sessions and drop the visit ID, session ID and start time."""
    date = F.col("date")
    start_time = F.col("visit_start_time")
    feature_exprs = {
        **calendar_parts(date),
        **calendar_flags(date),
        **time_of_day(start_time),
        **visitor_counts.columns(date),
        "diff_visit_id_time": mismatch_flag(F.col("visit_id"), start_time),
        "keyword_group": keyword_group(F.col("keyword"), presets.KEYWORD_RULES),
        **{
            name: category_cross(*pair)
            for name, pair in presets.FEATURE_CROSSES.items()
        },
        **log_features(["visit_number", "hits", "pageviews"]),
        "page_hits_ratio": smoothed_ratio(F.col("visit_number"), F.col("pageviews")),
    }
    sessions = fill_defaults(cleaned, presets.MISSING_KEYWORD).withColumn(
        "date", _visit_date()
    )
    return sessions.withColumns(feature_exprs).drop(
        "date", "visit_id", "session_id", "visit_start_time"
    )


def per_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day, network domain and medium aggregates for every raw session, separately for each split."""

    def build_features(split: str) -> DataFrame:
        sessions = select_session_columns(
            read_raw_sessions(spark, data_dir, split), ["row_id", *GROUP_FEATURE_INPUTS]
        )
        return with_group_features(sessions).drop(*GROUP_FEATURE_INPUTS)

    return union_splits(
        *run_concurrently(
            spark, [partial(build_features, TRAIN), partial(build_features, TEST)]
        )
    )


def with_group_features(sessions: DataFrame) -> DataFrame:
    """Add traffic aggregates by calendar day, network domain and medium to each session.

    Aggregates are computed over ``log_hits`` and ``log_pageviews``, with null page views treated as 0.
    """
    date = F.col("_date")
    prepared = materialize(
        with_log_measures(sessions)
        .withColumns(
            {
                "campaign_medium": category_cross("campaign", "medium"),
                "_date": _visit_date(),
            }
        )
        .withColumn("_day", F.dayofmonth(date))
    )
    visitor_count_exprs = CalendarVisitors.fit(prepared, VISITOR_ID, date).columns(date)
    stats_by_key = {
        "_day": day_stats(),
        "network_domain": domain_stats(),
        "medium": medium_stats(),
    }
    # Add domain stats first: only they may be too large to broadcast, so any shuffle happens while rows are narrow.
    result = group_stats(prepared, ["network_domain"], stats_by_key["network_domain"])
    for key in ("_day", "medium"):
        result = fitted_group_stats(prepared, result, [key], stats_by_key[key])
    new_columns = [
        name
        for columns in (visitor_count_exprs, *stats_by_key.values())
        for name in columns
    ]
    return result.withColumns(visitor_count_exprs).selectExpr(
        *prepared.drop("_date", "_day").columns, *new_columns
    )


def with_log_measures(sessions: DataFrame) -> DataFrame:
    """Add ``log_hits`` (null when ``hits`` is null) and ``log_pageviews`` (0 when ``pageviews`` is null)."""
    return fill_defaults(sessions, {"pageviews": 0}).withColumns(
        log_features(["hits", "pageviews"])
    )


def keyword_groups(
    spark: SparkSession, data_dir: str, rules: KeywordRules = presets.KEYWORD_RULES
) -> DataFrame:
    """Return each distinct search keyword with its group and row count per split, for reviewing rule matches."""
    keywords = fill_defaults(
        read_train_and_test(spark, data_dir, "keyword"), presets.MISSING_KEYWORD
    )
    conditions = split_count_conditions()
    counts = keywords.groupBy("keyword").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    return counts.select(
        "keyword",
        keyword_group(F.col("keyword"), rules).alias("keyword_group"),
        *conditions,
    )


def train_fitted_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up distinct visitor counts for each test session's month, day and weekday, fitted on train only."""
    visitor_counts = count_visitors(read_table(spark, data_dir, "train_sessions"))
    test = read_table(spark, data_dir, "test_sessions").select(
        "row_id", _visit_date().alias("date")
    )
    return test.withColumns(visitor_counts.columns(F.col("date"))).drop("date")


def approx_calendar_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily visitor sketches and estimate distinct visitors per month, day and weekday from them alone."""
    sessions = union_splits(
        *(read_table(spark, data_dir, f"{split}_sessions") for split in (TRAIN, TEST))
    )
    sketches = daily_visitor_sketches(sessions, VISITOR_ID, _visit_date())
    return estimate_calendar_visitors(
        parquet_sink(
            sketches, f"{resolve_output_folder(spark, output_dir)}/daily_visitors"
        )
    )


def _visit_date() -> Column:
    return parse_compact_date(F.col("visit_date"))
