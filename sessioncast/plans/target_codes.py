"""Jobs that target-encode categories by log revenue and evaluate the encodings. Missing revenue is treated as 0."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.numeric import predicted_amount
from sessioncast.functions.randomness import multiplicative_noise, random_bits
from sessioncast.operators import target_stats
from sessioncast.operators.encoding_checks import leakage_report, score_smoothings
from sessioncast.operators.folds import FOLD, hash_fold
from sessioncast.operators.forecasts import rollup_log_of_sum
from sessioncast.operators.joins import CATEGORY, FIELD, stack_fields
from sessioncast.operators.splits import TEST, TRAIN, in_split
from sessioncast.operators.target_encoding import (
    CAUTIOUS,
    MEAN_AND_MEDIAN,
    SmoothedTargetEncoder,
    Smoothing,
)
from sessioncast.plans.inputs import (
    TARGET,
    read_train_and_test,
    is_training_period,
    select_session_columns,
    read_raw_sessions,
    read_train_columns,
)
from sessioncast.plans.stages import publish_forecast
from sessioncast.presets import (
    TARGET_ENCODING_NOISE,
    FOLD_SEED,
    NUM_FOLDS,
    ROW_KEY,
    VISITOR_ID,
    export_key,
)
from sessioncast.runtime import (
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

PRIOR_FIELDS = ("network_domain", "city", "source", "keyword", "browser", "pageviews")
LEAKAGE_FIELDS = (
    "network_domain",
    "gcl_id",
    "keyword",
    "referral_path",
    "city",
    "country",
)
SMOOTHING_GRID = tuple(
    Smoothing(*pair) for pair in product((1, 10, 100, 1000), (1, 2, 10, 50))
)

_DOMAIN = {"domain": ["network_domain"]}


def group_target_stats(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("source", "country")
) -> DataFrame:
    """Build the encoding table for ``keys``: session count, mean and exact median log revenue per group."""
    stats = target_stats.group_target_stats(
        read_train_columns(spark, data_dir, *keys, TARGET), keys, TARGET
    )
    return stats.toDF(*keys, "sessions", "mean_y", "median_y")


def approx_group_medians(
    spark: SparkSession, data_dir: str, key: str = "network_domain"
) -> DataFrame:
    """Approximate each group's median log revenue over all sessions and over purchases, with one shuffle and no sort."""
    sessions = read_train_columns(spark, data_dir, key, TARGET).dropna()
    purchase_log_revenue = F.when(F.col(TARGET) > 0, F.col(TARGET))
    return sessions.groupBy(key).agg(
        F.count("*").alias("sessions"),
        F.count(purchase_log_revenue).alias("purchases"),
        target_stats.approx_median(F.col(TARGET)).alias("approx_median_y"),
        target_stats.approx_median(purchase_log_revenue).alias(
            "approx_purchase_median_y"
        ),
    )


def target_priors(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = PRIOR_FIELDS
) -> DataFrame:
    """Compute the three priors that encoders use for unseen categories, for each field.

    These are the global mean, the unweighted mean of the category means, and the median of the
    category medians.
    """
    sessions = read_train_columns(spark, data_dir, *fields, TARGET)
    columns_by_key = {export_key(name): F.col(name) for name in fields}
    unpivoted_df = stack_fields(
        sessions, columns_by_key | {target_stats.ALL_ROWS: F.lit("")}, [TARGET]
    )
    stats = target_stats.group_target_stats(unpivoted_df, [FIELD, CATEGORY], TARGET)
    priors = {
        field: values
        for field, *values in target_stats.group_priors(stats, [FIELD]).collect()
    }

    empty_priors = (0, None, None)
    _, global_mean, _ = priors.get(target_stats.ALL_ROWS, empty_priors)
    rows = []
    for field in columns_by_key:
        group_count, mean_of_means, median_of_medians = priors.get(field, empty_priors)
        rows.append((field, group_count, global_mean, mean_of_means, median_of_medians))
    schema = "field string, group_count bigint, row_mean double, mean_of_means double, median_of_medians double"
    return create_small_dataframe(spark, rows, schema)


def smoothed_target_codes(
    spark: SparkSession, data_dir: str, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Return smoothed mean and median target encodings of each session's network domain, fitted on train."""
    sessions = materialize(
        read_train_and_test(spark, data_dir, "row_id", "network_domain", TARGET)
    )
    encoder = SmoothedTargetEncoder.fit(
        sessions.filter(in_split(TRAIN)), _DOMAIN, TARGET, smoothing, MEAN_AND_MEDIAN
    )
    encoded_df = encoder.transform(sessions, ROW_KEY)
    return encoded_df.selectExpr(
        *ROW_KEY, "domain_mean AS mean_code", "domain_median AS median_code"
    )


def noisy_target_codes(
    spark: SparkSession,
    data_dir: str,
    noise: float = TARGET_ENCODING_NOISE,
    seed: int = 0,
) -> DataFrame:
    """Return the smoothed mean encoding of each session's country, with and without seeded multiplicative noise."""
    sessions = materialize(
        read_train_and_test(spark, data_dir, "row_id", "country", TARGET)
    )
    encoder = SmoothedTargetEncoder.fit(
        sessions.filter(in_split(TRAIN)), {"country": ["country"]}, TARGET, CAUTIOUS
    )
    encoded_df = encoder.transform(sessions, ROW_KEY).selectExpr(
        *ROW_KEY, "country_mean AS code"
    )
    return encoded_df.withColumn(
        "noisy_code",
        multiplicative_noise(F.col("code"), noise, random_bits(ROW_KEY, seed)),
    )


def target_code_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a baseline forecast that uses the smoothed network domain encoding as each test session's prediction."""
    train = read_train_columns(spark, data_dir, "network_domain", TARGET)
    test = select_session_columns(
        read_raw_sessions(spark, data_dir, TEST),
        ["row_id", VISITOR_ID, "network_domain"],
    )
    predictions = SmoothedTargetEncoder.fit(train, _DOMAIN, TARGET, CAUTIOUS).transform(
        test, ["row_id"]
    )
    forecast = rollup_log_of_sum(
        predictions, [VISITOR_ID], predicted_amount(F.col("domain_mean"))
    )
    return publish_forecast(
        forecast, resolve_output_folder(spark, output_dir), "target_code"
    )


def target_code_leakage(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = LEAKAGE_FIELDS
) -> DataFrame:
    """Measure target leakage by comparing the in-sample and out-of-fold RMSE of each field's mean encoding."""
    sessions = read_train_columns(spark, data_dir, "row_id", *fields, TARGET)
    sessions_with_folds = materialize(
        sessions.withColumn(FOLD, hash_fold("row_id", NUM_FOLDS, FOLD_SEED)).drop(
            "row_id"
        )
    )
    return leakage_report(
        sessions_with_folds, {export_key(name): [name] for name in fields}, TARGET
    )


def smoothing_search(
    spark: SparkSession, data_dir: str, candidates: Sequence[Smoothing] = SMOOTHING_GRID
) -> DataFrame:
    """Evaluate smoothing parameters for the network domain encoding on sessions after the training period."""
    sessions = read_train_columns(
        spark, data_dir, "visit_date", "network_domain", TARGET
    )
    return score_smoothings(
        sessions, "network_domain", TARGET, is_training_period(), candidates
    )
