"""Jobs that assign cross-validation folds and compute out-of-fold features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast import presets
from sessioncast.functions.dates import parse_compact_date
from sessioncast.operators.folds import (
    FOLD,
    balanced_group_folds,
    hash_fold,
    kfold_assign,
)
from sessioncast.operators.group_features import oof_group_stats
from sessioncast.operators.splits import (
    DEV,
    TEST,
    TRAIN,
    VALID,
    in_split,
    separate_splits,
)
from sessioncast.operators.target_encoding import (
    FoldTargetEncoder,
    KeySets,
    oof_mean_encode,
)
from sessioncast.plans.features import static_features
from sessioncast.plans.inputs import TARGET, read_table, read_train_columns
from sessioncast.plans.stages import (
    STAGE_COMPRESSION,
    STATIC_FEATURES,
    TARGET_FEATURES,
    read_stage,
    write_stage,
)
from sessioncast.presets import FOLD_SEED, NUM_FOLDS, REVENUE, ROW_KEY, VISITOR_ID
from sessioncast.runtime import materialize, resolve_output_folder
from sessioncast.sources.parquet import write_tables


def row_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign train sessions to shuffled folds of equal size."""
    return kfold_assign(
        read_table(spark, data_dir, "train_sessions").select("row_id"),
        ["row_id"],
        folds,
        seed,
    )


def visitor_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign each train visitor to a single fold, balancing folds by session count even under heavy skew."""
    assignments = balanced_group_folds(
        read_table(spark, data_dir, "train_sessions"), VISITOR_ID, folds
    )
    return assignments.withColumnRenamed("count", "sessions")


def fold_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold page-view count, sum, mean and rank for each train session's domain."""
    sessions = read_train_columns(
        spark, data_dir, "row_id", "network_domain", "pageviews"
    )
    with_folds = materialize(
        sessions.withColumn(FOLD, hash_fold("row_id", NUM_FOLDS, FOLD_SEED))
    )
    return oof_group_stats(with_folds, ["network_domain"], "pageviews", NUM_FOLDS).drop(
        "network_domain", "pageviews"
    )


def visitor_fold_target_codes(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compute smoothed out-of-fold target encodings for domain, city and keyword.

    Folds are grouped by visitor, so a visitor's revenue never leaks into their own encodings.
    """
    key_sets = {"domain": ["network_domain"], "city": ["city"], "keyword": ["keyword"]}
    sessions = read_train_columns(
        spark,
        data_dir,
        "row_id",
        VISITOR_ID,
        "network_domain",
        "city",
        "keyword",
        TARGET,
    )
    with_folds = materialize(
        sessions.withColumn(FOLD, hash_fold(VISITOR_ID, folds, FOLD_SEED)).drop(
            VISITOR_ID
        )
    )
    encoded = oof_mean_encode(with_folds, key_sets, TARGET, ["row_id"])
    return encoded.select("row_id", FOLD, *[f"{name}_code" for name in key_sets])


def fold_target_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_sets: KeySets = presets.TARGET_KEY_SETS,
) -> DataFrame:
    """Compute out-of-fold mean and median target encodings for every valid session.

    This builds the static features from the raw sessions and then runs ``add_target_features``.
    """
    folder = resolve_output_folder(spark, output_dir)
    static_features(spark, data_dir, folder)
    return add_target_features(spark, folder, key_sets)


def add_target_features(
    spark: SparkSession, folder: str, key_sets: KeySets = presets.TARGET_KEY_SETS
) -> DataFrame:
    """Add out-of-fold means and medians of log revenue per key set to the stored static features.

    Train rows are encoded from the other folds to avoid target leakage; test rows use all of train.
    In addition to ``train`` and ``test``, the ``target_features`` stage stores the last three weeks of
    train as ``valid`` and the earlier rows as ``dev``. Returns each row's key, subset, fold and new columns.
    """
    is_train = in_split(TRAIN)
    features = read_stage(spark, folder, STATIC_FEATURES)
    with_folds = features.withColumn(
        FOLD, F.when(is_train, hash_fold("row_id", NUM_FOLDS, FOLD_SEED))
    )
    train = with_folds.filter(is_train)
    encoder = FoldTargetEncoder.fit(
        train.withColumn(TARGET, F.log1p(REVENUE)), key_sets, TARGET, NUM_FOLDS
    )
    encoded = write_stage(
        folder,
        TARGET_FEATURES,
        *separate_splits(encoder.transform(with_folds, ROW_KEY), [REVENUE]),
    )

    last_date = parse_compact_date(F.lit(train.agg(F.max("visit_date")).first()[0]))
    is_validation = (
        F.datediff(last_date, parse_compact_date(F.col("visit_date")))
        < presets.VALIDATION_DAYS
    )
    encoded_train, _ = separate_splits(encoded)
    time_splits = {
        DEV: encoded_train.filter(~is_validation),
        VALID: encoded_train.filter(is_validation),
    }
    write_tables(f"{folder}/{TARGET_FEATURES}", time_splits, STAGE_COMPRESSION)

    subset = F.when(~is_train, TEST).when(is_validation, VALID).otherwise(DEV)
    return encoded.select(*ROW_KEY, subset.alias("subset"), FOLD, *encoder.columns)
