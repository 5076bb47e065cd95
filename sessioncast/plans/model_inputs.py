"""Feature vectors built directly from raw sessions, for model jobs that bypass the persisted pipeline stages.

Every standard field except IDs and revenue is used as a feature, with all its values. No rows are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.dates import parse_compact_date, time_of_day
from sessioncast.functions.numeric import log_features
from sessioncast.models.learners import Learner
from sessioncast.models.matrix import FeatureMatrix, training_rows
from sessioncast.operators.category_encoding import CategoryEncoder
from sessioncast.operators.folds import group_kfold_assign
from sessioncast.operators.metrics import root_mean_squared_error
from sessioncast.operators.splits import SPLIT, TRAIN, in_split, separate_splits
from sessioncast.plans.inputs import (
    TARGET,
    read_train_and_test,
    is_training_period,
    read_train_columns,
)
from sessioncast.presets import (
    JSON_FIELDS,
    NUM_FOLDS,
    LABEL_COLUMNS,
    MISSING_KEYWORD,
    ONE_HOT_COLUMNS,
    REVENUE,
    ROW_KEY,
    VISITOR_ID,
)
from sessioncast.runtime import materialize, run_concurrently

ACTIVITY_FIELDS = (
    "hits",
    "pageviews",
    "visit_number",
    "bounces",
    "new_visits",
    "is_mobile",
    "is_true_direct",
)
CATEGORY_FIELDS = (
    "channel_grouping",
    *(name for name in JSON_FIELDS if name not in (*ACTIVITY_FIELDS, REVENUE)),
)

LABELS = (TARGET, "purchased")
_PASSTHROUGH_COLUMNS = ("row_id", VISITOR_ID, "visit_date", *LABELS)
_INPUT_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    "visit_start_time",
    *ACTIVITY_FIELDS,
    *CATEGORY_FIELDS,
)


@dataclass(frozen=True)
class Holdout:
    """Train sessions split into a training period and a later validation period that is excluded from fitting."""

    fitting: DataFrame
    valid: DataFrame

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        learner: Learner,
        compress: bool = False,
    ) -> Holdout:
        """Load the sessions as feature vectors in the format the learner expects."""
        sessions = read_train_columns(spark, data_dir, *_INPUT_COLUMNS)
        return cls.split(
            _assemble_vectors(
                sessions, is_training_period(), _PASSTHROUGH_COLUMNS, learner, compress
            )
        )

    @classmethod
    def split(cls, vectors: DataFrame) -> Holdout:
        splits = vectors.filter(is_training_period()), vectors.filter(
            ~is_training_period()
        )
        return cls(
            *run_concurrently(
                vectors.sparkSession,
                [partial(training_rows, df, ["row_id"]) for df in splits],
            )
        )

    def baseline_rmse(self) -> float | None:
        """Return the validation RMSE of a baseline that always predicts the training-period mean."""
        mean = self.fitting.agg(F.avg(TARGET)).first()[0]
        return self.valid.agg(
            root_mean_squared_error(F.col(TARGET), F.lit(mean))
        ).first()[0]


def activity_features() -> dict[str, Column]:
    """Return seven numeric features derived from ``ACTIVITY_FIELDS``, with nulls filled with 0."""
    log_columns = log_features(["hits", "pageviews", "visit_number"])
    flags = {
        "bounce": "bounces = '1'",
        "new_visit": "new_visits = '1'",
        "mobile": "is_mobile",
        "true_direct": "is_true_direct",
    }
    features = log_columns | {
        name: F.expr(f"double({condition})") for name, condition in flags.items()
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}


def build_session_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return train and test sessions with numeric features, along with the feature column names."""
    features_df, feature_columns, _ = _build_numeric_features(
        read_train_and_test(spark, data_dir, *_INPUT_COLUMNS), in_split(TRAIN)
    )
    return features_df, feature_columns


def build_session_vectors(
    spark: SparkSession, data_dir: str, learner: Learner | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return train and test feature vectors in the learner's format, or a generic format if no learner is given."""
    vectors = _assemble_vectors(
        read_train_and_test(spark, data_dir, *_INPUT_COLUMNS),
        in_split(TRAIN),
        (SPLIT, *_PASSTHROUGH_COLUMNS),
        learner,
    )
    return separate_splits(vectors, LABELS)


def assign_visitor_folds(train: DataFrame) -> DataFrame:
    """Add a ``fold`` column to the training rows, keeping all of a visitor's sessions in the same fold."""
    return training_rows(group_kfold_assign(train, VISITOR_ID, NUM_FOLDS), ["row_id"])


def encode_categories(
    sessions: DataFrame, categorical_columns: Sequence[str], is_train: Column
) -> tuple[DataFrame, CategoryEncoder]:
    """Fit the preset categorical encodings on the training rows and return the encoded sessions and the encoder."""
    one_hot_columns, label_columns = (
        [name for name in categorical_columns if name in preset_columns]
        for preset_columns in (ONE_HOT_COLUMNS, LABEL_COLUMNS)
    )
    encoder = CategoryEncoder.fit(
        sessions.filter(is_train), one_hot_columns, label_columns, MISSING_KEYWORD
    )
    row_key = [name for name in ROW_KEY if name in sessions.columns]
    return (
        encoder.one_hot.transform(
            materialize(encoder.labels.transform(sessions, row_key))
        ),
        encoder,
    )


def _build_numeric_features(
    sessions: DataFrame, is_train: Column
) -> tuple[DataFrame, list[str], CategoryEncoder]:
    numeric_features = activity_features() | {
        "hour": time_of_day(F.col("visit_start_time"))["hour"],
        "weekday": F.weekday(parse_compact_date(F.col("visit_date"))),
    }
    parsed_df = materialize(
        sessions.withColumns(numeric_features).drop(
            "visit_start_time", *ACTIVITY_FIELDS
        )
    )
    encoded_df, encoder = encode_categories(parsed_df, CATEGORY_FIELDS, is_train)
    return encoded_df, [*numeric_features, *encoder.outputs], encoder


def _assemble_vectors(
    sessions: DataFrame,
    is_train: Column,
    keep: tuple[str, ...],
    learner: Learner | None,
    compress: bool = False,
) -> DataFrame:
    features_df, feature_columns, encoder = _build_numeric_features(sessions, is_train)
    indicators = (
        encoder.one_hot.names_by_column()
        if learner and learner.reads_categories
        else None
    )
    return FeatureMatrix.fit(
        features_df.filter(is_train), feature_columns, indicators
    ).transform(features_df, keep, compress)
