"""Stub learners with deterministic predictions that are easy to verify."""

from dataclasses import dataclass, field

from pyspark.sql import functions as F

from sessioncast.models.learners import Learner


@dataclass(frozen=True)
class ConstantLearner(Learner):
    """Predicts ``value`` regardless of the training data."""

    value: float = 0.0
    trees: int = 1

    def fit(self, df, label):
        return self

    def predict(self, df, output_col):
        return df.withColumn(output_col, F.lit(self.value))


@dataclass(frozen=True)
class MemorizingLearner(Learner):
    """Predicts 1 for rows whose ``row_id`` was in the training data and 0 otherwise."""

    seen: list = field(default_factory=list)

    def fit(self, df, label):
        return MemorizingLearner(df.collect())

    def predict(self, df, output_col):
        return df.withColumn(
            output_col,
            F.expr(
                f"double(row_id IN ({', '.join(str(row.row_id) for row in self.seen)}))"
            ),
        )
