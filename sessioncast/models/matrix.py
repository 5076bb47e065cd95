"""Feature vector assembly and partitioning of the training data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.functions.numeric import finite
from sessioncast.naming import quote
from sessioncast.runtime import materialize

FEATURES = "features"

# Column metadata key that MLlib uses to identify categorical features.
_ML_ATTR_KEY = "ml_attr"
# MLlib trees allow at most maxBins categories per feature, and this is the default maxBins.
_MAX_CATEGORIES = 32
# Value of the VectorUDT ``type`` field for a dense vector.
_DENSE = 1

# Learners run hundreds of short jobs, so each task needs enough rows to justify its scheduling overhead.
_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_CONCURRENT_FITS = 12
# Approximate cache size per row in an MLlib tree fit: one bin per feature, plus the label, weight and latest errors.
_CACHED_BYTES_PER_FEATURE = 4
_CACHED_BYTES_PER_ROW = 250


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a numeric value, or a category index if ``categories`` is nonzero."""

    source: str
    expression: str
    categories: int = 0


@dataclass(frozen=True)
class FeatureMatrix:
    """Assembles numeric and boolean columns into the ``features`` vector without dropping rows.

    Missing values are imputed with the training mean, and columns with missing training values get an extra
    indicator slot. Values are clipped to the training range, which has no effect on trees and prevents linear
    models from extrapolating.
    """

    slots: Sequence[FeatureSlot]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        indicators: Mapping[str, Sequence[str]] | None = None,
    ) -> FeatureMatrix:
        """Derive the vector layout from the training data.

        For a learner with ``reads_categories``, ``indicators`` may map each categorical column to its one-hot
        columns. These are collapsed into categorical slots, so trees train faster on the same information.
        """
        indicators = indicators or {}
        indicator_cols = {name for names in indicators.values() for name in names}
        slots = _build_numeric_slots(
            train_df, [name for name in columns if name not in indicator_cols]
        )
        for source, names in indicators.items():
            for group in batched(names, _MAX_CATEGORIES - 1):
                index_expr = " + ".join(
                    f"{index} * {quote(name)}"
                    for index, name in enumerate(group, start=1)
                )
                slots.append(
                    FeatureSlot(
                        source, f"double({index_expr})", categories=len(group) + 1
                    )
                )
        return cls(slots)

    @property
    def sources(self) -> list[str]:
        """The source column name of each slot."""
        return [slot.source for slot in self.slots]

    def transform(
        self, df: DataFrame, keep: Sequence[str], compress: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns and the assembled ``features`` vector.

        With ``compress``, use sparse vectors where they are smaller. MLlib validates every stored value each
        time it reads a row, so this helps when most slots are indicators.
        """
        # Whole-stage codegen would generate a single method too large for the JVM to compile.
        # A lambda excludes the projection from whole-stage codegen, so Spark splits the code into short methods.
        codegen_barrier = "filter(array(0D), value -> false)"
        values = F.expr(
            f"concat(array({', '.join(slot.expression for slot in self.slots)}), {codegen_barrier})"
        )
        nominal = [
            {"idx": i, "num_vals": slot.categories}
            for i, slot in enumerate(self.slots)
            if slot.categories
        ]
        ml_attrs = {"num_attrs": len(self.slots), "attrs": {"nominal": nominal}}
        vector = array_to_vector(values)
        if compress:
            dense = df.select(
                *keep,
                vector.alias(
                    "_dense", metadata={_ML_ATTR_KEY: {"num_attrs": len(self.slots)}}
                ),
            )
            df = VectorAssembler(inputCols=["_dense"], outputCol="_smaller").transform(
                dense
            )
            vector = F.col("_smaller")
        return df.select(
            *keep,
            vector.alias(
                FEATURES, metadata={_ML_ATTR_KEY: ml_attrs} if nominal else {}
            ),
        )


def _build_numeric_slots(
    train_df: DataFrame, columns: Sequence[str]
) -> list[FeatureSlot]:
    cast_exprs = [f"double({quote(name)})" for name in columns]
    value = finite(F.col("value"))
    column_stats = (
        train_df.selectExpr(
            f"posexplode(array({', '.join(cast_exprs)})) AS (place, value)"
        )
        .groupBy("place")
        .agg(F.avg(value), F.min(value), F.max(value), F.bool_or(value.isNull()))
        .fillna(0.0)
        .collect()
    )
    if columns and not column_stats:
        raise ValueError("There are no rows to learn from")
    slots = []
    for i, mean, low, high, has_missing in sorted(column_stats):
        nan_as_null = f"nanvl({cast_exprs[i]}, NULL)"
        slots.append(
            FeatureSlot(
                columns[i],
                f"least(greatest(coalesce({nan_as_null}, {mean!r}D), {low!r}D), {high!r}D)",
            )
        )
        if has_missing:
            slots.append(FeatureSlot(columns[i], f"double({nan_as_null} IS NULL)"))
    return slots


def feature_values() -> Column:
    """Return ``features`` as an array, reading dense vectors directly to avoid per-element conversion."""
    vector = F.unwrap_udt(F.col(FEATURES))
    return F.when(vector["type"] == _DENSE, vector["values"]).otherwise(
        vector_to_array(F.col(FEATURES))
    )


def append_features(
    df: DataFrame, columns: Sequence[str], keep_existing: bool = True
) -> DataFrame:
    """Append numeric columns with no missing values, such as another model's predictions, to ``features``."""
    values, metadata = F.array(*columns), {}
    if keep_existing:
        values = F.concat(feature_values(), values)
        if ml_attrs := df.schema[FEATURES].metadata.get(_ML_ATTR_KEY):
            metadata[_ML_ATTR_KEY] = ml_attrs | {
                "num_attrs": ml_attrs["num_attrs"] + len(columns)
            }
    return df.withColumn(FEATURES, array_to_vector(values)).withMetadata(
        FEATURES, metadata
    )


def training_rows(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Repartition and sort the data deterministically by ``row_key``, then materialize it.

    Learners sample by position within a partition, so this makes seeded fits reproducible on any cluster.
    Partition count and partition size grow at the same rate until partitions reach the maximum size.
    """
    row_count = df.count()
    num_partitions = math.ceil(
        max(
            1, math.sqrt(row_count / _MIN_ROWS_PER_TASK), row_count / _MAX_ROWS_PER_TASK
        )
    )
    return materialize(
        df.repartition(num_partitions, *row_key).sortWithinPartitions(*row_key)
    )


def estimate_fit_parallelism(df: DataFrame) -> int:
    """Estimate how many concurrent fits saturate the cluster, capped by its storage memory.

    Each fit caches its own copy of the data. Copies evicted from memory are read from disk on every pass.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        _MAX_CONCURRENT_FITS, math.ceil(4 * cores / max(1, df.rdd.getNumPartitions()))
    )
    if target_parallelism == 1 or FEATURES not in df.columns:
        return target_parallelism
    bytes_per_row = (
        F.array_size(feature_values()) * _CACHED_BYTES_PER_FEATURE
        + _CACHED_BYTES_PER_ROW
    )
    bytes_per_fit = df.agg(F.sum(bytes_per_row)).first()[0] or 1
    # Leave half the memory free: running tasks share it, and cached data is unevenly distributed.
    return max(
        1, min(target_parallelism, _cache_memory(df.sparkSession) // 2 // bytes_per_fit)
    )


def _cache_memory(spark: SparkSession) -> int:
    """Return total executor storage memory in bytes. The driver counts only if there are no other executors."""
    context = spark._jsc.sc()
    memory_status = dict(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            context.getExecutorMemoryStatus()
        )
    )
    if len(memory_status) > 1:
        memory_status.pop(
            context.env().blockManager().blockManagerId().hostPort(), None
        )
    return sum(total_and_free._1() for total_and_free in memory_status.values())
