"""Numeric features, model targets and prediction post-processing."""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_count(text: Column) -> Column:
    """Check whether a string consists of 1 to 18 ASCII digits, which always fit in a long."""
    return text.rlike(r"\A[0-9]{1,18}\z")


def parse_count(text: Column) -> Column:
    """Parse a string as a long if it satisfies ``is_count``; otherwise return null."""
    return F.when(is_count(text), text.try_cast("long"))


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def log_count(value: Column) -> Column:
    """Return ``ln(1 + value)``, or null for negative values."""
    return F.when(value >= 0, F.log1p(value))


def log_features(columns: Iterable[str], replace: bool = False) -> dict[str, Column]:
    """Apply ``log_count`` to each column, as ``log_<column>`` or under the original name if ``replace`` is set."""
    return {
        name if replace else f"log_{name}": log_count(F.col(name)) for name in columns
    }


def mismatch_flag(left: Column, right: Column) -> Column:
    """Return 0.0 if the values are equal, or 1.0 if they differ or either is null."""
    return F.when(left == right, 0.0).otherwise(1.0)


def smoothed_ratio(
    numerator: Column, denominator: Column, offset: float = 1.0
) -> Column:
    """Return ``numerator / (denominator + offset)``, or null on division by zero."""
    return F.try_divide(numerator, denominator + offset)


def revenue_targets(amount: Column) -> dict[str, Column]:
    """Return revenue (0 if null), its ``log1p`` regression target and the purchase label."""
    revenue = F.coalesce(amount, F.lit(0))
    return {
        "revenue": revenue,
        "log_revenue": F.log1p(revenue),
        "purchased": (revenue > 0).cast("int"),
    }


def clip_prediction(prediction: Column) -> Column:
    """Set negative, null and NaN predictions to 0."""
    return F.greatest(F.nanvl(prediction, F.lit(0.0)), F.lit(0.0))


def predicted_amount(log_prediction: Column) -> Column:
    """Convert a prediction of ``ln(1 + revenue)`` back to non-negative revenue."""
    return F.expm1(clip_prediction(log_prediction))


def zero_small_values(value: Column, threshold: float = 0.01) -> Column:
    """Set values strictly below the threshold to 0, including negatives. Nulls are preserved."""
    return F.when(value < threshold, 0.0).otherwise(value)
