"""Standardising features by their mean and population deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from mailtide.functions.numbers import finite_or_zero

# Sums of squares of values beyond HUGE could overflow, so they are taken in a larger unit. That is
# a power of two, by which dividing loses no digits.
HUGE, LARGER_UNIT = 2.0**450, 2.0**600


@dataclass(frozen=True)
class FeatureScale:
    """The fitted mean and population deviation of one feature."""

    feature: str
    mean: float
    deviation: float

    def apply(self, value: Column | float) -> Column | float:
        """The z-score of a value. A constant feature is divided by 1."""
        unit = LARGER_UNIT if self.deviation > HUGE else 1.0
        return (value / unit - self.mean / unit) / (self.deviation / unit or 1.0)

    def standardized(self) -> Column:
        """The z-score of the feature's column, named ``z_<feature>``."""
        return self.apply(finite_or_zero(self.feature)).alias(f"z_{self.feature}")


def compute_feature_statistics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each ``feature`` with its ``mean`` and ``deviation``, in one pass; nothing without rows.

    MLlib's scaler isn't used because it takes the sample deviation.
    """
    value = col("value")
    # Float error can give a constant a tiny deviation, which dividing would blow up.
    varies = F.min(value) < F.max(value)
    is_huge = F.max(F.abs(value)) > HUGE
    mean, deviation = (
        when(is_huge, measure(value / LARGER_UNIT) * LARGER_UNIT).otherwise(
            measure(value)
        )
        for measure in (avg, stddev_pop)
    )
    # A set of aggregates for each feature would be too wide for whole-stage code generation.
    values = posexplode(array(*map(finite_or_zero, features))).alias(
        "position", "value"
    )
    by_feature = rows.select(values).groupBy("position")
    statistics = by_feature.agg(
        lit(list(features))[col("position")].alias("feature"),
        when(varies, mean).otherwise(F.min(value)).alias("mean"),
        when(varies, deviation).otherwise(0.0).alias("deviation"),
    )
    # The limit drops nothing, and spares the sort a shuffle of its own.
    return statistics.orderBy("position").limit(len(features)).drop("position")


def scales_from_statistics(statistics: DataFrame) -> list[FeatureScale]:
    """The rows of ``feature_statistics``, one per feature, ready to apply."""
    return [FeatureScale(*row) for row in statistics.collect()]


def make_identity_scales(features: Sequence[str]) -> list[FeatureScale]:
    """Scales that change nothing."""
    return [FeatureScale(feature, 0.0, 1.0) for feature in features]


def fit_scaling(rows: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """The scale of each feature, in order; neutral ones if there are no rows.

    Ordinary values need few aggregates, which take the rows as they are. Only huge ones cost the
    pass of ``feature_statistics``, which makes a row of every value.
    """
    values = rows.select(
        *(finite_or_zero(name).alias(name) for name in dict.fromkeys(features))
    )
    measures = (F.min, F.max, avg, stddev_pop)
    summaries = (array(*(measure(name) for measure in measures)) for name in features)
    size, *found = values.agg(count("*"), *summaries).first()
    if not size:
        return make_identity_scales(features)
    if any(max(-low, high) > HUGE for low, high, *_ in found):
        return scales_from_statistics(compute_feature_statistics(rows, features))
    return [
        (
            FeatureScale(name, mean, deviation)
            if low < high
            else FeatureScale(name, low, 0.0)
        )
        for name, (low, high, mean, deviation) in zip(features, found)
    ]


def standardize(rows: DataFrame, scaling: Sequence[FeatureScale]) -> DataFrame:
    """Add a ``z_<feature>`` column for each scale. The rows don't affect the scaling."""
    return rows.select("*", *(scale.standardized() for scale in scaling))
