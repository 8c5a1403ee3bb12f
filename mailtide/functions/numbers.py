"""Column expressions for rates, scores and other arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    length,
    lit,
    rint,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from mailtide.functions.columns import ColumnOrName, column
from mailtide.settings import DEFAULTS, SendPolicy


def finite_or_zero(value: ColumnOrName) -> Column:
    """Cast to double, replacing null, NaN and infinity with 0 so they can't corrupt statistics."""
    number = column(value).cast("double")
    return when(F.abs(number) < math.inf, number).otherwise(0.0)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Scale, round half to even and rescale in double precision, matching NumPy and pandas.

    ``F.round`` and ``F.bround`` use the decimal representation and differ on values like 203/400.
    """
    scale = float(10**decimals)
    return rint(column(value) * scale) / scale


def rate(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 3
) -> Column:
    """Return a rounded, unclamped ratio, or null if an operand is null or the denominator is 0."""
    return round_half_even(
        try_divide(column(numerator).cast("double"), denominator), decimals
    )


def combined_score(
    opens: ColumnOrName, clicks: ColumnOrName, policy: SendPolicy = DEFAULTS.policy
) -> Column:
    """Return the weighted sum of an open and a click metric, used to rank send hours."""
    return policy.open_weight * column(opens) + policy.click_weight * column(clicks)


def exceeds_threshold(value: ColumnOrName, threshold: Column | float) -> Column:
    """Return whether a value is strictly greater than a threshold.

    The result is false for null and for NaN, which Spark otherwise orders above every number.
    """
    return coalesce((column(value) > threshold) & ~isnan(value), lit(False))


def ratio_sort_key(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Build a sort key that orders ratios of counts exactly.

    Once counts reach tens of millions, distinct ratios can round to the same double. Long division
    to 36 decimal places distinguishes any two ratios with denominators of up to 18 digits.
    """
    dividend = column(numerator).cast("decimal(19,0)")
    quotients = []
    for i in range(3):
        quotients.append(
            call_function("div", dividend, denominator).alias(f"digits_{i}")
        )
        dividend = (dividend % column(denominator)).cast("decimal(18,0)") * 10**18
    return struct(*quotients)


def floor_power_of_two(count: ColumnOrName) -> Column:
    """Round a positive count down to a power of two. Exact for all 64-bit values."""
    return call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(count)) - 1)


def uniform_hash(*keys: ColumnOrName, seed: int) -> Column:
    """Hash the keys and seed to a deterministic pseudorandom number in [0, 1).

    Unlike ``F.rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
