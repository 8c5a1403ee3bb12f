"""Approximate distinct recipient counts using HyperLogLog sketches.

Sketches have a fixed size and merge losslessly, so counting never shuffles recipient ids, and
rolling windows are built by merging daily sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from mailtide.functions.events import CLICK, OPEN, count_events, is_event_type
from mailtide.functions.times import to_date, start_of_month
from mailtide.operators.engagement import (
    join_recipient_segment,
    filter_timestamped_events,
)

# 2^14 registers: 8 KB per sketch, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def segment_reach(events: DataFrame, recipients: DataFrame) -> DataFrame:
    """Count events and estimate active recipients, openers and clickers per segment and month."""

    def approx_distinct_recipients(condition: Column) -> Column:
        return hll_sketch_estimate(_hll_sketch(when(condition, col("recipient_id"))))

    return (
        join_recipient_segment(filter_timestamped_events(events), recipients)
        .groupBy("segment", start_of_month("event_time").alias("month_start"))
        .agg(
            count_events(),
            approx_distinct_recipients(lit(True)).alias("active_recipients"),
            approx_distinct_recipients(is_event_type(OPEN)).alias("openers"),
            approx_distinct_recipients(is_event_type(CLICK)).alias("clickers"),
        )
    )


def rolling_openers(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct openers over each trailing window, for every day that has opens."""
    daily_sketches = (
        events.filter(is_event_type(OPEN))
        .dropna(subset=["recipient_id", "event_time"])
        .groupBy(to_date("event_time").alias("day"))
        .agg(
            count("*").alias("opens"), _hll_sketch(col("recipient_id")).alias("openers")
        )
    )

    def estimate_openers(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < days, col("openers")))
        return hll_sketch_estimate(merged_sketch).alias(f"openers_{days}d")

    same_day_opens = F.sum(when(col("age") == 0, col("opens"))).alias("opens")
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", "age").alias("event_day"))
        .agg(same_day_opens, *map(estimate_openers, window_days))
        .filter(col("opens").isNotNull())
    )


def _hll_sketch(recipient_id: Column) -> Column:
    return hll_sketch_agg(recipient_id, SKETCH_PRECISION)
