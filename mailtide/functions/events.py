"""Event type predicates and aggregates. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

SENT, OPEN, CLICK = "sent", "open", "click"
TRACKED_TYPES = (SENT, OPEN, CLICK)


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` is one of the given types, or null if it is null."""
    return col("event_type").isin(*event_types)


def event_time_if_type(event_type: str) -> Column:
    """Return ``event_time`` for events of the given type, otherwise null."""
    return when(is_event_type(event_type), col("event_time"))


def count_sends() -> Column:
    """Count sent events as ``sends``."""
    return count_if(is_event_type(SENT)).alias("sends")


def count_responses() -> list[Column]:
    """Count open and click events as ``opens`` and ``clicks``."""
    return [
        count_if(is_event_type(OPEN)).alias("opens"),
        count_if(is_event_type(CLICK)).alias("clicks"),
    ]


def count_events() -> Column:
    """Count events of all types as ``total_events``."""
    return count("*").alias("total_events")


def sum_counts(*column_names: str) -> list[Column]:
    """Sum each count column, keeping its name and defaulting to 0 for empty or all-null input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in column_names]
