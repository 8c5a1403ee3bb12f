"""Data quality checks that count orphaned rows and rows that jobs silently drop or default."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from mailtide.functions.events import TRACKED_TYPES, is_event_type
from mailtide.functions.times import TIMEZONE_OFFSETS
from mailtide.operators.audience import ALL_SEGMENTS
from mailtide.operators.joins import skew_aware_join


def run_integrity_checks(
    events: DataFrame, campaigns: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Return one row per ``check_name``, with its ``checked`` and ``failed`` row counts."""
    checks = [
        _check_events(events, campaigns, recipients),
        _check_duplicate_events(events),
        _check_timezones(recipients),
        _check_campaign_targets(campaigns, recipients),
    ]
    return reduce(DataFrame.unionByName, checks)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type, row count and null count, even for an empty table."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    profile = df.agg(array(*column_stats).alias("figures"))
    return profile.select(lit(table_name).alias("table_name"), inline("figures"))


def _check_events(
    events: DataFrame, campaigns: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Run the event checks, aggregating by recipient and failure type before joining recipients."""
    known_campaigns = campaigns.select("campaign_id", lit(True).alias("has_campaign"))
    known_recipients = recipients.select(
        "recipient_id", lit(True).alias("has_recipient")
    )
    violations = {
        "event_null_campaign": isnull("campaign_id"),
        "event_unknown_campaign": isnotnull("campaign_id") & isnull("has_campaign"),
        "event_other_type": _is_false_or_null(is_event_type(*TRACKED_TYPES)),
    }
    group_counts = (
        skew_aware_join(
            events, known_campaigns, "campaign_id", "left", spread_by="event_id"
        )
        .withColumns({**violations, "event_null_time": isnull("event_time")})
        .groupBy("recipient_id", *violations, "event_null_time")
        .count()
        .join(known_recipients, "recipient_id", "left")
    )
    failure_conditions = {
        **{name: col(name) for name in (*violations, "event_null_time")},
        "event_null_recipient": isnull("recipient_id"),
        "event_unknown_recipient": isnotnull("recipient_id") & isnull("has_recipient"),
        "event_untrainable": greatest(*violations, isnull("has_recipient")),
    }
    return _aggregate_check_results(
        group_counts,
        {
            name: when(condition, col("count"))
            for name, condition in failure_conditions.items()
        },
    )


def _check_duplicate_events(events: DataFrame) -> DataFrame:
    event_counts = events.groupBy(
        "recipient_id", "campaign_id", "event_type", "event_time"
    ).count()
    return _aggregate_check_results(event_counts, {"event_repeat": col("count") - 1})


def _check_timezones(recipients: DataFrame) -> DataFrame:
    unmapped_count = when(
        _is_false_or_null(col("timezone").isin(*TIMEZONE_OFFSETS)), col("count")
    )
    return _aggregate_check_results(
        recipients.groupBy("timezone").count(),
        {"recipient_unmapped_timezone": unmapped_count},
    )


def _check_campaign_targets(campaigns: DataFrame, recipients: DataFrame) -> DataFrame:
    segments = recipients.select("segment").distinct()
    target_counts = campaigns.groupBy("target_segment").count()
    joined = target_counts.join(
        segments, col("target_segment") == col("segment"), "left"
    )
    is_unmatched = (col("target_segment") != ALL_SEGMENTS) & isnull("segment")
    return _aggregate_check_results(
        joined, {"campaign_unmatched_target": when(is_unmatched, col("count"))}
    )


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def _aggregate_check_results(
    group_counts: DataFrame, failure_counts: Mapping[str, Column]
) -> DataFrame:
    """Sum the groups' ``count`` and each check's failures in one pass; return a row per check."""
    count_exprs = {"checked": col("count"), **failure_counts}
    totals = group_counts.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )
    checks = totals.unpivot("checked", None, "check_name", "failed")
    return checks.select("check_name", "checked", "failed")
