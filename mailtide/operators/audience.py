"""Match messages to their target recipients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from mailtide.operators.joins import skew_aware_join

ALL_SEGMENTS = ""


def target() -> Column:
    """Return a message's ``target_segment``, treating null and empty as ``ALL_SEGMENTS``."""
    return coalesce("target_segment", lit(ALL_SEGMENTS))


def is_in_audience() -> Column:
    """Return whether a row's ``target_segment`` includes its ``segment``. Never null."""
    return (target() == ALL_SEGMENTS) | target().eqNullSafe(col("segment"))


def select_audience(
    messages: DataFrame, recipients: DataFrame, recipient_key: str = "recipient_id"
) -> DataFrame:
    """Return one row per message and targeted recipient, with the columns of both inputs.

    A null or empty ``target_segment`` matches all recipients. Any other value must equal the
    recipient's ``segment`` exactly; there are no wildcard values. Each recipient is exploded into
    its one or two matching join keys, so Spark plans an equi-join instead of a nested loop join.
    """
    keyed_recipients = _explode_targets(recipients)
    keyed_messages = messages.withColumn("_target", target())
    return skew_aware_join(
        keyed_recipients, keyed_messages, "_target", spread_by=recipient_key
    ).drop("_target")


def clear_target_segment(messages: DataFrame) -> DataFrame:
    """Reset ``target_segment`` so that every message targets all recipients."""
    # With a plain literal, Spark would constant-fold the join key and plan a nested loop join.
    return messages.withColumn("target_segment", explode(array(lit(ALL_SEGMENTS))))


def filter_messages_with_audience(
    messages: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Return the messages that target at least one recipient."""
    distinct_targets = _explode_targets(recipients).select("_target").distinct()
    return messages.join(distinct_targets, target() == col("_target"), "left_semi")


def _explode_targets(recipients: DataFrame) -> DataFrame:
    all_segments = lit(ALL_SEGMENTS)
    targets = when(col("segment") != ALL_SEGMENTS, array("segment", all_segments))
    return recipients.withColumn(
        "_target", explode(targets.otherwise(array(all_segments)))
    )
