"""Model-free send planning based on the hourly response rates of similar recipients.

A *peer group* is the set of recipients with the same segment and time zone, using null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct

from mailtide.functions.events import count_events, count_responses
from mailtide.functions.numbers import ratio_sort_key
from mailtide.functions.times import hour_of_day
from mailtide.operators.audience import select_audience
from mailtide.operators.features import filter_trainable_events
from mailtide.operators.joins import skew_aware_join
from mailtide.operators.planning import PROBABILITY_COLUMNS, apply_send_thresholds
from mailtide.operators.ranking import get_top_row_per_key
from mailtide.settings import DEFAULTS, SendPolicy
from mailtide.sources.scratch import stage


def get_peer_best_hours(
    recipients: DataFrame, events: DataFrame, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Return each peer group's best hour, with opens and clicks as fractions of that hour's events.

    Hourly scores are compared exactly, and ties go to the earliest hour.
    """
    events_with_hour = filter_trainable_events(events).select(
        "event_id",
        "recipient_id",
        "event_type",
        hour_of_day("event_time").alias("optimal_hour"),
    )
    allowed_hour_events = events_with_hour.filter(
        col("optimal_hour").isin(*policy.hours)
    )
    recipient_groups = recipients.select("recipient_id", "segment", "timezone")
    hourly_counts = (
        skew_aware_join(
            allowed_hour_events, recipient_groups, "recipient_id", spread_by="event_id"
        )
        .groupBy("segment", "timezone", "optimal_hour")
        .agg(*count_responses(), count_events())
    )
    open_weight, click_weight = policy.whole_weights
    weighted_responses = open_weight * col("opens") + click_weight * col("clicks")
    best_hours = get_top_row_per_key(
        hourly_counts,
        ["segment", "timezone"],
        ratio_sort_key(weighted_responses, "total_events"),
        -col("optimal_hour"),
    )
    return best_hours.select(
        _peer_group_key(),
        "optimal_hour",
        (col("opens") / col("total_events")).alias("open_probability"),
        (col("clicks") / col("total_events")).alias("click_probability"),
    )


def plan_by_recipient(
    drafts: DataFrame,
    recipients: DataFrame,
    events: DataFrame,
    policy: SendPolicy = DEFAULTS.policy,
) -> DataFrame:
    """Build a plan with one row per draft and recipient. Peer groups without history are rejected."""
    # Staging gives Spark the size of this small table, which avoids shuffling the recipients.
    best_hours = stage(get_peer_best_hours(recipients, events, policy))
    keyed_recipients = recipients.select(
        "recipient_id", "email", "segment", _peer_group_key()
    )
    audience = select_audience(
        drafts.select("draft_id", "target_segment"), keyed_recipients
    )
    scored_df = skew_aware_join(
        audience,
        best_hours,
        "peer_group",
        "left",
        spread_by="recipient_id",
        probe=keyed_recipients,
    )
    columns = (
        "draft_id",
        "recipient_id",
        "email",
        "optimal_hour",
        *PROBABILITY_COLUMNS,
    )
    return apply_send_thresholds(scored_df.select(*columns), policy)


def plan_by_group(
    drafts: DataFrame,
    recipients: DataFrame,
    events: DataFrame,
    policy: SendPolicy = DEFAULTS.policy,
) -> DataFrame:
    """Build a plan with one row per draft and peer group, with the group size in ``members``.

    All peers get the same decision, so summaries and forecasts don't need recipient-level rows.
    """
    group_sizes = recipients.groupBy("segment", "timezone").agg(
        count("*").alias("members")
    )
    audience = select_audience(
        drafts.select("draft_id", "target_segment"),
        group_sizes.select("*", _peer_group_key()),
        "peer_group",
    )
    scored_df = audience.join(
        get_peer_best_hours(recipients, events, policy), "peer_group", "left"
    )
    return apply_send_thresholds(
        scored_df.select("draft_id", "members", "optimal_hour", *PROBABILITY_COLUMNS),
        policy,
    )


def _peer_group_key() -> Column:
    """Build the peer group join key. Wrapping the fields in a struct makes the join null-safe."""
    return struct("segment", "timezone").alias("peer_group")
