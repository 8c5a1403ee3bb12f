"""Build the campaign rows and events that record sends. This module does not deliver mail."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from mailtide.functions.events import SENT, is_event_type
from mailtide.functions.times import timestamp_literal
from mailtide.operators.audience import select_audience, target
from mailtide.operators.joins import skew_aware_join
from mailtide.operators.ranking import add_row_numbers, get_top_row_per_key
from mailtide.sources.scratch import stage
from mailtide.sources.tables import CAMPAIGNS, EMAIL_EVENTS

SEND_KEY = ["campaign_id", "recipient_id"]


def build_campaigns_from_drafts(
    drafts: DataFrame, as_of: datetime, max_campaign_id: int
) -> DataFrame:
    """Build one campaign row per planned draft, assigning the next sequential ids in draft order.

    ``total_sent`` is the draft's ``emails_sent``, even if that is 0. Response totals stay null.
    """
    dated_drafts = drafts.withColumns(
        {"sent_date": timestamp_literal(as_of), "total_sent": col("emails_sent")}
    )
    drafts_with_ids = add_row_numbers(
        dated_drafts, "campaign_id", after=max_campaign_id, order_by=["draft_id"]
    )
    return CAMPAIGNS.fill_out(drafts_with_ids)


def join_campaign_ids(plan: DataFrame, registered_drafts: DataFrame) -> DataFrame:
    """Add ``campaign_id`` to the plan, keeping only rows whose draft is registered."""
    campaign_ids = registered_drafts.select("draft_id", "campaign_id")
    return skew_aware_join(plan, campaign_ids, "draft_id", spread_by="recipient_id")


def build_sent_events(
    mails: DataFrame, as_of: datetime, max_event_id: int
) -> DataFrame:
    """Build one ``sent`` event per mail, assigning the next ids in campaign and recipient order."""
    mails_with_ids = add_row_numbers(
        mails.select(SEND_KEY), "event_id", after=max_event_id, order_by=SEND_KEY
    )
    events = mails_with_ids.withColumns(
        {"event_type": lit(SENT), "event_time": timestamp_literal(as_of)}
    )
    return EMAIL_EVENTS.fill_out(events).select(EMAIL_EVENTS.columns)


def get_latest_campaign_per_target(campaigns: DataFrame) -> DataFrame:
    """Return the latest campaign id for each target segment. Ties go to the highest id."""
    campaign_targets = campaigns.select(
        "campaign_id", "sent_date", target().alias("target_segment")
    )
    return get_top_row_per_key(
        campaign_targets, ["target_segment"], "sent_date", "campaign_id"
    ).drop("sent_date")


def compute_send_progress(
    campaigns: DataFrame, recipients: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Mark each campaign's audience members as already sent (``skipped``) or pending (``added``).

    Only a ``sent`` event counts as a send; an open or click alone does not.
    """
    # Staging gives Spark the size of this small table, so the events are filtered without a shuffle.
    staged_campaigns = stage(campaigns.select("campaign_id", "target_segment"))
    sent_events = skew_aware_join(
        events.filter(is_event_type(SENT)),
        staged_campaigns,
        "campaign_id",
        spread_by="event_id",
    )
    logged_sends = sent_events.groupBy(SEND_KEY).agg(
        count("*").alias("earlier_sends"), F.min("event_time").alias("first_sent")
    )
    is_pending = col("earlier_sends").isNull()
    return (
        select_audience(staged_campaigns, recipients.select("recipient_id", "segment"))
        .join(logged_sends, SEND_KEY, "left")
        .select(
            *SEND_KEY,
            zeroifnull("earlier_sends").alias("earlier_sends"),
            when(is_pending, "added").otherwise("skipped").alias("status"),
            when(is_pending, timestamp_literal(as_of))
            .otherwise(col("first_sent"))
            .alias("sent_time"),
        )
    )


def set_audience_totals(campaigns: DataFrame, audience: DataFrame) -> DataFrame:
    """Set ``total_sent`` to the audience size, dropping campaigns with no audience."""
    audience_sizes = audience.groupBy("campaign_id").agg(count("*").alias("total_sent"))
    return campaigns.drop("total_sent").join(audience_sizes, "campaign_id")


def count_recipient_sends(
    recipients: DataFrame, drafts: DataFrame, events: DataFrame, cutoff_event_id: int
) -> DataFrame:
    """Count each recipient's matching drafts, sends through ``cutoff_event_id`` and total sends."""
    recipient_segments = recipients.select("recipient_id", "segment")
    drafts_per_target = drafts.groupBy("target_segment").count()
    draft_counts = (
        select_audience(drafts_per_target, recipient_segments)
        .groupBy("recipient_id")
        .agg(F.sum("count").alias("addressed"))
    )
    send_counts = (
        events.filter(is_event_type(SENT))
        .groupBy("recipient_id")
        .agg(
            count_if(col("event_id") <= cutoff_event_id).alias("sends_before"),
            count("*").alias("sends_after"),
        )
    )
    joined_df = recipient_segments.join(draft_counts, "recipient_id", "left").join(
        send_counts, "recipient_id", "left"
    )
    return joined_df.fillna(0, ["addressed", "sends_before", "sends_after"])
