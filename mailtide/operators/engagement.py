"""Aggregate opens and clicks from the event log by hour, segment, campaign and content.

Events are not deduplicated. For per-recipient and per-campaign results, events are aggregated
before the join; otherwise they go through a skew-aware join that salts hot keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    max_by,
    row_number,
    when,
)

from mailtide.functions import times
from mailtide.functions.events import (
    CLICK,
    OPEN,
    count_events,
    count_responses,
    count_sends,
    is_event_type,
    sum_counts,
)
from mailtide.functions.numbers import combined_score, rate
from mailtide.operators.audience import is_in_audience
from mailtide.operators.features import (
    filter_trainable_events,
    extract_message_features,
)
from mailtide.operators.joins import (
    SkewProbe,
    skew_aware_aggregate,
    skew_aware_join,
    prefilter_by_batch_keys,
)
from mailtide.operators.ranking import rank_top_n
from mailtide.settings import DEFAULTS, SendPolicy

SUBJECT_LENGTH_BUCKET_WIDTH = 10


def add_response_rates(counts: DataFrame, denominator_col: str) -> DataFrame:
    """Add ``open_rate`` (opens / ``denominator_col``) and ``click_rate`` (clicks / opens).

    Either can exceed 1, since one mail can be opened and clicked many times.
    """
    return counts.withColumns(
        {
            "open_rate": rate("opens", denominator_col),
            "click_rate": rate("clicks", "opens"),
        }
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null ``event_time``."""
    return events.filter(col("event_time").isNotNull())


def get_segment_members(recipients: DataFrame) -> DataFrame:
    """Return the id and segment of each recipient with a non-null segment."""
    return recipients.filter(col("segment").isNotNull()).select(
        "recipient_id", "segment"
    )


def join_recipient_segment(events: DataFrame, recipients: DataFrame) -> DataFrame:
    """Add the recipient's ``segment`` to each event, dropping events that have none."""
    return skew_aware_join(
        events, get_segment_members(recipients), "recipient_id", spread_by="event_id"
    )


def compute_hourly_engagement(events: DataFrame) -> DataFrame:
    """Compute counts and rates per hour of day; events without a timestamp get a null hour."""
    hourly = events.groupBy(times.hour_of_day("event_time").alias("hour_of_day"))
    return add_response_rates(
        hourly.agg(*count_responses(), count_events()), "total_events"
    )


def merge_hourly_engagement(*partial_results: DataFrame) -> DataFrame:
    """Merge several ``compute_hourly_engagement`` results and recompute the rates."""
    hourly = reduce(DataFrame.unionByName, partial_results).groupBy("hour_of_day")
    return add_response_rates(
        hourly.agg(*sum_counts("opens", "clicks", "total_events")), "total_events"
    )


def get_top_send_hours(hourly: DataFrame, top_n: int = DEFAULTS.top_hours) -> DataFrame:
    """Return the top ``compute_hourly_engagement`` rows by opens, earlier hour first on ties."""
    non_null_hours = hourly.filter(col("hour_of_day").isNotNull())
    return rank_top_n(non_null_hours, top_n, desc("opens"), "hour_of_day").select(
        "place", *hourly.columns
    )


def get_segment_top_hours(
    events: DataFrame, recipients: DataFrame, top_n: int = DEFAULTS.top_hours
) -> DataFrame:
    """Return each segment's top hours by opens. Each window partition has at most 24 rows."""
    hourly = (
        join_recipient_segment(filter_timestamped_events(events), recipients)
        .groupBy("segment", times.hour_of_day("event_time").alias("hour_of_day"))
        .agg(*count_responses(), count_events())
    )
    segment_window = Window.partitionBy("segment").orderBy(desc("opens"), "hour_of_day")
    rank = row_number().over(segment_window).alias("place")
    ranked = hourly.select(
        "segment", rank, "hour_of_day", "opens", "clicks", "total_events"
    )
    return add_response_rates(ranked.filter(col("place") <= top_n), "total_events")


def compute_local_time_engagement(
    events: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Compute counts and rates per day of week and hour in each recipient's local time."""
    offsets = recipients.select(
        "recipient_id", times.timezone_offset("timezone").alias("offset")
    )
    local_time = times.add_hours("event_time", col("offset"))
    counts = (
        skew_aware_join(
            filter_timestamped_events(events),
            offsets,
            "recipient_id",
            spread_by="event_id",
        )
        .groupBy(
            times.day_of_week(local_time).alias("local_day_of_week"),
            times.hour_of_day(local_time).alias("local_hour"),
        )
        .agg(*count_responses(), count_events())
    )
    return add_response_rates(counts, "total_events")


def count_recipient_responses(events: DataFrame) -> DataFrame:
    """Count ``opens`` and ``clicks`` for each recipient with an event of any type."""
    return events.groupBy("recipient_id").agg(*count_responses())


def count_campaign_responses(events: DataFrame) -> DataFrame:
    """Count ``sends``, ``opens`` and ``clicks`` for each campaign that has any."""
    tracked_events = filter_trainable_events(events)
    return tracked_events.groupBy("campaign_id").agg(count_sends(), *count_responses())


def compute_segment_engagement(events: DataFrame, recipients: DataFrame) -> DataFrame:
    """Compute responses, active ``recipients`` and rates per segment, even one without events."""
    counts = (
        get_segment_members(recipients)
        .join(count_recipient_responses(events), "recipient_id", "left")
        .groupBy("segment")
        .agg(*sum_counts("opens", "clicks"), count("opens").alias("recipients"))
    )
    return add_response_rates(counts, "recipients")


def compute_member_activity(
    responses: DataFrame, recipients: DataFrame, active: DataFrame
) -> DataFrame:
    """Return segment members' response counts, with ``is_newly_active`` if not in ``active``."""
    already_active = prefilter_by_batch_keys(
        active, responses, "recipient_id"
    ).withColumn("is_known", lit(True))
    return (
        responses.join(get_segment_members(recipients), "recipient_id")
        .join(already_active, "recipient_id", "left")
        .withColumn("is_newly_active", isnull("is_known"))
        .drop("is_known")
    )


def merge_member_activity(totals: DataFrame, activity: DataFrame) -> DataFrame:
    """Merge ``compute_member_activity`` output into ``compute_segment_engagement`` totals."""
    count_cols = ("opens", "clicks", "recipients")
    increments = activity.withColumn(
        "recipients", col("is_newly_active").cast("bigint")
    )
    combined = totals.select("segment", *count_cols).unionByName(
        increments.select("segment", *count_cols)
    )
    return add_response_rates(
        combined.groupBy("segment").agg(*sum_counts(*count_cols)), "recipients"
    )


def build_recommendations(
    events: DataFrame, recipients: DataFrame, num_hours: int = DEFAULTS.top_hours
) -> DataFrame:
    """Build a recommendations table with two sections: the top send hours and all segments.

    ``base`` is the open rate denominator: an hour's events, or a segment's active members.
    """

    def build_section(
        df: DataFrame, name: str, label_col: str, denominator_col: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("section"),
            col(label_col).cast("string").alias("label"),
            "place",
            "opens",
            "clicks",
            col(denominator_col).alias("base"),
            "open_rate",
            "click_rate",
        )

    top_hours = get_top_send_hours(compute_hourly_engagement(events), num_hours)
    segments = compute_segment_engagement(events, recipients).withColumn(
        "place", lit(None).cast("int")
    )
    return build_section(top_hours, "hour", "hour_of_day", "total_events").unionByName(
        build_section(segments, "segment", "segment", "recipients")
    )


def compute_campaign_segment_engagement(
    events: DataFrame, campaigns: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Compute responses per campaign and segment, with ``on_target`` flagging targeted segments."""
    campaign_events = events.filter(col("campaign_id").isNotNull())
    mail_key = ["recipient_id", "campaign_id"]
    response_types = {"opens": OPEN, "clicks": CLICK}
    flags = (
        when(is_event_type(event_type), 1).otherwise(0).alias(name)
        for name, event_type in response_types.items()
    )
    responses = join_recipient_segment(campaign_events, recipients).select(
        *mail_key, "segment", *flags
    )
    counts = (
        skew_aware_aggregate(
            responses,
            mail_key,
            dict.fromkeys(response_types, F.sum),
            SkewProbe(campaign_events, mail_key),
        )
        .groupBy("campaign_id", "segment")
        .agg(*sum_counts(*response_types), count("*").alias("recipients"))
        .join(campaigns.select("campaign_id", "target_segment"), "campaign_id")
        .withColumn("on_target", is_in_audience())
        .select("campaign_id", "segment", "on_target", "opens", "clicks", "recipients")
    )
    return add_response_rates(counts, "recipients")


def compute_content_engagement(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute responses by subject length bucket and by whether the body has links and images."""
    length = col("subject_length")
    length_bucket = (length - length % SUBJECT_LENGTH_BUCKET_WIDTH).alias(
        "subject_band"
    )
    counts = (
        extract_message_features(campaigns, "campaign_id")
        .join(count_campaign_responses(events), "campaign_id", "left")
        .groupBy(length_bucket, "has_links", "has_images")
        .agg(count("*").alias("campaigns"), *sum_counts("sends", "opens", "clicks"))
    )
    return add_response_rates(counts, "sends")


def get_recipient_best_hour(
    events: DataFrame, recipients: DataFrame, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Return the hour with each recipient's highest response score; null if they never responded.

    Scores are compared as integers, so ties are exact and resolve to the earliest hour.
    """
    hourly = (
        filter_timestamped_events(events.filter(is_event_type(OPEN, CLICK)))
        .groupBy("recipient_id", times.hour_of_day("event_time").alias("best_hour"))
        .agg(*count_responses())
    )
    open_weight, click_weight = policy.whole_weights
    weighted_score = open_weight * col("opens") + click_weight * col("clicks")
    ranking_key = weighted_score * 24 - col("best_hour")
    best_hours = hourly.groupBy("recipient_id").agg(
        *(
            max_by(name, ranking_key).alias(name)
            for name in ("best_hour", "opens", "clicks")
        )
    )
    return (
        recipients.select("recipient_id")
        .join(best_hours, "recipient_id", "left")
        .fillna(0, ["opens", "clicks"])
        .withColumn("score", combined_score("opens", "clicks", policy))
    )


def compute_daily_engagement(events: DataFrame) -> DataFrame:
    """Count events per campaign and ``event_day``, the date of ``event_time``."""
    return (
        events.dropna(subset=["campaign_id", "event_time"])
        .groupBy("campaign_id", times.to_date("event_time").alias("event_day"))
        .agg(count_sends(), *count_responses(), count_events())
    )


def aggregate_campaign_windows(messages: DataFrame) -> DataFrame:
    """Count events per campaign and hourly tumbling window, with the latest ``received_at``."""
    last_received = F.max("received_at").alias("last_received_at")
    return (
        messages.dropna(subset=["campaign_id", "event_time"])
        .groupBy("campaign_id", times.start_of_hour("event_time").alias("window_start"))
        .agg(count_sends(), *count_responses(), count_events(), last_received)
    )
