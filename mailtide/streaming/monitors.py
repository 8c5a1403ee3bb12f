"""Engagement metrics that are updated incrementally as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.functions.events import CLICK, OPEN, SENT, is_event_type
from mailtide.functions.times import add_hours, to_date
from mailtide.operators import counters, engagement, journeys
from mailtide.operators.feed import unseen_messages, within_spans
from mailtide.operators.joins import skew_aware_join
from mailtide.operators.journeys import MAIL_KEY
from mailtide.settings import DEFAULTS, Settings
from mailtide.sources.scratch import stage
from mailtide.sources.store import Change, Store, append, replace, upsert
from mailtide.sources.tables import EMAIL_EVENTS, EVENT_FEED, RECIPIENTS, Table
from mailtide.streaming.runner import run_table_stream, read_stream, run_stream

TOP_SEND_HOURS = Table(
    "top_send_hours",
    """place int, hour_of_day int, opens bigint, clicks bigint, total_events bigint,
    open_rate double, click_rate double""",
)
CAMPAIGN_WINDOWS = Table(
    "campaign_windows",
    """campaign_id bigint, window_start timestamp_ntz, sends bigint, opens bigint, clicks bigint,
    total_events bigint, last_received_at timestamp_ntz""",
    key=("window_start", "campaign_id"),
    partition="unix_date(date(window_start))",
)
SEGMENT_ENGAGEMENT = Table(
    "segment_engagement",
    """segment string, opens bigint, clicks bigint, recipients bigint, open_rate double,
    click_rate double""",
)
SEND_OUTCOMES = Table(
    "send_outcomes",
    """recipient_id bigint, campaign_id bigint, sent_time timestamp_ntz,
    first_open_time timestamp_ntz, first_click_time timestamp_ntz, outcome string""",
    key=("campaign_id", "recipient_id"),
    partition="campaign_id div 256",
)

# State tables, persisted across micro-batches.
HOURLY_ENGAGEMENT = Table(
    "hourly_engagement", TOP_SEND_HOURS.schema.removeprefix("place int, ")
)
WINDOWED_MESSAGES = Table("windowed_messages", "feed_seq bigint", key=("feed_seq",))
ACTIVE_RECIPIENTS = Table(
    "active_recipients", "recipient_id bigint", key=("recipient_id",)
)
SEEN_RESPONSES = Table(
    "seen_responses",
    "recipient_id bigint, campaign_id bigint, event_type string, event_time timestamp_ntz",
)


def stream_top_send_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the top hours ranked by opens. The stream's state is one row per hour."""
    store = Store(spark, data_dir, settings.store_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        existing = store.read(HOURLY_ENGAGEMENT)
        delta = engagement.compute_hourly_engagement(batch_df)
        (hourly_change,) = store.write(
            replace(
                engagement.merge_hourly_engagement(existing, delta), HOURLY_ENGAGEMENT
            )
        )
        top_hours = engagement.get_top_send_hours(
            hourly_change.rows, settings.top_hours
        )
        return [hourly_change, replace(top_hours, TOP_SEND_HOURS)]

    def reset_state() -> list[Change]:
        return [replace(HOURLY_ENGAGEMENT.empty(spark), HOURLY_ENGAGEMENT)]

    columns = ("event_type", "event_time")
    run_table_stream(
        store,
        "top_send_hours",
        EMAIL_EVENTS,
        columns,
        process_batch,
        settings.streaming,
        reset_state,
    )
    return store.read(TOP_SEND_HOURS)


def stream_campaign_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain per-campaign counts in hourly tumbling windows, updating them for late data."""
    store = Store(spark, data_dir, settings.store_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        new_messages = unseen_messages(batch_df, store.read(WINDOWED_MESSAGES))
        batch_windows = stage(engagement.aggregate_campaign_windows(new_messages))
        existing_windows = store.read_touched(CAMPAIGN_WINDOWS, batch_windows)
        return [
            upsert(
                counters.merge_windows(batch_windows, existing_windows),
                CAMPAIGN_WINDOWS,
            ),
            append(new_messages.select("feed_seq"), WINDOWED_MESSAGES),
        ]

    feed = read_stream(store, EVENT_FEED, settings.streaming).select(
        "feed_seq", "received_at", "campaign_id", "event_type", "event_time"
    )
    run_stream(store, "campaign_windows", feed, process_batch, settings.streaming)
    return store.read(CAMPAIGN_WINDOWS)


def stream_segment_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain opens, clicks and an exact distinct count of active recipients per segment.

    Events are attributed to the recipient's segment at processing time.
    """
    store = Store(spark, data_dir, settings.store_dir)
    recipients = store.read(RECIPIENTS)

    def reset_state() -> list[Change]:
        zero_totals = engagement.compute_segment_engagement(
            EMAIL_EVENTS.empty(spark), recipients
        )
        empty_df = ACTIVE_RECIPIENTS.empty(spark)
        return [
            replace(zero_totals, SEGMENT_ENGAGEMENT),
            replace(empty_df, ACTIVE_RECIPIENTS),
        ]

    def process_batch(batch_df: DataFrame) -> list[Change]:
        response_counts = engagement.count_recipient_responses(batch_df)
        active_ids = store.read(ACTIVE_RECIPIENTS)
        activity = stage(
            engagement.compute_member_activity(response_counts, recipients, active_ids)
        )
        totals = engagement.merge_member_activity(
            store.read(SEGMENT_ENGAGEMENT), activity
        )
        newly_active_ids = activity.filter("is_newly_active").select("recipient_id")
        return [
            replace(totals, SEGMENT_ENGAGEMENT),
            append(newly_active_ids, ACTIVE_RECIPIENTS),
        ]

    if not store.has(SEGMENT_ENGAGEMENT):
        store.commit(*reset_state())
    stream_name = "segment_engagement"
    columns = ("recipient_id", "event_type")
    run_table_stream(
        store,
        stream_name,
        EMAIL_EVENTS,
        columns,
        process_batch,
        settings.streaming,
        reset_state,
    )
    return store.read(SEGMENT_ENGAGEMENT)


def stream_send_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each send as ignored, opened or clicked, based on its attribution window.

    Events can arrive out of order: a response before its send, or an earlier send that shifts the
    window. All responses are therefore retained and joined against each batch's sends.
    """
    store = Store(spark, data_dir, settings.store_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        messages = stage(batch_df.distinct())
        events = messages
        if store.has(SEEN_RESPONSES):
            prior_events = _read_prior_outcome_events(
                store, messages, settings.response_hours
            )
            events = stage(messages.unionByName(prior_events).distinct())
        return [
            upsert(
                journeys.compute_send_outcomes(events, settings.response_hours),
                SEND_OUTCOMES,
            ),
            append(messages.filter(is_event_type(OPEN, CLICK)), SEEN_RESPONSES),
        ]

    feed = journeys.filter_journey_events(
        read_stream(store, EVENT_FEED, settings.streaming)
    )
    feed = feed.select(SEEN_RESPONSES.columns)
    run_stream(store, "send_outcomes", feed, process_batch, settings.streaming)
    return store.read(SEND_OUTCOMES)


def _read_prior_outcome_events(
    store: Store, messages: DataFrame, window_hours: int
) -> DataFrame:
    """Return the events of outcomes affected by a batch, plus candidate responses to its sends."""
    candidate_outcomes = store.read_touched(SEND_OUTCOMES, messages)
    affected_outcomes = candidate_outcomes.join(
        messages.select(MAIL_KEY).distinct(), MAIL_KEY, "left_semi"
    )
    sends = messages.filter(is_event_type(SENT))
    window_end = add_hours("event_time", window_hours)
    in_window = within_spans("event_time", sends, to_date("event_time"), window_end)
    responses = store.read(SEEN_RESPONSES).filter(in_window)
    matched = skew_aware_join(
        responses, sends.select(MAIL_KEY).distinct(), MAIL_KEY, spread_by="event_time"
    )
    return matched.unionByName(journeys.outcomes_to_events(affected_outcomes))
