"""Track each mail from its send to its first open and click.

A *mail* is a (recipient, campaign) pair with a ``sent`` event; the earliest one is its send time.
Duplicate events don't affect the results. A mail's events are never sorted or collected into a
list, so a recipient with millions of opens costs no more per row than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from mailtide.functions import times
from mailtide.functions.events import (
    CLICK,
    OPEN,
    SENT,
    is_event_type,
    sum_counts,
    event_time_if_type,
)
from mailtide.functions.numbers import rate
from mailtide.operators.engagement import get_segment_members
from mailtide.operators.features import filter_trainable_events
from mailtide.operators.joins import SkewProbe, skew_aware_aggregate, skew_aware_join
from mailtide.settings import DEFAULTS

MAIL_KEY = ["recipient_id", "campaign_id"]
SEND_COUNTS = ("sends", "opened_sends")
DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_journey_events(events: DataFrame) -> DataFrame:
    """Return the sends, opens and clicks with a non-null recipient, campaign and timestamp."""
    return filter_trainable_events(events).dropna(subset=[*MAIL_KEY, "event_time"])


def get_first_responses(
    events: DataFrame, within_hours: int | None = None, row_id: str = "event_id"
) -> DataFrame:
    """Return each mail's send time, first open time, and first and last click times.

    Only responses at or after the send count, and only up to ``within_hours`` after it if given.
    ``row_id`` distinguishes a mail's events and is used to salt hot keys.
    """
    journey_events = filter_journey_events(events)
    probe = SkewProbe(journey_events, MAIL_KEY)
    send_events = journey_events.filter(is_event_type(SENT)).select(
        *MAIL_KEY, col("event_time").alias("sent_time")
    )
    first_sends = skew_aware_aggregate(
        send_events, MAIL_KEY, {"sent_time": F.min}, probe
    )
    responses = journey_events.filter(is_event_type(OPEN, CLICK))
    is_in_window = col("event_time") >= col("sent_time")
    if within_hours is not None:
        is_in_window &= col("event_time") <= times.add_hours("sent_time", within_hours)
    response_times = skew_aware_join(
        responses, first_sends, MAIL_KEY, "right", spread_by=row_id, probe=probe
    ).select(
        *MAIL_KEY,
        "sent_time",
        when(is_in_window, event_time_if_type(OPEN)).alias("first_open_time"),
        when(is_in_window, event_time_if_type(CLICK)).alias("first_click_time"),
        when(is_in_window, event_time_if_type(CLICK)).alias("last_click_time"),
    )
    agg_funcs = {
        "first_open_time": F.min,
        "first_click_time": F.min,
        "last_click_time": F.max,
    }
    return skew_aware_aggregate(response_times, MAIL_KEY, agg_funcs, probe)


def compute_campaign_funnel(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's funnel of recipients who were reached, then opened, then clicked."""
    funnel_counts = (
        get_first_responses(events)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("reached"),
            count("first_open_time").alias("openers"),
            count_if(col("last_click_time") >= col("first_open_time")).alias(
                "clickers"
            ),
        )
    )
    rates = {
        "open_rate": rate("openers", "reached"),
        "click_rate": rate("clickers", "openers"),
        "ctr": rate("clickers", "reached"),
    }
    funnel = campaigns.select("campaign_id").join(funnel_counts, "campaign_id", "left")
    return funnel.fillna(0, ["reached", "openers", "clickers"]).withColumns(rates)


def compute_send_outcomes(
    events: DataFrame, within_hours: int = DEFAULTS.response_hours
) -> DataFrame:
    """Derive each mail's ``outcome`` (``click``, ``open`` or ``sent``) from deduplicated events."""
    outcome = (
        when(col("first_click_time").isNotNull(), CLICK)
        .when(col("first_open_time").isNotNull(), OPEN)
        .otherwise(SENT)
    )
    responses = get_first_responses(events, within_hours, row_id="event_time").drop(
        "last_click_time"
    )
    return responses.withColumn("outcome", outcome)


def outcomes_to_events(outcomes: DataFrame) -> DataFrame:
    """Unpivot each outcome into its source events (up to three), for merging with newer events."""
    event_type_by_col = {
        "sent_time": SENT,
        "first_open_time": OPEN,
        "first_click_time": CLICK,
    }
    events = outcomes.withColumnsRenamed(event_type_by_col).unpivot(
        MAIL_KEY, list(event_type_by_col.values()), "event_type", "event_time"
    )
    return events.filter(col("event_time").isNotNull())


def compute_mail_response_flags(events: DataFrame) -> DataFrame:
    """Flag whether each mail was ever ``opened`` and ``clicked``, ignoring event times."""
    return (
        filter_trainable_events(events)
        .groupBy(MAIL_KEY)
        .agg(
            bool_or(is_event_type(SENT)).alias("was_sent"),
            bool_or(is_event_type(OPEN)).alias("opened"),
            bool_or(is_event_type(CLICK)).alias("clicked"),
        )
        .filter("was_sent")
        .drop("was_sent")
    )


def estimate_open_delay_quantiles(
    events: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Compute each segment's opened mail count and approximate quantiles of hours to first open."""
    delays = (
        get_first_responses(events.filter(is_event_type(SENT, OPEN)))
        .filter(col("first_open_time").isNotNull())
        .select(
            *MAIL_KEY,
            times.hours_between("sent_time", "first_open_time").alias("hours"),
        )
    )
    with_segment = skew_aware_join(
        delays,
        get_segment_members(recipients),
        "recipient_id",
        spread_by="campaign_id",
        probe=events,
    )
    quantiles = percentile_approx(
        "hours", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return with_segment.groupBy("segment").agg(
        count("*").alias("opened_sends"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )


def compute_recency_engagement(events: DataFrame) -> DataFrame:
    """Compute the open rate by whole days since the recipient's previous mail.

    Only a recipient's first mails of the day can follow a gap of a day or more, so mails are
    aggregated to one row per recipient and day before sorting. This bounds each window partition
    by the number of calendar days, however much mail a recipient gets.
    """
    recipient_window = Window.partitionBy("recipient_id").orderBy("day")
    gap_days = times.days_between(
        lag("last_time").over(recipient_window), "first_time", whole=True
    )
    first_sends = struct(
        "gap_days", *(col(f"first_{name}").alias(name) for name in SEND_COUNTS)
    )
    later_sends = struct(
        lit(0).alias("gap_days"),
        *((col(name) - col(f"first_{name}")).alias(name) for name in SEND_COUNTS),
    )
    return (
        _aggregate_daily_sends(events)
        .withColumn("gap_days", gap_days)
        .select(inline(array(first_sends, later_sends)))
        .filter(col("gap_days").isNotNull() & (col("sends") > 0))
        .groupBy("gap_days")
        .agg(*sum_counts(*SEND_COUNTS))
        .withColumn("open_rate", rate("opened_sends", "sends"))
    )


def _aggregate_daily_sends(events: DataFrame) -> DataFrame:
    """Return first and last send times, and total and first-send counts, per recipient and day."""
    mails = (
        filter_journey_events(events.filter(is_event_type(SENT, OPEN)))
        .groupBy(MAIL_KEY)
        .agg(
            F.min(event_time_if_type(SENT)).alias("sent_time"),
            F.max(event_time_if_type(OPEN)).alias("last_open"),
        )
        .filter(col("sent_time").isNotNull())
    )
    counts_by_send_time = mails.groupBy("recipient_id", "sent_time").agg(
        count("*").alias("sends"),
        count_if(col("last_open") >= col("sent_time")).alias("opened_sends"),
    )
    return counts_by_send_time.groupBy(
        "recipient_id", times.to_date("sent_time").alias("day")
    ).agg(
        F.min("sent_time").alias("first_time"),
        F.max("sent_time").alias("last_time"),
        *sum_counts(*SEND_COUNTS),
        *(min_by(name, "sent_time").alias(f"first_{name}") for name in SEND_COUNTS),
    )
