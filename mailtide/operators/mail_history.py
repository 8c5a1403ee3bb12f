"""Per-mail training rows with each recipient's point-in-time history as of the send time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailtide.functions import times
from mailtide.functions.events import (
    CLICK,
    OPEN,
    SENT,
    count_responses,
    is_event_type,
    event_time_if_type,
)
from mailtide.operators.features import (
    LABELS,
    filter_trainable_events,
    add_mail_features,
)
from mailtide.operators.joins import SkewProbe
from mailtide.operators.journeys import MAIL_KEY, filter_journey_events
from mailtide.settings import FEATURES
from mailtide.sources.scratch import stage

HISTORY_COLUMNS = ("opens", "clicks", "last_sent")


def build_per_mail_training_rows(
    events: DataFrame, campaigns: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Build one row per mail with eleven features and its open and click labels.

    A mail is a known recipient and campaign pair with a timestamped ``sent`` event; the earliest
    one is its send time. Counts and recency use the recipient's events strictly before that time,
    across all campaigns. This prevents label leakage, so the fitted models estimate per-mail rates.
    """
    mails = _aggregate_mails_with_history(events)
    point_in_time_features = {
        "hour_of_day": times.hour_of_day("sent_time"),
        "previous_opens": col("opens"),
        "previous_clicks": col("clicks"),
        "days_since_last_contact": zeroifnull(
            times.days_between("last_sent", "sent_time")
        ),
    }
    features_df = add_mail_features(
        mails, campaigns, recipients, col("sent_time"), MAIL_KEY, probe=events
    )
    return features_df.withColumns(point_in_time_features).select(
        *MAIL_KEY, "sent_time", *FEATURES, *LABELS
    )


def compute_pre_send_history(events: DataFrame) -> DataFrame:
    """Compute the prior ``opens``, ``clicks`` and ``last_sent`` per recipient and ``sent_time``.

    Running totals are computed separately within each hour and across hourly totals, so no single
    task has to sort all events of a high-volume recipient.
    """
    timestamp_totals = stage(
        filter_trainable_events(events)
        .dropna(subset=["recipient_id", "event_time"])
        .groupBy("recipient_id", "event_time")
        .agg(*count_responses(), F.max(event_time_if_type(SENT)).alias("sent_time"))
    ).withColumn("hour", times.start_of_hour("event_time"))
    prior_hour_totals = (
        timestamp_totals.groupBy("recipient_id", "hour")
        .agg(
            F.sum("opens").alias("opens"),
            F.sum("clicks").alias("clicks"),
            F.max("sent_time").alias("sent_time"),
        )
        .withColumn(
            "earlier",
            _preceding_totals(Window.partitionBy("recipient_id").orderBy("hour")),
        )
        .filter("sent_time IS NOT NULL")
        .select("recipient_id", "hour", "earlier")
    )
    within_hour_window = Window.partitionBy("recipient_id", "hour").orderBy(
        "event_time"
    )
    return (
        timestamp_totals.withColumn("lately", _preceding_totals(within_hour_window))
        .filter("sent_time IS NOT NULL")
        .join(prior_hour_totals, ["recipient_id", "hour"])
        .select(
            "recipient_id",
            "sent_time",
            *(
                (zeroifnull(f"earlier.{name}") + zeroifnull(f"lately.{name}")).alias(
                    name
                )
                for name in ("opens", "clicks")
            ),
            greatest("earlier.last_sent", "lately.last_sent").alias("last_sent"),
        )
    )


def _aggregate_mails_with_history(events: DataFrame) -> DataFrame:
    """Return one row per mail with its ``sent_time``, labels and pre-send ``HISTORY_COLUMNS``.

    A single shuffle by recipient serves both the running totals and the per-mail aggregation. Only
    hot recipient keys take the more expensive ``compute_pre_send_history`` path.
    """
    valid_events = filter_trainable_events(events).dropna(
        subset=["recipient_id", "event_time"]
    )
    valid_events = valid_events.select(*MAIL_KEY, "event_type", "event_time")
    probe = SkewProbe(valid_events, "recipient_id")
    hot_key_hashes = probe.busy(["recipient_id"])
    is_hot_key = xxhash64("recipient_id").isin(*hot_key_hashes)
    with_history = _add_history_columns(
        probe.spread(valid_events.filter(~is_hot_key), ["recipient_id"])
    )
    mails = _mails(
        with_history,
        *(
            min_by(name, event_time_if_type(SENT)).alias(name)
            for name in HISTORY_COLUMNS
        ),
    )
    if not hot_key_hashes:
        return mails
    hot_key_events = valid_events.filter(is_hot_key)
    history = compute_pre_send_history(hot_key_events)
    return mails.unionByName(
        _mails(hot_key_events).join(history, ["recipient_id", "sent_time"])
    )


def _mails(events: DataFrame, *aggregates: Column) -> DataFrame:
    sent_time = F.min(event_time_if_type(SENT))
    labels = (
        when(F.max(event_time_if_type(event_type)) >= sent_time, 1)
        .otherwise(0)
        .alias(label)
        for label, event_type in zip(LABELS, (OPEN, CLICK))
    )
    by_mail = filter_journey_events(events).groupBy(MAIL_KEY)
    return by_mail.agg(sent_time.alias("sent_time"), *labels, *aggregates).dropna(
        subset="sent_time"
    )


def _add_history_columns(events: DataFrame) -> DataFrame:
    # Use SQL because Window.rangeBetween does not support interval bounds.
    over_clause = """OVER (PARTITION BY recipient_id ORDER BY event_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
    event_values = dict(
        zip(
            HISTORY_COLUMNS,
            (is_event_type(OPEN), is_event_type(CLICK), event_time_if_type(SENT)),
        )
    )
    running_totals = {
        name: expr(f"{agg_func}({name}) {over_clause}")
        for name, agg_func in zip(HISTORY_COLUMNS, ("count_if", "count_if", "max"))
    }
    return events.withColumns(event_values).withColumns(running_totals)


def _preceding_totals(window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return struct(
        F.sum("opens").over(preceding_rows).alias("opens"),
        F.sum("clicks").over(preceding_rows).alias("clicks"),
        F.max("sent_time").over(preceding_rows).alias("last_sent"),
    )
