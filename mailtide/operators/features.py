"""Build the features and labels for the response models.

Training and scoring share the same feature logic to prevent training/serving skew. Both extract
numeric features from text before any join, so message bodies are never shuffled or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from mailtide.functions import text, times
from mailtide.functions.events import CLICK, OPEN, TRACKED_TYPES, is_event_type
from mailtide.functions.numbers import uniform_hash
from mailtide.operators.audience import select_audience
from mailtide.operators.joins import (
    SkewProbe,
    skew_aware_join,
    materialize_if_overestimated,
)
from mailtide.settings import DEFAULTS, FEATURES, Training

LABELS = ("opened", "clicked")
# Features available before the send hour is chosen.
DRAFT_FEATURES = tuple(name for name in FEATURES if name != "hour_of_day")


def filter_trainable_events(events: DataFrame) -> DataFrame:
    """Return only send, open and click events."""
    return events.filter(is_event_type(*TRACKED_TYPES))


def add_event_labels(events: DataFrame) -> DataFrame:
    """Add binary ``opened`` and ``clicked`` labels by event type; a click is not an open."""
    flags = (
        when(is_event_type(event_type), 1).otherwise(0) for event_type in (OPEN, CLICK)
    )
    return events.withColumns(dict(zip(LABELS, flags)))


def fill_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null and NaN in the feature columns with 0."""
    return df.fillna(0, list(features))


def extract_message_features(messages: DataFrame, *keep: str) -> DataFrame:
    """Return the four text features of each campaign or draft, plus the ``keep`` columns.

    If there is no ``body`` column, the features are assumed to be precomputed and pass through.
    """
    feature_exprs = {
        "subject_length": text.text_length("subject"),
        "body_length": text.text_length("body"),
        "has_links": text.has_links("body"),
        "has_images": text.has_images("body"),
    }
    with_features = (
        messages.withColumns(feature_exprs) if "body" in messages.columns else messages
    )
    return with_features.select(*keep, *feature_exprs)


def get_supplied_timezone_offset(recipients: DataFrame) -> Column:
    """Return the supplied ``timezone_offset`` in hours; null where it is absent, null or NaN."""
    supplied_offset = (
        col("timezone_offset") if "timezone_offset" in recipients.columns else lit(None)
    )
    return nanvl(supplied_offset.cast("double"), lit(None))


def extract_recipient_features(recipients: DataFrame, *keep: str) -> DataFrame:
    """Return each recipient's feature inputs, plus the id and the ``keep`` columns.

    A supplied ``timezone_offset`` takes precedence over the offset derived from ``timezone``.
    """
    offset = times.timezone_offset("timezone")
    if "timezone_offset" in recipients.columns:
        offset = coalesce(get_supplied_timezone_offset(recipients), offset)
    return recipients.select(
        "recipient_id",
        *keep,
        col("total_opens").alias("previous_opens"),
        col("total_clicks").alias("previous_clicks"),
        col("engagement_score").alias("user_engagement_score"),
        offset.alias("timezone_offset"),
        "last_contact_date",
    )


def add_mail_features(
    mails: DataFrame,
    campaigns: DataFrame,
    recipients: DataFrame,
    as_of: Column,
    row_id: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the ten features other than the hour, computing time-based ones relative to ``as_of``.

    ``mails`` are inner-joined to their campaign and recipient, so are dropped unless both exist. If
    computing them requires a shuffle, pass their source table as the ``probe`` for hot keys.
    """
    message_features = extract_message_features(campaigns, "campaign_id")
    lookups = {
        "campaign_id": (
            materialize_if_overestimated(message_features)
            if "body" in campaigns.columns
            else message_features
        ),
        "recipient_id": extract_recipient_features(recipients.drop("timezone_offset")),
    }
    skew_probe = SkewProbe(mails if probe is None else probe, *lookups)
    joined = mails
    for key, lookup in lookups.items():
        joined = skew_aware_join(
            joined, lookup, key, spread_by=row_id, probe=skew_probe
        )
    return _finalize_features(joined, as_of)


def training_rows(
    events: DataFrame,
    campaigns: DataFrame,
    recipients: DataFrame,
    row_id: str = "event_id",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Build a row of eleven features and two labels per send, open and click, duplicates included.

    Labels are per event, not per mail, and recipient counters are current values, not point-in-time
    ones. Models trained on these rows therefore estimate the proportion of opens and clicks among
    similar events, which is useful for ranking hours and recipients but is not a per-mail rate.
    """
    trainable_events = filter_trainable_events(events).select(
        row_id, "campaign_id", "recipient_id", "event_type", "event_time"
    )
    features_df = add_mail_features(
        add_event_labels(trainable_events),
        campaigns,
        recipients,
        col("event_time"),
        [row_id],
        probe,
    )
    with_hour = features_df.withColumn(
        "hour_of_day", coalesce(times.hour_of_day("event_time"), lit(0))
    )
    return with_hour.select(row_id, *FEATURES, *LABELS)


def build_scoring_features(
    drafts: DataFrame, recipients: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the ten features other than the hour for each draft and audience member.

    ``keep`` lists columns of ``recipients`` to pass through.
    """
    audience = select_audience(
        extract_message_features(drafts, "draft_id", "target_segment"),
        extract_recipient_features(recipients, *sorted({"segment", *keep})),
    )
    features_df = _finalize_features(audience, times.timestamp_literal(as_of))
    return features_df.select("draft_id", "recipient_id", *keep, *DRAFT_FEATURES)


def train_test_split(
    df: DataFrame, training: Training = DEFAULTS.training, key: str = "event_id"
) -> DataFrame:
    """Add ``is_test``, true for about ``test_fraction`` of the rows.

    A row's assignment depends only on its key and the seed, so it is stable as the log grows.
    """
    hash_value = uniform_hash(key, seed=training.seed)
    return df.withColumn("is_test", hash_value < training.test_fraction)


def _finalize_features(df: DataFrame, as_of: Column) -> DataFrame:
    with_time_features = df.withColumns(
        {
            "day_of_week": times.day_of_week(as_of),
            "days_since_last_contact": times.days_between("last_contact_date", as_of),
        }
    )
    return fill_missing_features(
        with_time_features.drop("last_contact_date"), DRAFT_FEATURES
    )
