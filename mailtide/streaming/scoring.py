"""Streaming feature generation and inference for the response models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.operators import features, planning
from mailtide.operators.feed import unseen_messages
from mailtide.operators.joins import prefilter_by_batch_keys
from mailtide.operators.models import ResponseModels
from mailtide.plans.training import ensure_active_models
from mailtide.settings import DEFAULTS, Settings
from mailtide.sources.scratch import stage
from mailtide.sources.store import Change, Store, append
from mailtide.sources.tables import (
    CAMPAIGN_DRAFTS,
    CAMPAIGNS,
    EVENT_FEED,
    RECIPIENTS,
    Table,
)
from mailtide.streaming.runner import run_table_stream, read_stream, run_stream

TRAINING_ROWS = Table(
    "training_rows",
    """feed_seq bigint, hour_of_day int, day_of_week int, subject_length int, body_length int,
    has_links int, has_images int, previous_opens bigint, previous_clicks bigint,
    days_since_last_contact double, user_engagement_score double, timezone_offset int,
    opened int, clicked int""",
    key=("feed_seq",),
)
SEND_DECISIONS = Table(
    "send_decisions",
    """draft_id bigint, recipient_id bigint, optimal_hour int, open_probability double,
    click_probability double, sent boolean, reason string""",
    key=("recipient_id", "draft_id"),
)

# Key of the mark that pins the decision stream to the model version it started with.
DECISION_MODELS_KEY = "stream/send_decisions/models"


def stream_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a labelled feature row to the training table for each new tracking message."""
    store = Store(spark, data_dir, settings.store_dir)
    # Materialize the text features once so that micro-batches don't have to read message bodies.
    campaign_features = stage(
        features.extract_message_features(store.read(CAMPAIGNS), "campaign_id")
    )
    recipients = store.read(RECIPIENTS)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        new_messages = unseen_messages(batch_df, store.read(TRAINING_ROWS))
        training_df = features.training_rows(
            new_messages, campaign_features, recipients, "feed_seq", probe=batch_df
        )
        return [append(training_df, TRAINING_ROWS)]

    feed = features.filter_trainable_events(
        read_stream(store, EVENT_FEED, settings.streaming)
    )
    feed = feed.select(
        "feed_seq", "recipient_id", "campaign_id", "event_type", "event_time"
    )
    run_stream(store, "training_rows", feed, process_batch, settings.streaming)
    return store.read(TRAINING_ROWS)


def stream_send_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score incoming recipients against pending drafts and record a send hour and decision.

    The model version stays pinned across restarts, even if newer models have been trained.
    Recipient and draft pairs that already have a decision are not rescored.
    """
    store = Store(spark, data_dir, settings.store_dir)
    if not store.mark(DECISION_MODELS_KEY):
        store.commit(marks={DECISION_MODELS_KEY: ensure_active_models(store, settings)})
    models = ResponseModels.load(spark, store.mark(DECISION_MODELS_KEY))
    drafts = store.read(CAMPAIGN_DRAFTS)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        unique_recipients = batch_df.dropDuplicates(["recipient_id"])
        candidates = features.build_scoring_features(
            drafts, unique_recipients, settings.as_of
        )
        existing_decisions = prefilter_by_batch_keys(
            store.read(SEND_DECISIONS), batch_df, "recipient_id"
        )
        unscored = candidates.join(
            existing_decisions, list(SEND_DECISIONS.key), "left_anti"
        )
        new_decisions = planning.plan_sends(
            unscored, models.predict_by_hour, settings.policy
        )
        return [append(new_decisions, SEND_DECISIONS)]

    stream_name = "send_decisions"
    run_table_stream(
        store,
        stream_name,
        RECIPIENTS,
        RECIPIENTS.columns,
        process_batch,
        settings.streaming,
    )
    return store.read(SEND_DECISIONS)
