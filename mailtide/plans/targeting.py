"""Send planning and forecasting jobs for pending drafts. None of these jobs records a send."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailtide.functions.times import timestamp_literal
from mailtide.operators import audience, features, peers, planning
from mailtide.operators.journeys import MAIL_KEY, compute_mail_response_flags
from mailtide.operators.planning import PROBABILITY_COLUMNS
from mailtide.plans.training import load_active_models
from mailtide.settings import DEFAULTS, Message, Settings
from mailtide.sources.scratch import stage
from mailtide.sources.store import Store
from mailtide.sources.tables import (
    CAMPAIGN_DRAFTS,
    CAMPAIGNS,
    EMAIL_EVENTS,
    EVENT_FEED,
    RECIPIENTS,
)


def select_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the recipients targeted by each draft, before any scoring."""
    store = Store(spark, data_dir, settings.store_dir)
    return audience.select_audience(
        store.read(CAMPAIGN_DRAFTS).select("draft_id", "target_segment"),
        store.read(RECIPIENTS),
    ).select("draft_id", "recipient_id", "email", "segment")


def scoring_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all features except ``hour_of_day`` for each draft and targeted recipient."""
    return _build_draft_features(Store(spark, data_dir, settings.store_dir), settings)


def predict_optimal_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the best send hour for each draft and targeted recipient using the active models."""
    store = Store(spark, data_dir, settings.store_dir)
    scorer = load_active_models(store, settings).predict_by_hour
    return planning.select_best_hour(
        _build_draft_features(store, settings), scorer, settings.policy
    )


def score_message(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    recipients: DataFrame | None = None,
) -> DataFrame:
    """Predict the best send hour of ``settings.message`` per targeted recipient, without sending.

    ``recipients`` defaults to the stored table. A supplied ``timezone_offset`` overrides the offset
    derived from the recipient's time zone, and is flagged in ``offset_supplied``.
    """
    store = Store(spark, data_dir, settings.store_dir)
    recipients_df = (
        store.read(RECIPIENTS)
        if recipients is None
        else RECIPIENTS.fill_out(recipients)
    )
    recipients_df = recipients_df.withColumn(
        "offset_supplied",
        features.get_supplied_timezone_offset(recipients_df).isNotNull(),
    )
    draft_df = message_to_draft(spark, settings.message)
    features_df = features.build_scoring_features(
        draft_df, recipients_df, settings.as_of, keep=["offset_supplied"]
    )
    features_df = features_df.withColumn(
        "offset", col("timezone_offset").cast("double")
    )
    best_hour_df = planning.select_best_hour(
        features_df,
        load_active_models(store, settings).predict_by_hour,
        settings.policy,
    )
    offset_col = col("offset").alias("timezone_offset")
    return best_hour_df.select(
        "recipient_id",
        offset_col,
        "offset_supplied",
        "optimal_hour",
        *PROBABILITY_COLUMNS,
    )


def hourly_response_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict hourly response curves per draft and time zone, and select each zone's best hour."""
    store = Store(spark, data_dir, settings.store_dir)
    scorer = load_active_models(store, settings).predict_by_hour
    return planning.compute_response_curves(
        _build_draft_features(store, settings), scorer, settings.policy
    )


def draft_segment_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast responses for every draft and segment combination using the active models."""
    store = Store(spark, data_dir, settings.store_dir)
    untargeted_drafts_df = audience.clear_target_segment(store.read(CAMPAIGN_DRAFTS))
    segmented_recipients_df = store.read(RECIPIENTS).filter(col("segment").isNotNull())
    features_df = features.build_scoring_features(
        untargeted_drafts_df, segmented_recipients_df, settings.as_of, keep=["segment"]
    )
    scorer = load_active_models(store, settings).predict_by_hour
    plan_df = planning.plan_sends(features_df, scorer, settings.policy)
    return planning.compute_expected_responses(plan_df, by=["draft_id", "segment"])


def send_gate_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the send decision against the actual opens and clicks of the event feed's emails."""
    store = Store(spark, data_dir, settings.store_dir)
    features_df = features.add_mail_features(
        compute_mail_response_flags(store.read(EVENT_FEED)),
        store.read(CAMPAIGNS),
        store.read(RECIPIENTS),
        timestamp_literal(settings.as_of),
        MAIL_KEY,
        probe=store.read(EVENT_FEED),
    )
    scorer = load_active_models(store, settings).predict_by_hour
    plan_df = planning.plan_sends(features_df, scorer, settings.policy)
    return plan_df.select(
        *MAIL_KEY,
        *features.LABELS,
        *PROBABILITY_COLUMNS,
        col("sent").alias("would_send"),
    )


def custom_scorer_send_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rule: planning.ScoringRule = planning.local_morning_rule,
) -> DataFrame:
    """Build each draft's send plan using a custom scoring rule instead of trained models.

    The open and click thresholds come from ``settings.policy``.
    """
    features_df = _build_draft_features(
        Store(spark, data_dir, settings.store_dir), settings
    )
    return planning.plan_sends(
        features_df, planning.make_rule_scorer(rule), settings.policy
    )


def observed_send_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each draft's send plan from observed hourly peer group responses, without models."""
    store = Store(spark, data_dir, settings.store_dir)
    return plan_from_peers(store, store.read(CAMPAIGN_DRAFTS), settings)


def send_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each draft's observed plan: total, sent and filtered counts, mean probabilities."""
    store = Store(spark, data_dir, settings.store_dir)
    return planning.summarize_sends(_plan_by_peer_group(store, settings))


def expected_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast no-response, open-only and click counts per draft and hour of the observed plan."""
    plan_df = _plan_by_peer_group(Store(spark, data_dir, settings.store_dir), settings)
    approved_df = plan_df.filter("sent").withColumnRenamed("optimal_hour", "send_hour")
    forecast_df = planning.compute_expected_responses(
        approved_df, by=["draft_id", "send_hour"]
    )
    return forecast_df.drop("total_recipients", "avg_open_probability")


def send_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_opens: Sequence[float] = (0.05, 0.1, 0.2, 0.4),
    min_clicks: Sequence[float] = (0.01, 0.02, 0.05, 0.1),
) -> DataFrame:
    """Count the sends in each draft's observed plan over a grid of open and click thresholds."""
    plan_df = _plan_by_peer_group(Store(spark, data_dir, settings.store_dir), settings)
    return planning.sweep_thresholds(plan_df, min_opens, min_clicks)


def message_to_draft(
    spark: SparkSession, message: Message, draft_id: int = 0
) -> DataFrame:
    """Convert a message to a single-row drafts DataFrame."""
    message_cols = [
        lit(value).cast("string").alias(name) for name, value in asdict(message).items()
    ]
    # Stage the row, or constant folding of the target would make the audience join a nested loop.
    return stage(
        spark.range(0, 1, 1, 1).select(
            (col("id") + draft_id).alias("draft_id"), *message_cols
        )
    )


def plan_from_models(store: Store, drafts: DataFrame, settings: Settings) -> DataFrame:
    """Build a send plan for ``drafts`` using the active models, including email addresses."""
    features_df = features.build_scoring_features(
        drafts, store.read(RECIPIENTS), settings.as_of, ["email"]
    )
    scorer = load_active_models(store, settings).predict_by_hour
    return planning.plan_sends(features_df, scorer, settings.policy)


def plan_from_peers(store: Store, drafts: DataFrame, settings: Settings) -> DataFrame:
    """Build a send plan for ``drafts`` from peer group responses, including email addresses."""
    recipients = store.read(RECIPIENTS)
    events = store.read(EMAIL_EVENTS)
    return peers.plan_by_recipient(drafts, recipients, events, settings.policy)


def _plan_by_peer_group(store: Store, settings: Settings) -> DataFrame:
    recipients = store.read(RECIPIENTS)
    events = store.read(EMAIL_EVENTS)
    return peers.plan_by_group(
        store.read(CAMPAIGN_DRAFTS), recipients, events, settings.policy
    )


def _build_draft_features(store: Store, settings: Settings) -> DataFrame:
    drafts = store.read(CAMPAIGN_DRAFTS)
    recipients = store.read(RECIPIENTS)
    return features.build_scoring_features(drafts, recipients, settings.as_of)
