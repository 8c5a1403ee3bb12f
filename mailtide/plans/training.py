"""Jobs that prepare training data, and train and evaluate the response models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, time
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from mailtide.functions.times import timestamp_literal
from mailtide.operators import evaluation, features, mail_history, scaling
from mailtide.operators.features import LABELS
from mailtide.operators.feed import distinct_messages
from mailtide.operators.models import (
    MODEL_LABELS,
    ResponseModels,
    fit_models_per_feature_list,
    fit_response_models,
)
from mailtide.operators.planning import PROBABILITY_COLUMNS
from mailtide.settings import DEFAULTS, FEATURES, Settings, Training, compute_digest
from mailtide.sources import files
from mailtide.sources.scratch import stage, get_scratch_dir
from mailtide.sources.store import Store, append, replace
from mailtide.sources.tables import (
    CAMPAIGNS,
    EMAIL_EVENTS,
    EVENT_FEED,
    RECIPIENTS,
    STORED_TABLES,
    Table,
)

# Holdout metrics for every model pair saved in the store, identified by its file path.
MODEL_METRICS = Table(
    "model_metrics",
    """model string, total_rows bigint, positives bigint, test_rows bigint, accuracy double,
    log_loss double, baseline_log_loss double, models_path string""",
)
FEATURE_SCALING = Table(
    "feature_scaling", "feature string, mean double, deviation double"
)

# Store metadata key for the path of the active models, which the scoring jobs use.
ACTIVE_MODELS_KEY = "models"

# A reduced feature set with only the time features and the engagement score.
TIMING_ONLY_SETTINGS = Settings(
    training=Training(
        features=(
            "hour_of_day",
            "day_of_week",
            "user_engagement_score",
            "timezone_offset",
        )
    )
)


def prepare_training_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one labelled row of eleven features per send, open and click in the event log."""
    return logged_rows(Store(spark, data_dir, settings.store_dir))


def train_test_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the trainable events deterministically into training and test sets."""
    training_df = logged_rows(Store(spark, data_dir, settings.store_dir))
    return features.train_test_split(
        training_df.select("event_id", *LABELS), settings.training
    )


def standardize_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save feature scaling on the event log, then apply it unchanged to the event feed."""
    store = Store(spark, data_dir, settings.store_dir)
    feature_names = settings.training.features
    store.commit(
        replace(
            scaling.compute_feature_statistics(logged_rows(store), feature_names),
            FEATURE_SCALING,
        )
    )
    scales = scaling.scales_from_statistics(store.read(FEATURE_SCALING))
    feed_df = _build_feed_training_rows(store)
    if not scales:
        feed_df = feed_df.filter(lit(False))
        scales = scaling.make_identity_scales(feature_names)
    return scaling.standardize(feed_df, scales).select(
        "feed_seq", *(f"z_{name}" for name in feature_names)
    )


def train_response_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the open and click models, save them for the scoring jobs and return their metrics."""
    return train(
        _get_model_store(Store(spark, data_dir, settings.store_dir), settings), settings
    )


def train_with_configured_features(
    spark: SparkSession, data_dir: str, settings: Settings = TIMING_ONLY_SETTINGS
) -> DataFrame:
    """Train on the configured features and on all eleven, and compare on the same holdout set.

    Each model pair is saved with its own feature list and scaling, under the metadata key
    ``models/default`` or ``models/configured``. Neither pair is activated.
    """
    store = Store(spark, data_dir, settings.store_dir)
    split = materialize_split(store, settings.training)
    feature_sets = {"default": FEATURES, "configured": settings.training.features}
    fitted_models = fit_models_per_feature_list(
        split, list(feature_sets.values()), settings.training
    )
    metrics_dfs = []
    for name, models in zip(feature_sets, fitted_models):
        path, metrics_df = save_models(store, models, split)
        (committed_df,) = store.commit(
            append(metrics_df, MODEL_METRICS), marks={f"models/{name}": path}
        )
        metrics_dfs.append(
            committed_df.select(
                lit(name).alias("feature_set"),
                "model",
                lit(len(feature_sets[name])).alias("feature_count"),
                "total_rows",
                "test_rows",
                "accuracy",
                "log_loss",
                "baseline_log_loss",
            )
        )
    return reduce(DataFrame.unionByName, metrics_dfs)


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict probabilities and labels for every trainable event, flagging the holdout rows."""
    models, split = _get_models_and_split(
        Store(spark, data_dir, settings.store_dir), settings
    )
    return models.predict_labels(split).drop(*FEATURES)


def model_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted probabilities with observed rates on the holdout set, by decile."""
    models, split = _get_models_and_split(
        Store(spark, data_dir, settings.store_dir), settings
    )
    return evaluation.compute_calibration(
        models.predict_probabilities(split.filter("is_test"))
    )


def score_new_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the event feed with the active models to evaluate them on unseen data."""
    store = Store(spark, data_dir, settings.store_dir)
    scored_df = load_active_models(store, settings).predict_probabilities(
        _build_feed_training_rows(store)
    )
    return scored_df.select("feed_seq", *LABELS, *PROBABILITY_COLUMNS)


def per_mail_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each email by its later opens and clicks, with recipient features as of send time."""
    store = Store(spark, data_dir, settings.store_dir)
    return _build_mail_training_rows(store, store.read(EMAIL_EVENTS))


def forecast_campaign_responses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cut_off: datetime | None = None,
) -> DataFrame:
    """Train per-email models on events before a cutoff and forecast later responses per campaign.

    ``cut_off`` defaults to the start of the ``as_of`` month. Events at or after it never leak into
    training, even as labels. The result includes the forecast, the actual counts and a baseline
    that assigns the training mean to every email. The active models are unchanged.
    """
    store = Store(spark, data_dir, settings.store_dir)
    events = store.read(EMAIL_EVENTS)
    cutoff_ts = timestamp_literal(
        cut_off or datetime.combine(settings.as_of.replace(day=1), time())
    )
    train_df = stage(
        _build_mail_training_rows(store, events.filter(col("event_time") < cutoff_ts))
    )
    models = fit_response_models(
        train_df.withColumn("is_test", lit(False)), settings.training
    )
    baseline_rates = dict(zip(MODEL_LABELS, train_df.agg(*map(avg, LABELS)).first()))

    test_df = _build_mail_training_rows(store, events).filter(
        col("sent_time") >= cutoff_ts
    )
    return (
        models.predict_probabilities(test_df)
        .groupBy("campaign_id")
        .agg(
            count("*").alias("mails"),
            *(F.sum(label).alias(f"{label}_mails") for label in LABELS),
            *(
                F.sum(f"{name}_probability").alias(f"expected_{name}s")
                for name in baseline_rates
            ),
            *(
                (count("*") * rate).alias(f"baseline_{name}s")
                for name, rate in baseline_rates.items()
            ),
        )
    )


def logged_rows(store: Store) -> DataFrame:
    """Build training rows from the event log."""
    return features.training_rows(
        store.read(EMAIL_EVENTS), store.read(CAMPAIGNS), store.read(RECIPIENTS)
    )


def materialize_split(
    store: Store, training: Training, with_ids: bool = True
) -> DataFrame:
    """Materialize the training rows with ``is_test``, so training passes do not repeat the joins.

    Set ``with_ids=False`` to drop ``event_id``, which compresses poorly and is unused in training.
    """
    split = features.train_test_split(logged_rows(store), training)
    return stage(split if with_ids else split.drop("event_id"))


def save_models(
    store: Store, models: ResponseModels, split: DataFrame
) -> tuple[str, DataFrame]:
    """Save models to the store and return their path and ``MODEL_METRICS`` rows for ``split``."""
    path = f"{store.new_path('models')}.json"
    models.save(store.spark, path)
    return path, evaluation.compute_model_metrics(models, split).withColumn(
        "models_path", lit(path)
    )


def train(
    store: Store, settings: Settings, marks: Mapping[str, Any] | None = None
) -> DataFrame:
    """Train both models on the store's tables, activate them and return their metrics."""
    split = materialize_split(store, settings.training, with_ids=False)
    return _train_and_save_models(split, store, settings, marks)


def ensure_active_models(store: Store, settings: Settings) -> str:
    """Return the path of the active models, training them first if none exist."""
    model_store = _get_model_store(store, settings)
    if not model_store.mark(ACTIVE_MODELS_KEY):
        train(model_store, settings)
    return model_store.mark(ACTIVE_MODELS_KEY)


def load_active_models(store: Store, settings: Settings) -> ResponseModels:
    """Load the active models, training them first if none exist."""
    return ResponseModels.load(store.spark, ensure_active_models(store, settings))


def _train_and_save_models(
    split: DataFrame,
    store: Store,
    settings: Settings,
    marks: Mapping[str, Any] | None = None,
) -> DataFrame:
    path, metrics_df = save_models(
        store, fit_response_models(split, settings.training), split
    )
    marks = {ACTIVE_MODELS_KEY: path, **(marks or {})}
    (committed_df,) = store.commit(append(metrics_df, MODEL_METRICS), marks=marks)
    return committed_df.drop("models_path")


def _get_models_and_split(
    store: Store, settings: Settings
) -> tuple[ResponseModels, DataFrame]:
    """Return the active models and their train/test split of the log, joining at most once."""
    model_store = _get_model_store(store, settings)
    if model_store.mark(ACTIVE_MODELS_KEY):
        models = load_active_models(store, settings)
        return models, features.train_test_split(logged_rows(store), models.training)
    split = materialize_split(model_store, settings.training)
    _train_and_save_models(split, model_store, settings)
    return load_active_models(store, settings), split


def _get_model_store(store: Store, settings: Settings) -> Store:
    """Return the store where trained models are saved for the scoring jobs.

    This is ``store`` itself if it is persistent. Without ``store_dir`` each job has a private
    store, so an application's jobs share models through a scratch directory keyed by a hash of
    the training settings and the input files' signatures.
    """
    if settings.store_dir:
        return store
    spark, data_dir = store.spark, store.data_dir
    input_signatures = [
        files.get_path_signature(spark, store.given_path(table))
        for table in STORED_TABLES
    ]
    model_store_dir = f"{get_scratch_dir(spark)}/models-{compute_digest(input_signatures, settings.training)}"
    return Store(spark, data_dir, model_store_dir)


def _build_mail_training_rows(store: Store, events: DataFrame) -> DataFrame:
    campaigns = store.read(CAMPAIGNS)
    recipients = store.read(RECIPIENTS)
    return mail_history.build_per_mail_training_rows(events, campaigns, recipients)


def _build_feed_training_rows(store: Store) -> DataFrame:
    feed_df = features.filter_trainable_events(store.read(EVENT_FEED))
    campaigns = store.read(CAMPAIGNS)
    recipients = store.read(RECIPIENTS)
    return features.training_rows(
        distinct_messages(feed_df), campaigns, recipients, "feed_seq", feed_df
    )
