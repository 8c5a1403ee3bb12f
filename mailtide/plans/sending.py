"""Sending jobs: persist the send plan, register the campaigns, then log their events.

Each step is a single commit that processes the pending output of the previous step. Rerunning an
interrupted job therefore resumes it with its original plan, and drafts added later are sent
without affecting earlier ones. A job processes the drafts in ``settings.draft_ids`` (all drafts
if unset) and returns only those planned by its own planner.
"""

from __future__ import annotations

import dataclasses
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailtide.operators import sends
from mailtide.operators.audience import filter_messages_with_audience
from mailtide.operators.planning import summarize_sends
from mailtide.plans.targeting import message_to_draft, plan_from_models, plan_from_peers
from mailtide.settings import DEFAULTS, Message, Settings, compute_digest
from mailtide.sources.scratch import stage
from mailtide.sources.store import Store, append, upsert
from mailtide.sources.tables import (
    CAMPAIGN_DRAFTS,
    CAMPAIGNS,
    EMAIL_EVENTS,
    RECIPIENTS,
    Table,
)

Planner = Literal["models", "peers"]
PLANNERS = {"models": plan_from_models, "peers": plan_from_peers}

SEND_PLANS = Table(
    "send_plans",
    """draft_id bigint, recipient_id bigint, email string, optimal_hour int,
    open_probability double, click_probability double, sent boolean, reason string""",
    key=("draft_id", "recipient_id"),
)
# Snapshot of each draft at planning time, with its plan summary and the planner used.
PLANNED_DRAFTS = Table(
    "planned_drafts",
    f"""{CAMPAIGN_DRAFTS.schema}, total_recipients bigint, emails_sent bigint, filtered_out bigint,
    avg_open_probability double, avg_click_probability double, planner string""",
    key=("draft_id",),
)
REGISTERED_DRAFTS = Table(
    "registered_drafts",
    """campaign_id bigint, draft_id bigint, campaign_name string, subject string, body string,
    target_segment string, sent_date timestamp_ntz, total_sent bigint, total_opens bigint,
    total_clicks bigint, conversion_rate double""",
    key=("campaign_id",),
)
LOGGED_SENDS = Table("logged_sends", EMAIL_EVENTS.schema, key=EMAIL_EVENTS.key)
# Drafts whose send events have been written to the event log.
SENT_DRAFTS = Table("sent_drafts", "draft_id bigint", key=("draft_id",))


class PlannerConflictError(ValueError):
    """Raised when a draft already has a plan from another planner."""


def send_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan each draft's recipients and send hours with the saved models; record campaigns and sends.

    Returns the plan, including rejected emails. Each draft's summary is in ``planned_drafts``.
    """
    store = Store(spark, data_dir, settings.store_dir)
    send_drafts(store, settings, "models")
    return _read_send_plans(store, _read_registered_drafts(store, settings, "models"))


def send_one_message(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Send ``settings.message`` as ``send_campaign`` would, leaving all other drafts pending.

    Idempotent for a given message and ``as_of``. A message without an audience is not recorded.
    Returns the plan with the ``event_id`` of each logged send. The plan summary is in
    ``planned_drafts``.
    """
    if settings.message == Message():
        raise ValueError("Give the message to send in settings.message")
    store = Store(spark, data_dir, settings.store_dir)
    idempotency_key = f"message/{compute_digest(settings.message, settings.as_of)}"
    registered_drafts = REGISTERED_DRAFTS.empty(spark)
    if store.mark(idempotency_key) is None:
        if not filter_messages_with_audience(
            message_to_draft(spark, settings.message), store.read(RECIPIENTS)
        ).isEmpty():
            add_draft(store, settings.message, mark=idempotency_key)
    if store.mark(idempotency_key) is not None:
        draft_settings = dataclasses.replace(
            settings, draft_ids=(store.mark(idempotency_key),)
        )
        send_drafts(store, draft_settings, "models")
        registered_drafts = _read_registered_drafts(store, draft_settings, "models")
    events = store.read(LOGGED_SENDS).select("recipient_id", "campaign_id", "event_id")
    plan = _read_send_plans(store, registered_drafts).drop("draft_id")
    return plan.join(events, ["recipient_id", "campaign_id"], "left")


def register_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan the drafts from observed responses and register each as a campaign with its volume."""
    store = Store(spark, data_dir, settings.store_dir)
    _persist_plans(store, settings, "peers")
    _register_campaigns(store, settings)
    return _read_registered_drafts(store, settings, "peers")


def log_send_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan the drafts from observed responses, register them and log each approved send."""
    store = Store(spark, data_dir, settings.store_dir)
    send_drafts(store, settings, "peers")
    registered_drafts = _read_registered_drafts(store, settings, "peers")
    return (
        store.read(LOGGED_SENDS)
        .join(registered_drafts, "campaign_id", "semi")
        .select(LOGGED_SENDS.columns)
    )


def resume_interrupted_send(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resume interrupted sends by logging an event only for audience members who lack one.

    Intended for campaigns sent without a persisted plan. Assumes that the latest campaign for
    each target segment is approved for its entire audience.
    """
    store = Store(spark, data_dir, settings.store_dir)
    campaigns = store.read(CAMPAIGNS)
    latest_campaigns = sends.get_latest_campaign_per_target(campaigns)
    recipients = store.read(RECIPIENTS)
    events = store.read(EMAIL_EVENTS)
    progress = stage(
        sends.compute_send_progress(
            latest_campaigns, recipients, events, settings.as_of
        )
    )
    pending_sends = progress.filter(col("earlier_sends") == 0)
    new_events = sends.build_sent_events(
        pending_sends, settings.as_of, store.highest_id(EMAIL_EVENTS)
    )
    updated_campaigns = sends.set_audience_totals(campaigns, progress)
    store.commit(append(new_events, EMAIL_EVENTS), upsert(updated_campaigns, CAMPAIGNS))
    return progress


def add_draft(store: Store, message: Message, mark: str | None = None) -> int:
    """Queue a message for sending and return its ``draft_id``, also saved under ``mark`` if set."""
    store.create_missing(CAMPAIGN_DRAFTS)
    draft_id = store.highest_id(CAMPAIGN_DRAFTS) + 1
    draft_change = append(
        message_to_draft(store.spark, message, draft_id), CAMPAIGN_DRAFTS
    )
    store.commit(draft_change, marks={mark: draft_id} if mark else None)
    return draft_id


def send_drafts(store: Store, settings: Settings, planner: Planner) -> None:
    """Plan, register and log all pending drafts, skipping those without an audience."""
    _persist_plans(store, settings, planner)
    _register_campaigns(store, settings)
    _log_sends(store, settings)


def _read_selected_drafts(store: Store, table: Table, settings: Settings) -> DataFrame:
    df = store.read(table)
    return (
        df.filter(col("draft_id").isin(*settings.draft_ids))
        if settings.draft_ids
        else df
    )


def _read_registered_drafts(
    store: Store, settings: Settings, planner: Planner
) -> DataFrame:
    planned_drafts = _read_selected_drafts(store, PLANNED_DRAFTS, settings).filter(
        col("planner") == planner
    )
    registered_drafts = store.read(REGISTERED_DRAFTS).join(
        planned_drafts, "draft_id", "semi"
    )
    return registered_drafts.select(REGISTERED_DRAFTS.columns)


def _read_send_plans(store: Store, registered_drafts: DataFrame) -> DataFrame:
    plan = sends.join_campaign_ids(store.read(SEND_PLANS), registered_drafts)
    non_key_columns = [
        name for name in SEND_PLANS.columns if name not in SEND_PLANS.key
    ]
    return plan.select(*SEND_PLANS.key, "campaign_id", *non_key_columns)


def _check_planner_conflicts(
    store: Store, settings: Settings, planner: Planner
) -> None:
    """Raise if another planner's draft is in ``draft_ids``, or is unsent when no IDs are given."""
    conflicting_drafts = _read_selected_drafts(store, PLANNED_DRAFTS, settings).filter(
        col("planner") != planner
    )
    if not settings.draft_ids:
        conflicting_drafts = conflicting_drafts.join(
            store.read(SENT_DRAFTS), "draft_id", "anti"
        )
    if conflict := conflicting_drafts.select("draft_id", "planner").first():
        raise PlannerConflictError(
            f"Draft {conflict.draft_id} was planned from {conflict.planner}, not {planner}. "
            "Send it with the job of that planner, or choose other drafts."
        )


def _persist_plans(store: Store, settings: Settings, planner: Planner) -> None:
    _check_planner_conflicts(store, settings, planner)
    selected_drafts = _read_selected_drafts(store, CAMPAIGN_DRAFTS, settings)
    if settings.draft_ids and selected_drafts.count() < len(set(settings.draft_ids)):
        raise ValueError(f"Not all of the drafts {settings.draft_ids} exist")
    unplanned_drafts = selected_drafts.join(
        store.read(PLANNED_DRAFTS), "draft_id", "anti"
    )
    drafts = stage(
        filter_messages_with_audience(unplanned_drafts, store.read(RECIPIENTS))
    )
    if not drafts.isEmpty():
        (plan_change,) = store.write(
            append(PLANNERS[planner](store, drafts, settings), SEND_PLANS)
        )
        draft_summaries = drafts.join(summarize_sends(plan_change.rows), "draft_id")
        store.commit(
            plan_change,
            append(draft_summaries.withColumn("planner", lit(planner)), PLANNED_DRAFTS),
        )


def _register_campaigns(store: Store, settings: Settings) -> None:
    planned_drafts = _read_selected_drafts(store, PLANNED_DRAFTS, settings)
    unregistered_drafts = planned_drafts.join(
        store.read(REGISTERED_DRAFTS), "draft_id", "anti"
    )
    if not unregistered_drafts.isEmpty():
        campaigns = sends.build_campaigns_from_drafts(
            unregistered_drafts, settings.as_of, store.highest_id(CAMPAIGNS)
        )
        store.commit(append(campaigns, CAMPAIGNS, REGISTERED_DRAFTS))


def _log_sends(store: Store, settings: Settings) -> None:
    registered_drafts = _read_selected_drafts(store, REGISTERED_DRAFTS, settings)
    unsent_drafts = registered_drafts.join(store.read(SENT_DRAFTS), "draft_id", "anti")
    if not unsent_drafts.isEmpty():
        approved_sends = sends.join_campaign_ids(
            store.read(SEND_PLANS).filter("sent"), unsent_drafts
        )
        events = sends.build_sent_events(
            approved_sends, settings.as_of, store.highest_id(EMAIL_EVENTS)
        )
        sent_drafts_change = append(unsent_drafts.select("draft_id"), SENT_DRAFTS)
        store.commit(append(events, EMAIL_EVENTS, LOGGED_SENDS), sent_drafts_change)
