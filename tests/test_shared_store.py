"""Tests that jobs sharing a store read and stay consistent with each other's writes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from mailtide.plans import segmenting, sending, targeting
from mailtide.settings import Message, Training
from mailtide.sources.store import Store
from mailtide.sources.tables import CAMPAIGNS
from mailtide.streaming import scoring
from tests.support import (
    assert_same_rows,
    make_dataframe,
    stopped_after,
    collect_sorted_tuples,
    value,
)

# Synthetic message used by the tests.
MESSAGE = Message("Spring", "Hello", "Our spring range is in.", "segment_0")


def test_send_decisions_use_stored_segments(spark, awkward_tables, lasting):
    job_args = spark, awkward_tables, lasting
    segmenting.segment_recipients(*job_args)
    decisions = scoring.stream_send_decisions(*job_args).drop("sent", "reason")
    assert_same_rows(decisions, targeting.predict_optimal_time(*job_args))


def test_peer_based_plan_is_not_sent_as_model_based_plan(
    spark, awkward_tables, lasting
):
    job_args = spark, awkward_tables, lasting
    sending.register_campaigns(*job_args)
    with pytest.raises(sending.PlannerConflictError):
        sending.send_campaign(*job_args)
    assert not sending.log_send_events(*job_args).isEmpty()
    assert sending.send_campaign(*job_args).isEmpty()


def test_send_one_message_is_idempotent_and_leaves_other_drafts_pending(
    spark, small_tables, lasting
):
    settings = replace(lasting, message=MESSAGE)
    with stopped_after(commits=3):
        sending.send_one_message(spark, small_tables, settings)
    sending.send_one_message(spark, small_tables, settings)
    plan = sending.send_one_message(spark, small_tables, settings)

    store = Store(spark, small_tables, lasting.store_dir)
    segment_size = value(
        small_tables, "SELECT count(*) FROM recipients WHERE segment = 'segment_0'"
    )
    new_campaign_id = value(small_tables, "SELECT max(campaign_id) + 1 FROM campaigns")
    approved = plan.filter("sent").select("recipient_id", "event_id")
    assert (
        plan.filter("sent = (event_id IS NOT NULL)").count()
        == plan.count()
        == segment_size
    )
    new_campaigns = store.read(CAMPAIGNS).filter(col("campaign_id") >= new_campaign_id)
    assert collect_sorted_tuples(new_campaigns.select("campaign_id", "total_sent")) == [
        (new_campaign_id, approved.count())
    ]
    assert_same_rows(
        store.read(sending.LOGGED_SENDS).select(approved.columns), approved
    )

    pending_draft_id = value(
        small_tables, "SELECT draft_id FROM campaign_drafts WHERE target_segment = ''"
    )
    draft_plan = sending.send_campaign(
        spark, small_tables, replace(lasting, draft_ids=(pending_draft_id,))
    )
    assert collect_sorted_tuples(
        draft_plan.select("draft_id", "campaign_id").distinct()
    ) == [(pending_draft_id, new_campaign_id + 1)]


def test_message_with_empty_audience_writes_nothing(spark, small_tables, lasting):
    settings = replace(lasting, message=replace(MESSAGE, target_segment="nobody"))
    assert sending.send_one_message(spark, small_tables, settings).isEmpty()
    assert not Path(lasting.store_dir).exists()


def test_explicit_offset_overrides_timezone(spark, small_tables, lasting):
    training_config = Training(features=("hour_of_day", "timezone_offset"), trees=2)
    settings = replace(
        lasting, message=Message(subject="Hello"), training=training_config
    )
    rows = [(1, "JST", None), (2, "EST", 9.0), (3, "EST", float("nan")), (4, None, 5.5)]
    recipients = make_dataframe(
        spark, "recipient_id bigint, timezone string, timezone_offset double", rows
    )
    scored = collect_sorted_tuples(
        targeting.score_message(spark, small_tables, settings, recipients)
    )
    assert [row[1:3] for row in scored] == [
        (9, False),
        (9, True),
        (-5, False),
        (5.5, True),
    ]
    assert scored[0][3:] == scored[1][3:] != scored[2][3:]
