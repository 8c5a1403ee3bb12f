"""Tests for best-hour selection, send thresholds and plan summaries against hand-computed results."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, when

from mailtide.operators import engagement, peers, planning
from mailtide.operators.features import build_scoring_features
from mailtide.plans import targeting
from mailtide.settings import DEFAULTS, SendPolicy, Settings
from mailtide.sources.tables import CAMPAIGN_DRAFTS, EMAIL_EVENTS, RECIPIENTS
from tests.support import make_dataframe, collect_records, collect_sorted_tuples

PROBABILITIES_SCHEMA = (
    "draft_id bigint, open_probability double, click_probability double"
)


@pytest.fixture(scope="module")
def recipients(spark):
    columns = (
        "recipient_id",
        "timezone",
        "total_opens",
        "total_clicks",
        "engagement_score",
    )
    rows = [(1, "EST", 10, 4, 0.9), (2, "JST", 0, 0, 0.1), (3, "IST", 5, 1, 0.5)]
    return make_dataframe(spark, RECIPIENTS, [dict(zip(columns, row)) for row in rows])


@pytest.fixture(scope="module")
def drafts(spark):
    return make_dataframe(spark, CAMPAIGN_DRAFTS, [{"draft_id": 1}])


@pytest.fixture(scope="module")
def mails(drafts, recipients):
    return build_scoring_features(drafts, recipients, DEFAULTS.as_of)


def make_first_recipient_events(spark, types_by_hour):
    rows = [
        {
            "recipient_id": 1,
            "event_type": event_type,
            "event_time": datetime(2024, 1, 1, hour),
        }
        for hour, event_types in types_by_hour.items()
        for event_type in event_types
    ]
    return make_dataframe(
        spark, EMAIL_EVENTS, [{"event_id": i, **row} for i, row in enumerate(rows)]
    )


def test_morning_rule_selects_9am_local_time(mails):
    plan = planning.plan_sends(
        mails, planning.make_rule_scorer(planning.local_morning_rule)
    )
    expected = [
        (1, 1, 14, 0.433846, 0.045192, True, None),
        (1, 2, 0, 0.064615, 0.008077, False, "Low engagement probability"),
        (1, 3, 9, 0.249231, 0.017802, False, "Low engagement probability"),
    ]
    assert collect_sorted_tuples(plan) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_best_hour_breaks_ties_by_earliest_allowed_hour_and_skips_unscored_hours(mails):
    def rule(hour):
        return when(hour == 3, math.nan).when(hour > 5, 0.5), lit(0.5)

    policy = SendPolicy(hours=(20, 3, 5, 11))
    best_hours = planning.select_best_hour(
        mails, planning.make_rule_scorer(rule), policy
    )
    assert {row["optimal_hour"] for row in collect_records(best_hours)} == {11}


def test_email_without_scores_is_rejected(mails):
    plan = planning.plan_sends(
        mails, planning.make_rule_scorer(lambda hour: (lit(None), lit(1)))
    )
    assert collect_sorted_tuples(plan.select("optimal_hour", "sent").distinct()) == [
        (None, False)
    ]


def test_plan_uses_custom_rule_weights_and_thresholds(spark, small_tables):
    policy = SendPolicy(open_weight=0.1, click_weight=0.9, min_open=0.03, min_click=0.9)
    plan = targeting.custom_scorer_send_plan(
        spark,
        small_tables,
        Settings(policy=policy),
        rule=lambda hour: (1 - hour / 24, hour / 24),
    )
    assert collect_sorted_tuples(plan.select("optimal_hour", "sent").distinct()) == [
        (23, True)
    ]


def test_send_requires_both_probabilities_strictly_above_thresholds(spark):
    probabilities = [
        (0.11, 0.021),
        (0.1, 0.5),
        (0.5, 0.02),
        (None, 0.5),
        (0.5, math.nan),
    ]
    plan = planning.apply_send_thresholds(
        make_dataframe(
            spark,
            PROBABILITIES_SCHEMA,
            [(i, *pair) for i, pair in enumerate(probabilities)],
        )
    )
    assert [row["sent"] for row in collect_records(plan)] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_summaries_and_forecasts_aggregate_only_sent_emails(spark):
    probabilities = [(1, 0.5, 0.25), (1, 0.25, 0.5), (1, 0.0, 1.0), (2, 0.0625, 0.0)]
    plan = planning.apply_send_thresholds(
        make_dataframe(spark, PROBABILITIES_SCHEMA, probabilities)
    )
    expected_summaries = [(1, 3, 2, 1, 0.375, 0.375), (2, 1, 0, 1, None, None)]
    assert collect_sorted_tuples(planning.summarize_sends(plan)) == expected_summaries
    expected_forecasts = [(1, 3, 2, 0.25, 1.25, 0.5, 0.25), (2, 1, 0, 0.0625, 0, 0, 0)]
    assert (
        collect_sorted_tuples(
            planning.compute_expected_responses(plan, by=["draft_id"])
        )
        == expected_forecasts
    )


def test_three_opens_tie_with_seven_clicks(spark, recipients):
    events = make_first_recipient_events(spark, {4: ["open"] * 3, 9: ["click"] * 7})
    best_hours = engagement.get_recipient_best_hour(events, recipients).drop("score")
    assert collect_sorted_tuples(best_hours) == [
        (1, 4, 3, 0),
        (2, None, 0, 0),
        (3, None, 0, 0),
    ]


def test_peer_plan_preserves_exact_ties_and_rejects_recipients_without_history(
    spark, drafts, recipients
):
    types_by_hour = {
        4: ["open"] * 3 + ["sent"] * 7,
        9: ["click"] * 7 + ["sent"] * 3,
        12: ["open", "click"],
    }
    events = make_first_recipient_events(spark, types_by_hour)

    def collect_plan(policy):
        plan = peers.plan_by_recipient(drafts, recipients, events, policy)
        return collect_sorted_tuples(
            plan.select("recipient_id", "optimal_hour", "sent")
        )

    assert collect_plan(SendPolicy()) == [
        (1, 12, True),
        (2, None, False),
        (3, None, False),
    ]
    assert collect_plan(SendPolicy(hours=(9, 4)))[0] == (1, 4, False)
