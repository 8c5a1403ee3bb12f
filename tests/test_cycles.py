"""Tests for interrupting and resuming the end-to-end jobs."""

from dataclasses import replace
from mailtide.plans import (
    cycle,
    reports,
    sending,
    targeting,
    training,
)
from mailtide.settings import SendPolicy, Training
from mailtide.sources.store import Store
from mailtide.sources.tables import CAMPAIGNS, RECIPIENTS
from tests.support import (
    assert_same_rows,
    query,
    stopped_after,
    collect_sorted_tuples,
    value,
)


def test_cycle_interrupted_at_every_commit_runs_each_step_once(
    spark, small_tables, lasting
):
    settings = replace(
        lasting,
        training=Training(features=("hour_of_day", "user_engagement_score"), trees=3),
        policy=SendPolicy(min_open=0.25),
    )
    num_commits = 9
    for _ in range(num_commits):
        with stopped_after(commits=0, published=True):
            cycle.run_campaign_cycle(spark, small_tables, settings)
    result = cycle.run_campaign_cycle(spark, small_tables, settings)

    store = Store(spark, small_tables, settings.store_dir)
    assert store.version == num_commits
    assert training.load_active_models(store, settings).training == settings.training
    assert store.read(training.MODEL_METRICS).count() == 2

    plan = store.read(sending.SEND_PLANS)
    recomputed_plan = targeting.predict_optimal_time(spark, small_tables, settings)
    assert_same_rows(plan.select(recomputed_plan.columns), recomputed_plan)
    decisions = plan.selectExpr("sent", "open_probability > 0.25 AS above").distinct()
    assert collect_sorted_tuples(decisions) == [(False, False), (True, True)]
    expected_sql = """
        SELECT recipient_id, segment,
            (SELECT count(*) FROM plan WHERE recipient_id = r.recipient_id) AS addressed,
            (SELECT count(*) FROM email_events
                WHERE recipient_id = r.recipient_id AND event_type = 'sent') AS sends_before,
            (SELECT count(*) FROM plan WHERE recipient_id = r.recipient_id AND sent) AS approved
        FROM labelled r"""
    actual = result.selectExpr(
        "* EXCEPT (sends_after)", "sends_after - sends_before AS approved"
    )
    recipients = store.read(RECIPIENTS)
    assert_same_rows(
        actual, query(small_tables, expected_sql, plan=plan, labelled=recipients)
    )
    avg_approved = dict(actual.groupBy("segment").avg("approved").collect())
    assert avg_approved["segment_0"] > avg_approved["segment_3"]

    new_campaign_count = plan.select("draft_id").distinct().count()
    old_campaign_count = value(small_tables, "SELECT count(*) FROM campaigns")
    assert store.read(CAMPAIGNS).count() == old_campaign_count + new_campaign_count
    performance = store.read(reports.CAMPAIGN_PERFORMANCE)
    assert (
        performance.filter(f"sent_date = '{settings.as_of}'").count()
        == new_campaign_count
    )
    recommendations = reports.get_recommendations(spark, small_tables, settings)
    assert_same_rows(store.read(reports.RECOMMENDATIONS), recommendations)
