"""Tests for point-in-time recipient history at each send, with and without data skew."""

import re

import pytest

from mailtide.operators.mail_history import build_per_mail_training_rows
from mailtide.sources.tables import CAMPAIGNS, RECIPIENTS
from tests.support import assert_same_rows, get_physical_plan

SELF_JOIN_REFERENCE_SQL = """
SELECT m.recipient_id, m.campaign_id, sent_time,
       count_if(event_type = 'open') AS previous_opens,
       count_if(event_type = 'click') AS previous_clicks,
       zeroifnull(extract(HOUR FROM sent_time - max(if(event_type = 'sent', event_time, NULL))))
           / 24 AS days_since_last_contact
FROM (SELECT recipient_id, campaign_id, min(event_time) AS sent_time FROM {events}
      WHERE event_type = 'sent' AND event_time IS NOT NULL AND campaign_id IS NOT NULL
      GROUP BY ALL) m
LEFT JOIN {events} e ON e.recipient_id = m.recipient_id AND event_time < sent_time
GROUP BY m.recipient_id, m.campaign_id, sent_time
"""


def generate_events(spark, recipient_expr):
    """Generate synthetic events with many tied timestamps and some null times and campaign IDs."""
    return spark.range(3000).selectExpr(
        f"{recipient_expr} AS recipient_id",
        "nullif(pmod(xxhash64(id, 1), 40), 0) AS campaign_id",
        "array('sent', 'sent', 'open', 'click', 'bounce')[pmod(xxhash64(id, 2), 5)] AS event_type",
        "timestampadd(HOUR, nullif(pmod(xxhash64(id, 3), 9), 0), TIMESTAMP_NTZ '2024-03-10')"
        " AS event_time",
    )


def build_training_rows(spark, events):
    campaigns = CAMPAIGNS.fill_out(spark.range(40).toDF("campaign_id"))
    recipients = RECIPIENTS.fill_out(spark.range(200).toDF("recipient_id"))
    return build_per_mail_training_rows(events, campaigns, recipients)


@pytest.mark.parametrize("recipient", ["id % 200", "if(id % 3 = 0, 7, id % 200)"])
def test_history_includes_only_events_strictly_before_send(
    spark, without_broadcast, recipient
):
    events = generate_events(spark, recipient)
    expected = spark.sql(SELF_JOIN_REFERENCE_SQL, events=events)
    assert_same_rows(
        build_training_rows(spark, events).select(expected.columns), expected
    )


def test_unskewed_events_are_shuffled_once(spark):
    plan = get_physical_plan(
        build_training_rows(spark, generate_events(spark, "id % 200"))
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1
