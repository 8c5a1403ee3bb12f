"""DuckDB reference queries for the jobs that prepare training data."""

from mailtide.functions.expressions_sql import (
    DISTINCT_MESSAGES,
    TRACKED_EVENT_FILTER,
    email_features,
)
from mailtide.settings import FEATURES


def _training_rows_sql(events_source: str, id_column: str) -> str:
    return f"""
SELECT {id_column}, coalesce(hour(event_time), 0)::INTEGER AS hour_of_day,
    {email_features("event_time")},
    (event_type = 'open')::INTEGER AS opened, (event_type = 'click')::INTEGER AS clicked
FROM {events_source} JOIN campaigns USING (campaign_id) JOIN recipients r USING (recipient_id)
WHERE {TRACKED_EVENT_FILTER}
"""


TRAINING_ROWS = _training_rows_sql("email_events", "event_id")

FEED_TRAINING_ROWS = _training_rows_sql(DISTINCT_MESSAGES, "feed_seq")

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM history))
    / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM history) AS z_{name}"""
    for name in FEATURES
)

STANDARDIZED_FEED = f"""
WITH history AS MATERIALIZED ({TRAINING_ROWS})
SELECT feed_seq, {_Z_SCORES} FROM ({FEED_TRAINING_ROWS}) WHERE EXISTS (SELECT 1 FROM history)
"""

PER_MAIL_TRAINING_ROWS = f"""
WITH mails AS (
    SELECT recipient_id, campaign_id, min(event_time) FILTER (event_type = 'sent') AS sent_time
    FROM email_events GROUP BY ALL HAVING sent_time IS NOT NULL
), history AS (
    SELECT m.*,
        count(*) FILTER (event_type = 'open' AND event_time < sent_time) AS opens,
        count(*) FILTER (event_type = 'click' AND event_time < sent_time) AS clicks,
        max(event_time) FILTER (event_type = 'sent' AND event_time < sent_time) AS last_sent,
        list(event_type) FILTER (e.campaign_id = m.campaign_id AND event_time >= sent_time) AS later
    FROM mails m JOIN email_events e USING (recipient_id) GROUP BY ALL
), as_of_send AS (
    SELECT * REPLACE (opens AS total_opens, clicks AS total_clicks, last_sent AS last_contact_date)
    FROM history JOIN recipients USING (recipient_id)
)
SELECT recipient_id, campaign_id, sent_time, hour(sent_time)::INTEGER AS hour_of_day,
    {email_features("sent_time")},
    list_contains(later, 'open')::INTEGER AS opened,
    list_contains(later, 'click')::INTEGER AS clicked
FROM as_of_send r JOIN campaigns USING (campaign_id)
"""
