"""DuckDB reference queries for the monitors' output after all input has been processed."""

from mailtide.functions.expressions_sql import (
    DISTINCT_MESSAGES,
    RESPONSE_COUNTS,
    SEND_COUNT,
)
from mailtide.plans import reports_sql

TOP_SEND_HOURS = reports_sql.TOP_SEND_HOURS

SEGMENT_ENGAGEMENT = reports_sql.SEGMENT_ENGAGEMENT

CAMPAIGN_WINDOWS = f"""
SELECT campaign_id, date_trunc('hour', event_time) AS window_start, {SEND_COUNT}, {RESPONSE_COUNTS},
    count(*) AS total_events, max(received_at) AS last_received_at
FROM {DISTINCT_MESSAGES} WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

SEND_OUTCOMES = """
WITH mails AS (
    SELECT recipient_id, campaign_id, min(event_time) AS sent_time FROM event_feed
    WHERE event_type = 'sent' AND event_time IS NOT NULL
        AND recipient_id IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.recipient_id, m.campaign_id, sent_time,
    min(event_time) FILTER (event_type = 'open') AS first_open_time,
    min(event_time) FILTER (event_type = 'click') AS first_click_time,
    CASE WHEN first_click_time IS NOT NULL THEN 'click'
        WHEN first_open_time IS NOT NULL THEN 'open' ELSE 'sent' END AS outcome
FROM mails m LEFT JOIN event_feed f
    ON f.recipient_id = m.recipient_id AND f.campaign_id = m.campaign_id
    AND event_time BETWEEN sent_time AND sent_time + INTERVAL 72 HOURS
GROUP BY 1, 2, 3
"""
