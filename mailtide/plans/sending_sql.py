"""DuckDB reference queries for the sending jobs that do not require trained models."""

from mailtide.functions.expressions_sql import AUDIENCE_FILTER, AS_OF_TIMESTAMP, next_id
from mailtide.plans.targeting_sql import OBSERVED_PLAN, SEND_SUMMARY

REGISTERED_CAMPAIGNS = f"""
SELECT {next_id("campaigns", "campaign_id", "draft_id")} AS campaign_id, draft_id, campaign_name,
    subject, body, target_segment, {AS_OF_TIMESTAMP} AS sent_date, emails_sent AS total_sent,
    NULL::BIGINT AS total_opens, NULL::BIGINT AS total_clicks, NULL::DOUBLE AS conversion_rate
FROM campaign_drafts JOIN ({SEND_SUMMARY}) USING (draft_id)
"""

LOGGED_SENDS = f"""
SELECT {next_id("email_events", "event_id", "campaign_id, recipient_id")} AS event_id,
    recipient_id, campaign_id, 'sent' AS event_type, {AS_OF_TIMESTAMP} AS event_time,
    NULL::VARCHAR AS ip_address, NULL::VARCHAR AS user_agent
FROM ({OBSERVED_PLAN}) JOIN ({REGISTERED_CAMPAIGNS}) USING (draft_id) WHERE sent
"""

RESUMED_SENDS = f"""
WITH stopped AS (
    SELECT campaign_id, target_segment FROM campaigns QUALIFY row_number() OVER (
        PARTITION BY coalesce(target_segment, '')
        ORDER BY sent_date DESC NULLS LAST, campaign_id DESC) = 1
)
SELECT campaign_id, recipient_id, count(event_id) AS earlier_sends,
    if(earlier_sends = 0, 'added', 'skipped') AS status,
    if(earlier_sends = 0, {AS_OF_TIMESTAMP}, min(event_time)) AS sent_time
FROM stopped JOIN recipients ON {AUDIENCE_FILTER}
LEFT JOIN (SELECT * FROM email_events WHERE event_type = 'sent') USING (campaign_id, recipient_id)
GROUP BY 1, 2
"""
