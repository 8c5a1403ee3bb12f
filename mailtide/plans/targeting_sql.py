"""DuckDB reference queries for the planning jobs that do not require trained models."""

from mailtide.functions.expressions_sql import (
    AUDIENCE_FILTER,
    AS_OF_TIMESTAMP,
    RESPONSE_COUNTS,
    TRACKED_EVENT_FILTER,
    email_features,
)

_DECISION = """coalesce(open_probability > 0.1e0 AND click_probability > 0.02e0, false) AS sent,
    if(sent, NULL, 'Low engagement probability') AS reason"""

AUDIENCE = f"""
SELECT draft_id, recipient_id, email, segment FROM campaign_drafts JOIN recipients ON {AUDIENCE_FILTER}
"""

SCORING_FEATURES = f"""
SELECT draft_id, recipient_id, {email_features(AS_OF_TIMESTAMP)}
FROM campaign_drafts JOIN recipients r ON {AUDIENCE_FILTER}
"""

LOCAL_MORNING_PLAN = f"""
SELECT *, {_DECISION}
FROM (
    SELECT draft_id, recipient_id, range::INTEGER AS optimal_hour,
        (0.02e0 + 0.5e0 * greatest(user_engagement_score, 0))
            / (1 + abs((range + timezone_offset + 24) % 24 - 9.5e0) / 6) AS open_probability,
        open_probability * (greatest(previous_clicks, 0) + 1e0)
            / (greatest(previous_opens, 0) + 2e0) / 4 AS click_probability
    FROM ({SCORING_FEATURES}), range(24)
)
QUALIFY row_number() OVER (
    PARTITION BY draft_id, recipient_id
    ORDER BY 0.7e0 * open_probability + 0.3e0 * click_probability DESC, optimal_hour) = 1
"""

OBSERVED_PLAN = f"""
WITH hourly AS (
    SELECT segment AS peer_segment, timezone AS peer_zone,
        hour(event_time)::INTEGER AS optimal_hour, {RESPONSE_COUNTS}, count(*) AS total
    FROM email_events JOIN recipients USING (recipient_id)
    WHERE {TRACKED_EVENT_FILTER} AND event_time IS NOT NULL GROUP BY 1, 2, 3
), best AS (
    SELECT * FROM hourly QUALIFY row_number() OVER (
        PARTITION BY peer_segment, peer_zone
        ORDER BY (7 * opens + 3 * clicks)::HUGEINT * 10000000000000000000000 // total DESC,
            optimal_hour) = 1
)
SELECT draft_id, recipient_id, email, optimal_hour, opens / total AS open_probability,
    clicks / total AS click_probability, {_DECISION}
FROM campaign_drafts JOIN recipients ON {AUDIENCE_FILTER}
LEFT JOIN best
    ON segment IS NOT DISTINCT FROM peer_segment AND timezone IS NOT DISTINCT FROM peer_zone
"""

SEND_SUMMARY = f"""
SELECT draft_id, count(*) AS total_recipients, count(*) FILTER (sent) AS emails_sent,
    count(*) FILTER (NOT sent) AS filtered_out,
    avg(open_probability) FILTER (sent) AS avg_open_probability,
    avg(click_probability) FILTER (sent) AS avg_click_probability
FROM ({OBSERVED_PLAN}) GROUP BY 1
"""

EXPECTED_RESPONSES = f"""
SELECT draft_id, optimal_hour AS send_hour, count(*) AS emails_sent,
    sum(1 - open_probability) AS expected_no_response,
    sum(open_probability * (1 - click_probability)) AS expected_open_only,
    sum(open_probability * click_probability) AS expected_clicks
FROM ({OBSERVED_PLAN}) WHERE sent GROUP BY 1, 2
"""

THRESHOLD_SWEEP = f"""
SELECT draft_id, min_open, min_click, count(*) AS total_recipients,
    count(*) FILTER (open_probability > min_open AND click_probability > min_click) AS emails_sent
FROM ({OBSERVED_PLAN}),
    unnest([0.05e0, 0.1e0, 0.2e0, 0.4e0]) o(min_open),
    unnest([0.01e0, 0.02e0, 0.05e0, 0.1e0]) c(min_click)
GROUP BY 1, 2, 3
"""
