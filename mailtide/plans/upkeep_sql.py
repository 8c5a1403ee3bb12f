"""DuckDB reference queries for the maintenance jobs."""

from mailtide.functions.expressions_sql import (
    DISTINCT_MESSAGES,
    RESPONSE_COUNTS,
    SEND_COUNT,
    TRACKED_EVENT_FILTER,
)
from mailtide.sources.tables import STORED_TABLES

COLUMN_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column_name}' AS column_name, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({column_name}) AS null_count
    FROM {table.name}"""
    for table in STORED_TABLES
    for column_name, data_type in table.types.items()
)

_KNOWN_RECIPIENT = "recipient_id IN (SELECT recipient_id FROM recipients)"
_KNOWN_CAMPAIGN = "campaign_id IN (SELECT campaign_id FROM campaigns)"
_TRAINABLE = f"{TRACKED_EVENT_FILTER} AND {_KNOWN_RECIPIENT} AND {_KNOWN_CAMPAIGN}"
_FAILURE_CONDITIONS = {
    "email_events": {
        "event_null_recipient": "recipient_id IS NULL",
        "event_null_campaign": "campaign_id IS NULL",
        "event_null_time": "event_time IS NULL",
        "event_unknown_recipient": f"recipient_id IS NOT NULL AND NOT {_KNOWN_RECIPIENT}",
        "event_unknown_campaign": f"campaign_id IS NOT NULL AND NOT {_KNOWN_CAMPAIGN}",
        "event_other_type": f"({TRACKED_EVENT_FILTER}) IS NOT TRUE",
        "event_untrainable": f"({_TRAINABLE}) IS NOT TRUE",
        "event_repeat": """row_number() OVER (
            PARTITION BY recipient_id, campaign_id, event_type, event_time) > 1""",
    },
    "recipients": {
        "recipient_unmapped_timezone": """
            (timezone IN ('EST', 'PST', 'GMT', 'CET', 'JST', 'AEST')) IS NOT TRUE""",
    },
    "campaigns": {
        "campaign_unmatched_target": """target_segment <> ''
            AND NOT EXISTS (SELECT 1 FROM recipients WHERE segment = target_segment)""",
    },
}

INTEGRITY_AUDIT = "\nUNION ALL ".join(
    f"""SELECT '{check_name}' AS check_name, count(*) AS checked, count(*) FILTER (fails) AS failed
    FROM (SELECT {condition} AS fails FROM {table})"""
    for table, checks in _FAILURE_CONDITIONS.items()
    for check_name, condition in checks.items()
)

REFRESHED_CAMPAIGN_TOTALS = f"""
SELECT campaign_id, sends AS logged_sent, opens AS logged_opens, clicks AS logged_clicks,
    coalesce(c.total_sent, sends) AS total_sent, coalesce(c.total_opens, opens) AS total_opens,
    coalesce(c.total_clicks, clicks) AS total_clicks,
    c.total_sent IS NULL OR c.total_opens IS NULL OR c.total_clicks IS NULL AS changed
FROM (
    SELECT campaign_id, total_sent, total_opens, total_clicks, {SEND_COUNT}, {RESPONSE_COUNTS}
    FROM campaigns LEFT JOIN email_events USING (campaign_id) GROUP BY ALL
) c
"""

REFRESHED_RECIPIENT_COUNTERS = f"""
SELECT recipient_id, opens AS new_opens, clicks AS new_clicks,
    coalesce(total_opens, 0) + opens AS total_opens,
    coalesce(total_clicks, 0) + clicks AS total_clicks,
    greatest(last_contact_date, last_sent) AS last_contact_date
FROM (
    SELECT recipient_id, total_opens, total_clicks, last_contact_date, {RESPONSE_COUNTS},
        max(event_time) FILTER (event_type = 'sent') AS last_sent
    FROM recipients LEFT JOIN {DISTINCT_MESSAGES} USING (recipient_id) GROUP BY ALL
)
"""

DAILY_ENGAGEMENT = f"""
SELECT campaign_id, event_time::DATE AS event_day, {SEND_COUNT}, {RESPONSE_COUNTS}, count(*) AS total_events,
    if(min(origin) = max(origin), min(origin), 'updated') AS action
FROM (
    SELECT campaign_id, event_time, event_type, 'kept' AS origin FROM email_events
    UNION ALL SELECT campaign_id, event_time, event_type, 'inserted' FROM {DISTINCT_MESSAGES}
)
WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""
