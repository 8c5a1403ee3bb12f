"""DuckDB reference queries for the loading jobs."""

from mailtide.functions.expressions_sql import DISTINCT_MESSAGES, next_id

_PATTERNS = {
    "BIGINT": r"-?\d{1,18}",
    "DOUBLE": r"-?\d{1,18}(\.\d+)?",
    "TIMESTAMP": r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d"
    r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?",
}
_CONTACT_TYPES = {
    "signup_date": "TIMESTAMP",
    "total_opens": "BIGINT",
    "total_clicks": "BIGINT",
    "total_purchases": "BIGINT",
    "engagement_score": "DOUBLE",
    "last_contact_date": "TIMESTAMP",
}
_CAMPAIGN_TYPES = {
    "sent_date": "TIMESTAMP",
    "total_sent": "BIGINT",
    "total_opens": "BIGINT",
    "total_clicks": "BIGINT",
    "conversion_rate": "DOUBLE",
}
_EXPORT_TYPES = {
    "recipient_imports": _CONTACT_TYPES,
    "campaign_imports": _CAMPAIGN_TYPES,
}


def _parse_sql(column: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{_PATTERNS[sql_type]}'), try_cast({trimmed} AS {sql_type}), NULL)"


def _is_malformed_sql(column: str, sql_type: str) -> str:
    return f"(coalesce(trim({column}, ' '), '') <> '' AND {_parse_sql(column, sql_type)} IS NULL)"


def _valid_lines_sql(table: str, column_types: dict[str, str]) -> str:
    parsed_columns = ", ".join(
        f"{_parse_sql(column, sql_type)} AS {column}"
        for column, sql_type in column_types.items()
    )
    any_malformed = " OR ".join(
        _is_malformed_sql(column, sql_type) for column, sql_type in column_types.items()
    )
    return f"(SELECT * REPLACE ({parsed_columns}) FROM (SELECT * FROM {table} WHERE NOT ({any_malformed})))"


MALFORMED_VALUES = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS source_table, line_no, '{column}' AS column_name, {column} AS raw_value
    FROM {table} WHERE {_is_malformed_sql(column, sql_type)}"""
    for table, column_types in _EXPORT_TYPES.items()
    for column, sql_type in column_types.items()
)

DEDUPLICATED_CONTACTS = f"""
SELECT line_no, r.recipient_id AS stored_id, c.email, c.signup_date, c.location, c.timezone,
    coalesce(c.total_opens, 0) AS total_opens, coalesce(c.total_clicks, 0) AS total_clicks,
    coalesce(c.total_purchases, 0) AS total_purchases,
    coalesce(c.engagement_score, 0) AS engagement_score, c.last_contact_date,
    NULL::VARCHAR AS segment
FROM {_valid_lines_sql("recipient_imports", _CONTACT_TYPES)} c LEFT JOIN recipients r ON c.email = r.email
QUALIFY c.email IS NULL OR line_no = max(line_no) OVER (PARTITION BY c.email)
"""

MERGED_RECIPIENTS = f"""
WITH winners AS ({DEDUPLICATED_CONTACTS})
SELECT *, 'kept' AS action FROM recipients ANTI JOIN winners ON recipient_id = stored_id
UNION ALL
SELECT * EXCLUDE (line_no), 'replaced' FROM winners WHERE stored_id IS NOT NULL
UNION ALL
SELECT {next_id("recipients", "recipient_id", "line_no")}, * EXCLUDE (line_no, stored_id),
    'inserted'
FROM winners WHERE stored_id IS NULL
"""

LOADED_CAMPAIGNS = f"""
SELECT {next_id("campaigns", "campaign_id", "line_no")} AS campaign_id, *
FROM {_valid_lines_sql("campaign_imports", _CAMPAIGN_TYPES)}
"""

# Omits event_id, since the generated IDs only need to be new and unique.
LOADED_RESPONSES = f"""
SELECT campaign_line, campaign_id, recipient_id, event_type, event_time,
    NULL::VARCHAR AS ip_address, NULL::VARCHAR AS user_agent
FROM {_valid_lines_sql("response_imports", {"event_time": "TIMESTAMP"})}
JOIN ({LOADED_CAMPAIGNS}) ON campaign_line = line_no
"""

LOADED_MESSAGES = f"""
SELECT {next_id("email_events", "event_id", "feed_seq")} AS event_id, * EXCLUDE (received_at)
FROM {DISTINCT_MESSAGES}
"""
