"""DuckDB SQL equivalents of the column expressions, shared by the jobs' SQL statements."""

from __future__ import annotations

from mailtide.settings import DEFAULTS

AS_OF_TIMESTAMP = f"TIMESTAMP '{DEFAULTS.as_of}'"
TRACKED_EVENT_FILTER = "event_type IN ('sent', 'open', 'click')"
SEND_COUNT = "count(*) FILTER (event_type = 'sent') AS sends"
RESPONSE_COUNTS = """count(*) FILTER (event_type = 'open') AS opens,
    count(*) FILTER (event_type = 'click') AS clicks"""
TIMEZONE_OFFSET = """CASE timezone WHEN 'EST' THEN -5 WHEN 'PST' THEN -8 WHEN 'CET' THEN 1
    WHEN 'JST' THEN 9 WHEN 'AEST' THEN 10 ELSE 0 END"""
HAS_LINKS = "coalesce(regexp_matches(body, '[hH][tT][tT][pP]'), false)::INTEGER"
HAS_IMAGES = "coalesce(regexp_matches(body, '<[iI][mM][gG]'), false)::INTEGER"
AUDIENCE_FILTER = "(coalesce(target_segment, '') = '' OR target_segment = segment)"
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM event_feed)"


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half to even at three decimal places."""
    return (
        f"round_even({numerator}::DOUBLE / nullif({denominator}, 0) * 1000, 0) / 1000"
    )


def response_rates(open_denominator: str) -> str:
    """Return SQL for the ``open_rate`` and ``click_rate`` columns."""
    return f"{rate('opens', open_denominator)} AS open_rate, {rate('clicks', 'opens')} AS click_rate"


def coalesce_to_zero(value: str) -> str:
    """Return SQL that casts a value to double and replaces null and NaN with 0."""
    return f"if(NOT isnan({value}::DOUBLE), {value}::DOUBLE, 0)"


def days_since_contact(timestamp: str) -> str:
    """Return SQL for the fractional days since the last contact, or 0 if unknown."""
    return (
        f"coalesce((epoch_us({timestamp}) - epoch_us(last_contact_date)) / 86400e6, 0)"
    )


def email_features(timestamp: str) -> str:
    """Return SQL for the ten non-hour features of a message joined to a recipient aliased ``r``."""
    return f"""coalesce(dayofweek({timestamp}), 0)::INTEGER AS day_of_week,
    coalesce(length(subject), 0)::INTEGER AS subject_length,
    coalesce(length(body), 0)::INTEGER AS body_length,
    {HAS_LINKS} AS has_links,
    {HAS_IMAGES} AS has_images,
    coalesce(r.total_opens, 0) AS previous_opens,
    coalesce(r.total_clicks, 0) AS previous_clicks,
    {days_since_contact(timestamp)} AS days_since_last_contact,
    {coalesce_to_zero("engagement_score")} AS user_engagement_score,
    {TIMEZONE_OFFSET} AS timezone_offset"""


def next_id(table: str, key: str, order_by: str) -> str:
    """Return SQL that generates sequential ids starting after the table's maximum key."""
    return f"(SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY {order_by})"
