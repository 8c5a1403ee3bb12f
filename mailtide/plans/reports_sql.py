"""DuckDB reference queries for the reports."""

from mailtide.functions.expressions_sql import (
    AUDIENCE_FILTER,
    HAS_IMAGES,
    HAS_LINKS,
    TIMEZONE_OFFSET,
    RESPONSE_COUNTS,
    SEND_COUNT,
    rate,
    response_rates,
)

_CAMPAIGNS_WITH_RATES = f"""(
    SELECT *,
        row_number() OVER (ORDER BY sent_date DESC NULLS LAST, campaign_id DESC)::INTEGER AS place,
        {rate("total_opens", "total_sent")} AS open_rate,
        {rate("total_clicks", "total_opens")} AS click_rate,
        {rate("total_clicks", "total_sent")} AS ctr
    FROM campaigns
)"""

# One row per recipient and campaign, with the first send and the first open at or after it.
_MAILS = """(
    SELECT *, (
        SELECT min(e.event_time) FROM email_events e
        WHERE e.recipient_id = s.recipient_id AND e.campaign_id = s.campaign_id
            AND e.event_type = 'open' AND e.event_time >= s.sent_time
    ) AS open_time
    FROM (
        SELECT recipient_id, campaign_id, min(event_time) AS sent_time
        FROM email_events
        WHERE event_type = 'sent' AND event_time IS NOT NULL
            AND recipient_id IS NOT NULL AND campaign_id IS NOT NULL
        GROUP BY ALL
    ) s
)"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, place, campaign_name, target_segment, sent_date, total_sent, total_opens,
    total_clicks, conversion_rate, open_rate, click_rate, ctr
FROM {_CAMPAIGNS_WITH_RATES} WHERE place <= 10
"""

CAMPAIGN_RATES = f"""
SELECT campaign_id, sent_date, total_sent, open_rate, click_rate, ctr FROM {_CAMPAIGNS_WITH_RATES}
"""

RATES_BY_TARGET_SEGMENT = f"""
SELECT scope, target_segment, count(*) AS campaigns,
    avg(open_rate) AS avg_open_rate, avg(click_rate) AS avg_click_rate
FROM (
    SELECT 'latest' AS scope, * FROM {_CAMPAIGNS_WITH_RATES} WHERE place <= 10
    UNION ALL SELECT 'history', * FROM {_CAMPAIGNS_WITH_RATES}
)
WHERE target_segment IS NOT NULL GROUP BY ALL
"""

OPEN_RATE_TREND = f"""
SELECT *, {rate("total_opens", "total_sent")} AS pooled_open_rate
FROM (
    SELECT sent_date::DATE - dayofweek(sent_date)::INTEGER AS week_start, count(*) AS campaigns,
        sum(total_sent)::BIGINT AS total_sent, sum(total_opens)::BIGINT AS total_opens,
        avg(open_rate) AS avg_open_rate
    FROM {_CAMPAIGNS_WITH_RATES} WHERE open_rate IS NOT NULL AND sent_date IS NOT NULL GROUP BY 1
)
"""

VOLUME_VS_OPEN_RATE = f"""
SELECT volume_band, count(*) AS campaigns, avg(total_sent) AS avg_sent,
    avg(open_rate) AS avg_open_rate, min(open_rate) AS min_open_rate,
    max(open_rate) AS max_open_rate
FROM {_CAMPAIGNS_WITH_RATES}
JOIN (SELECT 1::BIGINT << range AS volume_band FROM range(63))
    ON volume_band <= total_sent AND volume_band > total_sent // 2
WHERE total_opens IS NOT NULL GROUP BY ALL
"""

HOURLY_ENGAGEMENT = f"""
SELECT *, {response_rates("total_events")}
FROM (
    SELECT hour(event_time)::INTEGER AS hour_of_day, {RESPONSE_COUNTS}, count(*) AS total_events
    FROM email_events GROUP BY 1
)
"""

TOP_SEND_HOURS = f"""
SELECT row_number() OVER (ORDER BY opens DESC, hour_of_day)::INTEGER AS place, *
FROM ({HOURLY_ENGAGEMENT}) WHERE hour_of_day IS NOT NULL QUALIFY place <= 5
"""

SEGMENT_ENGAGEMENT = f"""
SELECT *, {response_rates("recipients")}
FROM (
    SELECT segment, {RESPONSE_COUNTS},
        count(DISTINCT recipient_id) FILTER (event_id IS NOT NULL) AS recipients
    FROM recipients LEFT JOIN email_events USING (recipient_id)
    WHERE segment IS NOT NULL GROUP BY 1
)
"""

RECOMMENDATIONS = f"""
SELECT 'hour' AS section, hour_of_day::VARCHAR AS label, place, opens, clicks,
    total_events AS base, open_rate, click_rate
FROM ({TOP_SEND_HOURS})
UNION ALL
SELECT 'segment', segment, NULL, opens, clicks, recipients, open_rate, click_rate
FROM ({SEGMENT_ENGAGEMENT})
"""

LOCAL_TIME_ENGAGEMENT = f"""
SELECT *, {response_rates("total_events")}
FROM (
    SELECT dayofweek(shifted)::INTEGER AS local_day_of_week, hour(shifted)::INTEGER AS local_hour,
        {RESPONSE_COUNTS}, count(*) AS total_events
    FROM (
        SELECT event_type, event_time + to_hours({TIMEZONE_OFFSET}) AS shifted
        FROM email_events JOIN recipients USING (recipient_id) WHERE event_time IS NOT NULL
    )
    GROUP BY 1, 2
)
"""

SEGMENT_TOP_HOURS = f"""
SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY opens DESC, hour_of_day)::INTEGER AS place,
    hour_of_day, opens, clicks, total_events, {response_rates("total_events")}
FROM (
    SELECT segment, hour(event_time)::INTEGER AS hour_of_day, {RESPONSE_COUNTS}, count(*) AS total_events
    FROM email_events JOIN recipients USING (recipient_id)
    WHERE segment IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
QUALIFY place <= 5
"""

RECIPIENT_BEST_HOUR = f"""
WITH hourly AS (
    SELECT recipient_id, hour(event_time)::INTEGER AS best_hour, {RESPONSE_COUNTS}
    FROM email_events WHERE event_type IN ('open', 'click') AND event_time IS NOT NULL
    GROUP BY 1, 2
), best AS (
    SELECT * FROM hourly QUALIFY row_number() OVER (
        PARTITION BY recipient_id ORDER BY 7 * opens + 3 * clicks DESC, best_hour) = 1
)
SELECT recipient_id, best_hour, coalesce(opens, 0) AS opens, coalesce(clicks, 0) AS clicks,
    coalesce(0.7e0 * best.opens + 0.3e0 * best.clicks, 0) AS score
FROM recipients LEFT JOIN best USING (recipient_id)
"""

CAMPAIGN_SEGMENT_ENGAGEMENT = f"""
SELECT *, {response_rates("recipients")}
FROM (
    SELECT campaign_id, segment, {AUDIENCE_FILTER} AS on_target, {RESPONSE_COUNTS},
        count(DISTINCT recipient_id) AS recipients
    FROM email_events JOIN campaigns USING (campaign_id) JOIN recipients USING (recipient_id)
    WHERE segment IS NOT NULL GROUP BY 1, 2, 3
)
"""

CONTENT_ENGAGEMENT = f"""
WITH content AS (
    SELECT campaign_id, (coalesce(length(subject), 0) // 10 * 10)::INTEGER AS subject_band,
        {HAS_LINKS} AS has_links, {HAS_IMAGES} AS has_images
    FROM campaigns
)
SELECT *, {response_rates("sends")}
FROM (
    SELECT subject_band, has_links, has_images, count(DISTINCT campaign_id) AS campaigns,
        {SEND_COUNT}, {RESPONSE_COUNTS}
    FROM content LEFT JOIN email_events USING (campaign_id) GROUP BY 1, 2, 3
)
"""

CAMPAIGN_FUNNEL = f"""
WITH journeys AS (
    SELECT *, EXISTS (
        SELECT 1 FROM email_events e
        WHERE e.recipient_id = m.recipient_id AND e.campaign_id = m.campaign_id
            AND e.event_type = 'click' AND e.event_time >= m.open_time
    ) AS clicked
    FROM {_MAILS} m
)
SELECT *, {rate("openers", "reached")} AS open_rate, {rate("clickers", "openers")} AS click_rate,
    {rate("clickers", "reached")} AS ctr
FROM (
    SELECT campaign_id, count(sent_time) AS reached, count(open_time) AS openers,
        count(*) FILTER (clicked) AS clickers
    FROM campaigns LEFT JOIN journeys USING (campaign_id) GROUP BY 1
)
"""

RECENCY_ENGAGEMENT = f"""
WITH mails AS {_MAILS}
SELECT *, {rate("opened_sends", "sends")} AS open_rate
FROM (
    SELECT ((epoch_us(m.sent_time) - epoch_us(p.sent_time)) // 86400000000)::INTEGER AS gap_days,
        count(*) AS sends, count(m.open_time) AS opened_sends
    FROM mails m ASOF JOIN mails p ON m.recipient_id = p.recipient_id AND m.sent_time > p.sent_time
    GROUP BY 1
)
"""

# Exact baselines for the three approximate reports.
EXACT_OPEN_DELAYS = f"""
SELECT segment, list_sort(list((epoch_us(open_time) - epoch_us(sent_time)) / 3600e6)) AS hours
FROM {_MAILS} JOIN recipients USING (recipient_id)
WHERE open_time IS NOT NULL AND segment IS NOT NULL GROUP BY 1
"""

EXACT_SEGMENT_REACH = """
SELECT segment, date_trunc('month', event_time)::DATE AS month_start, count(*) AS total_events,
    count(DISTINCT recipient_id) AS active_recipients,
    count(DISTINCT recipient_id) FILTER (event_type = 'open') AS openers,
    count(DISTINCT recipient_id) FILTER (event_type = 'click') AS clickers
FROM email_events JOIN recipients USING (recipient_id)
WHERE segment IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

EXACT_ROLLING_OPENERS = """
WITH opens AS (
    SELECT recipient_id, event_time::DATE AS opened_on FROM email_events
    WHERE event_type = 'open' AND recipient_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_day, count(*) FILTER (opened_on = event_day) AS opens,
    count(DISTINCT recipient_id) FILTER (opened_on = event_day) AS openers_1d,
    count(DISTINCT recipient_id) FILTER (opened_on > event_day - 7) AS openers_7d,
    count(DISTINCT recipient_id) AS openers_30d
FROM (SELECT DISTINCT opened_on AS event_day FROM opens)
JOIN opens ON opened_on BETWEEN event_day - 29 AND event_day
GROUP BY 1
"""
