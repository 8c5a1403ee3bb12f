"""DuckDB reference queries for the non-iterative segmentation jobs."""

from mailtide.functions.expressions_sql import (
    AS_OF_TIMESTAMP,
    days_since_contact,
    coalesce_to_zero,
)

_ACTIVITY = f"""(
    SELECT recipient_id, segment, {coalesce_to_zero("total_opens")} AS opens,
        {coalesce_to_zero("total_clicks")} AS clicks, {coalesce_to_zero("total_purchases")} AS purchases,
        {coalesce_to_zero("engagement_score")} AS engagement, {days_since_contact(AS_OF_TIMESTAMP)} AS days
    FROM recipients
)"""
_FEATURE_NAMES = ("opens", "clicks", "purchases", "engagement", "days")
_Z_SCORES = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in _FEATURE_NAMES
)
_FEATURE_VECTORS = f"(SELECT recipient_id, segment, days, {_Z_SCORES} FROM {_ACTIVITY})"
_SQUARED_DISTANCE = " + ".join(
    f"(p.z_{name} - c.z_{name}) ** 2" for name in _FEATURE_NAMES
)

SEGMENTATION_FEATURES = f"""
SELECT recipient_id, days AS days_since_last_contact, COLUMNS('^z_') FROM {_FEATURE_VECTORS}
"""

SEGMENT_PROFILE = f"""
SELECT segment, count(*) AS members,
    round_even(avg(opens) * 100, 0) / 100 AS avg_opens,
    round_even(avg(clicks) * 100, 0) / 100 AS avg_clicks,
    round_even(avg(purchases) * 100, 0) / 100 AS avg_purchases,
    round_even(avg(engagement) * 100, 0) / 100 AS avg_engagement,
    round_even(avg(days) * 100, 0) / 100 AS avg_days_since_contact
FROM {_ACTIVITY} WHERE segment IS NOT NULL GROUP BY 1
"""

NEAREST_SEGMENTS = f"""
WITH points AS {_FEATURE_VECTORS}, centres AS (
    SELECT segment, avg(COLUMNS('^z_')) FROM points
    WHERE segment IN ('segment_0', 'segment_1', 'segment_2', 'segment_3') GROUP BY 1
)
SELECT recipient_id, c.segment, sqrt({_SQUARED_DISTANCE}) AS distance
FROM points p LEFT JOIN centres c ON true WHERE p.segment IS NULL
QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY distance, c.segment) = 1
"""

MOVED_SEGMENTS = """
SELECT *, segment IS DISTINCT FROM previous_segment AS changed
FROM (
    SELECT recipient_id, r.segment AS previous_segment, coalesce((
        SELECT 'segment_' || segment_no FROM segment_moves m
        WHERE m.recipient_id = r.recipient_id AND segment_no IS NOT NULL
        ORDER BY move_no DESC LIMIT 1
    ), r.segment) AS segment
    FROM recipients r
)
"""
