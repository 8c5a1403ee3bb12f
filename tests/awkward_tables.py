"""Generate small test tables with a high density of edge cases.

All data is synthetic, including the addresses and malformed text. Values are sampled from short
lists so that ties, duplicates and exact boundary values are common.
"""

import math
import random
from datetime import datetime, timedelta

LARGE_INT = 2**40
SEGMENTS = [*(f"segment_{n}" for n in range(4))] * 2 + [
    None,
    None,
    "",
    "Segment_1",
    "segment_2 ",
]
TARGETS = [None, "", "segment_0", "segment_1", "segment_2 ", "everyone", "é", "é"]
TIMEZONES = ["EST", "EST", "PST", "GMT", "CET", "JST", "AEST", None, "", "est", " PST"]
EVENT_TYPES = (
    ["sent"] * 6 + ["open"] * 4 + ["click"] * 2 + ["bounce", "Open", "open ", "", None]
)
SUBJECTS = [None, "", " padded ", "\U0001f600" * 10, "é" * 10, "x" * 19, "a\x00b"]
BODIES = [None, "", "HTTP <IMG", "hTtP", "<İmg <ımg ht\ntp", "x" * 70_000 + "<img http"]
COUNTS = ["0", "09", " 7 ", "-1", "-0", "9" * 18, "", "  ", None]
BAD_COUNTS = ["1,204", "1e3", "+1", "1.0", "9" * 19, "1\n", "\t1", "١", "-", "1 2"]
DECIMALS = ["0.5", " 1 ", "-0.25", "0." + "3" * 40, "007.10", "", None]
BAD_DECIMALS = ["NaN", "37%", ".5", "5.", "1e-3", "Infinity", "0.5d"]
TIMES = [
    "2023-03-12 02:30:00",
    "2023-05-01",
    " 2023-05-01T23:59:59.5 ",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31 23:59:59.999999",
    "2024-02-29",
    "",
    None,
]
BAD_TIMES = [
    "2023-09",
    "2023-02-29",
    "0000-01-01",
    "2023-05-01 24:00:00",
    "2023-05-01 10:00:60",
    "2023-05-01 10:00",
    "2023-05-01t10:00:00",
    "2023-05-01 10:00:00Z",
    "2023-05-01 10:00:00.1234567",
    "2023-5-1",
    "2023-13-01",
]


def generate_edge_case_rows(seed=1):
    """Generate rows for every source table. One recipient and campaign get a third of the events."""
    rng = random.Random(seed)
    choice = rng.choice
    recipient_ids = [-3, 0, *range(1, 56), LARGE_INT, LARGE_INT + 7]
    campaign_ids = [-1, *range(1, 24), LARGE_INT]
    emails = ["", " a@x.example", "A@x.example", *(f"{n}@x.example" for n in range(90))]

    def random_timestamp():
        # Cover both of New York's DST transitions: the skipped hour and the repeated hour.
        start = choice([datetime(2023, 3, 11, 2, 30), datetime(2023, 11, 4, 1, 30)])
        offset = timedelta(
            days=choice([0, 1, 1, 3, 4, 30]), hours=choice([0, 0, 0, 1, 9, 21, 22])
        )
        return choice(
            [
                None,
                *[start + offset - timedelta(microseconds=choice([0, 0, 0, 1]))] * 24,
            ]
        )

    def random_count():
        return choice([None, -1, 0, 0, 1, 3, 16, 203, 400, 1024])

    def random_raw_value(valid_values, invalid_values):
        return choice(invalid_values if rng.random() < 0.08 else valid_values)

    def random_message():
        return {
            "campaign_name": "Same name",
            "subject": choice(SUBJECTS),
            "body": choice(BODIES),
        }

    def random_event():
        is_hot_key = rng.random() < 1 / 3
        return {
            "recipient_id": (
                1 if is_hot_key else choice([None, 999, *recipient_ids[:-8], LARGE_INT])
            ),
            "campaign_id": (
                1 if is_hot_key else choice([None, 999, *campaign_ids[:8], LARGE_INT])
            ),
            "event_type": choice(EVENT_TYPES),
            "event_time": random_timestamp(),
            "ip_address": choice([None, "192.0.2.1"]),
            "user_agent": choice([None, "", "agent"]),
        }

    feed = [
        {
            "feed_seq": LARGE_INT + 3 * n,
            "received_at": datetime(2024, 1, 1 + n // 300, n % 24),
            **random_event(),
        }
        for n in range(900)
    ]
    rows_by_table = {
        "recipients": [
            {
                "recipient_id": recipient_id,
                "email": choice([None, email, email, email]),
                "signup_date": random_timestamp(),
                "location": choice([None, "Nowhere"]),
                "timezone": choice(TIMEZONES),
                "total_opens": random_count(),
                "total_clicks": random_count(),
                "total_purchases": 3,
                "engagement_score": choice(
                    [None, math.nan, -0.5, 0.0, 0.1, 0.37, 0.83, 1.2]
                ),
                "last_contact_date": choice(
                    [random_timestamp(), random_timestamp(), datetime(2024, 2, 1, 12)]
                ),
                "segment": choice([*SEGMENTS, "é"]),
            }
            for recipient_id, email in zip(recipient_ids, emails)
        ],
        "campaigns": [
            {
                "campaign_id": campaign_id,
                **random_message(),
                "target_segment": choice(TARGETS),
                "sent_date": choice(
                    [
                        None,
                        datetime(2023, 11, 5, 1, 30),
                        random_timestamp(),
                        random_timestamp(),
                    ]
                ),
                "total_sent": choice([random_count(), random_count(), 2**55 - 1]),
                "total_opens": random_count(),
                "total_clicks": random_count(),
                "conversion_rate": choice([None, math.nan, 0.02]),
            }
            for campaign_id in campaign_ids
        ],
        "email_events": [
            {"event_id": LARGE_INT + 5 * n, **random_event()} for n in range(2400)
        ],
        "event_feed": feed + rng.choices(feed, k=100) + [feed[5]] * 400,
        "recipient_imports": [
            {
                "line_no": 2 * n - 9,
                "email": choice(
                    [None, "nobody@x.example", choice(emails), choice(emails)]
                ),
                "signup_date": random_raw_value(TIMES, BAD_TIMES),
                "location": choice([None, " Nowhere "]),
                "timezone": choice(TIMEZONES),
                "total_opens": random_raw_value(COUNTS, BAD_COUNTS),
                "total_clicks": random_raw_value(COUNTS, BAD_COUNTS),
                "total_purchases": random_raw_value(COUNTS, BAD_COUNTS),
                "engagement_score": random_raw_value(DECIMALS, BAD_DECIMALS),
                "last_contact_date": random_raw_value(TIMES, BAD_TIMES),
            }
            for n in range(400)
        ],
        "campaign_imports": [
            {
                "line_no": 3 * n,
                **random_message(),
                "target_segment": choice(TARGETS),
                "sent_date": random_raw_value(TIMES, BAD_TIMES),
                "total_sent": random_raw_value(COUNTS, BAD_COUNTS),
                "total_opens": random_raw_value(COUNTS, BAD_COUNTS),
                "total_clicks": random_raw_value(COUNTS, BAD_COUNTS),
                "conversion_rate": random_raw_value(DECIMALS, BAD_DECIMALS),
            }
            for n in range(40)
        ],
        "response_imports": [
            {
                "campaign_line": choice([None, 1, 3, 3, 3 * rng.randrange(40)]),
                "recipient_id": choice([None, 1, 999]),
                "event_type": choice(EVENT_TYPES),
                "event_time": random_raw_value(TIMES, BAD_TIMES),
            }
            for _ in range(600)
        ],
        "segment_moves": [
            (
                LARGE_INT - n,
                choice([None, 999, 1, choice(recipient_ids)]),
                choice([None, -1, 0, 1, 2, 11]),
            )
            for n in range(150)
        ],
        "campaign_drafts": [
            {"draft_id": 10 * n - 10, **random_message(), "target_segment": target}
            for n, target in enumerate(TARGETS)
        ],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table
