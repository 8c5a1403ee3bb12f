"""End-to-end tests with explicit expected results for five recipients, four campaigns and eight events."""

from datetime import datetime

import pytest

from mailtide.plans import reports, training
from tests.support import collect_sorted_tuples, write_tables


def january_datetime(day, hour=0):
    return datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    recipients = [
        (1, None, None, None, "EST", 10, 4, 1, 0.9, january_datetime(8), "segment_0"),
        (2, None, None, None, "JST", 0, 0, 0, 0.1, None, "segment_0"),
        (
            3,
            None,
            None,
            None,
            "IST",
            5,
            1,
            0,
            0.5,
            january_datetime(1, 12),
            "segment_1",
        ),
        (
            4,
            None,
            None,
            None,
            None,
            2,
            0,
            0,
            0.2,
            january_datetime(30, 12),
            "segment_2",
        ),
        (5, None, None, None, "PST", 7, 2, 1, 0.7, january_datetime(5), None),
    ]
    campaigns = [
        (
            1,
            None,
            "Hi",
            "see http://x",
            "active",
            january_datetime(6, 9),
            16,
            1,
            0,
            None,
        ),
        (
            2,
            None,
            "Sale",
            "HTTP <IMG>",
            "active",
            january_datetime(7, 9),
            400,
            203,
            29,
            None,
        ),
        (3, None, "", None, None, january_datetime(8, 9), 0, None, None, None),
        (4, None, "News", "plain", "inactive", january_datetime(8, 9), 10, 0, 0, None),
    ]
    events = [
        (1, 1, 1, "open", january_datetime(7, 12), None, None),
        (2, 1, 1, "click", january_datetime(7, 18), None, None),
        (3, 1, 2, "open", january_datetime(8, 12), None, None),
        (4, 2, 2, "open", january_datetime(8, 6), None, None),
        (5, 3, 3, "sent", january_datetime(9, 12), None, None),
        (6, 3, 2, "bounce", january_datetime(9, 18), None, None),
        (7, 99, 1, "open", january_datetime(10, 6), None, None),
        (8, 5, 4, "click", january_datetime(13), None, None),
    ]
    data_dir = tmp_path_factory.mktemp("example")
    return write_tables(
        data_dir, recipients=recipients, campaigns=campaigns, email_events=events
    )


def test_training_data_excludes_bounces_and_unknown_recipients(spark, example):
    assert collect_sorted_tuples(training.prepare_training_data(spark, example)) == [
        (1, 12, 0, 2, 12, 1, 0, 10, 4, -0.5, 0.9, -5, 1, 0),
        (2, 18, 0, 2, 12, 1, 0, 10, 4, -0.25, 0.9, -5, 0, 1),
        (3, 12, 1, 4, 10, 1, 1, 10, 4, 0.5, 0.9, -5, 1, 0),
        (4, 6, 1, 4, 10, 1, 1, 0, 0, 0.0, 0.1, 9, 1, 0),
        (5, 12, 2, 0, 0, 0, 0, 5, 1, 8.0, 0.5, 0, 0, 0),
        (8, 0, 6, 4, 5, 0, 0, 7, 2, 8.0, 0.7, -8, 0, 1),
    ]


def test_recommendations_include_all_events_and_segments(spark, example):
    assert collect_sorted_tuples(reports.get_recommendations(spark, example)) == [
        ("hour", "0", 3, 0, 1, 1, 0.0, None),
        ("hour", "12", 2, 2, 0, 3, 0.667, 0.0),
        ("hour", "18", 4, 0, 1, 2, 0.0, None),
        ("hour", "6", 1, 2, 0, 2, 1.0, 0.0),
        ("segment", "segment_0", None, 3, 1, 2, 1.5, 0.333),
        ("segment", "segment_1", None, 0, 0, 1, 0.0, None),
        ("segment", "segment_2", None, 0, 0, 0, None, None),
    ]


def test_campaign_performance_reports_rates_for_latest_campaigns(spark, example):
    report = reports.analyze_campaign_performance(spark, example)
    assert collect_sorted_tuples(
        report.select("place", "campaign_id", "open_rate", "click_rate", "ctr")
    ) == [
        (1, 4, 0.0, None, 0.0),
        (2, 3, None, None, None),
        (3, 2, 0.507, 0.143, 0.072),
        (4, 1, 0.062, 0.0, 0.0),
    ]
