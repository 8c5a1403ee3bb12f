"""Tests for column expressions against hand-computed or plain Python results."""

import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from mailtide.functions import numbers, parsing, text, times
from tests import awkward_tables
from tests.support import make_dataframe


def evaluate_expression(spark, expression, schema, *rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        make_dataframe(spark, schema, rows).select(expression).toArrow()[0].to_pylist()
    )


def test_rate_rounds_half_to_even_and_is_null_for_zero_denominator(spark):
    pairs = (1, 16), (203, 400), (3, 2), (1, 0), (0, 0), (None, 4), (4, None)
    actual = evaluate_expression(
        spark, numbers.rate("a", "b"), "a bigint, b bigint", *pairs
    )
    assert actual == [0.062, 0.507, 1.5, None, None, None, None]


def test_rate_matches_numpy(spark):
    ratios = spark.range(400 * 400).selectExpr("id % 400 AS a", "id div 400 + 1 AS b")
    actual = ratios.withColumn("rate", numbers.rate("a", "b")).toArrow().to_pandas()
    assert (actual.rate == np.round(actual.a / actual.b, 3)).all()


def test_exceeds_threshold_is_false_for_null_and_nan(spark):
    actual = evaluate_expression(
        spark,
        numbers.exceeds_threshold("p", 0.1),
        "p double",
        0.11,
        0.1,
        None,
        math.nan,
    )
    assert actual == [True, False, False, False]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 10**18), st.integers(1, 10**18 - 1)), max_size=30)
)
def test_ratio_sort_key_matches_exact_fraction_order(spark, ratios):
    equal_as_doubles = [(10**17 + 2, 10**17 + 1), (10**17 + 1, 10**17), (1, 1), (7, 7)]
    rows = [(index, *ratio) for index, ratio in enumerate(ratios + equal_as_doubles)]
    sorted_df = make_dataframe(spark, "id int, a bigint, b bigint", rows).orderBy(
        numbers.ratio_sort_key("a", "b"), "id"
    )
    assert list(map(tuple, sorted_df.collect())) == sorted(
        rows, key=lambda row: Fraction(*row[1:])
    )


def test_floor_power_of_two_is_exact_beyond_double_precision(spark):
    actual = evaluate_expression(
        spark, numbers.floor_power_of_two("n"), "n bigint", 1, 7, 8, 2**63 - 1
    )
    assert actual == [1, 4, 8, 2**62]


def test_link_and_image_detection_ignores_ascii_case_only(spark):
    bodies = "see http://x <img>", "HTTP <IMG", "<İmg ht tp", None
    assert evaluate_expression(
        spark, text.has_links("body"), "body string", *bodies
    ) == [1, 1, 0, 0]
    assert evaluate_expression(
        spark, text.has_images("body"), "body string", *bodies
    ) == [1, 1, 0, 0]
    case_sensitive_expr = text.has_images("body", case_sensitive=True)
    assert evaluate_expression(spark, case_sensitive_expr, "body string", *bodies) == [
        1,
        0,
        0,
        0,
    ]


def test_text_length_counts_code_points(spark):
    texts = " a ", "\U0001f600", "é", None
    assert evaluate_expression(spark, text.text_length("t"), "t string", *texts) == [
        3,
        1,
        2,
        0,
    ]


def test_timezone_offset_requires_exact_label_match(spark):
    labels = "EST", "PST", "GMT", "CET", "JST", "AEST", "est", " PST", None
    actual = evaluate_expression(
        spark, times.timezone_offset("zone"), "zone string", *labels
    )
    assert actual == [-5, -8, 0, 1, 9, 10, 0, 0, 0]


def test_date_parts_ignore_session_timezone(spark):
    new_york_dst_gap = datetime(2023, 3, 12, 2, 30)
    parts = struct(
        times.hour_of_day("t").alias("hour"),
        times.day_of_week("t").alias("from_sunday"),
        times.day_of_week("t", "monday").alias("from_monday"),
        times.start_of_hour("t").alias("hour_start"),
        times.start_of_week("t").alias("week_start"),
        times.add_hours("t", -8).alias("earlier"),
    )
    (actual,) = evaluate_expression(spark, parts, "t timestamp_ntz", new_york_dst_gap)
    assert actual == {
        "hour": 2,
        "from_sunday": 0,
        "from_monday": 6,
        "hour_start": datetime(2023, 3, 12, 2),
        "week_start": date(2023, 3, 12),
        "earlier": datetime(2023, 3, 11, 18, 30),
    }


@pytest.mark.parametrize(
    ("whole", "expected"), [(False, [-0.5, 1.25, None]), (True, [-1, 1, None])]
)
def test_days_between_is_signed_and_optionally_floored(spark, whole, expected):
    days = times.days_between(
        times.timestamp_literal(datetime(2023, 3, 12)), "t", whole
    )
    end_times = datetime(2023, 3, 11, 12), datetime(2023, 3, 13, 6), None
    assert evaluate_expression(spark, days, "t timestamp_ntz", *end_times) == expected


def test_whole_days_are_exact_over_full_datetime_range(spark):
    days = times.days_between(times.timestamp_literal(datetime.min), "t", whole=True)
    expected = (datetime.max - datetime.min).days
    assert evaluate_expression(spark, days, "t timestamp_ntz", datetime.max) == [
        expected
    ]


@pytest.mark.parametrize(
    ("text_format", "good", "bad"),
    [
        (parsing.COUNT_FORMAT, awkward_tables.COUNTS, awkward_tables.BAD_COUNTS),
        (parsing.DECIMAL_FORMAT, awkward_tables.DECIMALS, awkward_tables.BAD_DECIMALS),
        (parsing.TIMESTAMP_FORMAT, awkward_tables.TIMES, awkward_tables.BAD_TIMES),
    ],
)
def test_is_malformed_flags_invalid_text_but_not_blank_or_valid(
    spark, text_format, good, bad
):
    actual = evaluate_expression(
        spark, text_format.is_malformed("t"), "t string", *good, *bad
    )
    assert actual == [False] * len(good) + [True] * len(bad)


def test_strict_parsing_accepts_valid_text_and_raises_on_invalid(spark):
    assert evaluate_expression(
        spark, parsing.to_number("t"), "t string", "09", " 0.25", ""
    ) == [9, 0.25, None]
    actual = evaluate_expression(
        spark, parsing.to_timestamp("t"), "t string", "2023-05-01T01:02:03.5"
    )
    assert actual == [datetime(2023, 5, 1, 1, 2, 3, 500000)]
    with pytest.raises(Exception, match="Not a time: 2023-02-30"):
        evaluate_expression(spark, parsing.to_timestamp("t"), "t string", "2023-02-30")
