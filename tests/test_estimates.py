"""Tests that approximate reports stay within tolerance of the exact results."""

import math

import pytest

from mailtide.operators.reach import rolling_openers
from mailtide.plans import reports, reports_sql
from tests.support import query, collect_sorted_tuples


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.approx_segment_reach, reports_sql.EXACT_SEGMENT_REACH),
        (reports.approx_rolling_openers, reports_sql.EXACT_ROLLING_OPENERS),
    ],
    ids=["segment_reach", "rolling_openers"],
)
def test_approx_distinct_counts_are_within_five_percent(spark, tables, job, sql):
    for approx, exact in zip(
        collect_sorted_tuples(job(spark, tables)),
        collect_sorted_tuples(query(tables, sql)),
        strict=True,
    ):
        assert approx[:-3] == exact[:-3]
        for estimate, count in zip(approx[-3:], exact[-3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_rolling_openers_deduplicates_large_overlapping_audiences(spark):
    opens = spark.range(1_000_000).selectExpr(
        "id % 10 * 50000 + id div 10 AS recipient_id",
        "'open' AS event_type",
        "make_timestamp_ntz(2024, 1, int(id % 10 + 1), 0, 0, 0) AS event_time",
    )
    _, *last_day_counts = collect_sorted_tuples(rolling_openers(opens))[-1]
    assert last_day_counts == pytest.approx(
        [100_000, 100_000, 400_000, 550_000], rel=0.05
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(
    spark, tables, without_broadcast
):
    actual = collect_sorted_tuples(reports.open_delay_quantiles(spark, tables))
    delays = dict(collect_sorted_tuples(query(tables, reports_sql.EXACT_OPEN_DELAYS)))
    assert [row[:2] for row in actual] == [
        (name, len(hours)) for name, hours in delays.items()
    ]
    for segment, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert (
                delays[segment][min_rank - 1]
                <= estimate
                <= delays[segment][max_rank - 1]
            )
