"""Tests for mean response probabilities by time zone and hour."""

import pytest
from pyspark.sql.functions import col, lit

from mailtide.operators import planning
from mailtide.settings import SendPolicy
from tests.support import get_physical_plan, collect_sorted_tuples


def test_hours_are_exploded_after_aggregating_by_timezone(spark):
    emails = spark.range(4).selectExpr(
        "id", "1L AS draft_id", "int(id % 2) AS timezone_offset"
    )
    scorer = planning.make_rule_scorer(
        lambda hour: ((col("id") + hour % 2) / 10, lit(0.1))
    )
    curves = planning.compute_response_curves(
        emails, scorer, SendPolicy(hours=(11, 8, 9))
    )
    plan = get_physical_plan(curves)
    assert plan.rindex("Generate") < plan.index("HashAggregate")
    expected_means = {
        (0, 8): 0.1,
        (0, 9): 0.2,
        (0, 11): 0.2,
        (1, 8): 0.2,
        (1, 9): 0.3,
        (1, 11): 0.3,
    }
    assert collect_sorted_tuples(curves) == [
        pytest.approx((1, offset, hour, 2, mean, 0.1, 0.7 * mean + 0.03, hour == 9))
        for (offset, hour), mean in expected_means.items()
    ]
