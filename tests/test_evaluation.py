"""Tests for the evaluation metrics saved with the open and click models."""

import math
import re

import pytest

from mailtide.operators.evaluation import compute_model_metrics
from mailtide.operators.models import ResponseModels
from mailtide.operators.scaling import make_identity_scales
from mailtide.settings import Training
from tests.support import get_physical_plan, collect_sorted_tuples


def test_labels_are_aggregated_before_unpivoting_by_model(spark):
    split = spark.range(100).selectExpr(
        "id % 24 AS hour_of_day",
        "int(id % 4 = 0) AS opened",
        "int(id % 10 = 0) AS clicked",
        "id < 20 AS is_test",
    )
    trees = {"open": [0.0], "click": [0.0]}
    models = ResponseModels(Training(), make_identity_scales(["hour_of_day"]), trees)
    metrics = compute_model_metrics(models, split)
    assert re.search(r"Generate inline.*\n.*HashAggregate", get_physical_plan(metrics))

    def entropy(p):
        return -p * math.log(p) - (1 - p) * math.log(1 - p)

    assert collect_sorted_tuples(metrics) == [
        pytest.approx(("click", 100, 10, 20, 0.9, math.log(2), entropy(0.1))),
        pytest.approx(("open", 100, 25, 20, 0.75, math.log(2), entropy(0.25))),
    ]
