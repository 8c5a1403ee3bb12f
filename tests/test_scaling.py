"""Tests for fitting scaling parameters across multiple features."""

import pytest

from mailtide.operators.scaling import (
    compute_feature_statistics,
    fit_scaling,
    scales_from_statistics,
)
from tests.support import get_physical_plan


def test_fit_scaling_does_not_explode_rows(spark, monkeypatch):
    df = spark.range(1000).selectExpr(
        "id",
        "0.1D AS constant",
        "array(NULL, double('nan'), double('inf'), id)[id % 4] AS gappy",
    )
    expected = scales_from_statistics(compute_feature_statistics(df, df.columns))
    collected_dfs = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_dfs.append(self) or original_collect(self),
    )
    actual = fit_scaling(df, df.columns)
    assert list(map(vars, actual)) == [pytest.approx(vars(scale)) for scale in expected]
    (aggregate_df,) = collected_dfs
    assert "Generate" not in get_physical_plan(aggregate_df)
