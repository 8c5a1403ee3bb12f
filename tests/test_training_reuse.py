"""Tests for reusing training data in jobs that both fit and score models."""

import pytest

from mailtide.plans import training
from mailtide.settings import FEATURES
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job", [training.holdout_predictions, training.model_calibration]
)
def test_event_log_is_joined_once_for_fitting_and_scoring(
    spark, small_tables, lasting, monkeypatch, job
):
    join_calls = []
    original_join = training.logged_rows
    monkeypatch.setattr(
        training,
        "logged_rows",
        lambda store: join_calls.append(store) or original_join(store),
    )
    first_result = job(spark, small_tables, lasting)
    assert len(join_calls) == 1
    assert_same_rows(first_result, job(spark, small_tables, lasting))


def test_standalone_training_stages_only_required_columns(
    spark, awkward_tables, lasting, monkeypatch
):
    staged_columns = []
    original_stage = training.stage
    monkeypatch.setattr(
        training,
        "stage",
        lambda df: staged_columns.append(df.columns) or original_stage(df),
    )
    training.train_response_models(spark, awkward_tables, lasting)
    assert staged_columns == [[*FEATURES, "opened", "clicked", "is_test"]]
