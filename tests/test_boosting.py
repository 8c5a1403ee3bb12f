"""Tests that histogram-based boosting matches MLlib, uses every row and needs few passes."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailtide.operators.binning import build_cell_blocks, compute_bin_edges
from mailtide.operators.models import (
    MODEL_LABELS,
    assemble_features,
    export_trees,
    fit_models_per_split,
    fit_models_per_feature_list,
    fit_response_models,
)
from mailtide.settings import Training
from mailtide.sources.scratch import stage, get_scratch_dir
from tests.support import assert_same_rows

SMALL_TRAINING_CONFIG = Training(
    features=("hour_of_day", "previous_opens", "body_length", "has_links"), trees=3
)


@pytest.fixture(scope="module")
def noisy(spark):
    """Synthetic training rows whose labels depend on the features plus noise."""
    df = spark.range(6000).selectExpr(
        "id AS event_id",
        "id % 24 AS hour_of_day",
        "pmod(xxhash64(id, 1), 5) AS previous_opens",
        "if(id % 7 < 3, 0, pmod(xxhash64(id, 2), 900)) AS body_length",
        "pmod(xxhash64(id, 3), 2) AS has_links",
        "int(pmod(xxhash64(id, 4), 60) < hour_of_day + 5 * previous_opens) AS opened",
        "int(pmod(xxhash64(id, 5), 3000) < body_length + 300 * has_links + 90) AS clicked",
        "false AS is_test",
    )
    return stage(df)


@pytest.fixture
def passes(monkeypatch):
    calls, reduce = [], RDD.reduce
    monkeypatch.setattr(
        RDD, "reduce", lambda rdd, func: calls.append(func) or reduce(rdd, func)
    )
    return calls


@pytest.mark.parametrize(
    "changes", [{"trees": 12}, {"depth": 0}, {"bins": 300, "depth": 3}]
)
def test_training_set_probabilities_match_mllib(spark, noisy, changes):
    training = replace(SMALL_TRAINING_CONFIG, **changes)
    models = fit_response_models(noisy, training)
    vectors = noisy.select(assemble_features(models.scaling), *MODEL_LABELS.values())
    gbt = GBTClassifier(
        maxIter=training.trees, maxDepth=training.depth, maxBins=training.bins
    )
    trees = {
        name: export_trees(spark, gbt.setLabelCol(label).fit(vectors))
        for name, label in MODEL_LABELS.items()
    }
    expected = replace(models, trees=trees).predict_probabilities(noisy)
    assert_same_rows(models.predict_probabilities(noisy), expected)


def test_splits_and_labels_share_one_pass_per_tree_level(noisy, passes):
    splits = [
        noisy,
        noisy.filter("hour_of_day < 9"),
        noisy.filter("opened + clicked = 0"),
    ]
    batch_models = fit_models_per_split(splits, SMALL_TRAINING_CONFIG)
    assert len(passes) == SMALL_TRAINING_CONFIG.trees * SMALL_TRAINING_CONFIG.depth
    for split, models in zip(splits, batch_models):
        standalone = fit_response_models(split, SMALL_TRAINING_CONFIG)
        assert_same_rows(models.predict_labels(noisy), standalone.predict_labels(noisy))


def test_feature_lists_share_one_pass_per_tree_level(noisy, passes):
    feature_lists = [SMALL_TRAINING_CONFIG.features, ("body_length", "hour_of_day")]
    batch_models = fit_models_per_feature_list(
        noisy, feature_lists, SMALL_TRAINING_CONFIG
    )
    assert len(passes) == SMALL_TRAINING_CONFIG.trees * SMALL_TRAINING_CONFIG.depth
    for features, models in zip(feature_lists, batch_models):
        standalone = fit_response_models(
            noisy, replace(SMALL_TRAINING_CONFIG, features=features)
        )
        assert models.training == standalone.training
        assert_same_rows(models.predict_labels(noisy), standalone.predict_labels(noisy))


def test_models_are_independent_of_task_and_block_counts(noisy, monkeypatch):
    expected = fit_response_models(noisy, SMALL_TRAINING_CONFIG).predict_labels(noisy)
    monkeypatch.setattr("mailtide.session.MAX_ROWS_PER_TASK", 500)
    monkeypatch.setattr("mailtide.operators.boosting.FAN_IN", 4)
    monkeypatch.setattr("mailtide.operators.binning.ROWS_PER_SORT", 300)
    monkeypatch.setattr("mailtide.operators.binning.CELLS_PER_BLOCK", 70)
    actual = fit_response_models(
        noisy.repartition(30), SMALL_TRAINING_CONFIG
    ).predict_labels(noisy)
    assert_same_rows(actual, expected)


def test_pass_over_many_partitions_runs_one_task_per_core(spark, noisy, monkeypatch):
    expected = fit_response_models(noisy, SMALL_TRAINING_CONFIG).predict_labels(noisy)
    cores = spark.sparkContext.defaultParallelism
    task_counts = set()
    reduce = RDD.reduce
    monkeypatch.setattr(
        "mailtide.session.MAX_ROWS_PER_TASK", noisy.count() // (3 * cores)
    )
    monkeypatch.setattr(
        RDD,
        "reduce",
        lambda rdd, func: task_counts.add(rdd.getNumPartitions()) or reduce(rdd, func),
    )
    models = fit_response_models(noisy.repartition(12), SMALL_TRAINING_CONFIG)
    assert task_counts == {cores}
    assert_same_rows(models.predict_labels(noisy), expected)


def test_high_cardinality_bins_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(100_000).select(F.pow(col("id") - 30_000, 3).alias("value"))
    (edges,) = compute_bin_edges(df, 32)
    bin_sizes = np.bincount(np.searchsorted(edges, df.toArrow()["value"].to_numpy()))
    assert bin_sizes.tolist() == pytest.approx([100_000 / 32] * 32, rel=0.02)
    assert compute_bin_edges(df.repartition(3), 32)[0].tolist() == edges.tolist()


def test_rows_with_same_bins_and_label_aggregate_into_one_weighted_cell(spark):
    df = spark.range(60_000).selectExpr("double(id) AS feature", "int(id % 2) AS label")
    ((_, _, weights),) = build_cell_blocks(
        df, [np.array([19_999.5])], tasks=1
    ).collect()
    assert weights.tolist() == [10_000, 10_000, 20_000, 20_000]


def test_fit_cleans_up_checkpoints(spark, noisy):
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    checkpoints_before = set(scratch_dir.glob("rdd-*"))
    fit_response_models(noisy, replace(SMALL_TRAINING_CONFIG, trees=22, depth=1))
    assert set(scratch_dir.glob("rdd-*")) <= checkpoints_before
