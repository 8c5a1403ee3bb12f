"""Tests for fitting, saving and applying models on synthetic data with a known signal."""

import math
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from mailtide.operators import planning
from mailtide.operators.evaluation import compute_model_metrics
from mailtide.operators.features import DRAFT_FEATURES, train_test_split
from mailtide.operators.models import (
    MODEL_LABELS,
    ResponseModels,
    InsufficientTrainingDataError,
    assemble_features,
    export_trees,
    fit_response_models,
)
from mailtide.operators.scaling import fit_scaling, standardize
from mailtide.plans import training
from mailtide.settings import FEATURES, Settings, Training
from mailtide.sources.scratch import stage
from mailtide.sources.store import Store
from mailtide.sources.tables import EMAIL_EVENTS
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    query,
    collect_records,
    collect_sorted_tuples,
)

SMALL_TRAINING_CONFIG = Training(trees=4)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic rows with opens at hours 9 and 10 and clicks at 15; other features are noise."""
    noise = (f"xxhash64(id, '{name}') % 1000 / 7 AS {name}" for name in DRAFT_FEATURES)
    df = spark.range(2400).selectExpr(
        "id AS event_id",
        "int(id % 24) AS hour_of_day",
        *noise,
        "int(id % 24 IN (9, 10)) AS opened",
        "int(id % 24 = 15) AS clicked",
    )
    return stage(train_test_split(df))


@pytest.fixture(scope="module")
def models(planted):
    return fit_response_models(planted, SMALL_TRAINING_CONFIG)


def select_draft_features(df):
    return df.select("event_id", *DRAFT_FEATURES)


def test_models_learn_known_response_hours(planted, models):
    assert [
        row["accuracy"]
        for row in collect_records(compute_model_metrics(models, planted))
    ] == [1, 1]
    best_hours = planning.select_best_hour(
        select_draft_features(planted), models.predict_by_hour
    )
    assert {row["optimal_hour"] for row in collect_records(best_hours)} <= {9, 10}


@pytest.mark.parametrize("depth", [0, 5, 8])
def test_reloaded_models_match_mllib_probabilities(
    spark, planted, models, tmp_path, depth
):
    random_label = (xxhash64("event_id") > 0).cast("int").alias("label")
    vectors = planted.select(
        "event_id", assemble_features(models.scaling), random_label
    )
    classifier = GBTClassifier(maxIter=4, maxDepth=depth).fit(vectors)
    probability = vector_to_array(col("probability"))[1].alias("open_probability")
    expected = classifier.transform(vectors).select("event_id", probability)

    trees = {**models.trees, "open": export_trees(spark, classifier)}
    replace(models, trees=trees).save(spark, f"{tmp_path}/models.json")
    actual = ResponseModels.load(
        spark, f"{tmp_path}/models.json"
    ).predict_probabilities(planted)
    assert_same_rows(actual.select(expected.columns), expected)


def test_matches_mllib_on_signal_in_upper_tail_of_feature(planted):
    is_top = col("event_id") >= 2340
    df = planted.withColumns(
        {"previous_opens": col("event_id"), "opened": is_top.cast("int")}
    )
    fitted = fit_response_models(
        df, replace(SMALL_TRAINING_CONFIG, features=("previous_opens",))
    )
    scored = fitted.predict_probabilities(df.filter(is_top))
    (actual,) = scored.agg(avg("open_probability")).first()

    vectors = df.withColumn("features", array_to_vector(array("previous_opens")))
    mllib_model = GBTClassifier(
        labelCol="opened", maxIter=SMALL_TRAINING_CONFIG.trees
    ).fit(vectors.filter("NOT is_test"))
    mean_probability = avg(vector_to_array(col("probability"))[1])
    (expected,) = (
        mllib_model.transform(vectors.filter(is_top)).agg(mean_probability).first()
    )
    assert actual == pytest.approx(expected) and actual > 0.7


def test_batch_scoring_all_hours_matches_per_hour_scoring(planted, models):
    features_df = select_draft_features(planted)
    batch_scored = planning.explode_candidate_hours(features_df, models.predict_by_hour)
    per_hour_df = features_df.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    )
    for scored in (
        batch_scored,
        planning.plan_sends(features_df, models.predict_by_hour),
    ):
        assert get_physical_plan(scored).count("ArrowEvalPython") == 1
    expected = models.predict_probabilities(per_hour_df)
    assert_same_rows(batch_scored.drop(*DRAFT_FEATURES), expected.drop(*DRAFT_FEATURES))


def test_fit_is_independent_of_holdout_rows_and_partitioning(planted, models):
    corrupted_columns = {
        name: when(col("is_test"), 1).otherwise(col(name))
        for name in (*FEATURES, *MODEL_LABELS.values())
    }
    refitted = fit_response_models(
        planted.withColumns(corrupted_columns).repartition(3), SMALL_TRAINING_CONFIG
    )
    assert [vars(scale) for scale in refitted.scaling] == [
        pytest.approx(vars(scale)) for scale in models.scaling
    ]
    assert_same_rows(refitted.predict_labels(planted), models.predict_labels(planted))


@pytest.mark.parametrize(("feature", "hour"), [("hour_of_day", 9), ("body_length", 0)])
def test_models_score_with_their_own_feature_list(planted, feature, hour):
    fitted = fit_response_models(
        planted, replace(SMALL_TRAINING_CONFIG, features=(feature,))
    )
    assert fitted.training.features == (feature,)
    best_hours = planning.select_best_hour(
        select_draft_features(planted), fitted.predict_by_hour
    )
    assert {row["optimal_hour"] for row in collect_records(best_hours)} == {hour}


def test_fit_requires_100_rows_and_tolerates_single_class_and_infinite_values(
    planted, caplog
):
    score = (
        when(col("opened") == 1, math.inf)
        .when(col("clicked") == 1, 1e308)
        .otherwise(0.5)
    )
    df = planted.withColumns({"clicked": lit(0), "user_engagement_score": score})
    with pytest.raises(InsufficientTrainingDataError):
        fit_response_models(df.filter("event_id < 99"), SMALL_TRAINING_CONFIG)
    fitted = fit_response_models(df.filter("event_id < 100"), SMALL_TRAINING_CONFIG)
    assert (
        "clicked has one class only" in caplog.text and "opened has" not in caplog.text
    )
    for row in collect_records(compute_model_metrics(fitted, df)):
        assert math.isfinite(row["log_loss"]) and math.isfinite(
            row["baseline_log_loss"]
        )


def test_training_on_empty_tables_raises_and_saves_nothing(
    spark, empty_tables, lasting
):
    with pytest.raises(InsufficientTrainingDataError):
        training.train_response_models(spark, empty_tables, lasting)
    assert not Path(lasting.store_dir).exists()


def test_saved_models_are_reused_until_the_tables_change(
    spark, awkward_tables, tmp_path
):
    data_dir = shutil.copytree(awkward_tables, str(tmp_path / "data"))
    settings = Settings(training=Training(trees=1))
    initial_models = training.ensure_active_models(Store(spark, data_dir), settings)
    assert (
        training.ensure_active_models(Store(spark, data_dir), settings)
        == initial_models
    )
    add_parquet_file(data_dir, EMAIL_EVENTS, [{"event_id": 1}])
    assert (
        training.ensure_active_models(Store(spark, data_dir), settings)
        != initial_models
    )


def test_split_holds_out_20_percent_per_event_type_and_month(spark, sample_tables):
    split = training.train_test_split(spark, sample_tables)
    strata_sql = """
        SELECT count(*), count(*) FILTER (is_test) FROM split JOIN email_events USING (event_id)
        GROUP BY GROUPING SETS ((), (event_type), (date_trunc('month', event_time)))"""
    for total_rows, test_rows in collect_sorted_tuples(
        query(sample_tables, strata_sql, split=split)
    ):
        assert abs(test_rows - total_rows / 5) <= 2 * math.sqrt(total_rows)
    assert_same_rows(train_test_split(split.drop("is_test").repartition(5)), split)


def test_scaling_uses_population_stddev_and_leaves_constants_unscaled(spark):
    schema = "varying double, constant double"
    train_df = make_dataframe(spark, schema, [(1.0, 0.1), (3.0, 0.1)] * 7).repartition(
        5
    )
    scaling = fit_scaling(train_df, ["varying", "constant"])
    scaled = standardize(
        make_dataframe(spark, schema, [(1.0, 0.1), (6.0, 1.1)]), scaling
    )
    assert collect_sorted_tuples(scaled.select("z_varying", "z_constant")) == [
        (-1, 0),
        (4, 1),
    ]


@pytest.mark.parametrize("huge", [1e140, 1e200, 1.7e308])
def test_standardize_handles_extreme_values_without_overflow(spark, huge):
    df = make_dataframe(spark, "score double", [(-huge,), (0.1,), (0.9,), (huge,)])
    scaled = collect_sorted_tuples(standardize(df, fit_scaling(df, ["score"])))
    assert [z for _, z in scaled] == pytest.approx([-math.sqrt(2), 0, 0, math.sqrt(2)])
