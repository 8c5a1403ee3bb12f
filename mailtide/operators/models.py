"""Fit, save, load and apply the open and click models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if

from mailtide.operators.boosting import fit_boosted_trees
from mailtide.operators.features import LABELS
from mailtide.operators.scaling import FeatureScale, fit_scaling
from mailtide.operators.trees import BoostedTrees, Tree, predict_tree_probabilities
from mailtide.session import parallel_map
from mailtide.settings import DEFAULTS, Training, apply_overrides
from mailtide.sources import files
from mailtide.sources.scratch import get_scratch_dir

log = logging.getLogger(__name__)

# Maps each model name to the label column it predicts.
MODEL_LABELS = dict(zip(("open", "click"), LABELS))
DECISION_THRESHOLD = 0.5


class InsufficientTrainingDataError(ValueError):
    """Raised when there are too few rows to train on."""


@dataclass(frozen=True)
class ResponseModels:
    """The open and click tree ensembles, with their training settings and feature scaling."""

    training: Training
    scaling: list[FeatureScale]
    trees: dict[str, list[Tree]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write everything needed for scoring to a new JSON file."""
        files.create_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ResponseModels:
        """Load models from a JSON file written by ``save``."""
        payload = files.read_json(spark, path)
        scaling = [FeatureScale(**scale) for scale in payload["scaling"]]
        return cls(
            apply_overrides(Training(), payload["training"]), scaling, payload["trees"]
        )

    @cached_property
    def classifiers(self) -> dict[str, BoostedTrees]:
        """The ``BoostedTrees`` classifiers used for scoring, keyed by model name."""
        return {
            name: BoostedTrees(trees, len(self.scaling))
            for name, trees in self.trees.items()
        }

    def predict_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``open_probability`` and ``click_probability`` to a DataFrame of features."""
        feature_columns = {
            index: scale.standardized() for index, scale in enumerate(self.scaling)
        }
        scored_df = df.withColumn(
            "_scores",
            predict_tree_probabilities(self.classifiers, feature_columns, [{}]),
        )
        probabilities = {
            f"{name}_probability": col(f"_scores.{name}")[0] for name in MODEL_LABELS
        }
        return scored_df.withColumns(probabilities).drop("_scores")

    def predict_labels(self, df: DataFrame) -> DataFrame:
        """Add both probabilities and the 0/1 labels ``predicted_open`` and ``predicted_click``."""
        labels = {
            f"predicted_{name}": (col(f"{name}_probability") > DECISION_THRESHOLD).cast(
                "int"
            )
            for name in MODEL_LABELS
        }
        return self.predict_probabilities(df).withColumns(labels)

    def predict_by_hour(self, mails: DataFrame, hours: Sequence[int]) -> DataFrame:
        """Add ``open_by_hour`` and ``click_by_hour`` arrays, given all features except the hour."""
        feature_columns = {}
        scenarios = [{} for _ in hours]
        for index, scale in enumerate(self.scaling):
            if scale.feature == "hour_of_day":
                scenarios = [{index: scale.apply(hour)} for hour in hours]
            else:
                feature_columns[index] = scale.standardized()
        return (
            mails.withColumn(
                "_scores",
                predict_tree_probabilities(
                    self.classifiers, feature_columns, scenarios
                ),
            )
            .withColumns(
                {f"{name}_by_hour": col(f"_scores.{name}") for name in MODEL_LABELS}
            )
            .drop("_scores")
        )


def assemble_features(scaling: Sequence[FeatureScale]) -> Column:
    """Assemble the standardised features into a ``features`` vector, in ``scaling`` order."""
    return array_to_vector(array(*(scale.standardized() for scale in scaling))).alias(
        "features"
    )


def fit_response_models(
    split_df: DataFrame, training: Training = DEFAULTS.training
) -> ResponseModels:
    """Fit the feature scaling and both gradient-boosted classifiers.

    Rows marked ``is_test`` are excluded from all fitting. ``split_df`` is read several times, so
    stage it first. Both models train in the same passes and checkpoint to the shared directory.
    """
    (models,) = fit_models_per_split([split_df], training)
    return models


def fit_models_per_split(
    splits: Sequence[DataFrame], training: Training = DEFAULTS.training
) -> list[ResponseModels]:
    """Fit response models for each split, using the same number of passes as a single fit."""
    return _fit_model_batch([(split_df, training) for split_df in splits])


def fit_models_per_feature_list(
    split_df: DataFrame,
    feature_lists: Sequence[Sequence[str]],
    training: Training = DEFAULTS.training,
) -> list[ResponseModels]:
    """Fit response models for each feature list, using the same number of passes as a single fit."""
    return _fit_model_batch(
        [(split_df, replace(training, features=features)) for features in feature_lists]
    )


def export_trees(spark: SparkSession, model: GBTClassificationModel) -> list[Tree]:
    """Convert an MLlib model fitted on ``assemble_features`` to trees for ``ResponseModels``."""
    temp_dir = files.TemporaryFolder(spark, get_scratch_dir(spark))
    try:
        model.save(f"{temp_dir.path}/model")
        nodes_df = spark.read.parquet(f"{temp_dir.path}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
    finally:
        temp_dir.remove()

    def build_subtree(tree_id: int, weight: float, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return weight * node.prediction
        (threshold,) = node.split.leftCategoriesOrThreshold
        children = (
            build_subtree(tree_id, weight, child_id)
            for child_id in (node.leftChild, node.rightChild)
        )
        return [node.split.featureIndex, threshold, *children]

    return [
        build_subtree(tree_id, weight, 0)
        for tree_id, weight in enumerate(model.treeWeights)
    ]


def _fit_model_batch(
    fits: Sequence[tuple[DataFrame, Training]],
) -> list[ResponseModels]:
    """Fit models for several splits at once. Their settings may differ only in the feature list."""

    def prepare_training_data(
        fit_spec: tuple[DataFrame, Training],
    ) -> tuple[list[FeatureScale], DataFrame]:
        split_df, training = fit_spec
        train_df = _get_validated_training_rows(split_df, training)
        scaling = fit_scaling(train_df, training.features)
        return scaling, train_df.select(
            *(scale.standardized() for scale in scaling), *LABELS
        )

    if not fits:
        return []
    splits, training_configs = zip(*fits)
    scalings, train_dfs = zip(
        *parallel_map(splits[0].sparkSession, prepare_training_data, fits)
    )
    ensembles = fit_boosted_trees(train_dfs, len(LABELS), training_configs[0])
    return [
        ResponseModels(training, scaling, dict(zip(MODEL_LABELS, trees)))
        for training, scaling, trees in zip(training_configs, scalings, ensembles)
    ]


def _get_validated_training_rows(split_df: DataFrame, training: Training) -> DataFrame:
    """Return the training rows, raising an error if there is too little data."""
    is_train = ~col("is_test")
    total_count, train_count, *positive_counts = split_df.agg(
        count("*"),
        count_if(is_train),
        *(count_if(is_train & (col(label) == 1)) for label in LABELS),
    ).first()
    if total_count < training.min_rows:
        raise InsufficientTrainingDataError(
            f"Training needs {training.min_rows} rows and has {total_count}"
        )
    if not train_count:
        raise InsufficientTrainingDataError(f"All {total_count} rows are held out")
    for label, positive_count in zip(LABELS, positive_counts):
        if positive_count in (0, train_count):
            log.warning(
                "%s has one class only, so its model will score all mails alike", label
            )
    return split_df.filter(is_train)
