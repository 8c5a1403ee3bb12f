"""A weakly supervised document quality classifier.

Heuristic labelling functions vote on every document. Expectation-maximisation over the vote pattern
counts estimates each function's accuracy, which is used to convert votes into probabilities. These
are the soft labels for a logistic regression on hashed word and word-shape features. Inference uses
only the linear model, so texts on which the labelling functions abstain are scored too.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.types import DoubleType, StructType

from mailtide.llm.batches import (
    list_array,
    iter_chunk_slices,
    struct_array,
    make_text_udf,
)
from mailtide.llm.cluster import stage
from mailtide.llm.label_model import LabelModel, fit_label_model
from mailtide.llm.labellers import LABELLERS, SMOOTHING_WORDS, Labeller, Profile
from mailtide.llm.rows import seeded_uniform
from mailtide.llm.words import mix64
from mailtide.session import tasks_per_pass
from mailtide.sources.scratch import staging_scope

# Limits the vote patterns collected to the driver to 3**12 = 531,441.
MAX_LABELLERS = 12
WORD_BUCKETS, SHAPE_BUCKETS = 1 << 13, 1 << 10
NUM_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS
# Training rows with a label probability below this contribute too little to keep.
MIN_LABEL_WEIGHT = 1e-3
TRAINING_SCHEMA = StructType().add("features", VectorUDT()).add("good", DoubleType())


@dataclass(frozen=True)
class QualityModel:
    """Linear model parameters and the estimated accuracy of each labeller used in training."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    training_rows: int = 20_000,
    reg_param: float = 0.003,
    max_iter: int = 30,
) -> QualityModel:
    """Estimate labeller accuracies on all documents, then train the classifier on the soft labels.

    Training uses up to about ``training_rows`` distinct texts, sampled by text hash. If the sample
    is empty or has only one class, the model predicts the prior probability of the good class.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"Give 1 to {MAX_LABELLERS} labellers")
    spark = docs.sparkSession
    votes_udf = make_text_udf(
        spark, partial(_encode_vote_patterns, labellers=labellers), "binary"
    )
    pattern_counts = dict(
        docs.select(votes_udf("text").alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.frombuffer(b"".join(sorted(pattern_counts)), np.int8).reshape(
        -1, len(labellers)
    )
    counts = np.array([pattern_counts[votes] for votes in sorted(pattern_counts)])
    label_model = fit_label_model(patterns, counts)
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))

    def label_batches(batches):
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _build_training_batch(
                    Profile(batch["text"][chunk]), labellers, label_model
                )

    sample_df = docs.select("text").filter(
        seeded_uniform(0, "text") < training_rows / max(counts.sum(), 1)
    )
    weighted_labels = posexplode(array(1 - col("good"), "good")).alias(
        "label", "weight"
    )
    with staging_scope():
        train_df = stage(
            sample_df.distinct()
            .mapInArrow(label_batches, TRAINING_SCHEMA)
            .select("features", weighted_labels)
            .filter(col("weight") >= MIN_LABEL_WEIGHT)
        )
        class_counts = dict(train_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            prior_odds = label_model.good_share / (1 - label_model.good_share)
            return QualityModel(
                np.zeros(NUM_FEATURES), math.log(prior_odds), accuracies
            )
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            elasticNetParam=1.0,
            maxIter=max_iter,
        ).fit(train_df.coalesce(tasks_per_pass(spark, sum(class_counts.values()))))
    return QualityModel(
        classifier.coefficients.toArray(), classifier.intercept, accuracies
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column with the probability (0 to 1) that the whole text is good prose.

    Null, empty and blank texts score 0.
    """
    score_udf = make_text_udf(
        docs.sparkSession, partial(_predict_scores, model=model), "double"
    )
    return docs.withColumn("quality", score_udf("text"))


def _apply_labellers(profile: Profile, labellers: Mapping[str, Labeller]) -> np.ndarray:
    return np.column_stack(
        [labeller(profile) for labeller in labellers.values()]
    ).astype(np.int8)


def _encode_vote_patterns(
    texts: pa.Array, labellers: Mapping[str, Labeller]
) -> pa.Array:
    return pa.array(
        [votes.tobytes() for votes in _apply_labellers(Profile(texts), labellers)],
        pa.binary(),
    )


def _hash_features(profile: Profile) -> np.ndarray:
    """Return two hashed feature indices per word: one for the word and one for its shape."""
    shape_attrs = (
        profile.kinds,
        profile.last_kind,
        profile.ends_in_run,
        profile.hashes == profile.previous,
    )
    shape_hashes = mix64(
        np.column_stack(shape_attrs).view("<u4").ravel().astype(np.uint64)
    )
    buckets = profile.hashes & (WORD_BUCKETS - 1), WORD_BUCKETS + (
        shape_hashes & (SHAPE_BUCKETS - 1)
    )
    return np.stack(buckets).view(np.int64)


def _build_training_batch(
    profile: Profile, labellers: Mapping[str, Labeller], label_model: LabelModel
) -> pa.RecordBatch:
    num_texts = len(profile.counts)
    flat_idx, counts = np.unique(
        profile.text_of * NUM_FEATURES + _hash_features(profile), return_counts=True
    )
    text_idx, feature_idx = np.divmod(flat_idx, NUM_FEATURES)
    offsets = np.searchsorted(text_idx, np.arange(num_texts + 1))
    sparse_vectors = struct_array(
        type=np.zeros(num_texts, np.int8),
        size=np.full(num_texts, NUM_FEATURES, np.int32),
        indices=list_array(feature_idx.astype(np.int32), offsets),
        values=list_array(
            counts / (profile.counts[text_idx] + SMOOTHING_WORDS), offsets
        ),
    )
    soft_labels = label_model.posterior(_apply_labellers(profile, labellers))
    return pa.record_batch({"features": sparse_vectors, "good": soft_labels}).filter(
        profile.counts > 0
    )


def _predict_scores(texts: pa.Array, model: QualityModel) -> pa.Array:
    profile = Profile(texts)
    logits = model.bias + profile.share(
        model.weights[_hash_features(profile)].sum(axis=0)
    )
    return pa.array((profile.counts > 0) * (1 + np.tanh(logits / 2)) / 2)
