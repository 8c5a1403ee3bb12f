"""Evaluate the response models on held-out test data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    when,
)

from mailtide.operators.models import DECISION_THRESHOLD, MODEL_LABELS, ResponseModels
from mailtide.operators.ranking import add_row_numbers
from mailtide.sources.scratch import stage

# Keeps log loss finite when a prediction of exactly 0 or 1 is wrong.
MIN_LIKELIHOOD = 1e-15


def compute_model_metrics(models: ResponseModels, split_df: DataFrame) -> DataFrame:
    """Compute each model's row counts, and its accuracy and log loss on the ``is_test`` rows.

    ``baseline_log_loss`` is the loss of always predicting the training set's positive rate. With
    imbalanced labels, accuracy alone can't tell a useful model from an always-negative one.
    """
    label = col("label")
    probability = col("probability")
    is_test = col("is_test")
    row_count = col("count")

    def positive_rate(condition: Column) -> Column:
        weight = when(condition & label.isNotNull(), row_count)
        return F.sum(label * weight) / F.sum(weight)

    label_counts = split_df.groupBy("is_test", *MODEL_LABELS.values()).count()
    counts = (
        _unpivot_by_model(label_counts, "is_test", "count")
        .groupBy("model")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(label * row_count).alias("positives"),
            F.sum(when(is_test, row_count).otherwise(0)).alias("test_rows"),
            positive_rate(~is_test).alias("fitted_share"),
            positive_rate(is_test).alias("test_share"),
        )
    )
    is_correct = (probability > DECISION_THRESHOLD).cast("int") == label
    test_metrics = (
        _unpivot_by_model(models.predict_probabilities(split_df.filter("is_test")))
        .groupBy("model")
        .agg(
            avg(is_correct.cast("double")).alias("accuracy"),
            avg(_log_loss(label, probability)).alias("log_loss"),
        )
    )
    return counts.join(test_metrics, "model", "left").select(
        "model",
        "total_rows",
        "positives",
        "test_rows",
        "accuracy",
        "log_loss",
        _log_loss(col("test_share"), col("fitted_share")).alias("baseline_log_loss"),
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compute the mean prediction and observed positive rate per model and probability decile.

    Deciles are exact: rows are ordered by probability, then ``event_id``, in a distributed sort.
    """
    predictions = stage(_unpivot_by_model(scored, "event_id"))
    rows_per_model = max(predictions.count() // len(MODEL_LABELS), 1)
    ordered = add_row_numbers(
        predictions, "position", after=-1, order_by=["model", "probability", "event_id"]
    )
    decile_index = call_function(
        "div", col("position") % rows_per_model * 10, lit(rows_per_model)
    )
    return ordered.groupBy("model", (decile_index + 1).cast("int").alias("decile")).agg(
        count("*").alias("test_rows"),
        F.sum("label").alias("positives"),
        _clamped_mean("probability").alias("avg_probability"),
        avg("label").alias("observed_share"),
    )


def _unpivot_by_model(df: DataFrame, *keep: str) -> DataFrame:
    """Unpivot to one row per input row and ``model``, with ``label`` and any ``probability``."""
    input_cols = df.columns
    model_structs = []
    for model, label in MODEL_LABELS.items():
        fields = [lit(model).alias("model"), col(label).alias("label")]
        if f"{model}_probability" in input_cols:
            fields.append(col(f"{model}_probability").alias("probability"))
        model_structs.append(struct(*fields))
    return df.select(*keep, inline(array(*model_structs)))


def _log_loss(positive_rate: Column, probability: Column) -> Column:
    def neg_log(likelihood: Column) -> Column:
        return -log(greatest(likelihood, lit(MIN_LIKELIHOOD)))

    return positive_rate * neg_log(probability) + (1 - positive_rate) * neg_log(
        1 - probability
    )


def _clamped_mean(col_name: str) -> Column:
    """Clamp the mean to [min, max] so decile means stay monotonic despite floating-point error."""
    return greatest(F.min(col_name), least(avg(col_name), F.max(col_name)))
