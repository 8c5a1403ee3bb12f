"""Select each mail's send hour, apply send thresholds and summarise the resulting plan.

A *plan* has one row per mail, with ``optimal_hour``, ``open_probability``, ``click_probability``,
``sent`` and ``reason``. If a row represents several recipients, ``members`` holds their count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    element_at,
    get,
    greatest,
    inline,
    lit,
    nanvl,
    pmod,
    row_number,
    try_divide,
    when,
    zip_with,
)

from mailtide.functions.columns import typed_literal
from mailtide.functions.numbers import combined_score, exceeds_threshold
from mailtide.operators.features import DRAFT_FEATURES
from mailtide.settings import DEFAULTS, SendPolicy

# Takes mail features and candidate hours, and adds the open_by_hour and click_by_hour arrays with
# one probability per hour. See ResponseModels.predict_by_hour for an implementation.
Scorer = Callable[[DataFrame, Sequence[int]], DataFrame]
# Returns the open and click probabilities for an hour as expressions over the other feature columns.
ScoringRule = Callable[[Column], tuple[Column, Column]]

CURVE_COLUMNS = ("open_by_hour", "click_by_hour")
PROBABILITY_COLUMNS = ("open_probability", "click_probability")
REJECTION_REASON = "Low engagement probability"


def explode_candidate_hours(
    mails: DataFrame, scorer: Scorer | None, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Explode each mail into one row per allowed ``hour_of_day``, with both probabilities.

    ``scorer`` may be ``None`` if the input already has the ``CURVE_COLUMNS``.
    """
    hourly_probabilities = arrays_zip(
        typed_literal(policy.hours, "array<int>"), *CURVE_COLUMNS
    )
    scored_df = scorer(mails, policy.hours) if scorer else mails
    return scored_df.select(
        *mails.columns,
        inline(hourly_probabilities).alias("hour_of_day", *PROBABILITY_COLUMNS),
    )


def select_best_hour(
    mails: DataFrame, scorer: Scorer, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Replace each mail's features with its top-scoring hour and that hour's probabilities.

    Hours are compared within the row, which avoids an explode and a shuffle. Ties go to the
    earliest hour, and hours with a null or NaN score are never selected.
    """
    hours = sorted(policy.hours)
    scores = zip_with(
        *CURVE_COLUMNS,
        lambda p_open, p_click: nanvl(
            combined_score(p_open, p_click, policy), lit(None)
        ),
    )
    hourly_arrays = (typed_literal(hours, "array<int>"), *CURVE_COLUMNS)
    return (
        scorer(mails, hours)
        .withColumn("_scores", scores)
        .withColumn(
            "_best", array_position("_scores", array_max("_scores")).cast("int")
        )
        .select(
            *(name for name in mails.columns if name not in DRAFT_FEATURES),
            *(
                element_at(array, col("_best")).alias(name)
                for name, array in zip(
                    ("optimal_hour", *PROBABILITY_COLUMNS), hourly_arrays
                )
            ),
        )
    )


def make_rule_scorer(rule: ScoringRule) -> Scorer:
    """Create a scorer that applies a rule instead of trained models.

    The rule is unrolled per hour because Spark interprets higher-order function lambdas instead
    of generating code for them.
    """

    def score(mails: DataFrame, hours: Sequence[int]) -> DataFrame:
        curves = zip(*(rule(lit(hour)) for hour in hours))
        arrays = (
            F.array(*(value.cast("double") for value in curve)) for curve in curves
        )
        return mails.withColumns(dict(zip(CURVE_COLUMNS, arrays)))

    return score


def local_morning_rule(hour: Column) -> tuple[Column, Column]:
    """Estimate open and click probabilities with a cold-start heuristic peaking at 9:30 local time.

    The open probability rises with the engagement score. The click probability scales it by the
    recipient's smoothed click-to-open rate.
    """
    engagement, opens, clicks = (
        greatest(col(name).cast("double"), lit(0.0))
        for name in ("user_engagement_score", "previous_opens", "previous_clicks")
    )
    local_hour = pmod(hour + col("timezone_offset"), lit(24))
    open_probability = (0.02 + 0.5 * engagement) / (1 + F.abs(local_hour - 9.5) / 6)
    return open_probability, open_probability * (clicks + 1) / (opens + 2) / 4


def exceeds_thresholds(min_open: Column | float, min_click: Column | float) -> Column:
    """Check whether both probabilities strictly exceed their thresholds. Never evaluates to null."""
    return exceeds_threshold("open_probability", min_open) & exceeds_threshold(
        "click_probability", min_click
    )


def apply_send_thresholds(
    scored_df: DataFrame, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Add the ``sent`` flag. Rejected mails stay in the plan with a ``reason``."""
    flagged_df = scored_df.withColumn(
        "sent", exceeds_thresholds(policy.min_open, policy.min_click)
    )
    return flagged_df.withColumn("reason", when(~col("sent"), REJECTION_REASON))


def plan_sends(
    mails: DataFrame, scorer: Scorer, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Build a plan by selecting each mail's best hour and applying the send thresholds."""
    return apply_send_thresholds(select_best_hour(mails, scorer, policy), policy)


def summarize_sends(plan: DataFrame, by: Sequence[str] = ("draft_id",)) -> DataFrame:
    """Aggregate audience, sent and filtered counts, and sent mails' mean probabilities, per group."""
    members = _member_count(plan)
    is_sent = col("sent")
    sent_count = F.sum(when(is_sent, members).otherwise(0))
    return plan.groupBy(*by).agg(
        F.sum(members).alias("total_recipients"),
        sent_count.alias("emails_sent"),
        (F.sum(members) - sent_count).alias("filtered_out"),
        *(
            try_divide(F.sum(when(is_sent, members * col(name))), sent_count).alias(
                f"avg_{name}"
            )
            for name in PROBABILITY_COLUMNS
        ),
    )


def compute_expected_responses(plan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the expected no-response, open-only and click counts of sent mails per group.

    The click probability is treated as conditional on an open, so the three counts sum to
    ``emails_sent``. ``avg_open_probability`` covers the whole audience, including rejected mails.
    """
    members, (p_open, p_click) = _member_count(plan), map(col, PROBABILITY_COLUMNS)

    def sum_over_sent(value: Column | int) -> Column:
        return F.sum(when(col("sent"), members * value).otherwise(0))

    return plan.groupBy(*by).agg(
        F.sum(members).alias("total_recipients"),
        sum_over_sent(1).alias("emails_sent"),
        (F.sum(members * p_open) / F.sum(members)).alias("avg_open_probability"),
        sum_over_sent(1 - p_open).alias("expected_no_response"),
        sum_over_sent(p_open * (1 - p_click)).alias("expected_open_only"),
        sum_over_sent(p_open * p_click).alias("expected_clicks"),
    )


def sweep_thresholds(
    plan: DataFrame, open_thresholds: Sequence[float], click_thresholds: Sequence[float]
) -> DataFrame:
    """Compute each draft's send volume for every threshold pair in one pass over the plan."""
    grid = [
        {"min_open": min_open, "min_click": min_click}
        for min_open, min_click in product(open_thresholds, click_thresholds)
    ]
    thresholds = typed_literal(
        grid, "array<struct<min_open: double, min_click: double>>"
    )
    members = _member_count(plan)
    is_sent = exceeds_thresholds(col("min_open"), col("min_click"))
    return (
        plan.select("*", inline(thresholds))
        .groupBy("draft_id", "min_open", "min_click")
        .agg(
            F.sum(members).alias("total_recipients"),
            F.sum(when(is_sent, members).otherwise(0)).alias("emails_sent"),
        )
    )


def compute_response_curves(
    mails: DataFrame, scorer: Scorer, policy: SendPolicy = DEFAULTS.policy
) -> DataFrame:
    """Compute mean probabilities per draft, time zone and hour, and flag each zone's best hour.

    Curves are averaged element-wise first, so only the aggregated rows are exploded by hour.
    """

    def average_curve(curve: str) -> Column:
        return F.array(
            *(avg(get(curve, index)) for index in range(len(policy.hours)))
        ).alias(curve)

    group_keys = ("draft_id", "timezone_offset")
    by_zone = scorer(mails, policy.hours).groupBy(*group_keys)
    zone_averages = by_zone.agg(
        count("*").alias("recipients"), *map(average_curve, CURVE_COLUMNS)
    )
    avg_columns = (col(name).alias(f"avg_{name}") for name in PROBABILITY_COLUMNS)
    curves = explode_candidate_hours(zone_averages, None, policy).select(
        *group_keys, "hour_of_day", "recipients", *avg_columns
    )
    score = combined_score("avg_open_probability", "avg_click_probability", policy)
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("score"), "hour_of_day")
    is_best = row_number().over(rank_window) == 1
    return curves.withColumn("score", score).withColumn("is_best", is_best)


def _member_count(plan: DataFrame) -> Column:
    return col("members") if "members" in plan.columns else lit(1)
