"""Tests for the predictive quality of the full-size models, trained once on the sample tables."""

import math

import pytest

from mailtide.functions.expressions_sql import TIMEZONE_OFFSET
from mailtide.plans import sending, targeting, targeting_sql, training, training_sql
from mailtide.streaming import scoring
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    query,
    collect_records,
    value,
)

LABEL_COLUMNS = {"open": "opened", "click": "clicked"}
PROBABILITY_FILTER = "open_probability > 0.1 AND click_probability > 0.02"


@pytest.fixture(scope="module", autouse=True)
def metrics(spark, sample_tables):
    rows = collect_records(training.train_response_models(spark, sample_tables))
    return {row["model"]: row for row in rows}


@pytest.fixture(scope="module")
def predictions(spark, sample_tables):
    return training.holdout_predictions(spark, sample_tables).toArrow()


@pytest.fixture(scope="module")
def best_hours(spark, sample_tables):
    return targeting.predict_optimal_time(spark, sample_tables).toArrow()


def compute_roc_auc(pdf, model):
    ranks = pdf[f"{model}_probability"].rank()
    is_positive = pdf[LABEL_COLUMNS[model]] == 1
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", LABEL_COLUMNS)
def test_models_beat_the_baseline(metrics, model):
    actual = metrics[model]
    assert actual["log_loss"] <= 0.9 * actual["baseline_log_loss"]
    assert actual["accuracy"] >= 1 - actual["positives"] / actual["total_rows"] - 0.02
    assert abs(actual["test_rows"] - actual["total_rows"] / 5) <= 2 * math.sqrt(
        actual["total_rows"]
    )


@pytest.mark.parametrize(("model", "label"), LABEL_COLUMNS.items())
def test_reloaded_models_reproduce_the_metrics(
    sample_tables, metrics, predictions, model, label
):
    metrics_sql = f"""
        WITH fitted AS (SELECT avg({label}) AS share FROM scored WHERE NOT is_test)
        SELECT '{model}' AS model, count(*) AS total_rows, sum({label})::BIGINT AS positives,
            count(*) FILTER (is_test) AS test_rows,
            avg((predicted_{model} = {label})::INT) FILTER (is_test) AS accuracy,
            avg(-ln(abs(1 - {label} - {model}_probability))) FILTER (is_test) AS log_loss,
            avg(-ln(abs(1 - {label} - share))) FILTER (is_test) AS baseline_log_loss
        FROM scored, fitted"""
    (expected,) = collect_records(query(sample_tables, metrics_sql, scored=predictions))
    assert metrics[model] == pytest.approx(expected)


def test_holdout_predictions_meet_auc_threshold(spark, sample_tables, predictions):
    split = training.train_test_split(spark, sample_tables)
    assert_same_rows(predictions.select(split.columns), split)
    holdout = predictions.to_pandas().query("is_test")
    assert min(compute_roc_auc(holdout, model) for model in LABEL_COLUMNS) >= 0.78


def test_unseen_event_predictions_meet_auc_threshold(spark, sample_tables):
    scored = training.score_new_events(spark, sample_tables).toArrow()
    columns = ["feed_seq", *LABEL_COLUMNS.values()]
    expected = query(sample_tables, training_sql.FEED_TRAINING_ROWS)
    assert_same_rows(scored.select(columns), expected.select(columns))
    assert (
        min(compute_roc_auc(scored.to_pandas(), model) for model in LABEL_COLUMNS)
        >= 0.76
    )


@pytest.mark.parametrize(("model", "label"), LABEL_COLUMNS.items())
def test_probabilities_are_calibrated(spark, sample_tables, predictions, model, label):
    deciles = (
        training.model_calibration(spark, sample_tables)
        .where(f"model = '{model}'")
        .toArrow()
    )
    expected_sql = f"""
        SELECT '{model}' AS model, decile, count(*) AS test_rows, sum({label})::BIGINT AS positives,
            avg({model}_probability) AS avg_probability, avg({label}) AS observed_share
        FROM (
            SELECT *, (10 * (row_number() OVER (ORDER BY {model}_probability, event_id) - 1)
                // count(*) OVER () + 1)::INTEGER AS decile
            FROM scored WHERE is_test
        ) GROUP BY decile"""
    assert_same_rows(deciles, query(sample_tables, expected_sql, scored=predictions))
    by_decile = deciles.to_pandas().set_index("decile")
    assert (by_decile.avg_probability - by_decile.observed_share).abs().mean() <= 0.05
    assert by_decile.positives[10] >= by_decile.positives.sum() / 4


def test_best_hours_are_close_to_observed_open_hours(sample_tables, best_hours):
    keys = ["draft_id", "recipient_id"]
    audience = query(sample_tables, targeting_sql.AUDIENCE)
    assert_same_rows(best_hours.select(keys), audience.select(keys))
    hit_rate_sql = """
        SELECT avg((abs(hour(event_time) - optimal_hour) NOT BETWEEN 3 AND 21)::INT)
        FROM planned JOIN email_events USING (recipient_id) WHERE event_type = 'open'"""
    assert value(sample_tables, hit_rate_sql, planned=best_hours) >= 0.42


def test_open_probabilities_correlate_with_recipient_open_rates(
    sample_tables, best_hours
):
    correlation_sql = f"""
        SELECT corr(open_probability, share) FROM planned JOIN (
            SELECT recipient_id, avg(opened) AS share
            FROM ({training_sql.TRAINING_ROWS}) JOIN email_events USING (event_id)
            GROUP BY 1 HAVING count(*) >= 10
        ) USING (recipient_id)"""
    assert value(sample_tables, correlation_sql, planned=best_hours) >= 0.5


@pytest.mark.parametrize("job", [sending.send_campaign, scoring.stream_send_decisions])
def test_send_decisions_apply_thresholds_at_best_hours(
    spark, sample_tables, best_hours, job
):
    decisions_sql = f"""
        SELECT *, {PROBABILITY_FILTER} AS sent, if(sent, NULL, 'Low engagement probability') AS reason
        FROM planned"""
    expected = query(sample_tables, decisions_sql, planned=best_hours)
    assert_same_rows(job(spark, sample_tables).select(expected.schema.names), expected)


def test_response_curves_correlate_with_hourly_open_rates_per_timezone(
    spark, sample_tables
):
    curves = targeting.hourly_response_curves(spark, sample_tables).toArrow()
    valid_curves_sql = """
        SELECT draft_id, timezone_offset, recipients FROM curves GROUP BY ALL
        HAVING count(DISTINCT hour_of_day) = 24
            AND list(hour_of_day) FILTER (is_best)
                = [first(hour_of_day ORDER BY -score, hour_of_day)]
            AND max(abs(0.7 * avg_open_probability + 0.3 * avg_click_probability - score)) < 1e-12
    """
    audiences_sql = f"""
        SELECT draft_id, {TIMEZONE_OFFSET} AS timezone_offset, count(*) AS recipients
        FROM ({targeting_sql.AUDIENCE}) JOIN recipients USING (recipient_id) GROUP BY ALL"""
    assert_same_rows(
        query(sample_tables, valid_curves_sql, curves=curves),
        query(sample_tables, audiences_sql),
    )
    correlation_sql = f"""
        SELECT avg(fit) FROM (
            SELECT corr(avg_open_probability, share) AS fit FROM curves JOIN (
                SELECT timezone_offset, hour_of_day, avg(opened) AS share
                FROM ({training_sql.TRAINING_ROWS}) GROUP BY ALL
            ) USING (timezone_offset, hour_of_day)
            WHERE recipients >= 300 GROUP BY draft_id, timezone_offset
        )"""
    assert value(sample_tables, correlation_sql, curves=curves) >= 0.35


def test_send_thresholds_select_emails_with_higher_open_rate(spark, sample_tables):
    backtest = targeting.send_gate_backtest(spark, sample_tables).toArrow()
    outcomes_sql = """
        SELECT recipient_id, campaign_id, bool_or(event_type = 'open') AS opened,
            bool_or(event_type = 'click') AS clicked
        FROM event_feed JOIN recipients USING (recipient_id) JOIN campaigns USING (campaign_id)
        GROUP BY ALL HAVING bool_or(event_type = 'sent')"""
    expected = query(sample_tables, outcomes_sql)
    assert_same_rows(backtest.select(expected.schema.names), expected)
    pdf = backtest.to_pandas()
    assert (pdf.would_send == pdf.eval(PROBABILITY_FILTER.lower())).all()
    assert 0.1 <= pdf.would_send.mean() <= 0.9
    open_rates = pdf.groupby("would_send").opened.mean()
    assert open_rates[True] >= 2 * open_rates[False]


def test_forecasts_distinguish_engaged_from_inactive_segments(
    spark, sample_tables, best_hours
):
    forecast = targeting.draft_segment_forecast(spark, sample_tables)
    assert "NestedLoop" not in get_physical_plan(forecast)
    forecast = forecast.toArrow()
    target_segments_sql = f"""
        SELECT draft_id, segment, count(*) AS total_recipients,
            count(*) FILTER (sent) AS emails_sent, avg(p) AS avg_open_probability,
            sum(if(sent, 1 - p, 0)) AS expected_no_response,
            sum(if(sent, p * (1 - q), 0)) AS expected_open_only,
            sum(if(sent, p * q, 0)) AS expected_clicks
        FROM (SELECT *, open_probability AS p, click_probability AS q, {PROBABILITY_FILTER} AS sent FROM planned)
        JOIN recipients USING (recipient_id) WHERE segment IS NOT NULL GROUP BY ALL"""
    expected = query(sample_tables, target_segments_sql, planned=best_hours)
    actual = forecast.join(expected, ["draft_id", "segment"], join_type="left semi")
    assert_same_rows(actual, expected)
    means = (
        forecast.to_pandas()
        .pivot(index="draft_id", columns="segment")
        .avg_open_probability
    )
    assert len(means) == value(sample_tables, "SELECT count(*) FROM campaign_drafts")
    assert (means.segment_0 - means.segment_3).min(skipna=False) >= 0.1


def test_default_features_are_no_worse_than_configured_subset(spark, sample_tables):
    results = (
        training.train_with_configured_features(spark, sample_tables)
        .toArrow()
        .to_pandas()
    )
    assert results.test_rows.nunique() == 1
    assert (results.log_loss <= 0.93 * results.baseline_log_loss).all()
    by_set = results.pivot(index="model", columns="feature_set")
    assert by_set.feature_count.to_dict("list") == {
        "configured": [4, 4],
        "default": [11, 11],
    }
    assert (
        by_set.baseline_log_loss.default == by_set.baseline_log_loss.configured
    ).all()
    assert (by_set.log_loss.default <= 1.01 * by_set.log_loss.configured).all()


def test_per_mail_forecasts_beat_the_mean_baseline(spark, sample_tables):
    forecast = (
        training.forecast_campaign_responses(spark, sample_tables).toArrow().to_pandas()
    )
    for name, label in LABEL_COLUMNS.items():
        error, baseline_error = (
            (forecast[f"{prefix}_{name}s"] - forecast[f"{label}_mails"]).abs().sum()
            for prefix in ("expected", "baseline")
        )
        assert error <= 0.85 * baseline_error
