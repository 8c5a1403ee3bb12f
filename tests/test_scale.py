"""Scalability tests for large, skewed tables: key salting, distributed row numbering and query plans."""

import re

import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from mailtide.operators import engagement, journeys
from mailtide.operators.features import training_rows
from mailtide.operators.joins import skew_aware_join, prefilter_by_batch_keys
from mailtide.operators.ranking import add_row_numbers
from mailtide.plans import reports, targeting, training
from tests.support import assert_same_rows, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_facts(spark):
    """Build a fact table where a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


def make_lookup_table(spark):
    """Build a lookup table with some keys missing, two rows per key and a narrower join key type."""
    return spark.range(1600).selectExpr("int(id div 2) AS key", "id AS detail")


def get_largest_partition_share(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_are_salted_without_changing_join_result(
    spark, without_broadcast, uncoalesced, how
):
    facts = make_skewed_facts(spark)
    unsalted = facts.join(make_lookup_table(spark), "key", how)
    salted = skew_aware_join(
        facts, make_lookup_table(spark), "key", how, spread_by="id"
    )
    assert_same_rows(salted, unsalted)
    assert get_largest_partition_share(unsalted, spark_partition_id()) > 0.4
    assert get_largest_partition_share(salted, spark_partition_id()) < 0.25


def test_small_lookup_is_broadcast_without_salting(spark):
    joined = skew_aware_join(
        make_skewed_facts(spark), make_lookup_table(spark), "key", spread_by="id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert "_piece" not in get_physical_plan(joined)


def test_prefilter_by_small_batch_does_not_shuffle(spark):
    stored = spark.range(5_000_000)
    batch = spark.range(4_999_998, 5_000_003)
    filtered = prefilter_by_batch_keys(stored, batch, "id")
    assert not re.search(r"\bExchange ", get_physical_plan(filtered))
    assert filtered.count() == 2
    assert prefilter_by_batch_keys(stored, stored, "id") is stored


def test_row_numbers_are_ordered_across_partitions(spark, uncoalesced):
    numbered = add_row_numbers(
        make_skewed_facts(spark), "number", after=2**40, order_by=["key", "id"]
    )
    row_numbers = numbered.orderBy("key", "id").toArrow()["number"].to_pylist()
    assert row_numbers == list(range(2**40 + 1, 2**40 + NUM_ROWS + 1))
    assert get_largest_partition_share(numbered, input_file_name()) < 0.25


def test_row_numbers_handle_duplicate_rows_and_empty_partitions(spark):
    duplicates = (
        spark.range(0, 100, numPartitions=10).filter("id % 50 > 24").select(lit("same"))
    )
    assert sorted(add_row_numbers(duplicates, "n").toArrow()["n"].to_pylist()) == list(
        range(1, 51)
    )


def test_scoring_does_not_shuffle(spark, small_tables, lasting):
    plan = get_physical_plan(
        targeting.predict_optimal_time(spark, small_tables, lasting)
    )
    assert not re.search(r"\bExchange ", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (training.prepare_training_data, 0),
        (targeting.select_audience, 0),
        (targeting.custom_scorer_send_plan, 0),
        (reports.hourly_engagement, 1),
        (reports.local_time_engagement, 1),
        (reports.approx_segment_reach, 1),
    ],
)
def test_jobs_have_expected_shuffle_count(spark, small_tables, job, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(job(spark, small_tables))))
        == shuffles
    )


def test_training_data_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, capsys
):
    training.prepare_training_data(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "In(event_type, [click,open,sent])" in plan
    assert not re.search("user_agent|ip_address|signup_date|campaign_name", plan)


def make_email_events(spark, num_rows):
    """Generate synthetic sends, opens and clicks, with a fifth on one (recipient, campaign) pair."""
    return spark.range(num_rows).selectExpr(
        "id AS event_id",
        "if(id % 5 = 0, 0, id div 4 % 500) AS recipient_id",
        "if(id % 5 = 0, 0, id div 2000) AS campaign_id",
        "array('sent', 'open', 'click', 'open')[id % 4] AS event_type",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS event_time",
    )


def make_recipients(spark):
    """Build a recipients table with some IDs duplicated and others missing."""
    return spark.range(500).selectExpr(
        "id % 450 AS recipient_id", "string(id % 3) AS segment"
    )


def assert_recipient_partitions_scale_with_events(spark, monkeypatch, build_report):
    expected = build_report(make_email_events(spark, NUM_ROWS)).toArrow()
    num_tasks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setattr(
        "mailtide.operators.joins.ROWS_PER_TASK", NUM_ROWS // num_tasks, raising=False
    )
    assert_same_rows(build_report(make_email_events(spark, NUM_ROWS)), expected)
    for scale_factor in (1, 4):
        plan = get_physical_plan(
            build_report(make_email_events(spark, scale_factor * NUM_ROWS))
        )
        partition_counts = re.findall(
            r"hashpartitioning\(recipient_id.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
        assert (
            partition_counts
            and min(map(int, partition_counts)) >= 0.75 * scale_factor * num_tasks
        )


def test_open_delay_partitions_scale_with_event_count(
    spark, without_broadcast, monkeypatch
):
    def build_report(events):
        return journeys.estimate_open_delay_quantiles(events, make_recipients(spark))

    assert_recipient_partitions_scale_with_events(spark, monkeypatch, build_report)


def test_campaign_segment_partitions_scale_with_event_count(
    spark, without_broadcast, monkeypatch
):
    def build_report(events):
        campaigns = spark.range(12).selectExpr(
            "id AS campaign_id", "'1' AS target_segment"
        )
        return engagement.compute_campaign_segment_engagement(
            events, campaigns, make_recipients(spark)
        )

    assert_recipient_partitions_scale_with_events(spark, monkeypatch, build_report)
