"""Tests for joining events to campaign and recipient tables too large to broadcast as stored."""

import re

import pytest

from mailtide.operators.features import training_rows
from mailtide.operators.joins import skew_aware_join
from mailtide.sources.scratch import stage
from mailtide.sources.tables import RECIPIENTS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def small_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_long_campaign_bodies_do_not_cause_event_shuffle(spark, small_broadcasts):
    # Use hex digests for the synthetic bodies because they compress poorly.
    body = "array_join(transform(sequence(1, 200), n -> md5(string(id * 200 + n))), '') AS body"
    campaigns = spark.range(0, 100, 1, 1).selectExpr(
        "id AS campaign_id", "'Hi' AS subject", body
    )
    events = spark.range(5000).selectExpr(
        "id AS event_id",
        "id % 100 AS campaign_id",
        "id % 10 AS recipient_id",
        "'sent' AS event_type",
        "TIMESTAMP_NTZ '2024-01-01' AS event_time",
    )
    recipients = RECIPIENTS.fill_out(spark.range(10).toDF("recipient_id"))
    training_df = training_rows(events, stage(campaigns), recipients)
    assert not re.search(r"\bExchange ", get_physical_plan(training_df))
    assert training_df.filter("body_length = 6400").count() == 5000


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_uses_hash_join_only_for_small_lookup_partitions(
    spark, without_broadcast, monkeypatch, how
):
    rows_per_task = 3000 // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr("mailtide.operators.joins.ROWS_PER_TASK", rows_per_task)
    facts = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )
    lookup = spark.range(5, 700).selectExpr("id % 600 AS key", "id AS value")
    joined = skew_aware_join(facts, lookup, "key", how, spread_by="id")
    assert "ShuffledHashJoin" in get_physical_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "key", how))

    monkeypatch.setattr("mailtide.operators.joins.HASHED_BYTES_PER_TASK", 1)
    sort_merge_joined = skew_aware_join(facts, lookup, "key", how, spread_by="id")
    assert "SortMergeJoin" in get_physical_plan(sort_merge_joined)
