import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from mailtide.llm import jobs
from mailtide.llm.mixing import (
    MixtureConfig,
    mix_sources,
    poisson_quantiles,
    compute_source_rates,
)
from tests.llm.support import configured
from tests.support import (
    make_dataframe,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def docs(spark):
    source = when(col("id") % 10 < 7, "web").when(col("id") % 10 < 9, "books")
    return spark.range(20_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


@pytest.mark.parametrize("mean", [0, 0.01, 1, 7.5, 60])
def test_poisson_quantiles_match_reference_inverse_cdf(mean):
    def inverse_cdf(probability):
        count, pmf = 0, math.exp(-mean)
        while (probability := probability - pmf) >= 0:
            count += 1
            pmf *= mean / count
        return count

    draws = np.random.default_rng(0).random(2000)
    assert poisson_quantiles(draws, mean).tolist() == list(map(inverse_cdf, draws))


def test_large_means_do_not_underflow():
    counts = poisson_quantiles(np.arange(0.5, 10_000) / 10_000, 1e7)
    assert (counts.mean(), counts.var()) == pytest.approx((1e7, 1e7), rel=0.01)


def test_source_proportions_match_weights_and_counts_are_poisson(docs):
    rows = collect_records(
        mix_sources(docs, MixtureConfig({"web": 2, "books": 5, None: 3, "absent": 9}))
    )
    expected = {"web": 4000, "books": 10_000, None: 6000}
    assert Counter(row["source"] for row in rows) == pytest.approx(expected, rel=0.05)
    copy_counts = Counter(row["doc_id"] for row in rows if row["source"] == "books")
    counts = np.array([*copy_counts.values(), *[0] * (4000 - len(copy_counts))])
    assert (counts.mean(), counts.var()) == pytest.approx((2.5, 2.5), rel=0.08)
    assert len({(row["doc_id"], row["copy"]) for row in rows}) == len(rows)


def test_global_shuffle_is_random_and_independent_of_physical_plan(
    spark, docs, monkeypatch
):
    rows = collect_records(mix_sources(docs))
    shuffle_keys = [row["shuffle_key"] for row in rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert abs(np.corrcoef(shuffle_keys, [row["doc_id"] for row in rows])[0, 1]) < 0.03
    assert collect_records(mix_sources(docs, MixtureConfig(seed=1))) != rows

    monkeypatch.setattr("mailtide.llm.mixing.MAX_BROADCAST_BYTES", 0)
    with configured(spark, autoBroadcastJoinThreshold=-1, shuffle_partitions=19):
        shuffled_df = mix_sources(docs.repartition(5))
        assert collect_records(
            shuffled_df
        ) == rows and "Broadcast" not in get_physical_plan(shuffled_df)


def test_source_sizes_can_be_measured_in_tokens(spark):
    rows = [(1, "", "a", 300), (2, "", "b", 100), (3, "", "b", None), (4, "", "c", -5)]
    config = MixtureConfig({"a": 1, "b": 1, "c": 1}, epochs=3, size_column="tokens")
    rates = compute_source_rates(
        make_dataframe(spark, f"{SCHEMA}, tokens int", rows), config
    )
    assert collect_sorted_tuples(rates) == [
        ("a", 300, 0.5, 2),
        ("b", 100, 0.5, 6),
        ("c", 0, 0, 0),
    ]


def test_upsamples_single_document_over_many_epochs(spark):
    result = mix_sources(
        make_dataframe(spark, SCHEMA, [(1, "x", "a")]), MixtureConfig(epochs=5000)
    )
    copy_indices = sorted(row["copy"] for row in collect_records(result))
    assert (
        copy_indices == list(range(len(copy_indices)))
        and abs(len(copy_indices) - 5000) < 400
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "long " * 100_000, "a"),
        *[(3, "x", "b")] * 2,
    ]
    extra_columns = ("copy", "repeat_rate", "_draw", "_source", "size")
    docs = make_dataframe(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    mixed_rows = collect_records(mix_sources(docs, MixtureConfig(epochs=20)))
    copy_counts = Counter(
        (row["doc_id"], row["text"], row["source"]) for row in mixed_rows
    )
    assert copy_counts.keys() == set(rows)
    for row in mixed_rows:
        key = row["doc_id"], row["text"], row["source"]
        assert copy_counts[key] == row["n_copies"] * rows.count(key)
        assert row["_draw"] == row["_source"] == row["size"] == "mine" != row["copy"]


def test_handles_empty_input_and_non_positive_weights(docs):
    assert collect_records(mix_sources(docs.limit(0))) == []
    assert collect_records(mix_sources(docs, MixtureConfig({"web": 0}))) == []
    with pytest.raises(ValueError):
        MixtureConfig({"web": -1})


def test_job_samples_approximately_one_epoch(spark, sample_tables):
    input_count = jobs.read_table(spark, sample_tables, "documents").count()
    assert jobs.source_mixture(spark, sample_tables).count() == pytest.approx(
        input_count, rel=0.12
    )
