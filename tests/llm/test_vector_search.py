import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from mailtide.llm import jobs, jobs_sql
from mailtide.llm.mtree import MTree
from mailtide.llm.vector_search import quantise, top_inner_products
from tests.support import (
    assert_same_rows,
    query,
    collect_records,
    collect_sorted_tuples,
)


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        candidates = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        )


def clustered(rng):
    centres = rng.integers(-200, 200, (40, 16))
    return np.repeat(centres, 75, axis=0) + rng.integers(-3, 3, (3000, 16))


@pytest.mark.parametrize(
    "make",
    [
        clustered,
        lambda rng: rng.integers(-1, 2, (1500, 3)),
        lambda rng: rng.integers(-99, 99, (1100, 40))
        * rng.integers(0, 10**5, (1100, 1)),
        lambda rng: np.zeros((70, 2), int),
        lambda rng: rng.integers(-9, 9, (3, 4)),
    ],
)
def test_mtree_search_matches_brute_force(make):
    vectors = make(np.random.default_rng(0))
    query_ids = np.arange(0, len(vectors), 37)
    hits = MTree(np.arange(len(vectors)), vectors).search(
        query_ids, vectors[query_ids], 5
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, 5)
    ]
    assert list(zip(query_ids[hits.query], hits.row, hits.score)) == expected


def test_mtree_prunes_most_comparisons_on_clustered_vectors():
    vectors = clustered(np.random.default_rng(0))
    tree = MTree(np.arange(len(vectors)), vectors)
    tree.search(None, vectors[::30], 5)
    assert tree.computed < 0.25 * len(vectors) * len(vectors[::30])


def test_handles_multiple_blocks_and_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(1).integers(-5, 5, (600, 6))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    result = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=3, block_rows=200
    )
    assert collect_sorted_tuples(result) == list(
        brute_force_top_k(vectors, range(0, 600, 2), 3)
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (3, [0.0, 1.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
        (8, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, rows, "float").withColumns(
        {
            "embedding": quantise(col("embedding"), 256),
            "cell": lit("x"),
            "score": lit("x"),
        }
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors_df.filter("vec_id IN (0, 4, 5)"), vectors_df)
    ) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
        (0, 4, 3, -256),
    ]


def test_handles_floating_point_embeddings_and_empty_input(spark):
    single_row_df = table(spark, [(1, [0.5, 0.25])], "double")
    assert collect_sorted_tuples(
        top_inner_products(single_row_df, single_row_df, skip_own_id=False)
    ) == [(1, 1, 1, 0.3125)]
    assert (
        collect_records(top_inner_products(single_row_df, single_row_df.limit(0))) == []
    )
    assert (
        collect_records(
            top_inner_products(single_row_df.limit(0), single_row_df.limit(0))
        )
        == []
    )


def test_job_matches_sql(spark, sample_tables):
    expected = query(sample_tables, jobs_sql.NEAREST_VECTORS_SQL)
    assert_same_rows(jobs.nearest_vectors(spark, sample_tables), expected)
