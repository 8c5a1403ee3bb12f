import hashlib

import pytest
from pyspark.sql.functions import col, length, lit, when, xxhash64

from mailtide.llm import jobs, jobs_sql
from mailtide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    salt_count,
)
from tests.llm.support import make_documents, uses_python_udf
from tests.support import (
    assert_same_rows,
    query,
    collect_records,
    collect_sorted_tuples,
)

LONG_TEXT = "many words " * 100_000
EDGE_CASE_ROWS = [
    (3, "a b"),
    (1, "a \t\r\n\x0b\x0cb"),
    (None, "a\nb"),
    (2, " a b"),
    (4, "a b"),
    (5, None),
    (6, ""),
    (7, "twice"),
    (7, "twice"),
    (7, "same id"),
    (None, "no id"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "!"),
]


def test_handles_edge_cases(spark):
    result = find_exact_duplicates(make_documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_tuples(result.drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 2, 1, True),
        (3, 1, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]
    assert (
        result.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


@pytest.mark.parametrize("digest", [xxhash64, lambda text: length(text) % 2])
def test_handles_skewed_keys_and_hash_collisions(spark, digest):
    text_col = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 10).cast("string")
    )
    docs = (
        spark.range(0, 3000, numPartitions=16)
        .select("id", text_col)
        .toDF("doc_id", "text")
    )
    ids_by_text = {}
    for doc_id, text in collect_sorted_tuples(docs):
        ids_by_text.setdefault(text, []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    result = find_exact_duplicates(docs, digest=digest, rows_per_salt=300)
    assert collect_sorted_tuples(result.drop("text_sha256")) == sorted(expected)


def test_drop_duplicates_preserves_columns_despite_name_collisions(spark):
    extra_columns = ("digest", "kept", "row_id", "_row_id", "_repeat", "content", "a.b")
    docs = make_documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = set(EDGE_CASE_ROWS) - {(3, "a b"), (None, "a\nb"), (6, "")}
    assert sorted(collect_sorted_tuples(deduped_df), key=repr) == sorted(
        (r + ("mine",) * 7 for r in expected), key=repr
    )


def test_handles_empty_input(spark):
    assert collect_records(find_exact_duplicates(make_documents(spark, []))) == []


def test_job_matches_sql_and_avoids_python_udfs(spark, sample_tables):
    result = jobs.exact_copies(spark, sample_tables)
    assert_same_rows(result, query(sample_tables, jobs_sql.EXACT_COPIES_SQL))
    assert not uses_python_udf(result)


def test_salt_count_and_rows_per_salt_grow_sublinearly(spark):
    salt_counts = [
        salt_count(lit(n_duplicates), 1000, tasks=200)
        for n_duplicates in (2500, 10**6, 10**10)
    ]
    assert tuple(spark.range(1).select(salt_counts).first()) == (3, 1000, 100_000)
