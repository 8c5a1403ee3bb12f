import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mailtide.llm import jobs, jobs_sql
from mailtide.llm.batches import rebatch_by_key
from mailtide.llm.fm_index import FMIndex, WaveletTree
from mailtide.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import configured, make_documents, words
from tests.support import assert_same_rows, get_physical_plan, query, collect_records


def brute_force_dedup(rows, window):
    rows = [
        (2**63 if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, tokens in sorted(rows):
        for i in range(len(tokens) - window + 1):
            min_id_by_ngram.setdefault(tuple(tokens[i : i + window]), doc_id)
    for doc_id, tokens in rows:
        starts = range(len(tokens) - window + 1)
        duplicate_starts = [
            i for i in starts if min_id_by_ngram[tuple(tokens[i : i + window])] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        yield len(tokens), sorted(removed_positions), deduped_text.decode()


def assert_matches_brute_force(spark, rows, window, **options):
    result = collect_records(
        remove_repeated_passages(make_documents(spark, rows), window, **options)
    )
    expected = dict(zip(rows, brute_force_dedup(rows, window)))
    assert len(result) == len(rows)
    for row in result:
        removed_positions = [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], removed_positions, row["kept_text"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert row["n_removed"] == len(removed_positions)
    return result


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    sequence = np.unique(np.random.default_rng(0).zipf(1.5, 5000), return_inverse=True)[
        1
    ]
    tree = WaveletTree(sequence)
    positions = np.arange(0, 5001, 50)
    symbols = sequence[positions - 1]
    expected = [
        np.count_nonzero(sequence[:pos] == s) for s, pos in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    probabilities = np.bincount(sequence) / len(sequence)
    assert (
        tree.bit_count / len(sequence)
        < -(probabilities * np.log2(probabilities)).sum() + 1
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=20)),
        min_size=1,
    )
)
def test_matching_statistics_match_brute_force_search_of_earlier_passages(passages):
    joined = "".join(f"{text} " for _, text in passages)
    symbols = np.unique(list(joined), return_inverse=True)[1]
    ends = np.flatnonzero(symbols == 0)
    starts = np.append(0, ends[:-1] + 1)
    doc_orders = np.array([order for order, _ in passages])
    expected = []
    for order, text in passages:
        earlier_text = " ".join(
            other_text for other_order, other_text in passages if other_order < order
        )
        for i in range(len(text) + 1):
            expected.append(
                max(
                    n
                    for n in range(len(text) - i + 1)
                    if text[i : i + n] in earlier_text
                )
            )
    match_lengths = FMIndex(symbols, doc_orders).matching_statistics(
        symbols, starts, ends, doc_orders
    )
    assert match_lengths.tolist() == expected


def test_handles_window_boundaries_and_edge_cases(spark):
    passage = words(1, 120)
    long_doc_words = words(2, 30_000)
    rows = [
        (5, " ".join(passage)),
        (6, " ".join(words(3, 9) + passage[10:59] + words(4, 9))),
        (7, "\t".join(words(5, 9) + passage[10:60] + ["é ü"])),
        (8, " ".join(words(6, 60) * 2)),
        (9, " ".join(words(7, 70))),
        (9, " ".join(words(7, 70))),
        (9, " \r\n".join(words(7, 70) + passage)),
        (None, " ".join(words(7, 70))),
        (-1, " ".join(long_doc_words)),
        (
            10,
            " ".join(long_doc_words[5:20_000] + ["x" * 100] + long_doc_words[20_001:]),
        ),
        (11, "la " * 5000),
        (12, "la " * 50),
        (13, None),
        (14, ""),
        (15, " \n"),
    ]
    removed_counts = {
        r["doc_id"]: r["n_removed"] for r in assert_matches_brute_force(spark, rows, 50)
    }
    assert [removed_counts[doc_id] for doc_id in (5, 6, 7, 8, None, 11, 12)] == [
        0,
        0,
        50,
        0,
        70,
        0,
        50,
    ]


@pytest.mark.parametrize("crowd", [2, 10_000])
def test_result_is_independent_of_anchor_skew_threshold(spark, crowd):
    rng = random.Random(0)
    rows = [
        (rng.randrange(500), " ".join(words(n, rng.randrange(60), 3)))
        for n in range(300)
    ]
    with configured(
        spark, autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=False
    ):
        assert_matches_brute_force(spark, rows, 8, crowd=crowd)


def test_rebatch_splits_oversized_group_and_repeats_its_first_row():
    batch = pa.record_batch(
        {"key": [1] * 9 + [2], "n": range(10), "text": ["x" * 600_000] * 10}
    )
    chunks = [
        chunk["n"].to_pylist() for chunk in rebatch_by_key([batch], "key", cut_after=3)
    ]
    assert len(chunks) > 2 and all(chunk[0] == 0 for chunk in chunks[:-1])
    assert {n for chunk in chunks for n in chunk} == set(range(10))
    assert [len(chunk) for chunk in rebatch_by_key([batch], "key")] == [9, 1]


def test_handles_column_name_collisions_and_empty_input(spark):
    extra_columns = (
        "row_id",
        "_row_id",
        "_spans",
        "anchor",
        "orders",
        "n_words",
        "a.b",
    )
    docs = make_documents(spark, ["a b c", "a b c d"]).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    last_row = max(
        collect_records(remove_repeated_passages(docs, 3)),
        key=lambda row: row["doc_id"],
    )
    assert (last_row["n_words"], last_row["kept_text"]) == (4, "d")
    assert all(last_row[name] == "mine" for name in extra_columns if name != "n_words")
    assert collect_records(remove_repeated_passages(make_documents(spark, []))) == []


def test_job_matches_sql_and_shuffles_texts_once(spark, small_tables):
    with configured(spark, autoBroadcastJoinThreshold=-1):
        result = jobs.repeated_passages(spark, small_tables)
        assert_same_rows(result, query(small_tables, jobs_sql.REPEATED_PASSAGES_SQL))
    assert "ReusedExchange [doc_id" in get_physical_plan(result)
