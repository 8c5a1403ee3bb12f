import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from mailtide.llm import jobs
from mailtide.llm.components import connected_components
from mailtide.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from mailtide.llm.pair_pruning import prune_groups
from mailtide.llm.probminhash import (
    WeightedShingles,
    probability_jaccard,
    similarity_upper_bound,
)
from tests.llm.support import configured, make_documents, words
from tests.support import make_dataframe, collect_records, collect_sorted_tuples


def weights(text):
    tokens = text.lower().encode().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left, right):
    all_shingles = list(left.keys() | right.keys())
    x, y = (
        np.array([side.get(shingle, 0) for shingle in all_shingles])
        for side in (left, right)
    )
    return sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)


def brute_force_clusters(rows):
    shingles = {doc_id: weights(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if cluster_ids[a] != cluster_ids[b] and not left.keys().isdisjoint(right):
            if similarity(left, right) >= 0.8 - 1e-9:
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    doc_id: low if label == high else label
                    for doc_id, label in cluster_ids.items()
                }
    return sorted(cluster_ids.items())


def replace_random_words(base_words, n_edits, rng):
    edit_positions = set(rng.sample(range(len(base_words)), n_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


def make_templated_page(page_id, n_unique_words):
    """Build a page from a shared 100-shingle template followed by words unique to the page."""
    return " ".join(
        [*words(0, 104), *(f"p{page_id}w{i}" for i in range(n_unique_words))]
    )


def prune_near_duplicates(spark, rows):
    """Prune (group, label, text) rows, with node IDs starting at 0 and ``probes`` set on every row."""
    schema = (
        "node bigint, size int, probes boolean, group string, label bigint, text string"
    )
    candidates_df = make_dataframe(
        spark, schema, [(node, 100, True, *row) for node, row in enumerate(rows)]
    )
    texts_df = candidates_df.select("node", "text").repartition(5)
    return prune_groups(
        candidates_df.drop("text"), texts_df, threshold=0.8, shingle_words=5
    )


def test_probability_jaccard_and_upper_bound():
    rng = np.random.default_rng(0)
    for _ in range(50):
        x, y = rng.random((2, 30)) * (rng.random((2, 30)) < 0.8)
        x, y, overlap = x / x.sum(), y / y.sum(), (x > 0) & (y > 0)
        expected = similarity(dict(enumerate(x)), dict(enumerate(y)))
        assert probability_jaccard(x[overlap], y[overlap]) == pytest.approx(expected)
        assert similarity_upper_bound(x[overlap].sum(), y[overlap].sum()) >= expected


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    shared_prefix = words(1, 10) * 60
    texts = [" ".join(shared_prefix + words(seed, 30)) for seed in (2, 3)]
    left, right = WeightedShingles(pa.array(texts), 5).signatures(4096)
    expected = similarity(*map(weights, texts))
    assert expected > 0.4 and np.mean(left == right) == pytest.approx(
        expected, abs=0.03
    )
    other_batch = WeightedShingles(
        pa.array(["", " ".join(words(4, 50_000)), texts[0]]), 5
    )
    assert (other_batch.signatures(4096)[2] == left).all()


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    cycle = random.Random(0).sample(range(300, 330), 30)
    edges = [(n, n + 1) for n in range(40)] + [(200, n) for n in range(100, 200)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (7, 7), (999, 999)]
    expected = [(n, 0) for n in range(1, 41)] + [(n, 100) for n in range(101, 201)]
    expected += [(n, 300) for n in range(301, 330)]
    assert (
        collect_sorted_tuples(
            connected_components(make_dataframe(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(bands=12, band_size=1, block_words=2000)],
)
def test_clusters_match_brute_force_near_threshold(spark, likeness):
    rng = random.Random(1)
    base_words = words(0, 150)
    chain_words = words(1, 400)
    texts = [
        replace_random_words(base_words, rng.randint(1, 6), rng) for _ in range(70)
    ]
    texts += [" ".join(chain_words[i : i + 150]) for i in range(0, 250, 12)]
    texts += [" ".join(base_words[:60] + words(seed, 60)) for seed in range(10, 30)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with configured(spark, autoBroadcastJoinThreshold=-1):
        result = cluster_near_duplicates(make_documents(spark, rows), likeness)
        assert collect_sorted_tuples(
            result.select("doc_id", "class_id")
        ) == brute_force_clusters(rows)


def test_prunes_dissimilar_pages_sharing_a_template(spark):
    unique_word_counts = {
        "far apart": [40] * 50,
        "just short": [14] * 50,
        "around one": [5] + [14] * 50 + [24] * 10,
    }
    pages = [
        (group, count)
        for group, counts in unique_word_counts.items()
        for count in counts
    ]
    remaining_df = prune_near_duplicates(
        spark,
        [
            (group, n, make_templated_page(n, n_unique))
            for n, (group, n_unique) in enumerate(pages)
        ],
    )
    assert collect_sorted_tuples(remaining_df.groupBy("group", "probes").count()) == [
        ("around one", False, 50),
        ("around one", True, 1),
    ]


def test_prunes_templated_pages_with_near_duplicates_in_same_cluster(spark):
    unique_word_counts = {"just short": [14] * 30, "around one": [2, 18, 18, 30, 30]}
    pages = [
        (group, count)
        for group, counts in unique_word_counts.items()
        for count in counts
    ]
    rows = [
        (group, label, f"{make_templated_page(label, n_unique)} version{version}")
        for label, (group, n_unique) in enumerate(pages)
        for version in range(2 + label % 7)
    ]
    assert collect_sorted_tuples(
        prune_near_duplicates(spark, rows).select("group", "label", "probes").distinct()
    ) == [
        ("around one", 30, True),
        ("around one", 31, False),
        ("around one", 32, False),
    ]


def test_pruning_preserves_all_similar_pairs_across_clusters(spark):
    rng = random.Random(2)
    base_pages = [
        make_templated_page(page_id, rng.randint(2, 30)).split()
        for page_id in range(25)
    ]
    rows = [
        (
            "all",
            rng.choice([page_id, page_id, 99]),
            replace_random_words(base_words, rng.randint(0, 1), rng),
        )
        for page_id, base_words in enumerate(base_pages)
        for _ in range(3)
    ]
    probe_flags = dict(
        collect_sorted_tuples(
            prune_near_duplicates(spark, rows).select("node", "probes")
        )
    )
    shingles = [weights(text) for _, _, text in rows]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][1] != rows[b][1] and similarity(shingles[a], shingles[b]) >= 0.8
    ]
    assert similar_pairs and len(probe_flags) < len(rows)
    assert all(
        {a, b} <= probe_flags.keys() and (probe_flags[a] or probe_flags[b])
        for a, b in similar_pairs
    )


def test_pruning_preserves_edges_between_similar_templated_pages(spark):
    # The last page has similarity exactly 0.8 to the page with 23 unique words, and matches none with 24.
    unique_word_counts = [30] * 15 + [24] * 15 + [23, 18, 14, 14, 2]
    rows = [
        (page_id, make_templated_page(page_id, count))
        for page_id, count in enumerate(unique_word_counts)
    ]
    rows += [(100, make_templated_page(100, 60)), (101, make_templated_page(100, 100))]
    expected = brute_force_clusters(rows)
    assert len({label for _, label in expected}) == 32
    result = cluster_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(bands=12, band_size=1)
    )
    assert collect_sorted_tuples(result.select("doc_id", "class_id")) == expected


def test_handles_edge_cases(spark):
    base_words = words(0, 104)
    long_doc_words = words(1, 200_000)
    rows = [
        (1, " ".join(base_words)),
        (2, "\n".join(base_words[:84]).upper()),
        (3, " ".join(base_words[21:])),
        (None, " ".join(base_words[1:])),
        (4, None),
        (5, " "),
        (6, "two words"),
        (6, "two words"),
        (6, "two others"),
        (7, " ".join(long_doc_words)),
        (8, " ".join(long_doc_words[9000:])),
        (9, " ".join(long_doc_words[:100_000])),
    ]
    assert collect_sorted_tuples(
        cluster_near_duplicates(make_documents(spark, rows))
    ) == [
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (6, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
    ]


def test_drop_duplicates_keeps_one_full_row_per_cluster(spark):
    texts = [" ".join(words(0, 100)), " ".join(words(0, 101)), "other"]
    extra_columns = ("label", "node", "kept", "sketch", "row_variant")
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(extra_columns, lit(1))
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs.union(docs))
    ) == collect_sorted_tuples(docs.filter("doc_id <> 1"))


def test_handles_empty_input(spark):
    assert collect_records(cluster_near_duplicates(make_documents(spark, []))) == []


def test_job_matches_brute_force(spark, small_tables):
    rows = collect_sorted_tuples(
        jobs.read_table(spark, small_tables, "documents").select("doc_id", "text")
    )
    result = jobs.near_copies(spark, small_tables)
    assert collect_sorted_tuples(
        result.select("doc_id", "class_id")
    ) == brute_force_clusters(rows)
