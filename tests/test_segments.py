"""Tests for clustering against synthetic clusters and a NumPy reference implementation of k-means."""

from dataclasses import replace

import numpy as np
import pytest
from mailtide.plans import segmenting, segmenting_sql
from mailtide.settings import Clustering, Settings
from mailtide.sources.store import Store
from mailtide.sources.tables import RECIPIENTS
from tests.support import (
    assert_same_rows,
    query,
    stopped_after,
    collect_sorted_tuples,
    write_tables,
)

SEGMENT_LABELS = [f"segment_{index}" for index in range(4)]


def load_feature_matrix(data_dir):
    features = query(
        data_dir, f"{segmenting_sql.SEGMENTATION_FEATURES} ORDER BY recipient_id"
    )
    return features.to_pandas().filter(like="z_").to_numpy()


def collect_sorted_by_recipient(df):
    return df.orderBy("recipient_id").toArrow().to_pandas()


def compute_squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return [points[labels == label].mean(axis=0) for label in SEGMENT_LABELS]


def run_lloyd_kmeans(points, centroids):
    for _ in range(300):
        assignments = compute_squared_distances(points, centroids).argmin(axis=1)
        previous_centroids = np.array(centroids)
        centroids = [
            (
                points[assignments == index].mean(axis=0)
                if index in assignments
                else centroid
            )
            for index, centroid in enumerate(previous_centroids)
        ]
        if ((centroids - previous_centroids) ** 2).sum() <= 1e-4:
            break
    return centroids


def compute_min_kmeans_cost(points, n_clusters):
    rng = np.random.default_rng(0)
    runs = (
        run_lloyd_kmeans(points, rng.choice(points, n_clusters, replace=False))
        for _ in range(10)
    )
    return min(
        compute_squared_distances(points, centroids).min(axis=1).sum()
        for centroids in runs
    )


def test_segments_are_compact_ordered_by_engagement_and_profiled(
    spark, sample_tables, lasting
):
    settings = replace(lasting, clustering=Clustering())
    actual = collect_sorted_by_recipient(
        segmenting.segment_recipients(spark, sample_tables, settings)
    )
    points = load_feature_matrix(sample_tables)
    centroids = compute_centroids(points, actual.segment)
    distances = compute_squared_distances(points, centroids)
    assignments = actual.segment.map(SEGMENT_LABELS.index).to_numpy()

    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert np.choose(assignments, distances.T).sum() <= 1.05 * compute_min_kmeans_cost(
        points, 4
    )
    assert (np.diff([centroid[3] for centroid in centroids]) < 0).all()
    profiles = Store(spark, sample_tables, settings.store_dir).read(
        segmenting.SEGMENT_PROFILES
    )
    assert_same_rows(
        profiles, segmenting.segment_profile(spark, sample_tables, settings)
    )


def test_refine_segments_matches_lloyds_algorithm(spark, sample_tables):
    actual = collect_sorted_by_recipient(
        segmenting.refine_segments(spark, sample_tables)
    )
    points = load_feature_matrix(sample_tables)
    distances = compute_squared_distances(
        points,
        run_lloyd_kmeans(points, compute_centroids(points, actual.previous_segment)),
    )
    assert actual.segment.tolist() == [
        SEGMENT_LABELS[index] for index in distances.argmin(axis=1)
    ]
    assert actual.distance.to_numpy() == pytest.approx(np.sqrt(distances.min(axis=1)))


def test_sweep_approximates_reference_kmeans(spark, sample_tables):
    points = load_feature_matrix(sample_tables)
    actual = collect_sorted_tuples(segmenting.segment_count_sweep(spark, sample_tables))
    assert [n_clusters for n_clusters, *_ in actual] == list(range(2, 9))
    for (
        n_clusters,
        num_recipients,
        total_sum_squares,
        within_sum_squares,
        min_size,
        max_size,
    ) in actual:
        assert num_recipients == len(points)
        assert total_sum_squares == pytest.approx(
            ((points - points.mean(axis=0)) ** 2).sum()
        )
        assert within_sum_squares == pytest.approx(
            compute_min_kmeans_cost(points, n_clusters), rel=0.1
        )
        assert 0 < min_size <= num_recipients / n_clusters <= max_size


def test_sweep_stops_at_number_of_distinct_feature_vectors(spark, tmp_path):
    open_counts = [0] * 200 + [1, 1000, 10**6]
    rows = [
        {"recipient_id": i, "total_opens": count} for i, count in enumerate(open_counts)
    ]
    settings = Settings(clustering=Clustering(starts=1))
    actual = segmenting.segment_count_sweep(
        spark, write_tables(tmp_path, recipients=rows), settings
    )
    sizes = actual.select("n_clusters", "smallest_segment", "largest_segment")
    assert collect_sorted_tuples(sizes) == [(2, 1, 202), (3, 1, 201), (4, 1, 200)]


@pytest.mark.parametrize("groups", [1, 4])
def test_synthetic_clusters_are_recovered(spark, tmp_path, groups):
    rows = [
        {
            "recipient_id": i,
            "engagement_score": 1 - i % groups / 4,
            "total_opens": i % groups * 50,
        }
        for i in range(200)
    ]
    actual = segmenting.segment_recipients(
        spark, write_tables(tmp_path, recipients=rows)
    )
    assert collect_sorted_tuples(actual) == [
        (i, None, SEGMENT_LABELS[i % groups]) for i in range(200)
    ]


def test_segmentation_is_noop_with_too_few_recipients_or_no_centroids(
    spark, tmp_path, lasting
):
    rows = [
        {"recipient_id": 1, "segment": "on_hold"},
        {"recipient_id": 2},
        {"recipient_id": 3},
    ]
    data_dir = write_tables(tmp_path / "data", recipients=rows)
    assert (
        collect_sorted_tuples(segmenting.segment_recipients(spark, data_dir, lasting))
        == []
    )
    refined = segmenting.refine_segments(spark, data_dir, lasting)
    assert collect_sorted_tuples(refined.drop("previous_segment")) == [
        (i, None, None) for i in (1, 2, 3)
    ]
    assigned = segmenting.assign_unsegmented(spark, data_dir, lasting)
    assert collect_sorted_tuples(assigned) == [(2, None, None), (3, None, None)]
    stored = Store(spark, data_dir, lasting.store_dir).read(RECIPIENTS)
    assert_same_rows(stored, query(data_dir, "FROM recipients"))


@pytest.mark.parametrize(
    "job",
    [
        segmenting.segment_recipients,
        segmenting.refine_segments,
        segmenting.assign_unsegmented,
        segmenting.update_segments,
    ],
)
def test_jobs_atomically_update_only_segment_labels(
    spark, awkward_tables, lasting, job
):
    def read_recipients():
        return Store(spark, awkward_tables, lasting.store_dir).read(RECIPIENTS)

    with stopped_after(commits=0):
        job(spark, awkward_tables, lasting)
    assert_same_rows(read_recipients(), query(awkward_tables, "FROM recipients"))

    labels = job(spark, awkward_tables, lasting)
    expected_sql = """
        SELECT r.* REPLACE (coalesce(labels.segment, r.segment) AS segment)
        FROM recipients r LEFT JOIN labels USING (recipient_id)"""
    assert_same_rows(
        read_recipients(), query(awkward_tables, expected_sql, labels=labels)
    )
