"""Recipient segmentation jobs.

Jobs that update labels commit them atomically, so an interrupted run never leaves a partial update.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtide.operators import segments
from mailtide.settings import DEFAULTS, Settings
from mailtide.sources.store import Store, replace, upsert
from mailtide.sources.tables import RECIPIENTS, SEGMENT_MOVES, Table

# Output of the latest clustering run: each recipient's old and new label, and segment profiles.
SEGMENT_CHANGES = Table(
    "segment_changes", "recipient_id bigint, previous_segment string, segment string"
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    """segment string, members bigint, avg_opens double, avg_clicks double, avg_purchases double,
    avg_engagement double, avg_days_since_contact double""",
)


def segment_recipients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster all recipients into segments, then persist their labels and the segment profiles.

    With fewer recipients than segments, nothing changes and no rows are returned.
    """
    return segment(Store(spark, data_dir, settings.store_dir), settings)


def segment(
    store: Store, settings: Settings, marks: Mapping[str, Any] | None = None
) -> DataFrame:
    """Recluster the store's recipients from scratch and return their old and new labels."""
    recipients = store.read(RECIPIENTS)
    if recipients.count() < settings.clustering.segments:
        return SEGMENT_CHANGES.empty(store.spark)
    clustered_recipients = segments.cluster_recipients(
        recipients, settings.as_of, settings.clustering
    )
    (labels_change,) = store.write(
        replace(clustered_recipients, RECIPIENTS, SEGMENT_CHANGES)
    )
    profiles = segments.segment_profile(labels_change.rows, settings.as_of)
    store.commit(labels_change, replace(profiles, SEGMENT_PROFILES), marks=marks)
    return store.read(SEGMENT_CHANGES)


def refine_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Warm-start clustering from the existing segment centroids, so labels keep their meaning."""
    store = Store(spark, data_dir, settings.store_dir)
    recipients = store.read(RECIPIENTS)
    refined_df = segments.refine_segments(
        recipients, settings.as_of, settings.clustering
    )
    # Without centroids every new label is null; skip the commit to preserve manual labels.
    if segments.has_numbered_segments(recipients, settings.clustering):
        (refined_df,) = store.commit(replace(refined_df, RECIPIENTS))
    return refined_df.select("recipient_id", "previous_segment", "segment", "distance")


def assign_unsegmented(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign unsegmented recipients to the nearest existing segment without reclustering."""
    store = Store(spark, data_dir, settings.store_dir)
    recipients = store.read(RECIPIENTS)
    assignments = segments.assign_unsegmented(
        recipients, settings.as_of, settings.clustering
    )
    (committed_df,) = store.commit(upsert(assignments, RECIPIENTS))
    return committed_df.select("recipient_id", "segment", "distance")


def update_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite recipients' segment labels with the manual overrides in ``segment_moves``."""
    store = Store(spark, data_dir, settings.store_dir)
    updated_recipients = segments.apply_moves(
        store.read(RECIPIENTS), store.read(SEGMENT_MOVES)
    )
    (committed_df,) = store.commit(replace(updated_recipients, RECIPIENTS))
    return committed_df.select("recipient_id", "previous_segment", "segment", "changed")


def segmentation_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the five standardized clustering features for each recipient."""
    store = Store(spark, data_dir, settings.store_dir)
    features = segments.segmentation_features(store.read(RECIPIENTS), settings.as_of)
    days_since_contact = col("days").alias("days_since_last_contact")
    return features.select("recipient_id", days_since_contact, *segments.Z_SCORES)


def segment_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the size and mean activity metrics of each stored segment."""
    store = Store(spark, data_dir, settings.store_dir)
    return segments.segment_profile(store.read(RECIPIENTS), settings.as_of)


def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    counts: Sequence[int] = range(2, 9),
) -> DataFrame:
    """Report cluster size and dispersion for each value in ``counts``, to tune the segment count."""
    recipients = Store(spark, data_dir, settings.store_dir).read(RECIPIENTS)
    return segments.segment_count_sweep(
        recipients, settings.as_of, counts, settings.clustering
    )
