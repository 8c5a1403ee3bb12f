"""Prune candidate pairs using cluster-exclusive shingles, without pairwise comparison.

Pages generated from the same template share buckets without being near-duplicates, and comparing
them pairwise would be quadratic. Only cross-cluster pairs matter, and a shingle exclusive to one
cluster cannot be shared by any such pair. Two aggregations give an upper bound on the shingle weight
(``mass``) that each text shares with other clusters. The masses of two texts give an upper bound on
their similarity, so pruning never drops a true match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from mailtide.llm.batches import iter_chunk_slices, find_run_offsets
from mailtide.llm.cluster import ship_library, stage
from mailtide.llm.probminhash import HASH_BITS, WeightedShingles

SHINGLE_WEIGHT_SCHEMA = "label long, shingle long, node long, share double"
# Factor for slightly under-subtracting exclusive weights, so rounding never lowers a large cluster's bound.
DEDUCTION_FACTOR = 1 - 1e-9


def prune_groups(
    groups_df: DataFrame, texts_df: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Filter ``groups_df`` to nodes that can still match, and choose the cheaper set of probe nodes.

    ``groups_df`` has ``group``, ``node``, ``size``, ``probes`` and the node's cluster ``label``. It
    defines the candidate pairs: each probe node paired with every node in its group that has a
    different label. ``texts_df`` maps each ``node`` to its ``text``. The result is deduplicated and
    retains every candidate pair that meets the threshold.

    Every such pair includes a node whose mass would meet the threshold against an equal mass. These
    high-mass nodes replace the original probe nodes in groups where their total size is smaller.
    """

    def can_meet_threshold(left_mass: Column, right_mass: Column) -> Column:
        return left_mass * right_mass >= threshold * (
            left_mass + right_mass - left_mass * right_mass
        )

    groups_df = stage(groups_df.distinct())
    mass, is_probe = col("mass"), col("probes")
    is_high_mass = can_meet_threshold(mass, mass)
    candidates_df = _add_shared_mass_bound(groups_df, texts_df, shingle_words).filter(
        mass >= threshold
    )
    group_stats_df = candidates_df.groupBy("group").agg(
        F.max(mass).alias("best"),
        F.max(when(is_probe, mass)).alias("best_probing"),
        F.sum(col("size") * (is_probe.cast("int") - is_high_mass.cast("int"))).alias(
            "saving"
        ),
    )
    max_partner_mass = when(is_probe, col("best")).otherwise(col("best_probing"))
    return (
        candidates_df.join(stage(group_stats_df), "group")
        .filter(can_meet_threshold(mass, max_partner_mass))
        .withColumn("probes", when(col("saving") > 0, is_high_mass).otherwise(is_probe))
        .select(groups_df.columns)
    )


def _add_shared_mass_bound(
    groups_df: DataFrame, texts_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Add ``mass``, the tighter of two upper bounds on the weight a node shares with other clusters.

    The node-level bound excludes shingles that no other node has, and works best for texts with
    unique edits. The cluster-level bound sums the maximum weights of the shingles that the cluster
    shares with other clusters, and works best when a text's distinctive words recur in its
    near-duplicates.
    """
    labelled_df = texts_df.join(groups_df.select("node", "label").distinct(), "node")
    contributions_df = stage(_compute_mass_contributions(labelled_df, shingle_words))
    node_mass_df = contributions_df.dropna().select(
        "node", (1 + col("share")).alias("node_mass")
    )
    cluster_mass_df = stage(
        contributions_df.groupBy("label").agg(F.sum("share").alias("class_mass"))
    )
    return (
        groups_df.join(node_mass_df, "node", "left")
        .join(cluster_mass_df, "label")
        .select(
            *groups_df.columns, least("node_mass", "class_mass", lit(1.0)).alias("mass")
        )
    )


def _compute_mass_contributions(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return rows whose ``share`` sums, per ``label``, to its total minus its exclusive shingle weight.

    Weight exclusive to a single node is subtracted in a separate row with ``node`` set.
    """
    ship_library(texts_df.sparkSession)
    max_weight = F.max("share").alias("share")
    is_unique = count("*") == 1
    cluster_shingles_df = (
        texts_df.mapInArrow(
            partial(_emit_shingle_weights, shingle_words=shingle_words),
            SHINGLE_WEIGHT_SCHEMA,
        )
        .groupBy("label", "shingle")
        .agg(when(is_unique, F.max("node")).alias("node"), max_weight)
    )
    exclusive_shingles_df = (
        cluster_shingles_df.groupBy("shingle")
        .agg(
            is_unique.alias("alone"),
            *(F.max(name).alias(name) for name in ("label", "node")),
            max_weight,
        )
        .filter("alone")
    )
    return (
        exclusive_shingles_df.select("label", "node", (-col("share")).alias("share"))
        .unionByName(cluster_shingles_df.select("label", "node", "share"))
        .groupBy("label", when(col("share") < 0, col("node")).alias("node"))
        .agg(F.sum("share").alias("share"))
    )


def _emit_shingle_weights(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each chunk by (label, shingle), yielding the max weight and the node if unique."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            chunk = batch[chunk_slice]
            shingles = WeightedShingles(chunk["text"], shingle_words)
            label_codes = (
                chunk["label"].dictionary_encode().indices.to_numpy().astype(np.uint64)
            )
            keys = label_codes[shingles.text_of] << HASH_BITS | shingles.hashes
            order = np.argsort(keys)
            run_offsets = find_run_offsets(keys[order])
            first_indices = order[run_offsets[:-1]]
            text_indices = shingles.text_of[first_indices]
            yield pa.record_batch(
                {
                    "label": chunk["label"].take(text_indices),
                    "shingle": shingles.hashes[first_indices].view(np.int64),
                    "node": chunk["node"].take(
                        pa.array(text_indices, mask=np.diff(run_offsets) > 1)
                    ),
                    "share": np.maximum.reduceat(
                        shingles.shares[order], run_offsets[:-1]
                    ),
                }
            )
