"""Near-duplicate clustering with ProbMinHash, LSH banding, exact verification and connected components.

Texts with the same word sequence collapse into one *node*. Nodes whose sketches match in a band
share a bucket, and are linked if their exact similarity meets the threshold. Buckets are never
capped or expanded into all pairs. Instead, verification runs in two passes:

1. Each node is verified against the first node of each of its buckets. This takes linear time and
   links most of a duplicate group, regardless of its size.
2. In buckets that still span multiple clusters, nodes outside the largest cluster are verified
   against all other nodes, so no link is missed. ``pair_pruning`` first removes pairs that cannot
   meet the threshold. The remaining pairs are compared in tiles of bounded size, each of which
   returns only the links that merge clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from mailtide.llm.batches import (
    list_array,
    find_run_offsets,
    struct_array,
    make_text_udf,
    rebatch_by_key,
)
from mailtide.llm.cluster import stage
from mailtide.llm.components import connected_components, relabel_with_roots
from mailtide.llm.pair_pruning import prune_groups
from mailtide.llm.probminhash import (
    WeightedShingles,
    compute_band_hashes,
    probability_jaccard,
    similarity_upper_bound,
)
from mailtide.llm.rows import ROW_KEY, filter_by_row_key, row_key

SKETCH_SCHEMA = "digest binary, size long, buckets array<long>"
# Fixed overhead added to each text's word count, to limit the number of short texts per tile.
TEXT_OVERHEAD_WORDS = 100
# Ensures a similarity exactly at the threshold still matches despite floating-point error.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands, which
    is 0.00006 at the default threshold. A tile compares two blocks of about ``block_words`` each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_words: int = 150_000

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_size, self.block_words
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and all sizes at least 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A cluster is a connected component of near-duplicates, and ``class_id`` is its smallest
    ``doc_id``. Case and whitespace differences are ignored. A text shorter than a shingle only
    matches texts with the same words, and all null, empty and blank texts form one cluster. Exactly
    one row per cluster is ``kept``, even with duplicate ids; a row with a null id is only kept if
    the cluster has no non-null id.
    """
    return _assign_clusters(docs, likeness).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    return filter_by_row_key(
        docs, stage(_assign_clusters(docs, likeness).filter("kept").select(*ROW_KEY))
    )


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(_compute_sketches, likeness=likeness), SKETCH_SCHEMA
    )
    sketches_df = stage(
        docs.select("doc_id", *row_key(), sketch_udf("text").alias("sketch")).select(
            "doc_id",
            *ROW_KEY,
            "sketch.*",
            monotonically_increasing_id().alias("number"),
        )
    )
    representative = F.min(
        struct(*ROW_KEY, col("number").alias("node"), "size", "buckets")
    )
    nodes_df = stage(
        sketches_df.groupBy("digest")
        .agg(representative.alias("row"))
        .select("digest", "row.*")
    )

    members_df = _find_shared_buckets(nodes_df)
    candidates_df = nodes_df.select(*ROW_KEY, "node").join(
        members_df.select("node").distinct(), "node"
    )
    texts = stage(
        docs.select(*row_key(), "text")
        .join(candidates_df, list(ROW_KEY))
        .dropDuplicates(list(ROW_KEY))
        .select("node", "text")
    )
    first_pass_df = connected_components(
        _verify_candidates(_build_star_groups(members_df), texts, likeness)
    )
    unresolved_df = _build_unresolved_groups(members_df, first_pass_df)
    pruned_df = prune_groups(
        unresolved_df,
        texts,
        likeness.threshold - ROUNDING_TOLERANCE,
        likeness.shingle_words,
    )
    second_pass_df = connected_components(
        _verify_candidates(pruned_df, texts, likeness)
    )

    labels_df = nodes_df.select("digest", col("node").alias("label"))
    labels_df = relabel_with_roots(
        relabel_with_roots(labels_df, "label", first_pass_df), "label", second_pass_df
    )
    return _add_cluster_stats(
        sketches_df.select("digest", "doc_id", *ROW_KEY, "number").join(
            labels_df, "digest"
        )
    )


def _compute_sketches(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    shingles = WeightedShingles(texts, likeness.shingle_words)
    words = shingles.words
    digests = [
        xxhash.xxh3_128_digest(words.hashes[start:end])
        for start, end in pairwise(words.bounds)
    ]
    buckets = compute_band_hashes(
        shingles.signatures(likeness.bands * likeness.band_size), likeness.bands
    )
    return struct_array(
        digest=pa.array(digests, pa.binary()),
        size=words.counts + TEXT_OVERHEAD_WORDS,
        buckets=list_array(buckets.ravel(), np.arange(len(texts) + 1) * likeness.bands),
    )


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's ``first`` node and ``count``."""
    members_df = nodes_df.select(
        "node", "row_id", "size", explode("buckets").alias("bucket")
    )
    buckets_df = members_df.groupBy("bucket").agg(
        min_by("node", "row_id").alias("first"), count("*").alias("count")
    )
    return stage(
        members_df.drop("row_id").join(stage(buckets_df.filter("count > 1")), "bucket")
    )


def _build_star_groups(members_df: DataFrame) -> DataFrame:
    """Group bucket members by the bucket's first node, which is the group's only probe node."""
    return members_df.select(
        col("first").alias("group"),
        "node",
        "size",
        col("node").alias("label"),
        (col("node") == col("first")).alias("probes"),
    ).distinct()


def _build_unresolved_groups(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Group multi-cluster buckets by their largest cluster, marking nodes outside it as probes.

    The buckets of a duplicate group overlap heavily, so merging them avoids redundant comparisons.
    """
    non_first_df = members_df.filter("count > 2 AND node <> first").withColumn(
        "label", col("node")
    )
    labelled_df = relabel_with_roots(non_first_df, "label", components_df)
    mixed_buckets_df = stage(
        labelled_df.groupBy("bucket", "label")
        .agg(count("*").alias("nodes"))
        .groupBy("bucket")
        .agg(
            F.max(struct("nodes", "label")).alias("largest"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
        .select("bucket", col("largest.label").alias("group"))
    )
    return labelled_df.join(mixed_buckets_df, "bucket").select(
        "group", "node", "size", "label", (col("label") != col("group")).alias("probes")
    )


def _verify_candidates(
    groups_df: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each probe node with the rest of its group and return links between matching labels.

    Probe nodes are hash-partitioned into a group's leading blocks and other nodes into the remaining
    blocks. A tile pairs a probe block with itself or a later block.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("size")).otherwise(0)) / likeness.block_words
        )

    groups_df = stage(groups_df)
    is_probe = col("probes")
    num_probe_blocks = col("probing")
    num_other_blocks = col("resting")
    block_counts_df = groups_df.groupBy("group").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("resting"),
    )
    node_hash = xxhash64("node")
    block = when(is_probe, pmod(node_hash, num_probe_blocks)).otherwise(
        num_probe_blocks + pmod(node_hash, num_other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_probe, num_probe_blocks + num_other_blocks).otherwise(num_probe_blocks)
        - 1,
    )
    left_block = least("block", "partner")
    right_block = greatest("block", "partner")
    return (
        groups_df.join(stage(block_counts_df.filter(num_probe_blocks > 0)), "group")
        .join(texts, "node")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .select(
            xxhash64("group", left_block, right_block).alias("tile"),
            (col("block") == left_block).alias("on_left"),
            (col("block") == right_block).alias("on_right"),
            "label",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "on_right")
        .mapInArrow(
            partial(_find_links_in_tiles, likeness=likeness), "left long, right long"
        )
    )


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        matcher = _ShingleMatcher(
            WeightedShingles(batch["text"], likeness.shingle_words), likeness.threshold
        )
        labels = batch["label"].to_numpy().copy()
        on_left, on_right = (
            batch[side].to_pylist() for side in ("on_left", "on_right")
        )
        links = []
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
            right_start = end - sum(on_right[start:end])
            tile_labels = labels[start:end]
            for text_idx in range(start, start + sum(on_left[start:end])):
                for match_idx in matcher.matches(
                    text_idx, max(text_idx + 1, right_start), end, labels
                ):
                    links.append((labels[text_idx], labels[match_idx]))
                    tile_labels[tile_labels == labels[match_idx]] = labels[text_idx]
        left, right = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"left": left, "right": right})


class _ShingleMatcher:
    """Compares one text against a contiguous range of texts in a single pass over their shingles."""

    def __init__(self, shingles: WeightedShingles, threshold: float) -> None:
        self._shares = shingles.shares
        self._bounds = shingles.bounds
        self._threshold = threshold - ROUNDING_TOLERANCE
        encoded_hashes = pa.array(shingles.hashes).dictionary_encode()
        self._numbers = encoded_hashes.indices.to_numpy().astype(np.int64)
        self._share_of = np.zeros(len(encoded_hashes.dictionary))

    def matches(
        self, text_idx: int, start: int, end: int, labels: np.ndarray
    ) -> Iterator[int]:
        """Yield the indices in ``[start, end)`` of the text's near-duplicates that have a different label."""
        if start >= end:
            return
        query_slice = slice(self._bounds[text_idx], self._bounds[text_idx + 1])
        candidate_slice = slice(self._bounds[start], self._bounds[end])
        self._share_of[self._numbers[query_slice]] = self._shares[query_slice]
        query_weights = self._share_of[self._numbers[candidate_slice]]
        self._share_of[self._numbers[query_slice]] = 0
        candidate_weights = self._shares[candidate_slice] * (query_weights > 0)

        offsets = self._bounds[start : end + 1] - self._bounds[start]
        shared_masses = (
            np.add.reduceat(weights, offsets[:-1])
            for weights in (query_weights, candidate_weights)
        )
        for candidate in np.flatnonzero(
            similarity_upper_bound(*shared_masses) >= self._threshold
        ):
            if labels[start + candidate] != labels[text_idx]:
                shared_idx = offsets[candidate] + np.flatnonzero(
                    query_weights[offsets[candidate] : offsets[candidate + 1]]
                )
                if (
                    probability_jaccard(
                        query_weights[shared_idx], candidate_weights[shared_idx]
                    )
                    >= self._threshold
                ):
                    yield start + candidate


def _add_cluster_stats(labelled_df: DataFrame) -> DataFrame:
    labelled_df = stage(labelled_df.drop("digest"))
    clusters_df = labelled_df.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        F.min(struct(*ROW_KEY, "number"))["number"].alias("keeper"),
    )
    is_kept = (col("number") == col("keeper")).alias("kept")
    return labelled_df.join(stage(clusters_df), "label").select(
        *ROW_KEY, "doc_id", "class_id", "class_size", is_kept
    )
