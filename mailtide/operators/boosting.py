"""Gradient-boosted tree classifiers, trained on histograms that Spark aggregates over all rows.

The algorithm follows MLlib's ``GBTClassifier``: regression trees split by variance reduction, the
first fitted to labels of -1 and 1 and the rest to the gradient of the log loss. This version is
cheaper because one pass builds a level of every model's tree, and only the smaller child of a split
is aggregated; its sibling is derived by histogram subtraction. Features are cached in a few groups,
each encoded as one *joint bin*, which is used to look up a row's node and to aggregate its
residual. The driver receives only histograms, whose size is independent of the row count.

A row's *residual* is its label minus ``tanh`` of its current margin, which is half that gradient.
Nodes are numbered from 1, and the children of ``n`` are ``2n`` and ``2n + 1``. A histogram is a
complex array indexed by feature and bin, with row counts in the real part and residual sums in the
imaginary part.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count, groupby
from operator import iand, itemgetter

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from mailtide.operators.binning import Cells, compute_edges_and_cells
from mailtide.operators.trees import Tree
from mailtide.session import align_tasks_to_cores, parallel_map, tasks_per_pass
from mailtide.settings import Training
from mailtide.sources.scratch import IterationCache

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each internal node to its split feature and the last bin that goes to the left child.
Splits = dict[int, tuple[int, int]]
# For each label, its tree's splits and the requested nodes. No node may be an ancestor of another.
HistogramRequests = list[tuple[Splits, Iterable[int]]]
# Maps each feature in a joint bin to its number of bins.
FeatureGroup = dict[int, int]
# A table index and a block of cells: joint bins by group, weights, and residual sums by label.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# Maps a table index to one histogram per requested node.
Histograms = dict[int, np.ndarray]

ROOT_NODE = 1
# More joint bins mean fewer groups to cache and aggregate, but a higher setup cost per task.
MIN_JOINT_BINS = 2**11
MAX_JOINT_BINS = 2**15
ROWS_PER_JOINT_BIN = 64
# Maximum number of joint bins that a task aggregates per group, across all nodes of a level.
MAX_JOINT_SUMS = 2**19
NODES_PER_MASK = 64
# Below this row count, starting a Python task takes longer than the pass itself.
MIN_ROWS_PER_TASK = 400_000
# Cells are compact, so a task can process this many input partitions to avoid an extra task wave.
PARTITIONS_PER_TASK = 5
# Maximum number of partial histograms merged by one task or by the driver.
FAN_IN = 128
GC_OBJECT_THRESHOLD = 20_000
# Smaller gains, and smaller relative differences between gains, are floating-point error.
MIN_GAIN, TIED_GAIN = 1e-20, 1e-10


def fit_boosted_trees(
    tables: Sequence[DataFrame], num_labels: int, training: Training
) -> list[list[list[Tree]]]:
    """Fit an independent classifier for each table and label, and return their trees.

    The last ``num_labels`` columns of each table are 0/1 labels. The others are features and must
    be finite doubles. The number of passes does not grow with the number of tables or labels.
    """
    blocks, bin_edges, groups = _bin_tables(tables, num_labels, training)
    reduce_depth = math.ceil(math.log(blocks.getNumPartitions(), FAN_IN))
    ensembles = [[[] for _ in range(num_labels)] for _ in tables]
    root_counts = [None] * len(tables)
    with IterationCache(tables[0].sparkSession) as cache:
        for iteration in range(training.trees):
            weight = 2 * training.learning_rate if iteration else 1.0
            make_builder = partial(_TreeBuilder, training.depth, weight)
            trees = [
                [make_builder(counts) for _ in range(num_labels)]
                for counts in root_counts
            ]
            _grow_trees(trees, cache.advance(blocks), groups, reduce_depth)
            root_counts = [table_trees[0].root_counts for table_trees in trees]
            for table, label in np.ndindex(len(tables), num_labels):
                ensembles[table][label].append(
                    trees[table][label].finished(bin_edges[table])
                )
            steps = [
                [(tree.splits, tree.leaves) for tree in table_trees]
                for table_trees in trees
            ]
            blocks = blocks.mapPartitions(partial(_update_residuals, steps, groups))
    return ensembles


class _TreeBuilder:
    """Builds one tree level by level, tracking its splits and leaf margins.

    ``wanted`` lists the nodes that need a histogram from the next pass. All trees of a table have
    the same rows at the root, so root counts are computed for the first tree and then reused.
    """

    def __init__(
        self, depth: int, weight: float, root_counts: np.ndarray | None
    ) -> None:
        self.root_counts = root_counts
        self.splits: Splits = {}
        self.leaves: dict[int, float] = {}
        self.wanted = [ROOT_NODE]
        self._depth, self._weight = depth, weight
        self._histograms: dict[int, np.ndarray] = {}

    def add_level(self, histograms: Iterator[np.ndarray]) -> None:
        """Consume one histogram per requested node, then split those nodes and their siblings."""
        level = {node: next(histograms) for node in self.wanted}
        if ROOT_NODE in level:
            if self.root_counts is None:
                self.root_counts = level[ROOT_NODE].real
            level[ROOT_NODE] = self.root_counts + 1j * level[ROOT_NODE].imag
            self.leaves[ROOT_NODE] = self._margin(level[ROOT_NODE][0].sum())
        else:
            level |= {
                node ^ 1: self._histograms[node // 2] - level[node]
                for node in self.wanted
            }
        self._histograms, self.wanted = level, []
        for node, histogram in level.items():
            if node.bit_length() <= self._depth:
                self._split(node, histogram)

    def finished(self, bin_edges: Sequence[np.ndarray], node: int = ROOT_NODE) -> Tree:
        """Return the final tree, with bin indices converted to thresholds."""
        if node in self.leaves:
            return self.leaves[node]
        feature, split_bin = self.splits[node]
        children = (
            self.finished(bin_edges, child) for child in (2 * node, 2 * node + 1)
        )
        return [feature, float(bin_edges[feature][split_bin]), *children]

    def _split(self, node: int, histogram: np.ndarray) -> None:
        """Apply the split that reduces variance most, if any. The first feature and bin win ties."""
        left = histogram.cumsum(axis=1)
        right = left[:, -1:] - left
        scaled_mean_diffs = (left.imag * right.real - right.imag * left.real) / left[
            0, -1
        ].real
        count_products = left.real * right.real
        gains = np.divide(
            scaled_mean_diffs**2,
            count_products,
            out=np.zeros_like(scaled_mean_diffs),
            where=count_products > 0,
        )
        if gains.max() < MIN_GAIN:
            return
        best = divmod(
            int(np.argmax(gains >= gains.max() * (1 - TIED_GAIN))), gains.shape[1]
        )
        self.splits[node] = best
        del self.leaves[node]
        self.leaves |= {
            2 * node: self._margin(left[best]),
            2 * node + 1: self._margin(right[best]),
        }
        if node.bit_length() < self._depth:
            self.wanted.append(2 * node + int(right[best].real < left[best].real))

    def _margin(self, total: complex) -> float:
        return self._weight * float(total.imag / total.real)


class _NodeFinder:
    """Assigns cells to the requested nodes, at a cost that is nearly independent of tree depth.

    Each joint bin maps to a bitmask of compatible nodes, and a cell's nodes are the bitwise AND of
    the masks of its joint bins. Nodes are indexed consecutively from 0 across all labels.
    """

    def __init__(self, requests: HistogramRequests, groups: list[FeatureGroup]) -> None:
        nodes = [
            (label, node)
            for label, (_, label_nodes) in enumerate(requests)
            for node in label_nodes
        ]
        self.nodes = len(nodes)
        self._parts = []
        for offset in range(0, len(nodes), NODES_PER_MASK):
            node_batch = nodes[offset : offset + NODES_PER_MASK]
            mask_type = np.min_scalar_type(2 ** len(node_batch) - 1).type
            feature_masks = {
                feature: np.full(group[feature], ~mask_type(0))
                for group in groups
                for feature in group
            }
            label_masks: dict[int, np.integer] = {}
            for bit_index, (label, node) in enumerate(node_batch):
                bit = mask_type(1 << bit_index)
                label_masks[label] = label_masks.get(label, 0) | bit
                while node > ROOT_NODE:
                    node, is_right = divmod(node, 2)
                    feature, split_bin = requests[label][0][node]
                    feature_masks[feature][
                        slice(split_bin + 1) if is_right else slice(split_bin + 1, None)
                    ] &= ~bit
            group_masks = [
                reduce(np.bitwise_and.outer, map(feature_masks.get, group))
                for group in groups
            ]
            self._parts.append((offset, group_masks, label_masks))

    def find(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield a label, the node index of bit 0, and each cell's node bit (0 if unmatched)."""
        for offset, group_masks, label_masks in self._parts:
            cell_masks = reduce(
                iand, (mask.take(code) for mask, code in zip(group_masks, codes))
            )
            for label, label_mask in label_masks.items():
                yield label, offset, cell_masks & label_mask


def _bin_tables(
    tables: Sequence[DataFrame], num_labels: int, training: Training
) -> tuple[RDD[Block], Sequence[list[np.ndarray]], Sequence[list[FeatureGroup]]]:
    """Return the initial blocks of all tables, and each table's bin edges and feature groups."""
    spark = tables[0].sparkSession
    estimate_tasks = partial(tasks_per_pass, spark, fits=1, min_rows=MIN_ROWS_PER_TASK)
    joint_bin_limit = min(
        MAX_JOINT_BINS, MAX_JOINT_SUMS / (num_labels * 2 ** (training.depth - 2))
    )

    def bin_table(
        table: int,
    ) -> tuple[RDD[Block], list[np.ndarray], list[FeatureGroup], int]:
        df = tables[table]
        row_count = tables[table].count()
        num_partitions = align_tasks_to_cores(
            spark, estimate_tasks(row_count), PARTITIONS_PER_TASK
        )
        bin_edges, cells = compute_edges_and_cells(
            df, len(df.columns) - num_labels, training.bins, num_partitions
        )
        max_joint_bins = max(
            min(row_count / num_partitions / ROWS_PER_JOINT_BIN, joint_bin_limit),
            MIN_JOINT_BINS,
        )
        groups = _group_features(
            [len(edges) + 1 for edges in bin_edges], max_joint_bins
        )
        return (
            cells.map(partial(_init_block, table, groups)),
            bin_edges,
            groups,
            row_count,
        )

    blocks, bin_edges, groups, row_counts = zip(
        *parallel_map(spark, bin_table, range(len(tables)))
    )
    num_partitions = align_tasks_to_cores(
        spark, estimate_tasks(sum(row_counts)), PARTITIONS_PER_TASK
    )
    return spark.sparkContext.union(blocks).coalesce(num_partitions), bin_edges, groups


def _grow_trees(
    trees: list[list[_TreeBuilder]],
    blocks: RDD[Block],
    groups: Sequence[list[FeatureGroup]],
    reduce_depth: int,
) -> None:
    """Grow one tree per table and label, using one pass over the data per level."""
    while any(tree.wanted for table_trees in trees for tree in table_trees):
        requests = [
            [(tree.splits, tree.wanted) for tree in table_trees]
            for table_trees in trees
        ]
        reuse_root_counts = (
            trees[0][0].wanted == [ROOT_NODE] and trees[0][0].root_counts is not None
        )
        histogram_fn = _compute_root_histograms if reuse_root_counts else _histograms
        partials = blocks.mapPartitions(
            partial(_compute_partition_histograms, histogram_fn, requests, groups)
        )
        totals = (
            partials.treeReduce(_merge_histograms, reduce_depth)
            if reduce_depth > 1
            else partials.reduce(_merge_histograms)
        )
        for table, table_histograms in totals.items():
            histograms = iter(table_histograms)
            for tree in trees[table]:
                tree.add_level(histograms)


def _init_block(table: int, groups: list[FeatureGroup], cells: Cells) -> Block:
    bins, labels, weights = cells
    codes = [
        np.ravel_multi_index(bins[list(group)], list(group.values()))
        for group in groups
    ]
    code_dtype = np.min_scalar_type(_stride(groups) - 1)
    return table, np.array(codes, code_dtype), weights, weights * (2.0 * labels - 1)


def _update_residuals(
    steps: list[list[tuple[Splits, dict[int, float]]]],
    groups: Sequence[list[FeatureGroup]],
    blocks: Iterable[Block],
) -> Iterator[Block]:
    """Yield the blocks with their residuals updated for the latest trees.

    Half a residual's magnitude is the predicted probability of the wrong label. Each leaf scales
    the odds of the correct label by a factor, so margins do not need to be stored.
    """
    _freeze_gc()
    for table, table_blocks in groupby(blocks, itemgetter(0)):
        finder = _NodeFinder(steps[table], groups[table])
        margins = [margin for _, leaves in steps[table] for margin in leaves.values()]
        odds_factors = {}
        for offset in range(0, len(margins), NODES_PER_MASK):
            # The trailing zero margin is a no-op for cells whose leaf is in another mask.
            batch_margins = [*margins[offset : offset + NODES_PER_MASK], 0.0]
            odds_factors[offset] = np.exp(np.outer(batch_margins, [-2, 2])).ravel()
        for _, codes, weights, residuals in table_blocks:
            updated = residuals.copy()
            prob_scale = 0.5 / weights
            for label, offset, bits in finder.find(codes):
                residual = updated[label]
                leaf_indices = np.bitwise_count(bits - 1)
                error_prob = np.abs(residual)
                error_prob *= prob_scale
                divisor = 1 - error_prob
                divisor *= odds_factors[offset].take(
                    leaf_indices + leaf_indices + (residual > 0), mode="clip"
                )
                divisor += error_prob
                residual /= divisor
            yield table, codes, weights, updated


def _compute_partition_histograms(
    summed: Callable[..., np.ndarray],
    requests: list[HistogramRequests],
    groups: Sequence[list[FeatureGroup]],
    blocks: Iterable[Block],
) -> Iterator[Histograms]:
    _freeze_gc()
    for table, table_blocks in groupby(blocks, itemgetter(0)):
        if any(nodes for _, nodes in requests[table]):
            yield {table: summed(requests[table], groups[table], table_blocks)}


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run GC after each task, and scanning library objects can take longer than the task.
    """
    if len(gc.get_objects()) > GC_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()


def _merge_histograms(some: Histograms, others: Histograms) -> Histograms:
    return {table: some.get(table, 0) + others.get(table, 0) for table in some | others}


def _compute_root_histograms(
    requests: HistogramRequests, groups: list[FeatureGroup], blocks: Iterable[Block]
) -> np.ndarray:
    """Compute each label's root histogram like ``_histograms``, but without row counts.

    Labels are aggregated in pairs, packed into the real and imaginary parts of a complex number.
    """
    num_labels = len(requests)
    sums = np.zeros((len(groups), math.ceil(num_labels / 2), _stride(groups)), complex)
    for _, codes, weights, residuals in blocks:
        terms = np.zeros((sums.shape[1], len(weights)), complex)
        terms.real, terms.imag[: num_labels // 2] = residuals[::2], residuals[1::2]
        for group_sums, code in zip(sums, codes):
            for pair_sums, term in zip(group_sums, terms):
                np.add.at(pair_sums, code, term)
    pair_histograms = _to_feature_histograms(sums, groups)
    return 1j * np.array(
        [part for pair in pair_histograms for part in (pair.real, pair.imag)][
            :num_labels
        ]
    )


def _histograms(
    requests: HistogramRequests, groups: list[FeatureGroup], blocks: Iterable[Block]
) -> np.ndarray:
    """Aggregate blocks of one table into a histogram per requested node, ordered by label."""
    finder = _NodeFinder(requests, groups)
    stride = _stride(groups)
    sums = np.zeros((len(groups), finder.nodes * stride), complex)
    typed_stride = np.min_scalar_type(sums.shape[1]).type(stride)
    for _, codes, weights, residuals in blocks:
        for label, offset, bits in finder.find(codes):
            (cell_indices,) = (bits != 0).nonzero()
            starts = np.bitwise_count(bits.take(cell_indices) - 1) * typed_stride
            terms = np.empty(len(cell_indices), complex)
            terms.real, terms.imag = weights.take(cell_indices), residuals[label].take(
                cell_indices
            )
            for group_sums, code in zip(
                sums[:, offset * stride :], codes.take(cell_indices, axis=1)
            ):
                np.add.at(group_sums, starts + code, terms)
    return _to_feature_histograms(sums.reshape(len(groups), -1, stride), groups)


def _to_feature_histograms(sums: np.ndarray, groups: list[FeatureGroup]) -> np.ndarray:
    """Marginalize sums indexed by feature group, node and joint bin into per-node histograms."""
    num_nodes = sums.shape[1]
    bins_per_feature = [num_bins for group in groups for num_bins in group.values()]
    histograms = np.zeros(
        (num_nodes, len(bins_per_feature), max(bins_per_feature)), complex
    )
    for group_sums, group in zip(sums, groups):
        remaining = group_sums[:, : math.prod(group.values())]
        for feature, num_bins in group.items():
            by_bin = remaining.reshape(num_nodes, num_bins, -1)
            histograms[:, feature, :num_bins], remaining = by_bin.sum(
                axis=2
            ), by_bin.sum(axis=1)
    return histograms


def _group_features(
    bins_per_feature: Sequence[int], max_joint_bins: float
) -> list[FeatureGroup]:
    """Greedily pack features into a small number of balanced groups.

    A group's joint bins are capped at ``max_joint_bins`` or the largest feature's bin count,
    whichever is greater.
    """
    for num_groups in count(1):
        groups: list[FeatureGroup] = [{} for _ in range(num_groups)]
        for feature, num_bins in sorted(
            enumerate(bins_per_feature), key=lambda item: -item[1]
        ):
            min(groups, key=lambda group: (math.prod(group.values()), len(group)))[
                feature
            ] = num_bins
        if _stride(groups) <= max(max_joint_bins, *bins_per_feature):
            # Match the sort order of the cells, so that adjacent cells get nearby joint bins.
            return [dict(sorted(group.items())) for group in groups]


def _stride(groups: list[FeatureGroup]) -> int:
    return max(math.prod(group.values()) for group in groups)
