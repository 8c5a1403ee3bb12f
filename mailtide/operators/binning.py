"""Feature binning and row aggregation for decision tree training.

A tree only compares a value with its feature's candidate thresholds, the *bin edges*. Within a
task, rows with identical bins and labels are aggregated into one *cell*, weighted by row count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A feature summary: the number of low bits ignored, then the minimum, maximum and row count of
# each range of values that differ only in those bits.
ValueRanges = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# A dictionary-encoded chunk of rows: each column's distinct values and per-row indices into them.
EncodedChunk = list[tuple[np.ndarray, np.ndarray]]
# A block of cells: bin indices by feature, 0/1 labels by model, and weights.
Cells = tuple[np.ndarray, np.ndarray, np.ndarray]

MAX_RANGES = 2**14
ROWS_PER_CHUNK = 50_000
ROWS_PER_SORT = 1_000_000
# Small enough for a pass over one block to stay in the CPU cache.
CELLS_PER_BLOCK = 40_000


def compute_bin_edges(features_df: DataFrame, bins: int) -> list[np.ndarray]:
    """Compute the edges of ``bins`` equal-frequency bins for each column of finite doubles.

    Applies MLlib's rule to counts over all rows, independent of row order and partitioning.
    """
    return _bin_edges_from_chunks(
        _encode_chunks(features_df), len(features_df.columns), bins
    )


def build_cell_blocks(
    df: DataFrame, bin_edges: Sequence[np.ndarray], tasks: int
) -> RDD[Cells]:
    """Aggregate rows into sorted cell blocks. Expects the ``bin_edges`` features, then labels."""
    return _cells_from_chunks(df, _encode_chunks(df), bin_edges, tasks)


def compute_edges_and_cells(
    df: DataFrame, num_features: int, bins: int, tasks: int
) -> tuple[list[np.ndarray], RDD[Cells]]:
    """Compute bin edges for the first ``num_features`` columns and the cell blocks in one scan."""
    chunks = _encode_chunks(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bin_edges = _bin_edges_from_chunks(chunks, num_features, bins)
        return bin_edges, _cells_from_chunks(df, chunks, bin_edges, tasks)
    finally:
        chunks.unpersist()


def _encode_chunks(df: DataFrame) -> RDD[Row]:
    """Dictionary-encode rows in chunks, so each value is sorted and binned once per chunk."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _coalesce_chunks(_to_column_major(batches), ROWS_PER_CHUNK):
            values, indices = [], []
            for column in columns:
                encoded = pa.array(column + 0.0).dictionary_encode()
                index_dtype = np.min_scalar_type(len(encoded.dictionary))
                values.append(encoded.dictionary.to_numpy().tobytes())
                indices.append(encoded.indices.to_numpy().astype(index_dtype).tobytes())
            yield pa.record_batch({"distinct_values": [values], "places": [indices]})

    schema = "distinct_values array<binary>, places array<binary>"
    return _rows_to_arrays(df).mapInArrow(encode_batches, schema).rdd


def _unpack_chunk(piece: Row) -> EncodedChunk:
    columns = zip(map(np.frombuffer, piece.distinct_values), piece.places)
    return [
        (values, np.frombuffer(indices, np.min_scalar_type(len(values))))
        for values, indices in columns
    ]


def _bin_edges_from_chunks(
    chunks: RDD[Row], num_features: int, bins: int
) -> list[np.ndarray]:
    def summarize_partition(
        partition: Iterable[Row],
    ) -> Iterable[tuple[int, ValueRanges]]:
        summaries: dict[int, ValueRanges] = {}
        for chunk in map(_unpack_chunk, partition):
            for feature, (values, indices) in enumerate(chunk[:num_features]):
                ranges = (0, values, values, np.bincount(indices))
                summaries[feature] = (
                    _merge(summaries[feature], ranges)
                    if feature in summaries
                    else _merge(ranges)
                )
        return summaries.items()

    edges_by_feature = (
        chunks.mapPartitions(summarize_partition)
        .reduceByKey(_merge, num_features)
        .mapValues(lambda ranges: _equal_frequency_edges(ranges, bins))
        .collectAsMap()
    )
    return [edges_by_feature[feature] for feature in range(num_features)]


def _cells_from_chunks(
    df: DataFrame, chunks: RDD[Row], bin_edges: Sequence[np.ndarray], tasks: int
) -> RDD[Cells]:
    num_features = len(bin_edges)
    num_columns = len(df.columns)
    bin_dtype = np.min_scalar_type(max(map(len, bin_edges)))

    def bin_chunk(piece: Row) -> tuple[bytes]:
        values, indices = zip(*_unpack_chunk(piece))
        lookups = [*map(np.searchsorted, bin_edges, values), *values[num_features:]]
        return (
            b"".join(
                lookup.astype(bin_dtype).take(idx)
                for lookup, idx in zip(lookups, indices)
            ),
        )

    def build_blocks(batches: Iterable[Row]) -> Iterator[Cells]:
        unpacked = (
            np.frombuffer(packed, bin_dtype).reshape(num_columns, -1)
            for (packed,) in batches
        )
        for columns in _coalesce_chunks(unpacked, ROWS_PER_SORT):
            yield from _aggregate_cells(columns, num_features)

    binned_df = df.sparkSession.createDataFrame(chunks.map(bin_chunk), "packed binary")
    # Repartition to avoid skew: file splits can be empty, and every pass waits for its largest task.
    return binned_df.repartition(tasks).rdd.mapPartitions(build_blocks)


def _rows_to_arrays(df: DataFrame) -> DataFrame:
    """Pack each row into one array, which Spark sends to Python much faster than many columns."""
    return df.select(
        array(*(col(name).cast("double") for name in df.columns)).alias("row")
    )


def _to_column_major(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert each non-empty ``_rows_to_arrays`` batch to an array of shape (columns, rows)."""
    for batch in filter(len, batches):
        yield batch["row"].flatten().to_numpy().reshape(len(batch), -1).T.copy()


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate column-major chunks until they reach ``min_rows``. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += chunk.shape[1]
        if buffered_rows >= min_rows:
            yield np.hstack(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _aggregate_cells(columns: np.ndarray, num_features: int) -> Iterator[Cells]:
    columns = columns.take(np.lexsort(columns[::-1]), axis=1)
    starts = np.flatnonzero(
        np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))
    )
    row_counts = np.diff(starts, append=columns.shape[1])
    for offset in range(0, len(starts), CELLS_PER_BLOCK):
        block = slice(offset, offset + CELLS_PER_BLOCK)
        cells = columns.take(starts[block], axis=1)
        weights = row_counts[block]
        yield cells[:num_features], cells[num_features:], weights.astype(
            np.min_scalar_type(weights.max())
        )


def _merge(*parts: ValueRanges) -> ValueRanges:
    """Merge value range summaries at the finest resolution that ``MAX_RANGES`` allows."""
    ignored_bits, *columns = zip(*parts)
    lows, highs, row_counts = map(np.concatenate, columns)
    order = np.argsort(lows)
    lows = lows[order]
    highs = highs[order]
    row_counts = row_counts[order]
    for bits in count(max(ignored_bits)):
        keys = lows.view(np.int64) >> bits
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        if len(starts) <= MAX_RANGES:
            break
    return (
        bits,
        lows[starts],
        np.maximum.reduceat(highs, starts),
        np.add.reduceat(row_counts, starts),
    )


def _equal_frequency_edges(ranges: ValueRanges, bins: int) -> np.ndarray:
    """Pick the midpoints between ranges whose cumulative counts are nearest each bin's target."""
    _, lows, highs, row_counts = ranges
    midpoints = (highs[:-1] + lows[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cumulative_counts = np.cumsum(row_counts).tolist()
    rows_per_bin = cumulative_counts[-1] / bins
    edges, target_count = [], rows_per_bin
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += rows_per_bin
    return np.array(edges)
