"""Helpers for processing Arrow batches with NumPy in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from mailtide.llm.cluster import ship_library

# Intermediate arrays use tens of bytes per byte of text, so this limits a task to tens of MB.
CHUNK_BYTES = 1 << 20
# Added to each row's text size to cap the number of short rows in a chunk.
ROW_OVERHEAD_BYTES = 256


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes of text each. A text is never split."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    offsets = find_run_offsets(np.cumsum(row_sizes) // chunk_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, treating nulls as empty."""
    ship_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_chunk_slices(texts, chunk_bytes):
                yield func(texts[row_slice].fill_null(""))

    return arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, cut_after: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks, keeping rows with the same key together.

    The input must be sorted by ``key`` and have a ``text`` column. A group with more than
    ``cut_after`` rows may be split across chunks, with its first row repeated to start each part.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            chunk = batch[row_slice]
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffered and buffered[0][key][0].as_py() != keys[0]
            ):
                yield pa.concat_batches([*buffered, chunk[:last_group_start]])
                buffered = []
            elif cut_after is not None and sum(map(len, buffered)) > cut_after:
                yield pa.concat_batches(buffered)
                buffered = [buffered[0][:1]]
            buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets, inverting ``get_string_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
