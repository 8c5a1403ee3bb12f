"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so data is partitioned by content:

1. Each window of words has an *anchor* (a minimizer): the lowest hash among its shorter n-grams.
   Consecutive windows with the same anchor form a *passage*. Identical windows have the same anchor
   regardless of position.
2. Passages whose anchor occurs in no other document are skipped. One copy of each remaining passage
   is extracted and sent to its anchor's shard.
3. Each shard indexes its passages and queries the index with them. The matching statistics give the
   intervals found in an earlier document, which are joined back to every occurrence of the passage.

A skewed anchor with many distinct passages, as at the edges of boilerplate, is spread across all
shards. Each shard emits the windows it found no earlier match for, from at most one document each.
These are compared in a second pass, partitioned by the full window text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from mailtide.llm.batches import (
    lengths_to_offsets,
    list_array,
    iter_chunk_slices,
    concat_ranges,
    find_run_offsets,
    struct_array,
    rebatch_by_key,
)
from mailtide.llm.cluster import ship_library, stage
from mailtide.llm.fm_index import SEPARATOR, FMIndex
from mailtide.llm.rows import (
    ROW_KEY,
    row_id,
    row_key,
    row_variant,
    unique_column_name,
    expand_struct,
)
from mailtide.llm.words import Words

Batches = Iterator[pa.RecordBatch]

# Anchor length as a fraction of the window. Shorter anchors match by chance more often, and
# longer ones produce more passages.
ANCHOR_FRACTION = 0.4

PASSAGE_KEY = ["anchor", "digest"]
OCCURRENCE_SCHEMA = (
    "anchor long, digest long, row_id long, row_variant long, start int, length int"
)
PASSAGE_SCHEMA = "anchor long, digest long, first long, last long, crowded boolean, begin int, text string"
# Words ``begin`` to ``end`` of a passage are duplicates in its first document, or in all subsequent
# ones if ``later`` is set. A non-null ``text`` instead marks a window awaiting a cross-shard check.
MATCH_SCHEMA = "anchor long, digest long, first long, later boolean, begin int, end int, text string"
REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowd: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and must match exactly. All matches are computed against the
    original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based, end-exclusive
    word positions) and ``kept_text`` (the remaining words joined by single spaces).

    Null and empty texts have no words, and nothing is removed from texts shorter than the window.
    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    ``crowd`` is the skew threshold: the maximum number of passages that one anchor sends to one
    shard. It does not affect the result.
    """
    if window < 1 or crowd < 1:
        raise ValueError("window and crowd must be at least 1")
    ship_library(docs.sparkSession)
    occurrences_df = _find_shared_occurrences(docs, window)
    matches_df = _search_shards(
        _extract_distinct_passages(docs, occurrences_df, crowd), window, crowd
    )

    span = struct(
        (col("start") + col("begin")).alias("start"),
        (col("start") + col("end")).alias("end"),
    )
    spans_df = (
        occurrences_df.join(matches_df, PASSAGE_KEY)
        .filter(col("later") == (col("row_id") > col("first")))
        .groupBy(*ROW_KEY)
        .agg(collect_set(span))
    )
    spans_col = unique_column_name(docs, "spans")
    removal_result = arrow_udf(_remove_spans, REMOVAL_RESULT_SCHEMA)("text", spans_col)
    return expand_struct(
        _join_on_row_key(docs, spans_df, spans_col, "left"), removal_result
    ).drop(spans_col)


def _join_on_row_key(
    docs: DataFrame, arrays_df: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join the array column of ``arrays_df`` to ``docs`` on ``ROW_KEY``, naming it ``output_col``.

    Joining on expressions leaves ``docs`` unchanged, so both callers can reuse the same shuffle.
    """
    id_col, variant_col = (unique_column_name(docs, column) for column in ROW_KEY)
    join_condition = (row_id() == col(id_col)) & (row_variant() == col(variant_col))
    return docs.join(
        arrays_df.toDF(id_col, variant_col, output_col), join_condition, how
    ).drop(id_col, variant_col)


def _find_shared_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return the passage occurrences whose anchor appears under more than one document id."""
    texts_df = docs.select(*row_key(), "text")
    occurrences_df = stage(
        texts_df.mapInArrow(
            partial(_emit_passage_occurrences, window=window), OCCURRENCE_SCHEMA
        )
    )
    anchors_df = occurrences_df.groupBy("anchor").agg(
        (F.min("row_id") < F.max("row_id")).alias("shared")
    )
    shared_anchors_df = stage(anchors_df.filter("shared").select("anchor"))
    return stage(occurrences_df.join(shared_anchors_df, "anchor", "left_semi"))


def _emit_passage_occurrences(batches: Batches, window: int) -> Batches:
    ngram_size = max(1, round(window * ANCHOR_FRACTION))
    ngrams_per_window = window - ngram_size + 1
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = Words(batch["text"][chunk])
            window_starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
            if not len(window_starts):
                continue
            ngram_starts = np.arange(len(words) - ngram_size + 1)
            anchors = _sliding_min(
                words.span_hashes(ngram_starts, ngram_starts + ngram_size),
                ngrams_per_window,
            )[window_starts]
            run_offsets = np.union1d(
                find_run_offsets(anchors),
                find_run_offsets(words.text_of[window_starts]),
            )

            # Periodic text can keep the same anchor indefinitely, so split long runs to cap the length.
            num_splits = -(-np.diff(run_offsets) // ngrams_per_window)
            first_window = (
                np.repeat(run_offsets[:-1], num_splits)
                + concat_ranges(0 * num_splits, num_splits) * ngrams_per_window
            )
            starts = window_starts[first_window]
            lengths = np.diff(first_window, append=len(window_starts)) + window - 1
            text_idx = words.text_of[starts]
            yield pa.record_batch(
                {
                    "anchor": anchors[first_window].view(np.int64),
                    "digest": words.span_hashes(starts, starts + lengths).view(
                        np.int64
                    ),
                    **{
                        column: batch[column][chunk].take(text_idx)
                        for column in ROW_KEY
                    },
                    "start": (starts - words.bounds[text_idx]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                }
            )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_distinct_passages(
    docs: DataFrame, occurrences_df: DataFrame, crowd: int
) -> DataFrame:
    """Return each distinct passage's text and the first and last document ids that contain it."""
    passages_df = stage(
        occurrences_df.groupBy(PASSAGE_KEY)
        .agg(
            F.min(struct(*ROW_KEY, "start", "length")).alias("place"),
            F.max("row_id").alias("last"),
        )
        .select(*PASSAGE_KEY, "place.*", "last")
    )
    anchor_skew_df = passages_df.groupBy("anchor").agg(
        (count("*") > crowd).alias("crowded")
    )
    slice_spec = struct(
        *PASSAGE_KEY,
        col("row_id").alias("first"),
        "last",
        col("crowded").isNotNull().alias("crowded"),
        "start",
        "length",
    )
    slice_specs_df = (
        passages_df.join(stage(anchor_skew_df.filter("crowded")), "anchor", "left")
        .groupBy(*ROW_KEY)
        .agg(collect_list(slice_spec))
    )
    joined_df = _join_on_row_key(
        docs.select("doc_id", "text"), slice_specs_df, "orders", "inner"
    )
    return (
        joined_df.select(*row_key(), "text", "orders")
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(_slice_passages, PASSAGE_SCHEMA)
    )


def _slice_passages(batches: Batches) -> Batches:
    last_key = None
    for batch in batches:
        keys = list(zip(*(batch[column].to_pylist() for column in ROW_KEY)))
        batch = batch.filter(
            [key != prev_key for key, prev_key in zip(keys, [last_key, *keys])]
        )
        last_key = keys[-1]
        for chunk in iter_chunk_slices(batch["text"]):
            words = Words(batch["text"][chunk])
            spec_lists = batch["orders"][chunk]
            slice_specs = pa.RecordBatch.from_struct_array(spec_lists.flatten())
            lengths = slice_specs["length"].to_numpy()
            text_starts = np.repeat(
                words.bounds[:-1], spec_lists.value_lengths().to_numpy()
            )
            word_idx = concat_ranges(
                text_starts + slice_specs["start"].to_numpy(), lengths
            )
            yield (
                slice_specs.drop_columns(["start", "length"])
                .append_column("begin", pa.array(0 * lengths))
                .append_column(
                    "text", words.joined(word_idx, lengths_to_offsets(lengths))
                )
            )


def _search_shards(passages_df: DataFrame, window: int, crowd: int) -> DataFrame:
    def repartition_and_search(
        df: DataFrame, group_key: Column, partition_key: Column
    ) -> DataFrame:
        return (
            df.withColumn("group", group_key)
            .repartition(partition_key)
            .sortWithinPartitions("group", "first")
            .mapInArrow(
                partial(_search_partition, window=window, crowd=crowd), MATCH_SCHEMA
            )
        )

    first_pass_key = when(col("crowded"), col("digest")).otherwise(col("anchor"))
    first_pass_df = repartition_and_search(passages_df, col("anchor"), first_pass_key)
    windows_df = first_pass_df.withColumns(
        {"last": col("first"), "crowded": lit(False)}
    )
    second_pass_key = when(col("text").isNull(), col("digest")).otherwise(
        xxhash64("text")
    )
    return repartition_and_search(windows_df, second_pass_key, col("group")).drop(
        "text"
    )


def _search_partition(batches: Batches, window: int, crowd: int) -> Batches:
    """Search rows with non-null text one shard at a time, passing existing matches through."""
    for shard in rebatch_by_key(batches, "group", cut_after=crowd):
        if shard["text"].null_count:
            columns = [*PASSAGE_KEY, "first", "later", "begin", "end", "text"]
            yield shard.filter(shard["text"].is_null()).select(columns)
            shard = shard.filter(shard["text"].is_valid())
        if len(shard):
            yield from _ShardIndex(shard, window).findings()


class _ShardIndex:
    """An FM-index over one shard's passages, dictionary-encoded as a sequence of word ids."""

    def __init__(self, passages: pa.RecordBatch, window: int) -> None:
        self.passages, self.window = passages, window
        word_lists = pc.split_pattern(passages["text"], " ")
        words = word_lists.flatten().dictionary_encode()
        word_offsets = word_lists.offsets.to_numpy().astype(np.int64)
        self.vocabulary = words.dictionary
        self.symbols = np.insert(
            words.indices.to_numpy() + 1, word_offsets[1:], SEPARATOR
        )
        self.starts = word_offsets[:-1] + np.arange(len(passages))
        self.ends = self.starts + np.diff(word_offsets)
        self.ages = np.unique(passages["first"].to_numpy(), return_inverse=True)[1]
        self.index = FMIndex(self.symbols, self.ages)

    def findings(self) -> Batches:
        """Yield matches and unmatched windows.

        Each passage is queried once for its first document and once for all later ones together.
        """
        has_later = self.passages["last"].to_numpy() > self.passages["first"].to_numpy()
        match_lengths = self._statistics(np.arange(len(self.passages)), self.ages)
        later_match_lengths = self._statistics(np.flatnonzero(has_later), self.ages + 1)
        yield self._intervals(match_lengths, later=False)
        yield self._intervals(later_match_lengths, later=True)
        yield self._new_windows(match_lengths)

    def _statistics(self, passage_idx: np.ndarray, doc_ranks: np.ndarray) -> np.ndarray:
        queries = (
            self.starts[passage_idx],
            self.ends[passage_idx],
            doc_ranks[passage_idx],
        )
        return self.index.matching_statistics(
            self.symbols, *queries, at_least=self.window
        )

    def _intervals(self, match_lengths: np.ndarray, later: bool) -> pa.RecordBatch:
        """Return matches of at least ``window`` words that are not a suffix of a longer match."""
        positions = np.flatnonzero(
            (match_lengths >= self.window)
            & (np.roll(match_lengths, 1) <= match_lengths)
        )
        return self._report(
            positions,
            match_lengths[positions],
            later,
            pa.nulls(len(positions), pa.string()),
        )

    def _new_windows(self, match_lengths: np.ndarray) -> pa.RecordBatch:
        """Return the windows of skewed anchors that match no earlier document in this shard."""
        is_skewed = self.passages["crowded"].to_numpy(zero_copy_only=False)
        positions = concat_ranges(
            self.starts[is_skewed],
            (self.ends - self.starts - self.window + 1)[is_skewed],
        )
        positions = positions[match_lengths[positions] < self.window]
        widths = np.full(len(positions), self.window)
        words = self.vocabulary.take(self.symbols[concat_ranges(positions, widths)] - 1)
        texts = pc.binary_join(
            list_array(words.cast(pa.string()), lengths_to_offsets(widths)), " "
        )
        return self._report(positions, widths, False, texts)

    def _report(
        self, positions: np.ndarray, lengths: np.ndarray, later: bool, texts: pa.Array
    ) -> pa.RecordBatch:
        passage_idx = np.searchsorted(self.ends, positions)
        begin = (
            positions
            - self.starts[passage_idx]
            + self.passages["begin"].to_numpy()[passage_idx]
        )
        return pa.record_batch(
            {
                **{
                    name: self.passages[name].take(passage_idx)
                    for name in (*PASSAGE_KEY, "first")
                },
                "later": np.full(len(positions), later),
                "begin": begin.astype(np.int32),
                "end": (begin + lengths).astype(np.int32),
                "text": texts,
            }
        )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in iter_chunk_slices(texts):
            words, flat_spans = Words(texts[chunk]), spans[chunk].flatten()
            spans_per_text = spans[chunk].value_lengths().fill_null(0).to_numpy()
            text_starts = np.repeat(words.bounds[:-1], spans_per_text)
            start_counts, end_counts = (
                np.bincount(
                    text_starts + flat_spans.field(endpoint).to_numpy(),
                    minlength=len(words) + 1,
                )
                for endpoint in ("start", "end")
            )
            is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
            kept_idx = np.flatnonzero(~is_removed)
            kept_offsets = np.searchsorted(kept_idx, words.bounds)
            yield struct_array(
                n_words=words.counts,
                n_removed=words.counts - np.diff(kept_offsets),
                removed_spans=_mask_to_spans(is_removed, words),
                kept_text=words.joined(kept_idx, kept_offsets),
            )


def _mask_to_spans(mask: np.ndarray, words: Words) -> pa.Array:
    """Convert a per-word boolean mask to a list of contiguous spans for each text."""
    run_offsets = np.union1d(find_run_offsets(mask), words.bounds)
    run_mask = mask[run_offsets[:-1]]
    starts = run_offsets[:-1][run_mask]
    ends = run_offsets[1:][run_mask]
    span_offsets = np.searchsorted(starts, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
    spans = struct_array(
        start=(starts - text_starts).astype(np.int32),
        end=(ends - text_starts).astype(np.int32),
    )
    return list_array(spans, span_offsets)
