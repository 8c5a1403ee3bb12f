"""Join and aggregation helpers for skewed keys and for inputs of very different sizes."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from mailtide.functions.columns import typed_literal
from mailtide.session import get_shuffle_partitions
from mailtide.sources.scratch import stage

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
PROBE_FRACTION = 0.01
MIN_SAMPLE_HITS = 20
MAX_HOT_KEYS = 10_000
SALT_BUCKETS_PER_TASK = 8
# A task sorts or hashes its whole partition, so larger tables get more partitions, not larger ones.
ROWS_PER_TASK = 400_000
# Maximum lookup size per task, in stored bytes, for a shuffle hash join, whose table can't spill.
HASHED_BYTES_PER_TASK = 2**20


class SkewProbe:
    """Lazily estimates a table's size and hot keys for any number of joins in a single scan."""

    def __init__(self, df: DataFrame, *join_keys: str | Sequence[str]) -> None:
        self.rows = df
        self._joins = [_as_name_list(keys) for keys in join_keys]

    def busy(self, keys: Sequence[str]) -> dict[int, int]:
        """Map the hash of each hot key (at least half a partition) to its salt bucket count."""
        target_index = self._joins.index(list(keys))
        counts = {
            key_hash: count
            for join_index, key_hash, count in self._largest
            if join_index == target_index
        }
        samples_per_task = counts.pop(None, 0) / max(
            self._tasks, get_shuffle_partitions(self.rows.sparkSession)
        )
        return {
            key_hash: math.ceil(SALT_BUCKETS_PER_TASK * count / samples_per_task)
            for key_hash, count in counts.items()
            if count >= max(samples_per_task / 2, MIN_SAMPLE_HITS)
        }

    def spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key to the estimated task count, if it exceeds the default parallelism."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(self._tasks, *keys) if self._tasks > parallelism else df

    def spread_lookup(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``spread``, but hint a shuffle hash join to avoid a sort if partitions are small."""
        repartitioned = self.spread(lookup, keys)
        use_hash_join = (
            repartitioned is not lookup
            and _size(lookup) <= self._tasks * HASHED_BYTES_PER_TASK
        )
        return repartitioned.hint("shuffle_hash") if use_hash_join else repartitioned

    @cached_property
    def _tasks(self) -> int:
        totals = (
            count
            for join_index, key_hash, count in self._largest
            if (join_index, key_hash) == (0, None)
        )
        return math.ceil(sum(totals) / PROBE_FRACTION / ROWS_PER_TASK)

    @cached_property
    def _largest(self) -> list[Row]:
        """Collect the sample's rollup totals and the counts of its most frequent keys."""
        hashes = posexplode(array(*(xxhash64(*keys) for keys in self._joins)))
        sample = self.rows.sample(PROBE_FRACTION, seed=0).select(
            hashes.alias("join", "key_hash")
        )
        counts = (
            sample.rollup("join", "key_hash")
            .count()
            .filter(col("count") >= MIN_SAMPLE_HITS)
        )
        max_keys = max(2 * get_shuffle_partitions(self.rows.sparkSession), MAX_HOT_KEYS)
        return counts.orderBy(desc("count"), "key_hash").take(
            len(self._joins) * (max_keys + 1) + 1
        )


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "right"] = "inner",
    *,
    spread_by: str | Sequence[str],
    probe: DataFrame | SkewProbe | None = None,
) -> DataFrame:
    """Equi-join ``facts``, whose keys may be heavily skewed, to ``lookup``, whose keys are not.

    A side within ``spark.sql.autoBroadcastJoinThreshold`` is left for Spark to broadcast.
    Otherwise, each hot key (including null) is salted with a hash of ``spread_by``, and only the
    lookup rows for those keys are replicated across the salt buckets. Adaptive query execution
    can't be relied on for this, as it doesn't split a join that has an aggregate on either side.

    ``probe`` is a cheaper proxy for ``facts`` to sample for hot keys, such as their source table.
    With ``how="right"``, a hot key's lookup row may be returned unmatched several times, so
    aggregate by the join key afterwards.
    """
    keys = _as_name_list(on)
    if _fits_broadcast(facts) or (how != "right" and _fits_broadcast(lookup)):
        return facts.join(lookup, keys, how)
    if not isinstance(probe, SkewProbe):
        probe = SkewProbe(facts if probe is None else probe, keys)
    hot_keys = probe.busy(keys)
    if not hot_keys:
        return probe.spread(facts, keys).join(
            probe.spread_lookup(lookup, keys), keys, how
        )

    key_types = dict(facts.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(key_types[key]) for key in keys))
    buckets_by_hash = map_from_arrays(
        typed_literal(list(hot_keys), "array<bigint>"),
        typed_literal(list(hot_keys.values()), "array<int>"),
    )
    num_buckets = when(key_hash.isin(*hot_keys), buckets_by_hash[key_hash]).otherwise(1)
    salted_facts = facts.withColumn(
        "_piece", pmod(xxhash64(*_as_name_list(spread_by)), num_buckets).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    keys = [*keys, "_piece"]
    joined = probe.spread(salted_facts, keys).join(
        probe.spread_lookup(replicated_lookup, keys), keys, how
    )
    return joined.drop("_piece")


def skew_aware_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    probe: SkewProbe,
) -> DataFrame:
    """Group by all columns not in ``agg_funcs``, for ``keys`` that are nearly unique per row.

    Spark's partial aggregation would build a hash table as large as each input split while barely
    reducing the data. Here only hot keys are pre-aggregated, and other rows are shuffled directly
    to bounded partitions. Each function must be able to re-aggregate its own partial results, as
    sum, min and max can.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        grouped = input_df.groupBy(
            *(name for name in input_df.columns if name not in agg_funcs)
        )
        return grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    if _fits_broadcast(probe.rows):
        return aggregate(df)
    if hot_keys := probe.busy(keys):
        is_hot_key = xxhash64(*keys).isin(*hot_keys)
        df = df.filter(~is_hot_key).unionByName(aggregate(df.filter(is_hot_key)))
    return aggregate(probe.spread(df, keys))


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Semi-join ``table`` to the keys in ``batch`` when worthwhile; otherwise return it unfiltered.

    An outer or anti join of a small batch to a large table can't broadcast either side, and would
    shuffle the whole table. Broadcasting just the batch's keys first reduces that to a scan.
    """
    batch_keys = batch.select(*_as_name_list(on))
    if _fits_broadcast(table) or not _fits_broadcast(batch_keys):
        return table
    return table.join(batch_keys, _as_name_list(on), "left_semi")


def materialize_if_overestimated(lookup: DataFrame) -> DataFrame:
    """Stage a lookup far smaller than its source if Spark estimates it too large to broadcast."""
    return lookup if _fits_broadcast(lookup) else stage(lookup)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size(df) <= threshold


def _size(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _as_name_list(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)
