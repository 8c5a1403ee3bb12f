"""Resample sources to target mixture weights using a Poisson-distributed copy count per document."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from mailtide.functions.columns import typed_literal
from mailtide.llm.batches import find_run_offsets
from mailtide.llm.cluster import ship_library, stage
from mailtide.llm.rows import unique_column_name, seeded_uniform
from mailtide.session import get_shuffle_partitions

# Broadcast the rates table if its estimated size is within this limit. Each row is counted as
# ROW_OVERHEAD_BYTES plus the byte length of its source name.
MAX_BROADCAST_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 64
# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1000
# Beyond this many standard deviations from the mean, the tail mass is below double precision.
TAIL_STDDEVS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for each source's target share of the output.

    If ``weights`` is set, shares are proportional to it; the key ``None`` refers to the null source,
    and unlisted sources are excluded. Otherwise a source's weight is ``size ** (1 / temperature)``:
    1 preserves the input shares, and higher values flatten them. The expected output size is
    ``epochs`` times the input size. Size is the document count, or the sum of ``size_column`` if set.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    size_column: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.epochs, *(self.weights or {}).values()]
        if not all(math.isfinite(value) and value >= 0 for value in values):
            raise ValueError("Weights and epochs must be finite and not negative")
        if not self.temperature > 0:
            raise ValueError("The temperature must be above 0")


def compute_source_rates(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``size``, ``target_weight`` and ``repeat_rate`` (copies per document) per ``source``.

    Weights are normalised over sources with a positive size. Null and negative sizes count as 0.
    """
    doc_size = greatest(mixture.size_column, lit(0)) if mixture.size_column else lit(1)
    sizes_df = docs.groupBy("source").agg(F.sum(doc_size.cast("double")).alias("size"))
    weight = when(col("size") > 0, _weight(mixture)).otherwise(0.0)
    weighted_df = stage(sizes_df.withColumn("weight", weight))
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()

    target_weight = col("weight") / (total_weight or 1.0)
    repeat_rate = try_divide(
        target_weight * mixture.epochs * (total_size or 0.0), "size"
    )
    return weighted_df.select(
        "source",
        "size",
        target_weight.alias("target_weight"),
        coalesce(repeat_rate, lit(0.0)).alias("repeat_rate"),
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Resample documents to the mixture's target weights and return them in a global random order.

    Each document's copy count (possibly 0) is Poisson-distributed with its source's rate as the
    mean. Sampling uses a hash of the seed, id and text, so the rows and their order are
    deterministic across retries and partitionings. Adds ``target_weight``, ``repeat_rate``,
    ``n_copies``, ``copy`` (zero-based) and ``shuffle_key``, the sort key in [0, 1).

    A null source is treated as a separate source. Null ids and null or empty texts are sampled
    normally, and duplicate rows get the same copy count. The result is empty if all weights are 0.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rates = compute_source_rates(docs, mixture).drop("size")
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    table_bytes, max_rate = rates.agg(
        F.sum(name_bytes + ROW_OVERHEAD_BYTES), F.max("repeat_rate")
    ).first()

    source_col = unique_column_name(docs, "source")
    draw_col = unique_column_name(docs, "draw")
    rates = rates.withColumnRenamed("source", source_col)
    # Above the limit, fall back to a plain shuffle join, where adaptive query execution can split
    # the partitions of a skewed source.
    if (table_bytes or 0) <= MAX_BROADCAST_BYTES:
        rates = broadcast(rates)
    copy_counts_df = (
        docs.drop("target_weight", "repeat_rate")
        .join(rates, col("source").eqNullSafe(col(source_col)))
        .withColumn(draw_col, seeded_uniform(mixture.seed, "doc_id", "text"))
        .withColumn(
            "n_copies", arrow_udf(_sample_copy_counts, "long")(draw_col, "repeat_rate")
        )
    )
    replicated_df = _replicate(copy_counts_df, spread=(max_rate or 0) > COPIES_PER_TASK)
    keyed_df = replicated_df.withColumn(
        "shuffle_key", seeded_uniform(mixture.seed, draw_col, "copy")
    )

    # The keys are uniform, so they can be range-partitioned without a sampling pass for the bounds.
    num_partitions = get_shuffle_partitions(spark)
    return (
        keyed_df.drop(source_col, draw_col)
        .repartitionById(
            num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key", "doc_id", "copy")
    )


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return, for each probability, the smallest count at which the Poisson CDF exceeds it.

    The PMF is computed from successive ratios in log space to avoid underflow for large means.
    """
    if mean == 0:
        return np.zeros(len(probabilities), np.int64)
    half_width = TAIL_STDDEVS * (math.sqrt(mean) + 2)
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_masses = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return counts[
        np.searchsorted(cumulative / cumulative[-1], probabilities, side="right")
    ]


def _weight(mixture: MixtureConfig) -> Column:
    if mixture.weights is None:
        return F.pow("size", 1 / mixture.temperature)
    weight_by_source = {
        name: float(weight)
        for name, weight in mixture.weights.items()
        if name is not None
    }
    source_weight = try_element_at(
        typed_literal(weight_by_source, "map<string,double>"),
        col("source").cast("string"),
    )
    null_source_weight = when(
        col("source").isNull(), float(mixture.weights.get(None, 0))
    )
    return coalesce(source_weight, null_source_weight, lit(0.0))


def _sample_copy_counts(draws: pa.Array, rates: pa.Array) -> pa.Array:
    probabilities = draws.to_numpy()
    means = rates.to_numpy()
    counts = np.zeros(len(means), np.int64)
    order = np.argsort(means)
    for indices in np.split(order, find_run_offsets(means[order]))[1:-1]:
        counts[indices] = poisson_quantiles(probabilities[indices], means[indices[0]])
    return pa.array(counts)


def _replicate(copy_counts_df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per ``copy`` in blocks, repartitioning the blocks first if ``spread`` is set."""
    start_col = unique_column_name(copy_counts_df, "first_copy")
    last_copy = col("n_copies") - 1
    block_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_TASK))
    )
    blocks_df = copy_counts_df.withColumn(start_col, explode(block_starts))
    if spread:
        blocks_df = blocks_df.repartition(
            get_shuffle_partitions(copy_counts_df.sparkSession),
            "doc_id",
            "text",
            start_col,
        )
    copy_indices = sequence(
        start_col, least(col(start_col) + COPIES_PER_TASK - 1, last_copy)
    )
    return blocks_df.withColumn("copy", explode(copy_indices)).drop(start_col)
