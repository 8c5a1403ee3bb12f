"""Top-row selection, ranking and row numbering without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from mailtide.functions.columns import ColumnOrName, typed_literal
from mailtide.sources.scratch import stage


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], *sort_columns: ColumnOrName
) -> DataFrame:
    """Return the row with the highest ``sort_columns`` for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    top_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*sort_columns)).alias("_best")
    )
    return top_df.select(*keys, "_best.*")


def rank_top_n(df: DataFrame, n: int, *sort_columns: ColumnOrName) -> DataFrame:
    """Return the first ``n`` rows by ``sort_columns``, with a 1-based rank in ``place``.

    Each task keeps its local top N, so the unpartitioned window only sees the global top N.
    """
    top_df = df.orderBy(*sort_columns).limit(n)
    return top_df.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_columns))
    )


def add_row_numbers(
    df: DataFrame, column_name: str, *, after: int = 0, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a column of consecutive row numbers starting at ``after + 1``.

    Rows are numbered in ``order_by`` order, or without a shuffle if it is empty. Each partition is
    numbered locally and then offset by the sizes of the preceding partitions. The rows are staged
    in between, so both steps see the same partitions even if tasks are retried. Only one summary
    row per partition is collected to the driver.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    position_columns = {
        "_partition": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    staged_df = stage(ordered_df.withColumns(position_columns))
    partition_stats = sorted(
        staged_df.groupBy("_partition").agg(F.min("_position"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    last_row_number = after
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = last_row_number + 1 - first_position
        last_row_number += row_count
    row_number = (
        col("_position") + typed_literal(offsets, "array<bigint>")[col("_partition")]
    )
    return staged_df.withColumn(column_name, row_number).drop(*position_columns)
