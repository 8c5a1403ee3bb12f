"""Exact top-k inner product search, with one M-tree per shard of candidate vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from mailtide.llm.cluster import ship_library
from mailtide.llm.mtree import PAGE_CAPACITY, MTree

# Queries are batched so that one tree search step gathers about this many vector components.
COMPONENTS_PER_STEP = 1 << 20
# Inner products cannot overflow the score type while squared norms stay below these limits.
MAX_SQUARED_LENGTH = {"long": 9.2e18, "double": 1e300}


def quantise(vector: Column, scale: int) -> Column:
    """Map each component x to the integer floor(scale * x), or to null if it is not finite."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs need ``vec_id`` and ``embedding`` columns. The output has ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Scores are exact longs if both embeddings are integral,
    and doubles otherwise. Ties go to the smaller id, and a query with fewer than ``k`` candidates
    returns all of them. Shorter vectors are zero-padded, so an empty vector scores 0.

    Rows are dropped if the id, the vector or any component is null, or if the vector is non-finite
    or its norm is large enough to overflow a score. Duplicate candidates get consecutive ranks.
    Queries are deduplicated by id, keeping the smallest vector.

    Each task holds about ``block_rows`` queries and as many candidates, and returns ``k`` rows per
    query. The partitioning hash includes the id, so a very common vector does not cause skew.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    spark = candidates.sparkSession
    ship_library(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    min_shards = math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(min_shards, math.ceil(candidates.count() / block_rows))

    unique_queries = (
        _filter_valid_vectors(queries, score_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    row_hash = xxhash64("vec_id", "embedding")
    first_cell = pmod(row_hash, lit(num_blocks)) * num_shards
    cells = _assign_to_cells(
        unique_queries, True, sequence(first_cell, first_cell + num_shards - 1)
    ).union(
        _assign_to_cells(
            _filter_valid_vectors(candidates, score_type),
            False,
            sequence(
                pmod(row_hash, lit(num_shards)),
                lit(num_blocks * num_shards - 1),
                lit(num_shards),
            ),
        )
    )
    hits = (
        cells.repartitionById(num_blocks * num_shards, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _search_cell(cell, k, skip_own_id),
            f"query_id long, vec_id long, score {score_type}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    components = col("embedding").cast("array<double>")
    squared_norm = aggregate(components, lit(0.0), lambda acc, x: acc + x * x)
    return df.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH[element_type])
    ).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )


def _assign_to_cells(df: DataFrame, is_query: bool, cell_ids: Column) -> DataFrame:
    cell = explode(cell_ids.cast("array<int>")).alias("cell")
    return df.select("vec_id", "embedding", lit(is_query).alias("is_query"), cell)


def _search_cell(cell: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    ids = cell["vec_id"].to_numpy()
    vectors = _to_matrix(cell["embedding"].combine_chunks())
    is_query = cell["is_query"].to_numpy()
    query_indices = np.flatnonzero(is_query)
    results = [
        pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": vectors.ravel()[:0]})
    ]
    if 0 < len(query_indices) < len(ids):
        tree = MTree(ids[~is_query], vectors[~is_query])
        batch_size = max(1, COMPONENTS_PER_STEP // (PAGE_CAPACITY * vectors.shape[1]))
        for batch in np.array_split(
            query_indices, math.ceil(len(query_indices) / batch_size)
        ):
            hits = tree.search(ids[batch] if skip_own_id else None, vectors[batch], k)
            id_columns = {
                "query_id": ids[batch][hits.query],
                "vec_id": tree.ids[hits.row],
            }
            results.append(pa.table({**id_columns, "score": hits.score}))
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
