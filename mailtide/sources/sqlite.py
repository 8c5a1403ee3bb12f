"""Read tables from an SQLite file to migrate an existing mailing database."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailtide.session import get_shuffle_partitions
from mailtide.sources.tables import Table

ROWS_PER_BATCH = 10_000
# SQLite stores timestamps as text, so both timestamp and text columns are read as strings.
NUMERIC_TYPES = {"bigint": pa.int64(), "double": pa.float64()}


def read_sqlite(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, using one task per id range.

    Every task opens the file read-only, so on a cluster the path must be mounted on all nodes. A
    value that doesn't match its column's type fails the query.
    """
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    (key,) = table.key
    with closing(sqlite3.connect(uri, uri=True)) as driver_conn:
        min_id, max_id = (
            driver_conn.execute(f"SELECT {agg}({key}) FROM {table.name}").fetchone()[0]
            for agg in ("min", "max")
        )
    if min_id is None:
        return table.empty(spark)

    num_tasks = min(get_shuffle_partitions(spark), max_id - min_id + 1)
    bounds = [
        min_id + (max_id - min_id + 1) * task // num_tasks
        for task in range(num_tasks + 1)
    ]
    query = f"SELECT {', '.join(table.columns)} FROM {table.name} WHERE {key} BETWEEN ? AND ?"
    types = table.types.items()
    schema = pa.schema(
        (name, NUMERIC_TYPES.get(dtype, pa.string())) for name, dtype in types
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(uri, uri=True)) as conn:
            for task in (task for batch in batches for task in batch["id"].to_pylist()):
                cursor = conn.execute(query, (bounds[task], bounds[task + 1] - 1))
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    raw_schema = ", ".join(
        f"{name} {dtype if dtype in NUMERIC_TYPES else 'string'}"
        for name, dtype in types
    )
    raw_df = spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        read_ranges, raw_schema
    )
    return raw_df.select(*(col(name).cast(dtype) for name, dtype in types))
