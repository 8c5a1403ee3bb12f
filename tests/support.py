"""Test helpers for building small tables, querying them with DuckDB and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailtide.sources import tables
from mailtide.sources.store import Store

INPUT_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, given a DDL schema string or a ``Table``.

    Columns missing from a dict are null.
    """
    types = (tables.Table("", schema) if isinstance(schema, str) else schema).types
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in types.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(spark, schema, rows):
    ddl = schema if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl)


def add_parquet_file(data_dir, table, rows):
    """Append one Parquet file to a table in ``data_dir`` and return its path."""
    path = Path(data_dir, table.file_name, f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def write_tables(data_dir, **rows_by_table):
    """Write every input table to ``data_dir``; tables that are not specified are empty."""
    assert set(rows_by_table) <= set(INPUT_TABLES)
    for name, table in INPUT_TABLES.items():
        add_parquet_file(data_dir, table, rows_by_table.get(name, []))
    return str(data_dir)


def query(data_dir, sql, **views):
    """Run DuckDB SQL over the tables in ``data_dir`` and any named DataFrames or Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if (name := path.stem) in sql:
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        for name, result in views.items():
            connection.register(name, to_arrow(result))
        return pa.table(connection.sql(sql))


def value(data_dir, sql, **views):
    return query(data_dir, sql, **views)[0][0].as_py()


def to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_records(result):
    return to_arrow(result).to_pylist()


def collect_sorted_tuples(result):
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_records(result)]
    return sorted(rows, key=lambda row: [_sort_key(cell) for cell in row])


def assert_same_rows(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_after(commits, published=False):
    """Allow ``commits`` commits, then interrupt the job during the next one.

    The job fails just after that commit is published if ``published`` is true, else just before.
    """
    original_publish = Store._publish
    allowed_commits = iter(range(commits))

    def publish_or_interrupt(store, manifest):
        is_allowed = next(allowed_commits, None) is not None
        if is_allowed or published:
            original_publish(store, manifest)
        if not is_allowed:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(Store, "_publish", publish_or_interrupt):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_key(cell):
    if cell is None:
        return (0,)
    if isinstance(cell, float):
        return (2,) if math.isnan(cell) else (1, round(cell, 6))
    return (1, cell)


def _cells_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
