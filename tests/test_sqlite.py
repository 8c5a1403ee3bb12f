"""Tests for migrating an SQLite mailing database into a store."""

import sqlite3
from contextlib import closing
from datetime import datetime

import pytest
from mailtide.sources.sqlite import read_sqlite
from mailtide.sources.tables import EMAIL_EVENTS, STORED_TABLES
from tests.support import make_arrow_table, collect_sorted_tuples

SQLITE_TYPES = {
    "bigint": "INTEGER",
    "double": "REAL",
    "string": "TEXT",
    "timestamp_ntz": "TEXT",
}


def write_database(path, rows_by_table):
    with closing(sqlite3.connect(path)) as connection, connection:
        for table in STORED_TABLES:
            column_defs = [
                f"{name} {SQLITE_TYPES[dtype]}" for name, dtype in table.types.items()
            ]
            connection.execute(f"CREATE TABLE {table.name} ({', '.join(column_defs)})")
            insert_sql = (
                f"INSERT INTO {table.name} VALUES ({', '.join('?' * len(column_defs))})"
            )
            for row in collect_sorted_tuples(
                make_arrow_table(table, rows_by_table.get(table.name, []))
            ):
                params = [
                    str(value) if isinstance(value, datetime) else value
                    for value in row
                ]
                connection.execute(insert_sql, params)
    return str(path)


def test_reading_missing_database_raises_without_creating_file(spark, tmp_path):
    with pytest.raises(sqlite3.OperationalError):
        read_sqlite(spark, str(tmp_path / "missing.db"), EMAIL_EVENTS)
    assert not list(tmp_path.iterdir())
