"""Helpers for converting column names and Python values to Columns."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single typed literal from nested lists and dicts.

    ``F.lit`` would create one expression per element. This is constant-folded into one value, so
    the query plan stays small and its generated code can be reused when only the value changes.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
