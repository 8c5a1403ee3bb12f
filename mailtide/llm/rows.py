"""Row keys and DataFrame helpers that avoid collisions with the caller's columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

MAX_ROW_ID = 2**63 - 1
# Composite key that identifies a row even when ids are null or duplicated.
ROW_KEY = ("row_id", "row_variant")


def row_id() -> Column:
    """Return ``doc_id`` as a long, mapping null to ``MAX_ROW_ID`` so that it sorts last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ROW_ID))


def row_variant() -> Column:
    """Return a hash of ``text`` to distinguish rows that share an id."""
    return xxhash64("text")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` column expressions for a DataFrame of documents."""
    return [row_id().alias("row_id"), row_variant().alias("row_variant")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of at every reference in a lambda."""
    return F.transform(array(value), lambda x: func(x))[0]


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``ROW_KEY`` in ``keys_df``."""
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    row_number_col = unique_column_name(docs, "repeat")
    tiebreak_cols = map(_quote_identifier, docs.drop("text").columns)
    dedup_window = Window.partitionBy(*key_cols).orderBy(
        F.struct(*tiebreak_cols).cast("string")
    )
    return (
        docs.withColumns(dict(zip(key_cols, row_key())))
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(keys_df.select(*ROW_KEY).toDF(*key_cols), key_cols, "left_semi")
        .drop(*key_cols, row_number_col)
    )


def apply_preserving_columns(
    transform: Callable[[DataFrame], DataFrame], docs: DataFrame, *input_cols: str
) -> DataFrame:
    """Apply ``transform`` and return the resulting rows with only the original columns of ``docs``.

    Only ``input_cols`` are exposed to the transform. The other columns are passed through in a
    single struct so that they cannot be overwritten.
    """
    passthrough_cols = docs.drop(*input_cols).columns
    passthrough = col("carried")
    result_df = transform(
        docs.select(
            *input_cols,
            F.struct(*map(_quote_identifier, passthrough_cols)).alias("carried"),
        )
    )
    return result_df.select(
        *(
            passthrough[name].alias(name) if name in passthrough_cols else name
            for name in docs.columns
        )
    )


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
