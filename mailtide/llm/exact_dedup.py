"""Exact deduplication in three aggregation steps, using only DataFrame functions.

1. Each task pre-aggregates the duplicates in its own partition, so it shuffles each text once.
2. The partial results are aggregated by digest and salt. Only frequent digests get more than one
   salt, so most of the corpus is resolved here, in a single shuffle.
3. The per-salt winners of each frequent digest are merged, and the result is joined back to each
   salt.

Every step groups by the full text. The digest only distributes and sorts rows, so hash collisions
are harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from mailtide.llm.cluster import stage
from mailtide.llm.rows import ROW_KEY, filter_by_row_key, row_key
from mailtide.session import get_shuffle_partitions

ROWS_PER_SALT = 1000
# Caps the broadcast table of frequent digests at a few MB. Any digest beyond the cap accounts for
# less than 1 / MAX_SALTED_DIGESTS of the rows, and is aggregated without salting.
MAX_SALTED_DIGESTS = 200_000
# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes empty."""
    return regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs_df: DataFrame,
    normalise: Callable[[Column], Column] = collapse_spaces,
    digest: Callable[[Column], Column] = xxhash64,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Documents are duplicates if their normalised texts are identical, and the smallest id is kept.
    Null and empty texts are duplicates of each other. Exactly one row per group is ``kept``, even
    if its id is repeated; a null id is kept only if the group has no non-null id. ``digest`` and
    ``rows_per_salt`` affect only partitioning, never the result.
    """
    return _flag_duplicates(docs_df, normalise, digest, rows_per_salt).drop(*ROW_KEY)


def drop_exact_duplicates(
    docs_df: DataFrame, normalise: Callable[[Column], Column] = collapse_spaces
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged and with all their columns."""
    return filter_by_row_key(
        docs_df,
        _flag_duplicates(docs_df, normalise, xxhash64, ROWS_PER_SALT).filter("kept"),
    )


def salt_count(row_count: Column, rows_per_salt: int, tasks: int) -> Column:
    """Return the number of salts to spread a digest's rows over.

    Each salt collects its members into one row, and a digest's per-salt winners are merged in one
    task. Once every task has a salt, the salt count grows with the square root of the row count,
    which keeps both small.
    """
    return least(
        ceil(row_count / rows_per_salt), greatest(lit(tasks), ceil(sqrt(row_count)))
    )


def _flag_duplicates(
    docs_df: DataFrame,
    normalise: Callable[[Column], Column],
    digest: Callable[[Column], Column],
    rows_per_salt: int,
) -> DataFrame:
    hashed_df = docs_df.select(
        struct(*row_key(), "doc_id").alias("member"),
        normalise(col("text")).alias("content"),
    ).withColumn("digest", digest(col("content")))
    groups_df = stage(_aggregate_by_salt(hashed_df, rows_per_salt))

    unsalted_df = groups_df.filter("salt IS NULL").withColumns(
        {"keep_id": col("winner.doc_id"), "group_size": col("size"), "wins": lit(True)}
    )
    salted_df = groups_df.filter("salt IS NOT NULL")
    merged_df = salted_df.join(
        _merge_salted_groups(salted_df), ["digest", "salt", "winner"]
    )
    return (
        unsalted_df.unionByName(merged_df)
        .select("*", posexplode("members").alias("place", "member"))
        .select(
            "member.*",
            "keep_id",
            "group_size",
            (col("wins") & (col("place") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def _aggregate_by_salt(hashed_df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Run steps 1 and 2. A partition's duplicates share a salt, so partial aggregation merges them."""
    num_salts = salt_count(
        col("count"), rows_per_salt, get_shuffle_partitions(hashed_df.sparkSession)
    )
    frequent_digests_df = stage(
        hashed_df.groupBy("digest")
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "digest")
        .limit(MAX_SALTED_DIGESTS)
        .select("digest", num_salts.alias("salts"))
    )
    return (
        hashed_df.join(broadcast(frequent_digests_df), "digest", "left")
        .withColumn("salt", spark_partition_id() % col("salts"))
        .groupBy("digest", "salt", "content")
        .agg(
            sort_array(collect_list("member")).alias("members"),
            count("*").alias("size"),
        )
        .withColumns(
            {
                "winner": col("members")[0],
                "text_sha256": sha2("content", 256),
                "content": when(col("salt").isNotNull(), col("content")),
            }
        )
    )


def _merge_salted_groups(salted_df: DataFrame) -> DataFrame:
    """Run step 3, which processes one row per text and salt, without the member lists."""
    content_window = Window.partitionBy("digest", "content")
    return salted_df.select(
        "digest",
        "salt",
        "winner",
        F.min("winner.doc_id").over(content_window).alias("keep_id"),
        F.sum("size").over(content_window).alias("group_size"),
        (row_number().over(content_window.orderBy("winner", "salt")) == 1).alias(
            "wins"
        ),
    )
