"""Upsert imported contact lines into the recipients table, matching on exact email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from mailtide.operators.imports import CONTACT_FORMATS, parse_valid_lines
from mailtide.operators.joins import prefilter_by_batch_keys
from mailtide.operators.ranking import add_row_numbers, get_top_row_per_key
from mailtide.sources.scratch import stage

ZERO_DEFAULT_COLUMNS = [
    "total_opens",
    "total_clicks",
    "total_purchases",
    "engagement_score",
]


def match_contacts(lines: DataFrame, recipients: DataFrame) -> DataFrame:
    """Parse and deduplicate contact lines, and look up any existing ``recipient_id`` by email.

    Valid lines are deduplicated by email, keeping the highest ``line_no``. Lines with a null email
    are all kept and never match, so they bypass the aggregation and the join to avoid skew. A line
    overwrites the entire recipient record, so ``segment`` is null until segmentation runs again.
    """
    contacts = parse_valid_lines(lines, CONTACT_FORMATS).fillna(0, ZERO_DEFAULT_COLUMNS)
    has_email = col("email").isNotNull()
    existing = prefilter_by_batch_keys(
        recipients.select("email", "recipient_id"), lines, "email"
    )
    return (
        get_top_row_per_key(contacts.filter(has_email), ["email"], "line_no")
        .join(existing, "email", "left")
        .unionByName(contacts.filter(~has_email), allowMissingColumns=True)
        .withColumn("segment", lit(None).cast("string"))
    )


def drop_superseded(matched: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop lines that are no newer than the one already applied to their recipient.

    ``applied`` holds the ``line_no`` and ``stored_id`` for each ``recipient_id`` merged so far.
    ``stored_id`` is carried over: it is null for recipients that an earlier line inserted. If
    several existing recipients share an email, the line is applied to the one with the lowest id.
    """
    applied_lines = applied.select(
        "recipient_id", "stored_id", col("line_no").alias("applied_line")
    )
    is_first_update = col("applied_line").isNull()
    is_matched = col("recipient_id").isNotNull()
    return (
        get_top_row_per_key(
            matched.filter(is_matched), ["line_no"], -col("recipient_id")
        )
        .join(
            prefilter_by_batch_keys(applied_lines, matched, "recipient_id"),
            "recipient_id",
            "left",
        )
        .filter(is_first_update | (col("line_no") > col("applied_line")))
        .withColumn(
            "stored_id",
            coalesce("stored_id", when(is_first_update, col("recipient_id"))),
        )
        .drop("applied_line")
        .unionByName(matched.filter(~is_matched), allowMissingColumns=True)
    )


def assign_recipient_ids(matched: DataFrame, max_id: int) -> DataFrame:
    """Assign sequential ids to unmatched lines in line order, and add each line's ``action``."""
    is_new = col("recipient_id").isNull()
    with_action = matched.withColumn(
        "action", when(is_new, "inserted").otherwise("replaced")
    )
    inserted = add_row_numbers(
        with_action.filter(is_new), "recipient_id", after=max_id, order_by=["line_no"]
    )
    return with_action.filter(~is_new).unionByName(inserted)


def upsert_recipients(
    recipients: DataFrame, lines: DataFrame, max_id: int
) -> DataFrame:
    """Return all recipients after the upsert, each marked ``kept``, ``replaced`` or ``inserted``.

    A replaced recipient keeps their id, so their events stay linked to them.
    """
    incoming = assign_recipient_ids(
        stage(match_contacts(lines, recipients)), max_id
    ).drop("line_no")
    unchanged = recipients.join(incoming, "recipient_id", "left_anti")
    return unchanged.withColumn("action", lit("kept")).unionByName(incoming)
