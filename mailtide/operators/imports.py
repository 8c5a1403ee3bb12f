"""Validate and parse the lines of export files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, xxhash64

from mailtide.functions.parsing import (
    COUNT_FORMAT,
    DECIMAL_FORMAT,
    TIMESTAMP_FORMAT,
    TextFormat,
)
from mailtide.operators.joins import skew_aware_join

Formats = Mapping[str, TextFormat]

CONTACT_FORMATS: Formats = {
    "signup_date": TIMESTAMP_FORMAT,
    "total_opens": COUNT_FORMAT,
    "total_clicks": COUNT_FORMAT,
    "total_purchases": COUNT_FORMAT,
    "engagement_score": DECIMAL_FORMAT,
    "last_contact_date": TIMESTAMP_FORMAT,
}
CAMPAIGN_FORMATS: Formats = {
    "sent_date": TIMESTAMP_FORMAT,
    "total_sent": COUNT_FORMAT,
    "total_opens": COUNT_FORMAT,
    "total_clicks": COUNT_FORMAT,
    "conversion_rate": DECIMAL_FORMAT,
}


def parse_valid_lines(lines: DataFrame, formats: Formats) -> DataFrame:
    """Drop lines with a malformed value and parse numbers and timestamps; blanks become null."""
    parsed_cols = {
        name: text_format.parse(name) for name, text_format in formats.items()
    }
    return lines.filter(~_any_malformed(formats)).withColumns(parsed_cols)


def filter_rejected_lines(lines: DataFrame, formats: Formats) -> DataFrame:
    """Return the lines with a malformed value, unchanged."""
    return lines.filter(_any_malformed(formats))


def find_malformed_values(lines: DataFrame, formats: Formats) -> DataFrame:
    """Return each malformed value's ``line_no``, ``column_name`` and untrimmed ``raw_value``."""
    malformed_cols = (
        when(text_format.is_malformed(name), col(name)).alias(name)
        for name, text_format in formats.items()
    )
    unpivoted = lines.select("line_no", *malformed_cols).unpivot(
        "line_no", None, "column_name", "raw_value"
    )
    return unpivoted.filter(col("raw_value").isNotNull())


def resolve_response_campaigns(
    responses: DataFrame, campaign_lines: DataFrame
) -> DataFrame:
    """Add each response's new ``campaign_id``, and a rejection ``reason`` if it is invalid.

    ``responses`` must have an ``event_id``. ``campaign_lines`` maps each accepted ``line_no`` to
    the ``campaign_id`` it was stored under.
    """
    campaign_ids = campaign_lines.select(
        col("line_no").alias("campaign_line"), "campaign_id"
    )
    reason = (
        when(col("campaign_line").isNull(), "No campaign line")
        .when(col("campaign_id").isNull(), "Campaign line unknown or rejected")
        .when(TIMESTAMP_FORMAT.is_malformed("event_time"), "Malformed event time")
    )
    joined = skew_aware_join(
        responses, campaign_ids, "campaign_line", "left", spread_by="event_id"
    )
    return joined.withColumn("reason", reason)


def compute_content_digest(lines: DataFrame) -> str:
    """Return a short content hash of the lines, independent of row order and file location."""
    # Spark's hash functions skip nulls, so hash each column's null indicator too.
    line_hash = xxhash64(*lines.columns, *(isnull(name) for name in lines.columns))
    row_count, hash_sum = lines.agg(
        count("*"), F.sum(line_hash.cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def _any_malformed(formats: Formats) -> Column:
    return reduce(
        or_, (text_format.is_malformed(name) for name, text_format in formats.items())
    )
