"""Column expressions for message text and segment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, when

from mailtide.functions.columns import ColumnOrName, column

# Substrings that indicate a link or image in a message body, and the prefix for segment labels.
LINK_MARKER = "http"
IMAGE_MARKER = "<img"
SEGMENT_PREFIX = "segment_"


def text_length(text: ColumnOrName) -> Column:
    """Return the length in Unicode code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def _contains(text: ColumnOrName, marker: str, case_sensitive: bool) -> Column:
    # Unlike lower(), the (?i) flag case-folds ASCII only, so Unicode lookalikes don't match.
    pattern = marker if case_sensitive else f"(?i){marker}"
    return when(column(text).rlike(pattern), 1).otherwise(0)


def has_links(body: ColumnOrName, case_sensitive: bool = False) -> Column:
    """Return 1 if the body contains a link, otherwise 0."""
    return _contains(body, LINK_MARKER, case_sensitive)


def has_images(body: ColumnOrName, case_sensitive: bool = False) -> Column:
    """Return 1 if the body contains an image tag, otherwise 0."""
    return _contains(body, IMAGE_MARKER, case_sensitive)


def segment_label(segment_number: ColumnOrName) -> Column:
    """Format a segment number as a label such as ``segment_3``. Null input returns null."""
    return concat(lit(SEGMENT_PREFIX), column(segment_number).cast("string"))
