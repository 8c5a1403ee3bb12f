"""Strict parsing of numeric and timestamp strings from export files.

Leading and trailing spaces are trimmed. A value that is null or empty after trimming is *blank*.
Any other value that doesn't match the format is *malformed*, including many that a plain Spark cast
would accept, such as ``1e3``, ``NaN`` or ``2023-09``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, trim, when

from mailtide.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class TextFormat:
    """A string format, defined by a validation regex and the Spark data type to cast to."""

    name: str
    pattern: str
    data_type: str

    def parse(self, text: ColumnOrName) -> Column:
        """Cast the text to the target type, returning null if it is blank or malformed."""
        trimmed = trim(text)
        return when(
            trimmed.rlike(rf"\A{self.pattern}\z"), trimmed.try_cast(self.data_type)
        )

    def is_malformed(self, text: ColumnOrName) -> Column:
        """Return whether the text is non-blank and fails to parse. The result is never null."""
        return column(text).isNotNull() & (trim(text) != "") & self.parse(text).isNull()

    def parse_or_fail(self, text: ColumnOrName) -> Column:
        """Parse the text like ``parse``, but fail the query if it is malformed."""
        error_message = concat(lit(f"Not a {self.name}: "), text)
        return when(self.is_malformed(text), raise_error(error_message)).otherwise(
            self.parse(text)
        )


COUNT_FORMAT = TextFormat("count", r"-?[0-9]{1,18}", "bigint")
DECIMAL_FORMAT = TextFormat("decimal", r"-?[0-9]{1,18}(\.[0-9]+)?", "double")
# The regex validates the format; the cast then rejects invalid calendar dates.
TIMESTAMP_FORMAT = TextFormat(
    "time",
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?",
    "timestamp_ntz",
)


def to_number(text: ColumnOrName) -> Column:
    """Parse text such as ``09`` or ``0.25`` as a double. Malformed text fails the query."""
    return DECIMAL_FORMAT.parse_or_fail(text)


def to_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``. Malformed text fails the query."""
    return TIMESTAMP_FORMAT.parse_or_fail(text)
