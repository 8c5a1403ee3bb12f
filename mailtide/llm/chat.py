r"""Format conversations of text, image, audio and document parts, without Python UDFs.

A turn is written as ``<|im_start|>role\n`` + its parts + ``<|im_end|>\n``. An attachment becomes a
numbered placeholder such as ``<|image:2|>``. Input text cannot inject either, since every ``<``
that could begin a control string is reversibly escaped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from mailtide.llm.rows import bind_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ESCAPE_CHAR = "␛"
ESCAPED_ESCAPE = "␛esc;"
ESCAPED_BRACKET = "␛lt;"
ESCAPED_NEWLINE = "␛nl;"

# Schema of a content part. Each part type uses a subset of the fields and leaves the rest null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_SCHEMA = (
    f"struct<{','.join(f'{name}:{dtype}' for name, dtype in PART_FIELDS.items())}>"
)


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a text, image, audio or document part struct from the given fields."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    """Escape text so it cannot form a control string, even when concatenated. Null becomes empty."""
    escaped = replace(coalesce(text, lit("")), lit(ESCAPE_CHAR), lit(ESCAPED_ESCAPE))
    return regexp_replace(escaped, r"<(?=\||\z)", ESCAPED_BRACKET)


def unescape(text: Column) -> Column:
    """Reverse ``escape``. Also works on a concatenation of escaped texts."""
    for escaped, char in (
        (ESCAPED_BRACKET, "<"),
        (ESCAPED_NEWLINE, "\n"),
        (ESCAPED_ESCAPE, ESCAPE_CHAR),
    ):
        text = replace(text, lit(escaped), lit(char))
    return text


class PartVisitor(ABC):
    """Builds a column expression that dispatches on part type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch to the visit method for the part's type."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Handle a text part, which has a ``text`` field."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Handle an image part, which has a ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Handle an audio part, which has a ``uri`` and a duration in ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Handle a document part, which has a ``uri`` and a number of ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into escaped ``text``, or an attachment's ``kind``, ``uri`` and ``tokens``.

    The fields configure how many tokens a model expands a placeholder to. A size that is null, not
    finite or below 1 counts as one tile, second or page.
    """

    image_tokens: int = 85
    tile_tokens: int = 170
    tile_pixels: int = 512
    tokens_per_second: int = 25
    page_tokens: int = 750

    def visit_text(self, part: Column) -> Column:
        return _flat_part_struct(text=escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_size(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return _attachment_struct(
            part, self.image_tokens + tiles_x * tiles_y * self.tile_tokens
        )

    def visit_audio(self, part: Column) -> Column:
        return _attachment_struct(
            part, _ceil_size(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _attachment_struct(part, _ceil_size(part["pages"]) * self.page_tokens)


def format_conversations(
    turns_df: DataFrame,
    flattener: PartVisitor = PartFlattener(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as one row per conversation.

    Returns ``conv_id``, ``n_turns``, the ``formatted`` text, the ``loss_spans`` that cover the text
    parts of the trained roles, the ``attachments`` in placeholder order, and the
    ``attachment_tokens`` that those expand to. Offsets are zero-based UTF-8 bytes, end-exclusive.

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role and content. A null role, text, part or list of parts is treated as empty, and rows with a
    null ``conv_id`` form one conversation. A conversation must fit in one row; use
    ``split_conversations`` to limit its length. Other columns are ignored.
    """
    conv_window = Window.partitionBy("conv_id")
    turn_window = conv_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    running_window = conv_window.orderBy("place", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_attachment = col("kind").isNotNull()

    role = replace(escape(col("role")), lit("\n"), lit(ESCAPED_NEWLINE))
    header = concat(lit(TURN_START), role, lit("\n"))
    placeholder = format_string("<|%s:%d|>", "kind", "number")
    parts_df = (
        turns_df.select("conv_id", "turn", "role", "parts")
        .withColumns({"place": row_number().over(turn_window), "size": F.size("parts")})
        .select("*", posexplode_outer("parts").alias("index", "part"))
        .withColumn("flat", flattener.visit(col("part")))
        .select("conv_id", "turn", "role", "place", "size", "index", "flat.*")
        .withColumn("number", count("kind").over(running_window))
        .withColumns(
            {
                "head": when(col("index") > 0, "").otherwise(header),
                "text": when(is_attachment, placeholder).otherwise(col("text")),
                "tail": when(col("index") < col("size") - 1, "").otherwise(TURN_END),
            }
        )
    )
    head_len, text_len, tail_len = (
        octet_length(name) for name in ("head", "text", "tail")
    )
    offsets_df = parts_df.withColumn(
        "end", F.sum(head_len + text_len + tail_len).over(running_window) - tail_len
    )
    offsets_df = offsets_df.withColumn("start", col("end") - text_len)

    is_trained = col("role").isin(*trained_roles) & ~is_attachment & (text_len > 0)
    attachment = struct("number", "turn", "kind", "uri", "tokens", "start", "end")
    return offsets_df.groupBy("conv_id").agg(
        F.max("place").cast("long").alias("n_turns"),
        array_join(_collect_ordered(concat("head", "text", "tail")), "").alias(
            "formatted"
        ),
        _collect_ordered(struct("start", "end"), is_trained).alias("loss_spans"),
        _collect_ordered(attachment, is_attachment).alias("attachments"),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def text_to_parts(turns_df: DataFrame) -> DataFrame:
    """Add a ``parts`` column that holds each turn's plain ``text`` as its only part."""
    return turns_df.withColumn("parts", array(content_part("text", text=col("text"))))


def split_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations every ``max_turns`` turn numbers, making ``conv_id`` (id, section).

    No rows are dropped, and a very long conversation can then be formatted across many tasks.
    """
    section = floor(col("turn") / max_turns).alias("section")
    return turns_df.withColumn("conv_id", struct(col("conv_id").alias("id"), section))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(turn, F.length(header) + 2)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the spans, concatenated and unescaped."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"] + 1
            length = span["end"] - span["start"]
            return substr(data, start.cast("int"), length.cast("int")).cast("string")

        return array_join(transform(spans, extract_span), "")

    return unescape(bind_once(formatted.cast("binary"), concat_spans))


def _flat_part_struct(**values: Column) -> Column:
    dtypes = {"text": "string", "kind": "string", "uri": "string", "tokens": "long"}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )


def _attachment_struct(part: Column, tokens: Column) -> Column:
    return _flat_part_struct(kind=part["type"], uri=part["uri"], tokens=tokens)


def _ceil_size(size: Column) -> Column:
    return when(size.between(1, 2**31), ceil(size)).otherwise(1)


def _collect_ordered(value: Column, condition: Column | None = None) -> Column:
    """Collect a conversation's values into a list, ordered by turn and then by part."""
    keyed = struct("place", "index", value.alias("value"))
    return sort_array(
        collect_list(keyed if condition is None else when(condition, keyed))
    )["value"]
