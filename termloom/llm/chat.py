"""Render conversations as training text that is verified to round-trip to the same turns.

Each turn is rendered, parsed and compared with its source. Escaping is escalated until the two
match, so ordinary text is unchanged and injected markers can never open or close a turn. All steps
are built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    forall,
    least,
    lit,
    octet_length,
    raise_error,
    replace,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from termloom.functions.arrays import let, string_array
from termloom.operators.ranking import with_row_index
from termloom.operators.skew import Lookup

PART_BYTES = 4 << 20
# Per-turn overhead on top of the role and text, so that a part of empty turns is also bounded.
_TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(role_open role role_close text turn_close)*``.

    A rendered role or text must not contain a control string: one of the three markers stripped of
    whitespace, or an entry of ``reserved``, such as the tokenizer's other special tokens. Control
    strings are escaped with percent-encoding.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_close: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(re.match("[^%0-9A-F]", control) for control in self.controls):
            raise ValueError(
                "a control string must not be blank, or begin with %, 0-9 or A-F"
            )

    @property
    def controls(self) -> list[str]:
        """The control strings, which only the template itself may emit."""
        markers = (self.role_open, self.role_close, self.turn_close)
        return [marker.strip() for marker in markers] + list(self.reserved)

    def parse(self, text: Column | str) -> Column:
        """Parse rendered text into turns as ``array<struct<role, text>>``, or null if malformed."""

        def parse_turn(segment: Column) -> Column:
            content = substr(segment, lit(len(self.role_open) + 1))
            fields = split(content, _escape_regex(self.role_close), 2)
            return when(
                segment.startswith(self.role_open), let(fields, self._unescaped_turn)
            )

        def parse_turns(segments: Column) -> Column:
            parsed = array_compact(
                transform(F.slice(segments, 1, size(segments) - 1), parse_turn)
            )
            complete = let(
                parsed, lambda turns: when(size(turns) == size(segments) - 1, turns)
            )
            return when(element_at(segments, -1) == "", complete)

        return let(split(text, _escape_regex(self.turn_close)), parse_turns)

    def render_turn(self, turn: Column) -> Column:
        """Render ``struct<role, text>`` as ``struct<head, body>``, minimally escaped to round-trip."""

        def if_round_trips(parts: Column) -> Column:
            parsed = self.parse(concat(parts.head, parts.body, lit(self.turn_close)))
            return when(parsed == array(turn), parts)

        def try_render(escape: Callable[[Column], Column]) -> Column:
            head = concat(lit(self.role_open), escape(turn.role), lit(self.role_close))
            return let(
                struct(head.alias("head"), escape(turn.text).alias("body")),
                if_round_trips,
            )

        failure = raise_error(
            "the template's markers overlap, so that a turn cannot be parsed"
        )
        return coalesce(*map(try_render, self._escapes()), failure)

    def unescape(self, text: Column) -> Column:
        """Unescape a single role or text."""
        return _replace(
            text, [(_percent_encode(char), char) for char in [*self._initials(), "%"]]
        )

    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def _escapes(self) -> list[Callable[[Column], Column]]:
        """Return the escape functions, from weakest to strongest.

        In order, they escape nothing; control strings; percent signs and control strings; and
        percent signs and every character that could start a control string.
        """
        percent = [("%", _percent_encode("%"))]
        controls = [
            (control, _percent_encode(control[0]) + control[1:])
            for control in self.controls
        ]
        first_chars = [(char, _percent_encode(char)) for char in self._initials()]
        levels = ([], controls, percent + controls, percent + first_chars)
        return [partial(_replace, replacements=level) for level in levels]

    def _unescaped_turn(self, fields: Column) -> Column:
        def has_no_controls(field: Column) -> Column:
            return ~exists(
                string_array(self.controls), lambda control: field.contains(control)
            )

        role = self.unescape(fields[0])
        text = self.unescape(fields[1])
        is_valid = (size(fields) == 2) & forall(fields, has_no_controls)
        return when(is_valid, struct(role.alias("role"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` into ``conv_id, part, n_parts, text, loss_mask``.

    Each conversation produces one row. A conversation larger than ``part_bytes`` is split at turn
    boundaries into parts of that average size, numbered from 0 and rendered by different tasks.
    Concatenating the parts gives the full text.

    ``loss_mask`` has a span for the escaped text of each ``trained_role`` turn: ``start`` and
    ``end`` are code point offsets into the row's text, and ``byte_start`` and ``byte_end`` are
    UTF-8 offsets. The final text is parsed again, and the job fails if it does not match its turns.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by
    role and text; duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    turn_window = Window.partitionBy("piece").orderBy("lacks_turn", "turn", "source")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def body_span(
        length: Callable[[Column | str], Column], prefix: str
    ) -> list[Column]:
        end = F.sum(length("rendered")).over(running_window) - length(
            lit(template.turn_close)
        )
        return [
            (end - length("parts.body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]

    span = struct(*body_span(F.length, ""), *body_span(octet_length, "byte_"))
    turn = struct("number", "source", "rendered", "span")
    conversations = (
        _split_into_parts(turns, part_bytes)
        .repartition("piece")
        .withColumn("parts", template.render_turn(col("source")))
        .withColumn(
            "rendered", concat("parts.head", "parts.body", lit(template.turn_close))
        )
        .withColumns({"number": row_number().over(turn_window), "span": span})
        .groupBy("piece")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("text", array_join("turns.rendered", ""))
    )
    validated_text = when(
        template.parse("text") == col("turns.source"), col("text")
    ).otherwise(raise_error("a rendered conversation does not parse back to its turns"))
    trained_turns = F.filter("turns", lambda x: x.source.role == trained_role)
    return conversations.select(
        "piece.*",
        validated_text.alias("text"),
        trained_turns["span"].alias("loss_mask"),
    )


def extract_masked_texts(
    text: Column, loss_mask: Column, template: ChatTemplate
) -> Column:
    """Extract the training targets: the unescaped text of each span in a loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = substr(data, span.byte_start + 1, span.byte_end - span.byte_start)
        return template.unescape(span_bytes.cast("string"))

    return let(
        text.cast("binary"),
        lambda data: transform(loss_mask, lambda x: extract_span(data, x)),
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Return each turn with its ``piece`` key (``conv_id, part, n_parts``) and its sort columns.

    Only the turns of oversized conversations are indexed, using a distributed sort.
    """
    source = struct(*(coalesce(name, lit("")).alias(name) for name in ("role", "text")))
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        source.alias("source"),
    )
    turn_bytes = octet_length("source.role") + octet_length("source.text") + _TURN_BYTES
    n_parts = least(ceil(F.sum(turn_bytes) / part_bytes), count("*"))
    oversized = Lookup.of(
        rows.groupBy("conversation")
        .agg(count("*").alias("n_turns"), n_parts.alias("n_parts"))
        .filter("n_parts > 1")
    )

    def assign_part(
        df: DataFrame, part_expr: str = "0L", n_parts_expr: str = "1L"
    ) -> DataFrame:
        piece = f"struct(conversation.conv_id, {part_expr} AS part, {n_parts_expr} AS n_parts) AS piece"
        return df.selectExpr(piece, "lacks_turn", "turn", "source")

    if not oversized.n_rows:
        return assign_part(rows)
    # Include the partition id in the sort key so that even identical turns are spread across tasks.
    oversized_rows = oversized.join(rows, "conversation").withColumn(
        "task", spark_partition_id()
    )
    indexed = with_row_index(oversized_rows, [*rows.columns, "task"], "position")
    offsets = Lookup.of(
        indexed.groupBy("conversation").agg(F.min("position").alias("first"))
    )
    to_split = offsets.join(indexed, "conversation")
    unsplit = assign_part(oversized.join(rows, "conversation", "left_anti"))
    return unsplit.union(
        assign_part(to_split, "(position - first) * n_parts DIV n_turns", "n_parts")
    )


def _percent_encode(char: str) -> str:
    return "".join(f"%{byte:02X}" for byte in char.encode())


def _escape_regex(marker: str) -> str:
    return "".join(f"\\x{{{ord(char):X}}}" for char in marker)


def _replace(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
