"""Render conversations as training text that is guaranteed to parse back into its turns.

The grammar is ``(opening role separator text closing newline)*``. Each turn is rendered, parsed
and compared with its source, with stricter escaping applied until the round trip succeeds. Content
without conflicts is therefore left unchanged. All logic is implemented as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.batches import sanitize_text
from starwright.operators.joins import lookup, measured
from starwright.operators.numbering import with_consecutive_keys
from starwright.operators.unions import union_all

_ESCAPE = "\\"
_PART_COLUMNS = ("conv_id", "part", "n_parts")


def _escape_sequence(character: str) -> str:
    return f"{_ESCAPE}x{ord(character):02x}"


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _escape_conflicts(text: Column, conflicts: list[str]) -> Column:
    """Replace the first character of each conflicting string with its hex escape sequence."""
    return _replace_all(
        text,
        [(marker, _escape_sequence(marker[0]) + marker[1:]) for marker in conflicts],
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn's role and text."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in astuple(self):
            if (
                not marker
                or marker[0].isalnum()
                or not marker[0].isascii()
                or _ESCAPE in marker
            ):
                raise ValueError(
                    f"{marker!r} must begin with an ASCII sign and hold no backslash"
                )

    def escape_levels(self) -> list[tuple[list[str], list[str]]]:
        """Return the strings to escape in the role and text per level, from no to full escaping."""
        text_markers = [self.opening, self.closing]
        levels_by_field = [
            (
                [],
                markers,
                [_ESCAPE, *markers],
                [_ESCAPE, *(marker[0] for marker in markers)],
            )
            for markers in ([*text_markers, self.separator], text_markers)
        ]
        return list(zip(*levels_by_field))

    def unescape(self, text: Column) -> Column:
        """Undo any level of escaping. Backslashes outside known escape sequences are preserved."""
        characters = [*(marker[0] for marker in astuple(self)), _ESCAPE]
        return _replace_all(
            text, [(_escape_sequence(character), character) for character in characters]
        )

    def render(self, turn: Column) -> Column:
        """Render one turn whose ``role`` and ``text`` are already escaped."""
        opening, separator, closing = map(F.lit, astuple(self))
        return F.concat(
            opening, turn["role"], separator, turn["text"], closing, F.lit("\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn. Malformed turns become null."""
        opening = F.lit("\n" + self.opening)
        separator = F.lit(self.separator)

        def parse_turn(chunk: Column) -> Column:
            body = F.substr(chunk, F.lit(len(self.opening) + 2))
            role = F.substring_index(body, self.separator, 1)
            text = F.substr(body, F.length(role) + len(self.separator) + 1)
            return F.when(
                chunk.startswith(opening)
                & body.contains(separator)
                & ~body.contains(self.opening),
                _turn_struct(self.unescape(role), self.unescape(text)),
            )

        def parse_turns(chunks: Column) -> Column:
            turns = F.transform(F.slice(chunks, 1, F.size(chunks) - 1), parse_turn)
            is_closed = F.element_at(chunks, -1) == "\n"
            return F.when(is_closed, turns).otherwise(F.array_append(turns, None))

        chunks = F.split(F.concat(F.lit("\n"), formatted), rf"\Q{self.closing}\E")
        return _bind_once(chunks, parse_turns)


def _escape_for_round_trip(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    """Escape ``role`` and ``text`` at the lowest level that passes a render/parse round trip."""
    source = F.array(_turn_struct(role, text))
    attempts = []
    for role_markers, text_markers in template.escape_levels():
        turn = _turn_struct(
            _escape_conflicts(role, role_markers), _escape_conflicts(text, text_markers)
        )
        attempts.append(F.when(template.parse(template.render(turn)) == source, turn))
    return F.coalesce(*attempts, F.raise_error(f"{template} is ambiguous"))


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> Iterator[DataFrame]:
    """Add ``part`` and ``n_parts``, yielding single-part conversations, then any multi-part ones.

    Turn numbers may be duplicated or null, so long conversations are split by row position after a
    range-partitioned sort.
    """
    keyed = turns.withColumn("conversation", F.struct("conv_id"))  # null-safe join key
    oversized = measured(
        keyed.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    single_part = {"part": F.lit(0).cast("bigint"), "n_parts": F.lit(1).cast("bigint")}
    if not oversized.count:
        yield turns.withColumns(single_part)
        return
    yield lookup(keyed, oversized, "conversation").filter("count IS NULL").withColumns(
        single_part
    )
    turns_to_split = lookup(keyed, oversized, "conversation", required=True)
    numbered = with_consecutive_keys(
        turns_to_split, "position", ["conv_id", *_turn_order()]
    )
    start_positions = numbered.groupBy("conversation").agg(
        F.min("position").alias("first")
    )
    yield lookup(numbered, measured(start_positions), "conversation").selectExpr(
        "*",
        f"(position - first) DIV {turns_per_part} AS part",
        f"(count - 1) DIV {turns_per_part} + 1 AS n_parts",
    )


def _render_parts(
    turns: DataFrame, template: ChatTemplate, trained_roles: tuple[str, ...]
) -> DataFrame:
    turn_window = Window.partitionBy(*_PART_COLUMNS).orderBy(*_turn_order())
    escaped = turns.withColumn("place", F.row_number().over(turn_window)).select(
        *_PART_COLUMNS,
        "place",
        F.col("role").isin(list(trained_roles)).alias("is_trained"),
        _escape_for_round_trip(F.col("role"), F.col("text"), template).alias("safe"),
    )
    rendered = template.render(F.col("safe"))
    text = F.col("safe.text")
    cumulative_window = Window.partitionBy(*_PART_COLUMNS).orderBy("place")
    span_fields = []
    for prefix, size in (("", F.length), ("byte_", F.octet_length)):
        end = F.sum(size(rendered)).over(cumulative_window) - size(
            F.lit(template.closing + "\n")
        )
        span_fields += [
            (end - size(text)).alias(f"{prefix}start"),
            size(text).alias(f"{prefix}length"),
        ]
    loss_span = F.when(F.col("is_trained"), F.struct(*span_fields))
    turn = F.struct("place", rendered.alias("text"), loss_span.alias("span"))
    turns_by_part = escaped.withColumn("turn", turn).groupBy(*_PART_COLUMNS)
    parts = turns_by_part.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return parts.select(
        *_PART_COLUMNS,
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_mask"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, a zero-based ``part``, ``n_parts``, the ``formatted`` text and its
    ``loss_mask``. A part holds at most ``turns_per_part`` turns, so a very long conversation is
    spread over many tasks; concatenating its parts in order gives the full text. The mask has a
    span for the text of each turn in ``trained_roles``: ``start`` and ``length`` in code points,
    ``byte_start`` and ``byte_length`` in UTF-8 bytes.

    Turns are ordered by number, nulls last, with ties broken by role and text. A null role or text
    is treated as empty. Duplicate rows are kept as separate turns, rows with a null ``conv_id``
    form one conversation, and empty input produces empty output.
    """
    source = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    split_dfs = _split_into_parts(source, turns_per_part)
    return union_all(_render_parts(df, template, trained_roles) for df in split_dfs)


def extract_masked_texts(
    formatted: Column, mask: Column, template: ChatTemplate
) -> Column:
    """Extract and unescape the text covered by each span of a loss mask."""

    def extract_span(content: Column, span: Column) -> Column:
        span_bytes = F.substring(
            content, (span["byte_start"] + 1).cast("int"), span["byte_length"]
        )
        return template.unescape(span_bytes.cast("string"))

    return _bind_once(
        formatted.cast("binary"),
        lambda raw: F.transform(mask, lambda s: extract_span(raw, s)),
    )
