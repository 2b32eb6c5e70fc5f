"""Find and redact credentials, with all rules compiled into a single DFA.

One backward pass over the bytes marks every position where a match of any rule starts. A forward
DFA then runs from only those positions to find where each match ends. No shuffle is required, and
the cost per byte does not depend on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.automaton import BOUNDARY, compile_patterns
from starwright.llm.batches import flatten_bytes, slice_bounds, sanitize_text


class Rule(NamedTuple):
    """Detects one kind of secret as the leftmost-longest, non-overlapping matches of ``pattern``.

    A match is discarded, but still consumes its input, if it is shorter than ``min_bytes`` or does
    not also fully match ``confirm``.
    """

    kind: str
    pattern: str
    min_bytes: int = 1
    confirm: str | None = None


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Z0-9+/_.=-]"""
)

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", confirm=_ASSIGNMENT_PATTERN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", min_bytes=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# The base rules, followed by the publicly documented formats of common tokens and keys.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]+-----END [A-Z ]+-----",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=40),
    Rule("github_token", "gh[oprsu]_[A-Za-z0-9]+", min_bytes=40),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)


class _Scanner:
    """Scans text for secrets with a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        patterns = [rule.pattern for rule in rules]
        self.finder = compile_patterns(patterns, anchored=False, backwards=True)
        forward_dfa = compile_patterns(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )
        self.start = forward_dfa.start
        self.accepts = forward_dfa.accepts.tolist()
        self.steps = forward_dfa.steps[:, forward_dfa.byte_classes].tolist()

    def _longest(self, data: bytes, start: int, rule_id: int) -> tuple[int, bool]:
        """Return the end of the rule's longest match at ``start`` and whether it is confirmed."""
        state = self.start
        dead_state = self.steps[self.start][BOUNDARY]
        pos, end, accept_mask = start, start, 0
        while (state := self.steps[state][data[pos]]) != dead_state:
            pos += 1
            if self.accepts[state] >> rule_id & 1:
                end, accept_mask = pos, self.accepts[state]
        return end, bool(accept_mask >> (len(self.rules) + rule_id) & 1)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for every secret in ``BOUNDARY``-terminated texts."""
        states = self.finder.run(data[::-1])[::-1]
        starts = np.flatnonzero((self.finder.accepts != 0)[states])
        accept_masks = self.finder.accepts[states[starts]]
        content = data.tobytes()
        for rule_id, rule in enumerate(self.rules):
            end = 0
            for start in starts[accept_masks >> rule_id & 1 == 1].tolist():
                if start >= end:
                    end, is_confirmed = self._longest(content, start, rule_id)
                    if is_confirmed and end - start >= rule.min_bytes:
                        yield start, rule_id, end

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[str, int, int]]]]:
        """Yield each matching row's index and its (kind, start, end) spans, in code points."""
        for rows in slice_bounds(pc.binary_length(texts)):
            data, offsets = flatten_bytes(texts[rows])
            data = np.insert(data, offsets[1:], BOUNDARY)
            offsets = offsets + np.arange(len(offsets))
            starts, rule_ids, ends = (
                np.array(sorted(self._matches(data)), int).reshape(-1, 3).T
            )
            row_ids = np.searchsorted(offsets, starts, "right") - 1
            positions = np.stack([offsets[row_ids], starts, ends])
            positions -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), positions)
            matches = np.column_stack(
                [row_ids, rule_ids, *(positions[1:] - positions[0])]
            ).tolist()
            for row_id, spans in groupby(matches, key=lambda span: span[0]):
                yield rows.start + row_id, [
                    (self.rules[i].kind, *span) for _, i, *span in spans
                ]


def scan_secrets(
    docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret.

    The full text is scanned. Offsets are in code points and ``end`` is exclusive. Spans are ordered
    by start, then by rule; spans from different rules may overlap. Null or empty text has no spans.
    All rows, including duplicates, and all columns are preserved, except that an existing
    ``secrets`` column is replaced. Empty input produces empty output.
    """
    scanner = _Scanner(rules)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        row_spans = dict(scanner.scan(texts))
        return pa.array(
            [row_spans.get(row, []) for row in range(len(texts))], pa.list_(span_type)
        )

    return docs.withColumn("secrets", find_secrets(sanitize_text(text_column)))


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``placeholder``.

    All rows and other columns are preserved. Null, empty and secret-free texts are unchanged.
    """
    scanner = _Scanner(rules)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row, spans in scanner.scan(texts):
            text, segments, cursor = texts[row].as_py(), [], 0
            for _, start, end in spans:
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted[row] = placeholder.join([*segments, text[cursor:]])
        return pa.array(redacted, texts.type)

    return docs.withColumn(
        text_column, F.coalesce(redact(sanitize_text(text_column)), text_column)
    )
