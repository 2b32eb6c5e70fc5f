"""SQL expression builders for JSON text of any size or depth, avoiding ``variant`` limits."""

from __future__ import annotations

# Variants are parsed and serialized recursively, which is safe up to this nesting depth.
MAX_DEPTH = 990

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_INTEGER_PATTERN = r"-?[1-9]\d{38,}+(?=\s*[,\]}])"


def parse_strict_json(text: str, schema: str, max_depth: int = MAX_DEPTH) -> str:
    """Parse strict JSON in one streaming pass with no value length limit; invalid input is null."""
    options = dict(
        allowSingleQuotes=False, allowNonNumericNumbers=False, maxNestingDepth=max_depth
    )
    options |= dict(maxNumLen=2**31 - 1, maxStringLen=2**31 - 1)
    map_args = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, '{schema}', map({map_args}))"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value. The parser skips it, so no limit applies.

    The text is wrapped once as an object value and once as an array element, each followed by its
    own hash as a sentinel. Only a single valid value lets the parser read the hash in both cases.
    """
    wrapped = (
        f"""concat('{{"value":{prefix}', {text}, '{suffix},"hash":', xxhash64({text}), '}}')"""
        for prefix, suffix in (("", ""), ("[", "]"))
    )
    parsed = (
        parse_strict_json(expr, "hash bigint", max_depth=2**31 - 1) for expr in wrapped
    )
    return f"({' AND '.join(f'{expr}.hash <=> xxhash64({text})' for expr in parsed)})"


def quote_long_integers(text: str) -> str:
    """Quote each integer in ``text`` that exceeds the maximum decimal precision."""
    skip_pattern = (
        rf'(?:{_STRING_PATTERN}|[^"\d-]++|(?!{_LONG_INTEGER_PATTERN})[\d.eE+-]++)*+'
    )
    quoted = rf"""regexp_replace({text}, r'\G({skip_pattern})({_LONG_INTEGER_PATTERN})', '$1"$2"')"""
    return f"if({text} RLIKE '[0-9]{{39}}', {quoted}, {text})"


def truncate_to_max_depth(text: str) -> str:
    """Empty the arrays and objects at ``MAX_DEPTH`` in ``text``, which must be valid JSON."""
    tokens = rf"""regexp_extract_all({text}, r'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|.', 0)"""
    # Token indices at which a dropped range starts or ends.
    boundaries = f"""
        aggregate(tokens, struct(0 AS place, 0 AS depth, cast(array() AS array<int>) AS cuts),
            (at, token) -> struct(
                at.place + 1 AS place,
                at.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')) AS depth,
                CASE WHEN at.depth = {MAX_DEPTH - 1} AND token IN ('[', '{{')
                         THEN at.cuts || array(at.place + 1)
                     WHEN at.depth = {MAX_DEPTH} AND token IN (']', '}}')
                         THEN at.cuts || array(at.place)
                     ELSE at.cuts
                END AS cuts)).cuts"""
    filtered = "filter(tokens, (token, place) -> size(filter(cuts, cut -> cut <= place)) % 2 = 0)"
    joined = f"transform(array({boundaries}), cuts -> array_join({filtered}, ''))[0]"
    return f"transform(array({tokens}), tokens -> {joined})[0]"


def _strip_escapes(fragment: str) -> str:
    return rf"regexp_replace({fragment}, r'\\.', '')"


def toggles_quote_state(fragment: str) -> str:
    """Check whether a JSON fragment enters or exits a string (an odd count of unescaped quotes)."""
    return f"""(regexp_count({_strip_escapes(fragment)}, '"') % 2 = 1)"""


def depth_change(fragment: str, starts_in_string: str) -> str:
    """Compute the net change in array and object nesting depth across a JSON fragment."""
    normalized = (
        f"""concat(if({starts_in_string}, '"', ''), {_strip_escapes(fragment)})"""
    )
    brackets = rf"""regexp_replace({normalized}, r'"[^"]*+"?|[^"\[\]{{}}]++', '')"""
    delta = "2 * length(translate(brackets, ']}', '')) - length(brackets)"
    return f"transform(array({brackets}), brackets -> {delta})[0]"
