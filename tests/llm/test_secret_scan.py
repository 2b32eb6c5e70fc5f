"""Check the DFA secret scanner against ``re``. All credentials are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starwright.llm.automaton import compile_patterns
from starwright.llm.queries import secret_spans
from starwright.llm.secret_scan import BASE_RULES, redact_secrets, scan_secrets
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_physical_plan, read_rows, collect_sorted_values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def by_regex(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PLAIN_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = {
        len(compile_patterns([pattern]).steps)
        for pattern in ("a+", "aa*", "(a|aa)+", "a*a")
    }
    assert state_counts == {3}  # Start, accepting and dead states
    assert len(compile_patterns(["abb"], anchored=False).steps) == 4


@pytest.mark.parametrize(
    "pattern", ["a(b|c)*d", "x{2,4}y?", "(?i:Ab)[^a]", r"\d+\.\d{2,}", "a *b"]
)
def test_automaton_accepts_exactly_at_match_ends(pattern):
    rng = random.Random(pattern)
    text = "".join(rng.choices([*"abcdxxyAB11.", " " * 300], k=150)).encode()
    automaton = compile_patterns([pattern], anchored=False)
    accept_mask = automaton.accepts[automaton.run(np.frombuffer(text, np.uint8))]
    suffix_regex = re.compile(f"(?s:.*)(?:{pattern})".encode())
    assert accept_mask.tolist() == [
        bool(suffix_regex.fullmatch(text, 0, end + 1)) for end in range(len(text))
    ]


@pytest.mark.parametrize("pattern", ["a*", "^a", "a(?=b)", r"(a)\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_spans_match_per_rule_regexes(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "é😀",
        "\n",
        "AKIA",
        "x",
    ]
    fragments += ["ABCD1234", "0123abcd", "deadbeef0123"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=300)) for seed in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "secret" + " " * 2000 + "= abcdef",
    ]
    texts += ["a" * 23, "a", "é " * 1_500_000 + "passwd:123456"]
    scanned_df = scan_secrets(make_documents_df(spark, texts), rules=BASE_RULES)
    assert collect_sorted_values(scanned_df, "doc_id", "secrets") == list(
        enumerate(map(by_regex, texts))
    )
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f'é token = "{"ab12" * 8}" ok': 'é [REDACTED]" ok',
        f"ghp_{'X' * 36} https://me:pw@example.com": "[REDACTED] https[REDACTED]example.com",
        "-----BEGIN PRIVATE KEY-----\nXYZ=\n-----END PRIVATE KEY-----!": "[REDACTED]!",
        "the token is short: a=1": "the token is short: a=1",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(spark, list(expected_by_text) * 2)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_values(redacted_df, "doc_id", "text") == list(
        enumerate(list(expected_by_text.values()) * 2)
    )
    assert (
        redact_secrets(docs_df.limit(0)).count()
        == scan_secrets(docs_df.limit(0)).count()
        == 0
    )


def test_query_hashes_and_counts_base_rule_spans(spark, small_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in secret_spans(spark, small_dir).collect()
    }
    assert sum(row.n_assign for row in rows_by_doc_id.values()) > 0
    for doc in read_rows(small_dir, "documents"):
        spans, row = by_regex(doc["text"]), rows_by_doc_id[doc["doc_id"]]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
