"""Test the indexed secret scan against a full regex scan. All credentials here are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm import queries
from linetally.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_candidates,
    find_secrets,
    build_trigram_index,
)
from linetally.llm.spans import build_span_report
from linetally.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_nulls_first,
)
from tests.support.frames import get_executed_plan, sorted_rows

# Secret kind -> (reference regex, capture group whose length is checked, minimum length).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXTS = [
    f"😀 é Token = '{'0f' * 20}' and APIKEY:abcdef, api_key=abcde",
    "token=token: hidden-behind-a-short-match",
    f"AKIA{'Z' * 15} AKIAAKIA{'7' * 12} akia{'Z' * 16} {'a' * 23} {'b' * 24}",
    'to\u212aen=kelvin-sign İİİ SECRET":"after-longer-lower-case',
    *("x" * shift + "passwd=across-a-block" for shift in range(250, 258)),
    "secret=many-matches " * 3000,
    f"{LONG_TEXT} password: at-the-very-end",
]


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for _, _, span in spans)
    counts = (serialized.count(kind) for kind in REFERENCE_RULES)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_sample_documents(spark, medium_tables, medium_documents):
    actual = queries.secrets(spark, medium_tables)
    assert "Python" not in get_executed_plan(
        actual
    ) and "Arrow" not in get_executed_plan(actual)
    assert sorted_rows(actual) == sort_nulls_first(
        reference_report(*row[:2]) for row in medium_documents
    )


def test_edge_case_documents_and_near_misses(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])]
    report = build_span_report(
        find_secrets(create_documents_df(spark, rows)), list(REFERENCE_RULES)
    )
    assert sorted_rows(report) == sort_nulls_first(
        reference_report(*row[:2]) for row in rows
    )


def test_extended_rules_add_spans(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z" * 12,
        "web_token": ".".join(["eyJ" + "Z" * 9] * 3),
        "bearer": "Authorization: Bearer " + "Z" * 16,
        "url_password": "://ada:pw@",
    }
    text = " é ".join(secrets.values())
    spans = find_secrets(create_documents_df(spark, [(1, text)])).first().spans
    assert {s.kind: text[s.start : s.end] for s in spans if not s.base} == secrets


def test_trigram_index_prunes_candidate_documents(spark):
    texts = ["a TOKEN", "tok oke ken", "tok ken", "clean 1234"]
    documents = create_documents_df(spark, enumerate(texts))
    index = build_trigram_index(documents)
    assert sorted_rows(
        find_candidates(index, {"may": build_trigram_query("token")})
    ) == [(0, True), (1, True)]

    rules = [SecretRule("indexed", "(?i)token|clean"), SecretRule("scanned", "[0-9]+")]
    actual = find_secrets(documents, rules, index.filter("doc_id < 3")).select(
        "doc_id", "spans.kind"
    )
    assert sorted_rows(actual) == [(0, ["indexed"]), (1, []), (2, []), (3, ["scanned"])]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "(abc)?x", "abc|d", "a.c", "[^a]bc"]
)
def test_pattern_without_required_trigram_yields_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_expands_optional_parts():
    assert build_trigram_query("api_?key").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "key",
        "pik",
        "ike",
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    extra_patterns = [
        r"x(abc|de+f){2,}y",
        r"ab{0,2}c[d-f]g",
        r"(ab)*cde|\bFG[hH]i",
        r"aé(?=x)xyz",
    ]
    pattern = data.draw(
        st.sampled_from([*extra_patterns, *(rule.pattern for rule in DEFAULT_RULES)])
    )
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(text, build_trigram_query(pattern))


def test_empty_input(no_documents):
    assert find_secrets(no_documents).isEmpty()
