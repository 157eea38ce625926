"""Test PII patterns against reference regexes and the tagger on unseen text. All PII is fake."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm import queries
from linetally.llm.personal_data import find_personal_data, fit_pii_tagger
from linetally.llm.personal_examples import generate_synthetic_examples
from linetally.llm.personal_patterns import BASE_KINDS, find_pattern_spans
from linetally.llm.skip_chain import SkipChainCrf, TokenGraph
from linetally.llm.spans import build_span_report
from linetally.llm.tables import load
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_nulls_first,
    generate_text,
)
from tests.support.frames import sorted_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    weighted = (digit * (1 + index % 2) for index, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(reference_spans(text or ""), key=lambda span: span[1])
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    counts = (serialized.count(kind) for kind in REFERENCE_PATTERNS)
    return (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())


@pytest.fixture(scope="module")
def tagger(spark, medium_tables):
    return fit_pii_tagger(
        generate_synthetic_examples(load(spark, medium_tables, "documents"))
    )


def marked(spark, tagger, *texts: str) -> list[list[tuple]]:
    rows = sorted_rows(
        find_personal_data(create_documents_df(spark, enumerate(texts)), tagger)
    )
    return [[(s.kind, texts[n][s.start : s.end]) for s in spans] for n, spans in rows]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (0", "255.", "256", "@b.c", "4111 1111 ", "0000000"])
    )
)
def test_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_long_non_matching_runs_take_linear_time():
    assert (
        find_pattern_spans(f"{'a' * 10**6} {'1' * 10**6} @ 1.1.1.{'9' * 10**4}") == []
    )


def test_sample_documents(spark, medium_tables, medium_documents):
    rows = sorted_rows(queries.personal_data(spark, medium_tables))
    assert [row[:6] for row in rows] == sort_nulls_first(
        reference_report(*row[:2]) for row in medium_documents
    )
    assert sum(bool(row[6]) for row in rows if not any(row[1:5])) <= 0.005 * len(rows)


def test_edge_case_documents(spark, tagger):
    texts = [
        "😀 +4111 1111 1111 14 a@1.2.3.4",
        f"{LONG_TEXT} last@example.org",
        "A",
        "7",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    report = build_span_report(
        find_personal_data(create_documents_df(spark, rows), tagger), BASE_KINDS
    )
    assert sorted_rows(report.drop("spans")) == sort_nulls_first(
        reference_report(*row[:2]) for row in rows
    )


def test_label_propagates_to_distant_mentions_only_via_skip_edges(spark, tagger):
    uncued_text = f"{generate_text(1, 300)} Quill {generate_text(2, 300)} Harbour {generate_text(3, 9)} QUILL {generate_text(4, 9)}"
    cued_text = f"{generate_text(0, 9)} Dr. Quill {uncued_text}"
    mentions = [("name", "Quill"), ("name", "Quill"), ("name", "QUILL")]
    assert marked(spark, tagger, cued_text, uncued_text) == [mentions, []]
    no_skip_tagger = replace(tagger, skip_weights=np.zeros_like(tagger.skip_weights))
    assert ("name", "QUILL") not in marked(spark, no_skip_tagger, cued_text)[0]


@pytest.mark.parametrize(
    "first, again",
    [
        ("Quill", "quill"),
        ("quill", "quill"),
        ("Li", "Li"),
        ("Vo", "Vo"),
        ("王伟", "王伟"),
    ],
)
def test_detects_uncapitalized_and_short_names(spark, tagger, first, again):
    uncued_text = f"{generate_text(1, 300)} {again} {generate_text(2, 9)}"
    cued_text = f"{generate_text(0, 9)} Dr. {first} {uncued_text}"
    assert marked(spark, tagger, cued_text, uncued_text) == [
        [("name", first), ("name", again)],
        [],
    ]


def test_tagger_adds_names_and_phone_numbers_to_pattern_matches(spark, tagger):
    mentions = [
        "my name is Ida Thorne.",
        "call 202-555-0147",
        "ida@example.org",
        "in 1987",
    ]
    text = "".join(
        f"{generate_text(n, 20)} {mention} " for n, mention in enumerate(mentions)
    )
    expected = [
        ("name", "Ida Thorne"),
        ("phone", "202-555-0147"),
        ("email", "ida@example.org"),
    ]
    assert marked(spark, tagger, text) == [expected]


def test_precision_and_recall_on_held_out_examples(spark, tagger, sample_tables):
    examples = generate_synthetic_examples(
        load(spark, sample_tables, "documents"), count=300, seed=1
    )

    def collect_non_base_spans(df) -> set:
        return {
            (row.doc_id, span)
            for row in df.collect()
            for span in row.spans
            if not span.base
        }

    expected = collect_non_base_spans(examples)
    actual = collect_non_base_spans(find_personal_data(examples, tagger))
    assert len(expected & actual) > 0.9 * max(len(expected), len(actual))


@pytest.mark.parametrize(
    "skips, tolerance", [([[0], [3]], 1e-5), ([[0, 1], [3, 4]], 0.03)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(skips, tolerance):
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.7, (3, width)).astype(np.float32) for width in (6, 3, 3)]
    graph = TokenGraph(
        np.arange(5)[None], np.array([[0, 1, 3], [1, 2, 4]]), np.array(skips)
    )
    unary_scores = weights[0].copy()
    exact = np.zeros((3, 5))
    unary_scores[:, skips[1]] = np.logaddexp(0, unary_scores[:, skips[1]])
    unary_scores[0] = 0
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_scores = (
            table[*labels[edges]].sum() for table, edges in zip(weights[1:], graph[1:])
        )
        exact[labels, range(5)] += np.exp(
            unary_scores[labels, range(5)].sum() + sum(edge_scores)
        )
    actual = SkipChainCrf(np.arange(5), *weights, sweeps=30).marginals(graph)
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_empty_input_and_empty_training_set(spark, no_documents):
    untrained_tagger = fit_pii_tagger(
        generate_synthetic_examples(no_documents, count=5).limit(0)
    )
    assert find_personal_data(no_documents, untrained_tagger).isEmpty()
    assert marked(spark, untrained_tagger, "Dr. Quill q@example.org") == [
        [("email", "q@example.org")]
    ]
