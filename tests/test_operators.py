"""Tests for operator arguments and text edge cases not covered by the built-in queries."""

import random

import pytest

from linetally.operators import neighbours
from linetally.operators.concordance import build_concordance
from linetally.operators.counters import counters_per_speaker
from linetally.operators.spelling import group_variants
from linetally.plans import context
from linetally.sources.store import COUNT_SCHEMA
from linetally.sources.tables import SCHEMAS
from tests.support import model
from tests.support.frames import (
    create_df,
    create_phrases_df,
    sorted_rows,
    create_words_df,
)
from tests.support.statements import assert_matches_reference_sql
from tests.support.tables import generate_line


@pytest.mark.parametrize("width", [1, 9])
def test_concordance_context_spans_line_number_gaps(spark, width):
    rng, lines, line_no = random.Random(6), [], -1000
    for _ in range(300):
        line_no += rng.choice([1, 1, 1, 1, 300, 2**22])
        lines.append((1, line_no, generate_line(rng)))
    occurrences = [
        (file_id, line_no, word_no, word)
        for file_id, line_no, line in lines
        for word_no, word in enumerate(model.extract_nonempty_words([line]), 1)
    ]
    words = [word for *_, word in occurrences]
    expected = [
        (
            *occurrence,
            " ".join(words[max(0, n - width) : n]),
            " ".join(words[n + 1 : n + 1 + width]),
        )
        for n, occurrence in enumerate(occurrences)
        if words[n] in ("the", "lamp")
    ]
    phrases_df = create_phrases_df(spark, [*lines, (2, 1, "another file")])
    assert (
        sorted_rows(
            build_concordance(
                phrases_df, create_words_df(spark, ["the", "lamp"]), width
            )
        )
        == expected
    )


def test_speaker_is_forward_filled_across_blocks_without_tags(spark):
    script = [
        "stray",
        "<ADA>\t<1%>",
        "a b",
        "<aside>",
        " ",
        "<BO>\t<2%>",
        "</ADA>",
        "stray",
    ]
    lines_df = create_df(
        spark,
        [(1, n << 27, line) for n, line in enumerate(script)],
        SCHEMAS["corpus_lines"],
    )
    expected = [(1, "ADA", 1, 2, 3, 3), (1, "BO", 1, 0, 0, 0)]
    assert sorted_rows(counters_per_speaker(lines_df)) == expected


def test_group_variants_handles_long_chains_and_large_cliques(spark):
    chain = ["b" * n + "a" * (60 - n) for n in range(61)]
    clique = [f"lantern{chr(0x4E00 + n)}" for n in range(3000)] + ["lantern😀"]
    unmatched_words = ["harbor", "harbot", "abcdefg", "bacdefg", "abcdefgh"]
    counts = [
        (word, 5 if word == chain[7] else 1)
        for word in chain + clique + unmatched_words
    ]
    groups_df = group_variants(create_df(spark, counts, COUNT_SCHEMA)).drop("count")
    expected = [(w, chain[7], 61, 65) for w in chain] + [
        (w, clique[0], 3001, 3001) for w in clique
    ]
    assert sorted_rows(groups_df) == sorted(expected)


def test_splitting_edges_of_frequent_words_preserves_scores(
    spark, untidy_tables, monkeypatch
):
    monkeypatch.setattr(neighbours, "EDGES_PER_SLICE", 4)
    assert_matches_reference_sql(spark, context.word_graph_rank, untidy_tables)
