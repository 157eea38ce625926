"""Tests that compare query results on small tables with hand-computed rows.

File 1 (comedy) has the phrases "a b" twice and "A": the word a three times, b twice.
File 2 (tragedy) has "b ,c" and a blank line: b, c and two empty words.
File 3 (comedy) has no lines, and file 4, which is missing from corpus_files, has the phrase "<c>".
"""

from datetime import date, datetime, timezone
from math import log

import pytest

from linetally.plans import all_queries
from linetally.plans.drills import batch_beside_stream
from linetally.sources.topics import DEFAULT_TOPIC
from tests.support.frames import nulls_first, sorted_rows
from tests.support.tables import START, write_tables
from tests.support.topic import make_record

MINUTES_PER_DAY = 24 * 60
TABLES = {
    "corpus_files": [
        (1, "one", "comedy", datetime(2023, 1, 31, tzinfo=timezone.utc)),
        (2, "two", "tragedy", datetime(2023, 2, 1, tzinfo=timezone.utc)),
        (3, "three", "comedy", None),
    ],
    "corpus_lines": [
        *[(1, 1, "<TAG>"), (1, 2, "\ta b"), (1, 3, "a b "), (1, 5, "A"), (1, 6, None)],
        *[(2, 1, "b ,c"), (2, 2, " "), (2, 3, ""), (4, 1, "\t<c>")],
    ],
    "inbox_files": [
        (1, "drop", "x.txt", START, "a a\r\n<x>\na a"),
        (2, "drop", "_x", START, "b"),
    ],
    "stored_phrase_sizes": [("a b", 3), ("😀", 1)],
    "stored_word_sizes": [("a", 1), ("b", 2), ("lost", 4)],
    "stored_word_counts": [("a", 2**31 - 1), ("b", None), ("old", 7)],
    "topic_records": [
        *[make_record(0, "a b", 10), make_record(1, "a", 5), make_record(1, "a", 5)],
        *[
            make_record(4, None, MINUTES_PER_DAY),
            make_record(5, "a c c", MINUTES_PER_DAY + 1),
            make_record(9, "b", 0, topic="other"),
        ],
    ],
    "word_lists": [
        ("stop", "A"),
        *[("watch", term) for term in ("A", "b", "old", "none")],
    ],
}

# The graph is the path a - b - c with edge weights 2 and 1. The PageRank of b starts at 1/3, and each
# iteration updates it to 0.05 + 0.85 * (1 - b). Nodes a and c split b's previous rank by edge weight.
RANK_OF_B = [
    18 / 37 + (1 / 3 - 18 / 37) * (-0.85) ** iterations for iterations in (19, 20)
]

EXPECTED = {
    "text_stats": [(4, 6, 10)],
    "file_stats": [
        (1, "one", 5, 3, 5, 2, "a"),
        (2, "two", 3, 2, 4, 3, "b"),
        (3, "three", 0, 0, 0, 0, None),
        (4, None, 1, 1, 1, 1, "<c>"),
    ],
    "genre_year_stats": [
        ("all", None, None, 3, 5, 9, 4),
        ("genre", "comedy", None, 2, 3, 5, 2),
        ("genre", "tragedy", None, 1, 2, 4, 3),
        ("genre_year", "comedy", None, 1, 0, 0, 0),
        ("genre_year", "comedy", 2023, 1, 3, 5, 2),
        ("genre_year", "tragedy", 2023, 1, 2, 4, 3),
    ],
    "merge_counts": [
        ("a", 4, 2**31 - 1, 2**31 + 3),
        ("b", 1, None, 1),
        ("c", 2, None, 2),
    ],
    "watch_word_lookup": [
        ("a", True, 2**31 - 1, 1, 1),
        ("b", True, None, 2, None),
        ("none", False, None, None, None),
        ("old", True, 7, None, 2),
    ],
    "vocabulary_diff": [
        ("", "new", 2),
        ("<c>", "new", 1),
        ("c", "new", 1),
        ("old", "stale", 7),
    ],
    "stored_tables_audit": [
        ("bad_count", "b", None),
        ("count_without_size", "old", 7),
        ("size_without_count", "lost", 4),
        ("wrong_phrase_size", "😀", 1),
        ("wrong_word_size", "b", 2),
    ],
    "line_filter_audit": [
        ("blank", True, 1, 1),
        ("empty", False, 1, 1),
        ("indented_markup", True, 1, 1),
        ("markup", False, 1, 1),
        ("null", False, 1, 1),
        ("text", True, 4, 2),
    ],
    "topic_offset_audit": [
        ("other", 0, 1, 0, 9, 9, 0, 0, 0, 0),
        (DEFAULT_TOPIC, 0, 4, 1, 0, 5, 2, 1, 1, 5 * 60_000),
    ],
    "trending_words": [
        (date(2025, 3, 5), 1, "c", 2, 0, 3),
        (date(2025, 3, 5), 2, "a", 1, 3, 0.5),
    ],
    "file_keywords": [
        (1, 1, "a", 3, 3 * log(3)),
        (1, 2, "b", 2, 2 * log(3 / 2)),
        (2, 1, "c", 1, log(3)),
        (2, 2, "b", 1, log(3 / 2)),
        (4, 1, "<c>", 1, log(3)),
    ],
    "genre_keywords": [
        ("comedy", 1, "a", 3, 0, 6 * log(7 / 5)),
        ("tragedy", 1, "c", 1, 0, 2 * log(7 / 2)),
        ("tragedy", 2, "b", 1, 2, 2 * log(7 / 6) + 4 * log(14 / 15)),
    ],
    "top_words_without_stop_words": [
        (None, 1, "<c>", 1),
        ("comedy", 1, "b", 2),
        ("tragedy", 1, "b", 1),
        ("tragedy", 2, "c", 1),
    ],
    "word_size_histogram": [(0, 1, 0, 2, 0.2), (1, 3, 1, 7, 0.7), (3, 1, 1, 1, 0.1)],
    "rank_frequency_fit": [("comedy", 2, log(3 / 2) / log(2), 3.0, 1.0)],
    "vocabulary_growth": [
        (date(2023, 1, 1), 5, 2, 2, 2),
        (date(2023, 2, 1), 2, 2, 1, 3),
    ],
    "approx_phrase_size_quantiles": [
        (genre, pct, size, phrase_count)
        for genre, phrase_count, sizes in [
            (None, 1, [3, 3, 3, 3, 3]),
            ("comedy", 3, [1, 3, 3, 3, 3]),
            ("tragedy", 2, [0, 0, 4, 4, 4]),
        ]
        for pct, size in zip([25, 50, 75, 90, 99], sizes)
    ],
    "stored_tables_repair": [
        *[("phrase_size", "a b", 3), ("phrase_size", "😀", 2)],
        *[("word_size", word, len(word)) for word in ("a", "b", "lost", "old")],
        *[("word_count", "a", 2**31 - 1), ("word_count", "old", 7)],
        *[("lost_count", "b", None), ("lost_count", "lost", None)],
    ],
    "store_sql_answers": [
        *[("longest_phrases", 1, "a b", 3), ("longest_phrases", 2, "😀", 1)],
        *[
            ("longest_words", *row)
            for row in [(1, "lost", 4), (2, "b", 2), (3, "a", 1)]
        ],
        *[
            ("common_words", *row)
            for row in [(1, "a", 2**31 - 1), (2, "old", 7), (3, "b", None)]
        ],
        *[("word_volume", 1, "a", 2**31 - 1), ("word_volume", 2, "b", None)],
    ],
    "stream_files_to_broker": [(DEFAULT_TOPIC, "a a", 2), (DEFAULT_TOPIC, "<x>", 1)],
    "repeated_phrases": [("a b", 3, 2, 1, 1, 2)],
    "word_pair_counts": [("a", "b", 2, 1.5), ("b", "c", 1, 3.0)],
    "word_graph_rank": [
        ("a", 1, 0.05 + 0.85 * RANK_OF_B[0] * 2 / 3),
        ("b", 2, RANK_OF_B[1]),
        ("c", 1, 0.05 + 0.85 * RANK_OF_B[0] / 3),
    ],
}


@pytest.fixture(scope="module")
def tiny_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, tiny_tables, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(EXPECTED[name], key=nulls_first)
    ]
    assert sorted_rows(all_queries()[name](spark, tiny_tables)) == expected


def test_batch_run_overwrites_only_previously_streamed_counts(spark, tiny_tables):
    # The stream counts "a" three times, the batch run overwrites that with 4, then the stream adds 1.
    result_df = batch_beside_stream(
        spark, tiny_tables, batch_time="2025-03-05 00:00:00+00:00"
    )
    counts_df = result_df.filter("section = 'word_count'").drop("section")
    assert sorted_rows(counts_df) == [("a", 5), ("b", 1), ("c", 2)]
