"""Compare estimates with exact counts on vocabularies several times larger than the sketches."""

import random
from collections import Counter

import pytest

from linetally.plans import stream_reports, vocabulary
from linetally.streaming.sketches import ApproximateWordCounts, DailyVocabulary
from tests.support import model
from tests.support.frames import sorted_rows, create_words_df
from tests.support.tables import START, generate_line, write_tables
from tests.support.topic import make_record

MINUTES_PER_DAY = 24 * 60
WATCH_WORDS = ["the", "w1", "w30", "w200", "w5000", "never seen"]


@pytest.fixture(scope="module")
def lines() -> list[str | None]:
    """Generate lines with a few common words, a long tail of ~100,000 rare ones, and edge cases."""
    rng = random.Random(4)

    def generate_word() -> str:
        return f"w{int(10 ** rng.uniform(0, 9))}"

    clean_lines = [" ".join(generate_word() for _ in range(10)) for _ in range(20_000)]
    return clean_lines + [generate_line(rng) for _ in range(1000)]


@pytest.fixture(scope="module")
def tables(lines, tmp_path_factory) -> str:
    """Write tables with line ``n`` in file ``n % 3`` and its topic record on day ``n % 3``."""
    rows_by_table = {
        "corpus_lines": [(n % 3, n, line) for n, line in enumerate(lines)]
        + [(3, 0, "...")],
        "corpus_files": [
            (0, "a", "comedy", START),
            (1, "b", None, START),
            (3, "c", "mime", START),
        ],
        "topic_records": [
            make_record(n, line, n % 3 * MINUTES_PER_DAY)
            for n, line in enumerate(lines)
        ],
        "word_lists": [("watch", word) for word in WATCH_WORDS],
    }
    return write_tables(tmp_path_factory.mktemp("long-tail"), rows_by_table)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_finds_frequent_words_and_excludes_rare_words(spark, lines, tables):
    counts = model.count_words(lines)
    total = counts.total()
    actual = vocabulary.approx_frequent_words(spark, tables).collect()
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        r.word for r in actual
    }
    assert "" in {r.word for r in actual}
    for word, estimate, total_words in actual:
        assert counts[word] >= total / 2000
        assert (estimate, total_words) == (
            pytest.approx(counts[word], abs=total / 2000),
            total,
        )


def test_vocabulary_sizes_per_genre_and_overall(spark, lines, tables):
    def get_expected_sizes(lines):
        phrases, words, counts = model.build_store_tables(lines)
        return about(len(phrases)), about(len(words)), sum(counts.values())

    assert sorted_rows(vocabulary.approx_vocabulary_size(spark, tables)) == [
        ("all", None, *get_expected_sizes([*lines, "..."])),
        ("genre", None, *get_expected_sizes(lines[1::3] + lines[2::3])),
        ("genre", "comedy", *get_expected_sizes(lines[::3])),
        ("genre", "mime", 1, 0, 0),
    ]


def test_streaming_counts_are_within_error_bound(spark, lines, tables):
    counts = Counter(model.extract_nonempty_words(lines))
    total = counts.total()
    expected = [
        (w, pytest.approx(counts[w], abs=total / 2000), total)
        for w in sorted(WATCH_WORDS)
    ]
    assert (
        sorted_rows(stream_reports.stream_approx_word_counts(spark, tables)) == expected
    )


def test_daily_and_cumulative_vocabulary(spark, lines, tables):
    expected, seen_words = [], set()
    for day in range(3):
        words = model.extract_nonempty_words(lines[day::3])
        seen_words |= set(words)
        expected.append((len(words), about(len(set(words))), about(len(seen_words))))
    daily_rows = sorted_rows(stream_reports.stream_approx_vocabulary(spark, tables))
    assert [row[1:] for row in daily_rows] == expected


def test_count_sketch_is_idempotent_on_batch_replay(spark, topic, tmp_path):
    job = ApproximateWordCounts(spark, str(tmp_path / "job"))
    for lines in (["<no words>"], ["a a b"], ["a"]):
        topic.send_lines(lines)
        topic.crash_and_catch_up(job.start, job.summaries)
    assert sorted_rows(job.estimates(create_words_df(spark, "az"))) == [
        ("a", 3, 4),
        ("z", 0, 4),
    ]


def test_daily_sketch_is_idempotent_on_batch_replay(spark, topic, tmp_path):
    job = DailyVocabulary(spark, str(tmp_path / "job"))
    topic.send(make_record(0, "a b", MINUTES_PER_DAY), make_record(1, "untimed", None))
    topic.crash_and_catch_up(job.start, job.days)
    topic.send(make_record(2, "b c c", 0), make_record(3, "a", MINUTES_PER_DAY))
    topic.catch_up(job.start)
    assert [row[1:] for row in sorted_rows(job.estimates())] == [(3, 2, 2), (3, 2, 3)]
