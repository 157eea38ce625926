"""Test URL rules, word segmentation and the URL classifier. All hosts here are fictitious."""

import math
from itertools import product

import pytest

from linetally.llm import queries
from linetally.llm.segmentation import count_unigrams, segment_names
from linetally.llm.url_filter import classify_urls
from tests.llm.support import sort_nulls_first, with_conflicting_columns
from tests.support.frames import collect_as_dict, create_df, sorted_rows

COUNTS = {
    "the": 90,
    "pen": 9,
    "island": 8,
    "is": 40,
    "land": 5,
    "best": 7,
    "threads": 3,
    "a": 60,
}
LONG_PATH = "/a-b" * 20_000

# URL -> expected (host, path, matching rule, verdict).
CASES = {
    "http://Shop.COM/x?y=/z": ("shop.com", "/x", "com/", "allow"),
    "http://example.com/en/1#/top": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/fr/a://b/": ("net", "/fr/a://b/", "net/fr/", "block"),
    "http://ÄB.planet/es/\n": ("Äb.planet", "/es/\n", None, "allow"),
    "http://thebestcasino.org/": ("thebestcasino.org", "/", None, "block"),
    "http://thebestcasino.com/": ("thebestcasino.com", "/", "com/", "allow"),
    "http://threads.example/": ("threads.example", "/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture
def unigrams(spark):
    return create_df(spark, COUNTS.items(), "word string, count bigint")


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )


def log_probability(words: list[str]) -> float:
    total = sum(COUNTS.values()) + 1
    return sum(math.log(COUNTS.get(word, 10.0 ** -len(word)) / total) for word in words)


def test_sample_pages(spark, medium_tables):
    unmatched_rows = (
        queries.url_verdicts(spark, medium_tables).filter("rule IS NULL").collect()
    )
    blocked_keywords = ("casino", "pills", "bets", "adult", "spam", "ads-")
    for row in unmatched_rows:
        assert (row.verdict == "block") == any(
            word in row.host for word in blocked_keywords
        )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}


def test_edge_case_urls_duplicate_rows_and_null_ids(spark, unigrams):
    rows = [*enumerate(CASES), *enumerate(CASES), *((None, url) for url in CASES)]
    verdicts = classify_urls(create_pages_df(spark, rows), unigrams, queries.URL_RULES)
    expected = sort_nulls_first((page_id, *CASES[url]) for page_id, url in rows)
    assert sorted_rows(verdicts.drop("host_words", "log_odds")) == expected


def test_viterbi_finds_most_probable_segmentation(spark, unigrams):
    names = ["thepenisland", "bestxyzthreads", "island", "zzz", "a", "aisaland"]
    actual = collect_as_dict(
        segment_names(
            create_df(spark, zip([*names, "", None]), "name string"), unigrams
        )
    )
    assert actual["bestxyzthreads"] == ["best", "xyz", "threads"] and set(
        actual
    ) == set(names)
    for name, words in actual.items():
        separator_choices = product(["", " "], repeat=len(name))
        splits = (
            "".join(map("".join, zip(name, separators))).split()
            for separators in separator_choices
        )
        assert log_probability(words) == pytest.approx(
            max(map(log_probability, splits))
        )


def test_classifier_generalizes_to_unseen_hosts_with_known_words(
    spark, unigrams, tiny_broadcasts
):
    labels_by_url = {
        "x://bestpen/pen": True,
        "x://theisland/": False,
        "x://the": False,
        "x://a": None,
    }
    examples = create_df(spark, labels_by_url.items(), "url string, blocked boolean")
    pages = create_pages_df(
        spark, enumerate(["x://penland/best", f"x://islandthe{LONG_PATH}/pen"])
    )
    first, second = (
        classify_urls(pages, unigrams, examples=examples).orderBy("page_id").collect()
    )
    assert (first.verdict, first.host_words) == ("block", ["pen", "land"])
    assert (second.verdict, second.host_words) == ("allow", ["island", "the"])
    # Each class has three tokens and none is shared, so each token scales the odds by 7 or 1/7.
    assert first.log_odds == pytest.approx(math.log(2 / 3 * 7 * 7))
    assert second.log_odds == pytest.approx(math.log(2 / 3 / 7))


def test_empty_input(spark):
    empty_unigrams = count_unigrams(create_df(spark, [(None,)], "text string"))
    assert classify_urls(create_pages_df(spark, []), empty_unigrams).isEmpty()
