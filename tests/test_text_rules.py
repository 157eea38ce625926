"""Tests for text decoding, line splitting, phrase extraction, tokenization and string length."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.functions import text
from linetally.operators.counting import to_numbered_words, to_phrases
from tests.support import model
from tests.support.frames import create_df, sorted_rows


def apply_rule(spark, rule, values, data_type="string"):
    df = create_df(spark, enumerate(values), f"number int, value {data_type}")
    return [
        result for _, result in sorted_rows(df.select("number", rule(F.col("value"))))
    ]


def collect_words(spark, phrases):
    words = [[] for _ in phrases]
    phrases_df = create_df(spark, enumerate(phrases), "number int, phrase string")
    for phrase_index, _, word in sorted_rows(to_numbered_words(phrases_df)):
        words[phrase_index].append(word)
    return words


@pytest.mark.parametrize(
    "phrase, words",
    [
        ("a, B", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        ("a ,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ("(a)", ["", "a"]),
        ("hi [x] y", ["hi", "x", "", "y"]),
        ("x) (y", ["x", "y"]),
        ("...", []),
        ("a...b", ["a", "", "", "b"]),
        ("", [""]),
        ("[](),!.;:", [""] * 8),
        (
            'what? o\'er lamp-light "so"\tit',
            ["what?", "o'er", "lamp-light", '"so"\tit'],
        ),
        ("ΟΔΟΣ.ΣΑΣ:Α İ", ["οδος", "σας", "α", "i\u0307"]),
    ],
)
def test_splits_phrase_into_words(spark, phrase, words):
    assert collect_words(spark, [phrase]) == [words] == [model.split_phrase(phrase)]


@pytest.mark.parametrize("alphabet, longest", [(f"{text.SEPARATORS}a", 4), ("( .a", 8)])
def test_tokenization_matches_reference_for_all_short_phrases(spark, alphabet, longest):
    phrases = [
        "".join(characters)
        for length in range(longest + 1)
        for characters in itertools.product(alphabet, repeat=length)
    ]
    assert apply_rule(spark, text.split_phrase, phrases) == [
        model.split_phrase(p) for p in phrases
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(f"{text.SEPARATORS}aBΣİß😀\t\n\u0085\u2028'", max_size=30), min_size=20
    )
)
def test_tokenization_matches_reference_for_random_phrases(spark, phrases):
    assert collect_words(spark, phrases) == [
        model.split_phrase(phrase) for phrase in phrases
    ]


def test_counts_words_in_very_long_lines(spark):
    lines = ["a" + "." * 200_000 + "b", "a" + "." * 200_000, "x" * 200_000]
    assert apply_rule(spark, text.words_in_line, lines) == [200_001, 1, 1]


def test_lines_are_filtered_before_they_are_trimmed(spark):
    lines_df = create_df(
        spark, zip([None, "", "<A>", "\t<A>", " \t ", "a <b>"]), "line string"
    )
    assert sorted_rows(to_phrases(lines_df)) == [("",), ("<A>",), ("a <b>",)]


def test_trims_only_code_points_up_to_ascii_space(spark):
    lines = ["\x00\t a\tb \x1f\r", "a \u0085", "\u00a0a\u2028", " 😀 ", ""]
    assert apply_rule(spark, text.trimmed, lines) == [
        "a\tb",
        "a \u0085",
        "\u00a0a\u2028",
        "😀",
        "",
    ]


def test_length_is_measured_in_utf16_code_units(spark):
    assert apply_rule(spark, text.utf16_length, ["", "é", "e\u0301", "a😀"]) == [
        0,
        1,
        2,
        3,
    ]


def test_malformed_bytes_become_replacement_characters(spark):
    # The invalid UTF-8 sequences are intentional.
    values = [
        b"ok",
        b"a\xffb",
        b"\xe2\x82",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98x",
    ]
    expected = [value.decode(errors="replace") for value in values]
    assert apply_rule(spark, text.utf8_text, values, "binary") == expected


def test_line_splitting_matches_reference_for_all_short_texts(spark):
    texts = [
        "".join(c) for n in range(6) for c in itertools.product("a\r\n\u2028", repeat=n)
    ]
    assert apply_rule(spark, text.split_lines, texts) == [
        model.split_lines(content) for content in texts
    ]
