"""Pure-Python reference implementation of the text rules, favoring clarity over speed."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping

TRIM_CHARS = "".join(map(chr, range(0x21)))


def split_lines(body: str) -> list[str]:
    lines = re.split(r"\r\n|\r|\n", body.removeprefix("\ufeff"))
    return lines if lines[-1] else lines[:-1]


def extract_phrases(lines: Iterable[str | None]) -> list[str]:
    return [line.strip(TRIM_CHARS) for line in lines if line and line[0] != "<"]


def split_phrase(phrase: str, separators: str = "[]() ,!.;:") -> list[str]:
    if not phrase or not separators:
        return [phrase.lower()]
    stripped = phrase.rstrip(separators[0])
    parts = stripped.split(separators[0]) if stripped else []
    return [word for part in parts for word in split_phrase(part, separators[1:])]


def extract_nonempty_words(lines: Iterable[str | None]) -> list[str]:
    return [
        word
        for phrase in extract_phrases(lines)
        for word in split_phrase(phrase)
        if word
    ]


def count_words(lines: Iterable[str | None]) -> Counter:
    return Counter(
        word for phrase in extract_phrases(lines) for word in split_phrase(phrase)
    )


def utf16_length(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2


def build_store_tables(lines: list[str | None]) -> tuple[dict, dict, dict]:
    """Return the expected phrase sizes, word sizes and word counts."""
    counts = dict(count_words(lines))
    return (
        {p: utf16_length(p) for p in extract_phrases(lines)},
        {w: utf16_length(w) for w in counts},
        counts,
    )


def top_n(amounts: Mapping[str, int], size: int) -> list[tuple[str, int]]:
    return sorted(amounts.items(), key=lambda entry: (-entry[1], entry[0]))[:size]


def build_top_lists(lines: list[str | None], size: int = 5) -> list[tuple]:
    """Return the expected top-N lists as sorted ``(section, place, item, amount)`` rows."""
    sections = zip(
        ["longest_phrases", "longest_words", "common_words"], build_store_tables(lines)
    )
    return sorted(
        (section, rank, *entry)
        for section, amounts in sections
        for rank, entry in enumerate(top_n(amounts, size), 1)
    )
