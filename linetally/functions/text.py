"""Text parsing rules, written as built-in column expressions that support whole-stage codegen.

Jobs use these instead of the corresponding Spark functions, whose semantics differ slightly:
``trim`` keeps tabs, ``length`` counts code points and ``split`` keeps trailing empty strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, in the order they are applied when splitting a phrase.
SEPARATORS = "[]() ,!.;:"
# Lines that start with this character, before trimming, are treated as markup.
MARKUP_PREFIX = "<"


def _escape_chars(characters: str) -> str:
    return "".join("\\" + character for character in characters)


def _build_empty_word_pattern(separator: str) -> str:
    """Build a zero-width regex that matches an empty token immediately before ``separator``.

    Splitting on ``separator`` yields an empty token if its left side is already a token boundary.
    The token is non-trailing, and therefore kept, if the run of ``separator`` is followed by a
    character that no earlier split has consumed.

    From the third position in a run onward, the regex only checks whether the previous position
    matched. This keeps matching linear in the length of the run.
    """
    sep = _escape_chars(separator)
    unsplit_char = f"[^{_escape_chars(SEPARATORS[: SEPARATORS.index(separator) + 1])}]"
    non_trailing_run = f"(?<!{sep}{sep})(?={sep}++{unsplit_char})"
    after_previous_match = rf"(?<={sep}\G{sep})"
    return f"(?={sep})(?<!{unsplit_char})(?:{non_trailing_run}|{after_previous_match})"


_WORD_CHARACTER = f"[^{_escape_chars(SEPARATORS)}]"
_NON_EMPTY_WORD = f"{_WORD_CHARACTER}+"
_EMPTY_WORD = rf"(?<!{_WORD_CHARACTER})(?:{'|'.join(map(_build_empty_word_pattern, SEPARATORS))}|\A\z)"


def is_phrase_line(line: Column) -> Column:
    """Return whether a line is a phrase (neither empty nor markup), or null for a null line.

    The check runs before trimming, so indented tags and whitespace-only lines both pass.
    """
    return (line != "") & ~line.startswith(MARKUP_PREFIX)


def trimmed(line: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and other characters up to U+0020."""
    return F.regexp_extract(line, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def split_phrase(phrase: Column | str, keep_empty: bool = True) -> Column:
    """Tokenize a phrase into words, preserving order and case.

    The phrase is split on each of ``SEPARATORS`` in order. Each split drops its trailing empty
    tokens and keeps the others as empty words: ``"a, b"`` yields ``a``, ``b`` but ``"a ,b"``
    yields ``a``, ``""``, ``b``. A single regex computes the result of all ten splits in one pass.

    Always lowercase after tokenizing, not before: the lowercase form of a Greek sigma depends on
    the characters that follow it, even across a period.
    """
    pattern = f"{_NON_EMPTY_WORD}|{_EMPTY_WORD}" if keep_empty else _NON_EMPTY_WORD
    return F.regexp_extract_all(phrase, F.lit(pattern), 0)


def words_in_line(line: Column) -> Column:
    """Return the number of words in a raw line, or null if the line is not a phrase."""
    return F.when(is_phrase_line(line), F.array_size(split_phrase(trimmed(line))))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark (U+FEFF), if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF, CRLF or CR. A trailing terminator does not add an empty line."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)
