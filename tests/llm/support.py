"""Synthetic documents, including the edge cases that every operator must handle."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df, nulls_first

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    _key _slice _word count draw fingerprint grouped host ids kept key length origin p partition
    payload repeated row row_id score shard size slice spans taken text_hash weight who
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = "lo mi nu pra qui ro stu vy wo zi".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "web"),
    (4, "one", "books"),
    (5, "Two  WORDS", "books"),
    (6, "two words", "Web"),
    (7, "naïve 😀 Ночь\u00a0λόγος\u2028\x00end", None),
    (8, generate_text(8, 60), "web"),
    (8, generate_text(8, 60), "web"),
    (8, generate_text(9, 60), "web"),
    (None, generate_text(10, 40), "books"),
    (None, generate_text(10, 40), "books"),
    (None, "one", ""),
    (-(2**62), LONG_TEXT + " ends thus", "web"),
    (2**62, LONG_TEXT + " ends else", "books"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, source string")
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=nulls_first)
