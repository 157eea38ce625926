"""The three top-N lists: longest phrases, longest words and most common words.

Ties are broken by code point order, so results never depend on row order.
Lists are built from *entries*, rows of ``(*groups, section, item, amount)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import utf16_length
from linetally.operators.counting import count_words
from linetally.scaling.ordering import prefilter_top_n, top_n_per_group
from linetally.sources.keyed_table import KeyedTable
from linetally.sources.store import Store

DEFAULT_TOP_SIZE = 5
_MAX_TOP_CANDIDATES = 1000


def top_items(
    df: DataFrame,
    item_col: str,
    amount_col: str,
    size: int = DEFAULT_TOP_SIZE,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*groups, place, item_col, amount_col)`` for the largest amounts, nulls last."""
    order = [F.desc_nulls_last(amount_col), F.asc(item_col)]
    return top_n_per_group(df, size, order, groups).select(
        *groups, "place", item_col, amount_col
    )


def stored_top_lists(store: Store, size: int = DEFAULT_TOP_SIZE) -> DataFrame:
    """Compute the top lists from the store's current tables: ``(section, place, item, amount)``."""

    def build_section(name: str, df: DataFrame) -> DataFrame:
        return top_items(df.toDF("item", "amount"), "item", "amount", size).select(
            F.lit(name).alias("section"),
            "place",
            "item",
            F.col("amount").cast("bigint"),
        )

    return (
        build_section(
            "longest_phrases", _get_longest_phrase_candidates(store.phrase_sizes, size)
        )
        .union(build_section("longest_words", store.word_sizes.read()))
        .union(build_section("common_words", store.word_counts.read()))
    )


def _get_longest_phrase_candidates(phrase_sizes: KeyedTable, size: int) -> DataFrame:
    """Return current rows that include the longest phrases, usually without a full merge-on-read.

    The table is about as large as the text. If the longest rows ever written to it have not been
    superseded, they are also the longest current rows, and only their keys need to be merged.
    """
    num_parts = len(phrase_sizes.folders_in_use())
    if num_parts < 2 or size > _MAX_TOP_CANDIDATES:
        return phrase_sizes.read()
    # Over-fetch, because the same row can appear once in each part.
    raw_rows = (
        phrase_sizes.read_unfolded()
        .orderBy(F.desc("size"), "phrase")
        .head(size * num_parts)
    )
    top_rows = list(dict.fromkeys(raw_rows))[:size]
    current_df = phrase_sizes.read().filter(
        F.col("phrase").isin([row.phrase for row in top_rows])
    )
    return (
        current_df
        if set(current_df.collect()) == set(top_rows)
        else phrase_sizes.read()
    )


def top_lists(
    phrases: DataFrame, size: int = DEFAULT_TOP_SIZE, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the top lists directly from phrases: ``(*groups, section, place, item, amount)``.

    Only each task's longest phrases are shuffled, not the full text.
    """
    phrase_entries = leading_entries(
        to_phrase_entries(phrases, groups), size, groups
    ).distinct()
    word_entries = to_word_entries(count_words(phrases, *groups), groups)
    return top_items(
        phrase_entries.union(word_entries), "item", "amount", size, [*groups, "section"]
    )


def update_top_lists(
    current_lists: DataFrame, entries: DataFrame, size: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Merge the entries of new text into the top lists. Word counts must be the updated totals.

    Amounts never decrease, so an item can only enter a list when its own amount changes.
    """
    candidates = (
        current_lists.drop("place")
        .unionByName(entries)
        .groupBy(*groups, "section", "item")
        .agg(F.max("amount").alias("amount"))
    )
    return top_items(candidates, "item", "amount", size, [*groups, "section"])


def to_phrase_entries(phrases: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one entry per phrase, including duplicates."""
    return phrases.select(
        *groups, *_entry_columns("longest_phrases", "phrase", utf16_length("phrase"))
    )


def to_word_entries(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return two entries per word: one for its length and one for its count."""
    entry_structs = F.array(
        F.struct(*_entry_columns("longest_words", "word", utf16_length("word"))),
        F.struct(*_entry_columns("common_words", "word", F.col("count"))),
    )
    return counts.select(*groups, F.inline(entry_structs))


def leading_entries(
    entries: DataFrame, size: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Prefilter entries to the top-N candidates without shuffling the rest."""
    return prefilter_top_n(
        entries, size, [F.desc("amount"), F.asc("item")], [*groups, "section"]
    )


def _entry_columns(section: str, item_col: str, amount: Column) -> list[Column]:
    return [
        F.lit(section).alias("section"),
        F.col(item_col).alias("item"),
        amount.cast("bigint").alias("amount"),
    ]
