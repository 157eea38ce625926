"""Repair a store after failed or faulty runs.

Sizes are recomputed from their keys. Counts cannot be recomputed, so words with a missing or
invalid count are moved to a quarantine table. Only changed rows are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import utf16_length
from linetally.scaling.concurrency import run_concurrently
from linetally.sources.keyed_table import KeyedTable
from linetally.sources.scratch import saved
from linetally.sources.store import COUNT_SCHEMA, Store


def lost_counts(store: Store) -> KeyedTable:
    """Return the quarantine table of words without a positive count, with their stored values."""
    counts = store.word_counts
    return KeyedTable(counts.spark, f"{counts.path}_lost", COUNT_SCHEMA, ["word"])


def repair_store(store: Store) -> None:
    """Recompute invalid phrase and word sizes, and quarantine words without a valid count.

    Words recounted since an earlier repair are removed from quarantine. An interrupted repair can
    be completed by rerunning it, and repairing a consistent store is a no-op. No other job may
    write counts concurrently.
    """
    spark = store.word_counts.spark
    run_concurrently(
        spark, lambda: _repair_phrases(store.phrase_sizes), lambda: _repair_words(store)
    )


def _repair_phrases(sizes: KeyedTable) -> None:
    _upsert_if_not_empty(sizes, saved(_recompute_invalid_sizes(sizes.read(), "phrase")))


def _repair_words(store: Store) -> None:
    quarantine = lost_counts(store)
    words = (
        store.word_sizes.read()
        .join(
            store.word_counts.read().selectExpr("*", "true AS counted"), "word", "full"
        )
        .join(quarantine.read().selectExpr("word", "true AS set_aside"), "word", "left")
        .fillna(False, ["counted", "set_aside"])
        .withColumn("sound", F.zeroifnull("count") >= 1)
    )
    # A quarantined word that is no longer in the counts table keeps its quarantined count.
    needs_quarantine_update = F.expr("IF(sound, set_aside, counted OR NOT set_aside)")
    to_repair = saved(words.filter(needs_quarantine_update | _has_invalid_size("word")))

    _upsert_if_not_empty(store.word_sizes, _recompute_invalid_sizes(to_repair, "word"))
    _upsert_if_not_empty(
        quarantine,
        to_repair.filter(needs_quarantine_update),
        delete_when=F.col("sound"),
    )
    # Delete invalid counts last, once their data is preserved in the other two tables.
    _upsert_if_not_empty(
        store.word_counts,
        to_repair.filter("counted AND NOT sound"),
        delete_when=F.lit(True),
    )


def _has_invalid_size(key_col: str) -> Column:
    return ~F.col("size").eqNullSafe(utf16_length(key_col))


def _recompute_invalid_sizes(df: DataFrame, key_col: str) -> DataFrame:
    return df.filter(_has_invalid_size(key_col)).select(
        key_col, utf16_length(key_col).alias("size")
    )


def _upsert_if_not_empty(
    table: KeyedTable, df: DataFrame, delete_when: Column | None = None
) -> None:
    if not df.isEmpty():
        table.upsert(df, delete_when=delete_when)
