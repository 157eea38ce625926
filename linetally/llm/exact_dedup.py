"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are grouped by length, those that share a length by a hash of their beginning, and only those
that share both are hashed in full. No text is shuffled to find the groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.sieve import (
    deduplicate_groups,
    flag_duplicate_keys,
    with_approximate_flags,
)
from linetally.llm.tables import cast_id, text_or_empty
from linetally.scaling.joins import with_group_totals
from linetally.sources.scratch import saved


def find_exact_duplicates(
    documents: DataFrame, prefix_chars: int = 128, **carried: Column
) -> DataFrame:
    """For each row of ``(doc_id, text)``, the group of identical texts that it belongs to.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size`` (in rows), ``kept``,
    ``text_hash`` (SHA-256; null if the text was known to be unique without it) and the ``carried``
    expressions over the document's columns.

    A null text equals the empty one, and texts of any length are compared whole. A null id is
    smaller than any other. Rows that repeat an id and a text are all reported, alike. An empty
    table gives no rows.
    """
    texts = documents.select(
        cast_id(),
        text_or_empty().alias("text"),
        *(column.alias(name) for name, column in carried.items()),
    )
    outlined = texts.withColumns(
        {
            "length": F.octet_length("text"),
            "prefix_hash": F.xxhash64(F.substring("text", 1, prefix_chars)),
        }
    )
    by_length = F.xxhash64("length")
    by_prefix = F.xxhash64("length", "prefix_hash")

    outlines = saved(outlined.select("length", "prefix_hash"))
    share_length = with_approximate_flags(
        outlines, by_length, flag_duplicate_keys(outlines, by_length)
    )
    shared_prefixes = flag_duplicate_keys(share_length.filter("repeated"), by_prefix)
    hashed = saved(
        with_approximate_flags(outlined, by_prefix, shared_prefixes).select(
            "doc_id",
            F.when(F.col("repeated"), _full_hash(F.col("text"))).alias("text_hash"),
            F.monotonically_increasing_id().alias("row_id"),
            *carried,
        )
    )

    alone = hashed.filter("text_hash IS NULL").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    grouped = with_group_totals(
        hashed.filter("text_hash IS NOT NULL"),
        ["text_hash"],
        ["row_id"],
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, F.lit(1)),
    )
    return grouped.unionByName(alone).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_hash",
        *carried,
    )


def drop_exact_duplicates(documents: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """One whole row for each distinct text: that which :func:`exact_copies` keeps, once."""
    members = find_exact_duplicates(documents, prefix_chars).filter("group_size > 1")
    return deduplicate_groups(documents, saved(members), _full_hash)


def _full_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
