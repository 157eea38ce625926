"""Test exact deduplication against reference SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from linetally.llm import queries, sieve
from linetally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from linetally.llm.tables import text_or_empty
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_nulls_first,
)
from tests.support.frames import collect_as_dict, get_executed_plan, sorted_rows
from tests.support.statements import assert_matches_reference_sql


def test_sample_documents_match_reference_sql(spark, medium_tables):
    assert_matches_reference_sql(spark, queries.exact_duplicates, medium_tables)


@pytest.mark.parametrize("bitmap_words", [1, sieve.BITMAP_WORDS])
def test_edge_cases_match_reference_for_any_bitmap_size(
    odd_documents, monkeypatch, bitmap_words
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", bitmap_words)
    table = duckdb.from_arrow(odd_documents.toArrow())
    expected = table.query("documents", queries.EXACT_DUPLICATES_SQL).fetchall()
    result = find_exact_duplicates(
        odd_documents, text_sha256=F.sha2(text_or_empty(), 256)
    ).drop("text_hash")
    assert sorted_rows(result) == sort_nulls_first(expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    texts = [
        "of its own length",
        "head one",
        "tail one",
        "same end",
        "same fin",
        "same end",
    ]
    result = find_exact_duplicates(
        create_documents_df(spark, enumerate(texts)), prefix_chars=4
    )
    hashed = result.filter("text_hash IS NOT NULL")
    assert collect_as_dict(hashed.select("doc_id", "keep_id")) == {3: 5, 4: 4, 5: 5}
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_keeps_one_complete_row_per_distinct_text(odd_documents):
    deduplicated = drop_exact_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    expected = set(EDGE_CASE_DOCUMENTS) - {(1, None, "web"), (None, "one", "")}
    assert sorted_rows(
        deduplicated.drop(*CONFLICTING_COLUMN_NAMES)
    ) == sort_nulls_first(expected)
    assert set(deduplicated.select(CONFLICTING_COLUMN_NAMES).first()) == {"clash"}


def test_handles_skewed_duplicate_group(spark):
    documents = spark.range(9000).selectExpr(
        "int(id) doc_id", "string(IF(id % 3 = 0, 0, id)) text"
    )
    duplicates = (
        find_exact_duplicates(documents)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size")
    )
    assert sorted_rows(duplicates.count()) == [(8997, 3000, 3000)]
    assert drop_exact_duplicates(documents).count() == 6001


def test_empty_input_returns_no_rows(no_documents):
    assert (
        find_exact_duplicates(no_documents).isEmpty()
        and drop_exact_duplicates(no_documents).isEmpty()
    )
