"""Test source mixing against reference targets computed by iteratively redistributing the budget."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from linetally.llm import queries
from linetally.llm.mixing import (
    MixConfig,
    allocate_word_budget,
    assign_cyclic_weights,
    mix,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_nulls_first,
    generate_text,
    split_on_whitespace,
)
from tests.support.frames import collect_as_dict, create_df, sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: i % 3 + 1 for i, name in enumerate(sources)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        per_weight = Fraction(
            sizes.total() - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if per_weight * uncapped[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {
                name: per_weight * weight for name, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(allocation, documents: list[tuple]) -> None:
    rows = allocation.collect()
    sizes = Counter()
    allocated_words = Counter()
    for _, text, source in documents:
        sizes[source] += len(split_on_whitespace(text))
    targets = expected_targets(sizes)
    expected = sort_nulls_first(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in documents
    )
    assert sort_nulls_first(row[:2] for row in rows) == expected
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        epochs = int(row.target / max(row.source_size, 1))
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        allocated_words[row.source] += row.taken
    assert all(
        abs(allocated_words[source] - target) <= 0.5
        for source, target in targets.items()
    )
    truncated_counts = Counter(
        row.source for row in rows if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) <= {1}


def test_sample_documents_meet_targets(spark, medium_tables, medium_documents):
    assert_meets_targets(queries.source_mix(spark, medium_tables), medium_documents)


def test_edge_cases_meet_targets_when_small_sources_are_capped(
    odd_documents, tiny_broadcasts
):
    allocation = allocate_word_budget(
        odd_documents, assign_cyclic_weights(odd_documents, (1, 2, 3))
    )
    assert_meets_targets(allocation, EDGE_CASE_DOCUMENTS)


def test_allocation_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = [
        (n, generate_text(n, 1 + n % 7), "hot" if n % 3 else f"s{n % 5}")
        for n in range(300)
    ]
    weights = create_df(
        spark, [("hot", 1.0), ("s0", 2.0), ("s0", 1.0), ("s1", 0.0)], WEIGHTS_SCHEMA
    )
    allocation = allocate_word_budget(
        create_documents_df(spark, rows), weights, MixConfig(share=0.5)
    )
    shuffled = create_documents_df(spark, rows[::-1]).repartition(7)
    assert sorted_rows(
        allocate_word_budget(shuffled, weights, MixConfig(share=0.5))
    ) == sorted_rows(allocation)
    assert sorted_rows(
        allocate_word_budget(shuffled, weights, MixConfig(share=0.5, seed=1))
    ) != sorted_rows(allocation)
    allocated_words = collect_as_dict(allocation.groupBy("source").sum("taken"))
    assert allocated_words == {
        "hot": 368,
        "s0": 231,
        "s1": 0,
        "s2": 0,
        "s3": 0,
        "s4": 0,
    }


def test_mix_contains_exactly_the_allocated_words(spark):
    duplicates = [(77, "the same\trow again", "echo")] * 3000
    rows = [
        *EDGE_CASE_DOCUMENTS[:-2],
        *duplicates,
        *((n, generate_text(n, n), "web") for n in range(100, 140)),
    ]
    documents = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    weights = create_df(
        spark,
        [("web", 5.0), ("echo", 2.0), ("books", 1.0), (None, 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = mix(documents, weights)
    assert mixed.dtypes == documents.dtypes

    word_counts = Counter()
    for row in mixed.groupBy("doc_id", "text", "n_chars").count().collect():
        assert row.n_chars == len(row.text)
        assert any(
            row.doc_id == doc_id and text.startswith(row.text)
            for doc_id, text, _ in set(rows)
        )
        word_counts[row.doc_id] += row["count"] * len(split_on_whitespace(row.text))
    allocation = allocate_word_budget(documents, weights).filter("taken > 0")
    assert word_counts == collect_as_dict(allocation.groupBy("doc_id").sum("taken"))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "web")]], ids=["none", "wordless"]
)
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    documents = create_documents_df(spark, rows)
    assert mix(documents, assign_cyclic_weights(documents, (1, 2))).isEmpty()
