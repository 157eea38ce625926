"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linetally.llm import queries
from linetally.llm.simhash import (
    HammingSearchConfig,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, sort_nulls_first, split_on_whitespace
from tests.support.frames import create_df, sorted_rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_pairs_within_distance(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_rows(documents: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in documents
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in doc_fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return sort_nulls_first(
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    )


def test_sample_documents(spark, medium_tables, medium_documents):
    actual = queries.near_duplicates(spark, medium_tables)
    assert sorted_rows(actual) == expected_rows(medium_documents)


def test_edge_case_documents(odd_documents):
    fingerprint_hex = F.format_string("%016x", "fingerprint")
    actual = find_near_duplicates(odd_documents).select(
        "doc_id", fingerprint_hex, "component_id"
    )
    assert sorted_rows(actual) == expected_rows(EDGE_CASE_DOCUMENTS)


def test_deduplication_keeps_one_full_row_per_component(odd_documents):
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    assert [row[0] for row in sorted_rows(deduplicated)] == [
        None,
        -(2**62),
        1,
        4,
        5,
        7,
        8,
        8,
    ]


@pytest.mark.parametrize(
    "search",
    [
        HammingSearchConfig(),
        HammingSearchConfig(cell_limit=1),
        HammingSearchConfig(cell_limit=10**6),
        HammingSearchConfig(max_distance=1, segment_bits=32, spare_colours=1),
        HammingSearchConfig(max_distance=3, segment_bits=4, cell_limit=60),
    ],
    ids=str,
)
def test_components_match_brute_force_for_chains_and_dense_clusters(spark, search):
    rng, fingerprints = Random(3), []

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            fingerprints.append(flip_random_bits(fingerprints[-1], rng.randint(1, 4)))
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 5)) for _ in range(400)
    ]
    signed = {value - 2**63 for value in fingerprints} | {0, -1}

    edges = link_similar_fingerprints(
        create_df(spark, zip(signed), "fingerprint bigint"), search
    ).collect()
    assert reference_components(signed, edges) == reference_components(
        signed, find_pairs_within_distance(signed, search.max_distance)
    )


def test_point_encodes_popcount_per_segment(spark):
    point = HammingSearchConfig(segment_bits=4).point(
        F.lit(0b1010_0000_1111_0100).cast("bigint")
    )
    assert spark.range(1).select(point).first()[0] == 0b0011_0000_1111_0001


def test_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
