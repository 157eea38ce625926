"""Test that packing round-trips exactly and that its index matches the BM25 formula."""

import os
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linetally.llm import packing, queries
from linetally.llm.bm25 import Bm25Queries, Bm25Shard
from linetally.llm.packing import pack_documents, assemble_sequences
from linetally.llm.tokenizer import TextEncoder
from linetally.llm.words import TokenizedTexts
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

# Text fragments that cover both sides of every split rule in a byte-level tokenizer.
FRAGMENTS = [
    *"  \n\t\r.,!aZ9é😀中\u00a0\u0085\u2028\u3000\uffff\x00\x1c",
    *["'s", "the", "<|endoftext|>"],
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = tokenizer_file(name).read_text("utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    fragment = (
        st.sampled_from(FRAGMENTS)
        | st.text(max_size=3)
        | st.characters(max_codepoint=0x530)
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.lists(fragment, max_size=30).map("".join), max_size=5))
    @example(["\n\n", "0", "a\n\n", "", "b", "\n\n<|endoftext|>"])
    def assert_ids_match(texts):
        actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, encoder.dtype).tolist() for ids in actual
        ] == expected

    assert_ids_match()


def test_sample_documents(spark, medium_tables, medium_documents, ids_of):
    pieces = queries.packed_pieces(spark, medium_tables).orderBy("start").collect()
    ids = {doc_id: ids_of(text) for doc_id, text, _ in medium_documents}
    end_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            end_offsets[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        end_offsets[piece.doc_id] += piece.length
        piece_ids = np.array(
            ids[piece.doc_id][piece.start : end_offsets[piece.doc_id]], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_ids.tobytes())
    assert end_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert set(sorted(sequence_lengths(pieces))[1:]) == {1024}


def test_edge_case_documents_round_trip_across_shards(odd_documents, ids_of):
    pieces = pack_documents(odd_documents, shard_bytes=2000).orderBy("start").collect()
    rebuilt = defaultdict(tuple)
    for piece in pieces:
        rebuilt[piece.row_id, piece.doc_id] += tuple(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = Counter(
        (doc_id, ids_of(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((doc_id, ids) for (_, doc_id), ids in rebuilt.items()) == expected
    assert max(sequence_lengths(pieces)) == 1024


def test_window_is_filled_with_documents_from_seed_topic(spark):
    rng = Random(2)
    topics = [generate_text(topic, 25).split() for topic in range(8)]
    rows = [
        (n, "the of and " + " ".join(rng.choices(topics[n % 8], k=12)))
        for n in range(400)
    ]
    sequence_topics = defaultdict(set)
    for piece in pack_documents(create_documents_df(spark, rows), window=200).collect():
        sequence_topics[piece.sequence_id].add(piece.doc_id % 8)
    assert sum(len(topics) == 1 for topics in sequence_topics.values()) > 0.8 * len(
        sequence_topics
    )


def test_seed_gets_top_unused_neighbours_across_shards(spark):
    documents = create_documents_df(
        spark, [(n % 36, generate_text(n, 60 + n)) for n in range(40)]
    )
    multi_shard, single_shard = (
        pack_documents(documents, shard_bytes=size).collect()
        for size in (2000, 1 << 20)
    )
    assert sorted(multi_shard) == sorted(single_shard)


def test_seeds_retry_search_on_neighbour_conflict(spark, monkeypatch):
    for name, value in {"_SEEDS_PER_CHAIN": 1, "_MOST_CHAINS": 4, "_FAN_IN": 4}.items():
        monkeypatch.setattr(packing, name, value)
    monkeypatch.setattr(packing, "_CANDIDATES_PER_PASS", 12)
    rows = [(n, (" a", " the")[n % 2] * 4) for n in range(20)]
    pieces = pack_documents(
        create_documents_df(spark, rows), window=12, shard_bytes=2000
    ).collect()
    chains = [[], [], [], []]
    for row_id, doc_id in sorted({(piece.row_id, piece.doc_id) for piece in pieces}):
        chains[row_id >> 32].append(doc_id)
    # An even-numbered seed falls back to an odd-numbered document only when no even ones remain.
    assert chains == [
        [0, 4, 6, 10, 12, 16, 18, 17],
        [1, 5, 7, 11, 13, 19],
        [2, 8, 14],
        [3, 9, 15],
    ]
    assert sorted(sequence_lengths(pieces)) == [4, *[12] * 8]


def test_external_query_scores_match_in_shard_scores():
    bags = TokenizedTexts([generate_text(n, n) for n in range(300)]).bags()
    corpus_args = bags, 300, 1.0 + bags.terms % 3, 30
    actual = np.vstack([*Bm25Queries(bags, 300).scores(*corpus_args)])
    shard = Bm25Shard(*corpus_args)
    for seed in (0, 1, 150, 299):
        expected = np.delete(shard.scores(seed), seed)
        assert np.delete(actual[:, seed], seed) == pytest.approx(expected, rel=1e-5)


def test_scoring_memory_is_bounded_with_many_rare_term_matches():
    rng = Random(3)
    texts = [
        " ".join(f"w{n}" for n in rng.sample(range(5000), 200)) for _ in range(2048)
    ]
    bm25_queries = Bm25Queries(TokenizedTexts(texts).bags(), 2048)
    bags = TokenizedTexts(texts[:128]).bags()
    corpus_args = bags, 128, np.ones(len(bags.terms)), 200
    (scores,) = bm25_queries.scores(*corpus_args)
    assert scores[5].tolist() == [
        len({*texts[5].split()} & {*text.split()}) for text in texts
    ]
    tracemalloc.start()
    try:
        list(bm25_queries.scores(*corpus_args))
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def test_multilingual_queries_score_exactly_without_full_vocabulary_matrix():
    rng = Random(4)
    term_sets = [
        {f"l{n % 4}w{word}" for word in rng.sample(range(500), 250)}
        for n in range(2048)
    ]
    for n, terms in enumerate(term_sets):
        terms |= {
            "everywhere",
            *sorted(term_sets[n - 1])[: 200 if n % 50 == 0 else n % 2],
        }
    texts = [" ".join(terms) for terms in term_sets]
    bm25_queries = Bm25Queries(TokenizedTexts(texts).bags(), 2048)
    bags = TokenizedTexts([*texts[:60], "", "new"]).bags()
    corpus_args = bags, 62, np.ones(len(bags.terms)), 250
    (scores,) = bm25_queries.scores(*corpus_args)
    for actual, terms in zip(scores, [*term_sets[:60], set(), {"new"}], strict=True):
        weight = 2.2 / (1.3 + 0.9 * len(terms) / 250)
        np.testing.assert_allclose(
            actual, [weight * len(terms & query) for query in term_sets], 1e-5
        )
    tracemalloc.start()
    try:
        list(bm25_queries.scores(*corpus_args))
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def test_queries_without_terms_score_zero():
    bags = TokenizedTexts(["some words", ""]).bags()
    (scores,) = Bm25Queries(TokenizedTexts(["", "..."]).bags(), 2).scores(
        bags, 2, np.ones(2), 1
    )
    assert scores.tolist() == [[0, 0], [0, 0]]


def test_later_passes_skip_used_documents_and_clean_up_checkpoints(spark, monkeypatch):
    row_counts = []
    original_search = packing._best_unused

    def spy_search(words_df, *args):
        row_counts.append(words_df.count())
        return original_search(words_df, *args)

    monkeypatch.setattr(packing, "_best_unused", spy_search)
    documents = create_documents_df(
        spark, [(n, generate_text(n, 30)) for n in range(7)]
    )
    multi_shard, single_shard = (
        pack_documents(documents, window=17, shard_bytes=size)
        for size in (2000, 1 << 20)
    )
    assert sorted(multi_shard.collect()) == sorted(single_shard.collect())
    assert row_counts[0] == 7 and row_counts[-1] <= 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("open-words-*"))


def test_packing_is_independent_of_candidate_batch_size(spark, monkeypatch):
    documents = create_documents_df(
        spark, [(n, generate_text(n, 20)) for n in range(12)]
    )
    for name, value in {"_SEEDS_PER_CHAIN": 1, "_MOST_CHAINS": 5}.items():
        monkeypatch.setattr(packing, name, value)
    expected = pack_documents(documents, window=64, shard_bytes=2000).collect()
    for name in ("_CANDIDATES_PER_ROW", "_DOCUMENTS_AT_ONCE"):
        monkeypatch.setattr(packing, name, 1)
    assert sorted(
        pack_documents(documents, window=64, shard_bytes=2000).collect()
    ) == sorted(expected)


def test_candidates_per_task_are_bounded(spark, monkeypatch):
    unpack = packing._candidates_in

    def unpack_with_size_check(rows):
        assert sum(candidates.shape[1] for candidates in unpack(rows)) <= 24
        return unpack(rows)

    for name, value in {"_SEEDS_PER_CHAIN": 1, "_MOST_CHAINS": 64}.items():
        monkeypatch.setattr(packing, name, value)
    monkeypatch.setattr(packing, "_CANDIDATES_PER_PASS", 64 * 16)
    monkeypatch.setattr(packing, "_candidates_in", unpack_with_size_check)
    df = spark.range(0, 256, 1, 8).selectExpr(
        "id AS doc_id", "repeat(' ' || id % 64, 4) AS text"
    )
    pieces = (
        pack_documents(df, window=19, shard_bytes=2000).filter("start = 0").collect()
    )
    positions = sorted(
        (piece.doc_id, piece.sequence_id >> 32, piece.offset) for piece in pieces
    )
    assert positions == [(n, n % 64, n // 64 * 5) for n in range(256)]


def test_finds_all_neighbours_when_skewed_to_one_task(spark, monkeypatch):
    quotas, original_search = [], packing._best_unused

    def spy_search(*args):
        quotas.append(args[-1])
        return original_search(*args)

    monkeypatch.setattr(packing, "_best_unused", spy_search)
    monkeypatch.setattr(packing, "_CANDIDATES_PER_PASS", 16)
    text_expr = "if(id = 0 OR id >= 42, ' a', ' the') AS text"
    df = spark.range(0, 48, 1, 8).selectExpr("id AS doc_id", text_expr)
    pieces = (
        pack_documents(df, window=33, shard_bytes=2000)
        .filter("start = 0")
        .orderBy("row_id")
        .collect()
    )
    assert [piece.doc_id for piece in pieces] == [0, *range(42, 48), *range(1, 42)]
    # Once the reduced per-task quota proves too small, later passes do not retry it.
    assert quotas == [3, 16, 16, 16]


@pytest.mark.parametrize("quota", [1, 7, 20])
@pytest.mark.parametrize(
    "documents, distinct_merits", [(12, 3), (900, 1), (900, 3), (900, 10**6)]
)
def test_merged_top_candidates_are_prefix_of_exact_ranking(
    quota, documents, distinct_merits
):
    rng, task_results = np.random.default_rng(5), []
    scores = rng.integers(distinct_merits, size=(documents, 30), dtype=np.uint32)
    for partition in np.split(rng.permutation(documents), [0, 2, documents // 2]):
        top_candidates = packing._TopCandidates(30, quota)
        for doc_indices in filter(len, np.array_split(partition, 9)):
            top_candidates.add(scores[doc_indices], doc_indices)
        task_results.append(top_candidates.values())
    merged = packing._merge_top_candidates(
        [packing._merge_top_candidates(task_results[group::2], 20) for group in (0, 1)],
        20,
    )
    for ranking, seed_scores in zip(
        packing._rank_candidates(merged), scores.T.astype(int), strict=True
    ):
        assert min(quota, documents) <= len(ranking) <= 20
        assert (
            ranking.tolist()
            == np.argsort(-seed_scores, kind="stable")[: len(ranking)].tolist()
        )


def test_worker_releases_tokenizer_before_search(spark, monkeypatch):
    def slice_with_cache_check(batches, slice_size):
        assert packing.encoder_for.cache_info().currsize == 0
        return packing._in_slices(batches, slice_size)

    # The wrapper does not recurse: it only runs on workers, whose copy of the module is unpatched.
    monkeypatch.setattr(packing, "_in_slices", slice_with_cache_check)
    documents = create_documents_df(
        spark, [(n, generate_text(n, 20)) for n in range(64)]
    ).repartition(16)
    assert (
        pack_documents(documents, shard_bytes=2000).select("doc_id").distinct().count()
        == 64
    )


def test_block_tokenization_peak_memory_is_below_input_size(ids_of):
    encoder = TextEncoder(tokenizer_file().read_text("utf-8"))
    texts = [generate_text(1, 2000), "", "a, b"]
    chunks = [pa.array(texts * (n % 8), pa.string()) for n in range(80)]
    expected = [np.array(ids_of(text)[:-1], encoder.dtype).tobytes() for text in texts]
    tracemalloc.start()
    try:
        for chunk, ids in zip(chunks, encoder.encode_parts(chunks), strict=True):
            assert ids.to_pylist() == expected * (len(chunk) // 3)
        assert tracemalloc.get_traced_memory()[1] < sum(
            chunk.nbytes for chunk in chunks
        )
    finally:
        tracemalloc.stop()


def test_small_batches_are_coalesced_into_full_slices():
    chunks = np.split(np.arange(14), [0, 1, 3, 3, 12])
    slices = packing._in_slices((pa.record_batch({"key": keys}) for keys in chunks), 4)
    assert [rows["key"].to_pylist() for rows in slices] == [
        list(range(14))[start : start + 4] for start in range(0, 14, 4)
    ]


def test_duplicate_rows_are_sharded_evenly(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "7 AS doc_id", "repeat('same ', 100) AS text"
    )
    shards = (
        pack_documents(df, shard_bytes=200_000)
        .filter("start = 0")
        .selectExpr("row_id >> 32 AS shard")
    )
    sizes = [row["count"] for row in shards.groupBy("shard").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 250


def test_scores_match_bm25_formula():
    texts = [f"{'The the ' * (n % 3)}{generate_text(n, n)}" for n in range(60)]
    bags = TokenizedTexts(texts).bags()
    term_counts = [Counter(text.lower().split()) for text in texts]
    shard = Bm25Shard(bags, len(texts), np.full(len(bags.terms), 2.0), mean_length=30)
    for seed in (0, 1, 59):
        expected = [
            sum(
                2 * 2.2 * bag[w] / (bag[w] + 0.3 + 0.9 * bag.total() / 30)
                for w in term_counts[seed]
            )
            for bag in term_counts
        ]
        assert np.delete(shard.scores(seed), seed) == pytest.approx(
            np.delete(expected, seed)
        )


@pytest.mark.parametrize(
    "words, last", [(10, [257, 257, 0, 9, 9, 9, 9, 9]), (9, [257, 0])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    pieces = pack_documents(create_documents_df(spark, [(1, " a" * words)]), window=8)
    padded = (
        assemble_sequences(pieces, window=8, pad_id=9).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in padded] == [
        [257] * 8,
        last,
    ]


def test_empty_input(no_documents):
    assert pack_documents(no_documents).isEmpty()
