"""Pack lexically similar documents together into training sequences.

The method follows Zhao et al., "Analysing the Impact of Sequence Composition on Language Model
Pre-Training" (2024). Each window starts with a seed document and is filled with the seed's
top-ranked unused BM25 neighbours. The document that overflows the window seeds the next one.

Every seed is scored, using all its terms, against every unused document in the corpus. A
single-shard corpus is packed by one task as one chain of windows. A larger corpus builds many
chains in parallel: each pass queries all shards with the current seeds, and the chains then select
their top candidates in turn. If all of a seed's candidates are already used, the seed is queried
again rather than falling back to a worse match.

Each task returns slightly more than an even share of a seed's candidates. The merged list is
truncated where a task may have omitted a better candidate. If a chain reaches that point, the
search is rerun with full-depth lists from all tasks.

The cost is quadratic in the number of documents. The driver, which assigns documents to chains,
holds a few numbers per document and the seeds' terms; all token ids stay on the executors.
"""

import ctypes
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.bm25 import Bm25Queries, Bm25Shard
from linetally.llm.tables import cast_id, text_or_empty
from linetally.llm.tokenizer import encoder_for
from linetally.llm.words import (
    WordBags,
    TokenizedTexts,
    to_blobs,
    split_batches,
    from_blobs,
    decode_texts,
)
from linetally.settings import SHUFFLE_FILE_CLEANUP, default_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.scratch import new_scratch_path, saved

# Statistics are aggregated by term hash bucket, so their size is independent of the vocabulary.
_BUCKET_BITS = 18

# Per-document overhead added to the text size, which caps the number of tiny documents in a shard.
_BYTES_PER_DOCUMENT = 512

# Larger tokenizer batches benefit more from repeated words but use more memory.
_TOKENIZER_BYTES = 9 << 20

# The low bits of a sequence or row id hold its index in the chain; the high bits hold the chain id.
_LOCAL_BITS = 32

# More chains need fewer passes, but compete for the same neighbours and leave more partial windows.
_MOST_CHAINS, _SEEDS_PER_CHAIN = 2048, 16

# Candidate budget per pass, across all seeds. Seeds that need more take additional passes.
_CANDIDATES_PER_PASS = 1 << 21

# Over-fetch factor: a task's initial quota is this multiple of its even share of the budget.
_SHARE_MARGIN = 1.5

# Number of task outputs combined by each merge task.
_FAN_IN = 8

# Approximate number of candidates per output row, and number of documents a task decodes at once.
_CANDIDATES_PER_ROW = 1 << 15
_DOCUMENTS_AT_ONCE = 1024

# Writers and readers buffer a whole row group, and dictionary encoding does not shrink hash lists.
_LEAN_PARQUET = {
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}

_TIE_ORDER = [("doc_id", "ascending"), ("digest", "ascending")]
_ENTRIES = "doc_id bigint, tokens bigint, ids binary, terms binary, counts binary"
_CANDIDATES = "first int, last int, best binary"
_PIECES = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class _CorpusStats:
    """Per-bucket ``idf``, estimated corpus size in bytes (``load``) and mean document length."""

    idf: np.ndarray
    load: int
    mean_length: float


class _DocumentIdMap:
    """Map document indices to entry ``keys`` and dictionary-encoded document ids (``names``)."""

    def __init__(self, metadata: pa.Table):
        self.keys = metadata["key"].to_numpy()
        self.names = _encode_doc_ids(metadata)
        self._by_key = np.argsort(self.keys)

    def of(self, entries: pa.RecordBatch | pa.Table) -> np.ndarray:
        return self._by_key[
            np.searchsorted(self.keys, entries["key"], sorter=self._by_key)
        ]


class _WindowChains:
    """Chains of windows that are built in parallel. Documents are indexed in id order."""

    def __init__(self, sizes: np.ndarray, window: int):
        num_seeds = min(len(sizes), int(sizes.sum()) // window)
        num_chains = min(max(num_seeds // _SEEDS_PER_CHAIN, 1), _MOST_CHAINS)
        self.sizes = sizes
        self.window = window
        self.unused = np.ones(len(sizes), bool)
        self.members = [[] for _ in range(num_chains)]
        self.seeds, self.filled = np.zeros((2, num_chains), np.int64)
        for chain in range(num_chains):
            self._open(chain)

    def fill(self, chain: int, candidates: np.ndarray) -> int:
        """Append unused candidates in order until the chain's window is full.

        Returns the rank of the candidate that fills it, or ``len(candidates)`` if none does.
        """
        for rank in np.flatnonzero(self.unused[candidates]):
            if self._add(chain, candidates[rank]):
                self.seeds[chain] = candidates[rank]
                self._open(chain)
                return int(rank)
        return len(candidates)

    def _open(self, chain: int) -> None:
        """Seed the chain's window with the first unused document if nothing overflowed into it."""
        while (
            not self.filled[chain] and self.unused[first_unused := self.unused.argmax()]
        ):
            self._add(chain, first_unused)
            self.seeds[chain] = first_unused

    def _add(self, chain: int, doc_index: int) -> bool:
        """Append a document and return whether it reaches the end of the window."""
        self.members[chain].append(int(doc_index))
        self.unused[doc_index] = False
        num_full, self.filled[chain] = divmod(
            self.filled[chain] + self.sizes[doc_index], self.window
        )
        return num_full > 0


class _Layout:
    """Document positions. The chains' partial windows are concatenated in ``tail_order``."""

    def __init__(
        self,
        members: list[list[int]],
        tail_order: list[int],
        sizes: np.ndarray,
        window: int,
    ):
        self.row_ids, self._positions = np.zeros((2, len(sizes)), np.int64)
        totals = np.zeros(len(members), np.int64)
        for chain, doc_indices in enumerate(members):
            self.row_ids[doc_indices] = (chain << _LOCAL_BITS) + np.arange(
                len(doc_indices)
            )
            self._positions[doc_indices] = (
                sizes[doc_indices].cumsum() - sizes[doc_indices]
            )
            totals[chain] = sizes[doc_indices].sum()
        tails = totals % window
        self._window = window
        self._host = tail_order[0]
        self._full = totals - tails
        self._end_positions = np.zeros_like(totals)
        self._end_positions[tail_order] = (
            self._full[self._host] + tails[tail_order].cumsum() - tails[tail_order]
        )

    def place(self, doc_index: int, token_index: int) -> tuple[int, int]:
        """Return the sequence id and offset of a document's token."""
        chain = self.row_ids[doc_index] >> _LOCAL_BITS
        position = self._positions[doc_index] + token_index
        if (tail_offset := position - self._full[chain]) >= 0:
            chain, position = self._host, self._end_positions[chain] + tail_offset
        return int((chain << _LOCAL_BITS) + position // self._window), int(
            position % self._window
        )


class _WordBagCache:
    """Persisted bags of words. ``rows`` is a superset of the documents that a pass must read."""

    def __init__(self, entries: DataFrame, numbering: Broadcast, sizes: np.ndarray):
        self.rows = entries.select("key", "terms", "counts")
        self._folder = None
        self._numbering = numbering
        self._sizes = sizes
        self._tokens = sizes.sum()

    @property
    def tasks(self) -> int:
        """The number of tasks that search the rows."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(self.rows.rdd.getNumPartitions(), parallelism)

    def narrow_to(self, needed: np.ndarray) -> None:
        """Compact the cache to the ``needed`` documents once they hold under half of its tokens."""
        if 2 * (tokens := self._sizes[needed].sum()) >= self._tokens:
            return
        spark = self.rows.sparkSession
        numbering = self._numbering
        schema = self.rows.schema
        is_needed = spark.sparkContext.broadcast(needed)
        folder = new_scratch_path(spark, "open-words")

        def filter_needed(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.filter(is_needed.value[numbering.value.of(batch)])
                for batch in batches
            )

        self.rows.mapInArrow(filter_needed, schema).write.options(
            **_LEAN_PARQUET
        ).parquet(folder)
        is_needed.destroy()
        self.close()
        self._folder, self._tokens = folder, tokens
        self.rows = spark.read.schema(schema).parquet(folder)

    def close(self) -> None:
        """Delete the copy written by :meth:`narrow_to`, if any."""
        if self._folder:
            FileSystem(self.rows.sparkSession, self._folder).remove(self._folder)


class _TopCandidates:
    """Track each seed's top ``depth`` candidates in a bounded buffer of about twice that size.

    A candidate is packed into one integer that sorts by score: the score in the high 32 bits and
    the bit-inverted document index in the low 32 bits. Zero marks an empty slot.
    """

    def __init__(self, seeds: int, depth: int):
        self._depth = depth
        self._held = np.zeros((seeds, 2 * depth), np.uint64)
        self._free = np.full(seeds, 2 * depth)
        self._floors = np.zeros(seeds, np.uint64)

    def add(self, score_bits: np.ndarray, doc_indices: np.ndarray) -> None:
        """Update the top candidates. ``score_bits`` has a row per document and a column per seed."""
        tiebreakers = ~doc_indices.astype(np.uint32)
        num_seeds = len(self._held)
        # Most documents score below a seed's threshold, so they cost only this comparison.
        loses_ties = tiebreakers.max() < self._floors.astype(np.uint32)
        cells = np.flatnonzero(
            score_bits >= (self._floors >> 32).astype(np.uint32) + loses_ties
        )
        rows = cells // num_seeds
        seed_indices = cells - rows * num_seeds
        candidates = score_bits.take(cells).astype(np.uint64) << 32 | tiebreakers[rows]
        counts = np.bincount(seed_indices, minlength=num_seeds)
        if (counts > self._free).any():
            self._make_room(counts.max())
        self._free -= counts
        starts = np.arange(num_seeds) * self._held.shape[1] + self._free
        slots = (starts - counts.cumsum() + counts).repeat(counts) + np.arange(
            len(cells)
        )
        by_seed = seed_indices.astype(np.min_scalar_type(num_seeds)).argsort(
            kind="stable"
        )
        self._held.reshape(-1)[slots] = candidates[by_seed]

    def values(self) -> np.ndarray:
        """Return one row per seed with its current top candidates, unsorted."""
        self._make_room(0)
        return self._held[:, -self._depth :]

    def _make_room(self, min_free: int) -> None:
        """Evict all but the top candidates, leaving at least ``min_free`` slots before them."""
        self._held.partition(-self._depth)
        if (shortfall := min_free + self._depth - self._held.shape[1]) > 0:
            self._held = np.pad(self._held, [(0, 0), (shortfall, 0)])
        self._floors = self._held[:, -self._depth].copy()
        self._free[:] = self._held.shape[1] - self._depth


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Split ``(doc_id, text)`` rows into pieces that fill sequences of ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. ``tokenizer_file`` is a local
    ``tokenizers`` file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``; a special token that
    appears literally in a text is encoded with its own id. The output columns are ``doc_id``,
    ``row_id``, ``start`` (in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (in the sequence) and ``ids`` (32-bit little-endian). At most one sequence is partial. A corpus
    of up to about ``shard_bytes`` of text is packed by a single task; a larger one is written to
    the shared folder and searched in parallel.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Rows
    with null or duplicate ids are also packed, and are distinguished by ``row_id``. Rows with the
    same id as the seed rank last, and other ties go to the smaller id. Empty input returns no
    rows. The result is deterministic for the same rows and partitioning.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = documents.select(cast_id(), text_or_empty().cast("binary").alias("text"))
    # Safe to broadcast: neither the tokenizer nor the statistics grow with the corpus.
    broadcast = documents.sparkSession.sparkContext.broadcast
    tokenizer_json = broadcast(path.read_text("utf-8"))
    statistics = broadcast(_compute_corpus_stats(texts))

    def to_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _group_batches_by_size(split_batches(batches), _TOKENIZER_BYTES):
            encoder = encoder_for(tokenizer_json.value)
            for chunk, ids in zip(
                group, encoder.encode_parts([chunk["text"] for chunk in group])
            ):
                yield _build_entries(chunk.append_column("ids", ids), encoder.dtype)
            _release_unused_memory()

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_TIE_ORDER)
        sizes = shard["tokens"].to_numpy()
        dtype = encoder_for(tokenizer_json.value).dtype
        order = _greedy_order(
            _build_bm25_index(shard, statistics.value),
            sizes,
            _encode_doc_ids(shard),
            window,
        )
        layout = _Layout([order], [0], sizes, window)
        return _cut(shard.take(order), order, layout, dtype, window, end_id)

    entries = texts.mapInArrow(to_entries, _ENTRIES).withColumn(
        "digest", F.xxhash64("ids")
    )
    if statistics.value.load <= shard_bytes:
        shard = entries.withColumn("shard", F.lit(0)).groupBy("shard")
        return shard.applyInArrow(pack_shard, _PIECES)

    # Small row groups also balance the input across search tasks.
    with default_settings(documents.sparkSession, _LEAN_PARQUET):
        entries = saved(entries.withColumn("key", F.monotonically_increasing_id()))
    metadata = (
        entries.select("doc_id", "digest", "key", "tokens")
        .toArrow()
        .sort_by(_TIE_ORDER)
    )
    numbering = broadcast(_DocumentIdMap(metadata))
    layout = broadcast(
        _compute_layout(
            entries, numbering, statistics, metadata["tokens"].to_numpy(), window
        )
    )

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_indices = numbering.value.of(batch)
            dtype = encoder_for(tokenizer_json.value).dtype
            yield from _cut(
                batch, doc_indices, layout.value, dtype, window, end_id
            ).to_batches()

    return entries.select("key", "doc_id", "ids").mapInArrow(to_pieces, _PIECES)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate :func:`pack_documents` pieces into ``sequence_id``, ``tokens`` and padded ``ids``.

    A sequence is padded to ``window`` unless its token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    size = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(window)
        .cast("int")
    )
    return sequences.withColumn(
        "ids", F.rpad("ids", 4 * size, F.lit(pad_id.to_bytes(4, "little")))
    )


def _compute_corpus_stats(texts: DataFrame) -> _CorpusStats:
    columns = ["holders", "documents", "words", "load"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs, doc_counts, word_counts, byte_counts = totals = np.zeros(
            (4, 1 << _BUCKET_BITS), np.int64
        )
        for chunk in split_batches(batches):
            words = TokenizedTexts(decode_texts(chunk))
            np.add.at(doc_freqs, _term_bucket(words.bags().terms), 1)
            # Corpus-level totals are stored in the first bucket.
            doc_counts[0] += len(chunk)
            word_counts[0] += words.per_text.sum()
            sizes = np.diff(from_blobs(chunk["text"], np.uint8)[1])
            byte_counts[0] += (sizes + _BYTES_PER_DOCUMENT).sum()
        used_buckets = np.flatnonzero(doc_freqs + doc_counts)
        yield pa.record_batch(
            [used_buckets, *totals[:, used_buckets]], ["bucket", *columns]
        )

    summed = (
        texts.select("text")
        .mapInArrow(
            aggregate_partition,
            ", ".join(f"{name} bigint" for name in ["bucket", *columns]),
        )
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
    )
    doc_freqs, doc_counts, word_counts, byte_counts = totals = np.zeros(
        (4, 1 << _BUCKET_BITS), np.int64
    )
    totals[:, summed["bucket"].to_numpy()] = [
        summed[name].to_numpy() for name in columns
    ]
    docs_without_term = np.maximum(doc_counts.sum() - doc_freqs, 0)
    return _CorpusStats(
        idf=np.log1p((docs_without_term + 0.5) / (doc_freqs + 0.5)).astype(np.float32),
        load=int(byte_counts.sum()),
        mean_length=max(word_counts.sum(), 1) / max(doc_counts.sum(), 1),
    )


def _term_bucket(terms: np.ndarray) -> np.ndarray:
    return terms >> (32 - _BUCKET_BITS)


def _group_batches_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of batches totalling at least ``size`` bytes. The last may be smaller."""
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        if (group_bytes := group_bytes + batch.nbytes) >= size:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _release_unused_memory() -> None:
    """Return freed memory to the OS, since Arrow and NumPy cannot reuse what the other retains."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _build_entries(chunk: pa.RecordBatch, dtype: np.dtype) -> pa.RecordBatch:
    bags = TokenizedTexts(decode_texts(chunk)).bags()
    bounds = np.searchsorted(bags.owners, np.arange(len(chunk) + 1))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "tokens": np.diff(from_blobs(chunk["ids"], dtype)[1]).astype(np.int64) + 1,
            "ids": chunk["ids"],
            "terms": to_blobs(bags.terms, bounds),
            "counts": to_blobs(bags.counts, bounds),
        }
    )


def _encode_doc_ids(entries: pa.Table) -> np.ndarray:
    """Dictionary-encode ``doc_id``. Null ids become NaN, so they never compare equal."""
    return np.asarray(entries["doc_id"].combine_chunks().dictionary_encode().indices)


def _decode_bags(entries: pa.RecordBatch | pa.Table) -> WordBags:
    terms, bounds = from_blobs(entries["terms"], np.uint32)
    row_indices = np.repeat(np.arange(len(entries)), np.diff(bounds))
    return WordBags(row_indices, terms, from_blobs(entries["counts"], np.uint32)[0])


def _build_bm25_index(shard: pa.Table, statistics: _CorpusStats) -> Bm25Shard:
    bags = _decode_bags(shard)
    return Bm25Shard(
        bags,
        len(shard),
        statistics.idf[_term_bucket(bags.terms)],
        statistics.mean_length,
    )


def _compute_layout(
    entries: DataFrame,
    numbering: Broadcast,
    statistics: Broadcast,
    sizes: np.ndarray,
    window: int,
) -> _Layout:
    """Assign every document to a chain, then pack the chains' partial windows together."""
    bag_cache = _WordBagCache(entries, numbering, sizes)
    chains = _WindowChains(sizes, window)

    def collect_seeds() -> tuple[pa.Table, np.ndarray]:
        keys = numbering.value.keys[chains.seeds]
        seed_rows = bag_cache.rows.filter(
            f"key IN ({', '.join(f'{key}L' for key in keys)})"
        ).toArrow()
        ordered_rows = seed_rows.sort_by("key").take(keys.argsort().argsort())
        return ordered_rows, numbering.value.names[chains.seeds]

    def prepare_search() -> Callable[[int], list[np.ndarray]]:
        unused = chains.unused.copy()
        return partial(
            _best_unused,
            bag_cache.rows,
            *collect_seeds(),
            unused,
            numbering,
            statistics,
            depth,
        )

    depth = max(_CANDIDATES_PER_PASS // len(chains.seeds), 1)
    full_depth = False
    with closing(bag_cache):
        while chains.unused.any():
            needed = chains.unused.copy()
            needed[chains.seeds] = True
            bag_cache.narrow_to(needed)
            _release_unused_memory()
            quota = min(math.ceil(_SHARE_MARGIN * depth / bag_cache.tasks), depth)
            full_depth = _run_selection_pass(
                chains, prepare_search(), depth, quota, full_depth
            )
        final_seeds, encoded_ids = collect_seeds()
    tail_order = _greedy_order(
        _build_bm25_index(final_seeds, statistics.value),
        chains.filled,
        encoded_ids,
        window,
    )
    return _Layout(chains.members, tail_order, sizes, window)


def _run_selection_pass(
    chains: _WindowChains,
    search: Callable[[int], list[np.ndarray]],
    depth: int,
    share: int,
    full_depth: bool,
) -> bool:
    """Fill each chain from its top ``depth`` candidates, fetching ``share`` from each task.

    If that is too few, or ``full_depth`` is set, each task returns a full list instead. Returns
    whether the next pass is likely to need full lists too.
    """
    expected_count = min(depth, chains.unused.sum())
    max_rank = 0
    ranked = search(depth if full_depth else share)
    for chain in range(len(ranked)):
        rank = chains.fill(chain, ranked[chain])
        if rank == len(ranked[chain]) < expected_count and chains.unused.any():
            ranked, full_depth = search(depth), True
            rank = chains.fill(chain, ranked[chain])
        max_rank = max(max_rank, rank)
    return full_depth and max_rank >= share


def _best_unused(
    words: DataFrame,
    seeds: pa.Table,
    names: np.ndarray,
    unused: np.ndarray,
    numbering: Broadcast,
    statistics: Broadcast,
    depth: int,
    quota: int,
) -> list[np.ndarray]:
    """Return each seed's top unused documents across the corpus, in rank order with no gaps.

    Each list has up to ``depth`` documents, limited to the ranks that each task's top ``quota``
    determine exactly. Scores are never negative, so they can be compared by their raw bits.
    """
    sc = words.sparkSession.sparkContext
    num_seeds = len(seeds)
    search_inputs = sc.broadcast((Bm25Queries(_decode_bags(seeds), num_seeds), unused))
    _release_unused_memory()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks, so the tokenizer's vocabularies may still be cached.
        encoder_for.cache_clear()
        _release_unused_memory()
        yield from score_batches(batches)
        _release_unused_memory()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (queries, is_unused), stats = search_inputs.value, statistics.value
        top_k = _TopCandidates(num_seeds, quota)
        seed_ids = names[queries.columns.argsort()]
        unused_batches = (
            batch.filter(is_unused[numbering.value.of(batch)]) for batch in batches
        )
        for shard in _in_slices(unused_batches, _DOCUMENTS_AT_ONCE):
            remaining = numbering.value.of(shard)
            bags = _decode_bags(shard)
            idf = stats.idf[_term_bucket(bags.terms)]
            for scores in queries.grouped_scores(
                bags, len(shard), idf, stats.mean_length
            ):
                doc_indices, remaining = np.split(remaining, [len(scores)])
                score_bits = scores.view(np.uint32)
                encoded_ids = numbering.value.names[doc_indices]
                score_bits += 1
                for row in np.flatnonzero(np.isin(encoded_ids, seed_ids)):
                    score_bits[row, seed_ids == encoded_ids[row]] = 0
                top_k.add(score_bits, doc_indices)
        candidates = top_k.values()
        step = max(_CANDIDATES_PER_ROW // quota, 1)
        for first in range(0, num_seeds, step):
            yield _build_candidate_row(
                first, candidates[queries.columns[first : first + step]]
            )

    def merge_group(rows: pa.Table) -> pa.Table:
        row = _build_candidate_row(
            rows["first"][0].as_py(),
            _merge_top_candidates([*_candidates_in(rows)], depth),
        )
        return pa.table(row).append_column("team", rows["team"][:1])

    num_tasks = sc.defaultParallelism
    candidates_df = words.coalesce(num_tasks).mapInArrow(search_partition, _CANDIDATES)
    candidates_df = candidates_df.withColumn("team", F.spark_partition_id())
    with default_settings(words.sparkSession, SHUFFLE_FILE_CLEANUP):
        while num_tasks > 1:
            num_tasks = -(-num_tasks // _FAN_IN)
            grouped = candidates_df.withColumn(
                "team", F.col("team") % num_tasks
            ).groupBy("team", "first")
            candidates_df = grouped.applyInArrow(
                merge_group, f"{_CANDIDATES}, team int"
            )
        rows = candidates_df.toArrow().sort_by("first")
    search_inputs.destroy()
    return [
        doc_indices
        for top_k in _candidates_in(rows)
        for doc_indices in _rank_candidates(top_k)
    ]


def _merge_top_candidates(shortlists: list[np.ndarray], depth: int) -> np.ndarray:
    """Merge shortlists of disjoint documents into at most ``depth`` top candidates per seed.

    A shortlist may omit anything below its minimum, so the merged ranking is exact only down to
    the largest of the minimums. Lower candidates are clamped to that threshold.
    """
    thresholds = np.max(
        [shortlist.min(axis=1, keepdims=True) for shortlist in shortlists], axis=0
    )
    merged = np.hstack(shortlists)
    merged.partition(-min(depth, merged.shape[1]))
    return np.maximum(merged[:, -depth:], thresholds)


def _rank_candidates(shortlists: np.ndarray) -> Iterator[np.ndarray]:
    """Return the document indices of each seed's distinct candidates, in rank order."""
    ranked = np.sort(shortlists)[:, ::-1]
    lengths = (ranked > ranked[:, -1:]).sum(axis=1) + (ranked[:, -1] > 0)
    return (
        doc_indices[:length]
        for doc_indices, length in zip(~ranked.astype(np.uint32), lengths)
    )


def _in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``rows`` rows each. The last may be smaller."""
    remainder = []
    for batch in batches:
        buffered = pa.Table.from_batches([*remainder, batch])
        cutoff = len(buffered) - len(buffered) % rows
        yield from (buffered.slice(start, rows) for start in range(0, cutoff, rows))
        remainder = list(filter(len, buffered.slice(cutoff).to_batches()))
    if remainder:
        yield pa.Table.from_batches(remainder)


def _build_candidate_row(first: int, candidates: np.ndarray) -> pa.RecordBatch:
    """Serialize the candidates of consecutive seeds, starting at ``first``, into one row."""
    bounds = np.array([first, first + len(candidates) - 1], np.int32)
    return pa.record_batch(
        {"first": bounds[:1], "last": bounds[1:], "best": [candidates.tobytes()]}
    )


def _candidates_in(rows: pa.Table) -> Iterator[np.ndarray]:
    for first, last, blob in zip(
        rows["first"].to_numpy(), rows["last"].to_numpy(), rows["best"]
    ):
        yield np.frombuffer(blob.as_buffer(), np.uint64).reshape(last - first + 1, -1)


def _greedy_order(
    index: Bm25Shard, sizes: np.ndarray, names: np.ndarray, window: int
) -> list[int]:
    """Return document indices in packing order, filling each window greedily by BM25 score."""
    order, filled, sizes = [], 0, sizes.tolist()
    used_penalty = np.zeros(len(sizes))
    while len(order) < len(sizes):
        if filled:
            scores = (
                np.where(names == names[order[-1]], -1, index.scores(order[-1]))
                + used_penalty
            )
            target = window
        else:
            # Nothing overflowed into this window, so seed it with the first unused document.
            scores, target = used_penalty, 1
        while filled < target and len(order) < len(sizes):
            order.append(best := int(scores.argmax()))
            scores[best] = used_penalty[best] = -np.inf
            filled += sizes[best]
        filled %= window
    return order


def _cut(
    entries: pa.RecordBatch | pa.Table,
    doc_indices: Iterable[int],
    layout: _Layout,
    dtype: np.dtype,
    window: int,
    end_id: int,
) -> pa.Table:
    """Split the given documents into pieces at window boundaries."""
    ids, bounds = from_blobs(entries["ids"], dtype)
    ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
    sizes = np.diff(bounds).astype(np.int64) + 1
    pieces = []
    for row_index, (doc_index, size) in enumerate(zip(doc_indices, sizes.tolist())):
        start = 0
        while start < size:
            sequence_id, offset = layout.place(doc_index, start)
            length = min(size - start, window - offset)
            pieces.append(
                (
                    row_index,
                    layout.row_ids[doc_index],
                    start,
                    length,
                    sequence_id,
                    offset,
                )
            )
            start += length
    row_indices, row_ids, starts, lengths, sequence_ids, offsets = np.array(
        pieces, np.int64
    ).T
    return pa.table(
        {
            "doc_id": entries["doc_id"].take(row_indices),
            "row_id": row_ids,
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[row_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_blobs(ids, np.append(0, lengths.cumsum())),
        }
    )
