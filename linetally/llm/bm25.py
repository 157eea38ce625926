"""BM25 scoring with documents as queries, within a shard or across shards."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from linetally.llm.words import WordBags

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# Terms found in more than one in this many documents are stored as dense rows, which sum faster.
_DENSE_FROM, _DENSE_IN_GROUP = 16, 10

# Hash prefix length in bits. A term lookup starts at the first term with the same prefix.
_SLOT_BITS = 19

# Maximum number of query groups, and number of most frequent terms used to cluster the queries.
_MOST_GROUPS, _TELLING_TERMS = 12, 1024

# Number of most frequent terms that make up a group's signature.
_SIGNATURE_TERMS = 64

# Approximate number of matrix cells that can be multiplied in the time it takes to add one match.
_CELLS_PER_MATCH = 400

# Approximate number of documents a matrix multiplication needs to reach full throughput.
_MATMUL_BATCH_SIZE = 1024

# Number of documents per yielded block of scores, sized to stay in the CPU cache.
_BLOCK_SIZE = 128

# Approximate number of rare-term matches expanded per batch, also sized for the CPU cache.
_MATCH_BATCH_SIZE = 1 << 15


class Bm25Shard:
    """Inverted index over ``size`` documents. ``idf`` has one value per entry of ``bags``."""

    def __init__(self, bags: WordBags, size: int, idf: np.ndarray, mean_length: float):
        weights = _weights(bags, size, idf, mean_length)
        entry_ids = np.arange(len(bags.terms), dtype=np.uint64)
        by_term = np.sort(bags.terms.astype(np.uint64) << 32 | entry_ids).astype(
            np.uint32
        )
        self._size = size
        self._documents = bags.owners[by_term]
        self._weights = weights[by_term]
        self._firsts = np.flatnonzero(np.diff(bags.terms[by_term], prepend=-1))
        self._lengths = np.diff(self._firsts, append=len(by_term))
        term_ids = np.empty(len(by_term), np.int64)
        term_ids[by_term] = np.repeat(np.arange(len(self._firsts)), self._lengths)

        is_dense = self._lengths > max(size // _DENSE_FROM, _DENSE_FROM)
        dense_mask = is_dense[term_ids]
        sparse_mask = ((self._lengths > 1) & ~is_dense)[term_ids]
        dense_rows = (np.cumsum(is_dense) - 1)[term_ids[dense_mask]]
        self._dense = np.zeros((is_dense.sum(), size), np.float32)
        self._dense[dense_rows, bags.owners[dense_mask]] = weights[dense_mask]
        self._rows_of = _split_by_owner(dense_rows, bags.owners[dense_mask], size)
        self._lists_of = _split_by_owner(
            term_ids[sparse_mask], bags.owners[sparse_mask], size
        )

    def scores(self, query_doc_id: int) -> np.ndarray:
        """Score every other document, using the distinct words of ``query_doc_id`` as the query."""
        term_ids = self._lists_of[query_doc_id]
        lengths = self._lengths[term_ids]
        postings = (self._firsts[term_ids] - lengths.cumsum() + lengths).repeat(lengths)
        postings += np.arange(len(postings))
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense.take(
            self._rows_of[query_doc_id], axis=0
        ).sum(axis=0)


class Bm25Queries:
    """Index of ``size`` queries, each the distinct words of a bag, for scoring any shard.

    Queries that share frequent words, such as those in one language, form a group. A frequent term
    is a row in the matrix of the group that uses it most, or else in a final matrix that spans all
    queries. A document is multiplied only with the matrices in which it has many matches, and its
    remaining matches are added individually. Grouping therefore affects speed, never scores.
    """

    def __init__(self, bags: WordBags, size: int):
        terms, self._firsts, query_ids = _build_inverted_index(bags, size)
        self._size, self._lengths = size, np.diff(self._firsts, append=len(query_ids))
        term_ids = np.arange(len(terms), dtype=np.int32).repeat(self._lengths)
        # Append the largest possible hash as a sentinel, so lookups never run past the end.
        self._terms = np.append(terms, ~np.uint32(0))
        slot_counts = np.bincount(self._terms >> (32 - _SLOT_BITS))
        self._slots = (slot_counts.cumsum() - slot_counts).astype(np.int32)

        groups = _cluster_queries_by_vocabulary(
            term_ids, query_ids, np.bincount(bags.owners, minlength=size)
        )
        self.columns = groups.argsort(kind="stable").argsort()
        bounds = np.append(0, np.bincount(groups).cumsum())
        self._spans = [*map(slice, bounds, bounds[1:]), slice(0, size)]
        self._homes = _homes(
            self._firsts, groups[query_ids], self._lengths, np.diff(bounds)
        )

        columns = self.columns.astype(query_ids.dtype)[query_ids]
        matrix_ids = self._homes[term_ids]
        in_matrix = (matrix_ids == groups[query_ids]) | (
            matrix_ids == len(self._spans) - 1
        )
        self._rows = np.zeros(len(terms), np.int32)
        self._matrices = []
        for matrix_id, span in enumerate(self._spans):
            matrix_terms = np.flatnonzero(self._homes == matrix_id)
            mask = in_matrix & (matrix_ids == matrix_id)
            self._rows[matrix_terms] = np.arange(len(matrix_terms))
            self._matrices.append(
                np.zeros((len(matrix_terms), span.stop - span.start), bool)
            )
            self._matrices[matrix_id][
                self._rows[term_ids[mask]], columns[mask] - span.start
            ] = True
        self._inside = np.add.reduceat(in_matrix, self._firsts, dtype=np.int32)
        # Each posting list starts with the queries that the term's matrix does not cover.
        run_lengths = np.column_stack(
            [self._lengths - self._inside, self._inside]
        ).reshape(-1)
        is_tail = np.tile([False, True], len(terms)).repeat(run_lengths)
        self._askers = columns.copy()
        self._askers[~is_tail], self._askers[is_tail] = (
            columns[~in_matrix],
            columns[in_matrix],
        )

    def scores(
        self, bags: WordBags, size: int, idf: np.ndarray, mean_length: float
    ) -> Iterator[np.ndarray]:
        """Yield blocks of scores, with one row per document and one column per query."""
        for block in self.grouped_scores(bags, size, idf, mean_length):
            yield block.take(self.columns, axis=1, mode="wrap")

    def grouped_scores(
        self, bags: WordBags, size: int, idf: np.ndarray, mean_length: float
    ) -> Iterator[np.ndarray]:
        """Like :meth:`scores`, but query ``i`` is in column ``columns[i]``, which avoids a copy."""
        matched, term_ids = self._find(bags.terms)
        doc_ids = bags.owners[matched]
        weights = _weights(bags, size, idf, mean_length).astype(np.float32)[matched]
        for start in range(0, size, _MATMUL_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(doc_ids, [start, start + _MATMUL_BATCH_SIZE])
            )
            postings = doc_ids[batch] - start, term_ids[batch], weights[batch]
            yield from self._blocks(min(_MATMUL_BATCH_SIZE, size - start), *postings)

    def _find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the ``terms`` that occur in any query."""
        term_ids = self._slots.take(terms >> (32 - _SLOT_BITS)).astype(np.intp)
        pending = np.flatnonzero(self._terms[term_ids] < terms)
        term_ids[pending] += 1
        pending = pending[self._terms[term_ids[pending]] < terms[pending]]
        term_ids[pending] = np.searchsorted(self._terms, terms[pending])
        matched = np.flatnonzero(
            (self._terms[term_ids] == terms) & (term_ids < len(self._lengths))
        )
        return matched, term_ids[matched]

    def _blocks(
        self, size: int, doc_ids: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield score blocks: use matrix products where cheaper, then add the remaining matches."""
        matrix_ids = self._homes[term_ids]
        remaining = self._lengths[term_ids]
        products = []
        for matrix_id, (span, matrix) in enumerate(zip(self._spans, self._matrices)):
            postings = np.flatnonzero(matrix_ids == matrix_id)
            posting_docs = doc_ids[postings]
            match_counts = self._inside[term_ids[postings]]
            use_matmul = (
                np.bincount(posting_docs, match_counts, size) * _CELLS_PER_MATCH
                > matrix.size
            )
            if use_matmul.any():
                row_offsets = np.append(0, use_matmul.cumsum())
                is_dense = use_matmul[posting_docs]
                postings = postings[is_dense]
                doc_matrix = np.zeros((row_offsets[-1], len(matrix)), np.float32)
                doc_matrix[
                    row_offsets[posting_docs[is_dense]], self._rows[term_ids[postings]]
                ] = weights[postings]
                products.append(
                    (
                        span,
                        use_matmul,
                        row_offsets,
                        doc_matrix @ matrix.astype(np.float32),
                    )
                )
                remaining[postings] -= match_counts[is_dense]
        for start, end in pairwise([*range(0, size, _BLOCK_SIZE), size]):
            scores = np.zeros((end - start, self._size), np.float32)
            for span, use_matmul, row_offsets, product in products:
                row_mask = use_matmul[start:end]
                values = product[row_offsets[start] : row_offsets[end]]
                # Only the last span overlaps with others.
                if span is self._spans[-1]:
                    values += scores[row_mask]
                scores[row_mask, span] = values
            block = slice(*np.searchsorted(doc_ids, [start, end]))
            self._add_rest(
                scores,
                doc_ids[block] - start,
                term_ids[block],
                weights[block],
                remaining[block],
            )
            yield scores

    def _add_rest(
        self,
        scores: np.ndarray,
        doc_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        """Add each weight to its document's scores for the term's first ``remaining`` queries."""
        active = np.flatnonzero(remaining > 0)
        row_offsets = doc_ids[active] * self._size
        weights = weights[active]
        remaining = remaining[active]
        match_offsets = np.append(0, remaining.cumsum())
        shifts = self._firsts[term_ids[active]] - match_offsets[:-1]
        batch_starts = np.searchsorted(
            match_offsets, np.arange(0, match_offsets[-1], _MATCH_BATCH_SIZE)
        )
        for start, end in pairwise([*batch_starts, len(remaining)]):
            lengths = remaining[start:end]
            positions = shifts[start:end].repeat(lengths)
            positions += np.arange(match_offsets[start], match_offsets[end])
            flat_indices = row_offsets[start:end].repeat(lengths)
            flat_indices += self._askers.take(positions)
            np.add.at(
                scores.reshape(-1), flat_indices, weights[start:end].repeat(lengths)
            )


def _build_inverted_index(
    bags: WordBags, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms, their posting list offsets, and each posting's bag id."""
    keys = bags.terms.astype(np.int64)
    keys *= size
    keys += bags.owners
    keys.sort()
    bag_ids = (keys % size).astype(np.min_scalar_type(size))
    keys //= size
    offsets = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return keys[offsets].astype(np.uint32), offsets, bag_ids


def _cluster_queries_by_vocabulary(
    term_ids: np.ndarray, query_ids: np.ndarray, query_lengths: np.ndarray
) -> np.ndarray:
    """Return 0-based group ids, seeding each group with the most typical unassigned query."""
    groups = np.zeros(len(query_lengths), np.int8)
    unassigned = np.arange(len(query_lengths))
    signatures = []
    for _ in range(1, _MOST_GROUPS):
        term_counts = np.bincount(term_ids)
        top_terms = np.flatnonzero(term_counts > _DENSE_FROM)
        if not len(top_terms):
            break
        top_terms = top_terms[
            np.argsort(-term_counts[top_terms], kind="stable")[:_TELLING_TERMS]
        ]
        term_columns = np.full(len(term_counts), len(top_terms), np.int16)
        term_columns[top_terms] = np.arange(len(top_terms))
        has_term = np.zeros((len(query_lengths), len(top_terms) + 1), bool)
        has_term[query_ids, term_columns[term_ids]] = True
        features = has_term[unassigned, :-1]
        overlaps = features[
            :, features[np.einsum("qt,t", features, term_counts[top_terms]).argmax()]
        ].sum(axis=1)
        is_member = overlaps >= np.sort(overlaps)[-_DENSE_FROM]
        for _ in range(2):
            profile = features[is_member].sum(axis=0)
            similarity = np.einsum("qt,t", features, profile) / np.sqrt(
                query_lengths[unassigned] + 1
            )
            is_member = 2 * similarity >= similarity[is_member].mean()
        # Merge the cluster into an earlier group if it shares most of that group's signature.
        signatures.append(
            set(top_terms[np.argsort(-profile, kind="stable")[:_SIGNATURE_TERMS]])
        )
        group = [
            2 * len(signatures[-1] & other) > len(other) for other in signatures
        ].index(True)
        if group < len(signatures) - 1:
            signatures.pop()
        groups[unassigned], unassigned = (
            np.where(is_member, group, len(signatures)),
            unassigned[~is_member],
        )
        is_unassigned = groups[query_ids] == len(signatures)
        term_ids = term_ids[is_unassigned]
        query_ids = query_ids[is_unassigned]
    return groups


def _homes(
    offsets: np.ndarray,
    groups: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
) -> np.ndarray:
    """Return each term's matrix id: a group, ``len(group_sizes)`` for all queries, -1 for none."""
    is_frequent = lengths > max(group_sizes.sum() // _DENSE_FROM, _DENSE_FROM)
    matrix_ids = np.where(is_frequent, len(group_sizes), -1).astype(np.int8)
    for group, size in enumerate(group_sizes):
        group_counts = np.add.reduceat(groups == group, offsets, dtype=np.int32)
        # Uses outside the group must be rare relative to both in-group uses and all other queries.
        is_local = _DENSE_FROM * (lengths - group_counts) <= np.minimum(
            4 * group_counts, group_sizes.sum() - size
        )
        matrix_ids[is_local] = np.where(
            group_counts[is_local] > max(size // _DENSE_IN_GROUP, _DENSE_FROM),
            group,
            -1,
        )
    return matrix_ids


def _weights(
    bags: WordBags, size: int, idf: np.ndarray, mean_length: float
) -> np.ndarray:
    doc_lengths = np.bincount(bags.owners, bags.counts, size)
    length_norm = _K1 * (1 - _B + _B * doc_lengths / mean_length)
    return idf * bags.counts * (_K1 + 1) / (bags.counts + length_norm[bags.owners])


def _split_by_owner(
    values: np.ndarray, doc_ids: np.ndarray, size: int
) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(doc_ids, np.arange(1, size)))
