"""Detect personal data (PII) with fixed patterns and a skip-chain conditional random field (CRF).

The CRF adds what the patterns miss: names, and numbers that are identifiable only from context.
Its skip edges propagate a label from one mention to the others in the document, so "Quill" is
tagged as a name throughout a text that contains "Dr. Quill".

Every word of a text is processed. A word is a CRF node if it starts with a capital or a digit,
falls within a pattern match, or follows a cue such as "Dr.". Any other word that repeats a node
receives its label through a one-way skip edge and does not influence it, since many occurrences of
"the" are no evidence about "The". The remaining words are fixed as non-PII and serve as context.
The model and its cues are fitted on a bounded sample, and the documents are tagged in a single scan
without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linetally.llm.learning import bounded_sample, softmax
from linetally.llm.personal_patterns import BASE_KINDS, Span, find_pattern_spans
from linetally.llm.skip_chain import SkipChainCrf, TokenGraph
from linetally.llm.spans import SPANS_TYPE
from linetally.llm.tables import cast_id, text_or_empty
from linetally.llm.words import (
    TokenizedTexts,
    all_characters,
    split_batches,
    mix_hash_bits,
    decode_texts,
)

LABELS = ("other", *BASE_KINDS, "name")

_DIGIT, _CAPITAL = 1, 2


@dataclass(frozen=True)
class Tagger(SkipChainCrf):
    """A skip-chain CRF with the hashes of the ``cues`` after which any word may be PII."""

    cues: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))


def fit_pii_tagger(examples: DataFrame, max_examples: int = 1500) -> Tagger:
    """Fit a tagger on a sample of at most ``max_examples`` rows of ``(doc_id, text, spans)``.

    Each span has a ``kind`` from ``LABELS``, a ``start`` and an ``end``. Pattern matches do not
    need to be annotated. With no examples, the tagger adds nothing to the pattern matches.
    """
    examples = examples.select(cast_id(), text_or_empty().alias("text"), "spans")
    sample = bounded_sample(examples, "doc_id", max_examples).toArrow()
    tokens = _Tokens(decode_texts(sample))
    annotated_labels = tokens.labels_of(
        [
            [Span(**span) for span in spans or []]
            for spans in sample["spans"].to_pylist()
        ]
    )
    cues = tokens.cues_before(annotated_labels > 0)
    tokens = _Tokens(decode_texts(sample), cues)
    targets = np.where(tokens.matched > 0, tokens.matched, annotated_labels)[
        tokens.open
    ]
    return replace(Tagger.fit(tokens.graph(), targets, len(LABELS)), cues=cues)


def find_personal_data(
    documents: DataFrame, tagger: Tagger, min_probability: float = 0.8
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each ``(doc_id, text)`` row.

    Spans are sorted by start, then by ``LABELS`` order. Pattern spans are always kept and may
    overlap each other; tagger spans never overlap any span. A word is tagged if its most likely
    label exceeds ``min_probability``, with ties going to the earlier label.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows and null
    ids are tagged like any other row. Empty input returns no rows.
    """
    schema = StructType.fromDDL(f"doc_id bigint, spans {SPANS_TYPE}")
    model = documents.sparkSession.sparkContext.broadcast(tagger)

    def tag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            spans = _Tokens(decode_texts(chunk), model.value.cues).spans(
                model.value, min_probability
            )
            yield pa.record_batch([chunk["doc_id"], spans], to_arrow_schema(schema))

    texts = documents.select(
        cast_id(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tag_partition, schema)


class _Tokens:
    """The words of a batch of texts. ``open`` holds the indices of those that are CRF nodes."""

    def __init__(self, texts: Sequence[str], cues: Sequence[int] = ()):
        self.words = words = TokenizedTexts(texts)
        self.base_spans = [find_pattern_spans(text) for text in texts]
        self.matched = self.labels_of(self.base_spans)
        self.initials = _character_classes()[words.codes[words.starts]]
        self.is_plain = (self.initials | self.matched) == 0

        # 1 marks the word after a cue; 2 marks a surname following it when it is uncapitalized.
        self.cued = np.isin(self._leads(), cues).any(axis=0).astype(np.uint8)
        is_adjacent = (words.starts[1:] - words.ends[:-1] == 1) & (
            np.diff(words.owners) == 0
        )
        self.cued[1:][
            (self.cued[:-1] > self.cued[1:]) & self.is_plain[:-1] & is_adjacent
        ] = 2
        self.open = np.flatnonzero(~self.is_plain | (self.cued > 0))

        # Words in a text share a mention key if they differ only in case or by up to two trailing
        # "s" characters. Initials and short numbers are uninformative, as they recur by chance.
        ends = words.ends
        for _ in range(2):
            ends = ends - (
                ((words.codes[ends - 1] | 0x20) == ord("s")) & (ends - words.starts > 2)
            )
        self.keys = words.owners << 32 | words.hash_spans(words.starts, ends)
        self.is_telling = words.ends - words.starts > 1 + 2 * (self.initials == _DIGIT)

    def cues_before(self, is_pii: np.ndarray) -> np.ndarray:
        """Return the n-gram hashes that precede a mention at least 3 times and in most cases."""
        ngrams = self._leads()
        is_start = np.diff(is_pii.astype(int), prepend=0) > 0
        vocab, counts = np.unique(ngrams, return_counts=True)
        cues, hits = np.unique(ngrams[:, is_start], return_counts=True)
        return cues[
            (cues > 0) & (hits > 2) & (2 * hits > counts[np.searchsorted(vocab, cues)])
        ]

    def _leads(self) -> np.ndarray:
        """Hash the unigram and bigram before each word, using 0 where they cross the text start."""
        hashes = self.words.hashes
        text_indices = self.words.owners
        ngrams = np.zeros((2, len(hashes)), np.uint32)
        ngrams[0, 1:] = hashes[:-1] * (text_indices[1:] == text_indices[:-1])
        ngrams[1, 2:] = (mix_hash_bits(hashes[:-2]) + hashes[1:-1]) * (
            text_indices[2:] == text_indices[:-2]
        )
        return ngrams

    def labels_of(self, spans_by_text: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each word's label index from an overlapping span, or 0 if there is none."""
        labels = np.zeros(len(self.words.starts), np.uint8)
        for offset, spans in zip(self.words.text_starts, spans_by_text):
            for span in spans:
                first = np.searchsorted(self.words.ends, offset + span.start, "right")
                last = np.searchsorted(self.words.starts, offset + span.end)
                labels[first:last] = LABELS.index(span.kind)
        return labels

    def graph(self) -> TokenGraph:
        chain_edges = self._chain_edges()
        run_starts = self.open.copy()
        run_starts[chain_edges[1]] = 0
        features = self._features(np.maximum.accumulate(run_starts))
        return TokenGraph(features, chain_edges, self._skip_edges())

    def spans(self, tagger: SkipChainCrf, min_probability: float) -> list[list[Span]]:
        """Return the pattern spans, plus one span per run of other tokens that share a label."""
        words, graph = self.words, self.graph()
        marginals = tagger.marginals(graph)
        repeats, source_nodes = self._echoes()
        propagated = (
            softmax(tagger.skip_weights.T.copy(), 0) @ marginals[:, source_nodes]
        )
        labels = np.zeros(len(words.starts), np.uint8)
        for positions, probs in ((self.open, marginals), (repeats, propagated)):
            is_accepted = (probs.max(axis=0) > min_probability) & (
                self.matched[positions] == 0
            )
            labels[positions] = probs.argmax(axis=0) * is_accepted
        left, right = self.open[graph.chain_edges]
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[right] = labels[left] == labels[right]
        run_starts = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        run_ends = np.flatnonzero((labels > 0) & ~is_continuation[1:])

        spans_by_text = [list(spans) for spans in self.base_spans]
        for label, first, last in zip(labels[run_starts], run_starts, run_ends):
            offset = words.text_starts[words.owners[first]]
            start = int(words.starts[first] - offset)
            end = int(words.ends[last] - offset)
            spans_by_text[words.owners[first]].append(Span(LABELS[label], start, end))
        return [
            sorted(spans, key=lambda s: (s.start, LABELS.index(s.kind)))
            for spans in spans_by_text
        ]

    def _echoes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return non-node words that repeat a node, and the first such node outside a pattern."""
        nodes = np.flatnonzero((self.is_telling & (self.matched == 0))[self.open])
        keys, first_indices = np.unique(self.keys[self.open[nodes]], return_index=True)
        # Short words must have the same spelling, or "has" would match "Dr. Ha".
        words = self.words
        word_keys = words.owners << 32 | words.hashes
        is_long = words.ends - words.starts > 4
        is_repeat = _isin_sorted(self.keys, keys)
        is_repeat[is_repeat] = is_long[is_repeat] | _isin_sorted(
            word_keys[is_repeat], word_keys[self.open]
        )
        is_repeat[self.open] = False
        return (
            np.flatnonzero(is_repeat),
            nodes[first_indices[np.searchsorted(keys, self.keys[is_repeat])]],
        )

    def _features(self, run_starts: np.ndarray) -> np.ndarray:
        """Build hashed features from each node, its neighbours and the word before its run."""
        initial = self.initials[self.open]
        matched = self.matched[self.open]
        word, shape, gap = zip(
            *(self._seen_at(self.open + offset) for offset in (0, 1, -2, -1))
        )
        context, (_, _, context_gap) = self._seen_at(run_starts - 1)[0], self._seen_at(
            run_starts
        )
        run_offset = (self.open - run_starts).astype(np.uint32)
        templates = (
            (matched,),
            (self.cued[self.open],),
            (self._also_in_lower_case(),),
            (shape[0],),
            (shape[0], gap[0], gap[1]),
            (shape[-1], gap[0], shape[0]),
            (shape[0], gap[1], shape[1]),
            (word[0],),
            (word[-1], gap[0]),
            (word[-1], gap[0], shape[-1], shape[0]),
            (word[-2], word[-1]),
            (context, context_gap, run_offset),
            (word[-2], gap[-1], shape[-1], gap[0]),
        )
        features = np.empty((len(templates), len(self.open)), np.uint32)
        for i, parts in enumerate(templates):
            hashed = mix_hash_bits(initial.astype(np.uint32) + 4 * (i + 1))
            for part in parts:
                hashed = mix_hash_bits(hashed + part)
            features[i] = hashed
        # Add a left-context feature that is independent of the node's case and script.
        return np.vstack(
            [
                features,
                mix_hash_bits(
                    mix_hash_bits(mix_hash_bits(context) + context_gap) + run_offset + 1
                ),
            ]
        )

    def _seen_at(self, positions: np.ndarray) -> list[np.ndarray]:
        """Return the hash, shape and preceding gap of one word per node; 0 outside its text."""
        words = self.words
        idx = np.clip(positions, 0, len(words.starts) - 1)
        starts = words.starts[idx]
        ends = words.ends[idx]
        text_indices = words.owners[idx]
        last_char_class = _character_classes()[words.codes[ends - 1]]
        digits = np.minimum(ends - starts, 15) * (self.initials[idx] == _DIGIT)
        shape = self.initials[idx] << 6 | last_char_class << 4 | digits
        has_previous = (idx > 0) & (words.owners[idx - 1] == text_indices)
        gap = (
            words.codes[words.ends[idx - 1]] << 11 ^ words.codes[starts - 1]
        ) * has_previous
        in_bounds = (idx == positions) & (text_indices == words.owners[self.open])
        return [
            (value * in_bounds).astype(np.uint32)
            for value in (words.hashes[idx], shape, gap)
        ]

    def _also_in_lower_case(self) -> np.ndarray:
        """Flag nodes that also occur in lowercase in their text, which is evidence against a name."""
        keys = self.words.owners << 32 | self.words.hashes
        return _isin_sorted(keys[self.open], keys[self.is_plain])

    def _chain_edges(self) -> np.ndarray:
        """Link nodes on the same line that are one character apart, or two if both are numbers.

        Plain (uncapitalized, non-numeric, unmatched) words link only to each other, after a cue.
        """
        words = self.words
        left = self.open[:-1]
        right = self.open[1:]
        ends = words.ends[left]
        starts = words.starts[right]
        both_numeric = (self.initials[left] == _DIGIT) & (
            self.initials[right] == _DIGIT
        )
        same_line = (words.codes[ends] != ord("\n")) & (
            words.codes[starts - 1] != ord("\n")
        )
        is_plain = self.is_plain
        is_compatible = np.where(
            is_plain[right], self.cued[right] == 2, ~is_plain[left]
        )
        linked = np.flatnonzero(
            (starts - ends <= 1 + both_numeric) & same_line & is_compatible
        )
        return np.stack([linked, linked + 1])

    def _skip_edges(self) -> np.ndarray:
        """Link each mention to the first, keeping the graph sparse and any pair within two hops.

        Initials, short numbers and immediately repeated words get no skip edges.
        """
        keys = self.keys[self.open]
        is_adjacent_repeat = (np.diff(keys, prepend=-1) == 0) & (
            np.diff(self.open, prepend=-1) == 1
        )
        eligible = np.flatnonzero(self.is_telling[self.open] & ~is_adjacent_repeat)
        order = eligible[np.argsort(keys[eligible], kind="stable")]
        positions = np.arange(len(order))
        group_starts = np.maximum.accumulate(
            positions * (np.diff(keys[order], prepend=-1) != 0)
        )
        repeats = positions[positions > group_starts]
        return order[np.stack([group_starts[repeats], repeats])]


def _isin_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    lookup_keys = np.sort(np.append(lookup_keys, -1))
    return lookup_keys[np.searchsorted(lookup_keys, keys, "right") - 1] == keys


@cache
def _character_classes() -> np.ndarray:
    characters = all_characters()
    classes = _DIGIT * np.char.isdigit(characters) + _CAPITAL * np.char.isupper(
        characters
    )
    return classes.astype(np.uint8)
