"""Toxicity classification with a classifier chain (Read et al., "Classifier Chains", 2011).

Each category has a logistic regression model whose features are the document's words and the
predicted probabilities of the preceding categories. Training uses out-of-fold predictions for
those probabilities, so later models do not overestimate the accuracy of earlier ones on new text.

The chain is fitted on a bounded sample of the labelled documents, and applied in one scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.learning import bounded_sample, optimize_with_adam, sigmoid
from linetally.llm.tables import cast_id, text_or_empty
from linetally.llm.words import (
    WordBags,
    TokenizedTexts,
    to_blobs,
    split_batches,
    from_blobs,
    decode_texts,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a chain. At most ``max_rows`` labelled documents are sampled.

    Each model uses up to ``max_words`` words most positively associated with its category. Their
    G statistic must be at least ``min_evidence``, whose default corresponds to p = 0.001. Word
    weights are constrained to be non-negative, so polite words cannot offset an insult.
    """

    max_rows: int = 16_000
    folds: int = 5
    max_words: int = 8192
    min_evidence: float = 10.8
    penalty: float = 0.01
    steps: int = 150


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category, with weights for selected word hashes and context features.

    The context features are a constant 1 (the intercept) and the preceding categories' probabilities.
    """

    terms: np.ndarray
    term_weights: np.ndarray
    context_weights: np.ndarray

    def probabilities(self, bags: WordBags, context: np.ndarray) -> np.ndarray:
        rows, columns, values = _features(bags, self.terms)
        term_logits = np.bincount(
            rows, values * self.term_weights[columns], len(context)
        )
        has_words = np.bincount(bags.owners, minlength=len(context)) > 0
        return sigmoid(term_logits + context @ self.context_weights) * has_words


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in chain order. Size is bounded by ``TrainingConfig.max_words``."""

    links: dict[str, CategoryClassifier]

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        bags = TokenizedTexts(texts).bags()
        context = np.ones((len(texts), 1))
        for classifier in self.links.values():
            context = np.column_stack(
                [context, classifier.probabilities(bags, context)]
            )
        return context[:, 1:]


def fit_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain over ``categories`` in order. Each is a 0/1 column of ``labels``, keyed by ``doc_id``.

    A null label excludes the document from that category only. Labels with a null or unknown id
    are ignored. Texts are deduplicated, and conflicting labels resolve to 1. If an id has several
    texts, the maximum is used. A category without a positive example is never predicted.
    """
    bags, label_matrix = _collect_training_sample(
        documents, labels, categories, training.max_rows
    )
    context, classifiers = np.ones((len(label_matrix), 1)), {}
    vocabulary = np.unique(bags.terms)
    term_indices = np.searchsorted(vocabulary, bags.terms).astype(np.int32)
    fold_ids = np.arange(len(label_matrix)) % training.folds

    def fit(answer: np.ndarray) -> CategoryClassifier:
        terms = vocabulary[
            _select_word_features(bags.owners, term_indices, answer, training)
        ]
        return _fit_link(bags, terms, context, answer, training)

    for category, target in zip(categories, label_matrix.T):
        classifiers[category] = fit(target)
        if len(classifiers) < len(categories):
            oof_probs = np.zeros(len(target))
            for fold in range(training.folds):
                fold_model = fit(np.where(fold_ids == fold, np.nan, target))
                oof_probs = np.where(
                    fold_ids == fold, fold_model.probabilities(bags, context), oof_probs
                )
            context = np.column_stack([context, oof_probs])
    return ClassifierChain(classifiers)


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``rejected`` and ``p_<category>`` columns for each ``(doc_id, text)`` row.

    A document is rejected if the probability of the chain's last category exceeds ``threshold``.
    Null text is treated as empty, text without words scores 0, and long texts are not truncated.
    Duplicate rows and null ids are scored normally. Empty input returns no rows.
    """
    scored = documents.select(
        cast_id(), _build_scorer(chain)(text_or_empty()).alias("p")
    )
    return scored.select(
        "doc_id",
        (F.element_at("p", -1) > threshold).alias("rejected"),
        *(
            F.col("p")[index].alias(f"p_{name}")
            for index, name in enumerate(chain.links)
        ),
    )


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` rejects, preserving all columns."""
    return documents.filter(
        F.element_at(_build_scorer(chain)(text_or_empty()), -1) <= threshold
    )


def _build_scorer(chain: ClassifierChain):
    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})])
        rows = [
            row
            for chunk in chunks
            for row in chain.probabilities(decode_texts(chunk)).tolist()
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return predict_probabilities


def _collect_training_sample(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], size: int
) -> tuple[WordBags, np.ndarray]:
    """Collect the sampled texts' bags of words and labels (NaN for null), ordered by text hash."""
    label_cols = [f"label_{index}" for index in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    valid_labels = (
        labels.select(cast_id(), *(F.col(name).cast("double") for name in categories))
        .toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*label_aggs)
        .join(documents.select(cast_id()).distinct(), "doc_id", "semi")
    )
    sampled = (
        documents.select(cast_id(), text_or_empty().alias("text"))
        .join(F.broadcast(bounded_sample(valid_labels, "doc_id", size)), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), *label_aggs)
        .groupBy("text")
        .agg(F.xxhash64("text").alias("draw"), *label_aggs)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            bags = TokenizedTexts(decode_texts(chunk)).bags()
            offsets = np.searchsorted(bags.owners, np.arange(len(chunk) + 1))
            chunk = chunk.drop_columns("text").append_column(
                "terms", to_blobs(bags.terms, offsets)
            )
            yield chunk.append_column("counts", to_blobs(bags.counts, offsets))

    schema = sampled.drop("text").schema.add("terms", "binary").add("counts", "binary")
    sample = sampled.mapInArrow(count_words, schema).toArrow().sort_by("draw")
    terms, offsets = from_blobs(sample["terms"], np.uint32)
    doc_indices = np.repeat(np.arange(len(sample), dtype=np.int32), np.diff(offsets))
    bags = WordBags(doc_indices, terms, from_blobs(sample["counts"], np.uint32)[0])
    return bags, np.column_stack([sample[name].to_numpy() for name in label_cols])


def _features(bags: WordBags, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return length-normalized features for ``terms`` in sparse COO form: rows, columns, values."""
    prefix_filter = np.zeros(1 << 20, bool)
    prefix_filter[terms >> 12] = True
    candidates = np.flatnonzero(prefix_filter[bags.terms >> 12])
    columns = np.searchsorted(terms, bags.terms[candidates])
    is_match = terms.take(columns, mode="clip") == bags.terms[candidates]
    rows = bags.owners[candidates[is_match]]
    counts = bags.counts[candidates[is_match]]
    return (
        rows,
        columns[is_match],
        np.sqrt(counts) / np.bincount(bags.owners)[rows] ** 0.25,
    )


def _select_word_features(
    doc_indices: np.ndarray,
    term_indices: np.ndarray,
    answer: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Return vocabulary indices of the words most associated with the positive class, by G-test."""
    vocab_size = term_indices.max(initial=-1) + 1
    n_pos, n_neg = (
        np.bincount(term_indices[(answer == y)[doc_indices]], minlength=vocab_size)
        for y in (1, 0)
    )
    base_rate = ((answer == 1).sum() + 0.5) / (np.isfinite(answer).sum() + 1)
    candidates = np.flatnonzero(n_pos > base_rate * (n_pos + n_neg))
    n_pos = n_pos[candidates]
    n_neg = n_neg[candidates]
    positive_rate = n_pos / (n_pos + n_neg)
    g_statistic = 2 * n_pos * np.log(positive_rate / base_rate)
    g_statistic += 2 * n_neg * np.log((1 - positive_rate) / (1 - base_rate) + 1e-12)
    top_indices = np.argsort(-g_statistic, kind="stable")[: training.max_words]
    return np.sort(
        candidates[top_indices[g_statistic[top_indices] >= training.min_evidence]]
    )


def _fit_link(
    bags: WordBags,
    terms: np.ndarray,
    context: np.ndarray,
    answer: np.ndarray,
    training: TrainingConfig,
) -> CategoryClassifier:
    """Fit an L2-regularized logistic regression, ignoring texts whose label in ``answer`` is NaN."""
    rows, columns, values = _features(bags, terms)
    term_weights = np.zeros(len(terms))
    context_weights = np.zeros(context.shape[1])

    penalty = training.penalty
    # Upweight positive examples when they are the minority, to balance the classes.
    sample_weights = np.where(
        answer == 1, max(1, (answer == 0).sum() / max(1, (answer == 1).sum())), 1
    )

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        np.maximum(term_weights, 0, out=term_weights)
        term_logits = np.bincount(rows, values * term_weights[columns], len(context))
        errors = sample_weights * np.nan_to_num(
            sigmoid(term_logits + context @ context_weights) - answer
        )
        return (
            np.bincount(columns, values * errors[rows], len(terms))
            + penalty * term_weights,
            errors @ context + penalty * context_weights,
        )

    optimize_with_adam(
        [term_weights, context_weights], compute_gradients, training.steps, rate=1.0
    )
    is_active = term_weights > 0
    return CategoryClassifier(
        terms[is_active], term_weights[is_active], context_weights
    )
