"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

In each iteration, tasks infer the topic distributions of their documents and a shuffle sums the
sufficient statistics. For a given seed, the model matches Spark ML's
``LDA(subsamplingRate=1, learningOffset=1)``. Spark ML is slower because it processes one document
at a time and repeats the inference each time a document is sampled.

Each file is one document, represented as a bag-of-words row: ``file_id``, its distinct
``features`` and their ``counts``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from linetally.session import add_library_to_worker_path

# The learning rate at iteration n is (1 + n) ** -_DECAY.
_DECAY = 0.51

# A document has converged once a step's mean absolute change, in words per topic, is at most this.
_TOLERANCE = 1e-3

# Documents are inferred in chunks, padded to equal length and sized to fit in the CPU cache.
_CELLS_AT_ONCE, _MOST_PADDING = 1 << 15, 1 << 12

# Replacing a chunk's converged documents costs about as much as this many update steps.
_STEPS_PER_REFILL = 8

# Each task splits its partial sums into this many parts, so that no single task reduces them all.
_PARTS = 32

# Gamma shape of the random initial values, which have mean 1 and variance 1 / shape.
_START_SHAPE = 100.0

# Spark ML initializes inference on a fitted model from this seed, regardless of the training seed.
_MIX_SEED = 1421925485

# Epsilon added to rates and weights to avoid zero likelihoods.
_TINY = 1e-100

# The Bernoulli numbers B12, B10, ... B2, for the series of the digamma function and its derivative.
_BERNOULLI = np.array([-691 / 2730, 5 / 66, -1 / 30, 1 / 42, -1 / 30, 1 / 6])
_DIGAMMA_SERIES = (_BERNOULLI / np.arange(12, 0, -2)).tolist()


@dataclass(frozen=True)
class TopicModel:
    """Dirichlet parameters: the topic-by-feature ``topics`` and the document-topic ``prior``."""

    topics: np.ndarray
    prior: np.ndarray

    def rates(self) -> np.ndarray:
        """Return the geometric mean of each feature's probability as a feature-by-topic matrix."""
        return np.column_stack(
            [np.exp(_dirichlet_expectation(topic)) + _TINY for topic in self.topics]
        )


def fit_model(
    bags: DataFrame, num_features: int, themes: int, iterations: int, seed: int
) -> TopicModel:
    """Fit an LDA model. Each iteration samples from all documents with replacement."""
    spark = bags.sparkSession
    add_library_to_worker_path(spark)
    next_seed = spark._jvm.java.util.Random(seed).nextLong
    steps = 0
    topics = _sample_initial_values(
        spark, [next_seed()], themes * num_features
    ).reshape(themes, num_features)
    model = TopicModel(topics, np.full(themes, 1 / themes))
    num_partitions = bags.rdd.getNumPartitions()
    for _ in range(iterations):
        sampled_bags = bags.sample(True, 1.0, next_seed())
        if sampled_bags.isEmpty():
            continue
        steps += 1
        initial_mixes = _sample_initial_values(
            spark, next_seed() + np.arange(num_partitions), themes
        )
        expected_counts, log_weight_sums, num_docs = _evidence(
            sampled_bags, model, initial_mixes
        )
        if num_docs:
            learning_rate = (1 + steps) ** -_DECAY
            topics = (1 - learning_rate) * model.topics + learning_rate * (
                expected_counts + 1 / themes
            )
            model = TopicModel(
                topics,
                _update_prior(model.prior, log_weight_sums / num_docs, learning_rate),
            )
    return model


def infer_topic_distributions(bags: DataFrame, model: TopicModel) -> DataFrame:
    """Infer each document's topic distribution as ``(file_id, mix)``.

    The weights sum to 1 and are uniform for a document without features.
    """
    spark, prior = bags.sparkSession, model.prior
    add_library_to_worker_path(spark)
    broadcast_rates = spark.sparkContext.broadcast(model.rates())
    (start,) = _sample_initial_values(spark, [_MIX_SEED], len(prior))

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixes = np.ones((len(batch), len(prior)))
            for doc_idx, converged_mixes, _, _ in _run_e_step(
                batch, broadcast_rates.value, prior, start
            ):
                mixes[doc_idx] = converged_mixes
            mixes /= mixes.sum(axis=1, keepdims=True)
            mix_array = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(prior), mixes.ravel()
            )
            yield pa.record_batch({"file_id": batch["file_id"], "mix": mix_array})

    id_type = bags.schema["file_id"].dataType.simpleString()
    return bags.mapInArrow(infer_partition, f"file_id {id_type}, mix array<double>")


def _evidence(
    sampled_bags: DataFrame, model: TopicModel, initial_mixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the sufficient statistics of the non-empty documents.

    Returns the expected counts by topic and feature, the summed expected log topic weights, and
    the number of documents.
    """
    (num_topics, num_features), prior = model.topics.shape, model.prior
    rates = model.rates()
    broadcast_rates = sampled_bags.sparkSession.sparkContext.broadcast(rates)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Pack the log weights and the document count into two extra feature columns.
        sums = np.zeros((num_topics, num_features + 2))
        start = initial_mixes[TaskContext.get().partitionId()]
        for batch in batches:
            ids = pc.dictionary_encode(batch["file_id"], null_encoding="encode").indices
            _, first_idx, sample_counts = np.unique(
                ids, return_index=True, return_counts=True
            )
            unique_bags = batch.take(first_idx)
            for doc_idx, mixes, features, ratios in _run_e_step(
                unique_bags, broadcast_rates.value, prior, start
            ):
                for topic_sums, weights in zip(
                    sums, _weights(mixes).T * sample_counts[doc_idx]
                ):
                    np.add.at(
                        topic_sums,
                        features.ravel(),
                        (ratios * weights[:, None]).ravel(),
                    )
                sums[:, -2] += sample_counts[doc_idx] @ _dirichlet_expectation(mixes)
                sums[:, -1] += sample_counts[doc_idx].sum()
        for part, values in enumerate(np.array_split(sums.ravel(), _PARTS)):
            yield pa.record_batch({"part": [part], "sums": [values.tobytes()]})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_buffer()) for values in partials["sums"])
        return pa.table({"part": partials["part"][:1], "sums": [total.tobytes()]})

    schema = "part bigint, sums binary"
    parts = (
        sampled_bags.mapInArrow(compute_partial_sums, schema)
        .groupBy("part")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    broadcast_rates.destroy()
    sums = np.frombuffer(b"".join(parts.sort_by("part")["sums"].to_pylist())).reshape(
        num_topics, -1
    )
    return sums[:, :num_features] * rates.T, sums[:, -2], sums[0, -1]


def _run_e_step(
    bags: pa.RecordBatch, rates: np.ndarray, prior: np.ndarray, start: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Run the E-step to convergence on non-empty documents, chunked by similar length.

    Yields the row indices of converged documents, their unnormalized topic distributions (in
    words), their features, and each feature's count divided by its likelihood in the document.
    The last two arrays are padded with zero-count entries.
    """
    lengths = bags["features"].value_lengths().to_numpy()
    flat_features, flat_counts = (
        bags[name].flatten().to_numpy() for name in ("features", "counts")
    )
    offsets = lengths.cumsum() - lengths
    mixes = np.tile(start, (len(bags), 1))
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        positions = np.arange(lengths[pending[0]])
        doc_idx = pending[: max(_CELLS_AT_ONCE // len(positions), 1)]
        doc_idx = doc_idx[(len(positions) - lengths[doc_idx]).cumsum() <= _MOST_PADDING]
        flat_idx = offsets[doc_idx, None] + positions
        features = flat_features.take(flat_idx, mode="clip")
        counts = np.where(
            positions < lengths[doc_idx, None],
            flat_counts.take(flat_idx, mode="clip"),
            0.0,
        )
        chunk_rates = np.ascontiguousarray(
            rates.take(features, axis=0).transpose(0, 2, 1)
        )
        mixes[doc_idx], ratios, converged = _update_topic_distributions(
            mixes[doc_idx], chunk_rates, counts, prior
        )
        yield doc_idx[converged], mixes[doc_idx[converged]], features[
            converged
        ], ratios[converged]
        pending = np.concatenate([doc_idx[~converged], pending[len(doc_idx) :]])


def _update_topic_distributions(
    mixes: np.ndarray, rates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Iterate until all documents converge or refilling the chunk is worth the cost.

    Returns the unnormalized topic distributions, count-to-likelihood ratios and convergence mask.
    """
    converged = np.zeros(len(mixes), bool)
    wasted_steps = 0
    while True:
        weights = _weights(mixes)
        num_converged = np.count_nonzero(converged)
        ratios = np.einsum("ft,ftc->fc", weights, rates)
        np.divide(counts, ratios, out=ratios)
        wasted_steps += num_converged
        if num_converged == len(converged) or wasted_steps > _STEPS_PER_REFILL * len(
            converged
        ):
            return mixes, ratios, converged
        updated = weights * np.einsum("ftc,fc->ft", rates, ratios) + prior
        if num_converged:
            np.copyto(updated, mixes, where=converged[:, None])
        converged = ~(np.abs(updated - mixes).sum(axis=1) > _TOLERANCE * len(prior))
        mixes = updated


def _weights(mixes: np.ndarray) -> np.ndarray:
    """Return each topic proportion's geometric mean, up to a per-document factor that cancels."""
    return np.exp(_digamma(mixes)) + _TINY


def _update_prior(
    prior: np.ndarray, mean_log_weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a Newton step towards the maximum-likelihood prior, if all values stay positive."""
    gradient = mean_log_weights - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated if (updated > 0).all() else prior


def _sample_initial_values(
    spark: SparkSession, seeds: Iterable[int], count: int
) -> np.ndarray:
    """Sample a row of gamma variates per seed, using Spark ML's RNG to reproduce its values."""
    jvm, rows = spark._jvm, []
    distributions = jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    byte_buffer = jvm.java.nio.ByteBuffer
    mersenne_twister = jvm.org.apache.commons.math3.random.MersenneTwister
    double_tag = jvm.scala.reflect.ClassTag.Double()
    # Py4J would pass a small seed as a 32-bit integer, which produces a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    for seed in seeds:
        seed_halves[0], seed_halves[1] = np.array([seed], ">i8").view(">i4").tolist()
        sampler = gamma(
            _START_SHAPE, 1 / _START_SHAPE, rand_basis(mersenne_twister(seed_halves))
        )
        sample_buffer = byte_buffer.allocate(8 * count)
        sample_buffer.asDoubleBuffer().put(
            sampler.samplesVector(count, double_tag).data()
        )
        rows.append(np.frombuffer(sample_buffer.array(), ">f8"))
    return np.array(rows, float)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), with parameters along the last axis."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=-1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using its asymptotic series at ``x + 6``.

    The six recurrence terms ``1 / (x + n)`` are combined in pairs and subtracted.
    """
    inverse = np.reciprocal(x + 6.0)
    product = x * (x + 5.0)
    recurrence = (
        np.reciprocal(product)
        + np.reciprocal(product + 4.0)
        + np.reciprocal(product + 6.0)
    )
    inverse_sq, series = inverse * inverse, 0.0
    for coefficient in _DIGAMMA_SERIES:
        series = (series + coefficient) * inverse_sq
    # Match Spark ML, whose values are lower by this term: at most 3e-9, but fitting amplifies it.
    shifted_sq = np.square(np.maximum(x, x - np.floor(x) + 49.0))
    series += (shifted_sq / 60.0 - 1 / 126) / (shifted_sq * shifted_sq * shifted_sq)
    return -0.5 * inverse - np.log(inverse) - series - (x + x + 5.0) * recurrence


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    recurrence = sum((x + n) ** -2 for n in range(6))
    return (
        1 / shifted
        + 0.5 / shifted**2
        + np.polyval(_BERNOULLI, shifted**-2) / shifted**3
        + recurrence
    )
