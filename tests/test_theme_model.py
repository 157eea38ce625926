"""Tests for the topic model's parity with Spark ML's LDA and the efficiency of its batched E-step."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector

from linetally.operators import theme_model
from linetally.operators.theme_model import fit_model, infer_topic_distributions
from linetally.sources.scratch import materialize


def to_bag_of_words_batch(counts: np.ndarray) -> pa.RecordBatch:
    """Convert each row of a document-term matrix to a bag of words. The first has a null file_id."""
    return pa.record_batch(
        {
            "file_id": pa.array([None, *range(1, len(counts))], pa.int64()),
            "features": [np.flatnonzero(row) for row in counts],
            "counts": [row[row > 0] for row in counts],
            "dense": list(counts.astype(float)),
        }
    )


@pytest.mark.parametrize("files", [1, 40], ids=["some draws are empty", "many files"])
def test_topics_and_distributions_match_spark_ml_with_same_seed(spark, files):
    counts = np.random.default_rng(1).poisson(
        np.linspace(2, 0, files)[:, None], (files, 30)
    )
    docs_df = spark.createDataFrame(
        pa.table(to_bag_of_words_batch(counts))
    ).repartition(2, "file_id")
    docs_df = materialize(docs_df.withColumn("dense", array_to_vector("dense")))
    lda = LDA(
        featuresCol="dense",
        k=3,
        maxIter=5,
        seed=7,
        subsamplingRate=1.0,
        learningOffset=1.0,
    )
    expected = lda.fit(docs_df)
    model = fit_model(docs_df.drop("dense"), 30, 3, iterations=5, seed=7)

    np.testing.assert_allclose(model.topics.T, expected.topicsMatrix().toArray(), 1e-6)
    np.testing.assert_allclose(model.prior, expected.estimatedDocConcentration(), 1e-6)
    assert dict(infer_topic_distributions(docs_df.drop("dense"), model).collect()) == {
        row.file_id: pytest.approx(
            list(row.topicDistribution) if row.features else [1 / 3] * 3
        )
        for row in expected.transform(docs_df).collect()
    }


def test_batched_e_step_matches_per_document_results_in_fewer_iterations(monkeypatch):
    rng = np.random.default_rng(2)
    calls = []
    original_weights = theme_model._weights
    docs = to_bag_of_words_batch(
        rng.poisson(np.linspace(0.2, 2, 100)[:, None], (100, 50))
    )
    model_params = rng.gamma(0.3, size=(50, 3)), np.full(3, 0.3), np.ones(3)
    monkeypatch.setattr(
        theme_model,
        "_weights",
        lambda gamma: calls.append(1) or original_weights(gamma),
    )

    def infer_doc_topics(batch: pa.RecordBatch) -> np.ndarray:
        doc_topics = np.zeros((len(batch), 3))
        for doc_indices, gamma, _, _ in theme_model._run_e_step(batch, *model_params):
            doc_topics[doc_indices] += gamma
        return doc_topics

    batched_result = infer_doc_topics(docs)
    batched_call_count = len(calls)
    np.testing.assert_allclose(
        batched_result,
        np.vstack([infer_doc_topics(docs.slice(n, 1)) for n in range(100)]),
    )
    assert len(calls) > 10 * batched_call_count
