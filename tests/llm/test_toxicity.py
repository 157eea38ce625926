"""Test the toxicity classifier chain's accuracy on held-out data. All toxic texts are synthetic."""

from random import Random

import numpy as np
import pytest

from linetally.llm import queries, toxicity
from linetally.llm.tables import load
from linetally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_classifier_chain,
    score_toxicity,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_nulls_first,
    generate_text,
)
from tests.support.frames import collect_as_dict, create_df, sorted_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def labels_of(doc_id: int) -> tuple[int, int, int]:
    insult, threat = doc_id % 5 == 0, doc_id % 7 == 0
    return int(insult), int(threat), int(insult or threat)


def generate_document_text(doc_id: int) -> str:
    rng, (insult, threat, _) = Random(doc_id), labels_of(doc_id)
    words = rng.choices(["Dolt", "oaf,", "nitwit!"], k=3 * insult)
    words += rng.choices(["thrash", "PUMMEL", "wallop"], k=3 * threat)
    return " ".join([generate_text(doc_id, rng.randint(10, 200)), *words])


@pytest.fixture(scope="module")
def chain(spark):
    training_rows = [(n, generate_document_text(n)) for n in range(100, 700)]
    documents = create_documents_df(spark, [*training_rows, *EDGE_CASE_DOCUMENTS])
    edge_case_labels = [
        (None, 1, 1, 1),
        (10**9, 1, 1, 1),
        (1, None, 0, 0),
        (8, 0, 0, 0),
        (8, 0, 0, None),
    ]
    labels = create_df(
        spark,
        [*((n, *labels_of(n)) for n in range(100, 700)), *edge_case_labels],
        LABELS_SCHEMA,
    )
    return fit_classifier_chain(documents, labels, CATEGORIES)


def test_held_out_sample_documents(spark, data_root):
    documents, labels = (
        load(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    chain = queries.fit_toxicity_chain(documents, labels.filter("doc_id % 4 > 0"))
    scored = score_toxicity(documents, chain).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = collect_as_dict(
        scored.selectExpr("toxic", "int(rejected) AS r").groupBy("toxic").avg("r")
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01


def test_predicts_all_categories_on_unseen_texts(chain):
    unseen_ids = range(1000, 1200)
    predictions = (
        chain.probabilities([generate_document_text(n) for n in unseen_ids]) > 0.5
    )
    assert predictions.tolist() == [list(labels_of(n)) for n in unseen_ids]


def test_last_model_uses_earlier_category_predictions(chain):
    assert (chain.links["toxic"].context_weights[-2:] > 1).all()


def test_later_models_train_on_predictions_without_label_leakage(spark, monkeypatch):
    original_fit_link, calls = toxicity._fit_link, []

    def spy_fit_link(bags, terms, context, target, config):
        calls.append((context[:, -1], target))
        return original_fit_link(bags, terms, context, target, config)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    documents = create_documents_df(spark, [(n, f"own{n}") for n in range(300)])
    labels = create_df(spark, [(n, n % 2, 0, n % 2) for n in range(300)], LABELS_SCHEMA)
    overfit_chain = fit_classifier_chain(
        documents, labels, ["insult", "toxic"], TrainingConfig(min_evidence=0)
    )
    assert overfit_chain.probabilities(["own1", "own2"])[:, 0].round().tolist() == [
        1,
        0,
    ]
    assert abs(np.corrcoef(*calls[-1])[0, 1]) < 0.3


def test_training_reads_a_bounded_sample(spark):
    documents = create_documents_df(spark, [(n, f"own{n}") for n in range(300)])
    labels = create_df(spark, [(n, 0, 0, n % 2) for n in range(300)], LABELS_SCHEMA)
    chain = fit_classifier_chain(
        documents, labels, ["toxic"], TrainingConfig(max_rows=40, min_evidence=0)
    )
    assert 0 < len(chain.links["toxic"].terms) < 40


def test_drops_toxic_documents_and_keeps_edge_cases(spark, chain):
    toxic_rows = [
        (None, generate_document_text(35)),
        (8, generate_document_text(5)),
        (9, f"{generate_text(1, 9000)} {'oaf dolt ' * 90}"),
    ]
    documents = create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *toxic_rows])
    filtered = drop_toxic(documents, chain)
    assert filtered.columns == documents.columns
    assert sorted_rows(filtered.drop(*CONFLICTING_COLUMN_NAMES)) == sort_nulls_first(
        EDGE_CASE_DOCUMENTS
    )
    empty_text_scores = (
        score_toxicity(documents, chain).filter("doc_id IN (1, 2, 3)").drop("doc_id")
    )
    assert sorted_rows(empty_text_scores) == [(False, 0, 0, 0)] * 3


def test_nothing_is_rejected_without_labels_or_documents(
    spark, odd_documents, no_documents
):
    untrained_chain = fit_classifier_chain(
        no_documents, create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(odd_documents, untrained_chain).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert score_toxicity(no_documents, untrained_chain).isEmpty()
