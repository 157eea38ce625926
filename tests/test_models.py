"""Tests for genre classifier accuracy on held-out data and recovery of synthetic topics."""

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linetally.operators.counting import count_words
from linetally.operators.genres import classify_files, held_out_accuracy
from linetally.operators.themes import learn_topics
from linetally.plans import models
from tests.support import model
from tests.support.frames import (
    collect_as_dict,
    create_df,
    create_phrases_df,
    sorted_rows,
    create_words_df,
)

GENRES_SCHEMA = "file_id bigint, genre string"


def naive_bayes(
    word_counts: dict[int, Counter], labels: dict[int, str]
) -> dict[int, str]:
    """Train on the files in ``labels`` and predict a genre for each file in ``word_counts``."""
    doc_freqs = Counter(word for file_id in labels for word in word_counts[file_id])
    vocabulary = {word for word, doc_freq in doc_freqs.items() if doc_freq >= 3}
    counts_by_genre = {genre: Counter(vocabulary) for genre in sorted(labels.values())}
    for file_id, genre in labels.items():
        counts_by_genre[genre].update(
            {word: n for word, n in word_counts[file_id].items() if word in vocabulary}
        )
    files_per_genre = Counter(labels.values())

    def score(file_id: int, genre: str) -> float:
        total = counts_by_genre[genre].total()
        return math.log(files_per_genre[genre]) + sum(
            n * math.log(counts_by_genre[genre][w] / total)
            for w, n in word_counts[file_id].items()
            if w in vocabulary
        )

    return {
        file_id: max(counts_by_genre, key=lambda genre: score(file_id, genre))
        for file_id in word_counts
    }


def assert_classifies_like_naive_bayes(spark, data_dir):
    word_counts = defaultdict(Counter)
    for row in pq.read_table(f"{data_dir}/corpus_lines.parquet").to_pylist():
        word_counts[row["file_id"]].update(model.extract_nonempty_words([row["line"]]))
    files = pq.read_table(f"{data_dir}/corpus_files.parquet").to_pylist()
    genres = {
        file["file_id"]: file["genre"] for file in files if word_counts[file["file_id"]]
    }
    train_labels = {
        file_id: genre for file_id, genre in genres.items() if genre and file_id % 5
    }

    predictions_df = models.genre_classifier(spark, str(data_dir))
    expected = naive_bayes(
        {file_id: word_counts[file_id] for file_id in genres}, train_labels
    )
    assert (
        collect_as_dict(predictions_df.select("file_id", "predicted_genre")) == expected
    )
    assert (
        collect_as_dict(
            predictions_df.filter("subset = 'train'").select("file_id", "genre")
        )
        == train_labels
    )


def test_held_out_accuracy_exceeds_threshold_and_is_reported(spark, data_root, caplog):
    with caplog.at_level("INFO", "linetally"):
        predictions_df = models.genre_classifier(spark, str(data_root / "sf0.1"))
    accuracy = held_out_accuracy(predictions_df)
    assert accuracy > 0.6
    assert predictions_df.schema["predicted_genre"].metadata == {
        "test_accuracy": accuracy
    }
    assert f"accuracy on the test files: {accuracy}" in caplog.text


def test_classifier_matches_reference_on_sample_data_with_broadcast(spark, data_root):
    assert_classifies_like_naive_bayes(spark, data_root / "sf0.01")


def test_classifier_matches_reference_on_dirty_data_above_broadcast_limit(
    spark, untidy_tables, tiny_broadcasts
):
    assert_classifies_like_naive_bayes(spark, untidy_tables)


def test_held_out_labels_do_not_leak_into_training(spark):
    phrases_df = create_phrases_df(
        spark, [(file_id, 1, "alas") for file_id in (1, 5, 10, 15, 16)]
    )
    files_df = create_df(
        spark,
        [(1, "seen"), (5, "held"), (10, "held"), (15, "held"), (16, None)],
        GENRES_SCHEMA,
    )
    predictions_df = classify_files(phrases_df, files_df)
    assert {row.predicted_genre for row in predictions_df.collect()} == {"seen"}
    assert held_out_accuracy(predictions_df) == 0


def test_prediction_is_null_without_training_files(spark):
    files_df = create_df(spark, [(5, "held"), (6, "wordless")], GENRES_SCHEMA)
    predictions_df = classify_files(
        create_phrases_df(spark, [(5, 1, "alas"), (6, 1, "...")]), files_df
    )
    assert sorted_rows(predictions_df) == [(5, "test", "held", None)]


def test_classifier_supports_more_than_1000_genres(spark):
    genres = {file_id: f"genre{file_id % 1001}" for file_id in range(5 * 1001)}
    phrases_df = create_phrases_df(
        spark, [(file_id, 1, f"{genre} " * 3) for file_id, genre in genres.items()]
    )
    predictions_df = classify_files(
        phrases_df, create_df(spark, genres.items(), GENRES_SCHEMA)
    )
    assert (
        collect_as_dict(predictions_df.select("file_id", "predicted_genre")) == genres
    )


def test_recovers_rare_word_topic_from_large_vocabulary(spark):
    rng = random.Random(5)
    common_words, rare_words = (
        [f"{stem}{n}" for n in range(k)] for stem, k in [("town", 5000), ("sea", 40)]
    )
    lines = [(n, 1, " ".join(rng.sample(common_words, 4000))) for n in range(12)]
    lines += [(n, 1, " ".join(rng.choices(rare_words, k=2000))) for n in (20, 21)]
    counts_df = count_words(create_phrases_df(spark, lines), "file_id")
    topics = learn_topics(
        counts_df, create_words_df(spark, []), themes=2, top_size=40, buckets=4096
    )
    topic_id = topics.mixes.filter("file_id = 20 AND weight > 0.9").first().theme
    assert {
        row.word for row in topics.top_words.filter(f"theme = {topic_id}").collect()
    } == set(rare_words)


@pytest.mark.parametrize(
    "buckets", [16, 1 << 18], ids=["words share buckets", "they do not"]
)
def test_recovers_synthetic_topics(spark, buckets):
    rng = random.Random(5)
    true_topics = [[f"{stem}{n}" for n in range(12)] for stem in ("sea", "war")]
    lines = [
        (n, 1, "the " * 9 + " ".join(rng.choices(true_topics[n % 2], k=40)))
        for n in range(40)
    ]
    counts_df = count_words(
        create_phrases_df(spark, [*lines, (99, 1, "The")]), "file_id"
    )
    stop_words_df = create_words_df(spark, ["the"])
    topics = learn_topics(
        counts_df, stop_words_df, themes=2, top_size=12, buckets=buckets
    )

    words_by_topic = defaultdict(set)
    for row in topics.top_words.collect():
        words_by_topic[row.theme].add(row.word)
    dominant_topics = collect_as_dict(
        topics.mixes.filter("weight > 0.9").select("file_id", "theme")
    )
    assert [words_by_topic[dominant_topics[n]] for n in range(40)] == [
        set(true_topics[n % 2]) for n in range(40)
    ]
    assert sorted_rows(topics.mixes.filter("file_id = 99")) == [
        (99, 1, 0.5),
        (99, 2, 0.5),
    ]


def test_topic_weights_sum_to_one_for_each_file_with_words(spark, untidy_tables):
    result_df = models.file_themes(spark, untidy_tables)
    totals = collect_as_dict(
        result_df.filter("section = 'file_mix'").groupBy("file_id").sum("weight")
    )
    assert totals == dict.fromkeys([1, 2, -3, 5, 2**40, 9], pytest.approx(1))
    assert result_df.filter("word IN ('the', 'tide', '')").isEmpty()
