"""Models trained on per-file word counts from the corpus."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.counting import count_words
from linetally.operators.genres import classify_files, held_out_accuracy
from linetally.operators.themes import learn_topics
from linetally.plans.inputs import corpus_phrases, load_word_list
from linetally.sources.scratch import materialize
from linetally.sources.tables import load

_log = logging.getLogger(__name__)


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every catalogued script and report the accuracy on held-out scripts.

    The accuracy is logged and stored as ``test_accuracy`` in the metadata of ``predicted_genre``.
    """
    predictions = materialize(
        classify_files(
            corpus_phrases(spark, data_dir), load(spark, data_dir, "corpus_files")
        )
    )
    accuracy = held_out_accuracy(predictions)
    _log.info("genre accuracy on the test files: %s", accuracy)
    return predictions.withMetadata("predicted_genre", {"test_accuracy": accuracy})


def file_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the corpus, excluding stop words.

    Rows in the ``theme_word`` section list each topic's top words, ranked by ``place``. Rows in
    ``file_mix`` give each topic's ``weight`` per file.
    """
    counts = count_words(corpus_phrases(spark, data_dir), "file_id", keep_empty=False)
    topics = learn_topics(counts, load_word_list(spark, data_dir, "stop"))
    top_words = topics.top_words.withColumn("section", F.lit("theme_word"))
    topic_distributions = topics.mixes.withColumn("section", F.lit("file_mix"))
    return top_words.unionByName(topic_distributions, allowMissingColumns=True).select(
        "section", "theme", "place", "word", "file_id", "weight"
    )
