"""Topic modelling with latent Dirichlet allocation: top words and per-file topic distributions."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.theme_model import (
    TopicModel,
    fit_model,
    infer_topic_distributions,
)
from linetally.scaling.joins import lookup_join
from linetally.scaling.ordering import top_n_per_group
from linetally.scaling.portions import scoped_task_sizing
from linetally.sources.scratch import materialize, saved


@dataclass(frozen=True)
class TopicModelResult:
    """``top_words`` is ``(theme, place, word, weight)``; ``mixes`` is ``(file_id, theme, weight)``.

    A word's weight is its probability in the topic. Each file's topic weights sum to 1.
    """

    top_words: DataFrame
    mixes: DataFrame


def learn_topics(
    counts: DataFrame,
    stop_words: DataFrame,
    themes: int = 6,
    top_size: int = 10,
    buckets: int = 1 << 18,
    iterations: int = 15,
    seed: int = 0,
) -> TopicModelResult:
    """Learn topics from per-file word counts with online variational Bayes.

    All words except stop words are hashed into ``buckets`` features, which bounds the size of the
    model and of each file's vector regardless of the corpus. Every file gets a topic distribution,
    which is uniform if the file contains only stop words.
    """
    bucket = F.when(F.isnull("is_stop"), F.pmod(F.xxhash64("word"), F.lit(buckets)))
    flagged_counts = lookup_join(
        counts, stop_words.withColumn("is_stop", F.lit(True)), ["word"]
    )
    with scoped_task_sizing(counts):
        counts = saved(
            flagged_counts.select("file_id", "word", "count", bucket.alias("bucket"))
        )
    # Only non-empty buckets become features, so at most ``buckets`` rows are indexed and broadcast.
    feature_index = F.row_number().over(Window.orderBy("bucket")) - 1
    used_buckets = counts.select("bucket").dropna().distinct()
    features = materialize(used_buckets.withColumn("feature", feature_index))
    num_features = features.count()
    if num_features == 0:
        create_df = counts.sparkSession.createDataFrame
        return TopicModelResult(
            create_df([], "theme int, place int, word string, weight double"),
            create_df([], "file_id bigint, theme int, weight double"),
        )

    counts = counts.join(F.broadcast(features), "bucket", "left").drop("bucket")
    bags = materialize(_build_feature_bags(counts))
    model = fit_model(bags, num_features, themes, iterations, seed)

    mixes = materialize(infer_topic_distributions(bags, model))
    top_words = _top_words_by_term_score(
        _compute_word_weights(counts, mixes, model), top_size
    )
    file_topics = mixes.select("file_id", F.posexplode("mix").alias("topic", "weight"))
    return TopicModelResult(
        top_words, file_topics.selectExpr("file_id", "topic + 1 AS theme", "weight")
    )


def _compute_word_weights(
    counts: DataFrame, mixes: DataFrame, model: TopicModel
) -> DataFrame:
    """Compute ``(theme, word, weight)`` for the original words behind the hashed features.

    Each occurrence is split across topics by its file's topic distribution and its feature's
    probabilities, so words with a hash collision can still be distinguished if they occur in
    different files.
    """
    topics = model.topics.T
    num_features, num_topics = topics.shape
    rates = pa.table(
        {"feature": range(num_features), "rates": list(topics / topics.sum(axis=0))}
    )
    rates_df = counts.sparkSession.createDataFrame(rates)
    joint_probs = [
        F.col("mix")[topic] * F.col("rates")[topic] for topic in range(num_topics)
    ]
    expected_counts = [
        F.sum(F.col("count") * prob / sum(joint_probs)) for prob in joint_probs
    ]
    smoothed_counts = materialize(
        lookup_join(counts, mixes, ["file_id"])
        .join(F.broadcast(rates_df), "feature")
        .groupBy("word")
        .agg(F.array(*expected_counts).alias("shares"))
        .select("word", F.posexplode("shares").alias("topic", "share"))
        # Smooth with the model's prior to keep every weight positive.
        .selectExpr("topic + 1 AS theme", "word", f"share + 1 / {num_topics} AS uses")
    )
    totals = F.broadcast(
        smoothed_counts.groupBy("theme").agg(F.sum("uses").alias("total"))
    )
    return smoothed_counts.join(totals, "theme").selectExpr(
        "theme", "word", "uses / total AS weight"
    )


def _build_feature_bags(counts: DataFrame) -> DataFrame:
    """Build one ``(file_id, features, counts)`` row per file, excluding null features."""
    feature_count = F.when(F.col("feature").isNotNull(), F.zeroifnull("count"))
    return (
        # Stop words collapse into one null-feature row, which retains files with no other words.
        counts.groupBy("file_id", "feature")
        .agg(F.sum("count").alias("count"))
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, "file_id")
        .groupBy("file_id")
        # Both lists collect the same rows in the same order, and cost less than one list of pairs.
        .agg(
            F.collect_list("feature").alias("features"),
            F.collect_list(feature_count).alias("counts"),
        )
    )


def _top_words_by_term_score(weights: DataFrame, size: int) -> DataFrame:
    """Return each topic's top words by the term score of Blei and Lafferty, "Topic Models" (2009).

    Ranking by weight alone would put the corpus's most common words first in every topic.
    """
    score = F.expr("weight * (ln(weight) - avg(ln(weight)) OVER (PARTITION BY word))")
    top_words = top_n_per_group(
        weights.withColumn("score", score), size, [F.desc("score"), "word"], ["theme"]
    )
    return top_words.select("theme", "place", "word", "weight")
