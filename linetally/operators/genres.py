"""Predict a script's genre from its words using multinomial naive Bayes.

The model is a table of the words seen in each genre, so it scales to any number of words or genres.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.counting import count_words
from linetally.scaling.joins import lookup_join
from linetally.scaling.portions import scoped_task_sizing
from linetally.sources.scratch import materialize, saved


@dataclass(frozen=True)
class GenreModel:
    """A trained naive Bayes genre classifier.

    ``genres`` has ``(genre, files, log_total)``; ``word_weights`` has ``(word, genre, weight)``.
    A vocabulary word's log likelihood in a genre is its weight (0 if absent) minus ``log_total``.
    """

    genres: DataFrame
    word_weights: DataFrame

    def predict(self, counts: DataFrame) -> DataFrame:
        """Return ``(file_id, predicted_genre)`` from per-file word counts.

        Out-of-vocabulary words are ignored.
        """
        # A null-genre entry of weight 1 lets the same sum count the file's in-vocabulary words.
        sentinel = F.struct(
            F.lit(None).cast("string").alias("genre"), F.lit(1.0).alias("weight")
        )
        weights_by_word = self.word_weights.groupBy("word").agg(
            F.array_append(F.collect_list(F.struct("genre", "weight")), sentinel).alias(
                "weights"
            )
        )
        weighted_sums = materialize(
            lookup_join(counts, materialize(weights_by_word), ["word"])
            .select("file_id", "count", F.inline_outer("weights"))
            .groupBy("file_id", "genre")
            .agg(
                F.zeroifnull(F.sum(F.col("count") * F.col("weight"))).alias("evidence")
            )
        )
        files = weighted_sums.filter("genre IS NULL").selectExpr(
            "file_id", "evidence AS known_words"
        )
        candidates = lookup_join(weighted_sums.dropna(), self.genres, ["genre"]).join(
            files, "file_id"
        )
        default_candidates = files.withColumn("defaults", self._defaults()).select(
            *files.columns, F.lit(0.0).alias("evidence"), F.inline_outer("defaults")
        )
        cost = F.expr("round(known_words * log_total - evidence - ln(files), 9)")
        return (
            candidates.unionByName(default_candidates)
            .groupBy("file_id")
            .agg(F.min(F.struct(cost, "genre"))["genre"].alias("predicted_genre"))
        )

    def _defaults(self) -> Column:
        """Return the genres that can be predicted with no matching words, one per file count.

        With ``n`` training files, there are fewer than ``sqrt(2 * n)`` distinct file counts.
        """
        min_total_genre = F.min(F.struct("log_total", "genre", "files")).alias(
            "leanest"
        )
        return (
            self.genres.groupBy("files")
            .agg(min_total_genre)
            .agg(F.collect_list("leanest"))
            .scalar()
        )


def train(counts: DataFrame, labels: DataFrame, min_files: int = 3) -> GenreModel:
    """Fit a model on per-file word counts and the training files' ``(file_id, genre)`` labels.

    Only words that occur in at least ``min_files`` training files are used, with add-one smoothing.
    """
    genre_word_counts = materialize(
        lookup_join(counts, labels, ["file_id"], how="inner")
        .groupBy("word", "genre")
        .agg(F.sum("count").alias("count"), F.count("*").alias("files"))
    )
    vocabulary = genre_word_counts.groupBy("word").agg(F.sum("files").alias("files"))
    vocabulary = vocabulary.filter(F.col("files") >= min_files).select("word")
    genre_word_counts = genre_word_counts.drop("files").join(vocabulary, "word", "semi")
    files = labels.join(counts.select("file_id").distinct(), "file_id", "semi")
    smoothed_total = F.zeroifnull(F.sum("count")) + max(vocabulary.count(), 1)
    genres = (
        files.unionByName(genre_word_counts, allowMissingColumns=True)
        .groupBy("genre")
        .agg(F.count("file_id").alias("files"), F.ln(smoothed_total).alias("log_total"))
    )
    word_weights = genre_word_counts.selectExpr(
        "word", "genre", "ln(count + 1) AS weight"
    )
    return GenreModel(materialize(genres), word_weights)


def classify_files(
    phrases: DataFrame, files: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Return ``(file_id, subset, genre, predicted_genre)`` for each catalogued file with words.

    Labelled files whose id is a multiple of ``hold_out_every`` form the ``test`` subset, which is
    held out from training. Other labelled files are ``train``, and the rest are ``unlabelled``.
    """
    subset = (
        F.when(F.col("genre").isNull(), "unlabelled")
        .when(F.col("file_id") % hold_out_every == 0, "test")
        .otherwise("train")
    )
    files = files.select("file_id", subset.alias("subset"), "genre")
    with scoped_task_sizing(phrases):
        counts = saved(count_words(phrases, "file_id", keep_empty=False))
    model = train(counts, files.filter("subset = 'train'").drop("subset"))
    return files.join(model.predict(counts), "file_id")


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of test files classified correctly, or None if there are no test files."""
    is_correct = F.col("predicted_genre").eqNullSafe(F.col("genre"))
    return (
        predictions.filter("subset = 'test'")
        .agg(F.avg(is_correct.cast("double")))
        .first()[0]
    )
