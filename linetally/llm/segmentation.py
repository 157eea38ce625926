"""Segment concatenated names, such as ``cheapflights``, into their most probable words.

The unigram model is a table of any size. Each name's substrings are joined to it, so the Viterbi
algorithm needs only the few words that occur in that name.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import text_or_empty
from linetally.scaling.joins import lookup_join
from linetally.sources.scratch import saved

# A DNS label has at most 63 characters. Longer runs of letters are split into multiple names.
_LETTER_RUN_PATTERN = r"\p{L}{1,63}"


def extract_letter_runs(text: Column) -> Column:
    """Extract runs of consecutive letters from the lowercased text."""
    return F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(_LETTER_RUN_PATTERN), 0
    )


def count_unigrams(texts: DataFrame) -> DataFrame:
    """Return ``(word, count)`` frequencies for the ``text`` column."""
    return (
        texts.select(F.explode(extract_letter_runs(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``(name, words)`` for each distinct ``name``.

    ``unigrams`` must have one ``(word, count)`` row per word. An out-of-vocabulary word gets the
    probability of a word seen once, divided by 10 per letter. Ties are broken in favour of the
    segmentation with the longest last word.
    """
    names = saved(names.filter("name != ''").select("name").distinct())
    log_total = math.log(1 + (unigrams.agg(F.sum("count")).first()[0] or 0))
    substrings = (
        names.selectExpr("name", "explode(sequence(1, length(name))) AS at")
        .selectExpr("*", "explode(sequence(1, length(name) - at + 1)) AS n")
        .selectExpr("name", "substr(name, at, n) AS word")
    )
    matched_unigrams = unigrams.filter("count > 0").join(
        substrings.select("word").distinct(), "word"
    )
    log_counts_by_name = (
        lookup_join(substrings, saved(matched_unigrams), ["word"], "inner")
        .groupBy("name")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", F.log("count")))).alias(
                "known"
            )
        )
    )

    @F.arrow_udf("array<string>")
    def segment_batch(names: pa.Array, log_counts: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), log_counts.to_pylist())
        segmentations = [
            _viterbi(name, dict(counts or ()), log_total) for name, counts in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    names_with_counts = names.join(log_counts_by_name, "name", "left")
    return names_with_counts.select(
        "name", segment_batch("name", "known").alias("words")
    )


def _viterbi(name: str, log_counts: dict[str, float], log_total: float) -> list[str]:
    def log_probability(word: str) -> float:
        return log_counts.get(word, -len(word) * math.log(10)) - log_total

    scores, segmentations = [0.0], [[]]
    for end in range(1, len(name) + 1):
        candidate_scores = [
            scores[start] + log_probability(name[start:end]) for start in range(end)
        ]
        start = candidate_scores.index(max(candidate_scores))
        scores.append(candidate_scores[start])
        segmentations.append([*segmentations[start], name[start:end]])
    return segmentations[-1]
