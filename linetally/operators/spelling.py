"""Clustering of spelling variants connected by single-character substitutions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.scaling.components import connected_components
from linetally.scaling.joins import join_totals
from linetally.sources.scratch import materialize


def group_variants(counts: DataFrame, min_length: int = 7) -> DataFrame:
    """Return each word that has a variant, with its group's most frequent word, size and total.

    Two words of at least ``min_length`` code points are variants if they differ at exactly one
    position (Hamming distance 1). A group is a connected component of the variant graph.
    """
    words = materialize(
        counts.filter(F.length("word") >= min_length).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    # Variants have equal length, so partitioning by length resolves most components within a task.
    edges = _build_variant_edges(words).hint("rebalance", "length")
    members = materialize(words.join(connected_components(edges), "node"))
    group_stats = members.groupBy("component").agg(
        F.min(F.struct(-F.col("count"), "word"))["word"].alias("head_word"),
        F.count("*").alias("group_words"),
        F.sum("count").alias("group_count"),
    )
    return join_totals(
        members, materialize(group_stats), ["component"], "group_words"
    ).select("word", "count", "head_word", "group_words", "group_count")


def _build_variant_edges(words: DataFrame) -> DataFrame:
    """Build ``(node, other, length)`` edges whose connected components are the variant groups.

    Variants are equal once the differing character is masked. Each masked form matches at most one
    word per character of the alphabet, and those words are linked as a star rather than pairwise.

    Building every masked form would be quadratic in word length. Instead, a word is hashed as the
    XOR of its character hashes, so one character can be removed in constant time. Only the masked
    forms with a duplicate hash are built and compared.
    """
    char_hashes = F.transform(
        F.regexp_extract_all("word", F.lit("(?s)."), 0),
        lambda char, i: F.xxhash64(char, i),
    )
    word_hash = F.aggregate(
        "hashes", F.xxhash64(F.length("word")), lambda acc, x: acc.bitwiseXOR(x)
    )
    candidates = (
        words.withColumn("hashes", char_hashes)
        .withColumn("word_hash", word_hash)
        .selectExpr(
            "node", "word_hash", "posexplode_outer(hashes) AS (index, letter_hash)"
        )
        .selectExpr("node", "index", "word_hash ^ letter_hash AS form")
        .withColumn("family_size", F.count("*").over(Window.partitionBy("form")))
        .filter("family_size > 1")
    )
    masked_word = F.overlay("word", F.lit(" "), F.col("index") + 1)
    min_node = F.min("node").over(Window.partitionBy(masked_word))
    return candidates.join(words, "node").select(
        "node", min_node.alias("other"), F.length("word").alias("length")
    )
