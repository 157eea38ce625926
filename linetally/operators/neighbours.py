"""Bigram counts and centrality in the word adjacency graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_phrase
from linetally.scaling.joins import join_totals
from linetally.settings import CODEGEN_CACHE_REUSE, default_settings
from linetally.sources.scratch import cached, materialize, saved

# The most frequent words are adjacent to most of the vocabulary. To limit skew, their edges are
# salted into slices of this size.
EDGES_PER_SLICE = 20_000
_ITERATIONS_PER_CHECKPOINT = 7


def to_bigrams(phrases: DataFrame) -> DataFrame:
    """Return ``(first_word, second_word)`` for consecutive non-empty words within each phrase."""
    return (
        phrases.select(split_phrase("phrase", keep_empty=False).alias("words"))
        .selectExpr("words", "posexplode_outer(words) AS (index, word)")
        .filter("index > 0")
        .selectExpr(
            "lower(get(words, index - 1)) AS first_word", "lower(word) AS second_word"
        )
    )


def count_bigrams(phrases: DataFrame) -> DataFrame:
    """Return each bigram's ``count`` and ``lift``, the ratio of observed to expected frequency."""
    bigrams = saved(to_bigrams(phrases).groupBy("first_word", "second_word").count())
    unpivot_expr = (
        "stack(2, 'first', first_word, 'second', second_word) AS (side, word)"
    )
    marginals = materialize(
        bigrams.selectExpr(unpivot_expr, "count")
        .groupBy("side", "word")
        .agg(F.sum("count").alias("total"), F.count("*").alias("uses"))
    )
    for side in ("first", "second"):
        totals = marginals.filter(F.col("side") == side).selectExpr(
            f"word AS {side}_word", f"total AS as_{side}", "uses"
        )
        bigrams = join_totals(bigrams, totals, [f"{side}_word"], "uses").drop("uses")

    total_bigrams = (
        marginals.filter("side = 'first'").agg(F.sum("total")).first()[0] or 0
    )
    lift = (
        F.col("count") * float(total_bigrams) / F.expr("double(as_first) * as_second")
    )
    return bigrams.select("first_word", "second_word", "count", lift.alias("lift"))


def rank_by_centrality(
    phrases: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the word adjacency graph and return ``(word, neighbours, score)``.

    The weight of an edge is how often its two words are consecutive, in either order (Mihalcea and
    Tarau, "TextRank", 2004). Scores sum to 1. Words are encoded as numeric node IDs internally.
    """
    undirected_edges = saved(
        to_bigrams(phrases)
        .selectExpr(
            "least(first_word, second_word) AS a",
            "greatest(first_word, second_word) AS b",
        )
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("weight"))
    )
    nodes = materialize(
        undirected_edges.selectExpr("stack(2, a, b) AS word", "weight")
        .groupBy("word")
        .agg(*_degree_aggregates())
        .withColumn("node", F.monotonically_increasing_id())
    )
    for side in ("a", "b"):
        node_ids = nodes.select("word", "node", "neighbours").toDF(
            side, f"{side}_node", f"{side}_n"
        )
        undirected_edges = join_totals(undirected_edges, node_ids, [side], f"{side}_n")
    edges = undirected_edges.selectExpr(
        "stack(2, a_node, a_n, b_node, b_node, b_n, a_node) AS (node, neighbours, target)",
        "weight",
    )
    scores = _page_rank(edges, nodes.drop("word"), iterations, damping)
    return nodes.join(scores, "node").select("word", "neighbours", "score")


def _page_rank(
    edges: DataFrame, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, score)``. Edges are partitioned once; each iteration shuffles only scores."""
    spark = edges.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = F.ceil(F.col("neighbours") / EDGES_PER_SLICE).cast("int")
    edges = (
        edges.select(
            "node",
            F.pmod(F.hash("target"), num_slices).alias("slice"),
            "target",
            "weight",
        )
        .repartition(num_partitions, "node", "slice")
        .sortWithinPartitions("node", "slice")
    )
    slice_ids = F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice")
    uniform_score = 1 / max(nodes.count(), 1)
    score = (1 - damping) * uniform_score + damping * F.expr("sum(flow * weight)")

    nodes = nodes.withColumn("score", F.lit(uniform_score))
    with default_settings(spark, CODEGEN_CACHE_REUSE), cached(edges):
        for iteration in range(1, iterations + 1):
            contributions = nodes.select(
                "node", slice_ids, F.expr("score / strength AS flow")
            )
            # Edges are symmetric, so grouping by target also recomputes each node's degree.
            nodes = (
                edges.join(contributions.hint("merge"), ["node", "slice"])
                .groupBy(F.col("target").alias("node"))
                .agg(*_degree_aggregates(), score.alias("score"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                nodes = materialize(nodes)
    return nodes.select("node", "score")


def _degree_aggregates() -> list[Column]:
    return [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
