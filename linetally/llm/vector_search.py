"""Approximate nearest neighbour search by inner product, using learned partitions.

The router assigns each vector to its most probable partition. A query probes its most probable
partitions and ranks their vectors exactly. The number of probes is calibrated against a
brute-force search to reach the target recall.

Each partition's vectors and queries are cogrouped into tiles of bounded size, so skew in either
vectors or queries does not overload a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.learning import bounded_sample
from linetally.llm.tables import cast_id
from linetally.llm.vector_router import Router, find_cosine_neighbours
from linetally.scaling.ordering import top_n_per_group
from linetally.sources.scratch import saved

# Approximate number of vectors and queries per tile, which bounds each task's score matrix.
_TILE_VECTORS = 4096
_TILE_QUERIES = 1024

# Target and minimum sample size per partition. Fewer partitions are used if the minimum is not met.
_WANTED_PER_PARTITION = 128
_LEAST_PER_PARTITION = 32

_HITS = "query_id bigint, vec_id bigint, score double, partition int"


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows, deduplicated by id.

    Drops null ids, and vectors that are null, empty, all zeros or have a null or non-finite
    component. If an id has several vectors, the maximum is kept.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_vectors = (
        embeddings.select(cast_id("vec_id"), "embedding").filter(is_valid).dropna()
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``(vec_id, embedding, partition)`` rows, with the row count of each partition.

    ``width`` is the largest vector dimension, and shorter vectors are zero-padded to it. An empty
    index has no router and returns no results.
    """

    rows: DataFrame
    sizes: np.ndarray
    width: int
    router: Router | None

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        partitions: int | None = None,
        max_sample: int = 65_536,
    ) -> "VectorIndex":
        """Train the router on at most ``max_sample`` vectors and assign each valid vector a partition.

        By default the number of partitions grows with the square root of the number of vectors.
        """
        vectors = saved(filter_valid_vectors(embeddings))
        count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        unassigned = vectors.withColumn("partition", F.lit(0))
        if dim is None:
            return cls(unassigned, np.zeros(1, int), 0, None)
        partitions = partitions or max(64, math.isqrt(count) // 4)
        sample_size = min(max_sample, _WANTED_PER_PARTITION * partitions)
        sample = _to_embedding_matrix(
            bounded_sample(vectors, "vec_id", sample_size).toArrow(), dim
        )
        partitions = max(1, min(partitions, len(sample) // _LEAST_PER_PARTITION))
        router = Router.fit(
            sample, _build_knn_graph(embeddings.sparkSession, sample), partitions
        )

        def assign_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partition_ids = router.ranking(_to_embedding_matrix(batch, dim))[:, 0]
                yield batch.append_column(
                    "partition", pa.array(partition_ids, pa.int32())
                )

        rows = saved(vectors.mapInArrow(assign_partitions, unassigned.schema))
        return cls(rows, _partition_sizes(rows, partitions), dim, router)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find the top ``k`` neighbours of each valid ``(vec_id, embedding)`` query, excluding itself.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in
        double precision. Ties go to the smaller id. A query scans ``probes`` partitions, or more
        if those hold too few vectors, so it gets ``k`` rows whenever the index has that many.
        """
        query_probes = saved(
            self._routed(filter_valid_vectors(queries), probes, k + 1)
        ).select("vec_id", "embedding", F.explode("partitions").alias("partition"))
        vector_blocks = _blocks(self.sizes, _TILE_VECTORS)
        query_blocks = _blocks(
            _partition_sizes(query_probes, len(self.sizes)), _TILE_QUERIES
        )
        dim = self.width

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: Column,
            other_col: str,
            num_other_blocks: Column,
        ):
            return (
                df.withColumn(block_col, F.pmod(F.hash("vec_id"), num_blocks))
                .withColumn(
                    other_col, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
                )
                .groupBy("partition", "query_block", "vector_block")
            )

        def rank_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return _exact_knn_search(query_table, vector_table, k, dim)

        query_tiles = group_by_tile(
            query_probes, "query_block", query_blocks, "vector_block", vector_blocks
        )
        vector_tiles = group_by_tile(
            self.rows, "vector_block", vector_blocks, "query_block", query_blocks
        )
        hits = _top_k_per_query(
            query_tiles.cogroup(vector_tiles).applyInArrow(rank_tile, _HITS), k
        )
        return hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 256
    ) -> np.ndarray:
        """Estimate recall@k for each number of probes, starting from 1.

        The ground truth is a brute-force search of the index for at most ``sample_size`` queries.
        """
        sample = bounded_sample(
            filter_valid_vectors(queries), "vec_id", sample_size, seed=1
        ).toArrow()
        dim = self.width

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_knn_search(
                    sample, pa.table(batch), k, dim
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(brute_force_search, _HITS), k
        ).toArrow()
        if not len(ground_truth):
            return np.ones(len(self.sizes))
        partition_ranks = np.argsort(
            self.router.ranking(_to_embedding_matrix(sample, dim)), axis=1
        )
        query_idx = pc.index_in(
            ground_truth["query_id"], sample["vec_id"].combine_chunks()
        )
        probe_ranks = partition_ranks[
            query_idx.to_numpy(), ground_truth["partition"].to_numpy()
        ]
        return np.bincount(probe_ranks, minlength=len(self.sizes)).cumsum() / len(
            probe_ranks
        )

    def _routed(self, queries: DataFrame, probes: int, min_vectors: int) -> DataFrame:
        """Add a ``partitions`` column listing the partitions to probe for each query."""
        router = self.router
        sizes = self.sizes
        dim = self.width
        unrouted = queries.withColumn("partitions", F.lit(None).cast("array<int>"))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ranking = router.ranking(_to_embedding_matrix(batch, dim))
                preceding_counts = sizes[ranking].cumsum(axis=1) - sizes[ranking]
                is_probed = (np.arange(len(sizes)) < probes) | (
                    preceding_counts < min_vectors
                )
                offsets = np.append(0, is_probed.sum(axis=1).cumsum())
                probe_lists = pa.ListArray.from_arrays(
                    offsets, pa.array(ranking[is_probed], pa.int32())
                )
                yield batch.append_column("partitions", probe_lists)

        return queries.mapInArrow(route, unrouted.schema) if router else unrouted


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Index the embeddings and search with the fewest probes estimated to reach ``recall``."""
    index = VectorIndex.build(embeddings)
    probes = 1 + int(np.searchsorted(index.recall_by_probes(queries, k), recall))
    return index.search(queries, k, probes)


def _build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Build the k-NN graph by broadcasting the bounded sample and splitting its rows across tasks."""
    broadcast_sample = spark.sparkContext.broadcast(sample)

    @F.arrow_udf("array<bigint>")
    def find_neighbours(row_indices: pa.Array) -> pa.Array:
        return pa.array(
            list(find_cosine_neighbours(row_indices.to_numpy(), broadcast_sample.value))
        )

    graph = spark.range(len(sample)).withColumn("neighbours", find_neighbours("id"))
    return np.stack(graph.toArrow().sort_by("id")["neighbours"].to_numpy())


def _partition_sizes(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _blocks(sizes: np.ndarray, block_size: int) -> Column:
    """Return the number of blocks in each row's partition."""
    return F.lit([max(1, math.ceil(size / block_size)) for size in sizes])[
        F.col("partition")
    ]


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(hits, k, [F.desc("score"), "vec_id"], ["query_id"])


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    )
    return matrix[:, :dim]


def _exact_knn_search(
    query_table: pa.Table, vector_table: pa.Table, k: int, dim: int
) -> pa.Table:
    """Return the top ``k`` vectors for each query by inner product, excluding self-matches.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product
    is therefore only used to select candidates, which are rescored by summing in component order.
    """
    queries = _to_embedding_matrix(query_table, dim)
    vectors = _to_embedding_matrix(vector_table, dim)
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = vector_table["vec_id"].to_numpy()
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
    kth_score = np.partition(approx_scores, -k)[:, -k] if len(vectors) > k else -np.inf
    tolerance = (
        1e-15 * dim * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    )
    query_idx, vector_idx = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & is_not_self
    )

    scores = np.zeros(len(query_idx))
    for query_components, vector_components in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_components[query_idx] * vector_components[vector_idx]
    order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vector_idx[top_k]],
            "score": scores[top_k],
            "partition": vector_table["partition"].take(vector_idx[top_k]),
        }
    )
