"""Learned partitioning of a vector space, based on Dong et al., "Learning Space Partitions for
Nearest Neighbor Search" (2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from linetally.llm.learning import optimize_with_adam, softmax

_GRAPH_DEGREE = 10
_SMOOTHING_STEPS = 12
_REFINING_STEPS = 8
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_ROW_BATCH_SIZE = 512
_SCORE_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that maps a normalized vector to a score per partition."""

    centre: np.ndarray
    spread: float
    layers: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, graph: np.ndarray, num_partitions: int, seed: int = 0
    ) -> "Router":
        """Train a router to predict the distribution of a vector's neighbours over partitions."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        partition_ids = balanced_partition(graph, unit_vectors, num_partitions)
        dim = sample.shape[1]
        layers = [
            rng.normal(0, dim**-0.5, (dim, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros((_HIDDEN_UNITS, num_partitions)),
            np.zeros(num_partitions),
        ]
        centre = unit_vectors.mean(axis=0)
        router = cls(centre, float((unit_vectors - centre).std()) + 1e-6, layers)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(sample), size=_ROW_BATCH_SIZE)
            inputs, hidden, logits = router._forward(unit_vectors[batch_indices])
            grad_logits = softmax(logits)
            target_indices = (
                np.arange(len(batch_indices))[:, None],
                partition_ids[graph[batch_indices]],
            )
            np.subtract.at(grad_logits, target_indices, 1 / graph.shape[1])
            grad_hidden = (grad_logits @ layers[2].T) * (hidden > 0)
            return [
                inputs.T @ grad_hidden,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits,
                grad_logits.sum(axis=0),
            ]

        optimize_with_adam(layers, compute_gradients, _TRAINING_STEPS, rate=0.01)
        return router

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -self._forward(_normalize_vectors(vectors))[-1], axis=1, kind="stable"
        )

    def _forward(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = (unit_vectors - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.layers[0] + self.layers[1], 0)
        return inputs, hidden, hidden @ self.layers[2] + self.layers[3]


def find_cosine_neighbours(row_indices: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Return each given row's nearest sample rows by cosine similarity, usually including itself."""
    degree = min(_GRAPH_DEGREE + 1, len(sample))
    points = _normalize_vectors(sample).astype(np.float32)
    blocks = np.array_split(
        points[row_indices], 1 + len(row_indices) * len(sample) // _SCORE_BATCH_SIZE
    )
    nearest = (
        np.argpartition(block @ points.T, -degree)[:, -degree:] for block in blocks
    )
    return np.vstack([indices.copy() for indices in nearest])


def balanced_partition(
    graph: np.ndarray, unit_vectors: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Sizes differ only by rounding."""
    partition_ids = np.zeros(len(graph), np.int64)

    def split_subgraph(
        nodes: np.ndarray, edges: np.ndarray, first_id: int, count: int
    ) -> None:
        partition_ids[nodes] = first_id
        if count > 1:
            is_upper = _bisect(
                edges, unit_vectors[nodes], len(nodes) * (count // 2) // count
            )
            halves = (
                (~is_upper, first_id, count // 2),
                (is_upper, first_id + count // 2, count - count // 2),
            )
            for mask, child_first_id, child_count in halves:
                subgraph_edges = (mask.cumsum() - 1)[edges[:, mask[edges].all(axis=0)]]
                split_subgraph(nodes[mask], subgraph_edges, child_first_id, child_count)

    nodes = np.arange(len(graph))
    directed_edges = np.stack([nodes.repeat(graph.shape[1]), graph.ravel()])
    split_subgraph(
        nodes, np.hstack([directed_edges, directed_edges[::-1]]), 0, num_partitions
    )
    return partition_ids


def _bisect(edges: np.ndarray, points: np.ndarray, lower_size: int) -> np.ndarray:
    """Bisect the graph with a small edge cut. Return a mask of all but ``lower_size`` nodes.

    The initial cut comes from smoothing the first principal component over the edges, which
    approximates the Fiedler vector. Label propagation then refines it under the balance constraint.
    """
    degrees = np.bincount(edges[0], minlength=len(points))

    def smooth(values: np.ndarray) -> np.ndarray:
        return (values + np.bincount(edges[0], values[edges[1]], len(points))) / (
            1 + degrees
        )

    def split_by_rank(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(values, kind="stable")) >= lower_size

    centred = points - points.mean(axis=0)
    projections = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    for _ in range(_SMOOTHING_STEPS):
        projections = smooth(projections)
    is_upper = split_by_rank(projections)
    for _ in range(_REFINING_STEPS):
        is_upper = split_by_rank(smooth(is_upper.astype(float)) + 1e-6 * projections)
    return is_upper


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
