"""A skip-chain conditional random field (Sutton and McCallum, 2004), for use inside tasks.

Chain edges join neighbouring tokens and skip edges join distant mentions of the same thing. Each
kind of edge shares one table of potentials. Together they form loops, so marginals come from loopy
belief propagation. Arrays have one row per label, and many documents are handled at once.

Label 0 is the background, against which the others are scored. Two rules keep the number of
mentions from deciding their label. An edge weighs only disagreement, so many mentions cannot talk
each other into a label. And a repeated mention can speak for a label but not against it, so many
plain mentions cannot outvote the one that gives the label away.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linetally.llm.learning import optimize_with_adam, sigmoid, softmax

# Each message keeps this share of its last value, which stops it from swinging around a loop.
_DAMPING = 0.3


class TokenGraph(NamedTuple):
    """``features`` has a column of hashes per token; an edge is a column of two tokens."""

    features: np.ndarray
    chain_edges: np.ndarray
    skip_edges: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """Log-potentials of label and feature, and of the two labels of an edge, earlier token first.

    ``feature_weights`` has a column for each of the sorted ``features``, and a last one of zeros.
    """

    features: np.ndarray
    feature_weights: np.ndarray
    chain_weights: np.ndarray
    skip_weights: np.ndarray
    sweeps: int = 8

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        answers: np.ndarray,
        labels: int,
        steps: int = 80,
        penalty: float = 0.02,
        min_count: int = 12,
    ) -> "SkipChainCrf":
        """Maximize the likelihood of the tokens' ``answers``, less an L2 penalty.

        The gradient is what the beliefs expect of each feature and edge, less what was observed.
        A feature of fewer than ``min_count`` tokens is left out, as it would only memorize them.
        """
        features, counts = np.unique(graph.features, return_counts=True)
        features = features[counts >= min_count]
        widths = (len(features) + 1, labels, labels)
        weights = [np.zeros((labels, width), np.float32) for width in widths]
        model = cls(features, *weights)
        graph = model._numbered(graph)
        truth = np.eye(labels, dtype=np.float32)[:, answers]
        observed = [truth[:, first] @ truth[:, second].T for first, second in graph[1:]]

        def gradients() -> list[np.ndarray]:
            evidence, slopes = model._evidence(graph)
            marginals, cavities = model._propagate(graph, evidence)
            errors = np.tile((marginals - truth) * slopes, len(graph.features))
            excess = [_sum_by_index(graph.features.ravel(), errors, len(features) + 1)]
            excess[0][:, -1] = 0
            for table, (first, second), seen in zip(weights[1:], cavities, observed):
                potentials = np.exp(table)
                totals = (first * (potentials @ second)).sum(axis=0)
                expected = potentials * ((first / totals) @ second.T)
                excess.append((expected - seen) * (1 - np.eye(labels)))
            return [more + penalty * weight for more, weight in zip(excess, weights)]

        optimize_with_adam(weights, gradients, steps, rate=1.0)
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Each label's probability for each token."""
        return self._propagate(graph, self._evidence(self._numbered(graph))[0])[0]

    def _numbered(self, graph: TokenGraph) -> TokenGraph:
        """The graph with the features' columns in place of their hashes."""
        columns = np.searchsorted(self.features, graph.features)
        columns[np.append(self.features, 0)[columns] != graph.features] = len(
            self.features
        )
        return graph._replace(features=columns)

    def _evidence(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Each token's own log-potentials, and how steeply they rise with its features' weights."""
        evidence = sum(self.feature_weights.take(row, axis=1) for row in graph.features)
        slopes = np.ones_like(evidence)
        repeated = np.unique(graph.skip_edges[1])
        slopes[:, repeated] = sigmoid(evidence[:, repeated])
        evidence[:, repeated] = np.logaddexp(0, evidence[:, repeated])
        evidence[0] = slopes[0] = 0
        return evidence, slopes

    def _propagate(
        self, graph: TokenGraph, evidence: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """The marginals, and for both ends of each edge what they believe apart from that edge."""
        labels, tokens = evidence.shape
        tables = [np.exp(self.chain_weights), np.exp(self.skip_weights)]
        inboxes = [
            np.zeros((2, labels, edges.shape[1]), np.float32) for edges in graph[1:]
        ]
        beliefs = evidence

        def cavities() -> list[list[np.ndarray]]:
            return [
                [
                    softmax(beliefs.take(end, axis=1) - heard, 0)
                    for end, heard in zip(edges, inbox)
                ]
                for edges, inbox in zip(graph[1:], inboxes)
            ]

        for _ in range(self.sweeps):
            senders, beliefs = cavities(), evidence.copy()
            for edges, inbox, table, (first, second) in zip(
                graph[1:], inboxes, tables, senders
            ):
                inbox *= _DAMPING
                inbox += (1 - _DAMPING) * np.log([table @ second, table.T @ first])
                for end, heard in zip(edges, inbox):
                    beliefs += _sum_by_index(end, heard, tokens)
        return softmax(beliefs, 0), cavities()


def _sum_by_index(columns: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    return np.array([np.bincount(columns, row, width) for row in values], np.float32)
