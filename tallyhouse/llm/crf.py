"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Nodes are tokens. All edges of the same type share one potential table: *chain* edges connect adjacent tokens, and
*skip* edges connect distant mentions of the same entity. Together they form cycles, so marginals are approximated by
passing messages until convergence, with no limit on propagation distance. Convergence is checked per message, so a
document's result doesn't depend on the rest of its batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

Edges = Sequence[tuple[np.ndarray, np.ndarray]]
"""The source (earlier) and target (later) node indices for each edge type. Neither array may contain duplicates."""

# A message has converged when none of its log values would change by more than this. Training needs less precision.
_TOLERANCE = 1e-5
_TRAINING_TOLERANCE = 1e-2

# Messages in a cycle can oscillate forever, so updates are damped by a factor of e per this much cumulative change.
_DAMPING_DISTANCE = 100.0


@dataclass(frozen=True)
class TokenGraph:
    """Token features and edges for a batch of documents."""

    features: np.ndarray
    """64-bit feature ids, indexed by feature template and node."""
    edges: Edges


@dataclass(frozen=True)
class SkipChainCrf:
    """A trained skip-chain CRF model."""

    features: pd.Index
    node_weights: np.ndarray
    """Indexed by label and feature. The last column is all zeros and is used for unknown features."""
    edge_weights: np.ndarray
    """Indexed by edge type, source label and target label."""

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        n_labels: int,
        epochs: int = 80,
        l2: float = 0.1,
        min_count: int = 10,
    ) -> "SkipChainCrf":
        """Maximize the L2-regularized likelihood of the node labels, using beliefs as approximate marginals.

        Features that occur on fewer than ``min_count`` nodes are dropped to avoid overfitting.
        """
        feature_ids, counts = np.unique(graph.features, return_counts=True)
        features = pd.Index(feature_ids[counts >= min_count])
        feature_indices = _feature_indices(features, graph)
        n_columns = len(features) + 1
        node_opt = _AdamOptimizer((n_labels, n_columns))
        edge_opt = _AdamOptimizer((len(graph.edges), n_labels, n_labels))
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        observed = np.array(
            [
                one_hot[:, sources] @ one_hot[:, targets].T
                for sources, targets in graph.edges
            ]
        )
        for learning_rate in np.linspace(0.6, 0.02, epochs):
            unary_scores = _node_scores(node_opt.weights, feature_indices)
            beliefs, expected = _propagate_beliefs(
                unary_scores, edge_opt.weights, graph.edges, _TRAINING_TOLERANCE
            )
            gradient = [
                np.bincount(feature_indices.ravel(), error, n_columns)
                for error in np.tile(one_hot - beliefs, len(feature_indices))
            ]
            node_opt.climb(
                (gradient - l2 * node_opt.weights)
                * (np.arange(n_columns) < len(features)),
                learning_rate,
            )
            # Keep same-label edge weights at zero. Otherwise repetition alone would be evidence for a label.
            edge_opt.climb(
                (observed - expected - l2 * edge_opt.weights) * (1 - np.eye(n_labels)),
                learning_rate,
            )
        return cls(features, node_opt.weights, edge_opt.weights)

    def marginals(
        self, graph: TokenGraph, passive: np.ndarray | slice = slice(0)
    ) -> np.ndarray:
        """Return the marginal probability of each label at each node.

        The unary scores of ``passive`` nodes are capped at their score for label 0, so any preference for another
        label must come from their neighbors.
        """
        unary_scores = _node_scores(
            self.node_weights, _feature_indices(self.features, graph)
        ).astype(np.float64)
        unary_scores[:, passive] = np.minimum(
            unary_scores[:, passive], unary_scores[0, passive]
        )
        return _propagate_beliefs(
            unary_scores, self.edge_weights, graph.edges, _TOLERANCE
        )[0]


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) that holds the weights and the running moments of their gradients."""

    def __init__(self, shape: tuple[int, ...]):
        self.weights = np.zeros(shape, np.float32)
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def climb(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (gradient - self._mean) * max(0.2, 1 / self._steps)
        self._square += (gradient**2 - self._square) * max(0.1, 1 / self._steps)
        self.weights += learning_rate * self._mean / (np.sqrt(self._square) + 1)


class _Messages:
    """Belief propagation messages for one edge type in one direction."""

    def __init__(
        self,
        senders: np.ndarray,
        receivers: np.ndarray,
        potential: np.ndarray,
        n_nodes: int,
        tolerance: float,
    ):
        self._senders = senders
        self._receivers = receivers
        self._table = potential
        self._tolerance = tolerance
        self._logs = np.zeros((len(potential), len(senders)), potential.dtype)
        self._moved = np.zeros(len(senders))
        self._edge_from = np.full(n_nodes, -1)
        self._edge_from[senders] = np.arange(len(senders))

    def opinions(
        self, beliefs: np.ndarray, reverse: "_Messages", edges: np.ndarray
    ) -> np.ndarray:
        """Return each edge's cavity distribution: the sender's belief excluding the receiver's last message."""
        return _softmax(
            beliefs.take(self._senders[edges], axis=1)
            - reverse._logs.take(edges, axis=1)
        )

    def send(
        self, beliefs: np.ndarray, reverse: "_Messages", nodes: np.ndarray
    ) -> np.ndarray:
        """Update the messages from ``nodes`` and their receivers' beliefs. Returns both endpoints of each updated edge."""
        edges = self._edge_from[nodes]
        edges = edges[edges >= 0]
        if not edges.size:
            return edges
        deltas = np.log(
            self._table @ self.opinions(beliefs, reverse, edges)
        ) - self._logs.take(edges, axis=1)
        deltas *= np.exp(-self._moved[edges] / _DAMPING_DISTANCE)
        residuals = np.abs(deltas).max(axis=0)
        unconverged = np.flatnonzero(residuals > self._tolerance)
        edges = edges[unconverged]
        receivers = self._receivers[edges]
        self._moved[edges] += residuals[unconverged]
        for log_messages, belief, delta in zip(
            self._logs, beliefs, deltas.take(unconverged, axis=1)
        ):
            np.add.at(log_messages, edges, delta)
            np.add.at(belief, receivers, delta)
        return np.concatenate([self._senders[edges], receivers])


def _feature_indices(features: pd.Index, graph: TokenGraph) -> np.ndarray:
    return features.get_indexer(graph.features.ravel()).reshape(
        graph.features.shape
    ) % (len(features) + 1)


def _node_scores(node_weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    return sum(
        node_weights.take(template_indices, axis=1)
        for template_indices in feature_indices
    )


def _propagate_beliefs(
    unary_scores: np.ndarray, edge_weights: np.ndarray, edges: Edges, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy belief propagation and return the node beliefs and the expected label pair counts per edge type."""
    beliefs = unary_scores.copy()
    potentials = np.exp(edge_weights.astype(unary_scores.dtype))
    n_nodes = unary_scores.shape[1]
    messages = [
        (
            _Messages(sources, targets, potential.T, n_nodes, tolerance),
            _Messages(targets, sources, potential, n_nodes, tolerance),
        )
        for potential, (sources, targets) in zip(potentials, edges)
    ]
    directions = [direction for pair in messages for direction in (pair, pair[::-1])]
    active_nodes = np.arange(n_nodes)
    while active_nodes.size:
        active_nodes = pd.unique(
            np.concatenate(
                [
                    outgoing.send(beliefs, reverse, active_nodes)
                    for outgoing, reverse in directions
                ]
            )
        )

    expected = []
    for potential, (sources, _), (forward, backward) in zip(
        potentials, edges, messages
    ):
        all_edges = np.arange(len(sources))
        left = forward.opinions(beliefs, backward, all_edges)
        right = backward.opinions(beliefs, forward, all_edges)
        expected.append(
            potential * (left / (left * (potential @ right)).sum(axis=0) @ right.T)
        )
    return _softmax(beliefs), np.array(expected)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
