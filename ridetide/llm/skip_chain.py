"""A pairwise conditional random field with loopy belief propagation, for use inside tasks.

With one kind of edge between neighbouring tokens and another between distant mentions of the same token, this
is the skip-chain CRF of Sutton and McCallum (2004).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

MAX_SWEEPS = 100
TOLERANCE = 0.01


@dataclass(frozen=True)
class Graph:
    """Nodes with a row of feature keys each, and per kind of edge its ``(earlier, later)`` nodes.

    Within one kind, a node is the earlier end of at most one edge and the later end of at most one.
    """

    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]


@dataclass(frozen=True)
class SkipChainCrf:
    """Log-potentials: one row per feature key and label, and per kind of edge one for each pair of labels."""

    keys: pd.Index
    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """The probability of each label (rows) at each node (columns). Unknown features weigh nothing."""
        rows = self.keys.get_indexer(graph.features.ravel()).reshape(
            graph.features.shape
        )
        beliefs, _ = propagate_beliefs(
            _unary_scores(self.unary, rows), graph.edges, self.pairwise
        )
        return _softmax(beliefs)


def propagate_beliefs(
    evidence: np.ndarray, edges: tuple, pairwise: np.ndarray, sweeps: int = MAX_SWEEPS
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum-product message passing. Returns log-beliefs and, per kind of edge, the messages forward and backward.

    A sweep renews only the messages of nodes whose belief has just moved, and the last one finds none.
    """
    beliefs = evidence.copy()
    messages = [
        np.zeros((2, len(evidence), len(earlier)), evidence.dtype)
        for earlier, _ in edges
    ]
    moved = np.ones(evidence.shape[1], bool)
    for _ in range(sweeps):
        stale, moved = moved, np.zeros_like(moved)
        for ends, sent, potential in zip(edges, messages, np.exp(pairwise)):
            for way, transfer in enumerate((potential.T, potential)):
                active = np.flatnonzero(stale[ends[way]])
                senders = ends[way][active]
                receivers = ends[1 - way][active]
                fresh = np.log(
                    transfer @ _softmax(beliefs[:, senders] - sent[1 - way][:, active])
                )
                fresh -= fresh.max(axis=0)
                change = fresh - sent[way][:, active]
                sent[way][:, active] = fresh
                beliefs[:, receivers] += change
                moved[receivers[np.abs(change).max(axis=0) > TOLERANCE]] = True
        if not moved.any():
            break
    return beliefs, messages


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    keys: pd.Index,
    steps: int = 60,
    penalty: float = 0.1,
) -> SkipChainCrf:
    """Maximise the penalised conditional likelihood with Adam, taking expected counts from loopy beliefs."""
    rows = keys.get_indexer(graph.features.ravel()).reshape(graph.features.shape)
    truth = np.eye(n_labels, dtype=np.float32)[:, labels]
    weights = np.zeros((len(keys) + len(graph.edges) * n_labels, n_labels), np.float32)
    unary = weights[: len(keys)]
    pairwise = weights[len(keys) :].reshape(-1, n_labels, n_labels)
    mean, square = np.zeros((2, *weights.shape))

    for step in range(1, steps + 1):
        beliefs, messages = propagate_beliefs(
            _unary_scores(unary, rows), graph.edges, pairwise, sweeps=6
        )
        errors = np.repeat(truth - _softmax(beliefs), rows.shape[1], axis=1)
        slopes = [
            np.column_stack(
                [
                    np.bincount(rows.ravel() + 1, error, len(keys) + 1)[1:]
                    for error in errors
                ]
            )
        ]
        for (earlier, later), (forward, backward), potential in zip(
            graph.edges, messages, np.exp(pairwise)
        ):
            a = _softmax(beliefs[:, earlier] - backward)
            b = _softmax(beliefs[:, later] - forward)
            expected = potential * ((a / (a * (potential @ b)).sum(axis=0)) @ b.T)
            slopes.append(truth[:, earlier] @ truth[:, later].T - expected)

        slope = np.concatenate(slopes) - penalty * weights
        mean = 0.8 * mean + 0.2 * slope
        square = 0.9 * square + 0.1 * slope**2
        rate = 0.4 * (1 - step / (steps + 1))
        weights += (
            rate * mean / (1 - 0.8**step) / (np.sqrt(square / (1 - 0.9**step)) + 0.01)
        )
    return SkipChainCrf(keys, unary, pairwise)


def _unary_scores(unary: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each node's summed feature weights. Row -1, an unknown feature, finds the zeros at the end."""
    padded = np.vstack([unary, np.zeros((1, unary.shape[1]), unary.dtype)])
    return np.ascontiguousarray(sum(padded.take(column, axis=0) for column in rows.T).T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
