"""A conditional random field with one binary state per node of a forest.

A node in state 1 ("on") contributes its unary score, plus a pairwise coupling if its parent is also
on. Sum-product belief propagation is exact on trees and takes one upward and one downward pass,
each vectorized over all nodes at the same depth.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tailrace.llm.logistic import sigmoid

_LBFGS_HISTORY_SIZE = 12


class Beliefs(NamedTuple):
    """Marginals P(node on) and P(node and parent on), and the log partition function."""

    on: np.ndarray
    both_on: np.ndarray
    log_partition: float


class Trees:
    """The topology of a forest; roots have parent -1 and depth 0."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent = parent
        order = np.argsort(depth, kind="stable")
        self._roots, *self._levels = np.split(
            order, np.flatnonzero(np.diff(depth[order])) + 1
        )

    def sum_product(self, scores: np.ndarray, couplings: np.ndarray) -> Beliefs:
        """Compute the exact marginals. Messages are log odds of the parent's state."""
        log_odds = scores.astype(np.float64)
        log_partition = 0.0
        for nodes in reversed(self._levels):
            message_off = np.logaddexp(0, log_odds[nodes])
            message_on = np.logaddexp(0, log_odds[nodes] + couplings[nodes])
            np.add.at(log_odds, self.parent[nodes], message_on - message_off)
            log_partition += message_off.sum()
        log_partition += np.logaddexp(0, log_odds[self._roots]).sum()

        node_probs = sigmoid(log_odds)
        edge_probs = np.zeros(len(log_odds))
        for nodes in self._levels:
            parent_probs = node_probs[self.parent[nodes]]
            edge_probs[nodes] = parent_probs * sigmoid(
                log_odds[nodes] + couplings[nodes]
            )
            node_probs[nodes] = (
                edge_probs[nodes] + (1 - parent_probs) * node_probs[nodes]
            )
        return Beliefs(node_probs, edge_probs, log_partition)


class TreeModel(NamedTuple):
    """CRF parameters: one weight per node feature and one parent coupling per node type."""

    weights: np.ndarray
    couplings: np.ndarray

    def beliefs(
        self, trees: Trees, features: np.ndarray, node_types: np.ndarray
    ) -> Beliefs:
        """Run inference on a forest."""
        scores = features @ self.weights.astype(features.dtype)
        return trees.sum_product(scores, self.couplings[node_types])


def fit_tree_model(
    trees: Trees,
    features: np.ndarray,
    node_types: np.ndarray,
    labels: np.ndarray,
    n_types: int,
    l2_penalty: float = 0.3,
    n_iterations: int = 80,
) -> TreeModel:
    """Maximize the L2-regularized conditional log-likelihood of the labelled forest."""
    edge_labels = labels & labels[trees.parent] & (trees.parent >= 0)

    def compute_sufficient_stats(
        node_values: np.ndarray, edge_values: np.ndarray
    ) -> np.ndarray:
        feature_sums = node_values.astype(features.dtype) @ features
        return np.concatenate(
            [feature_sums, np.bincount(node_types, edge_values, n_types)]
        )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ params[:-n_types].astype(features.dtype)
        couplings = params[-n_types:][node_types]
        node_probs, edge_probs, log_partition = trees.sum_product(scores, couplings)
        gold_score = scores[labels].sum(dtype=np.float64) + couplings[edge_labels].sum()
        grad = compute_sufficient_stats(node_probs - labels, edge_probs - edge_labels)
        return (
            log_partition - gold_score + l2_penalty * params @ params / 2,
            grad + l2_penalty * params,
        )

    best_params = _minimize(
        compute_loss_and_grad, np.zeros(features.shape[1] + n_types), n_iterations
    )
    return TreeModel(best_params[:-n_types], best_params[-n_types:])


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    n_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex loss."""
    loss, grad = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(n_iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(grad), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        for _ in range(12):
            new_loss, new_grad = loss_fn(params + direction)
            if (
                new_loss < loss + 1e-4 * grad @ direction
                and direction @ (new_grad - grad) > 0
            ):
                break
            direction /= 2
        else:
            break
        history.append((direction, new_grad - grad))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
