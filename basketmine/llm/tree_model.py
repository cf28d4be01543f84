"""A tree-structured conditional random field with exact marginals by sum-product message passing.

Each node has a potential per state, computed from its features, and each edge has a potential per
(parent state, child state) pair. Trees are processed in batches, one depth level at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from basketmine.llm.optimiser import Adam


class Trees(NamedTuple):
    """A batch of trees: node ``parents``, parent edge ``kinds``, and nodes grouped by depth into
    ``levels``, roots first. Node ``owners[i]`` has feature ``features[i]``."""

    parents: np.ndarray
    kinds: np.ndarray
    levels: list[np.ndarray]
    owners: np.ndarray
    features: np.ndarray


def group_nodes_by_depth(parents: np.ndarray) -> list[np.ndarray]:
    """Group node indices by depth. Parents must precede their children; roots have parent -1."""
    depths = []
    for parent in parents.tolist():
        depths.append(depths[parent] + 1 if parent >= 0 else 0)
    return np.split(
        np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
    )


class TreeModel:
    """A CRF with log-potentials per (feature, state) and (edge kind, parent state, child state)."""

    def __init__(self, n_features: int, n_kinds: int, n_states: int):
        self.node_weights = np.zeros((n_features, n_states))
        self.edge_weights = np.zeros((n_kinds, n_states, n_states))

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and expected edge counts per kind and state pair."""
        weights = self.node_weights[trees.features]
        inside = _sum_by_group(trees.owners, weights, len(trees.parents))
        potentials = np.exp(self.edge_weights)
        messages = np.ones_like(inside)
        # Upward pass: each message is the likelihood of a node's subtree given each parent state.
        for nodes in trees.levels[:0:-1]:
            belief = _softmax(inside[nodes])
            messages[nodes] = np.einsum(
                "npc,nc->np", potentials[trees.kinds[nodes]], belief
            )
            np.add.at(inside, trees.parents[nodes], np.log(messages[nodes]))
        # Downward pass: propagate the parent's belief, dividing out the child's own upward message.
        beliefs = _softmax(inside)
        edge_counts = np.zeros_like(self.edge_weights)
        for nodes in trees.levels[1:]:
            outside = beliefs[trees.parents[nodes]] / messages[nodes]
            joint = (
                outside[:, :, None]
                * potentials[trees.kinds[nodes]]
                * beliefs[nodes, None, :]
            )
            beliefs[nodes] = joint.sum(axis=1)
            edge_counts += np.tensordot(
                np.eye(len(edge_counts))[:, trees.kinds[nodes]], joint, 1
            )
        return beliefs, edge_counts

    def gradients(self, trees: Trees, states: np.ndarray) -> list[np.ndarray]:
        """Return negative log-likelihood gradients: expected minus observed ``states`` counts."""
        node_grad, edge_grad = self.marginals(trees)
        node_grad[np.arange(len(states)), states] -= 1
        child = np.flatnonzero(trees.parents >= 0)
        np.subtract.at(
            edge_grad,
            (trees.kinds[child], states[trees.parents[child]], states[child]),
            1,
        )
        return [
            _sum_by_group(
                trees.features, node_grad[trees.owners], len(self.node_weights)
            ),
            edge_grad,
        ]

    def fit(
        self,
        batches: Sequence[tuple[Trees, np.ndarray]],
        steps: int = 400,
        l2_penalty: float = 0.01,
    ) -> "TreeModel":
        """Maximise the likelihood of the batches' labelled states with L2 regularisation."""
        weights = [self.node_weights, self.edge_weights]
        optimiser = Adam(weights)
        for step in range(steps if batches else 0):
            gradients = self.gradients(*batches[step % len(batches)])
            penalised = [
                grad + l2_penalty * weight for grad, weight in zip(gradients, weights)
            ]
            optimiser.step(penalised, 0.2 * (1 - step / steps))
        return self


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
