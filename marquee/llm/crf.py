"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

EDGE_KINDS = 2


class Chain(NamedTuple):
    """An input sequence, with the feature names and incoming edge type of each position."""

    features: list[list[str]]
    edges: list[int]


class Crf(NamedTuple):
    """``weights`` score label 1 relative to label 0; ``transitions[edge][previous][label]`` scores adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[int]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        scores = [
            sum(self.weights.get(name, 0.0) for name in names)
            for names in chain.features
        ]
        if not scores:
            return []
        best, backpointers = (0.0, scores[0]), []
        for score, edge in zip(scores[1:], chain.edges[1:]):
            from_0, from_1 = self.transitions[edge]
            into_0 = (best[0] + from_0[0], best[1] + from_1[0])
            into_1 = (best[0] + from_0[1], best[1] + from_1[1])
            backpointers.append(
                (int(into_0[1] > into_0[0]), int(into_1[1] > into_1[0]))
            )
            best = (max(into_0), max(into_1) + score)
        labels = [int(best[1] > best[0])]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    penalty: float = 1.0,
    steps: int = 120,
) -> Crf:
    """Fit a CRF with Adam, maximising the conditional log likelihood of ``labels`` with an L2 ``penalty``."""
    features = [names for chain in chains for names in chain.features]
    feature_ids = {
        name: i
        for i, name in enumerate(sorted({name for names in features for name in names}))
    }
    active_features = np.array(
        [feature_ids[name] for names in features for name in names], int
    )
    feature_positions = np.repeat(
        np.arange(len(features)), [len(names) for names in features]
    )
    edges = np.array([edge for chain in chains for edge in chain.edges], int)
    targets = np.array(
        [label for chain_labels in labels for label in chain_labels], int
    )
    timesteps = np.array([t for chain in chains for t in range(len(chain.edges))], int)
    timestep_indices = np.split(
        np.argsort(timesteps, kind="stable"), np.cumsum(np.bincount(timesteps))[:-1]
    )[1:]
    non_initial = np.flatnonzero(timesteps)
    observed_pairs = np.zeros((EDGE_KINDS, 2, 2))
    np.add.at(
        observed_pairs,
        (edges[non_initial], targets[non_initial - 1], targets[non_initial]),
        1,
    )

    params = np.zeros(len(feature_ids) + observed_pairs.size)
    weights = params[: len(feature_ids)]
    transitions = params[len(feature_ids) :].reshape(observed_pairs.shape)
    mean = np.zeros_like(params)
    variance = np.zeros_like(params)
    for step in range(1, steps + 1):
        scores = np.bincount(feature_positions, weights[active_features], len(features))
        marginals, pair_marginals = _compute_marginals(
            scores, np.exp(transitions)[edges], timestep_indices, non_initial
        )
        expected_pairs = np.array(
            [
                pair_marginals[edges[non_initial] == kind].sum(axis=0)
                for kind in range(EDGE_KINDS)
            ]
        )
        weight_gradient = np.bincount(
            active_features, (targets - marginals)[feature_positions], len(feature_ids)
        )
        gradient = (
            np.append(weight_gradient, observed_pairs - expected_pairs)
            - penalty * params
        )
        mean = 0.8 * mean + 0.2 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        params += 0.2 * (1 - step / (steps + 1)) * mean / (np.sqrt(variance) + 1e-9)
    return Crf(dict(zip(feature_ids, weights.tolist())), transitions.tolist())


def _compute_marginals(
    scores: np.ndarray,
    potentials: np.ndarray,
    timestep_indices: Sequence[np.ndarray],
    non_initial: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over all chains at once and return the label-1 and pairwise marginals.

    ``timestep_indices`` groups positions by timestep, starting from the second position of each chain.
    """
    likelihood = _normalise_rows(
        np.column_stack([np.ones(len(scores)), np.exp(scores)])
    )
    forward = likelihood.copy()
    backward = likelihood.copy()
    for idx in timestep_indices:
        forward[idx] = _normalise_rows(
            np.einsum("ni,nij->nj", forward[idx - 1], potentials[idx]) * likelihood[idx]
        )
    for idx in reversed(timestep_indices):
        backward[idx - 1] = _normalise_rows(
            np.einsum("nij,nj->ni", potentials[idx], backward[idx])
            * likelihood[idx - 1]
        )
    pairs = (
        forward[non_initial - 1, :, None]
        * potentials[non_initial]
        * backward[non_initial, None, :]
    )
    return _normalise_rows(forward * backward / likelihood)[:, 1], pairs / pairs.sum(
        axis=(1, 2), keepdims=True
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows[:, :1] + rows[:, 1:])
