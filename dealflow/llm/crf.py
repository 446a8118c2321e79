"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with boolean labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from dealflow.llm.training import Weights, minimize

Chain = Sequence[tuple[Sequence[str], bool]]

# Training processes all chains as one padded batch, so long chains are split into segments.
_SEGMENT_LENGTH = 64


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``features`` holds the feature weights for the true label. ``transitions[a][b]`` scores label ``b`` following ``a``.
    """

    features: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls, chains: Sequence[Chain], steps: int = 150, penalty: float = 0.1
    ) -> ChainCrf:
        """Fit the model by maximising the conditional log-likelihood of the labels, with an L2 ``penalty``."""
        feature_sets, feature_set_ids, labels, mask = _as_arrays(chains)
        feature_names = sorted(set().union(*feature_sets))
        feature_matrix = np.array(
            [
                [name in feature_set for name in feature_names]
                for feature_set in feature_sets
            ],
            np.float32,
            ndmin=2,
        )
        weights = {
            "features": np.zeros(len(feature_names), np.float32),
            "transitions": np.zeros((2, 2)),
        }
        observed_transitions = np.bincount(
            (2 * labels[:-1] + labels[1:])[mask[1:]], minlength=4
        ).reshape(2, 2)

        def compute_gradients() -> Weights:
            scores = np.zeros(mask.shape)
            scores[mask] = (feature_matrix @ weights["features"])[feature_set_ids]
            probabilities, expected_transitions = marginals(
                scores, weights["transitions"], mask
            )
            errors = np.bincount(
                feature_set_ids, (probabilities - labels)[mask], len(feature_matrix)
            ).astype(np.float32)
            return {
                "features": errors @ feature_matrix + penalty * weights["features"],
                "transitions": expected_transitions
                - observed_transitions
                + penalty * weights["transitions"],
            }

        minimize(weights, compute_gradients, steps, rate=0.3)
        return cls(
            dict(zip(feature_names, weights["features"].tolist())),
            weights["transitions"].tolist(),
        )

    def decode(self, chain: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely labels using Viterbi. Unknown features have zero weight and ties resolve to false."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions
        )
        scores = [
            sum(map(self.features.get, features, repeat(0.0))) for features in chain
        ]
        if not scores:
            return []
        false_score = 0.0
        true_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_false = false_score + false_to_false, true_score + true_to_false
            to_true = false_score + false_to_true, true_score + true_to_true
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + score
        labels = [true_score > false_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on scores shaped (position, chain), where ``mask`` is false past the end of a chain.

    Returns the marginal probability of the true label at each position, and the expected count of each transition.
    """
    emissions = _normalise(
        np.stack([np.ones_like(scores), np.exp(scores.clip(-50, 50))], axis=2)
    )
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for position in range(1, len(scores)):
        forward[position] = _normalise(
            forward[position - 1] @ transition_potentials * emissions[position]
        )
    for position in range(len(scores) - 1, 0, -1):
        backward_message = _normalise(
            (emissions[position] * backward[position]) @ transition_potentials.T
        )
        backward[position - 1] = np.where(mask[position, :, None], backward_message, 1)
    prefix_scores = forward[:-1][mask[1:]]
    suffix_scores = (emissions * backward)[1:][mask[1:]]
    prefix_scores = prefix_scores / np.sum(
        prefix_scores @ transition_potentials * suffix_scores, axis=1, keepdims=True
    )
    return (
        _normalise(forward * backward)[..., 1],
        prefix_scores.T @ suffix_scores * transition_potentials,
    )


def _normalise(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])


def _as_arrays(
    chains: Sequence[Chain],
) -> tuple[list[frozenset[str]], np.ndarray, np.ndarray, np.ndarray]:
    """Split chains into segments and encode them as padded arrays.

    Returns the distinct feature sets, the feature set index of each non-padding position, and the labels and
    non-padding mask, both shaped (position, segment).
    """
    segments = [
        chain[start : start + _SEGMENT_LENGTH]
        for chain in chains
        for start in range(0, len(chain), _SEGMENT_LENGTH)
    ]
    mask = np.arange(_SEGMENT_LENGTH)[:, None] < np.array(
        [len(segment) for segment in segments], int
    )
    feature_set_to_id = {}
    feature_set_ids = []
    labels = np.zeros(mask.shape, int)
    for position, segment in np.argwhere(mask).tolist():
        features, labels[position, segment] = segments[segment][position]
        feature_set_ids.append(
            feature_set_to_id.setdefault(frozenset(features), len(feature_set_to_id))
        )
    return list(feature_set_to_id), np.array(feature_set_ids, int), labels, mask
