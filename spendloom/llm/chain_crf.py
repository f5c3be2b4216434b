"""A linear-chain conditional random field with binary labels and hashed features (Lafferty et al., 2001).

A *chain* is a sequence of positions, each with its feature names and the *edge type* connecting it to the
previous position. Features score label 1 relative to label 0, and each edge type has its own transition scores.
"""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from spendloom.llm.arrays import lengths_to_segment_ids

FEATURE_SLOTS = 2**16


def feature_slots(names: Iterable[str]) -> list[int]:
    """Hash feature names to sorted indices into the weight vector."""
    return sorted(zlib.crc32(name.encode()) % FEATURE_SLOTS for name in names)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF model with one weight per feature slot and ``transitions[edge type, previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(
        self, features: Sequence[list[int]], edge_types: Sequence[int]
    ) -> list[int]:
        """Return the most likely label sequence for a chain. Ties resolve to 0."""
        transitions = self.transitions.tolist()
        scores, backpointers = (0.0, -np.inf), []
        for slots, edge_type in zip(features, edge_types):
            from_0, from_1 = transitions[edge_type]
            candidates = [
                (scores[0] + from_0[label], scores[1] + from_1[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [int(path_scores[1] > path_scores[0]) for path_scores in candidates]
            )
            scores = max(candidates[0]), max(candidates[1]) + sum(
                map(self.weights.item, slots)
            )
        labels = [int(scores[1] > scores[0])]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


class LabelledChains:
    """Training chains of ``(feature slots, edge type, label)``, padded to equal length for batch processing.

    Every chain has an implicit start label of 0 before its first position.
    """

    def __init__(self, chains: Sequence[Sequence[tuple[list[int], int, int]]]):
        features, edge_types, labels = zip(
            *(position for chain in chains for position in chain)
        )
        lengths = np.array([len(chain) for chain in chains])
        self._present = np.arange(lengths.max()) < lengths[:, None]
        self._slots = np.concatenate(features).astype(np.int64)
        self._position_of = lengths_to_segment_ids([len(slots) for slots in features])
        self._joints, self._labels = self._side_by_side(
            np.array(edge_types)
        ), self._side_by_side(np.array(labels, int))

    def fit(
        self,
        n_edge_types: int,
        *,
        steps: int = 120,
        lr: float = 0.15,
        l2_penalty: float = 1.0
    ) -> ChainCrf:
        """Fit a model by maximising the L2-regularized log-likelihood with Adam."""
        parameters = np.zeros(FEATURE_SLOTS + 4 * n_edge_types)
        model = ChainCrf(
            parameters[:FEATURE_SLOTS], parameters[FEATURE_SLOTS:].reshape(-1, 2, 2)
        )
        moment1 = moment2 = 0
        for step in range(1, steps + 1):
            gradient = (
                np.concatenate([part.ravel() for part in self.gradient(model)])
                - l2_penalty * parameters
            )
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            bias_correction = 1 - 0.9**step
            parameters += (
                lr
                * (1 - step / steps)
                * moment1
                / bias_correction
                / (np.sqrt(moment2 / bias_correction) + 1e-8)
            )
        return model

    def gradient(self, model: ChainCrf) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient (observed minus expected counts) with the forward-backward algorithm."""
        scores = self._side_by_side(
            np.bincount(
                self._position_of, model.weights[self._slots], self._present.sum()
            )
        )
        factors = np.exp(
            model.transitions[self._joints] + scores[..., None, None] * [0, 1]
        )
        factors[~self._present] = 1
        n_chains, max_length = scores.shape
        forward = np.zeros((n_chains, max_length, 2))
        backward = np.ones((n_chains, max_length, 2))
        forward[:, 0, 0] = 1
        for position in range(1, max_length):
            alpha = np.einsum(
                "ci,cij->cj", forward[:, position - 1], factors[:, position - 1]
            )
            forward[:, position] = alpha / alpha.sum(axis=1, keepdims=True)
            beta = np.einsum(
                "cij,cj->ci", factors[:, -position], backward[:, -position]
            )
            backward[:, -position - 1] = beta / beta.sum(axis=1, keepdims=True)
        expected = (forward[..., None] * factors * backward[..., None, :])[
            self._present
        ]
        residuals = -expected / expected.sum(axis=(1, 2), keepdims=True)
        prev_labels = np.pad(self._labels, [(0, 0), (1, 0)])[:, :-1]
        residuals[
            np.arange(len(residuals)),
            prev_labels[self._present],
            self._labels[self._present],
        ] += 1

        transition_grad = np.zeros_like(model.transitions)
        np.add.at(transition_grad, self._joints[self._present], residuals)
        return (
            np.bincount(
                self._slots,
                residuals[:, :, 1].sum(axis=1)[self._position_of],
                FEATURE_SLOTS,
            ),
            transition_grad,
        )

    def _side_by_side(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self._present.shape, values.dtype)
        padded[self._present] = values
        return padded
