"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

A token is predicted by a short sequence of branch decisions that select its class and then the word itself (see
:mod:`spendloom.llm.word_tree`). Each decision is a softmax over the sum of a few weight rows, indexed by hashing the
preceding words. Class decisions also use the previous word's class, so out-of-vocabulary words still provide signal.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from spendloom.llm.word_tree import NUM_SUFFIXES, WIDTH, BranchDecisions
from spendloom.llm.words import TokenizedTexts

# Token lags for each feature: a bigram, a trigram, and skip-bigrams with gaps of one and two tokens.
FEATURES = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, FEATURES))

END_OF_TEXT = np.uint64(0)

# Initial learning rate, and the number of training tokens per weight row after which it has decayed by half.
LEARNING_RATE = 0.04
_HALVING_TOKENS = 3

_SUFFIX_BYTES = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BATCH_SIZE = 3072
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))
_ONES = np.ones(WIDTH, np.float32)

# Clipping bounds that keep unnormalized probabilities from overflowing float32.
_MAX_LOGIT = 30
_MAX_WEIGHT = 10


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key for each lowercased word and end-of-text marker, and the token count of each text.

    The low bits of a key encode the word's suffix, so a rare word's class can be derived from its key alone.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    suffix_lengths = np.minimum(words.ends - words.starts, _SUFFIX_BYTES)
    suffix_hashes = (
        words.read(words.ends - suffix_lengths, suffix_lengths) * GOLDEN_RATIO_64
    ) >> 40
    suffix_mask = np.uint64(NUM_SUFFIXES - 1)
    keys = words.hashes() & ~suffix_mask | suffix_hashes & suffix_mask
    return (
        np.insert(keys, words.bounds[1:], END_OF_TEXT).view(np.int64),
        words.counts + 1,
    )


def lag_values(values: np.ndarray, lengths: np.ndarray, max_lag: int) -> np.ndarray:
    """Return one row of lagged values for each lag from 1 to ``max_lag``, zero-padded at the start of each text."""
    lagged = np.empty((max_lag, len(values)), np.uint32)
    starts = lengths_to_offsets(lengths)[:-1]
    for row in lagged:
        row[1:], row[starts] = values[:-1], 0
        values = row
    return lagged


def build_histories(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build each token's history for feature hashing from the upper 32 bits of the preceding tokens' keys."""
    return lag_values(keys.view(np.uint64) >> 32, lengths, CONTEXT_LENGTH)


def contexts(
    history: np.ndarray, previous_class: np.ndarray | None = None
) -> np.ndarray:
    """Return one row of context hashes per entry in :data:`FEATURES`, plus one for ``previous_class`` if given."""
    feature_inputs = [[history[lag - 1] for lag in lags] for lags in FEATURES]
    feature_inputs += [] if previous_class is None else [[previous_class]]
    hashes = np.empty((len(feature_inputs), history.shape[1]), np.uint32)
    for feature_id, (context, values) in enumerate(zip(hashes, feature_inputs), 1):
        context[:] = feature_id << 24
        for value in values:
            context += value
            context *= _HASH_MULTIPLIER
            context ^= context >> 15
    return hashes


class MaxEnt:
    """A model with ``2**bits`` rows of ``weights``, trained on ``tokens`` tokens. Untrained, it predicts the priors."""

    def __init__(self, bits: int):
        self.bits = bits
        self.weights = _allocate_aligned_rows(2**bits)
        self.tokens = 0

    def copy(self) -> "MaxEnt":
        """Copy the model into a new weight array. NumPy scatter updates are ten times slower on an unpickled array."""
        clone = MaxEnt(self.bits)
        clone.weights[:], clone.tokens = self.weights, self.tokens
        return clone

    def descend(
        self, hashes: np.ndarray, decision_groups: Iterable[BranchDecisions]
    ) -> None:
        """Run one gradient descent step per mini-batch of branch decisions, using hashes from :func:`contexts`."""
        lr = np.float32(
            LEARNING_RATE / (1 + self.tokens / (_HALVING_TOKENS * len(self.weights)))
        )
        last_writes = np.empty(
            len(self.weights), np.min_scalar_type(len(hashes) * _BATCH_SIZE)
        )
        for _, row_indices, scores, target_indices in _iter_decision_batches(
            hashes, decision_groups, self.bits
        ):
            rows = self.weights.take(row_indices, axis=0)
            logits = reduce(np.add, rows)
            scores *= np.exp(
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
            )
            deltas = np.multiply(scores, (-lr / (scores @ _ONES))[:, None], out=scores)
            deltas.ravel()[target_indices] += lr
            rows += deltas
            self._store(row_indices.ravel(), rows, deltas, lr, last_writes)
        self.tokens += hashes.shape[1]

    def _store(
        self,
        indices: np.ndarray,
        rows: np.ndarray,
        deltas: np.ndarray,
        lr: float,
        last_writes: np.ndarray,
    ) -> None:
        """Write back whole updated rows, which is much faster than an element-wise scatter-add.

        Updates are only overwritten when a row appears more than once in the batch. These lost updates are
        reapplied afterwards, damped so that their sum cannot overshoot.
        """
        self.weights.view(_ROW_DTYPE).put(indices, rows.view(_ROW_DTYPE))
        last_writes[indices] = write_ids = np.arange(
            len(indices), dtype=last_writes.dtype
        )
        last_write_ids = last_writes[indices]
        overwritten = np.flatnonzero(last_write_ids != write_ids)
        collision_ids = last_write_ids[overwritten].astype(np.intp)
        damped = deltas.take(overwritten, axis=0, mode="wrap")
        damped /= (
            1 + lr * np.bincount(collision_ids)[collision_ids].astype(np.float32)
        )[:, None]
        # A complex64 view adds two weights at once, which halves the cost of the scatter-add.
        weight_pairs = self.weights.view(np.complex64).ravel()
        row_offsets = indices[overwritten] * (WIDTH // 2)
        for column, delta_pairs in enumerate(damped.view(np.complex64).T):
            np.add.at(weight_pairs[column:], row_offsets, delta_pairs)


class Scorer:
    """Scores tokens using precomputed exponentials of the trained weights."""

    def __init__(self, weights: np.ndarray):
        self._bits = len(weights).bit_length() - 1
        self._factors = _allocate_aligned_rows(len(weights))
        self._factors[:] = weights
        np.exp(
            self._factors.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=self._factors),
            out=self._factors,
        )

    def log10_chances(
        self, hashes: np.ndarray, decision_groups: Iterable[BranchDecisions]
    ) -> np.ndarray:
        """Return the joint log10 probability of each token's branch decisions, using hashes from :func:`contexts`."""
        probs = np.ones(hashes.shape[1])
        for tokens, row_indices, scores, target_indices in _iter_decision_batches(
            hashes, decision_groups, self._bits
        ):
            for feature_indices in row_indices:
                scores *= self._factors.take(feature_indices, axis=0)
            np.multiply.at(
                probs,
                tokens,
                scores.take(target_indices).astype(float) / (scores @ _ONES),
            )
        return np.log10(probs.clip(np.finfo(float).tiny))


def weight_row_indices(
    hashes: np.ndarray, node_ids: np.ndarray, bits: int
) -> np.ndarray:
    """Hash each (context, tree node) pair to a row index in the weight table."""
    return (
        (hashes ^ node_ids.astype(np.uint32) * _HASH_MULTIPLIER) * _HASH_MULTIPLIER
        >> (32 - bits)
    ).astype(np.intp)


def _iter_decision_batches(
    hashes: np.ndarray, decision_groups: Iterable[BranchDecisions], bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's token indices, weight row indices, prior masses, and flat target indices into the priors."""
    for decisions in decision_groups:
        features = hashes if decisions.is_of_class else hashes[: len(FEATURES)]
        for start in range(0, len(decisions.tokens), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            tokens = decisions.tokens[batch]
            priors = decisions.masses.take(decisions.nodes[batch], axis=0)
            row_indices = weight_row_indices(
                features.take(tokens, axis=1), decisions.names[batch], bits
            )
            yield tokens, row_indices, priors, np.arange(
                0, priors.size, WIDTH
            ) + decisions.branches[batch]


def _allocate_aligned_rows(num_rows: int) -> np.ndarray:
    """Allocate zero-filled rows, aligned so that no row crosses a CPU cache line boundary."""
    buffer = np.full((num_rows + 1) * _ROW_DTYPE.itemsize, 0, np.uint8)
    offset = -buffer.ctypes.data % _ROW_DTYPE.itemsize
    return (
        buffer[offset : offset + num_rows * _ROW_DTYPE.itemsize]
        .view(np.float32)
        .reshape(num_rows, WIDTH)
    )
