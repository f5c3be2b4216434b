"""Blended-spectrum presence kernel for text (Ionescu, Popescu and Cahill, 2014).

The kernel of two passages is the number of distinct character n-grams of length one to four that they share,
normalized so that self-similarity is 1. N-grams are feature-hashed into a binary presence matrix, so the
kernel values for many passages can be computed with a single matrix product.
"""

import unicodedata
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS

# Presence features saturate on long texts, so those are split into several passages.
PASSAGE_CHARS = 4096

_PASSAGES_PER_BATCH = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING = " " * (MAX_NGRAM_LENGTH - 1)

# Maximum text length that still fits in one passage after padding.
SINGLE_PASSAGE_CHARS = PASSAGE_CHARS - 2 * len(_PADDING)


class Passages:
    """A batch of normalized texts, each split into one or more evenly sized passages.

    Texts are lowercased, and all characters other than letters and marks are replaced with spaces.
    ``text_of`` holds each passage's source text index, and ``letters`` holds its letter count.
    """

    def __init__(self, texts: pa.Array):
        padded = [_PADDING + text + _PADDING for text in texts.to_pylist()]
        self._codes, is_letter = _normalize_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        lengths = np.array([len(text) for text in padded])
        passage_counts = -(-lengths // PASSAGE_CHARS)
        self.text_of = lengths_to_segment_ids(passage_counts)
        starts = (
            lengths_to_offsets(lengths)[self.text_of]
            + concat_ranges(0, passage_counts)
            * lengths[self.text_of]
            // passage_counts[self.text_of]
        )
        self._bounds = np.append(starts, len(self._codes))
        self.letters = np.add.reduceat(is_letter, starts, dtype=np.int32)

    def vectors(self) -> np.ndarray:
        """Return one L2-normalized row per passage. The dot product of two rows is their kernel value."""
        vectors = np.empty((len(self.text_of), NUM_FEATURES), np.float32)
        for start, presence in zip(count(0, _PASSAGES_PER_BATCH), self._presence()):
            vectors[start : start + _PASSAGES_PER_BATCH] = presence / _lengths(presence)
        return vectors

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply :meth:`vectors` by ``matrix``, one batch of passages at a time."""
        return np.vstack(
            [presence @ matrix / _lengths(presence) for presence in self._presence()]
        )

    def _presence(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.text_of), _PASSAGES_PER_BATCH):
            bounds = self._bounds[start : start + _PASSAGES_PER_BATCH + 1]
            left_context = self._codes.take(
                range(bounds[0] - len(_PADDING), bounds[0]), mode="clip"
            )
            code_points = np.concatenate(
                [left_context, self._codes[bounds[0] : bounds[-1]]]
            )
            row_offsets = lengths_to_segment_ids(np.diff(bounds)) * NUM_FEATURES
            presence = np.zeros((len(bounds) - 1, NUM_FEATURES), np.float32)
            ngram_hashes = np.zeros(len(row_offsets), np.uint32)
            for lag in range(MAX_NGRAM_LENGTH):
                ngram_hashes += code_points[
                    len(_PADDING) - lag : len(code_points) - lag
                ]
                ngram_hashes *= _HASH_MULTIPLIER
                presence.ravel()[
                    row_offsets + (ngram_hashes >> (32 - FEATURE_BITS))
                ] = 1
            yield presence


def _lengths(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(presence @ np.ones((NUM_FEATURES, 1), np.float32))


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and a boolean mask marking the letters."""
    code_points = code_points.astype(np.intp)
    occurrences = np.bincount(code_points)
    normalized = np.full(len(occurrences), ord(" "), np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalized[code_points], is_letter[code_points]
