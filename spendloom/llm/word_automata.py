"""A minimal finite-state word acceptor, composed with a one-edit transducer and then with itself.

The transducer copies characters in its first state, applies one edit on the transition to its second state, and then
resumes copying. It only substitutes a character with a higher code point or deletes the last character in a run of
equal characters. All other edits are symmetric to these, so the composition accepts each pair of words at edit
distance 1 exactly once.

States and arcs are stored as arrays, and operations are vectorised over all states of the same depth or height.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from spendloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

_LETTER_BITS = 21
_NO_LETTER = -1
_EDIT_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Acceptor:
    """A deterministic, acyclic acceptor for several word lists, each with its own ``initial`` state.

    The outgoing arcs of state ``s`` run from ``arc_bounds[s]`` to ``arc_bounds[s + 1]``, sorted by ``letters``. A
    word's index is its list's ``first_word`` plus the index offsets (``skips``) of the arcs on its path (Lucchesi and
    Kowaltowski, 1993), so paths identify words uniquely even when they share states.
    """

    initial: np.ndarray
    first_word: np.ndarray
    is_final: np.ndarray
    arc_bounds: np.ndarray
    letters: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def of_words(cls, list_ids: np.ndarray, words: list[str]) -> "Acceptor":
        """Build a trie from distinct words, which must be sorted by list ID and then by code point."""
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths_to_offsets(lengths)
        active = np.arange(len(words))
        is_new_state = np.diff(list_ids, prepend=-1) != 0
        states = np.cumsum(is_new_state) - 1
        first_words = [active[is_new_state]]
        final_states = []
        arcs = []
        num_states = len(first_words[0])
        depth = 0
        while len(active):
            has_next = lengths[active] > depth
            final_states.append(states[~has_next])
            active = active[has_next]
            transitions = (
                states[has_next] << _LETTER_BITS | code_points[starts[active] + depth]
            )
            is_new_state = np.diff(transitions, prepend=-1) != 0
            arcs.append(transitions[is_new_state])
            first_words.append(active[is_new_state])
            states = num_states + np.cumsum(is_new_state) - 1
            num_states = num_states + len(arcs[-1])
            depth = depth + 1
        sources, letters = np.divmod(np.concatenate(arcs), 2**_LETTER_BITS)
        first_word = np.concatenate(first_words)
        num_roots = len(first_words[0])
        return cls(
            initial=np.arange(num_roots),
            first_word=first_words[0],
            is_final=np.bincount(np.concatenate(final_states), minlength=num_states)
            > 0,
            arc_bounds=lengths_to_offsets(np.bincount(sources, minlength=num_states)),
            letters=letters,
            targets=np.arange(num_roots, num_states),
            skips=first_word[num_roots:] - first_word[sources],
        )

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs as two parallel arrays: source positions in ``states`` and arc indices."""
        degrees = self.arc_bounds[states + 1] - self.arc_bounds[states]
        return lengths_to_segment_ids(degrees), concat_ranges(
            self.arc_bounds[states], degrees
        )

    def minimised(self) -> "Acceptor":
        """Return the minimal equivalent acceptor by merging equivalent states of equal height (Revuz, 1992)."""
        heights = self._heights()
        by_height = np.argsort(heights, kind="stable")
        representatives = np.arange(len(heights))
        for start, stop in pairwise(lengths_to_offsets(np.bincount(heights))):
            states = by_height[start:stop]
            positions, arcs = self.arcs_of(states)
            transitions = (
                representatives[self.targets[arcs]] << _LETTER_BITS | self.letters[arcs]
            )
            signatures = (
                2
                * _assign_sequence_ids(
                    transitions, np.bincount(positions, minlength=len(states))
                )
                + self.is_final[states]
            )
            _, first_indices, class_ids = np.unique(
                signatures, return_index=True, return_inverse=True
            )
            representatives[states] = states[first_indices][class_ids]
        is_representative = representatives == np.arange(len(heights))
        new_state_ids = (np.cumsum(is_representative) - 1)[representatives]
        _, arcs = self.arcs_of(np.flatnonzero(is_representative))
        return Acceptor(
            initial=new_state_ids[self.initial],
            first_word=self.first_word,
            is_final=self.is_final[is_representative],
            arc_bounds=lengths_to_offsets(np.diff(self.arc_bounds)[is_representative]),
            letters=self.letters[arcs],
            targets=new_state_ids[self.targets[arcs]],
            skips=self.skips[arcs],
        )

    def _heights(self) -> np.ndarray:
        """Return the length of the longest path from each state."""
        levels, states = [], self.initial
        while len(states):
            positions, arcs = self.arcs_of(states)
            levels.append((states[positions], states := self.targets[arcs]))
        heights = np.zeros(len(self.is_final), np.int64)
        for sources, targets in reversed(levels):
            np.maximum.at(heights, sources, heights[targets] + 1)
        return heights


class _Paths(NamedTuple):
    """Composition paths after an edit at ``origin``, with both acceptors' states and accumulated word index offsets."""

    origin: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    upper_skips: np.ndarray
    lower_skips: np.ndarray

    def take(self, indices: np.ndarray) -> "_Paths":
        return _Paths(*(values[indices] for values in self))


class OneEditComposition:
    """Lazy composition of an acceptor, a one-edit transducer and the same acceptor, visiting only reachable states.

    Both acceptors are in the same state until the edit. Suffixes are matched once per state, regardless of how many
    prefixes lead to it, which is why minimising the acceptor saves work.
    """

    def __init__(self, acceptor: Acceptor):
        self._acceptor = acceptor
        self._sources = lengths_to_segment_ids(np.diff(acceptor.arc_bounds))
        self._arcs = pd.Index(self._sources << _LETTER_BITS | acceptor.letters)

    def accepted_pairs(
        self, edit_windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word index pairs, where the first word is at least as long as the second.

        For initial state ``i``, only pairs that differ within the first ``edit_windows[i]`` characters are included.
        """
        states, first_words = self._beginnings(edit_windows)
        first_words = first_words[np.argsort(states, kind="stable")]
        prefix_counts = np.bincount(states, minlength=len(self._acceptor.is_final))
        offsets = lengths_to_offsets(prefix_counts)
        for paths, forbidden_letters in self._edits(
            np.flatnonzero(prefix_counts[self._sources])
        ):
            for accepted in self._endings(paths, forbidden_letters):
                repeats = prefix_counts[accepted.origin]
                base_ids = first_words[concat_ranges(offsets[accepted.origin], repeats)]
                yield base_ids + accepted.upper_skips.repeat(
                    repeats
                ), base_ids + accepted.lower_skips.repeat(repeats)

    def _beginnings(self, edit_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and first word index of every unedited prefix that can still be followed by an edit."""
        acceptor, reached = self._acceptor, []
        states, first_words, remaining = (
            acceptor.initial,
            acceptor.first_word,
            edit_windows,
        )
        while len(states):
            states, first_words, remaining = (
                values[remaining > 0] for values in (states, first_words, remaining)
            )
            reached.append((states, first_words))
            positions, arcs = acceptor.arcs_of(states)
            states, first_words = (
                acceptor.targets[arcs],
                first_words[positions] + acceptor.skips[arcs],
            )
            remaining = remaining[positions] - 1
        return tuple(map(np.concatenate, zip(*reached)))

    def _edits(self, arcs: np.ndarray) -> Iterator[tuple[_Paths, np.ndarray]]:
        """Yield batches of deletion and substitution paths for ``arcs``, with each path's forbidden next letter."""
        acceptor = self._acceptor
        targets, skips = acceptor.targets, acceptor.skips
        substitution_counts = acceptor.arc_bounds[self._sources[arcs] + 1] - arcs - 1
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(substitution_counts + 1) // _EDIT_BATCH_SIZE)
            )
            + 1
        )
        for batch, counts in zip(
            np.split(arcs, split_points), np.split(substitution_counts, split_points)
        ):
            origin = self._sources[batch]
            yield _Paths(
                origin, targets[batch], origin, skips[batch], np.zeros_like(batch)
            ), acceptor.letters[batch]
            old = batch.repeat(counts)
            new = concat_ranges(batch + 1, counts)
            substitutions = _Paths(
                self._sources[old], targets[old], targets[new], skips[old], skips[new]
            )
            yield substitutions, np.full(len(old), _NO_LETTER)

    def _endings(
        self, paths: _Paths, forbidden_letters: np.ndarray
    ) -> Iterator[_Paths]:
        """Extend the paths along matching suffixes, yielding those where both acceptors reach a final state."""
        acceptor = self._acceptor
        while len(paths.origin):
            if len(
                accepted := np.flatnonzero(
                    acceptor.is_final[paths.upper] & acceptor.is_final[paths.lower]
                )
            ):
                yield paths.take(accepted)
            positions, upper_arcs = acceptor.arcs_of(paths.upper)
            lower_arcs = self._arcs.get_indexer(
                paths.lower[positions] << _LETTER_BITS | acceptor.letters[upper_arcs]
            )
            matches = np.flatnonzero(
                (lower_arcs >= 0)
                & (acceptor.letters[upper_arcs] != forbidden_letters[positions])
            )
            paths = paths.take(positions[matches])
            upper_arcs = upper_arcs[matches]
            lower_arcs = lower_arcs[matches]
            paths = _Paths(
                paths.origin,
                acceptor.targets[upper_arcs],
                acceptor.targets[lower_arcs],
                paths.upper_skips + acceptor.skips[upper_arcs],
                paths.lower_skips + acceptor.skips[lower_arcs],
            )
            forbidden_letters = np.full(len(upper_arcs), _NO_LETTER)


def _assign_sequence_ids(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split ``values`` into sequences of the given lengths and assign each an ID shared only by equal sequences."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
