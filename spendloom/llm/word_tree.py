"""A hierarchical vocabulary tree with one leaf per word, partitioned so that no task holds the whole tree.

A top-level Huffman tree selects a word's *class*: each frequent word has its own class, and the others are grouped by
suffix. Each class has a Huffman tree of its common words, plus one leaf for all rare words. Below that leaf, some bits
of a rare word's key select its *rare class*, which has its own Huffman tree. :class:`CommonWordTree` holds the upper
levels, whose size is bounded, and :class:`RareWordForest` holds the subtrees for a subset of the rare classes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from spendloom.llm.arrays import lengths_to_offsets, concat_ranges

# A decision's cost is proportional to its branching factor, so many narrow nodes are cheaper than a few wide ones.
WIDTH_BITS = 3
WIDTH = 2**WIDTH_BITS
SUFFIX_BITS = 9
NUM_SUFFIXES = 2**SUFFIX_BITS
SMOOTHING = 0.1

_FREQUENT_THRESHOLD = 512
_NO_PARENT = -1


class BranchDecisions(NamedTuple):
    """The token, node (a row index into ``masses``) and branch of each decision in one part of the tree.

    ``names`` identify nodes for hashing, including nodes that share a row of ``masses``.
    """

    tokens: np.ndarray
    masses: np.ndarray
    nodes: np.ndarray
    names: np.ndarray
    branches: np.ndarray
    is_of_class: bool = False


class HuffmanForest:
    """One Huffman tree per leaf class. A *cell* is the flat index of a node's branch, ``node * WIDTH + branch``."""

    def __init__(self, leaf_masses: np.ndarray, classes: np.ndarray):
        class_sizes = np.bincount(classes)
        node_offsets = lengths_to_offsets(_count_internal_nodes(class_sizes))
        self.masses = np.zeros((node_offsets[-1], WIDTH), np.float32)
        self._leaves = np.full(len(classes), _NO_PARENT, np.int32)
        self._parents = np.full(node_offsets[-1], _NO_PARENT, np.int32)
        sorted_leaves = np.argsort(classes, kind="stable")
        class_offsets = lengths_to_offsets(class_sizes)
        for class_id in np.flatnonzero(class_sizes > 1):
            leaves = sorted_leaves[
                class_offsets[class_id] : class_offsets[class_id + 1]
            ]
            self._grow(leaves, leaf_masses[leaves], node_offsets[class_id])
        self._trace_paths()

    def choices(self, tokens: np.ndarray, leaves: np.ndarray) -> BranchDecisions:
        """Return the branch decisions on the path from each token's leaf up to its class, in token order."""
        starts = self._path_bounds[leaves]
        depths = self._path_bounds[leaves + 1] - starts
        cells = self._paths[concat_ranges(starts, depths)]
        nodes = cells >> WIDTH_BITS
        return BranchDecisions(
            tokens.repeat(depths), self.masses, nodes, nodes, cells & (WIDTH - 1)
        )

    def _trace_paths(self) -> None:
        leaves = np.arange(len(self._leaves))
        cells = self._leaves
        levels = []
        while len(leaves) or not levels:
            leaves = leaves[cells != _NO_PARENT]
            cells = cells[cells != _NO_PARENT]
            levels.append((leaves, cells))
            cells = self._parents[cells >> WIDTH_BITS]
        leaves, cells = map(np.concatenate, zip(*levels))
        self._paths = cells[np.argsort(leaves, kind="stable")]
        self._path_bounds = lengths_to_offsets(
            np.bincount(leaves, minlength=len(self._leaves))
        )

    def _grow(
        self, leaf_ids: np.ndarray, leaf_masses: np.ndarray, first_node: int
    ) -> None:
        """Build one class's Huffman tree, padding its first node with zero-mass leaves."""
        num_nodes = _count_internal_nodes(len(leaf_ids))
        num_leaves = num_nodes * (WIDTH - 1) + 1
        masses = np.zeros(num_leaves + num_nodes)
        cells = np.full(num_leaves + num_nodes, _NO_PARENT)
        masses[: len(leaf_ids)] = leaf_masses
        pending, num_built = np.arange(num_leaves), 0
        while num_built < num_nodes:
            pending = pending[np.argsort(masses[pending], kind="stable")]
            # Subtrees with at most the next node's mass merge before it, so their parents can be built in one batch.
            batch_size = (
                np.searchsorted(masses[pending], masses[pending[:WIDTH]].sum(), "right")
                // WIDTH
            )
            children = pending[: batch_size * WIDTH]
            new_nodes = num_leaves + num_built + np.arange(batch_size)
            cells[children] = (first_node + num_built) * WIDTH + np.arange(
                len(children)
            )
            masses[new_nodes] = masses[children].reshape(batch_size, WIDTH).sum(axis=1)
            pending = np.append(pending[len(children) :], new_nodes)
            num_built = num_built + batch_size
        self.masses.ravel()[cells[:-1]] = masses[:-1]
        self._leaves[leaf_ids] = cells[: len(leaf_ids)]
        self._parents[first_node : first_node + num_nodes] = cells[num_leaves:]


class CommonWordTree:
    """The upper levels of the tree, built from the common words' ``keys`` (sorted ascending) and ``counts``.

    Word IDs follow key order. They are followed by one ID per suffix, shared by all rare words with that suffix,
    whose total counts are in ``rare_counts``. The lowest ``class_bits`` bits of a rare word's key are its rare class.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        rare_counts: np.ndarray,
        class_bits: int,
    ):
        self.keys = pd.Index(keys)
        self.counts = counts
        self.class_bits = class_bits
        self.classes = (
            _FREQUENT_THRESHOLD
            + np.append(keys % NUM_SUFFIXES, np.arange(NUM_SUFFIXES))
        ).astype(np.uint16)
        self.classes[np.argsort(-counts, kind="stable")[:_FREQUENT_THRESHOLD]] = (
            np.arange(min(len(keys), _FREQUENT_THRESHOLD))
        )
        masses = np.append(counts, rare_counts) + SMOOTHING
        self._word_trees = HuffmanForest(masses, self.classes)
        self._class_tree = HuffmanForest(
            np.bincount(self.classes, masses),
            np.zeros(_FREQUENT_THRESHOLD + NUM_SUFFIXES, int),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the word ID of each token."""
        word_ids = self.keys.get_indexer(keys)
        return np.where(
            word_ids >= 0, word_ids, len(self.keys) + (keys & (NUM_SUFFIXES - 1))
        )

    def choices(
        self, keys: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[BranchDecisions]:
        """Yield the branch decisions on the path to each token's word or rare class."""
        tokens = np.arange(len(word_ids))
        class_decisions = self._class_tree.choices(tokens, self.classes[word_ids])
        yield class_decisions._replace(names=~class_decisions.names, is_of_class=True)
        yield self._word_trees.choices(tokens, word_ids)
        # Keys are hashes, so their bits use a uniform prior and need no counts.
        rare_tokens = np.flatnonzero(word_ids >= len(self.keys))
        for bit_offset in range(SUFFIX_BITS, self.class_bits, WIDTH_BITS):
            num_branches = 2 ** min(WIDTH_BITS, self.class_bits - bit_offset)
            masses = (np.arange(WIDTH) < num_branches).astype(np.float32)[None]
            high_bits, low_bits = np.divmod(keys[rare_tokens], 2**bit_offset)
            yield BranchDecisions(
                rare_tokens,
                masses,
                np.zeros_like(rare_tokens),
                ~(2**bit_offset + low_bits),
                high_bits % num_branches,
            )


class RareWordForest:
    """The trees for a subset of rare classes, built from all their words' ``keys`` (sorted ascending) and ``counts``.

    Each class has an extra leaf for out-of-vocabulary words. An empty class has only that leaf, so it
    produces no branch decisions.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, class_bits: int):
        self.keys = pd.Index(keys)
        self._counts = counts
        self._mask = 2**class_bits - 1
        classes, class_indices = np.unique(keys & self._mask, return_inverse=True)
        self._classes = pd.Index(classes)
        masses = np.pad(counts, (0, len(classes))) + SMOOTHING
        self._forest = HuffmanForest(
            masses, np.append(class_indices, np.arange(len(classes)))
        )

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the training count of each token's word, or 0 if it is out of vocabulary."""
        return np.append(self._counts, 0)[self.keys.get_indexer(keys)]

    def choices(self, keys: np.ndarray) -> Iterator[BranchDecisions]:
        """Yield the branch decisions between each token's rare class and its word."""
        word_ids = self.keys.get_indexer(keys)
        class_indices = self._classes.get_indexer(keys & self._mask)
        tokens = np.flatnonzero(class_indices >= 0)
        yield self._forest.choices(
            tokens,
            np.where(word_ids >= 0, word_ids, len(self.keys) + class_indices)[tokens],
        )


def _count_internal_nodes(num_leaves: np.ndarray | int) -> np.ndarray | int:
    """Return the number of internal nodes needed for ``num_leaves`` leaves, which is 0 for at most one leaf."""
    return (num_leaves + WIDTH - 3) // (WIDTH - 1)
