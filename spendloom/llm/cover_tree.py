"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006)."""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets

# Rounding error in a distance derived from a dot product. Bounds are widened by this tolerance.
DISTANCE_SLACK = 1e-6

# Rounding error can put a cosine that equals the threshold this far below it.
_COSINE_SLACK = 1e-15

_LEAF_POINTS = 32
_BLOCK = 256


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(float), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as arrays indexed by node, with the root at index 0.

    A node's ``centre`` is a row index into ``points``, and its ``radius`` covers all descendant points. Its children
    cover those points at half the radius, with centres more than that distance apart; the first child shares its
    parent's centre. Small nodes have one child per point instead. A single-point node is its own only child.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build a tree from a non-empty array of unit vectors."""
        nodes, rows = [np.arange(len(points))], []
        for node, members in enumerate(nodes):
            if len(members) == 1:
                rows.append((members[0], 0.0, node, 1))
                continue
            radius = cosine_to_distance((points[members] @ points[members[0]]).min())
            if len(members) <= _LEAF_POINTS or radius <= DISTANCE_SLACK:
                children = list(members[:, None])
            else:
                children = [
                    members[ball] for ball in _cover(points[members], radius / 2)
                ]
            rows.append((members[0], radius, len(nodes), len(children)))
            nodes.extend(children)
        return cls(points, *map(np.array, zip(*rows)))

    def to_bytes(self, vectors: np.ndarray) -> bytes:
        """Serialize the tree with the original ``vectors``, which are often half the size of the normalized points."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self) | {"points": vectors})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(normalize_vectors(arrays.pop("points")), **arrays)

    def children(self, node: int) -> np.ndarray:
        """Return the indices of the node's direct children."""
        return self.first_child[node] + np.arange(self.n_children[node])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each left/right point pair with cosine at least ``min_cosine`` once, in bounded batches of row indices.

    Uses dual-tree traversal, pruning a node pair and its descendants when the distance between centres exceeds
    the sum of both radii and the search distance. In a self-join, pairs are unordered.
    """
    max_distance = cosine_to_distance(min_cosine) + DISTANCE_SLACK
    stack = [(0, 0)]
    while stack:
        left_node, right_node = stack.pop()
        same_node = left is right and left_node == right_node
        for a, b, cosines in _unpruned(
            left,
            left.children(left_node),
            right,
            right.children(right_node),
            max_distance,
            same_node,
        ):
            is_leaf_pair = (left.n_children[a] == 1) & (right.n_children[b] == 1)
            stack.extend(zip(a[~is_leaf_pair], b[~is_leaf_pair]))
            is_match = (
                is_leaf_pair
                & (cosines >= min_cosine - _COSINE_SLACK)
                & ~(same_node & (a == b))
            )
            if is_match.any():
                yield left.centre[a[is_match]], right.centre[b[is_match]]


def _unpruned(
    left: CoverTree,
    ours: np.ndarray,
    right: CoverTree,
    theirs: np.ndarray,
    reach: float,
    same_nodes: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield node pairs whose bounding balls are within distance ``reach``, with the cosine between their centres."""
    right_centres = right.points[right.centre[theirs]]
    for start in range(0, len(ours), _BLOCK):
        right_start = start if same_nodes else 0
        left_nodes = ours[start : start + _BLOCK]
        right_nodes = theirs[right_start:]
        cosines = left.points[left.centre[left_nodes]] @ right_centres[right_start:].T
        distance_bound = (
            left.radius[left_nodes].max() + right.radius[right_nodes] + reach
        )
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= 1 - distance_bound**2 / 2), len(right_nodes)
        )
        a = left_nodes[rows]
        b = right_nodes[columns]
        cosines = cosines[rows, columns]
        in_range = (
            cosine_to_distance(cosines) <= left.radius[a] + right.radius[b] + reach
        ) & ((a <= b) | (not same_nodes))
        yield a[in_range], b[in_range], cosines[in_range]


def _cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily group row indices into balls of ``radius``. Each starts with its centre, the first uncovered row."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        block = uncovered[:_BLOCK]
        covered_by_earlier = np.tril(points[block] @ points[block].T >= min_cosine, -1)
        is_centre = np.ones(len(block), bool)
        for row in np.flatnonzero(covered_by_earlier.any(axis=1)):
            is_centre[row] = not (covered_by_earlier[row] & is_centre).any()
        centres = block[is_centre]
        remaining = np.concatenate([block[~is_centre], uncovered[_BLOCK:]])
        cosines = points[remaining] @ points[centres].T
        covered = cosines.max(axis=1) >= min_cosine
        assignments[remaining[covered]] = centres[cosines[covered].argmax(axis=1)]
        uncovered = remaining[~covered]
    _, sizes = np.unique(assignments, return_counts=True)
    return np.split(
        np.lexsort((assignments != np.arange(len(points)), assignments)),
        lengths_to_offsets(sizes)[1:-1],
    )
