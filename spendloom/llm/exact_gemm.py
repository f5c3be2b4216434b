"""Fast, exact integer matrix multiplication using floating-point BLAS.

A double represents every integer up to 2**53 exactly. If no sum of products exceeds that, a matrix product is exact
regardless of summation order. Larger integers are split into sufficiently narrow *limbs*, the limbs are multiplied
pairwise, and the partial products are shifted and accumulated as 64-bit integers.
"""

import numpy as np

_EXACT_BITS = 53


def limb_bits(n_terms: int) -> int:
    """Return the maximum limb width, in bits, that keeps a sum of ``n_terms`` products below 2**53."""
    return (_EXACT_BITS - n_terms.bit_length()) // 2


def split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into base ``2**bits`` limbs as doubles, least significant first. The last limb is signed."""
    n_limbs = max(-(-int(np.abs(values).max(initial=0)).bit_length() // bits), 1)
    low_limbs = [
        (values >> (bits * index)) & (2**bits - 1) for index in range(n_limbs - 1)
    ]
    return [
        limb.astype(np.float64)
        for limb in (*low_limbs, values >> (bits * (n_limbs - 1)))
    ]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T``. Each dot product is exact if it fits in 64 bits."""
    bits = limb_bits(left.shape[1])
    right_limbs = split_limbs(right, bits)
    products = np.zeros((len(left), len(right)), np.int64)
    for left_index, left_limb in enumerate(split_limbs(left, bits)):
        for right_index, right_limb in enumerate(right_limbs):
            products += (left_limb @ right_limb.T).astype(np.int64) << (
                bits * (left_index + right_index)
            )
    return products


def find_nearest_neighbours(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest candidate index and squared Euclidean distance. Ties resolve to the lowest index."""
    partial_distances = (candidates * candidates).sum(axis=1) - 2 * dot_products(
        points, candidates
    )
    nearest = partial_distances.argmin(axis=1)
    return nearest, partial_distances[np.arange(len(points)), nearest] + (
        points * points
    ).sum(axis=1)
