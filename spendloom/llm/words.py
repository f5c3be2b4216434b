"""Vectorized tokenization of text batches into words, represented as byte offsets and 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    get_string_buffers,
    mix64,
)

# Pad each text with enough whitespace to terminate its last word and allow an eight-byte read from any offset.
_PADDING = " " * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of non-null texts, split into words on ASCII whitespace.

    ``starts`` and ``ends`` are offsets into ``data``; text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        padding = pa.scalar(_PADDING, texts.type)
        separator = pa.scalar("", texts.type)
        self.data, self._text_bounds = get_string_buffers(
            pc.binary_join_element_wise(texts, padding, separator)
        )
        self.is_space = (self.data == 0x20) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        word_boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def bytes_per_text(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a boolean mask over ``data``."""
        return np.add.reduceat(byte_mask, self._text_bounds[:-1], dtype=np.int32)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word. Most words fit in eight bytes, so only longer ones need additional reads."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.read(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            self.read(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunk_hashes + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) from each position as a little-endian uint64."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
