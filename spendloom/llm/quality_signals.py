"""Per-text counts used by the quality rules, computed over the full text in a single pass."""

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_segment_ids
from spendloom.llm.words import TokenizedTexts, hash_ngrams

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that are equal to an earlier line",
    "n_repeat_words": "words in an eight-word window that the text has more than once",
    "n_lines": "lines with a word",
    "n_echo_words": "words that are equal to the word before",
    "n_capitals": "letters from A to Z",
    "n_exclamations": "exclamation marks",
}

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every signal in :data:`SIGNALS` for each text."""
    words = TokenizedTexts(texts)
    data = words.data
    hashes = words.hashes()
    text_ids = lengths_to_segment_ids(words.counts)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
    is_char_start = data & 0xC0 != 0x80
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.bytes_per_text(is_char_start & ~words.is_space),
        "n_symbols": words.bytes_per_text(is_symbol),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": _count_repeated_words(hashes, text_ids, len(texts)),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_echo_words": np.bincount(
            text_ids[1:][repeats_previous], minlength=len(texts)
        ),
        "n_capitals": words.bytes_per_text(data - np.uint8(ord("A")) < 26),
        "n_exclamations": words.bytes_per_text(data == ord("!")),
    }


def _count_repeated_words(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> np.ndarray:
    ngram_hashes = hash_ngrams(hashes, _REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + text_ids[starts].view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    starts = starts[is_repeated]
    newly_covered = np.minimum(np.diff(starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW)
    return np.bincount(text_ids[starts], newly_covered, texts).astype(np.int64)
