"""Byte-level BPE encoding and decoding using a tokenizer file from the ``tokenizers`` library."""

import json
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spendloom.llm.arrays import lengths_to_offsets
from spendloom.llm.bpe_transducer import Decoder, Encoder, Vocabulary
from spendloom.llm.tasks import map_text_batches

# Byte-level pre-tokenization regex, with placeholders for the letter and number character classes.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"

_CHUNK_SIZE = 2**16
_SLICE_BYTES = 2**21
_MAX_PENDING_PARTS = 2**19


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer file on the driver; its contents are shipped to executors.

    Raises ``ValueError`` unless the file describes a plain byte-level BPE tokenizer.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    vocab = spec["model"]["vocab"]
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte_decoder = _byte_alphabet()
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return Vocabulary(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        merges,
        added,
        _build_split_pattern(),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, optionally, a ``decoded`` column with the round-tripped text.

    Null and empty texts have no tokens. No special tokens are inserted, and there is no truncation or padding.
    Text that matches an added token is encoded as that token's id. Apart from a row's input and output, memory
    usage does not grow with text or word length.
    """
    output_schema = "token_ids array<int>" + (", decoded string" if decoded else "")
    return map_text_batches(
        docs,
        text_col,
        partial(_tokenize_batch, vocabulary, decoded),
        output_schema,
        _SLICE_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null arrays decode to an empty string, null and unknown ids
    are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield _decode_all(vocabulary, ids)

    return df.withColumn("decoded", decode_udf(token_ids_col))


def _tokenize_batch(
    vocabulary: Vocabulary, decoded: bool, texts: pa.Array
) -> dict[str, pa.Array]:
    ids = _encode_all(vocabulary, texts)
    return {"token_ids": ids} | (
        {"decoded": _decode_all(vocabulary, ids)} if decoded else {}
    )


def _encode_all(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    encoder = Encoder(vocabulary)
    pending_parts = []
    encoded_batches = []
    parts_per_text = np.zeros(len(texts), np.int64)
    for index, text in enumerate(texts.to_pylist()):
        for chunk, is_last in _iter_chunks(text):
            parts = encoder.feed(chunk, is_last)
            parts_per_text[index] += len(parts)
            pending_parts += parts
            if len(pending_parts) >= _MAX_PENDING_PARTS:
                encoded_batches.append(vocabulary.ids_of(pending_parts))
                pending_parts = []
    ids_by_part = pa.concat_arrays([*encoded_batches, vocabulary.ids_of(pending_parts)])
    return pa.ListArray.from_arrays(
        ids_by_part.offsets.take(lengths_to_offsets(parts_per_text)), ids_by_part.values
    )


def _decode_all(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    decoder = Decoder(vocabulary)
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids_by_row = np.split(flat_ids, offsets[1:])[:-1]
    return pa.array(
        (
            "".join(decoder.feed(*chunk) for chunk in _iter_chunks(ids))
            for ids in ids_by_row
        ),
        pa.string(),
    )


def _iter_chunks(values: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield consecutive chunks of the values as ``(chunk, is_last)`` pairs."""
    for start in range(0, len(values), _CHUNK_SIZE):
        yield values[start : start + _CHUNK_SIZE], start + _CHUNK_SIZE >= len(values)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_alphabet() -> dict[int, int]:
    """Build the translation table from byte-level placeholder characters back to byte values.

    Tokenizer files store visible bytes as themselves and map the others, in order, to code points starting at U+0100.
    """
    remapped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(enumerate(remapped_bytes, start=0x100))


def _build_split_pattern() -> str:
    """Build the pre-tokenization regex, excluding letters and numbers newer than ``tokenizers``' Unicode version."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    new_chars = "".join(
        ch
        for ch in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(ch) == "Cn"
    )
    splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(r"[\p{L}\p{N}]+"), "removed"
    )
    unsupported_chars = "".join(
        text for text, _ in splitter.pre_tokenize_str(new_chars)
    )
    char_ranges = (
        list(run)
        for _, run in groupby(
            enumerate(unsupported_chars), lambda item: ord(item[1]) - item[0]
        )
    )
    excluded = "".join(f"{run[0][1]}-{run[-1][1]}" for run in char_ranges)
    # List a-z first so that the most common letters skip the exclusion lookup.
    return _PRETOKENIZE_PATTERN.format(
        letter=rf"[a-z[\p{{L}}--[\s{excluded}]]]", number=rf"[\p{{N}}--[\s{excluded}]]"
    )
