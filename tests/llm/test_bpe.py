"""Tests that the BPE transducer matches the ``tokenizers`` library regardless of input chunking."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendloom.llm import bpe, queries
from spendloom.llm.bpe_transducer import Decoder, Encoder, Vocabulary
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)

# Synthetic fragments that combine to cover every kind of pre-token boundary.
FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "'",
    "'s",
    "l",
    "ll",
    "re",
    " ",
    "   ",
    "\n",
    "\t",
    "\xa0",
    "7",
    "!",
]
FRAGMENTS += [
    "the",
    "é",
    "開",
    "😀",
    "a" * 150,
    " " * 150,
    "=" * 150,
    "'" * 20,
    "՘",
    "Ᲊ",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_size: int
) -> tuple[list[int], int]:
    """Encode text in chunks and return the token IDs and the peak number of bytes buffered between chunks."""
    encoder = Encoder(vocabulary)
    parts = []
    peak_bytes = 0
    for start in range(0, len(text), chunk_size):
        parts += encoder.feed(text[start : start + chunk_size])
        peak_bytes = max(peak_bytes, encoder.held_bytes)
    return (
        vocabulary.ids_of(parts + encoder.feed("", last=True)).flatten().to_pylist(),
        peak_bytes,
    )


def make_toy_vocabulary(pairs: list[tuple[bytes, bytes]]) -> Vocabulary:
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in pairs
    ]
    merges = [
        tuple(map(tokens.index, (left, right, left + right))) for left, right in pairs
    ]
    return Vocabulary(tokens, merges, {}, ".+")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=TEXTS, chunk=st.sampled_from([1, 2, 3, 7, 20, 1000]))
def test_encoding_is_independent_of_chunk_boundaries(vocabulary, library, text, chunk):
    assert (
        encode_in_chunks(vocabulary, text, chunk)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "letters", ["a", "etaoinsh", "é開😀", " \n", "0123456789", "-=*"]
)
def test_encodes_long_pretoken_in_bounded_memory(vocabulary, library, letters):
    text = "".join(random.Random(1).choices(letters, k=20_000))
    ids, peak_bytes = encode_in_chunks(vocabulary, text, 300)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert peak_bytes < 3 * vocabulary.lookahead


def test_lookahead_covers_merge_chain_that_depends_on_last_byte():
    chain_vocab = make_toy_vocabulary(
        [
            (bytes([letter - 1]), bytes([letter]))
            for letter in range(ord("z"), ord("a"), -1)
        ]
    )
    assert chain_vocab.lookahead == 25
    for text in ("abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxy"):
        assert encode_in_chunks(chain_vocab, text * 3, 1)[0] == chain_vocab.merge(
            text.encode() * 3
        )
    assert (
        chain_vocab.merge(b"abcdefghijklmnopqrstuvwxyz")[0]
        != chain_vocab.merge(b"abcdefghijklmnopqrstuvwxy")[0]
    )


def test_rejects_out_of_order_merges_and_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="abc"):
        make_toy_vocabulary([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_incremental_decoding_of_arbitrary_ids_matches_library(vocabulary, library):
    rng = random.Random(2)
    decoder = Decoder(vocabulary)
    for _ in range(200):
        ids = [
            rng.choice([rng.randrange(256), rng.randrange(50_257), 50_256, 60_000])
            for _ in range(12)
        ]
        text = "".join(
            decoder.feed(np.array([token_id]), position == len(ids))
            for position, token_id in enumerate(ids, 1)
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|> b", generate_text(1, 40_000)]
    docs = make_texts_df(spark, texts)
    encoded = bpe.encode(
        with_colliding_columns(docs.union(docs), "token_ids", "decoded"), vocabulary
    )
    rows = collect_and_check_collisions(bpe.decode(encoded, vocabulary).coalesce(1))
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_null_arrays_and_null_ids_decode_to_empty_string(spark, vocabulary):
    df = make_df(
        spark, [(None,), ([],), ([None, 64, -1],), ([165],)], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "a",
        "�",
    ]


def test_token_digests_match_library_on_realistic_documents(spark, small_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    actual = {
        row.doc_id: row[1:] for row in queries.token_digests(spark, small_dir).collect()
    }
    for doc in read_table_rows(small_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        assert actual[doc["doc_id"]] == (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(doc["text"]),
        )
