"""Streaming byte-level BPE encoder and decoder with bounded buffers, regardless of text length.

Text is first pre-tokenized into *pieces*, such as a word with its leading space, and no token spans two pieces.
Pieces can be arbitrarily long, so the lookahead needed to finalize a token within a piece is derived from the
merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import codecs
import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from spendloom.llm.arrays import lengths_to_offsets, get_string_buffers

_SHORT_PIECE_LENGTH = 48

# Trailing characters needed to resume pre-tokenization: a run this long splits the same way without its prefix.
_RESUME_CHARS = 4


class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, ordered merge rules, and the pre-tokenization pattern.

    Each merge is a ``(left id, right id, merged id)`` tuple. ``added`` holds special tokens, such as
    ``<|endoftext|>``, that are matched verbatim anywhere in the text.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        added: Mapping[str, int],
        pattern: str,
    ):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lookahead = compute_lookahead(tokens, merges)
        self.piece_pattern = regex.compile(pattern, regex.V1)
        longest_first = sorted(added, key=len, reverse=True)
        self.added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.longest_added = max(map(len, added), default=0)
        self._added = {
            content.encode(): token_id for content, token_id in added.items()
        }
        self._byte_ids = np.array([tokens.index(bytes([byte])) for byte in range(256)])
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs)}

    def ids_of(self, pieces: Sequence[str | bytes]) -> pa.ListArray:
        """Return the token ids of each complete piece. Duplicate pieces are encoded only once."""
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        is_added = pc.is_in(distinct, pa.array(self._added, pa.large_binary()))
        unbatched = pc.or_(
            pc.greater(pc.binary_length(distinct), _SHORT_PIECE_LENGTH), is_added
        ).to_numpy(zero_copy_only=False)
        unbatched_ids = pa.array(
            map(self.merge, distinct.filter(unbatched).to_pylist()),
            pa.list_(pa.int32()),
        )
        ids = pa.concat_arrays(
            [self._merge_together(distinct.filter(~unbatched)), unbatched_ids]
        )
        return ids.take(
            np.argsort(np.argsort(unbatched, kind="stable"))[dict_encoded.indices]
        )

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece by applying the lowest-rank merge, leftmost first, until none applies."""
        if piece in self._added:
            return [self._added[piece]]
        ids = self._byte_ids[list(piece)].tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_merge_rank(left: int) -> int | None:
            if left < 0 or ids[left] is None or next_pos[left] == len(ids):
                return None
            return self._ranks.get(ids[left] << 32 | ids[next_pos[left]])

        heap = sorted(
            (rank, left)
            for left in range(len(ids))
            if (rank := get_merge_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_merge_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._merged[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for neighbour in (prev_pos[left], left):
                    if (rank := get_merge_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [token_id for token_id in ids if token_id is not None]

    def _merge_together(self, pieces: pa.Array) -> pa.ListArray:
        """Vectorized :meth:`merge` for short pieces, using a matrix with a row per piece and one less column per step."""
        data, offsets = get_string_buffers(pieces)
        lengths = np.diff(offsets)
        no_merge_rank = len(self._merged)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, _SHORT_PIECE_LENGTH), np.int64)
        finished = []
        for width in range(_SHORT_PIECE_LENGTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]]
            )
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = np.full(ids.shape, no_merge_rank)
            pair_ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            np.copyto(ranks[:, :-1], pair_ranks, where=pair_ranks >= 0)
            left = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), left]
            done = rank == no_merge_rank
            finished.append((rows[done], np.full(done.sum(), width), ids[done].ravel()))
            rows = rows[~done]
            ids = ids[~done]
            left = left[~done]
            rank = rank[~done]
            ids = np.where(
                np.arange(width - 1) < left[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(rows)), left] = self._merged[rank]
        rows, counts, ids = map(np.concatenate, zip(*finished))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids.astype(np.int32)
        ).take(np.argsort(rows))


def compute_lookahead(
    tokens: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> int:
    """Return the number of trailing bytes of an incomplete piece whose tokenization can still change.

    A piece and any extension of it tokenize identically up to a frontier, initially the end of the piece. A merge
    can shift the frontier left by the length of its left token only if its right token is at the frontier, which
    leaves the left or merged token there. The lookahead is the longest chain of such shifts. Every merge must
    produce a new token from single bytes or results of earlier merges; otherwise ``ValueError`` is raised.
    """
    max_shift = {
        token_id: 0 for token_id, token in enumerate(tokens) if len(token) == 1
    }
    for left, right, merged in merges:
        if left not in max_shift or right not in max_shift or merged in max_shift:
            raise ValueError(
                f"The merge that makes {tokens[merged]!r} is repeated or comes before those of its parts."
            )
        max_shift[merged] = max_shift[left] = max(
            max_shift[left], max_shift[right] + len(tokens[left])
        )
    return max(max_shift.values())


class Encoder:
    """Streaming encoder that consumes text chunks and emits segments as soon as their tokens are final.

    Use :meth:`Vocabulary.ids_of` to convert the segments to token ids, batched across chunks or texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._open_piece = b""
        self._unsplit = ""

    @property
    def held_bytes(self) -> int:
        """The number of bytes buffered but not yet emitted."""
        return len(self._open_piece) + len(self._unsplit.encode())

    def feed(self, chunk: str, last: bool = False) -> list[str | bytes]:
        """Consume a chunk and return the finalized segments. ``last`` flushes and resets the encoder."""
        pretokenize = self._vocabulary.piece_pattern.findall
        *complete, tail = self._vocabulary.added_pattern.split(self._unsplit + chunk)
        segments = []
        for text, added_token in zip(complete[0::2], complete[1::2]):
            segments += [*pretokenize(text), added_token]
        if last:
            self._unsplit = ""
            return self._after_open_piece(segments + pretokenize(tail))

        # Buffer the end of the chunk: it may start an added token, its last piece may continue, and "'l" may become "'ll".
        safe_end = max(len(tail) - self._vocabulary.longest_added, 0)
        pieces = pretokenize(tail[:safe_end])
        n_pending = 2 if pieces[-2:-1] == ["'"] and len(pieces[-1]) == 1 else 1
        segments = self._after_open_piece(segments + pieces[:-n_pending])
        pending_text = "".join(pieces[-n_pending:])
        self._open_piece += pending_text[:-_RESUME_CHARS].encode()
        self._unsplit = pending_text[-_RESUME_CHARS:] + tail[safe_end:]
        return segments + self._stable_part()

    def _after_open_piece(self, pieces: list) -> list:
        """Move any buffered bytes of the incomplete piece to the front of the first piece."""
        if pieces and self._open_piece:
            pieces[0], self._open_piece = self._open_piece + pieces[0].encode(), b""
        return pieces

    def _stable_part(self) -> list[bytes]:
        """Emit the prefix of the incomplete piece whose tokens cannot be changed by further input."""
        vocabulary = self._vocabulary
        safe_end = len(self._open_piece) - vocabulary.lookahead
        if safe_end <= 0:
            return []
        _, offsets = get_string_buffers(
            vocabulary.tokens.take(vocabulary.merge(self._open_piece))
        )
        split_at = offsets[offsets <= safe_end][-1]
        stable_prefix, self._open_piece = (
            self._open_piece[:split_at],
            self._open_piece[split_at:],
        )
        return [stable_prefix] if stable_prefix else []


class Decoder:
    """Streaming decoder from token ids to text. Buffers at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Decode ids and return the completed characters. Unknown ids are skipped; invalid bytes become U+FFFD."""
        data, _ = get_string_buffers(
            self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        )
        return self._characters.decode(data.tobytes(), last)
