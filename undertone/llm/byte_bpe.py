"""Byte-level byte-pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: ``join`` combines the encodings of two adjacent strings into that of their concatenation.
A string is encoded by joining the encodings of its halves, which recur often enough that most are cache hits.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes: the
first merge across any boundary would also occur between those two tokens in isolation. ``join`` therefore re-encodes
a window around the boundary, widening it until its outermost tokens are unchanged. Every adjacent pair then comes
from one of three correct encodings, which proves that no token outside the window can change.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain, repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from undertone.llm.documents import quote_identifier
from undertone.llm.tasks import map_slices, create_worker_cache

# The standard pre-tokenization pattern for byte-level BPE. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MEMO_ENTRIES, _MEMO_LENGTH = 690_000, 32
# Bytes of text per encoding batch. Larger batches have a lower proportion of distinct words.
_ENCODED_BYTES = 2 << 20
_DECODING_LEAF = 128
_SHORT_WINDOW = 128
_NO_MERGE = 2**62

Tokens = tuple[int, ...]


class BytePairCodec:
    """Converts between text and token IDs using a vocabulary in which each token's ID is its merge rank."""

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        id_to_bytes = {rank: token for token, rank in ranks.items()}
        self._vocabulary = spark.sparkContext.broadcast((ranks, id_to_bytes))
        self._spellings = spark.sparkContext.broadcast(
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)))
        )
        self._memo = create_worker_cache(spark)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one Base64 token and its rank per line. Only the driver needs access to it."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a ``token_ids`` column. Null or empty text yields no tokens, and invalid UTF-8 becomes U+FFFD."""
        utf8_bytes = expr(
            f"binary(make_valid_utf8(coalesce({quote_identifier(text)}, '')))"
        )
        return docs.withColumn(
            "token_ids",
            map_slices(self._encode, utf8_bytes, "array<int>", _ENCODED_BYTES),
        )

    def decode(self, docs: DataFrame, *, ids: str = "token_ids") -> DataFrame:
        """Add a binary ``decoded`` column, which is null if the ID array is null or contains an unknown ID."""
        return docs.withColumn(
            "decoded", map_slices(self._decode, col(quote_identifier(ids)), "binary")
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each distinct word in a batch once. With a custom pattern, each text is treated as one word."""
        tree = MergeTree(*self._vocabulary.value, self._memo.value)
        split = self._pattern.findall
        is_default = self._pattern.pattern == SPLIT_PATTERN
        words = (
            split_at_match_boundaries(texts)
            if is_default
            else pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        )
        dict_array = words.values.dictionary_encode()
        get_cached = (tree.memo if is_default else {}).get
        distinct_words = dict_array.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            get_cached(word) or tree.encode_pieces(split(word))
            for word in distinct_words
        ]
        tokens = pa.array(encoded, pa.list_(pa.int32())).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(words.offsets), tokens.values
        )

    def _decode(self, id_arrays: pa.ListArray) -> pa.Array:
        """Decode a batch by tree reduction: concatenate tokens into leaves, then nodes pairwise. Nulls propagate."""
        id_to_bytes = self._spellings.value
        ids = id_arrays.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        nodes = id_to_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes)))
        )
        n_nodes = id_arrays.value_lengths().fill_null(0).to_numpy()
        n_children = _DECODING_LEAF
        while (n_nodes != 1).any():
            n_parents = np.maximum(-(-n_nodes // n_children), 1)
            sizes = np.full(n_parents.sum(), n_children)
            sizes[np.cumsum(n_parents) - 1] = n_nodes - (n_parents - 1) * n_children
            nodes = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), nodes), b""
            )
            n_nodes, n_children = n_parents, 2
        return pc.if_else(id_arrays.is_valid(), nodes, None)


def split_at_match_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split UTF-8 texts into words that yield the same ``SPLIT_PATTERN`` matches as the full text.

    A match always starts at whitespace after a visible ASCII character, at a space before one, and at a period or
    comma after an ASCII letter. A vectorized search for these boundaries is much cheaper than running the regex.
    """
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
    is_space = data == ord(" ")
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    is_letter = (data | 0x20) - ord("a") < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = is_space[:-1] & is_visible[1:]
    # Ignore the lookahead at the last byte of each text, since the following byte belongs to the next text.
    is_word_start[text_offsets - 1] = False
    is_word_start[1:-1] |= (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_letter[:-1] & is_punct[1:]
    )
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), words)


@dataclass(frozen=True)
class MergeTree:
    """Encodes a single text by tree reduction. ``memo`` is a bounded cache of encodings for short strings."""

    ranks: dict[bytes, int]
    spellings: dict[int, bytes]
    memo: dict[str | bytes, Tokens]

    def encode_pieces(self, pieces: list[str]) -> list[int]:
        """Encode each piece separately. A piece in the vocabulary maps to its token even if no merges produce it."""
        get_cached = self.memo.get
        return list(
            chain.from_iterable(
                [get_cached(piece) or self._new_piece(piece) for piece in pieces]
            )
        )

    def encode(self, data: bytes) -> Tokens:
        """Return the BPE tokens for ``data`` by recursively encoding and joining its halves."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        left = data[: len(data) // 2]
        right = data[len(data) // 2 :]
        return self.join(
            self.memo.get(left) or self._remember(left, self.encode(left)),
            self.memo.get(right) or self._remember(right, self.encode(right)),
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent strings into the encoding of their concatenation."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            data = self._spell(left[-n_left:] + right[:n_right])
            window = self.memo.get(data) or self._remember(data, self.merge(data))
            left_is_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_is_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_is_stable and right_is_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_is_stable else 2
            n_right *= 1 if right_is_stable else 2

    def merge(self, data: bytes) -> Tokens:
        """Encode a window with standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost on ties."""
        if len(data) > _SHORT_WINDOW:
            return self.merge_by_heap(data)
        get_rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            *map(get_rank, map(add, parts, parts[1:]), repeat(_NO_MERGE)),
            _NO_MERGE,
        ]
        while (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i + 1 < len(parts):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return tuple(map(get_rank, parts))

    def merge_by_heap(self, data: bytes) -> Tokens:
        """Encode like ``merge``, using a heap to avoid a linear scan per merge.

        In a run of one repeated character, a window can grow to half the length of the run.
        """
        end_by_start = {i: i + 1 for i in range(len(data))}
        start_by_end = list(range(-1, len(data)))
        heap = []

        def push_candidate(mid: int) -> None:
            if (
                0 < mid < len(data)
                and (
                    rank := self.ranks.get(data[start_by_end[mid] : end_by_start[mid]])
                )
                is not None
            ):
                heappush(heap, (rank, start_by_end[mid], mid, end_by_start[mid]))

        for mid in range(len(data)):
            push_candidate(mid)
        while heap:
            _, start, mid, end = heappop(heap)
            if end_by_start.get(start) == mid and end_by_start[mid] == end:
                end_by_start[start], start_by_end[end] = end_by_start.pop(mid), start
                push_candidate(start)
                push_candidate(end)
        return tuple(self.ranks[data[start:end]] for start, end in end_by_start.items())

    def _spell(self, tokens: Sequence[int]) -> bytes:
        return b"".join(map(self.spellings.__getitem__, tokens))

    def _new_piece(self, piece: str) -> Tokens:
        data = piece.encode()
        return self._remember(
            piece, (self.ranks[data],) if data in self.ranks else self.encode(data)
        )

    def _remember(self, key: str | bytes, tokens: Tokens) -> Tokens:
        """Cache a short string's tokens if there is room. Frequent strings appear early, so nothing is evicted."""
        if len(key) <= _MEMO_LENGTH and len(self.memo) < _MEMO_ENTRIES:
            self.memo[key] = tokens
        return tokens
