"""Encode text with a ``tokenizers`` vocabulary into token ids packed as little-endian uint32 values."""

import os
import struct
from itertools import batched, chain, pairwise
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from undertone.llm.documents import to_binary
from undertone.llm.tasks import map_slices, create_worker_cache

TOKEN_DTYPE = np.dtype("<u4")
# Bytes of text per encoding batch. Larger batches have a lower ratio of distinct words to total words.
ENCODE_BATCH_BYTES = 4 << 20
_MEMO_WORDS, _MEMO_WORD_BYTES = 640_000, 48
_WORDS_PER_CALL = 128
_PROBE_TEXT = (
    "  It's a\tShort  test, Éh:\n\n1234, naïve.,Words,'s A.B. \u0301 ΟΔΟΣ end.".encode()
)


class TokenEncoder:
    """Encodes whole documents without special tokens, padding or truncation, and appends ``end_id`` to each.

    A tokenizer that is case-insensitive, drops whitespace and splits on punctuation encodes words independently of
    context. If the probe texts confirm this, each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        """Load and broadcast the tokenizer at ``path``. Executors do not need access to the file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._memo = create_worker_cache(spark)
        self._end = _packed([end_id])
        probes = [
            _PROBE_TEXT,
            *(
                token.content.encode()
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self._by_word = _encode_by_word(tokenizer, probes, {}) == _encode_full_texts(
            tokenizer, probes
        )

    def column(self, text: str = "text") -> Column:
        """Tokenize a text column. Null or empty text yields only the end id; invalid UTF-8 is decoded as U+FFFD."""
        return map_slices(self.encode, to_binary(text), "binary", ENCODE_BATCH_BYTES)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text in a binary array. Intended to run inside a Spark task."""
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._by_word:
            encoded = _encode_by_word(
                self._tokenizer.value, texts.to_pylist(), self._memo.value
            )
        else:
            encoded = _encode_full_texts(self._tokenizer.value, texts.to_pylist())
        return [tokens + self._end for tokens in encoded]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_texts(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    return [
        _packed(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )
        for text in texts
    ]


def _encode_by_word(
    tokenizer: Tokenizer, texts: list[bytes], cache: dict[bytes, bytes]
) -> list[bytes]:
    words = _split(texts)
    dict_encoded = words.values.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    tokens = list(map(cache.get, distinct_words))
    tokenize = tokenizer.model.tokenize
    slow_path_indices = []
    cache_misses = [i for i, cached in enumerate(tokens) if cached is None]
    for i in cache_misses:
        # Fast path: words containing only a-z need no normalization or pre-tokenization, so call the model directly.
        if (word := distinct_words[i]).isalpha() and word.islower():
            tokens[i] = _packed([token.id for token in tokenize(word.decode())])
        else:
            slow_path_indices.append(i)
    for indices in batched(slow_path_indices, _WORDS_PER_CALL):
        for i, encoded in zip(
            indices, _encode_words(tokenizer, [distinct_words[i] for i in indices])
        ):
            tokens[i] = encoded
    # Frequent words appear early, so stop inserting when the cache is full instead of evicting entries.
    if len(cache) < _MEMO_WORDS:
        cache.update(
            (distinct_words[i], tokens[i])
            for i in cache_misses
            if len(distinct_words[i]) <= _MEMO_WORD_BYTES
        )
    tokens_by_text = pa.ListArray.from_arrays(
        words.offsets, pa.array(tokens, pa.binary()).take(dict_encoded.indices)
    )
    return pc.binary_join(tokens_by_text, b"").to_pylist()


def _split(texts: list[bytes]) -> pa.ListArray:
    """Split on whitespace and before a period or comma that follows a letter. Lowercase each word's first byte."""
    joined = b" ".join([b"", *texts])

    def is_in(characters: str) -> np.ndarray:
        return np.frombuffer(
            joined.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )

    is_space = is_in(whitespace)
    is_letter = is_in(ascii_letters)
    is_word_start = np.append(False, is_space[:-1] | is_letter[:-1] & is_in(".,")[1:])
    starts = np.flatnonzero(
        pc.filter(is_word_start.view(np.uint8), ~is_space).to_numpy().view(bool)
    )
    data = np.frombuffer(
        bytearray(joined.translate(None, whitespace.encode())), np.uint8
    )
    data[starts] = np.frombuffer(data[starts].tobytes().lower(), np.uint8)
    text_bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    is_word_start &= ~is_space
    n_words = [
        np.count_nonzero(is_word_start[start:end])
        for start, end in pairwise(text_bounds)
    ]
    offsets = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *n_words]), words)


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode words as one string to reduce tokenizer calls, then map tokens back to words by start offset."""
    texts = [word.decode(errors="replace") for word in words]
    encoding = tokenizer.encode(" ".join(texts), add_special_tokens=False)
    token_starts = np.fromiter(chain.from_iterable(encoding.offsets), int)[::2]
    bounds = (
        np.searchsorted(
            token_starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        * TOKEN_DTYPE.itemsize
    )
    tokens = _packed(encoding.ids)
    return [tokens[start:end] for start, end in pairwise(bounds.tolist())]
