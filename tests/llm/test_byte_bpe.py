"""Test byte-level BPE against tiktoken and the algorithm's definition."""

import base64
import random
import sys
import unicodedata
from functools import cache
from hashlib import sha256
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import jobs
from undertone.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    MergeTree,
    split_at_match_boundaries,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTES = {bytes([byte]): byte for byte in range(256)}


@cache
def library():
    lines = map(
        bytes.split, Path(corpus.vocabulary_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.from_file(spark, corpus.vocabulary_path(RANK_FILE))


@settings(max_examples=500)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", max_size=60),
)
def test_encoding_is_independent_of_split_point_for_any_vocabulary(tokens, text):
    ranks = BYTES | {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    data = text.encode()
    tree = MergeTree(ranks, {rank: token for token, rank in ranks.items()}, {})
    expected = tree.merge(data)
    assert tree.merge_by_heap(data) == expected
    assert all(
        tree.join(tree.encode(data[:pos]), tree.encode(data[pos:])) == expected
        for pos in range(len(data) + 1)
    )
    assert b"".join(map(tree.spellings.get, expected)) == data
    encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert tree.encode_pieces([text]) == encoding.encode_ordinary(text)


@settings(max_examples=2000)
@given(
    st.lists(
        st.text("   \n\t\u00a0\x1c\x7fasZé1'.,@[", max_size=12), min_size=1, max_size=4
    )
)
def test_word_splitting_preserves_regex_matches(texts):
    split_texts = split_at_match_boundaries(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    for text, words in zip(texts, split_texts, strict=True):
        matches = regex.findall(SPLIT_PATTERN, text)
        assert [
            match
            for word in words
            for match in regex.findall(SPLIT_PATTERN, word.decode())
        ] == matches
        assert all(regex.findall(SPLIT_PATTERN, match) == [match] for match in matches)


def test_custom_pattern_can_match_across_words(spark):
    codec = BytePairCodec(spark, BYTES | {b"a ": 256, b"a b": 300}, r"[^\n]+|\n")
    row = codec.decode(codec.encode(corpus.table(spark, [(1, "a b\na c")]))).first()
    assert (row.token_ids, row.decoded) == ([300, 10, 256, 99], b"a b\na c")


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec):
    assigned_chars = (
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in "Cn Cs Co"
    )
    texts = [
        "".join(f"a{c}1{c} {c}" for c in batch)
        for batch in batched(assigned_chars, 20_000)
    ]
    texts += [
        " " * 3000 + "x",
        "=" * 4097,
        "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    ]
    documents = [*corpus.edge_case_documents(), *enumerate(texts)]
    docs = corpus.with_extra_columns(corpus.table(spark, documents), "token_ids")
    rows = codec.decode(codec.encode(docs)).toArrow().to_pylist()
    assert len(rows) == len(documents)
    for row in rows:
        assert row["token_ids"] == library().encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    corpus.assert_extra_columns_preserved(rows)


def test_long_runs_with_cascading_boundary_merges_match_tiktoken(spark, codec):
    texts = [unit * (2**15 - 1) for unit in ("a", ".", "ha")]
    for row in codec.encode(corpus.table(spark, enumerate(texts))).collect():
        assert row.token_ids == library().encode_ordinary(row.text)


def test_invalid_and_empty_inputs(spark, codec):
    token_ids_df = spark.sql(
        "VALUES (NULL), (array(64, NULL)), (array(-1)), (array(99999)), (array()) AS t(token_ids)"
    )
    assert [row.decoded for row in codec.decode(token_ids_df).collect()] == [
        None,
        None,
        None,
        None,
        b"",
    ]
    assert (
        codec.decode(codec.encode(corpus.invalid_utf8_documents(spark)))
        .first()
        .decoded.decode()
        == corpus.REPAIRED_UTF8
    )
    assert codec.decode(codec.encode(corpus.table(spark, []))).collect() == []
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec(spark, {b"a": 0})


def test_job_on_sample_data(spark, data_dir):
    expected = []
    for doc_id, text in corpus.load_sample_documents(data_dir):
        token_ids = library().encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(jobs.byte_pair_round_trip(spark, data_dir), expected)
