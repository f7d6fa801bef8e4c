"""Test the token store and sequence packing against the tokenizers library and list-based implementations."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, batched
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import jobs, tokenizing
from undertone.llm.packing import (
    assign_slots,
    pack_documents,
    plan_slots,
    build_sequences,
)
from undertone.llm.token_store import TokenStore
from undertone.llm.tokenizing import TokenEncoder
from undertone.llm.wavelet import WaveletMatrix

pytestmark = pytest.mark.usefixtures("many_partitions")


@cache
def library(name):
    return Tokenizer.from_file(corpus.vocabulary_path(name))


def reference_token_ids(text, name="word_bpe_49k.json"):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 1]


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder(spark):
    return jobs.word_encoder(spark)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_when_cache_is_full(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 50)
    rng = random.Random(0)
    parts = [
        *"aeΣİ'sT1é!<😀 \t\n\r\x0b\x0c\x1c\x85\u00a0\u0301\u2003",
        "<|endoftext|>",
        "'re",
    ]
    documents = [
        *corpus.edge_case_documents(),
        *((i, "".join(rng.choices(parts, k=40))) for i in range(500)),
    ]
    tokens_col = TokenEncoder(spark, corpus.vocabulary_path(name), 1).column()
    rows = corpus.table(spark, documents, 9).select("text", tokens_col).collect()
    assert all(
        actual == as_bytes(reference_token_ids(text, name)) for text, actual in rows
    )
    assert corpus.invalid_utf8_documents(spark).select(tokens_col).first()[
        0
    ] == as_bytes(reference_token_ids(corpus.REPAIRED_UTF8, name))


@pytest.mark.parametrize(
    "size, n_ids",
    [(0, 5), (1, 1), (511, 2), (512, 7), (1025, 300), (4096, 50_000), (99, 2**32)],
)
def test_wavelet_matrix_queries_match_numpy(size, n_ids):
    ids = np.random.default_rng(size).integers(n_ids, size=size, dtype=np.uint32)
    matrix = WaveletMatrix(
        [plane.packed for plane in WaveletMatrix.of(ids).planes], size
    )
    assert np.array_equal(matrix.ids(), ids) and np.array_equal(
        matrix.at(np.arange(size)), ids
    )
    for token in [*ids[:20].tolist(), 0, -1, n_ids, 2**40]:
        assert np.array_equal(matrix.positions(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.sum(ids == token)
        assert matrix.count(token, size // 3, size // 2) == np.sum(
            ids[size // 3 : size // 2] == token
        )


def test_store_reads_counts_and_locates_tokens_in_edge_case_documents(
    spark, encoder, tmp_path
):
    documents = [
        *corpus.edge_case_documents(),
        *((i * 3, corpus.generate_prose(i, i)) for i in range(120)),
    ]
    docs = corpus.with_extra_columns(corpus.table(spark, documents), "shard")
    TokenStore.write(docs, str(tmp_path), encoder, shard_tokens=2000)
    store = TokenStore(spark, str(tmp_path))
    rows = store.documents().orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, row.tokens) for row in rows],
        [(i, as_bytes(reference_token_ids(text))) for i, text in documents],
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [2**63 - 1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)
    assert (
        store.manifest.count() == len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 8
    )

    token_stream = np.frombuffer(b"".join(row.tokens for row in rows), "<u4").tolist()
    query_tokens = [1, token_stream[500], 60_000]
    assert_rows_equal(
        store.count(query_tokens),
        [(token, token_stream.count(token)) for token in query_tokens],
    )
    assert_rows_equal(
        store.occurrences(1),
        [(r.start + r.n_tokens - 1, r.doc_id, r.n_tokens - 1) for r in rows],
    )
    assert_rows_equal(store.read(1500, 9000), list(enumerate(token_stream))[1500:9000])
    assert store.read(len(token_stream), len(token_stream) + 9).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs, str(tmp_path), encoder)


def test_store_job_on_sample_data(spark, data_dir):
    documents = sorted(corpus.load_sample_documents(data_dir))
    tokens = [reference_token_ids(text) for _, text in documents]
    starts = [0, *accumulate(map(len, tokens))]
    expected = [
        (i, start, len(ids), crc32(as_bytes(ids)))
        for (i, _), start, ids in zip(documents, starts, tokens)
    ]
    assert_rows_equal(jobs.stored_tokens(spark, data_dir), expected)


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validated_sequence_lengths(placements):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_packing_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], []
    for slots in plan_slots(histogram, 30):
        for rank in range(slots.first_rank, slots.end_rank):
            sequence_idx, slot_idx = divmod(rank - slots.first_rank, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence_idx,
                    slots.first_offset + slot_idx * slots.length,
                    slots.length,
                )
            )
            ranks.append((slots.length, rank))
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in histogram.items() for rank in range(n)
    )
    assert validated_sequence_lengths(placements) == reference_best_fit(
        Counter(histogram).elements(), 30
    )


def test_edge_case_documents_are_packed_into_sequences_without_token_loss(
    spark, encoder
):
    documents = [
        *corpus.edge_case_documents(),
        *((i, "the same few words") for i in range(300)),
    ]
    packed_df = pack_documents(
        corpus.with_extra_columns(corpus.table(spark, documents)), encoder, 128
    )
    rows = packed_df.orderBy("sequence_id", "offset").collect()
    expected = [
        (doc_id, chunk_idx, chunk_idx * 128, len(ids), as_bytes(ids))
        for doc_id, text in documents
        for chunk_idx, ids in enumerate(batched(reference_token_ids(text), 128))
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert validated_sequence_lengths(placements) == reference_best_fit(
        [row.length for row in rows], 128
    )
    sequences = build_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.tokens for row in sequences) == b"".join(
        row.tokens for row in rows
    )
    assert [offset for row in sequences for offset in row.offsets] == [
        row.offset for row in rows
    ]


def test_slot_assignment_is_independent_of_partitioning_and_validates_lengths(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS rank", "if(id % 3 = 0, 7, id % 50 + 1) AS length", "0 AS offset"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(assign_slots(chunks_df.repartition(n), 50).collect()) for n in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len(single_partition_rows) == 3000
    )
    with pytest.raises(ValueError, match="40 pieces"):
        assign_slots(chunks_df, 49)


def test_packing_job_on_sample_data(spark, data_dir):
    rows = jobs.packed_pieces(spark, data_dir).collect()
    expected = [
        (doc_id, chunk_idx, chunk_idx * 4096, len(ids), crc32(as_bytes(ids)))
        for doc_id, text in corpus.load_sample_documents(data_dir)
        for chunk_idx, ids in enumerate(batched(reference_token_ids(text), 4096))
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    sequence_lengths = validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


def test_handles_empty_table(spark, encoder, tmp_path):
    empty_df = corpus.table(spark, [])
    assert pack_documents(empty_df, encoder).collect() == []
    store = TokenStore.write(empty_df, str(tmp_path), encoder)
    assert store.documents().collect() == store.count([1]).collect() == []
