"""Test suffix arrays and repeated-passage removal against brute-force implementations."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import jobs, repeats
from undertone.llm.repeats import remove_repeats
from undertone.llm.suffix_array import common_prefix_lengths, sort_suffixes

pytestmark = pytest.mark.usefixtures("many_partitions")


def brute_force_repeats(documents, window):
    texts = [(text or "").encode() for _, text in documents]
    hash_counts = Counter(
        hash(data[i : i + window])
        for data in texts
        for i in range(len(data) - window + 1)
    )
    for (doc_id, text), data in zip(documents, texts):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if hash_counts[hash(data[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        spans, kept_parts, start = [], [], 0
        for is_removed, run in groupby(repeat_mask):
            end = start + len(list(run))
            spans += [(start, end)] * is_removed
            kept_parts += [data[start:end]] * (not is_removed)
            start = end
        yield doc_id, spans, b"".join(kept_parts), text and "".join(
            part.decode(errors="ignore") for part in kept_parts
        )


def brute_force_passages(documents, n_words):
    doc_matches = [
        list(re.finditer(rb"\S+", (text or "").encode())) for _, text in documents
    ]
    doc_words = [tuple(match[0] for match in matches) for matches in doc_matches]
    doc_hashes = [
        [hash(words[i : i + n_words]) for i in range(len(words) - n_words + 1)]
        for words in doc_words
    ]
    hash_counts = Counter(ngram_hash for hashes in doc_hashes for ngram_hash in hashes)
    for matches, hashes in zip(doc_matches, doc_hashes):
        word_spans = merge_spans(
            (i, i + n_words)
            for i, ngram_hash in enumerate(hashes)
            if hash_counts[ngram_hash] > 1
        )
        yield [
            (matches[start].start(), matches[end - 1].end())
            for start, end in word_spans
        ]


def merge_spans(spans):
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def to_result_tuples(rows):
    return [
        (
            row.doc_id,
            [tuple(span) for span in row.repeated_spans],
            row.kept_bytes,
            row.kept_text,
        )
        for row in rows
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(b"\0ab\xff"), st.booleans()), min_size=1, max_size=60
    ),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_the_given_depth(flagged_bytes, depth):
    data = bytes(byte for byte, _ in flagged_bytes)
    start_mask = np.array([flag for _, flag in flagged_bytes])
    text = np.frombuffer(data, np.uint8)
    order = sort_suffixes(text, start_mask, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(np.flatnonzero(start_mask))
    assert all(
        a.ljust(depth, b"\0") <= b.ljust(depth, b"\0") for a, b in pairwise(prefixes)
    )
    assert list(common_prefix_lengths(text, order, depth)) == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_removes_repeats_from_known_examples(spark):
    documents = [
        (1, "xxabcdyy"),
        (2, "abcd"),
        (3, "qqqqq"),
        (4, "rrrr"),
        (5, "mn"),
        (6, "op"),
        (7, "mnop"),
    ]
    # The two accented letters share their first byte, so the span ends inside a character.
    documents += [(8, "1uvwé2"), (9, "3uvwè4")]
    assert_rows_equal(
        to_result_tuples(remove_repeats(corpus.table(spark, documents), 4).collect()),
        [
            (1, [(2, 6)], b"xxyy", "xxyy"),
            (2, [(0, 4)], b"", ""),
            (3, [(0, 5)], b"", ""),
            (4, [], b"rrrr", "rrrr"),
            (5, [], b"mn", "mn"),
            (6, [], b"op", "op"),
            (7, [], b"mnop", "mnop"),
            (8, [(1, 5)], b"1\xa92", "12"),
            (9, [(1, 5)], b"3\xa84", "34"),
        ],
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    documents = corpus.edge_case_documents()
    rows = remove_repeats(
        corpus.with_extra_columns(corpus.table(spark, documents), "kept_text")
    ).collect()
    assert_rows_equal(to_result_tuples(rows), brute_force_repeats(documents, 400))
    corpus.assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("window", [1, 24])
def test_splitting_skewed_anchors_finds_all_repeats(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "CROWDED_PIECES", 3)
    rng = random.Random(window)
    passage = corpus.generate_prose(1, 9)

    def make_noise():
        return "".join(rng.choices("abé", k=rng.randrange(30)))

    documents = [
        (
            i,
            make_noise()
            + passage[: rng.randrange(70)]
            + make_noise()[:5] * rng.randrange(9),
        )
        for i in range(300)
    ]
    rows = remove_repeats(corpus.table(spark, documents), window).collect()
    assert_rows_equal(to_result_tuples(rows), brute_force_repeats(documents, window))


def test_removes_both_word_level_and_byte_level_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_PIECES", 8)
    rng = random.Random(0)
    passage = corpus.generate_prose(2, 14).split()

    def make_text():
        prefix, suffix = (
            rng.choices(["a", "é", "b\u00a0c", "dd"], k=rng.randrange(12))
            for _ in range(2)
        )
        words = prefix + passage[: rng.randrange(15)] + suffix
        return "".join(
            word + rng.choice([" "] * 20 + ["\n", "\t\r", "\x0b\x0c"]) for word in words
        )

    documents = [(i, make_text()) for i in range(200)] + corpus.edge_case_documents()
    docs = corpus.with_extra_columns(
        corpus.table(spark, documents), "passage_spans", "mixed", "in_order"
    )
    rows = remove_repeats(docs, 40, passage_words=6).collect()
    expected = []
    reference_results = zip(
        documents,
        brute_force_repeats(documents, 40),
        brute_force_passages(documents, 6),
    )
    for (doc_id, text), (_, substring_spans, _, _), passage_spans in reference_results:
        spans = merge_spans(substring_spans + passage_spans)
        kept_bytes = bytearray((text or "").encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        expected.append((doc_id, spans, bytes(kept_bytes), passage_spans))
    actual = [
        (*result[:3], [tuple(span) for span in row.passage_spans])
        for result, row in zip(to_result_tuples(rows), rows)
    ]
    assert_rows_equal(actual, expected)
    corpus.assert_extra_columns_preserved(rows)


def test_removes_repeats_from_megabyte_near_duplicates(spark):
    text = random.Random(0).randbytes(500_000).hex()
    docs = corpus.table(
        spark,
        [
            (1, f"{text[:700_000]}X{text[700_000:]}"),
            (2, f"{text[:700_000]}Y{text[700_000:]}"),
        ],
    )
    spans = [(0, 700_000), (700_001, 1_000_001)]
    assert_rows_equal(
        to_result_tuples(remove_repeats(docs).collect()),
        [(1, spans, b"X", "X"), (2, spans, b"Y", "Y")],
    )


def test_handles_empty_table_and_invalid_utf8(spark):
    assert remove_repeats(corpus.table(spark, [])).collect() == []
    assert [
        row.kept_bytes
        for row in remove_repeats(corpus.invalid_utf8_documents(spark)).collect()
    ] == [b"", b""]


def test_job_reports_a_passage_of_short_words_without_removing_it(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    documents = [
        (1, f"één {passage}"),
        (2, f"{passage} two"),
        (3, passage.removeprefix("w0 ")),
        (4, None),
    ]
    corpus.table(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            len(data := (text or "").encode()),
            0,
            0,
            sha256(data).hexdigest(),
            n,
            n > 0,
        )
        for (doc_id, text), n in zip(documents, [len(passage), len(passage), 0, 0])
    ]
    assert_rows_equal(jobs.repeated_passages(spark, str(tmp_path)), expected)


def test_job_on_sample_data(spark, data_dir):
    expected = [
        (
            doc_id,
            len(kept_bytes) + (n := sum(end - start for start, end in spans)),
            n,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes, _ in brute_force_repeats(
            corpus.load_sample_documents(data_dir), 400
        )
    ]
    passages = brute_force_passages(corpus.load_sample_documents(data_dir), 51)
    expected = [
        (*row, sum(end - start for start, end in spans), bool(spans))
        for row, spans in zip(expected, passages)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, data_dir), expected)
