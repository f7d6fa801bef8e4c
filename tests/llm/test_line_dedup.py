"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import jobs, line_dedup
from undertone.llm.line_dedup import dedup_lines

pytestmark = pytest.mark.usefixtures("many_partitions")


def is_within_edit_distance(a, b, max_edits):
    if max_edits == 0 or a == b:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def order(document):
    doc_id, text = document
    return 2**63 - 1 if doc_id is None else doc_id, (
        xxh64_intdigest((text or "").encode(), 42) + 2**63
    ) % 2**64


def brute_force_dedup(documents, max_edits=1, min_chars=16):
    seen, results = defaultdict(set), {}
    for doc_id, text in sorted(set(documents), key=order):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                other
                for length in lengths
                if min(length, len(line)) >= min_chars
                for other in seen[length]
            )
            is_duplicate = line in seen[len(line)] or any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            )
            has_word = bool(line.encode().split())
            removed_indices += [line_index] * (has_word and is_duplicate)
            kept_lines += [line] * (not (has_word and is_duplicate))
            seen[len(line)].update([line] * has_word)
        results[doc_id, text] = removed_indices, text and "\n".join(kept_lines)
    return [(document[0], *results[document]) for document in documents]


def to_result_tuples(rows):
    return [(row.doc_id, row.removed_lines, row.kept_text) for row in rows]


def test_removes_exact_and_near_duplicate_lines(spark):
    lines = [
        "Page 1 of the manual",
        "Page 2 of the manual",  # substitution
        "Page 12 of the manual",  # insertion
        "Page 1 of the manua",  # deletion
        "Page 123 of the manual",  # only matches a line that is itself removed
        "Page 1 fo the manual",  # edit distance 2, although deleting one character from each line makes them equal
        "",
        "short 1",
        "short 2",
        "",
        "short 1",
    ]
    documents = [(2, f"{lines[0]}\nits own"), (1, "\n".join(lines))]
    assert_rows_equal(
        to_result_tuples(dedup_lines(corpus.table(spark, documents)).collect()),
        [
            (1, [1, 2, 3, 4, 10], f"{lines[0]}\n{lines[5]}\n\nshort 1\nshort 2\n"),
            (2, [0], "its own"),
        ],
    )


@pytest.mark.parametrize(
    "max_edits, min_chars, longest",
    [(1, 1, 140), (1, 16, 140), (0, 16, 140), (2, 8, 24)],
)
def test_random_edits_match_brute_force_across_line_lengths(
    spark, max_edits, min_chars, longest
):
    rng = random.Random(min_chars)
    lines = ["".join(rng.choices("abé😀 ", k=length)) for length in range(1, longest)]
    for _ in range(1200):
        line = rng.choice(lines)
        for _ in range(rng.randrange(max(3, max_edits + 2))):
            pos = rng.choice(
                [
                    0,
                    len(line) // 2,
                    max(len(line) - 1, 0),
                    len(line),
                    rng.randint(0, len(line)),
                ]
            )
            line = (
                line[:pos] + rng.choice(["", "a", "é"]) + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    documents = [(i, "\n".join(lines[i::200])) for i in range(200)]
    rows = dedup_lines(corpus.table(spark, documents), max_edits, min_chars).collect()
    assert_rows_equal(
        to_result_tuples(rows), brute_force_dedup(documents, max_edits, min_chars)
    )


def test_detects_edit_at_any_position_across_multiple_splits(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_PARTS", 3)
    monkeypatch.setattr(line_dedup, "LONGEST_BLOCK", 4)
    rng, texts = random.Random(0), []
    for pos in range(61):
        for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1), ("##", 1)):
            line = "".join(rng.choices("abé😀", k=60))
            texts.append(f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
    documents = list(enumerate(texts))
    assert_rows_equal(
        to_result_tuples(dedup_lines(corpus.table(spark, documents)).collect()),
        brute_force_dedup(documents),
    )


def test_edge_case_rows_long_lines_and_column_name_collisions(spark):
    line = corpus.generate_prose(5, 150_000)
    documents = [
        *corpus.edge_case_documents(),
        (7, line),
        (8, f"{line[:99_999]}#{line[99_999:]}"),
        (9, "z" * 4999),
    ]
    rows = dedup_lines(
        corpus.with_extra_columns(corpus.table(spark, documents), "kept_text")
    ).collect()
    assert_rows_equal(to_result_tuples(rows), brute_force_dedup(documents))
    corpus.assert_extra_columns_preserved(rows)


def test_empty_table_and_invalid_utf8(spark):
    assert dedup_lines(corpus.table(spark, [])).collect() == []
    counts_df = dedup_lines(corpus.invalid_utf8_documents(spark)).selectExpr(
        "doc_id", "size(removed_lines)"
    )
    assert_rows_equal(counts_df, [(0, 59), (1, 60)])


def test_job_on_sample_data(spark, data_dir):
    expected = brute_force_dedup(corpus.load_sample_documents(data_dir))
    assert_rows_equal(
        jobs.deduplicated_lines(spark, data_dir),
        [(i, len(removed), text) for i, removed, text in expected],
    )
