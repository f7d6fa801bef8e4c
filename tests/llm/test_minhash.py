"""Test MinHash fingerprints against a pure-Python reference implementation and exact Jaccard similarities."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpus
from undertone.llm import jobs
from undertone.llm.minhash import MinHasher


def spark_hash(*values: bytes) -> int:
    seed = 42
    for value in values:
        seed = xxh64_intdigest(value, seed)
    return (seed + 2**63) % 2**64 - 2**63


def as_bytes(value: int, n_bytes: int) -> bytes:
    return value.to_bytes(n_bytes, "little", signed=True)


def reference_fingerprint(text: str | None) -> bytes:
    word_hashes = [
        as_bytes(spark_hash(word), 8) for word in (text or "").lower().encode().split()
    ]
    bins = {}
    for shingle_hash in sorted(
        spark_hash(*word_hashes[i : i + 5]) for i in range(max(len(word_hashes) - 4, 1))
    ):
        bins.setdefault((shingle_hash >> 57) + 64, shingle_hash)

    def densify_bin(bin_key: bytes) -> int:
        probes = [
            spark_hash(bin_key, as_bytes(-attempt, 4)) % 128 for attempt in range(1, 9)
        ]
        probes += sorted(
            bins, key=lambda candidate: spark_hash(bin_key, as_bytes(candidate, 4))
        )
        return spark_hash(
            bin_key,
            as_bytes(
                next(bins[candidate] for candidate in probes if candidate in bins), 8
            ),
        )

    return bytes(
        (bins[b] if b in bins else densify_bin(as_bytes(b, 4))) % 256
        for b in range(128)
    )


def jaccard(a: str, b: str) -> float:
    left, right = ({*zip(*(text.split()[i:] for i in range(5)))} for text in (a, b))
    return len(left & right) / len(left | right)


def estimate_similarities(spark, hasher, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    pairs_df = hasher.fingerprint(
        hasher.fingerprint(pairs_df, text="a", name="x"), text="b", name="y"
    )
    return np.array(
        [row[0] for row in pairs_df.select(hasher.likeness("x", "y")).collect()]
    )


def test_edge_case_rows_match_reference_implementation(spark):
    documents = [
        *corpus.edge_case_documents(),
        *((n, corpus.generate_prose(n, n)) for n in range(1, 40)),
    ]
    rows = (
        MinHasher()
        .fingerprint(
            corpus.with_extra_columns(corpus.table(spark, documents), "fingerprint")
        )
        .collect()
    )
    assert len(rows) == len(documents)
    assert all(
        np.array(row.fingerprint, "<i8").tobytes() == reference_fingerprint(row.text)
        for row in rows
    )
    corpus.assert_extra_columns_preserved(rows)


@pytest.mark.parametrize(
    "hasher",
    [MinHasher(), MinHasher(n_bins=256, bits=1), MinHasher(n_bins=128, bits=2)],
    ids=str,
)
@pytest.mark.parametrize("n_words", [24, 600], ids=["mostly empty bins", "full bins"])
def test_jaccard_estimate_is_unbiased(spark, hasher, n_words):
    pairs = [
        (
            corpus.generate_prose(seed, n_words),
            f"{corpus.generate_prose(seed, n_words * 2 // 3)} {corpus.generate_prose(999 + seed, 8)}",
        )
        for seed in range(150)
    ]
    errors = estimate_similarities(spark, hasher, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.08


def test_similarity_of_equivalent_and_unrelated_short_texts(spark):
    assert set(
        estimate_similarities(
            spark, MinHasher(), [(None, " "), ("One  two", "one\ntwo"), ("x", "x")]
        )
    ) == {1.0}
    unrelated_scores = estimate_similarities(
        spark, MinHasher(), [(f"a{i}", f"b{i}") for i in range(600)]
    )
    assert unrelated_scores.min() == 0 and unrelated_scores.max() < 0.08


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    fingerprints_df = MinHasher().fingerprint(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert {
        len(row.fingerprint)
        for row in jobs.document_fingerprints(spark, data_dir).collect()
    } == {256}


def test_empty_table_invalid_utf8_and_invalid_config(spark):
    assert MinHasher().fingerprint(corpus.table(spark, [])).collect() == []
    assert (
        MinHasher()
        .fingerprint(corpus.invalid_utf8_documents(spark))
        .select("fingerprint")
        .distinct()
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="powers of two"):
        MinHasher(n_bins=100)
