"""Test SimHash fingerprints, bit-sliced search and near-duplicate clustering against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import jobs, simhash
from undertone.llm.bit_slices import find_close_pairs
from undertone.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
    spanning_edges,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def edges_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_components(documents):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = reference_components(
        fingerprints, edges_within_radius(fingerprints, 4)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def generate_clustered_fingerprints(seed, n):
    rng, fingerprints = random.Random(seed), []
    for _ in range(n):
        base_fp = (
            rng.choice(fingerprints)
            if fingerprints and rng.random() < 0.9
            else rng.getrandbits(64)
        )
        fingerprints.append(
            base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 31, 63])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = generate_clustered_fingerprints(radius, 1400)
    ends = np.repeat([1, 64, 128, 131, 1400], [1, 63, 64, 3, 1269])
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected = np.argwhere(np.triu(distances <= radius, 1) & (ends[:, None] == ends))
    assert np.array_equal(
        np.hstack(
            [np.stack(pairs) for pairs in find_close_pairs(fingerprints, ends, radius)]
        ).T,
        expected,
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**15])
def test_at_least_one_bucket_mask_excludes_any_four_flipped_bits(n_fingerprints):
    masks = bucket_masks(n_fingerprints, 4)
    rng = random.Random(0)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARE_ROWS", 4)
    fingerprints = set(generate_clustered_fingerprints(5, 600).tolist())
    edges = spanning_edges(
        spark.createDataFrame(list(fingerprints), "long").toDF("fingerprint"), 4
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, edges_within_radius(fingerprints, 4)
    )


def generate_near_duplicates():
    words = corpus.generate_prose(7, 600).split()
    overlapping_docs = [(i, " ".join(words[i * 2 : 500 + i * 2])) for i in range(40)]
    return overlapping_docs + [
        (100 + i, corpus.generate_prose(8, 60, "ka ti mo").upper()[: 999 + i])
        for i in range(30)
    ]


def test_clusters_edge_cases_and_transitive_near_duplicates(spark):
    documents = [
        *corpus.edge_case_documents(),
        *generate_near_duplicates(),
        (99, corpus.generate_prose(8, 60, "ka ti mo")),
        (98, "w x " * 40_000),
    ]
    rows = cluster_near_duplicates(
        corpus.with_extra_columns(corpus.table(spark, documents), "fingerprint")
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows],
        brute_force_components(documents),
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    documents = corpus.edge_case_documents() + generate_near_duplicates()
    docs = corpus.with_extra_columns(corpus.table(spark, documents))
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    reference_rows = list(brute_force_components(documents))
    fingerprints = [fp for _, fp, _ in reference_rows]
    components = reference_components(
        fingerprints, edges_within_radius(fingerprints, 4)
    )
    clusters = {
        (component_id, min(components[fp])) for _, fp, component_id in reference_rows
    }
    assert Counter(row.doc_id for row in rows) == Counter(
        component_id for component_id, _ in clusters
    )
    assert deduplicated_df.columns == docs.columns
    corpus.assert_extra_columns_preserved(rows)


def test_handles_empty_table_and_invalid_utf8(spark):
    assert cluster_near_duplicates(corpus.table(spark, [])).collect() == []
    assert drop_near_duplicates(corpus.invalid_utf8_documents(spark)).count() == 1


def test_job_on_sample_data(spark, data_dir):
    expected = brute_force_components(corpus.load_sample_documents(data_dir))
    assert_rows_equal(
        jobs.simhash_classes(spark, data_dir),
        [(i, f"{fp:016x}", component_id) for i, fp, component_id in expected],
    )
