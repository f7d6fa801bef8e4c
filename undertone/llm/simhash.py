"""Near-duplicate detection by SimHash (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).

The 64 bits are split into blocks. Fingerprints within Hamming distance ``radius`` differ in at most that many blocks,
so they share a bucket for some combination of the remaining blocks and no pair is missed. Fingerprints are
deduplicated before the search, skewed buckets are split into tiles, and each task emits a spanning forest rather than
all of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from xxhash import xxh64_intdigest

from undertone.functions.sql import named
from undertone.llm.bit_slices import unpack_bits, find_close_pairs
from undertone.llm.documents import (
    IDENTITY_COLUMNS,
    MAX_ID,
    to_binary,
    identity_columns,
    quote_identifier,
)
from undertone.llm.tasks import map_slices, rebatch_by_key
from undertone.operators.graphs import connected_components, merge_components
from undertone.operators.sequences import top_n_per_key
from undertone.sources.workspace import materialize, materialize_result

# Larger buckets are salted into sub-buckets of about this many fingerprints. A tile is a pair of sub-buckets.
SHARE_ROWS = 2048
_TYPICAL_BUCKET_ROWS = 256
_SEARCH_BATCH_SIZE = 8192
_SHINGLE_BATCH_SIZE = 50_000
_SEED = 42


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return the id, ``fingerprint`` and ``component_id`` of every row.

    Two documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the
    smallest id in the document's connected component, and is null only if all ids in it are null. Blank and null
    texts have fingerprint 0 and are clustered like any other. Duplicate input rows are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, key, text)
    representatives = materialize_result(
        lambda: _cluster_representatives(fingerprints, radius)
    )
    return fingerprints.join(representatives, "fingerprint").selectExpr(
        f"given_id AS {quote_identifier(key)}",
        "fingerprint",
        "first.given_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_near_duplicates`` cluster: the one with the smallest id.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, the choice is arbitrary.
    """
    representatives = materialize_result(
        lambda: _cluster_representatives(
            _compute_fingerprints(docs, shingle_words, key, text), radius
        )
    )
    representative_keys = representatives.filter("leads").select(
        "first.id", "first.text_hash"
    )
    unique_docs = top_n_per_key(
        docs.select(*identity_columns(key, text), struct("*").alias("row")),
        1,
        IDENTITY_COLUMNS,
        ["id"],
    )
    return unique_docs.join(representative_keys, IDENTITY_COLUMNS, "left_semi").select(
        "row.*"
    )


def simhash(data: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of UTF-8 bytes. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words (or all words, if there are fewer), ASCII-lowercased and joined
    with single spaces.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        n_shingles = len(words) - shingle_size + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            shingles = zip(
                *(
                    words[i : i + _SHINGLE_BATCH_SIZE]
                    for i in range(start, start + shingle_size)
                )
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
            )
            bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
            "little",
            signed=True,
        )

    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_slices(
        lambda texts: list(map(compute_fingerprint, texts.to_pylist())), data, "long"
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, key: str, text: str
) -> DataFrame:
    fingerprint = simhash(to_binary(text), shingle_words).alias("fingerprint")
    return materialize(
        docs.select(
            *identity_columns(key, text),
            col(quote_identifier(key)).alias("given_id"),
            fingerprint,
        )
    )


def _cluster_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each ``fingerprint`` to its cluster's representative, ``first``. ``leads`` flags the representative's own."""
    min_doc = (
        f"min((id, id = {MAX_ID}L AND given_id IS NULL AS no_id, text_hash, given_id))"
    )
    vertices = materialize(fingerprints.groupBy("fingerprint").agg(*named(own=min_doc)))
    components = materialize(
        connected_components(spanning_edges(vertices.select("fingerprint"), radius))
    )
    members = materialize(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = materialize(
        members.groupBy("component").agg(*named(leader="min(own)"))
    )
    assignments = vertices.join(
        members.join(representatives, "component").select("fingerprint", "leader"),
        "fingerprint",
        "left",
    )
    return assignments.selectExpr(
        "fingerprint",
        "coalesce(leader, own) AS first",
        "leader IS NULL OR leader = own AS leads",
    )


def spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``a, b`` between unique fingerprints, with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    bucket_keys = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in bucket_masks(fingerprints.count(), radius)
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_keys})) AS bucket"
    )
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").count().filter(f"count > {SHARE_ROWS}")
    )
    tiles = (
        bucketed.join(skewed_buckets, "bucket", "left")
        .selectExpr("*", f"ceil(coalesce(count, 1) / {SHARE_ROWS}) AS n_shares")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_shares) AS own",
            "explode(sequence(0L, n_shares - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_search_tiles, radius=radius), "a long, b long"
    )


def bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    More blocks mean more masks but smaller buckets. The block count affects only the search cost, not the result.
    """
    for n_blocks in range(radius + 1, min(radius + 4, 64) + 1):
        if n_fingerprints <= _TYPICAL_BUCKET_ROWS * 2 ** (
            64 * (n_blocks - radius) / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, n_blocks - radius)
    ]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", _SEARCH_BATCH_SIZE):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for a, b in find_close_pairs(
            fingerprints, np.searchsorted(tiles, tiles, "right"), radius
        ):
            roots = merge_components(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )
