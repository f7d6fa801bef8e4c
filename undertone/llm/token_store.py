"""Compressed storage for a tokenized corpus that supports range reads, counts and searches without full decoding.

The corpus is a single token stream, ordered by document id and sharded at document boundaries. A store is a directory
with two Parquet tables. ``shards`` has one Zstandard-compressed file per shard, whose single row holds the bit planes
of its wavelet matrix and its document ids and lengths. ``manifest`` is written last and records each shard's start
offset in the stream. Spark commits the files, so an executor failure leaves no partial or duplicate shards.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from undertone.functions.sql import named
from undertone.llm.documents import (
    IDENTITY_COLUMNS,
    to_binary,
    identity_columns,
    quote_identifier,
)
from undertone.llm.tasks import iter_slices
from undertone.llm.tokenizing import ENCODE_BATCH_BYTES, TOKEN_DTYPE, TokenEncoder
from undertone.llm.wavelet import WaveletMatrix
from undertone.operators.sequences import with_running_aggregates
from undertone.sources.workspace import materialize

_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
_MANIFEST_SCHEMA = "shard long, n_tokens long, shard_start long"
# A shard id holds the partition id in its high bits and a per-partition counter in this many low bits.
_SHARD_BITS = 24


class TokenStore:
    """A token store located in ``folder``. Positions are zero-based offsets into the global token stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TokenEncoder,
        shard_tokens: int = 1 << 22,
        *,
        key: str = "doc_id",
        text: str = "text",
    ) -> "TokenStore":
        """Tokenize all rows, including duplicates, into a new store. Fail without overwriting if one already exists.

        A shard is flushed once it reaches ``shard_tokens``; documents are never split, regardless of length. Null text
        is treated as empty. Null ids sort last, and ties on id are broken by a hash of the text.
        """
        doc_id = col(quote_identifier(key)).cast("long").alias("doc_id")
        keyed_docs = docs.select(
            *identity_columns(key, text), doc_id, to_binary(text).alias("data")
        )
        sorted_df = keyed_docs.repartitionByRange(
            *IDENTITY_COLUMNS
        ).sortWithinPartitions(*IDENTITY_COLUMNS)
        shards = sorted_df.mapInArrow(
            partial(_build_shards, encoder=encoder, shard_tokens=shard_tokens),
            _SHARD_SCHEMA,
        )
        write_options = {
            "maxRecordsPerFile": 1,
            "compression": "zstd",
            "parquet.enable.dictionary": False,
        }
        shards.write.options(**write_options).parquet(f"{folder}/shards")

        sizes = materialize(
            docs.sparkSession.read.schema("shard long, n_tokens long").parquet(
                f"{folder}/shards"
            )
        )
        aggs = {"shard_start": ("sum", "n_tokens")}
        manifest = with_running_aggregates(
            sizes, [], ["shard"], aggs, block=f"shiftright(shard, {_SHARD_BITS + 6})"
        )
        manifest.write.parquet(f"{folder}/manifest")
        return cls(docs.sparkSession, folder)

    def documents(self, with_tokens: bool = True) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32`` and, optionally, ``tokens`` as little-endian uint32 ids."""
        schema = (
            "shard long, doc_id long, start long, n_tokens long, ids_crc32 long"
            + ", tokens binary" * with_tokens
        )

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, matrix in _iter_wavelet_matrices(batches):
                lengths = row["lengths"].values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                tokens = [
                    ids.astype(TOKEN_DTYPE).tobytes()
                    for ids in np.split(matrix.ids(), starts[1:])
                ]
                doc_batch = _int64_batch(
                    shard=np.full(len(lengths), row["shard"].as_py()),
                    doc_id=row["doc_ids"].values,
                    start=starts,
                    n_tokens=lengths,
                    ids_crc32=list(map(crc32, tokens)),
                )
                yield from iter_slices(
                    doc_batch.append_column("tokens", pa.array(tokens))
                    if with_tokens
                    else doc_batch
                )

        return self._placed(self._shards.mapInArrow(decode_shards, schema), "start")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return the frequency of each given token id as ``token, n``. An empty store returns no rows."""
        distinct_tokens = sorted(set(tokens))

        def count_in_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, matrix in _iter_wavelet_matrices(batches):
                yield _int64_batch(
                    token=distinct_tokens,
                    n=[matrix.count(token) for token in distinct_tokens],
                )

        counts = self._planes().mapInArrow(count_in_shards, "token long, n long")
        return counts.groupBy("token").agg(*named(n="sum(n)"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the global ``position``, ``doc_id`` and ``doc_offset`` of every occurrence of a token id."""

        def find_in_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, matrix in _iter_wavelet_matrices(batches):
                positions = matrix.positions(token)
                starts = np.append(0, np.cumsum(row["lengths"].values))
                doc_indices = np.searchsorted(starts, positions, "right") - 1
                yield _int64_batch(
                    shard=np.full(len(positions), row["shard"].as_py()),
                    position=positions,
                    doc_id=row["doc_ids"].values.take(doc_indices),
                    doc_offset=positions - starts[doc_indices],
                )

        matches = self._shards.mapInArrow(
            find_in_shards, "shard long, position long, doc_id long, doc_offset long"
        )
        return self._placed(matches, "position")

    def read(self, start: int, end: int) -> DataFrame:
        """Return ``position, token`` for the range ``[start, end)``, loading only the shards that overlap it."""

        def read_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, matrix in _iter_wavelet_matrices(batches):
                offset = row["shard_start"].as_py()
                for positions in iter_slices(
                    pa.array(
                        np.arange(max(start, offset), min(end, offset + matrix.size))
                    )
                ):
                    yield _int64_batch(
                        position=positions,
                        token=matrix.at(positions.to_numpy() - offset),
                    )

        in_range = self.manifest.filter(
            f"shard_start < {end}L AND shard_start + n_tokens > {start}L"
        ).drop("n_tokens")
        shards = self._planes().filter(
            col("shard").between(
                *in_range.selectExpr("min(shard)", "max(shard)").first()
            )
        )
        return shards.join(in_range, "shard").mapInArrow(
            read_range, "position long, token long"
        )

    def _planes(self) -> DataFrame:
        return self._shards.select("shard", "n_tokens", "planes")

    def _placed(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert shard-relative positions to global stream positions."""
        joined = df.join(self.manifest.drop("n_tokens"), "shard")
        return joined.withColumn(
            position_col, col(position_col) + col("shard_start")
        ).drop("shard", "shard_start")


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId() << _SHARD_BITS
    buffer = []
    n_bytes = 0
    for batch in batches:
        for chunk in iter_slices(batch, ENCODE_BATCH_BYTES):
            for document in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["data"])
            ):
                buffer.append(document)
                n_bytes += len(document[1])
                if n_bytes >= shard_tokens * TOKEN_DTYPE.itemsize:
                    yield _shard_row(shard_id, *zip(*buffer))
                    shard_id, buffer, n_bytes = shard_id + 1, [], 0
    if buffer:
        yield _shard_row(shard_id, *zip(*buffer))


def _shard_row(
    shard_id: int, doc_ids: Sequence[int | None], tokens: Sequence[bytes]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.frombuffer(b"".join(tokens), TOKEN_DTYPE))
    columns = {
        "shard": [shard_id],
        "n_tokens": [matrix.size],
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": [[len(data) // TOKEN_DTYPE.itemsize for data in tokens]],
        "planes": [[plane.packed for plane in matrix.planes]],
    }
    return pa.record_batch(columns)


def _iter_wavelet_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, WaveletMatrix]]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield row, WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())


def _int64_batch(**columns: Sequence[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
