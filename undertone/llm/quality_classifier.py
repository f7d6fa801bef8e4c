"""Document quality classifier: random-indexing word vectors, pooled per document and fed to a small neural network.

Random indexing (Sahlgren, "An Introduction to Random Indexing", 2005) assigns every word a fixed sparse *index vector*.
A word's embedding is the sum of its neighbours' index vectors across the corpus, which takes one pass and one
aggregation. Words are hashed into a fixed number of slots (the hashing trick), so the model size is independent of the
corpus and there are no out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from undertone.functions.sql import named
from undertone.llm.documents import to_binary, quote_identifier
from undertone.llm.network import Network
from undertone.llm.tasks import map_slices, iter_slices

# The word vector matrix takes 16 MB as float32.
N_SLOTS, N_DIMENSIONS = 1 << 16, 64
_INDEX_ENTRIES = 4
_N_FEATURES = 2 * N_DIMENSIONS + 3
_DIMENSIONS = [f"d{i}" for i in range(N_DIMENSIONS)]
_SLOTS_PER_BATCH = 4096


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: broadcast word vectors and a classifier network. Scores depend only on the document text."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> "QualityClassifier":
        """Build word vectors from all of ``docs`` and train the network on those labelled 0 or 1 in ``labels``.

        The network is trained on the driver, using at most ``max_examples`` documents sampled by id hash.
        Null ids and other label values are ignored, and multiple labels for the same id are averaged.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            build_word_vectors(docs, text=text)
        )
        sampled_labels = (
            labels.selectExpr(
                f"bigint({quote_identifier(key)}) AS id",
                f"double({quote_identifier(label)}) AS label",
            )
            .filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(*named(label="avg(label)"))
            .orderBy(xxhash64("id"))
            .limit(max_examples)
        )
        features = map_slices(
            lambda texts: list(pool_word_vectors(texts, vectors.value)),
            col("data"),
            "array<float>",
        )
        examples = (
            docs.select(
                expr(f"bigint({quote_identifier(key)}) AS id"),
                to_binary(text).alias("data"),
            )
            .join(broadcast(sampled_labels), "id")
            .select(
                xxhash64("id", "data").alias("order"),
                "label",
                features.alias("features"),
            )
            .orderBy("order")
            .limit(max_examples)
            .toArrow()
        )
        inputs = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_FEATURES)
        )
        return cls(vectors, Network.fit(inputs, examples["label"].to_numpy()))

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1. Rows are scored independently, and null text is treated as empty.

        A classifier trained without any labelled documents always returns 0.5.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            # Round off floating-point noise from the matrix product, which varies with the other rows in the batch.
            return self.network.probabilities(
                pool_word_vectors(texts, self.vectors.value)
            ).round(12)

        return docs.withColumn(
            "score", map_slices(score_batch, to_binary(text), "double")
        )


def build_word_vectors(docs: DataFrame, *, text: str = "text") -> np.ndarray:
    """Build a unit vector per slot from all adjacent word pairs in the corpus. Slots with no neighbours are zero."""
    schema = ", ".join(f"{name} long" for name in ("slot", *_DIMENSIONS))
    sums = (
        docs.select(to_binary(text))
        .mapInArrow(_sum_neighbours, schema)
        .groupBy("slot")
        .agg(*named(**{name: f"float(sum({name}))" for name in _DIMENSIONS}))
        .toArrow()
    )
    vectors = np.zeros((N_SLOTS, N_DIMENSIONS), np.float32)
    vectors[sums["slot"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in _DIMENSIONS]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def word_slots(text_bytes: bytes) -> np.ndarray:
    """Hash each word to its slot. Case and punctuation are preserved because they are strong quality signals."""
    return np.fromiter(map(crc32, text_bytes.split()), np.int64) % N_SLOTS


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, log word count and two lexical diversity measures."""
    features = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, text_bytes in zip(features, texts.to_pylist()):
        slots, counts = np.unique(word_slots(text_bytes), return_counts=True)
        if n_words := counts.sum():
            freqs = (counts / n_words).astype(np.float32)
            word_vectors = vectors[slots]
            mean = freqs @ word_vectors
            std = np.sqrt(
                np.maximum(freqs @ (word_vectors * word_vectors) - mean * mean, 0)
            )
            row[:] = np.concatenate(
                [mean, std, np.log([n_words, len(slots) / n_words, freqs @ freqs])]
            )
    return features


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Non-zero dimensions of each slot's index vectors, as a left and as a right neighbour. Entries alternate in sign.
    left_dims, right_dims = np.random.RandomState(0).randint(
        N_DIMENSIONS, size=(2, _INDEX_ENTRIES, N_SLOTS), dtype="u1"
    )
    sums = np.zeros((N_SLOTS, N_DIMENSIONS), np.int64)
    for batch in batches:
        for batch_slice in iter_slices(batch.column(0)):
            doc_slots = [
                word_slots(text_bytes) for text_bytes in batch_slice.to_pylist()
            ]
            left = np.concatenate([s[:-1] for s in doc_slots])
            right = np.concatenate([s[1:] for s in doc_slots])
            for words, neighbours, index_dims in (
                (right, left, left_dims),
                (left, right, right_dims),
            ):
                for entry, dimensions in enumerate(index_dims):
                    np.add.at(
                        sums.ravel(),
                        words * N_DIMENSIONS + dimensions[neighbours],
                        (-1) ** entry,
                    )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    for start in range(0, len(nonzero_slots), _SLOTS_PER_BATCH):
        slots = nonzero_slots[start : start + _SLOTS_PER_BATCH]
        yield pa.record_batch([slots, *sums[slots].T], ["slot", *_DIMENSIONS])
