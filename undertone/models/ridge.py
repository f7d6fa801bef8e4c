"""Learn one weight per lemma from human labels, using ridge regression without an intercept.

The solver uses the conjugate gradient method. Posts are hash-partitioned once into blocks (``_Lot``) and cached on the
executors. As in MLlib's linear models, each iteration broadcasts and aggregates one value per lemma, so no posts are
shuffled. The solver is warm-started from the average of the per-block solutions (Zhang, Duchi and Wainwright, "Divide
and Conquer Kernel Ridge Regression", COLT 2013), which saves many iterations.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from undertone.functions.sql import named
from undertone.operators.lexicon_edits import to_lexicon
from undertone.sources.workspace import materialize, materialize_result

# Target number of (post, lemma) pairs per block.
LOT_USES = 1_000_000
_STEPS_PER_BLOCK = 500
_PACKED_SCHEMA = "numbers binary, post binary, lemma binary, label binary"


def learn_weights(
    labelled_posts: DataFrame,
    min_posts: int = 5,
    penalty: float = 10.0,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return ``lemma, n_posts, weight`` for ``lemmas`` that occur in at least ``min_posts`` posts with a ``verdict``.

    A post's prediction is the sum of its distinct lemmas' weights, with a target of 1 for Positive and -1 for Negative.
    Each weight is within ``tolerance`` of the solution minimizing the sum of squared errors plus ``penalty`` times the
    squared L2 norm of the weights.
    """
    return materialize_result(
        lambda: _learn_weights(labelled_posts, min_posts, penalty, tolerance)
    )


def weights_to_lexicon(weights: DataFrame) -> DataFrame:
    """Convert weights to a lexicon. A weight of 1 reaches the target alone, so it maps to the maximum valence, 4."""
    return to_lexicon(
        weights.selectExpr(
            "lemma AS word", "greatest(-4D, least(4D, 4 * weight)) AS valence"
        )
    )


def _learn_weights(
    labelled_posts: DataFrame, min_posts: int, penalty: float, tolerance: float
) -> DataFrame:
    spark = labelled_posts.sparkSession
    post_lemmas = materialize(
        labelled_posts.selectExpr(
            "monotonically_increasing_id() AS post", "verdict", "lemmas"
        ).selectExpr(
            "post",
            "if(verdict = 'Positive', 1Y, -1Y) AS label",
            "explode(array_distinct(lemmas)) AS lemma",
        )
    )
    counts = (
        post_lemmas.filter("lemma IS NOT NULL")
        .groupBy("lemma")
        .count()
        .filter(f"count >= {min_posts}")
    )
    indexed_counts = (
        materialize(counts).rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    )
    vocabulary = materialize(
        spark.createDataFrame(
            indexed_counts, "lemma string, n_posts bigint, number int"
        )
    )
    entries = materialize(
        post_lemmas.join(vocabulary, "lemma").select("post", "label", "number")
    )

    n_lemmas = vocabulary.count()
    n_lots = entries.count() // LOT_USES + 1
    packed = entries.groupBy(
        *named(lot=f"pmod(xxhash64(post), {n_lots})")
    ).applyInArrow(_pack_block, _PACKED_SCHEMA)
    blocks = (
        materialize(packed).rdd.map(_Lot.unpack).persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        weights = (
            _solve(blocks, n_lots, n_lemmas, penalty, tolerance)
            if n_lemmas
            else np.zeros(0)
        )
    finally:
        blocks.unpersist()
    weights_df = spark.createDataFrame(
        pa.table({"number": np.arange(n_lemmas, dtype=np.int32), "weight": weights})
    )
    return vocabulary.join(weights_df, "number").select("lemma", "n_posts", "weight")


def _pack_block(uses: pa.Table) -> pa.Table:
    """Serialize a block's (post, lemma) pairs into one row, using zero-based local post and lemma indices."""
    posts, lemmas = (
        uses[name].combine_chunks().dictionary_encode() for name in ("post", "number")
    )
    arrays = {
        "numbers": lemmas.dictionary,
        "post": posts.indices,
        "lemma": lemmas.indices,
        "label": uses["label"],
    }
    return pa.table(
        {name: [values.to_numpy().tobytes()] for name, values in arrays.items()}
    )


@dataclass(frozen=True)
class _Lot:
    """A block of the sparse design matrix, holding the ``post``, ``lemma`` and ``label`` of each nonzero entry.

    ``numbers`` maps local lemma indices to global vocabulary indices.
    """

    numbers: np.ndarray
    post: np.ndarray
    lemma: np.ndarray
    label: np.ndarray

    @classmethod
    def unpack(cls, row: Row) -> "_Lot":
        indices = (
            np.frombuffer(row[name], np.int32) for name in ("numbers", "post", "lemma")
        )
        return cls(*indices, np.frombuffer(row.label, np.int8))

    def n_posts(self) -> np.ndarray:
        return np.bincount(self.lemma)

    def label_sums(self) -> np.ndarray:
        return np.bincount(self.lemma, self.label)

    def prediction_sums(self, weights: np.ndarray) -> np.ndarray:
        """For each lemma, sum the predictions under ``weights`` over the posts that contain it."""
        return np.bincount(
            self.lemma, np.bincount(self.post, weights[self.lemma])[self.post]
        )

    def solve(self, penalty: float) -> np.ndarray:
        """Fit weights on this block alone. They are only a warm start, so the solver may stop before converging."""
        initial_weights = np.zeros(len(self.numbers))
        steps = _conjugate_gradients(
            self.prediction_sums,
            self.label_sums(),
            self.n_posts(),
            penalty,
            initial_weights,
        )
        return next(
            weights
            for n, (weights, _, rho) in enumerate(steps)
            if rho < 1e-12 or n == _STEPS_PER_BLOCK
        )


def _solve(
    blocks: RDD, n_lots: int, n_lemmas: int, penalty: float, tolerance: float
) -> np.ndarray:
    """Fit weights across all blocks. Each weight's error is bounded by the residual norm divided by the penalty."""

    def sum_over_blocks(block_fn: Callable[[_Lot], np.ndarray]) -> np.ndarray:
        def sum_partition(partition: Iterable[_Lot]) -> list[np.ndarray]:
            total = np.zeros(n_lemmas)
            for block in partition:
                total[block.numbers] += block_fn(block)
            return [total]

        return blocks.mapPartitions(sum_partition).treeReduce(np.add)

    def sum_predictions(weights: np.ndarray) -> np.ndarray:
        broadcast_weights = blocks.context.broadcast(weights)
        try:
            return sum_over_blocks(
                lambda block: block.prediction_sums(
                    broadcast_weights.value[block.numbers]
                )
            )
        finally:
            broadcast_weights.destroy()

    w0 = sum_over_blocks(lambda block: block.solve(penalty / n_lots)) / n_lots
    steps = _conjugate_gradients(
        sum_predictions,
        sum_over_blocks(_Lot.label_sums),
        sum_over_blocks(_Lot.n_posts),
        penalty,
        w0,
    )
    return next(
        weights
        for weights, residual_norm, _ in steps
        if residual_norm <= tolerance * penalty
    )


def _conjugate_gradients(
    sum_predictions: Callable[[np.ndarray], np.ndarray],
    label_sums: np.ndarray,
    n_posts: np.ndarray,
    penalty: float,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Yield ``(weights, residual norm, rho)`` for each iteration of Jacobi-preconditioned conjugate gradient.

    ``rho`` is the dot product of the residual and the preconditioned residual.
    """
    residual = label_sums - sum_predictions(weights) - penalty * weights
    direction = 0
    prev_rho = 1.0
    while True:
        preconditioned = residual / (n_posts + penalty)
        rho = np.sum(residual * preconditioned)
        yield weights, np.sqrt(np.sum(residual * residual)), rho
        direction = preconditioned + rho / prev_rho * direction
        matvec = sum_predictions(direction) + penalty * direction
        step_size = rho / np.sum(direction * matvec)
        prev_rho = rho
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
    return weights
