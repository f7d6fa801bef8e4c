"""Cluster posts into themes by the subjects they mention.

Every subject, however rare, is initialized with a random vector that is iteratively replaced by the mean vector of its
co-occurring subjects. Related subjects quickly converge in direction (Lin and Cohen, "Power Iteration Clustering",
ICML 2010). K-means clusters the normalized embeddings into themes, and each post is assigned the theme with the highest
total cosine similarity to its subjects.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from undertone.functions.sql import with_column_computed_once, let, named
from undertone.operators.preprocess import TOKENS_EXPR
from undertone.operators.sequences import top_n_per_key
from undertone.operators.word_lists import WordLists
from undertone.operators.word_table import WordTable
from undertone.sources.workspace import materialize

_DIMENSIONS = [f"x{i}" for i in range(24)]


def with_subjects(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Add each cleaned post's distinct ``subjects`` in order of appearance, dropping posts that have none."""
    with_nouns = lists.subjects.look_up(posts, TOKENS_EXPR, "_nouns")
    posts_with_subjects = with_column_computed_once(
        with_nouns, "subjects", "array_distinct(array_compact(_nouns))"
    )
    return posts_with_subjects.drop("_nouns").filter("size(subjects) > 0")


def assign_themes(
    posts: DataFrame, max_themes: int = 12, n_iterations: int = 6
) -> DataFrame:
    """Add a ``theme_id`` that depends only on a post's ``subjects``. Materialize ``posts`` first; it is read twice."""
    embeddings = _embed_subjects(posts, n_iterations)
    centroids = _compute_centroids(embeddings, max_themes)
    cosines = (
        " + ".join(f"{value}D * direction[{i}]" for i, value in enumerate(centroid))
        for centroid in centroids
    )
    similarities = WordTable(
        embeddings.selectExpr("word", f"array({', '.join(cosines)}) AS entry")
    )
    theme_scores = f"""aggregate(_leanings, array_repeat(0D, {len(centroids)}),
        (so_far, leaning) -> zip_with(so_far, leaning, (a, b) -> a + b))"""
    argmax = let(
        "votes", theme_scores, "int(array_position(votes, array_max(votes))) - 1"
    )
    return with_column_computed_once(
        similarities.look_up(posts, "subjects", "_leanings"), "theme_id", argmax
    ).drop("_leanings")


def leading_words(themed_posts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent subjects for each theme."""
    counts = (
        themed_posts.selectExpr("theme_id", "explode(subjects) AS word")
        .groupBy("theme_id", "word")
        .agg(*named(n_posts="count(*)"))
    )
    return top_n_per_key(counts, n, ["theme_id"], ["n_posts DESC", "word"])


def _embed_subjects(posts: DataFrame, n_iterations: int) -> DataFrame:
    """Return ``word, weight, direction`` per subject, where ``direction`` is a unit-length or zero embedding."""
    # Connect each post's subjects in a ring so the edge count stays linear in the number of subjects.
    next_subject = "subjects[(place + 1) % size(subjects)]"
    symmetric_edges = f"array((word, {next_subject} AS other), ({next_subject} AS word, word AS other))"
    edges = materialize(
        posts.selectExpr(
            f"inline(flatten(transform(subjects, (word, place) -> {symmetric_edges})))"
        )
        .groupBy("word", "other")
        .agg(*named(n="count(*)"))
    )
    weighted_means = named(
        weight="sum(n)", **{dim: f"sum(n * {dim}) / sum(n)" for dim in _DIMENSIONS}
    )
    random_signs = (f"signum(xxhash64('{dim}', other)) AS {dim}" for dim in _DIMENSIONS)
    vectors = materialize(
        edges.selectExpr("*", *random_signs).groupBy("word").agg(*weighted_means)
    )
    for _ in range(n_iterations - 1):
        # Add self-loops; otherwise two subjects connected only to each other would swap vectors indefinitely.
        neighbours = edges.join(
            vectors.withColumnRenamed("word", "other"), "other"
        ).select("word", "n", *_DIMENSIONS)
        self_loops = vectors.selectExpr("word", "weight / 4 AS n", *_DIMENSIONS)
        vectors = materialize(
            neighbours.union(self_loops).groupBy("word").agg(*weighted_means)
        )
    dim_means = vectors.selectExpr(
        *(f"coalesce(sum(weight * {dim}) / sum(weight), 0)" for dim in _DIMENSIONS)
    ).first()
    centred = f"array({', '.join(f'{dim} - {mean}D' for dim, mean in zip(_DIMENSIONS, dim_means))}) AS centred"
    l2_norm = "greatest(sqrt(aggregate(centred, 0D, (sum, x) -> sum + x * x)), 1e-12)"
    normalized = let("length", l2_norm, "transform(centred, x -> x / length)")
    return vectors.selectExpr("word", "weight", centred).selectExpr(
        "word", "weight", f"{normalized} AS direction"
    )


def _compute_centroids(embeddings: DataFrame, max_themes: int) -> np.ndarray:
    if max_themes < 2 or embeddings.isEmpty():
        return np.zeros((1, len(_DIMENSIONS)))
    points = embeddings.select("weight", array_to_vector("direction").alias("features"))
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=max_themes, weightCol="weight", solver="row", tol=0.01, seed=0)
    centroids = np.array(kmeans.fit(points).clusterCenters())
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )
