"""Word embeddings and similarity search based on context co-occurrence.

A context is a specific word immediately before or after the target word. Each word is represented by the square roots
of its context probabilities (Lebret and Collobert, "Word Embeddings through Hellinger PCA", EACL 2014). Signed feature
hashing reduces the dimensionality while approximately preserving cosine similarity (Weinberger et al., "Feature Hashing
for Large Scale Multitask Learning", ICML 2009). Only aggregations are needed, so no machine holds the full vocabulary.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from undertone.functions.sql import let, named
from undertone.operators.sequences import over_clause, top_n_per_key
from undertone.sources.workspace import materialize

N_DIMENSIONS = 512
# Approximate tile size: each task compares this many lexicon words with this many candidates.
TILE_WORDS = 2048
# Minimum cosine similarity for a similarly spelled word to count as a variant of a lexicon word.
MIN_VARIANT_SIMILARITY = 0.2
_DIMENSIONS_PER_CONTEXT = 4
# Below this length, a one-letter edit usually produces a different word rather than a typo.
_MIN_LETTERS_FOR_TYPOS = 5


def build_word_vectors(bigram_counts: DataFrame) -> DataFrame:
    """Return ``word, uses, vector`` rows built from the output of ``vocabulary.count_lemma_bigrams``.

    Each vector is L2-normalized and stored as a map from dimension index to value.
    """
    contexts_expr = "inline(array((first AS word, '>' || second AS context), (second AS word, '<' || first AS context)))"
    hashes_expr = f"transform(sequence(1, {_DIMENSIONS_PER_CONTEXT}), draw -> xxhash64(draw, context))"
    return (
        materialize(bigram_counts)
        .selectExpr(contexts_expr, "weight")
        .selectExpr("word", "weight", f"explode({hashes_expr}) AS hash")
        .groupBy("word", *named(axis=f"int(pmod(hash, {N_DIMENSIONS}))"))
        .agg(
            *named(
                value="sum(if(hash < 0, -1, 1) * sqrt(weight))", weight="sum(weight)"
            )
        )
        .groupBy("word")
        .agg(
            *named(
                uses=f"sum(weight) DIV {_DIMENSIONS_PER_CONTEXT}",
                vector="map_from_entries(collect_list((axis, value)))",
                length="greatest(sqrt(sum(value * value)), 1e-9)",
            )
        )
        .selectExpr(
            "word",
            "uses",
            "transform_values(vector, (axis, value) -> value / length) AS vector",
        )
    )


def similar_to_lexicon(
    vectors: DataFrame, valences: DataFrame, n: int = 5, min_uses: int = 5
) -> DataFrame:
    """Return the top ``n`` similar words and up to ``n`` spelling variants per lexicon word with at least ``min_uses``.

    Antonyms share contexts too, so words of opposite valence are excluded. ``similar_valence`` is null for words
    that are not in the lexicon. Only those words can be variants, and ``min_uses`` does not apply to variants.
    """
    words = materialize(vectors.join(valences, "word", "left"))
    frequent_words = words.filter(f"uses >= {min_uses}")
    entries = frequent_words.filter("valence IS NOT NULL")
    rank_order = ["similarity DESC", "similar_word"]
    neighbours = top_n_per_key(
        _nearest_neighbours(entries, frequent_words, n), n, ["word"], rank_order
    )
    variants = top_n_per_key(
        _spelling_variants(entries, words.filter("valence IS NULL")),
        n,
        ["word"],
        rank_order,
    )
    return (
        neighbours.withColumn("is_variant", lit(False))
        .unionByName(variants.withColumn("is_variant", lit(True)))
        .groupBy("word", "similar_word")
        .agg(
            *named(
                similarity="max(similarity)", is_spelling_variant="bool_or(is_variant)"
            )
        )
        .selectExpr("*", f"row_number() {over_clause(['word'], rank_order)} AS place")
        .join(valences, "word")
        .join(valences.toDF("similar_word", "similar_valence"), "similar_word", "left")
        .select(
            "word",
            "valence",
            "place",
            "similar_word",
            "similarity",
            "similar_valence",
            "is_spelling_variant",
        )
    )


def _nearest_neighbours(entries: DataFrame, words: DataFrame, n: int) -> DataFrame:
    """Run an exact search by hash-bucketing both sides. Each tile (pair of buckets) emits its top ``n`` per entry."""
    n_rows, n_cols = (df.count() // TILE_WORDS + 1 for df in (entries, words))
    left = entries.selectExpr(
        "*",
        f"pmod(hash(word), {n_rows}) AS row",
        f"explode(sequence(0, {n_cols - 1})) AS col",
    )
    right = words.selectExpr(
        "*",
        f"explode(sequence(0, {n_rows - 1})) AS row",
        f"pmod(hash(word), {n_cols}) AS col",
    )
    tiles = left.withColumn("is_entry", lit(True)).unionByName(
        right.withColumn("is_entry", lit(False))
    )
    return tiles.groupBy("row", "col").applyInArrow(
        lambda tile: _search_tile(tile, n),
        "word string, similar_word string, similarity double",
    )


def _search_tile(tile: pa.Table, n: int) -> pa.Table:
    is_entry = tile["is_entry"].to_numpy()
    entries = tile.filter(is_entry)
    others = tile.filter(~is_entry).sort_by("word")
    (words, valences, matrix), (other_words, other_valences, other_matrix) = map(
        _unpack_vectors, (entries, others)
    )
    similarity = (matrix @ other_matrix.T).round(6)
    similarity[np.outer(valences, other_valences) < 0] = 0
    # Keep one extra candidate to allow for a self-match. Ties are broken by word sort order.
    top_k = min(n + 1, len(other_words))
    top_indices = np.argpartition(
        np.arange(len(other_words)) * 1e-12 - similarity, top_k - 1, axis=1
    )[:, :top_k]
    queries = words.repeat(top_k)
    matches = other_words[top_indices.ravel()]
    scores = np.take_along_axis(similarity, top_indices, axis=1).ravel()
    columns = {
        "word": pa.array(queries, pa.string()),
        "similar_word": pa.array(matches, pa.string()),
        "similarity": scores,
    }
    return pa.table(columns).filter((scores > 0) & (queries != matches))


def _unpack_vectors(words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sparse = words["vector"].combine_chunks()
    matrix = np.zeros((len(words), N_DIMENSIONS))
    matrix[
        np.repeat(np.arange(len(words)), np.diff(sparse.offsets)),
        sparse.keys.to_numpy(),
    ] = sparse.items.to_numpy()
    return words["word"].to_numpy(), words["valence"].fill_null(0).to_numpy(), matrix


def _spelling_variants(entries: DataFrame, words: DataFrame) -> DataFrame:
    """Find word pairs that match after collapsing repeated letters and deleting at most one more letter from each."""
    collapsed_expr = r"regexp_replace(word, r'(.)\1++', '$1')"
    max_length = entries.selectExpr("coalesce(max(length(word)), 0)").first()[0]
    deletions_expr = "transform(sequence(0, length(form)), i -> left(form, i) || substr(form, i + 2))"
    allows_typos = f"length(form) BETWEEN {_MIN_LETTERS_FOR_TYPOS} AND {max_length + 1}"
    key_expr = f"explode({let('form', collapsed_expr, f'if({allows_typos}, {deletions_expr}, array(form))')}) AS key"
    pairs = entries.selectExpr("word", key_expr).join(
        words.selectExpr("word AS similar_word", key_expr), "key"
    )
    cosine_expr = "aggregate(map_entries(other), 0D, (sum, cell) -> sum + cell.value * coalesce(vector[cell.key], 0))"
    return (
        pairs.select("word", "similar_word")
        .distinct()
        .join(entries.select("word", "vector"), "word")
        .join(
            words.selectExpr("word AS similar_word", "vector AS other"), "similar_word"
        )
        .selectExpr("word", "similar_word", f"round({cosine_expr}, 6) AS similarity")
        .filter(f"similarity >= {MIN_VARIANT_SIMILARITY}")
    )
