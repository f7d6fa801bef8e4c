"""Correct misspelled words so that the scorer recognizes them.

Each unknown word is mapped to the most likely known word one edit away (Kernighan, Church and Gale, "A Spelling
Correction Program Based on a Noisy Channel Model", 1990). Known and unknown words are counted first, then equi-joined
on patterns such as ``g?od``. Only the most likely known word is kept per pattern, which avoids join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from undertone.functions.sql import named
from undertone.functions.text import extract_words
from undertone.operators.word_lists import WordLists
from undertone.operators.word_table import WordTable
from undertone.sources.workspace import materialize

# How many times more likely a sentiment word is to be misspelled than other words.
RATED_WEIGHT = 5
# Number of possible letters in a substitution or insertion. Other edit types have a single outcome.
_N_LETTERS = 26
_COLLAPSED_REPEATS_EXPR = r"'~' || regexp_replace(word, r'(.)\1++', '$1')"
# For each edit type, a pattern matching the words that become ``word`` when edited after ``i`` letters.
_REVERSE_EDIT_EXPRS = {
    "lost": "left(word, i) || '?' || substr(word, i + 1)",
    "replaced": "left(word, i) || '?' || substr(word, i + 2)",
    "added": "left(word, i) || substr(word, i + 2)",
    "swapped": "left(word, i) || reverse(substr(word, i + 1, 2)) || substr(word, i + 3)",
}


def count_words(texts: DataFrame, text_col: str) -> DataFrame:
    """Return ``word, n``: the frequency of each normalized word in ``text_col``, including stop words."""
    return (
        texts.select(explode(extract_words(text_col)).alias("word"))
        .groupBy("word")
        .agg(*named(n="count(*)"))
    )


def find_corrections(
    observed_counts: DataFrame,
    reference_counts: DataFrame,
    lists: WordLists,
    max_length: int = 64,
) -> DataFrame:
    """Return ``word, n, correction, slip`` for each misspelling in ``observed_counts``.

    Both inputs come from ``count_words``. Known words are those in the word lists or the correctly spelled
    ``reference_counts``, and are never corrected. A word more frequent than its correction is also left unchanged,
    since it is more likely a new word. Appearing in the word lists counts as one occurrence.

    ``slip`` is the edit type: ``stretched`` (any number of repeated letters), ``lost`` (deletion), ``replaced``
    (substitution), ``added`` (insertion) or ``swapped`` (adjacent transposition). Words longer than ``max_length``
    are only checked for repeated letters. Ties between equally likely corrections are broken alphabetically.
    """
    vocabulary = materialize(_vocabulary(observed_counts, reference_counts, lists))
    known_patterns_expr = f"array(word, {_COLLAPSED_REPEATS_EXPR}) || {_map_positions_expr(_REVERSE_EDIT_EXPRS['replaced'], 1, max_length)}"
    best_word_by_pattern = (
        vocabulary.filter("is_known")
        .selectExpr("*", f"explode({known_patterns_expr}) AS pattern")
        .groupBy("pattern")
        .agg(*named(meant="min_by((word, uses, weight), (-weight, word))"))
    )
    edit_exprs = [
        _map_positions_expr(
            f"('{edit_type}' AS slip, {pattern} AS pattern)",
            int(edit_type != "lost"),
            max_length,
        )
        for edit_type, pattern in _REVERSE_EDIT_EXPRS.items()
    ]
    candidates_expr = " || ".join(
        [
            f"array(('stretched' AS slip, {_COLLAPSED_REPEATS_EXPR} AS pattern))",
            *edit_exprs,
        ]
    )
    likelihood_expr = (
        f"meant.weight * if(slip IN ('replaced', 'added'), 1, {_N_LETTERS})"
    )
    return (
        vocabulary.filter("NOT is_known")
        .selectExpr("word", "uses AS n", f"inline({candidates_expr})")
        .join(materialize(best_word_by_pattern), "pattern")
        .filter("slip != 'stretched' OR length(word) > length(meant.word)")
        .groupBy("word", "n")
        .agg(
            *named(
                best=f"min_by((meant.word, meant.uses, slip), (-{likelihood_expr}, meant.word, slip))"
            )
        )
        .filter("best.uses >= n")
        .selectExpr("word", "n", "best.word AS correction", "best.slip")
    )


def apply_corrections(
    texts: DataFrame, corrections: DataFrame, text_col: str = "raw_text"
) -> DataFrame:
    """Add ``respelt_text``, the normalized words of ``text_col`` with ``corrections`` applied, and ``n_respelt``.

    Preserves all rows of a batch or streaming DataFrame. Null text yields nulls.
    """
    correction_lookup = WordTable(
        materialize(corrections.selectExpr("word", "correction AS entry"))
    )
    return correction_lookup.look_up(
        texts.withColumn("_typed", extract_words(text_col)), "_typed", "_meant"
    ).selectExpr(
        "* EXCEPT (_typed, _meant)",
        "array_join(zip_with(_meant, _typed, (meant, typed) -> coalesce(meant, typed)), ' ') AS respelt_text",
        "array_size(array_compact(_meant)) AS n_respelt",
    )


def _vocabulary(
    observed_counts: DataFrame, reference_counts: DataFrame, lists: WordLists
) -> DataFrame:
    """Return ``word, uses, is_known, weight``, where ``weight`` is the word's unnormalized prior as a correction."""
    listed_words = (
        lists.forms.join(lists.lemma_facts, expr("noun = lemma"), "full")
        .selectExpr("coalesce(word, lemma) AS word", "valence IS NOT NULL AS is_rated")
        .union(lists.table("stop_words").selectExpr("lower(word)", "false"))
        .filter("word NOT RLIKE '[^a-z]'")
        .groupBy("word")
        .agg(*named(is_rated="bool_or(is_rated)"))
    )
    return (
        listed_words.selectExpr("word", "1L AS n", "true AS is_known", "is_rated")
        .union(reference_counts.selectExpr("word", "n", "true", "false"))
        .union(observed_counts.selectExpr("word", "n", "false", "false"))
        .groupBy("word")
        .agg(
            *named(
                uses="sum(n)",
                is_known="bool_or(is_known)",
                is_rated="bool_or(is_rated)",
            )
        )
        .selectExpr(
            "word",
            "uses",
            "is_known",
            f"uses * if(is_rated, {RATED_WEIGHT}, 1) AS weight",
        )
    )


def _map_positions_expr(
    value_expr: str, min_suffix_length: int, max_length: int
) -> str:
    """Return SQL mapping ``value_expr`` over each index ``i`` in ``word`` with at least ``min_suffix_length`` letters left."""
    positions_expr = f"sequence(0, length(word) - {min_suffix_length})"
    return f"if(length(word) BETWEEN 1 AND {max_length}, transform({positions_expr}, i -> {value_expr}), array())"
