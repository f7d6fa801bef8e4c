"""Pluggable scorers. A scorer adds ``polarity`` to a batch or streaming DataFrame of cleaned posts."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, pandas_udf

from undertone.operators.scoring import label
from undertone.operators.word_lists import WordLists
from undertone.operators.word_table import MAX_BROADCAST_WORDS, WordTable

Scorer = Callable[[DataFrame], DataFrame]


def lexicon_scorer(lists: WordLists) -> Scorer:
    """Return the built-in lexicon scorer."""
    return partial(label, lists=lists)


def python_scorer(label_fn: Callable[..., Iterable[str]], *extra_cols: str) -> Scorer:
    """Build a pandas UDF scorer from a function that maps a Series of cleaned texts to one label per text.

    ``label_fn`` runs on each partition in batches. It may receive empty strings but never nulls. The job fails
    unless it returns exactly one string per text, since labels would otherwise be misaligned with their rows.
    Each column in ``extra_cols`` is passed as an additional Series.
    """

    def label_batch(texts: pd.Series, *extra_series: pd.Series) -> pd.Series:
        non_null_texts = texts.dropna()
        inputs = [
            series[non_null_texts.index].reset_index(drop=True)
            for series in (texts, *extra_series)
        ]
        result = label_fn(*inputs) if len(non_null_texts) else []
        labels = (
            [result]
            if isinstance(result, str) or not isinstance(result, Iterable)
            else list(result)
        )
        n_labels = sum(isinstance(item, str) for item in labels)
        if not n_labels == len(labels) == len(non_null_texts):
            raise ValueError(
                f"the scorer must give exactly one label per text, but for {len(non_null_texts)} texts it gave "
                f"{len(labels)} answers, of which {n_labels} are strings"
            )
        return pd.Series(labels, index=non_null_texts.index, dtype=object).reindex(
            texts.index
        )

    def scorer(posts: DataFrame) -> DataFrame:
        return posts.withColumn(
            "polarity", pandas_udf(label_batch, "string")("cleaned_text", *extra_cols)
        )

    return scorer


def word_vote_scorer(lists: WordLists, max_words: int = MAX_BROADCAST_WORDS) -> Scorer:
    """Return an example Python scorer that labels a post Negative if most of its rated words are negative.

    The word lookup runs in Spark, so Python workers never need to hold the lexicon in memory.
    """
    sign_lookup = WordTable(
        lists.valences.selectExpr("word", "signum(valence) AS entry"), max_words
    )

    def label_by_majority(_texts: pd.Series, votes: pd.Series) -> list[str]:
        return [
            "Negative" if sum(post_votes) < 0 else "Positive" for post_votes in votes
        ]

    def scorer(posts: DataFrame) -> DataFrame:
        votes_df = sign_lookup.look_up(posts, "words", "_votes").withColumn(
            "_votes", array_compact("_votes")
        )
        return python_scorer(label_by_majority, "_votes")(votes_df).drop("_votes")

    return scorer


def attach_scores(
    df: DataFrame, scores: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join precomputed scores on ``join_keys``, which must be unique in ``scores``. Unmatched rows get nulls."""
    return df.join(scores, list(join_keys), "left")


def preview(posts: DataFrame, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, or arbitrary rows if no ordering is given."""
    return (posts.orderBy(*order_by) if order_by else posts).limit(n)
