"""Vocabulary analytics: word-level sentiment, distinctive words per label and trending words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from undertone.functions.posts import COMPOUND_UNITS, HAS_VALID_LABEL, COUNT_AGGS
from undertone.functions.sql import with_column_computed_once, named
from undertone.functions.text import tokenize
from undertone.functions.times import utc_date
from undertone.operators.graphs import WeightedGraph
from undertone.operators.preprocess import TOKENS_EXPR, lemmatize
from undertone.operators.scoring import with_opinions
from undertone.operators.sequences import top_n_per_key
from undertone.operators.word_lists import WordLists
from undertone.sources.workspace import materialize

# Token offsets to search for an opinion word's aspect: nearest first, preferring the following token on a tie.
ASPECT_OFFSETS = (1, -1, 2, -2, 3, -3)


def get_strongest_lemmas(posts: DataFrame, lists: WordLists, n: int = 20) -> DataFrame:
    """Return the top ``n`` lemmas per topic and day by the absolute value of their total contextual valence."""
    # Each post also emits its distinct lemmas with a null valence, so one aggregation counts both tokens and posts.
    occurrences_expr = (
        "arrays_zip(opinions.lemma || array_distinct(opinions.lemma), opinions.valence)"
    )
    group_cols = ["topic", "post_day"]
    totals = (
        with_opinions(posts, lists)
        .selectExpr(
            "topic",
            f"{utc_date('msg_time')} AS post_day",
            f"inline({occurrences_expr}) AS (lemma, valence)",
        )
        .groupBy(*group_cols, "lemma")
        .agg(
            *named(
                n_tokens="count(valence)",
                n_posts="count_if(valence IS NULL)",
                total_valence="sum(valence)",
            )
        )
    )
    ranked = top_n_per_key(
        totals, n, group_cols, ["round(abs(total_valence), 6) DESC", "lemma"]
    )
    return ranked.select(
        *group_cols, "place", "lemma", "n_tokens", "n_posts", "total_valence"
    )


def aggregate_aspect_sentiment(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Assign each opinion word in cleaned posts to the nearest non-lexicon noun and aggregate by topic and noun."""
    aspect_expr = f"coalesce({', '.join(f'get(subjects, opinion.word_no + {offset})' for offset in ASPECT_OFFSETS)})"
    aspect_valences_expr = (
        f"transform(opinions, opinion -> struct({aspect_expr}, opinion.valence))"
    )
    opinion_posts = with_opinions(posts, lists).filter("size(opinions) > 0")
    return (
        with_column_computed_once(
            lists.subjects.look_up(opinion_posts, TOKENS_EXPR, "_subjects"),
            "subjects",
            "_subjects",
        )
        .selectExpr("topic", f"inline({aspect_valences_expr}) AS (aspect, valence)")
        .filter("aspect IS NOT NULL")
        .groupBy("topic", "aspect")
        .agg(
            *named(
                n_opinions="count(*)",
                n_negative="count_if(valence < 0)",
                mean_valence="avg(valence)",
            )
        )
    )


def _explode_distinct_words_with_sentinel(
    archived_posts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode each post into its distinct words, plus a null ``word`` sentinel row used to count posts."""
    tokenized = archived_posts.withColumn("words", tokenize("cleaned_text"))
    return tokenized.selectExpr(
        *passthrough_cols,
        "explode(array_append(coalesce(array_distinct(words), array()), NULL)) AS word",
    )


def find_distinctive_words(archived_posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute the smoothed log ratio of each word's occurrence rates in Positive and Negative posts."""
    valid_posts = archived_posts.filter(
        f"cleaned_text IS NOT NULL AND {HAS_VALID_LABEL}"
    )
    counts = materialize(
        _explode_distinct_words_with_sentinel(valid_posts, "polarity")
        .groupBy("word")
        .agg(
            *named(
                n_positive="count_if(polarity = 'Positive')",
                n_negative=COUNT_AGGS["n_negative"],
            )
        )
        .filter(f"n_positive + n_negative >= {min_posts}")
    )
    totals = counts.filter("word IS NULL").selectExpr("(n_positive, n_negative)")
    ratio_expr = "((n_positive + 1) / (total.n_positive + 2)) / ((n_negative + 1) / (total.n_negative + 2))"
    return (
        counts.filter("word IS NOT NULL")
        .withColumn("total", totals.scalar())
        .selectExpr(
            "word", "n_positive", "n_negative", f"ln({ratio_expr}) AS log_ratio"
        )
    )


def get_top_phrases(
    archived_posts: DataFrame, lengths: Sequence[int] = (2, 3), n: int = 100
) -> DataFrame:
    """Return the top ``n`` n-grams by post count for each polarity and n-gram length."""
    ngrams_expr = """array_distinct(transform(
        sequence(1, size(words) - n_words + 1), start -> array_join(slice(words, start, n_words), ' ')))"""
    counts = (
        archived_posts.filter(HAS_VALID_LABEL)
        .withColumn("words", tokenize("cleaned_text"))
        .selectExpr(
            "polarity",
            "words",
            f"explode(array({', '.join(map(str, lengths))})) AS n_words",
        )
        .filter("size(words) >= n_words")
        .selectExpr("polarity", "n_words", f"explode({ngrams_expr}) AS phrase")
        .groupBy("polarity", "n_words", "phrase")
        .agg(*named(n_posts="count(*)"))
    )
    ranked = top_n_per_key(
        counts, n, ["polarity", "n_words"], ["n_posts DESC", "phrase"]
    )
    return ranked.select("polarity", "n_words", "place", "phrase", "n_posts")


def trending_words(
    archived_posts: DataFrame, min_posts: int = 3, n: int = 20
) -> DataFrame:
    """Return each day's top ``n`` words by day-over-day growth, skipping days whose previous day has no posts."""
    dated_posts = archived_posts.filter("stamped_at IS NOT NULL")
    day_expr = utc_date("stamped_at")
    counts = (
        dated_posts.withColumn("words", tokenize("cleaned_text"))
        .selectExpr(
            f"{day_expr} AS post_day",
            "polarity",
            "explode(array_distinct(words)) AS word",
        )
        .groupBy("post_day", "word")
        .agg(*named(**COUNT_AGGS))
    )
    # Counts have one row per word and day, so frequent words do not skew the window partitions.
    previous_day_window = "OVER (PARTITION BY word ORDER BY unix_date(post_day) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    days_with_baseline = dated_posts.selectExpr(
        f"date_add({day_expr}, 1) AS post_day"
    ).distinct()
    word_growth = (
        counts.selectExpr(
            "*", f"coalesce(sum(n_posts) {previous_day_window}, 0) AS n_before"
        )
        .filter(f"n_posts >= {min_posts}")
        .selectExpr(
            "*",
            "(n_posts + 1) / (n_before + 1) AS growth",
            "n_negative / n_posts AS negative_share",
        )
    )
    return (
        top_n_per_key(word_growth, n, ["post_day"], ["growth DESC", "word"])
        .join(days_with_baseline, "post_day", "left_semi")
        .select(
            "post_day",
            "place",
            "word",
            "n_posts",
            "n_before",
            "growth",
            "negative_share",
        )
    )


def find_lexicon_candidates(
    posts: DataFrame, lists: WordLists, min_posts: int = 10
) -> DataFrame:
    """Return unlisted lemmas with the z-score of their labelled posts' mean compound against the corpus mean."""
    # A null sentinel lemma is added to every post, so the same pass also computes corpus-wide statistics.
    lemma_stats = materialize(
        lemmatize(posts, lists)
        .selectExpr(
            f"{COMPOUND_UNITS} AS units",
            "explode(array_append(array_distinct(lemmas), NULL)) AS lemma",
        )
        .groupBy("lemma")
        .agg(
            *named(
                n_posts="count(*)",
                mean="sum(units) / count(*)",
                spread="stddev_pop(units)",
            )
        )
        .filter(f"n_posts >= {min_posts}")
    )
    candidates = lemma_stats.filter("length(lemma) > 1")
    for name in ("lexicon", "boosters", "negators"):
        candidates = candidates.join(
            lists.table(name).selectExpr("word AS lemma"), "lemma", "left_anti"
        )
    corpus_stats = lemma_stats.filter("lemma IS NULL").selectExpr("(mean, spread)")
    return candidates.withColumn("corpus", corpus_stats.scalar()).selectExpr(
        "lemma",
        "n_posts",
        "mean / 10000 AS mean_compound",
        "try_divide((mean - corpus.mean) * sqrt(n_posts), corpus.spread) AS z_score",
    )


def count_lemma_bigrams(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Count bigrams of two different lemmas in the cleaned posts, returning ``first, second, weight``."""
    return (
        with_column_computed_once(lemmatize(posts, lists), "_lemmas", "lemmas")
        .filter("size(_lemmas) > 1")
        .selectExpr(
            "inline(arrays_zip(_lemmas, slice(_lemmas, 2, size(_lemmas)))) AS (first, second)"
        )
        .filter("first != second")
        .groupBy("first", "second")
        .agg(*named(weight="count(*)"))
    )


def propagate_valences(
    posts: DataFrame, lists: WordLists, n_iterations: int = 10
) -> DataFrame:
    """Infer valences for non-lexicon lemmas by iteratively taking the weighted mean of their bigram neighbours."""
    symmetric_edges_expr = "inline(array((first AS source, second AS target), (second AS source, first AS target)))"
    edges = (
        count_lemma_bigrams(posts, lists)
        .selectExpr(symmetric_edges_expr, "weight")
        .groupBy("source", "target")
    )
    with WeightedGraph(edges.agg(*named(weight="sum(weight)"))) as graph:
        lemmas = graph.nodes.join(lists.valences.toDF("node", "rated"), "node", "left")
        state = lemmas.selectExpr("*", "coalesce(rated, 0D) AS value")
        for _ in range(n_iterations):
            state = graph.step(state, "value").selectExpr(
                *lemmas.columns, "coalesce(rated, received / out_weight) AS value"
            )
    return state.filter("rated IS NULL").selectExpr(
        "node AS lemma", "out_degree AS n_neighbours", "value AS valence"
    )
