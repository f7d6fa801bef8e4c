"""Exact and approximate sentiment reports by topic and day. ``posts`` inputs come from ``scoring.labelled_posts``."""

from pyspark.sql import DataFrame

from undertone.functions.posts import COMPOUND_UNITS, POSITION_COLUMNS, COUNT_AGGS
from undertone.functions.sql import named
from undertone.operators.scoring import label_messages
from undertone.operators.sequences import top_n_per_key
from undertone.operators.word_lists import WordLists

SKETCHES_SCHEMA = (
    "topic string, polarity string, post_day date, n_posts bigint, authors binary"
)
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def rollup_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment per topic and day, per topic, per day and overall. Totals are derived from daily sums."""
    daily_totals = posts.groupBy("topic", "post_day").agg(
        *named(**COUNT_AGGS, units=f"sum({COMPOUND_UNITS})")
    )
    totals = daily_totals.cube("topic", "post_day").agg(
        *named(
            grain="array('topic_day', 'topic', 'day', 'all')[int(grouping_id())]",
            n_posts="sum(n_posts)",
            n_negative="sum(n_negative)",
            units="sum(units)",
        )
    )
    return totals.selectExpr(
        "grain",
        "topic",
        "post_day",
        "n_posts",
        "n_negative",
        "(n_posts - 2 * n_negative) / n_posts AS net_sentiment",
        "units / n_posts / 10000 AS mean_compound",
    )


def extreme_posts(posts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` posts by absolute compound score per topic, day and label. Ties go to the earlier post."""
    group_cols = ["topic", "post_day", "polarity"]
    ranked_posts = top_n_per_key(
        posts,
        n,
        group_cols,
        ["abs(compound) DESC", "msg_time", "partition_id", "msg_offset"],
    )
    return ranked_posts.select(
        *group_cols, "place", "partition_id", "msg_offset", "compound", "raw_text"
    )


def compute_repost_adjusted_counts(posts: DataFrame) -> DataFrame:
    """Count posts, reposts, distinct texts and occurrences of the most frequent text per topic, day and label."""
    group_cols = ["topic", "post_day", "polarity"]
    text_counts = posts.groupBy(*group_cols, "cleaned_text").agg(
        *named(posts="count(*)", reposts="count_if(startswith(raw_text, 'RT @'))")
    )
    return text_counts.groupBy(*group_cols).agg(
        *named(
            n_posts="sum(posts)",
            n_reposts="sum(reposts)",
            n_texts="count(*)",
            top_text_posts="max(posts)",
        )
    )


def build_daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Return the post count and a HyperLogLog sketch of authors per topic, label and day."""
    return (
        posts.filter("author IS NOT NULL")
        .groupBy("topic", "polarity", "post_day")
        .agg(
            *named(
                n_posts="count(*)",
                authors=f"hll_sketch_agg(author, {_HLL_LG_CONFIG_K})",
            )
        )
    )


def estimate_author_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors for each day and across ``all`` days, using only the daily sketches."""
    return (
        sketches.selectExpr("*", "explode(array(string(post_day), 'all')) AS span")
        .groupBy("topic", "polarity", "span")
        .agg(
            *named(
                n_posts="sum(n_posts)",
                approx_authors="hll_sketch_estimate(hll_union_agg(authors))",
            )
        )
    )


def estimate_compound_quantiles(posts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate compound score quantiles per topic and day, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_df = posts.groupBy("topic", "post_day").agg(
        *named(
            n_posts="count(*)",
            found=f"percentile_approx(compound, array({probabilities}), {accuracy})",
        )
    )
    return quantiles_df.selectExpr(
        "* EXCEPT (found)",
        *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )


def estimate_negative_share(
    messages: DataFrame, lists: WordLists, fraction: float = 0.1
) -> DataFrame:
    """Return each topic's exact post count and its Negative share, estimated by scoring only a sample.

    Sampling hashes the message position, so it is deterministic and independent of text, author and time.
    """
    sample_hash_expr = (
        f"shiftrightunsigned(xxhash64({', '.join(POSITION_COLUMNS)}), 11) / {2**53}"
    )
    masked_messages = messages.filter("msg_value IS NOT NULL").selectExpr(
        "topic",
        "msg_key",
        f"if({sample_hash_expr} < {fraction}, msg_value, NULL) AS msg_value",
    )
    return (
        label_messages(masked_messages, lists)
        .groupBy("topic")
        .agg(
            *named(
                n_posts="count(*)",
                n_sampled="count(polarity)",
                negative_share="try_divide(count_if(polarity = 'Negative'), count(polarity))",
            )
        )
    )
