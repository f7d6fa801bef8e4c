"""Sentiment aggregated by entity: hashtags, mentioned accounts and link hosts."""

from pyspark.sql import DataFrame

from undertone.functions.posts import (
    COMPOUND_UNITS,
    HAS_VALID_LABEL,
    SENTIMENT_AGGS,
    COUNT_AGGS,
    hashtags,
    link_hosts,
    mentions,
)
from undertone.functions.sql import named


def aggregate_hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post sentiment by hashtag and day."""
    tagged_posts = posts.filter("contains(raw_text, '#')").selectExpr(
        "*", f"explode({hashtags('raw_text')}) AS hashtag"
    )
    return tagged_posts.groupBy("hashtag", "post_day").agg(*named(**SENTIMENT_AGGS))


def aggregate_mention_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment by mentioned account, counting distinct authors overall and those with negative posts."""
    author_stats = (
        posts.filter("contains(raw_text, '@')")
        .selectExpr("*", f"explode({mentions('raw_text')}) AS account")
        .groupBy("account", "author")
        .agg(*named(**COUNT_AGGS, units=f"sum({COMPOUND_UNITS})"))
    )
    return author_stats.groupBy("account").agg(
        *named(
            n_posts="sum(n_posts)",
            n_negative="sum(n_negative)",
            mean_compound="sum(units) / sum(n_posts) / 10000",
            n_authors="count(author)",
            n_critics="count(author) FILTER (WHERE n_negative > 0)",
        )
    )


def aggregate_link_host_sentiment(archived_posts: DataFrame) -> DataFrame:
    """Count the Positive and Negative posts that link to each host."""
    return (
        archived_posts.filter(f"{HAS_VALID_LABEL} AND contains(raw_text, '://')")
        .selectExpr("polarity", f"explode({link_hosts('raw_text')}) AS host")
        .groupBy("host")
        .agg(
            *named(
                n_positive="count_if(polarity = 'Positive')",
                n_negative=COUNT_AGGS["n_negative"],
            )
        )
        .selectExpr("*", "n_negative / (n_positive + n_negative) AS negative_share")
    )
