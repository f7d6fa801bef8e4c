"""Batch reports on topics, hashtags, accounts and links."""

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.sql import named
from undertone.operators import conversations, counts, entities, topic_reports
from undertone.operators.hashtag_pairs import aggregate_hashtag_pairs
from undertone.plans.inputs import JobInputs
from undertone.sources.sinks import BatchLog
from undertone.sources.tables import read_table
from undertone.sources.workspace import create_scratch_folder


def topic_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by topic and day, with subtotals for each and a grand total."""
    return topic_reports.rollup_sentiment(JobInputs(spark, data_dir).labelled_posts())


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative posts per topic and day."""
    return topic_reports.extreme_posts(JobInputs(spark, data_dir).labelled_posts())


def repost_adjusted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each label's daily count comes from reposts and duplicate text."""
    return topic_reports.compute_repost_adjusted_counts(
        JobInputs(spark, data_dir).labelled_posts()
    )


def approx_author_reach(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Estimate distinct authors per label, daily and overall, from stored daily sketches.

    Rerunning with the same ``keep`` folder adds new days and supersedes earlier sketches of reprocessed days.
    """
    sketch_log = BatchLog(
        spark,
        f"{keep or create_scratch_folder(spark, 'reach')}/daily",
        topic_reports.SKETCHES_SCHEMA,
    )
    sketch_log.append(
        topic_reports.build_daily_author_sketches(
            JobInputs(spark, data_dir).labelled_posts()
        ),
        sketch_log.next_batch("run"),
    )
    latest_batches_df = (
        sketch_log.read().groupBy("post_day").agg(*named(batch_id="max(batch_id)"))
    )
    return topic_reports.estimate_author_reach(
        sketch_log.read().join(latest_batches_df, ["post_day", "batch_id"])
    )


def approx_compound_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per topic and day, to show the distribution behind the binary labels."""
    return topic_reports.estimate_compound_quantiles(
        JobInputs(spark, data_dir).labelled_posts()
    )


def sampled_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's share of negative posts by scoring a 10% random sample."""
    inputs = JobInputs(spark, data_dir)
    return topic_reports.estimate_negative_share(inputs.messages(), inputs.lists)


def net_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive into a gap-filled five-minute series with a rolling one-hour trend, for charting."""
    return counts.compute_net_sentiment_series(
        read_table(spark, data_dir, "scored_posts")
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hashtag and day."""
    return entities.aggregate_hashtag_sentiment(
        JobInputs(spark, data_dir).labelled_posts()
    )


def hashtag_pair_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post labels for each pair of co-occurring hashtags."""
    return aggregate_hashtag_pairs(JobInputs(spark, data_dir).labelled_posts())


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment and count distinct authors for each mentioned account."""
    return entities.aggregate_mention_sentiment(
        JobInputs(spark, data_dir).labelled_posts()
    )


def link_host_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of archived posts by link host."""
    return entities.aggregate_link_host_sentiment(
        read_table(spark, data_dir, "scored_posts")
    )


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's post volume, negativity and frequency of label changes."""
    return conversations.build_author_profiles(
        JobInputs(spark, data_dir).labelled_posts()
    )


def reply_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reply's sentiment with that of its most likely parent post."""
    return conversations.compute_reply_sentiment_shifts(
        JobInputs(spark, data_dir).labelled_posts()
    )


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's influence in the mention graph, along with the sentiment of its own posts."""
    return conversations.compute_mention_influence(
        JobInputs(spark, data_dir).labelled_posts()
    )


def mutual_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by mutual mentions, with each group's sentiment."""
    return conversations.find_mutual_mention_groups(
        JobInputs(spark, data_dir).labelled_posts()
    )


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace repost cascades to their root posts, to compare reach by label."""
    return conversations.summarize_repost_cascades(
        JobInputs(spark, data_dir).labelled_posts()
    )
