"""Streaming jobs that process a stored backlog and stop once they have caught up.

When rerun with the same ``keep`` folder, a job resumes from its checkpoint and reads only new input files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from undertone.functions.sql import named
from undertone.functions.times import DAY, period_index
from undertone.operators.delivery import TOPIC_PARTITION_KEYS
from undertone.operators.scoring import label_messages
from undertone.plans.inputs import JobInputs
from undertone.sources import archive, legacy_archive, topics
from undertone.sources.backfill import Backfill, slice_number_expr
from undertone.sources.sinks import BatchLog, read_if_present
from undertone.sources.tables import read_table, stream_table
from undertone.sources.workspace import create_scratch_folder
from undertone.streaming import (
    authors,
    counting,
    erasure,
    feedback,
    scoring,
    stories,
    trends,
)
from undertone.streaming.schedule import Schedule


def _create_output_and_schedule(
    spark: SparkSession, name: str, keep: str | None = None
) -> tuple[str, Schedule]:
    base_path = keep or create_scratch_folder(spark, name)
    return f"{base_path}/{name}", Schedule(f"{base_path}/{name}-checkpoint", every=None)


def _run_backfill_slices(
    backfill: Backfill, start: Callable[[], StreamingQuery]
) -> None:
    """Restart the query from its checkpoint for each slice, as a scheduler would."""
    for _ in backfill.arrivals():
        start().awaitTermination()


def _read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobInputs(spark, data_dir, streaming=True).labelled_posts()


def stream_score_to_archive(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Run the scoring job over all messages and return the archive without processing timestamps."""
    inputs = JobInputs(spark, data_dir, streaming=True)
    archive_path, schedule = _create_output_and_schedule(spark, "archive", keep)
    scoring.start_scoring(
        inputs.messages(), inputs.lists, archive_path, schedule
    ).awaitTermination()
    return archive.read_archive(spark, archive_path).toDF(*archive.FIELDS).drop("Time")


def stream_end_to_end_counts(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Score messages into an archive, run the counting job on that archive and return the final counts."""
    inputs = JobInputs(spark, data_dir, streaming=True)
    archive_path, schedule = _create_output_and_schedule(spark, "timed-archive", keep)
    scoring_query = scoring.start_scoring(
        inputs.messages(),
        inputs.lists,
        archive_path,
        schedule,
        time="msg_time",
        on_preview=None,
    )
    scoring_query.awaitTermination()
    output_path, schedule = _create_output_and_schedule(spark, "counts", keep)
    counts_log = BatchLog(spark, output_path, counting.COUNTS_SCHEMA)
    counting.start_counting(
        archive.watch_archive(spark, archive_path), counts_log, schedule
    ).awaitTermination()
    return counts_log.latest(counting.COUNTS_KEY)


def stream_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay legacy archive files day by day and return every bar the live chart would have received."""
    backfill = Backfill(
        read_table(spark, data_dir, "archive_files"), period_index("written_at", DAY)
    )
    posts_df = legacy_archive.extract_valid_posts(backfill.stream)
    output_path, schedule = _create_output_and_schedule(spark, "feed")
    feed_log = BatchLog(spark, output_path, counting.FEED_SCHEMA)
    _run_backfill_slices(
        backfill, lambda: counting.start_chart_feed(posts_df, feed_log, schedule)
    )
    return feed_log.read().drop("batch_id")


def stream_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in file order, restarting between slices, and upsert counts per label and window."""
    posts_df = read_table(spark, data_dir, "scored_posts").select(
        "file_id", "stamped_at", "polarity"
    )
    backfill = Backfill(posts_df, slice_number_expr(posts_df, "file_id", 3))
    output_path, schedule = _create_output_and_schedule(spark, "counts")
    table = counting.counts_table(spark, output_path)
    _run_backfill_slices(
        backfill, lambda: counting.start_counts_upsert(backfill.stream, table, schedule)
    )
    return table.read().drop("day")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in event-time order and return the counts for finalized windows."""
    inputs = JobInputs(spark, data_dir)
    slice_expr = slice_number_expr(
        read_table(spark, data_dir, "messages"), "unix_micros(msg_time)", 3
    )
    backfill = Backfill(inputs.messages(), slice_expr)
    posts_df = label_messages(backfill.stream, inputs.lists)
    output_path, schedule = _create_output_and_schedule(spark, "closed")
    _run_backfill_slices(
        backfill, lambda: counting.start_closed_windows(posts_df, output_path, schedule)
    )
    return read_if_present(spark, output_path, counting.COUNTS_SCHEMA)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in offset order and count on-time and late messages per window and label."""
    inputs = JobInputs(spark, data_dir)
    backfill = Backfill(
        inputs.messages(),
        slice_number_expr(read_table(spark, data_dir, "messages"), "msg_offset", 2),
    )
    posts_df = label_messages(backfill.stream, inputs.lists)
    output_path, schedule = _create_output_and_schedule(spark, "late")
    job = counting.LateMessageSplitter(spark, output_path)
    _run_backfill_slices(backfill, lambda: job.start(posts_df, schedule))
    return job.counts()


def stream_author_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in offset order, apply tombstones and return the remaining posts."""
    inputs = JobInputs(spark, data_dir)
    messages_df = read_table(spark, data_dir, "messages")
    median_offsets_df = messages_df.groupBy(*TOPIC_PARTITION_KEYS).agg(
        *named(middle="percentile_approx(msg_offset, 0.5, 100)")
    )
    backfill = Backfill(
        inputs.messages().join(
            broadcast(median_offsets_df), list(TOPIC_PARTITION_KEYS)
        ),
        "int(msg_offset > middle)",
    )
    labelled_df = label_messages(backfill.stream, inputs.lists)
    output_path, schedule = _create_output_and_schedule(spark, "erasure")
    job = erasure.ErasableLabels(spark, output_path)
    _run_backfill_slices(backfill, lambda: job.start(labelled_df, schedule))
    return job.posts()


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Aggregate sentiment per topic over one-hour windows that slide every five minutes."""
    output_path, schedule = _create_output_and_schedule(spark, "sliding", keep)
    windows_log = BatchLog(spark, output_path, counting.SLIDING_SCHEMA)
    counting.start_sliding_sentiment(
        _read_post_stream(spark, data_dir), windows_log, schedule
    ).awaitTermination()
    return windows_log.latest(counting.SLIDING_KEY)


def stream_dedup_retries(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Deduplicate producer retries so that each post is labelled and stored once."""
    messages_df = stream_table(spark, data_dir, "messages")
    word_lists = JobInputs(spark, data_dir).lists
    output_path, schedule = _create_output_and_schedule(spark, "distinct", keep)
    scoring.start_deduplicated_scoring(
        messages_df, word_lists, output_path, schedule
    ).awaitTermination()
    return spark.read.schema(scoring.DISTINCT_POSTS_SCHEMA).parquet(output_path)


def stream_publish_labels(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Publish every post to the output topic for its label, and return the published records."""
    output_path, schedule = _create_output_and_schedule(spark, "outbox", keep)
    scoring.start_publishing(
        _read_post_stream(spark, data_dir),
        topics.TopicSink(folder=output_path),
        schedule,
    ).awaitTermination()
    return topics.read_published(spark, output_path)


def stream_lexicon_updates(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Score each message using the lexicon as of the message's timestamp."""
    inputs = JobInputs(spark, data_dir, streaming=True)
    read_edits = partial(read_table, spark, data_dir, "lexicon_edits")
    output_path, schedule = _create_output_and_schedule(spark, "scores", keep)
    scores_log = BatchLog(spark, output_path, scoring.SCORES_SCHEMA)
    scoring.start_scoring_with_edits(
        inputs.messages(), inputs.lists, read_edits, scores_log, schedule
    ).awaitTermination()
    return scores_log.read().drop("batch_id")


def stream_negative_spikes(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Detect windows where a topic's negative post count exceeds three times its baseline for the previous hour."""
    output_path, schedule = _create_output_and_schedule(spark, "spikes", keep)
    job = trends.NegativeSpikes(spark, output_path)
    job.start(_read_post_stream(spark, data_dir), schedule).awaitTermination()
    return job.alerts()


def stream_top_hashtags(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Return the top five hashtags per hour and label."""
    output_path, schedule = _create_output_and_schedule(spark, "board", keep)
    job = trends.HashtagLeaderboard(spark, output_path)
    job.start(_read_post_stream(spark, data_dir), schedule).awaitTermination()
    return job.board()


def stream_author_sessions(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Sessionize each author's posts and aggregate sentiment per session."""
    output_path, schedule = _create_output_and_schedule(spark, "sessions", keep)
    job = authors.AuthorSessions(spark, output_path)
    job.start(_read_post_stream(spark, data_dir), schedule).awaitTermination()
    return job.sessions()


def stream_negative_streaks(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Find authors whose last three or more posts are all negative."""
    output_path, schedule = _create_output_and_schedule(spark, "streaks", keep)
    job = authors.NegativeStreaks(spark, output_path)
    job.start(_read_post_stream(spark, data_dir), schedule).awaitTermination()
    return job.listed_authors()


def stream_complaint_replies(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Return each negative post addressed to an account and whether that account replied within an hour."""
    output_path, schedule = _create_output_and_schedule(spark, "complaints", keep)
    job = authors.ComplaintReplies(spark, output_path)
    job.start(_read_post_stream(spark, data_dir), schedule).awaitTermination()
    return job.complaints()


def stream_emerging_stories(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Detect emerging stories per topic and return their keyword, size, sentiment and first post."""
    output_path, schedule = _create_output_and_schedule(spark, "stories", keep)
    job = stories.EmergingStories(spark, output_path)
    job.start(_read_post_stream(spark, data_dir), schedule).awaitTermination()
    return job.stories()


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Compute agreement between live labels and ratings submitted within a day, per topic and day."""
    output_path, schedule = _create_output_and_schedule(spark, "accuracy", keep)
    job = feedback.AccuracyMonitor(spark, output_path)
    job.start(
        _read_post_stream(spark, data_dir),
        stream_table(spark, data_dir, "ratings"),
        schedule,
    ).awaitTermination()
    return job.agreement()


def stream_frequent_words(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Estimate the archive's most frequent words per label, for a word cloud."""
    output_path, schedule = _create_output_and_schedule(spark, "cloud", keep)
    job = trends.WordCloud(spark, output_path)
    job.start(
        stream_table(spark, data_dir, "scored_posts"), schedule
    ).awaitTermination()
    return job.words()
