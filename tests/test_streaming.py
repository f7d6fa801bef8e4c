"""Tests for streaming jobs across micro-batches, restarts, replays and late-arriving data."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import awkward_data
from tests.awkward_data import HEADER
from tests.building import (
    StreamFeeder,
    at,
    make_dataframe,
    make_message,
    make_word_lists,
    write_data_folder,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from undertone.operators import word_lists, word_table
from undertone.operators.scoring import label_messages, labelled_posts
from undertone.plans import sql, streams
from undertone.sources import archive
from undertone.sources.sinks import BatchLog, BucketedHistoryTable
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

BASELINE_MESSAGES = [
    make_message(minute, "good phone today", at(minute), topic="news")
    for minute in range(320)
]
OUTAGE_MESSAGES = [
    make_message(1000 + i, "bad phone #outage", at(302 + i), topic="news")
    for i in range(8)
]


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    tables = awkward_data.tables(seed=11)
    return tables, write_data_folder(tmp_path_factory.mktemp("awkward"), **tables)


def _run_batches(feed, start_query, *batches) -> None:
    """Restart the query for each batch and replay the second batch."""
    for batch_index, rows in enumerate(batches):
        feed.deliver(*rows)
        start_query().awaitTermination()
        if batch_index == 1:
            feed.forget_last_commit()
            start_query().awaitTermination()


def _split_into_thirds(rows: list) -> list[list]:
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def _shuffled(rows: list) -> list:
    return random.Random(5).sample(rows, len(rows))


def test_scoring_archives_each_message_once(spark, lists, feed, out, tmp_path):
    preview_counts = []

    def capture_row_count(df):
        preview_counts.append(df.count())

    def start_query():
        return scoring.start_scoring(
            feed.stream,
            lists,
            out,
            feed.schedule,
            keep_position=True,
            on_preview=capture_row_count,
        )

    _run_batches(
        feed,
        start_query,
        [make_message(n, "good") for n in range(7)],
        [make_message(7, "bad"), make_message(8, None)],
        [],
    )
    start_query().awaitTermination()
    posts = archive.read_archive(spark, out, feed.stream.schema[:3])
    assert_rows_equal(
        posts.select("msg_offset", "polarity"),
        enumerate(["Positive"] * 7 + ["Negative", None]),
    )
    assert sorted(n for _, n in collect_rows(posts.groupBy("stamped_at").count())) == [
        2,
        7,
    ]
    assert len(list(tmp_path.glob("out/_scored/batch=*"))) == 2
    assert preview_counts == [5, 2, 2]


def test_job_with_new_checkpoint_appends_to_existing_archive(spark, lists, feed, out):
    feed.deliver(make_message(0, "good"))
    for _ in range(2):
        scoring.start_scoring(
            feed.stream, lists, out, Schedule.one_off(spark), on_preview=None
        ).awaitTermination()
    assert archive.read_archive(spark, out).count() == 2


def test_scoring_stream_handles_oversized_word_lists(spark, feed, out, monkeypatch):
    monkeypatch.setattr(word_table, "MAX_SHIPPED_BYTES", 0)
    oversized_lists = make_word_lists(spark)
    for offset, text in enumerate(["never good", "never bad"]):
        feed.deliver(make_message(offset, text))
        scoring.start_scoring(
            feed.stream, oversized_lists, out, feed.schedule, on_preview=None
        ).awaitTermination()
    labels = archive.read_archive(spark, out).select("raw_text", "polarity")
    assert_rows_equal(labels, [("never good", "Negative"), ("never bad", "Positive")])


def test_labelling_streams_return_same_rows_with_oversized_word_lists(
    spark, awkward, tmp_path, monkeypatch
):
    names = """closed_windows late_rows sliding_sentiment dedup_retries publish_labels negative_spikes top_hashtags
        author_sessions negative_streaks complaint_replies accuracy_monitor emerging_stories""".split()
    tables = awkward[0] | {
        "messages": awkward[0]["messages"] + BASELINE_MESSAGES + OUTAGE_MESSAGES
    }
    folder = write_data_folder(tmp_path, **tables)
    monkeypatch.setattr(word_table, "MAX_SHIPPED_BYTES", 0)
    monkeypatch.setattr(word_lists, "MAX_LISTED_STOP_WORDS", 0)
    assert not word_lists.WordLists.read(spark, folder).terms.is_shipped
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                names,
                pool.map(
                    lambda name: getattr(streams, f"stream_{name}")(spark, folder),
                    names,
                ),
            )
        )
    assert_rows_equal(
        results.pop("emerging_stories")
        .filter("topic = 'news'")
        .select("keyword", "n_posts"),
        [("outage", 8)],
    )
    for name, result in results.items():
        assert_matches_sql(result, sql.load_statement(f"stream_{name}"), folder)


def test_streams_from_partitioned_table(spark, tmp_path):
    folder = write_data_folder(tmp_path)
    table_path = tmp_path / "messages.parquet"
    table_path.unlink()
    messages = make_dataframe(
        spark,
        "messages",
        [make_message(0, "good", topic="a"), make_message(0, "bad", topic="b")],
    )
    messages.write.partitionBy("topic").parquet(str(table_path))
    assert_rows_equal(
        streams.stream_publish_labels(spark, folder).select("out_topic"),
        [("a.positive",), ("b.negative",)],
    )


def test_resumed_job_reads_only_new_files(spark, tmp_path, out):
    folder = write_data_folder(tmp_path)
    table_path = tmp_path / "messages.parquet"
    table_path.unlink()
    for offsets in (range(5), range(5, 9)):
        messages = make_dataframe(
            spark, "messages", [make_message(offset, "good") for offset in offsets]
        )
        messages.repartition(2).write.parquet(str(table_path), mode="append")
        assert (
            streams.stream_score_to_archive(spark, folder, out).count() == offsets.stop
        )


def test_counting_and_scoring_run_concurrently_when_counting_starts_first(
    spark, lists, feed, out, tmp_path
):
    totals = BatchLog(spark, str(tmp_path / "totals"), counting.COUNTS_SCHEMA)
    counting_query = counting.start_counting(
        archive.watch_archive(spark, out),
        totals,
        Schedule(str(tmp_path / "a"), "1 second"),
    )
    scoring_query = scoring.start_scoring(
        feed.stream,
        lists,
        out,
        Schedule(str(tmp_path / "b"), "1 second"),
        time="msg_time",
    )
    try:
        feed.deliver(
            make_message(0, "good\nbad\n", at(1)), make_message(1, None, at(4))
        )
        for query in (scoring_query, scoring_query, counting_query, counting_query):
            query.processAllAvailable()
        assert scoring_query.lastProgress.name.startswith(
            "scoring-"
        ) and counting_query.lastProgress.name.startswith("counting-")
    finally:
        scoring_query.stop()
        counting_query.stop()
    assert_rows_equal(
        totals.latest(counting.COUNTS_KEY),
        [(at(), at(5), "Negative", 1), (at(), at(5), None, 1)],
    )


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 0], ids=["loaded whole", "parsed as read"]
)
def test_counting_emits_updated_totals_and_skips_invalid_files(
    spark, tmp_path, out, monkeypatch, max_bytes
):
    monkeypatch.setattr(archive, "MAX_WHOLE_FILE_BYTES", max_bytes)
    folder = tmp_path / "archive"
    totals = BatchLog(spark, out, counting.COUNTS_SCHEMA)
    posts = archive.watch_archive(spark, str(folder), infer_schema=True)
    schedule = Schedule.one_off(spark)
    batches = [
        [(0, "Positive"), (4.99, "Positive"), (2, "Negative"), (5, "Positive")],
        [(6, "Positive")],
        [(1, "Negative")],
    ]
    for batch_index, batch in enumerate(batches):
        records = [
            f'a,"b\nc",{at(minute).isoformat(timespec="milliseconds")}Z,{label}'
            for minute, label in batch
        ]
        (folder / f"{batch_index}.csv").write_text(
            "\n".join([HEADER, *records, records[0] + ",extra", "a,b,never,Positive"])
        )
        (folder / f"foreign{batch_index}.csv").write_text("Time,Open\n1,2\n")
        counting.start_counting(posts, totals, schedule).awaitTermination()
    expected = [
        (0, "Positive", 0, 2),
        (0, "Negative", 0, 1),
        (0, "Positive", 5, 1),
        (1, "Positive", 5, 2),
        (2, "Negative", 0, 2),
    ]
    emitted_df = totals.read().select("batch_id", "polarity", "window_start", "n")
    assert_rows_equal(
        emitted_df,
        [(batch_id, label, at(minute), n) for batch_id, label, minute, n in expected],
    )


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 0], ids=["loaded whole", "parsed as read"]
)
def test_counting_infers_alternative_csv_schema(
    spark, tmp_path, out, monkeypatch, max_bytes
):
    monkeypatch.setattr(archive, "MAX_WHOLE_FILE_BYTES", max_bytes)
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "a.csv").write_text(
        "PolarityScore,Likes,Time\nNegative,3,2024-03-04T00:01:00.000Z\n"
    )
    totals = BatchLog(spark, out, counting.COUNTS_SCHEMA)
    posts = archive.watch_archive(spark, str(tmp_path / "archive"), infer_schema=True)
    counting.start_counting(posts, totals, Schedule.one_off(spark)).awaitTermination()
    assert_rows_equal(
        totals.latest(counting.COUNTS_KEY), [(at(), at(5), "Negative", 1)]
    )


@pytest.mark.parametrize(
    ("name", "job_type", "result"),
    [
        ("stream_negative_spikes", trends.NegativeSpikes, trends.NegativeSpikes.alerts),
        (
            "stream_top_hashtags",
            trends.HashtagLeaderboard,
            trends.HashtagLeaderboard.board,
        ),
        (
            "stream_author_sessions",
            authors.AuthorSessions,
            authors.AuthorSessions.sessions,
        ),
        (
            "stream_negative_streaks",
            authors.NegativeStreaks,
            authors.NegativeStreaks.listed_authors,
        ),
        (
            "stream_complaint_replies",
            authors.ComplaintReplies,
            authors.ComplaintReplies.complaints,
        ),
    ],
)
def test_monitors_ignore_arrival_order_and_replays(
    spark, lists, feed, out, awkward, name, job_type, result
):
    tables, folder = awkward
    job = job_type(spark, out)
    posts = labelled_posts(feed.stream, lists)
    _run_batches(
        feed,
        lambda: job.start(posts, feed.schedule),
        *_split_into_thirds(_shuffled(tables["messages"])),
    )
    assert_matches_sql(result(job), sql.load_statement(name), folder)


def test_sliding_windows_ignore_arrival_order_and_replays(
    spark, lists, feed, out, awkward
):
    tables, folder = awkward
    windows = BatchLog(spark, out, counting.SLIDING_SCHEMA)
    posts = labelled_posts(feed.stream, lists)
    batches = _split_into_thirds(_shuffled(tables["messages"]))
    _run_batches(
        feed,
        lambda: counting.start_sliding_sentiment(posts, windows, feed.schedule),
        *batches,
    )
    assert_matches_sql(
        windows.latest(counting.SLIDING_KEY),
        sql.load_statement("stream_sliding_sentiment"),
        folder,
    )


def test_retries_are_deduplicated_across_restarts(spark, lists, feed, out, awkward):
    tables, folder = awkward
    batches = _split_into_thirds(_shuffled(tables["messages"]))
    _run_batches(
        feed,
        lambda: scoring.start_deduplicated_scoring(
            feed.stream, lists, out, feed.schedule
        ),
        *batches,
    )
    assert_matches_sql(
        spark.read.parquet(out), sql.load_statement("stream_dedup_retries"), folder
    )


def test_late_messages_are_written_to_side_table_once(spark, lists, feed, out, awkward):
    tables, folder = awkward
    job = counting.LateMessageSplitter(spark, out)
    posts = label_messages(feed.stream, lists)
    _run_batches(
        feed,
        lambda: job.start(posts, feed.schedule),
        *_split_into_thirds(tables["messages"]),
    )
    assert_matches_sql(job.counts(), sql.load_statement("stream_late_rows"), folder)
    assert (
        job.late_posts.read().count()
        == job.counts().selectExpr("sum(n_late)").first()[0]
        > 0
    )


def test_counts_upsert_is_idempotent_on_replay(spark, tmp_path, out, awkward):
    tables, folder = awkward
    feed = StreamFeeder(spark, tmp_path, "scored_posts")
    table = counting.counts_table(spark, out)
    batches = _split_into_thirds(tables["scored_posts"])
    _run_batches(
        feed,
        lambda: counting.start_counts_upsert(feed.stream, table, feed.schedule),
        *batches,
    )
    assert_matches_sql(
        table.read().drop("day"), sql.load_statement("stream_counts_upsert"), folder
    )


def test_accuracy_monitor_handles_either_stream_arriving_first(
    spark, lists, feed, tmp_path, out, awkward
):
    tables, folder = awkward
    ratings_feed = StreamFeeder(spark, tmp_path, "ratings")
    job = feedback.AccuracyMonitor(spark, out)
    pending_batches = _split_into_thirds(tables["ratings"])

    def start_query():
        ratings_feed.deliver(*(pending_batches.pop() if pending_batches else []))
        return job.start(
            labelled_posts(feed.stream, lists), ratings_feed.stream, feed.schedule
        )

    _run_batches(feed, start_query, *_split_into_thirds(tables["messages"]))
    assert_matches_sql(
        job.agreement(), sql.load_statement("stream_accuracy_monitor"), folder
    )


def test_window_closes_and_state_is_evicted_ten_minutes_after_window_end(
    spark, lists, feed, out
):
    posts = label_messages(feed.stream, lists)
    for rows, expected in (
        (
            [
                make_message(0, "good", at(1)),
                make_message(1, "bad", at(15, microseconds=-1)),
            ],
            [],
        ),
        ([make_message(2, "bad", at(15))], [(at(), at(5), "Positive", 1)]),
    ):
        feed.deliver(*rows)
        query = counting.start_closed_windows(posts, out, feed.schedule)
        query.awaitTermination()
        assert_rows_equal(
            spark.read.schema(counting.COUNTS_SCHEMA).parquet(out), expected
        )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_closes_pre_epoch_windows(spark, lists, feed, out):
    pre_epoch = at(days=-20_000)
    feed.deliver(
        make_message(0, "good", pre_epoch),
        make_message(1, "good", pre_epoch),
        make_message(2, "bad", at(20, days=-20_000)),
    )
    counting.start_closed_windows(
        label_messages(feed.stream, lists), out, feed.schedule
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(out), [(pre_epoch, at(5, days=-20_000), "Positive", 2)]
    )


def test_counting_with_watermark_stops_updating_expired_windows(spark, tmp_path, out):
    feed = StreamFeeder(spark, tmp_path, "scored_posts")
    totals = BatchLog(spark, out, counting.COUNTS_SCHEMA)
    rows = [(0, "", "", at(minute), "Positive") for minute in (0, 200)]
    _run_batches(
        feed,
        lambda: counting.start_counting(feed.stream, totals, feed.schedule, "1 hour"),
        rows,
        rows,
    )
    assert_rows_equal(
        totals.latest(counting.COUNTS_KEY).select("window_start", "n"),
        [(at(), 1), (at(200), 2)],
    )


def test_late_posts_retract_alert(spark, lists, feed, out):
    job = trends.NegativeSpikes(spark, out)
    posts = labelled_posts(feed.stream, lists)
    for start_offset, n, minute, expected in (
        (0, 3, 60, (at(60), 3)),
        (10, 12, 0, (at(), 12)),
    ):
        feed.deliver(
            *(make_message(start_offset + i, "bad", at(minute)) for i in range(n))
        )
        job.start(posts, feed.schedule).awaitTermination()
        assert_rows_equal(job.alerts(), [("t", *expected, 0.0)])


def test_late_positive_posts_shorten_then_end_streak(spark, lists, feed, out):
    job = authors.NegativeStreaks(spark, out)
    posts = labelled_posts(feed.stream, lists)
    for rows, expected in (
        (
            [make_message(minute, "bad", at(minute)) for minute in range(5)],
            [("ann", 5, at(), at(4))],
        ),
        ([make_message(10, "good", at(1))], [("ann", 3, at(2), at(4))]),
        ([make_message(11, "good", at(2))], []),
    ):
        feed.deliver(*rows)
        job.start(posts, feed.schedule).awaitTermination()
        assert_rows_equal(job.listed_authors(), expected)


def test_streak_buckets_are_compacted_only_at_file_limit(spark, lists, feed, out):
    job = authors.NegativeStreaks(spark, out, max_files=3)
    posts = labelled_posts(feed.stream, lists)
    file_and_row_counts = []
    for batch_index, text in enumerate(["bad", "good", "bad", "bad"]):
        feed.deliver(
            *(
                make_message(2 * batch_index + i, text, at(2 * batch_index + i))
                for i in range(2)
            )
        )
        job.start(posts, feed.schedule).awaitTermination()
        recent_df = spark.read.parquet(f"{out}/recent")
        file_and_row_counts.append((len(recent_df.inputFiles()), recent_df.count()))
    assert file_and_row_counts == [(1, 2), (2, 3), (1, 3), (2, 5)]
    assert_rows_equal(job.listed_authors(), [("ann", 4, at(4), at(7))])


@pytest.mark.parametrize(
    ("job_type", "most_cells"),
    [
        (authors.ComplaintReplies, 2),
        (authors.NegativeStreaks, 2),
        (stories.EmergingStories, 6),
    ],
)
def test_late_post_does_not_trigger_full_history_scan_or_rewrite(
    spark, lists, feed, out, monkeypatch, job_type, most_cells
):
    job = job_type(spark, out)
    posts = labelled_posts(feed.stream, lists)
    partitions_read = set()
    original_cells = BucketedHistoryTable.cells
    feed.deliver(
        *(
            make_message(day, "@help bad", at(days=day), f"author{day}")
            for day in range(30)
        )
    )
    job.start(posts, feed.schedule).awaitTermination()
    history_files = set(Path(out).rglob("*.parquet"))

    def capture_partitions_read(table, requested_cells):
        df = original_cells(table, requested_cells)
        partitions_read.update(Path(path).parent.name for path in df.inputFiles())
        return df

    monkeypatch.setattr(BucketedHistoryTable, "cells", capture_partitions_read)
    monkeypatch.setattr(BatchLog, "read", None)
    feed.deliver(
        make_message(30, "@help bad", at(days=29)),
        make_message(31, "@help bad", at(days=1), "author1"),
    )
    job.start(posts, feed.schedule).awaitTermination()
    assert 0 < len(partitions_read) <= most_cells and history_files < set(
        Path(out).rglob("*.parquet")
    )


def test_tombstones_permanently_delete_stored_posts(spark, lists, feed, out):
    job = erasure.ErasableLabels(spark, out)
    labelled_df = label_messages(feed.stream, lists)
    batches = [
        [
            make_message(0, "bad secret"),
            make_message(1, "good", key="bob"),
            make_message(2, "good", key=""),
        ],
        [
            make_message(0, "good", partition=1),
            make_message(3, "good secret"),
            make_message(4, None),
            make_message(5, "good again"),
        ],
        [
            make_message(6, None, key=""),
            make_message(7, ""),
            make_message(8, None, key="Bob"),
        ],
    ]
    _run_batches(feed, lambda: job.start(labelled_df, feed.schedule), *batches)
    remaining = [(0, 1), (0, 2), (1, 0), (0, 5), (0, 7)]
    assert_rows_equal(
        job.posts().select("partition_id", "msg_offset", "n_in_window"),
        [(*position, 5) for position in remaining],
    )
    assert_rows_equal(job.counts(), [(at(), "Positive", 5)])
    stored_df = spark.read.schema("raw_text string").parquet(
        *map(str, Path(out).rglob("*.parquet"))
    )
    assert stored_df.filter("contains(raw_text, 'secret')").isEmpty()


def test_running_job_applies_lexicon_edit_in_next_batch(
    spark, lists, feed, out, monkeypatch
):
    monkeypatch.setattr(
        scoring, "scorer_as_of", scorer_spy := Mock(wraps=scoring.scorer_as_of)
    )
    edits = []
    scores = BatchLog(spark, out, scoring.SCORES_SCHEMA)
    schedule = Schedule(feed.schedule.checkpoint, "0 seconds")
    query = scoring.start_scoring_with_edits(
        feed.stream,
        lists,
        lambda: make_dataframe(spark, "lexicon_edits", edits),
        scores,
        schedule,
    )
    try:
        for offset in range(3):
            feed.deliver(make_message(offset, "chips"))
            query.processAllAvailable()
            query.processAllAvailable()
            edits[:] = [(0, "chip", at(), -1.0)]
    finally:
        query.stop()
    assert_rows_equal(
        scores.read().select("msg_offset", "polarity"),
        enumerate(["Positive", "Negative", "Negative"]),
    )
    assert scorer_spy.call_count == 2


def test_word_cloud_stays_within_error_bounds_when_vocabulary_exceeds_sketch_size(
    spark, tmp_path, out
):
    feed = StreamFeeder(spark, tmp_path, "scored_posts")
    job = trends.WordCloud(spark, out)
    batches = [
        [f"w{batch_index}x{i}" for i in range(40_000)]
        + ["common"] * 2000
        + ["barely"] * 85
        + ["rare"] * 41
        for batch_index in range(3)
    ]
    rows = [
        [(0, " ".join(_shuffled(words)), None, None, "Positive")] for words in batches
    ]
    _run_batches(feed, lambda: job.start(feed.stream, feed.schedule), *rows)
    n_words = sum(map(len, batches))
    word_counts = {
        word: (count, total) for _, word, count, total in collect_rows(job.words())
    }
    tolerance = {"abs": n_words / 1000}
    assert word_counts == {
        "common": (pytest.approx(6000, **tolerance), n_words),
        "barely": (pytest.approx(255, **tolerance), n_words),
    }


def test_stories_are_detected_against_baseline_and_tracked_across_batches(
    spark, lists, feed, out
):
    baseline = [
        make_message(minute, "good phone today", at(minute)) for minute in range(400)
    ]
    outage = [
        make_message(1000 + i, f"bad phone #Outage n{i}", at(302 + i))
        for i in range(25)
    ]
    launch = [
        make_message(2000 + i, "love #launch today", at(330 + i)) for i in range(8)
    ]
    rows = sorted(baseline + outage + launch, key=lambda row: row[5])
    batches = [
        [row for row in rows if at(start) <= row[5] < at(end)]
        for start, end in ((0, 300), (300, 315), (315, 400))
    ]
    job = stories.EmergingStories(spark, out)
    posts = labelled_posts(feed.stream, lists)
    _run_batches(feed, lambda: job.start(posts, feed.schedule), *batches)
    stories_df = job.stories().select(
        "keyword", "first_time", "last_time", "n_posts", "n_negative", "first_post"
    )
    assert_rows_equal(
        stories_df,
        [
            ("outage", at(302), at(326), 25, 25, "bad phone #Outage n0"),
            ("launch", at(330), at(337), 8, 0, "love #launch today"),
        ],
    )


@pytest.mark.parametrize(
    "batches",
    [
        [BASELINE_MESSAGES + OUTAGE_MESSAGES[:4], OUTAGE_MESSAGES[4:]],
        [OUTAGE_MESSAGES, BASELINE_MESSAGES],
        _split_into_thirds(_shuffled(BASELINE_MESSAGES + OUTAGE_MESSAGES)),
    ],
    ids=["cut in two", "baseline last", "shuffled"],
)
def test_stories_are_independent_of_batch_boundaries_and_order(
    spark, lists, feed, out, batches
):
    job = stories.EmergingStories(spark, out)
    posts = labelled_posts(feed.stream, lists)
    _run_batches(feed, lambda: job.start(posts, feed.schedule), *batches)
    stories_df = job.stories().select("keyword", "first_time", "last_time", "n_posts")
    assert_rows_equal(stories_df, [("outage", at(302), at(309), 8)])
    assert_rows_equal(
        job.members().select("msg_offset"), [(row[2],) for row in OUTAGE_MESSAGES]
    )


def test_detects_story_in_high_volume_topic(spark, lists, feed, out):
    baseline = [
        make_message(i, "good phone today", at(i / 700)) for i in range(700 * 120)
    ]
    burst = [
        make_message(10**6 + i, "phone #recall", at(106 + i / 100)) for i in range(1000)
    ]
    feed.deliver(*baseline, *burst)
    job = stories.EmergingStories(spark, out)
    job.start(labelled_posts(feed.stream, lists), feed.schedule).awaitTermination()
    assert_rows_equal(job.stories().select("keyword", "n_posts"), [("recall", 1000)])
