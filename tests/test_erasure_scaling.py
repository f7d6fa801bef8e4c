"""Tests of erasure scan and shuffle volume, and of recovery from a failure between writes. All posts are synthetic."""

import random
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import StreamFeeder, at, make_message
from tests.comparing import assert_rows_equal
from tests.measuring import measured
from undertone.operators.scoring import label_messages
from undertone.session import defaults
from undertone.sources.sinks import BucketedHistoryTable
from undertone.sources.workspace import fits_broadcast, save
from undertone.streaming.erasure import ErasableLabels

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


def test_posts_are_shuffled_once_on_write_and_once_per_rewrite(spark, lists, tmp_path):
    feeder = StreamFeeder(spark, tmp_path)
    job = ErasableLabels(spark, f"{tmp_path}/out", n_buckets=1)
    rng = random.Random(3)
    posts = [
        make_message(offset, rng.randbytes(2500).hex(), key=f"author{offset}")
        for offset in range(400)
    ]
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        for batch in (
            posts[:200],
            [*posts[200:], make_message(400, None, key="author0")],
        ):
            feeder.deliver(*batch)
            job.start(
                label_messages(feeder.stream, lists), feeder.schedule
            ).awaitTermination()
    assert_rows_equal(
        job.posts().select("msg_offset"), [(offset,) for offset in range(1, 400)]
    )
    assert 400 * 5000 < metrics.shuffled_bytes < 1.8 * 400 * 5000


@pytest.mark.parametrize(
    ("limit", "n_scans"),
    [("10m", 4), (-1, 5)],
    ids=["markers broadcast", "markers shuffled"],
)
def test_batch_is_scanned_once_per_step(spark, lists, tmp_path, limit, n_scans):
    feeder = StreamFeeder(spark, tmp_path)
    job = ErasableLabels(spark, f"{tmp_path}/out", n_buckets=2)
    labelled = label_messages(feeder.stream, lists)
    posts = [
        make_message(offset, "good", key=f"author{offset}") for offset in range(1001)
    ]
    feeder.deliver(posts[0])
    job.start(labelled, feeder.schedule).awaitTermination()
    feeder.deliver(
        *posts[1:],
        make_message(1001, None, key="author0"),
        make_message(1002, None, key="author1"),
    )
    with defaults(spark, {BROADCAST_LIMIT: limit}), measured(spark) as metrics:
        job.start(labelled, feeder.schedule).awaitTermination()
    assert_rows_equal(
        job.posts().select("msg_offset", "n_in_window"),
        [(offset, 999) for offset in range(2, 1001)],
    )
    assert 1000 < metrics.scanned_rows < (n_scans + 0.5) * 1000


@pytest.mark.parametrize(
    "limit", ["10m", -1], ids=["markers broadcast", "markers shuffled"]
)
def test_handles_edge_case_keys_duplicates_and_emptied_buckets(
    spark, lists, tmp_path, limit
):
    feeder = StreamFeeder(spark, tmp_path)
    job = ErasableLabels(spark, f"{tmp_path}/out", n_buckets=1000)
    keyless_posts = [make_message(0, "good", key=None), make_message(1, "good", key="")]
    batches = [
        [
            *keyless_posts,
            *[make_message(2, "bad")] * 2,
            *[make_message(3, "", key="bob")] * 2,
            make_message(4, "bad", key=b"\xff"),
        ],
        [],
        [
            make_message(5, None, key=None),
            make_message(6, None, key=""),
            *[make_message(7, None)] * 2,
            make_message(8, None, key=b"\xff"),
            make_message(9, "bad", key=b"\xff"),
            make_message(10, "good", key=b"\xfe"),
            make_message(11, None, at(-60), key=b"\xff"),
            *[make_message(12, "good", key=b"\xff")] * 2,
            make_message(13, None, key="bob", partition=1),
        ],
    ]
    with defaults(spark, {BROADCAST_LIMIT: limit}):
        for batch in batches:
            feeder.deliver(*batch)
            job.start(
                label_messages(feeder.stream, lists), feeder.schedule
            ).awaitTermination()
    assert_rows_equal(
        job.posts().select("msg_offset", "n_in_window"),
        [(offset, 7) for offset in (0, 1, 3, 3, 10, 12, 12)],
    )
    assert_rows_equal(job.counts(), [(at(), "Positive", 7)])
    assert (
        spark.read.parquet(f"{tmp_path}/out/posts").filter("raw_text = 'bad'").isEmpty()
    )


def test_fits_broadcast_uses_session_threshold(spark, tmp_path):
    table = save(spark.range(10), f"{tmp_path}/an odd%20name+")
    for limit, expected in (("1m", True), ("10b", False), (-1, False)):
        with defaults(spark, {BROADCAST_LIMIT: limit}):
            assert fits_broadcast(table) == expected


def test_recovers_from_append_failure_without_data_loss_or_duplicates(
    spark, lists, tmp_path, monkeypatch
):
    feeder = StreamFeeder(spark, tmp_path)
    job = ErasableLabels(spark, f"{tmp_path}/out", n_buckets=1)
    labelled = label_messages(feeder.stream, lists)
    feeder.deliver(make_message(0, "bad secret"))
    job.start(labelled, feeder.schedule).awaitTermination()
    feeder.deliver(make_message(1, None), make_message(2, "good again"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(
            BucketedHistoryTable, "add", Mock(side_effect=OSError("disk full"))
        )
        job.start(labelled, feeder.schedule).awaitTermination()
    job.start(labelled, feeder.schedule).awaitTermination()
    assert_rows_equal(job.posts().select("msg_offset", "n_in_window"), [(2, 1)])
    assert_rows_equal(job.counts(), [(at(), "Positive", 1)])
