"""Tests for story detection on a batch of synthetic posts that is too large for a single task."""

from tests.building import StreamFeeder, at, make_message
from tests.comparing import assert_rows_equal
from tests.measuring import measured
from undertone.operators.scoring import labelled_posts
from undertone.streaming import stories

DIGITS_TO_LETTERS = str.maketrans("0123456789", "bcdfghjklm")


def test_large_batch_is_split_into_bounded_tasks(spark, lists, tmp_path, monkeypatch):
    monkeypatch.setattr(stories, "TASK_COUNTS", 2000, raising=False)
    monkeypatch.setattr(stories, "TASK_POSTS", 20, raising=False)
    baseline = [
        make_message(
            minute,
            " ".join(
                f"w{minute:03}{i:02}".translate(DIGITS_TO_LETTERS) for i in range(100)
            ),
            at(minute),
        )
        for minute in range(320)
    ]
    feed = StreamFeeder(spark, tmp_path)
    job = stories.EmergingStories(spark, f"{tmp_path}/out")
    feed.deliver(
        *baseline, *(make_message(1000 + i, "#outage", at(302 + i)) for i in range(8))
    )
    with measured(spark) as metrics:
        job.start(labelled_posts(feed.stream, lists), feed.schedule).awaitTermination()
    assert_rows_equal(job.stories().select("keyword", "n_posts"), [("outage", 8)])
    assert 0 < metrics.largest_task_rows < 4000
