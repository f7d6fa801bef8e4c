"""Tests that the counting job parses the archive once for both counts and rejects. All test data is synthetic."""

import pytest

from tests.awkward_data import HEADER
from tests.building import at, make_dataframe
from tests.comparing import assert_rows_equal
from tests.measuring import measured
from undertone import cli
from undertone.sources import archive
from undertone.sources.sinks import MicroBatch, BatchLog
from undertone.streaming import counting
from undertone.streaming.schedule import Schedule, await_all

POST_SCHEMA = (
    "cleaned_text string, raw_text string, stamped_at timestamp, polarity string"
)
GOOD = "a,b,2024-03-04T00:00:00.000Z,Positive"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "archive").mkdir()
    return tmp_path / "archive"


@pytest.fixture
def totals(spark, tmp_path):
    return BatchLog(spark, f"{tmp_path}/counts", counting.COUNTS_SCHEMA)


@pytest.fixture
def count(spark, folder, totals, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_args: spark)
    args = [
        "count",
        str(folder),
        "--output",
        totals.folder,
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--once",
    ]
    return lambda: cli.main(args)


def _rejected_records(totals: BatchLog):
    rejects = totals.spark.read.schema(archive.REJECTS_SCHEMA).parquet(
        f"{totals.folder}-rejects"
    )
    return rejects.selectExpr("substring_index(file_id, '/', -1)", "problem", "content")


def test_scans_archive_once_and_preaggregates_hot_window(spark, folder, totals, count):
    archive.append_batch(
        make_dataframe(spark, POST_SCHEMA, [("a", "b", at(1), "Positive")] * 2000),
        str(folder),
        MicroBatch("job", 0),
    )
    (folder / "old.csv").write_text(f"{HEADER}\n{GOOD}\nshort\n")
    with measured(spark) as metrics:
        count()
    assert_rows_equal(
        totals.latest(counting.COUNTS_KEY), [(at(), at(5), "Positive", 2001)]
    )
    assert_rows_equal(_rejected_records(totals), [("old.csv", "bad_record", "short")])
    assert 2000 < metrics.scanned_rows < 2100 and metrics.shuffled_rows < 100


def test_rejects_over_size_limit_are_all_logged_without_aggregation(
    spark, folder, totals, count, monkeypatch
):
    monkeypatch.setattr(counting, "MAX_HELD_REJECT_BYTES", 2000)
    bad_records = [f"a,b,{at(5 * i).isoformat()}.000Z,label{i}" for i in range(500)]
    (folder / "old.csv").write_text("\n".join([HEADER, GOOD, *bad_records, GOOD]))
    with measured(spark) as metrics:
        count()
    assert_rows_equal(
        totals.latest(counting.COUNTS_KEY), [(at(), at(5), "Positive", 2)]
    )
    assert_rows_equal(
        _rejected_records(totals),
        [("old.csv", "bad_record", record) for record in bad_records],
    )
    assert metrics.shuffled_rows < 100


def test_handles_edge_cases_and_duplicates_across_restarts_and_replay(
    spark, folder, totals, count, tmp_path
):
    (folder / "bare.csv").write_text(HEADER)
    (folder / "empty.csv").touch()
    count()
    pre_epoch = at(days=-20_000)
    timestamps = [
        at(),
        at(5, microseconds=-1),
        at(5),
        at(days=-20_000, microseconds=1),
        None,
    ]
    archive.append_batch(
        make_dataframe(
            spark, POST_SCHEMA, [(None, None, ts, None) for ts in timestamps]
        ),
        str(folder),
        MicroBatch("job", 0),
    )
    for name in ("old.csv", "copy.csv"):
        (folder / name).write_text(
            "\n".join([HEADER, GOOD, GOOD, "short", "short", f"{GOOD}ly"])
        )
    (folder / "headerless.csv").write_text(f"{GOOD}\n{GOOD}\n")
    count()
    for commit in tmp_path.glob("checkpoint/**/commits/*1*"):
        commit.unlink()
    count()
    unlabelled_counts = [
        (at(), at(5), None, 2),
        (at(5), at(10), None, 1),
        (pre_epoch, at(5, days=-20_000), None, 1),
    ]
    assert_rows_equal(
        totals.read().drop("batch_id"),
        [(at(), at(5), "Positive", 4), *unlabelled_counts],
    )
    bad_records = [
        (name, "bad_record", text)
        for name in ("old.csv", "copy.csv")
        for text in ("short", "short", f"{GOOD}ly")
    ]
    assert_rows_equal(
        _rejected_records(totals),
        [*bad_records, ("headerless.csv", "wrong_header", GOOD)],
    )


def test_resumes_from_checkpoint_created_without_preaggregation(
    spark, folder, totals, count, tmp_path
):
    records = archive.stream_records(spark, str(folder))
    schedule = Schedule(f"{tmp_path}/checkpoint", every=None)
    (folder / "0.csv").write_text(f"{HEADER}\n{GOOD}\nshort\n")
    await_all(
        counting.start_counting(archive.filter_valid_posts(records), totals, schedule),
        counting.start_rejects_log(records, f"{totals.folder}-rejects", schedule),
    )
    (folder / "1.csv").write_text(f"{HEADER}\n{GOOD}\nshort\n")
    count()
    assert_rows_equal(
        totals.latest(counting.COUNTS_KEY), [(at(), at(5), "Positive", 2)]
    )
    assert_rows_equal(
        _rejected_records(totals),
        [(name, "bad_record", "short") for name in ("0.csv", "1.csv")],
    )


def test_running_query_consumes_preaggregated_counts(spark, folder, totals, tmp_path):
    schedule = Schedule(f"{tmp_path}/checkpoint", "1 second")
    preagg_query, partial_counts = counting.start_preaggregation(
        archive.stream_records(spark, str(folder)), schedule
    )
    count_query = counting.start_counting(
        archive.filter_valid_posts(partial_counts), totals, schedule
    )
    try:
        for batch_id in range(2):
            posts = make_dataframe(
                spark, POST_SCHEMA, [("a", "b", at(batch_id), "Negative")] * 3
            )
            archive.append_batch(posts, str(folder), MicroBatch("job", batch_id))
            for query in (preagg_query, preagg_query, count_query, count_query):
                query.processAllAvailable()
        assert preagg_query.lastProgress.name.startswith("counting-tallying-")
    finally:
        preagg_query.stop()
        count_query.stop()
    assert_rows_equal(
        totals.read().select("batch_id", "window_start", "n"),
        [(0, at(), 3), (1, at(), 6)],
    )
