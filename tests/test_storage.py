"""Tests for idempotent writes, stored label tables, temporary storage and connector settings."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.building import at, make_dataframe, make_message
from tests.comparing import assert_rows_equal, collect_rows
from undertone.operators import delivery, label_store
from undertone.operators.lexicon_edits import merge_edits
from undertone.session import defaults
from undertone.sources import files, topics, workspace
from undertone.sources.object_store import build_s3_settings
from undertone.sources.sinks import BatchLog, PartitionedTable, write_once
from undertone.sources.tables import SCHEMAS


def _write_two_files(path: str) -> None:
    Path(path).mkdir(parents=True)
    for name in ("a", "b"):
        Path(path, f"{name}-{Path(path).parent.name}").touch()


def _list_paths(folder: Path) -> list[Path]:
    return sorted(folder.rglob("*"))


def test_write_once_publishes_nothing_on_failure_and_is_idempotent(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        _write_two_files(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_once(spark, str(tmp_path), "out", write_then_fail)
    assert not (tmp_path / "out").exists()
    for _ in range(2):
        write_once(spark, str(tmp_path), "out", _write_two_files)
    assert len(_list_paths(tmp_path / "out")) == 2


def test_write_once_recovers_from_partial_rename(spark, tmp_path, monkeypatch):
    def move_one_file_then_fail(_spark, source: str, target: str) -> None:
        Path(target).mkdir()
        first_file = min(Path(source).iterdir())
        first_file.rename(Path(target, first_file.name))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_one_file_then_fail)
        write_once(spark, str(tmp_path), "out", _write_two_files)
    write_once(spark, str(tmp_path), "out", _write_two_files)
    assert [path.name[0] for path in _list_paths(tmp_path / "out")] == ["a", "b"]


def test_upsert_interrupted_during_partition_overwrite_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    schema = "key string, n int, part int"
    table = PartitionedTable(spark, str(tmp_path), schema, "part")
    table.upsert(
        make_dataframe(spark, schema, [("a", 1, 0), (None, 1, 0), ("c", 1, 1)]), ["key"]
    )
    unaffected_paths = _list_paths(tmp_path / "part=1")
    updates_df = make_dataframe(spark, schema, [(None, 2, 0)])

    def clear_partition_then_fail(_table, _df) -> None:
        for path in (tmp_path / "part=0").iterdir():
            path.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", clear_partition_then_fail)
        table.upsert(updates_df, ["key"])
    table.upsert(updates_df, ["key"])
    table.upsert(make_dataframe(spark, schema, [("b", 3, 0)]), ["key"])
    table.upsert(make_dataframe(spark, schema, []), ["key"])
    assert_rows_equal(
        table.read(), [("a", 1, 0), (None, 2, 0), ("b", 3, 0), ("c", 1, 1)]
    )
    assert _list_paths(tmp_path / "part=1") == unaffected_paths


def test_offset_filter_is_pushed_down_with_many_topic_partitions(spark, tmp_path):
    spark.range(3000).selectExpr(
        "'t' AS topic", "id % 1000 AS partition_id", "id AS msg_offset"
    ).write.parquet(table_path := str(tmp_path / "messages"))
    last_offsets = spark.range(1000).selectExpr(
        "'t' AS topic", "id AS partition_id", "id + 1000 AS last_offset"
    )
    new_messages = label_store.filter_after_offsets(
        spark.read.parquet(table_path), last_offsets.filter("partition_id != 500")
    )
    with defaults(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert (
            "GreaterThan(msg_offset,"
            in new_messages._jdf.queryExecution().sparkPlan().toString()
        )
    assert sorted(row.msg_offset for row in new_messages.collect()) == [
        500,
        1500,
        *range(2000, 3000),
    ]


def test_incremental_load_stores_each_message_once(spark, lists, tmp_path, monkeypatch):
    rows = [
        make_message(5, "good"),
        make_message(9, "good"),
        make_message(0, "bad", partition=1),
        make_message(2**40, None),
    ]
    loader = label_store.IncrementalLoader(spark, str(tmp_path))
    original_append = BatchLog.append

    def fail_before_offset_commit(log, *args):
        if log is loader.offsets:
            raise InterruptedError
        return original_append(log, *args)

    assert loader.run(make_dataframe(spark, "messages", rows[:1]), lists)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "append", fail_before_offset_commit)
        loader.run(make_dataframe(spark, "messages", rows[:2]), lists)
    assert loader.run(make_dataframe(spark, "messages", rows), lists)
    paths_before_rerun = _list_paths(tmp_path)
    assert not loader.run(make_dataframe(spark, "messages", rows), lists)
    assert _list_paths(tmp_path) == paths_before_rerun
    assert_rows_equal(
        loader.summary(), [("t", 0, 3, 2, 0, 1, 2**40), ("t", 1, 1, 0, 1, 0, 0)]
    )


def test_relabelling_scores_only_affected_posts_and_is_idempotent(
    spark, lists, tmp_path, monkeypatch
):
    table = label_store.get_label_table(spark, str(tmp_path))
    scored_texts = set()
    original_label = label_store.label_stored_text
    label_store.store_labels(
        make_dataframe(
            spark,
            "messages",
            [make_message(0, "chips"), make_message(1, "good"), make_message(2, None)],
        ),
        lists,
        table,
    )

    def capture_texts_and_label(posts, word_lists):
        scored_texts.update(row.cleaned_text for row in posts.collect())
        return original_label(posts, word_lists)

    monkeypatch.setattr(label_store, "label_stored_text", capture_texts_and_label)
    edits = make_dataframe(spark, "lexicon_edits", [(1, "chip", at(), -2.0)])
    edited_lists = lists.replacing(lexicon=merge_edits(lists, edits))
    assert_rows_equal(
        label_store.relabel(table, edited_lists, edits),
        [("t", 0, 0, 0.0, -0.4588, "Positive", "Negative")],
    )
    assert label_store.relabel(
        table, edited_lists, edits
    ).isEmpty() and scored_texts == {"chips"}
    assert_rows_equal(
        table.read().select("msg_offset", "polarity"),
        enumerate(["Negative", "Positive", None]),
    )


def test_every_message_is_accepted_or_quarantined_with_raw_payload(
    spark, lists, tmp_path
):
    # Synthetic payloads, one of them deliberately corrupt.
    expected_reasons = {
        b"good \xef\xbf\xbd": None,
        None: "null_value",
        b"\xff": "bad_encoding",
        b" \x0b": "blank",
        b"the": "no_words",
    }
    messages = make_dataframe(
        spark,
        "messages",
        [make_message(*entry) for entry in enumerate(expected_reasons)],
    )
    delivery.quarantine_messages(messages, lists, str(tmp_path / "out"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("msg_value", "reason"),
        expected_reasons.items(),
    )
    assert spark.read.parquet(str(tmp_path / "out" / "outcome=accepted")).count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_tables_are_deleted_on_exit(spark):
    with workspace.short_lived_tables():
        file_path = workspace.materialize(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, file_path)
    assert not files.exists(spark, file_path)


def test_materialized_result_survives_intermediate_table_cleanup(spark):
    intermediate_files = []

    def compute():
        intermediate_df = workspace.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert_rows_equal(workspace.materialize_result(compute), [(1,), (2,)])
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_read_topics_limits_batch_size_and_returns_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    reader = Mock(
        **{
            "load.return_value": make_dataframe(
                spark, kafka_schema, [(b"k", b"v", "t", 3, 7, at(), 1)]
            )
        }
    )
    reader.format.return_value = reader.options.return_value = (
        reader.option.return_value
    ) = reader
    messages = topics.read_topics(
        SimpleNamespace(readStream=reader, sparkContext=spark.sparkContext),
        "host:1",
        "t",
    )
    reader.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "t",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(topics.MAX_BATCH_MESSAGES),
    }
    assert messages.dtypes == make_dataframe(spark, SCHEMAS["messages"], []).dtypes
    assert collect_rows(messages) == [("t", 3, 7, b"k", b"v", at(), 1)]


def test_connector_settings():
    assert topics.build_subscription_options("broker.example:9092", "a,b", 1000) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    sink = topics.TopicSink(brokers="broker.example:9092")
    assert (sink.format, sink.options) == (
        "kafka",
        {"kafka.bootstrap.servers": "broker.example:9092"},
    )
    with pytest.raises(ValueError):
        topics.TopicSink()
    settings = build_s3_settings("https://store.example")
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "https://store.example"
    assert not any("key" in name for name in settings)
