"""Test the CSV archive, legacy archive files and maintenance jobs. The corrupt files used here are synthetic."""

import csv
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tests import by_hand
from tests.awkward_data import HEADER
from tests.building import at, make_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from undertone.operators import archive_upkeep
from undertone.session import defaults
from undertone.sources import archive, files, legacy_archive
from undertone.sources.sinks import MicroBatch
from undertone.sources.tables import read_table

POST_SCHEMA = (
    "cleaned_text string, raw_text string, stamped_at timestamp, polarity string"
)
TIME = "2024-03-04T00:00:00.000Z"
ANY_TEXT = st.none() | st.text()


def _round_trip(spark, rows, archive_dir):
    archive.append_csv(make_dataframe(spark, POST_SCHEMA, rows), str(archive_dir))
    return archive.read_archive(spark, str(archive_dir))


def test_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "\0", "#", "\ufeff"]
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    values += [None, "\\N", "null", HEADER, f"x\n{HEADER}\n", "é😀" * 100_000]
    rows = [(value, value, at(microseconds=1), value) for value in values] + [
        (None,) * 4,
        ("", None, None, None),
    ]
    assert_rows_equal(_round_trip(spark, rows, tmp_path), rows)


@given(
    st.lists(
        st.tuples(
            ANY_TEXT, ANY_TEXT, st.none() | st.datetimes(at(days=-30_000)), ANY_TEXT
        )
    )
)
def test_round_trip_preserves_arbitrary_posts(spark, tmp_path_factory, rows):
    assert_rows_equal(
        _round_trip(spark, rows, tmp_path_factory.mktemp("archive")), rows
    )


def test_output_is_readable_by_standard_csv_reader(spark, tmp_path):
    archive.append_csv(
        make_dataframe(spark, POST_SCHEMA, [("", 'a,"b"\\\r\n', at(), "Positive")]),
        str(tmp_path),
    )
    with next(tmp_path.glob("*.csv")).open(newline="") as file:
        records = list(csv.reader(file))
    assert records == [
        HEADER.split(","),
        ["", 'a,"b"\\\r\n', "2024-03-04T00:00:00.000000Z", "Positive"],
    ]


def test_append_does_not_modify_existing_files(spark, tmp_path):
    row = ("a", "b", at(), "Positive")
    _round_trip(spark, [row], tmp_path)
    original_contents = {path: path.read_bytes() for path in tmp_path.glob("*.csv")}
    assert_rows_equal(_round_trip(spark, [row], tmp_path), [row, row])
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_legacy_records_are_imported_or_quarantined(spark, tmp_path):
    valid_records = {
        f" a ,b\\c,{TIME},Positive": (" a ", "b\\c", at(), "Positive"),
        f',"",{TIME},"Negative"': ("", "", at(), "Negative"),
        'a,"x,\n\n\\"y\\" \\\\ \\n\r",2024-03-04T05:30:00.013+05:30,Positive': (
            ("a", 'x,\n\n"y" \\ \\n\r', at(milliseconds=13), "Positive")
        ),
        f'a,"{"\\\\ long " * 50_000}",{TIME},Positive': (
            "a",
            "\\ long " * 50_000,
            at(),
            "Positive",
        ),
    }
    invalid_records = [
        HEADER,
        f"a,{TIME},Positive",
        f"a,b,{TIME},Positive,",
        f"a,b,{TIME},positive",
        f"a,b,{TIME},Positive\r",
        *(
            f"a,b,{time},Positive"
            for time in (
                "2024-02-30T00:00:00.000Z",
                "2024-03-04T24:00:00.000Z",
                TIME[:-1],
                "",
            )
        ),
        f'a,"never closed,{TIME},Positive\na,b,{TIME},Positive\n',
    ]
    legacy_files = [
        (1, at(), "\n".join([HEADER, *valid_records, "", *invalid_records])),
        (2, at(), f"{HEADER}\r\n"),
        (3, at(), None),
    ]
    table_path = str(tmp_path / "posts")
    quarantine_path = str(tmp_path / "quarantine")
    posts = archive_upkeep.import_files(
        make_dataframe(spark, "archive_files", legacy_files),
        table_path,
        quarantine_path,
    )
    assert_rows_equal(posts, [(1, *post) for post in valid_records.values()])
    rejected_files = [(2, "wrong_header", f"{HEADER}\r\n"), (3, "unreadable", None)]
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        [*((1, "bad_record", record) for record in invalid_records), *rejected_files],
    )


def _is_valid_record(fields: list[str] | None) -> bool:
    if fields is None or len(fields) != 4 or fields[3] not in ("Positive", "Negative"):
        return False
    try:
        return datetime.strptime(fields[2], "%Y-%m-%dT%H:%M:%S.%f%z") is not None
    except ValueError:
        return False


def test_sample_file_record_counts_match_reference_parser(spark, data_dir):
    legacy_files = read_table(spark, data_dir, "archive_files")
    expected = []
    for file_id, _, text in collect_rows(legacy_files):
        header, _, body = (text or "").partition("\n")
        valid_flags = [
            _is_valid_record(fields)
            for fields in by_hand.parse_legacy_records(body if header == HEADER else "")
        ]
        expected.append((file_id, valid_flags.count(True), valid_flags.count(False)))
    assert_rows_equal(
        archive_upkeep.audit_files(legacy_files).select("file_id", "n_good", "n_bad"),
        expected,
    )


def test_audit_reports_status_of_files_on_disk(spark, tmp_path):
    record = f"a,b,{TIME},Positive"
    contents = {
        "ok": f"{HEADER}\n{record}",
        "no_records": HEADER,
        "damaged": f"{HEADER}\nx\n",
        "wrong_header": record,
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    audit = archive_upkeep.audit_files(
        legacy_archive.read_files(spark.read, str(tmp_path), 1000)
    )
    assert_rows_equal(
        audit.selectExpr("substring_index(file_id, '/', -1)", "status"),
        zip(contents, contents),
    )


@pytest.mark.parametrize(
    "max_length", [2**30, 10], ids=["loaded whole", "parsed as read"]
)
def test_reads_directory_with_legacy_current_and_unrecognized_formats(
    spark, tmp_path, max_length
):
    quoted_record = f'a,"say \\"hi\\", ok\n\n\\\\",{TIME},Negative'
    microsecond_record = f"a,b,{TIME[:-1]}000Z,Positive"
    contents = {
        "old.csv": f"{HEADER}\n{quoted_record}\n\n{microsecond_record}\na,b,{TIME},\nshort\n,,{TIME},Positive",
        "foreign.csv": f"Symbol,Name,When,Price\nX,Y,{TIME},12.5\n",
        "headerless.csv": f"a,b,{TIME},Positive\nc,d,{TIME},Positive\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    exported_row = ("", 'ends in \\", ""', at(microseconds=1), "Positive")
    scored_row = (None, None, at(), None)
    archive.append_csv(
        make_dataframe(spark, POST_SCHEMA, [exported_row]), str(tmp_path)
    )
    archive.append_batch(
        make_dataframe(spark, POST_SCHEMA, [scored_row]),
        str(tmp_path),
        MicroBatch("job", 0),
    )
    with defaults(spark, {"spark.sql.sources.binaryFile.maxLength": max_length}):
        records = archive.read_records(spark, str(tmp_path))
        legacy_rows = [
            ("a", 'say "hi", ok\n\n\\', at(), "Negative"),
            ("", "", at(), "Positive"),
        ]
        assert_rows_equal(
            archive.filter_valid_posts(records).drop("file_id", "written_at"),
            [*legacy_rows, exported_row, scored_row],
        )
        assert_rows_equal(
            archive.rejects(records).selectExpr(
                "substring_index(file_id, '/', -1)", "problem", "content"
            ),
            [
                *(
                    ("old.csv", "bad_record", record)
                    for record in (microsecond_record, f"a,b,{TIME},", "short")
                ),
                ("foreign.csv", "wrong_header", "Symbol,Name,When,Price"),
                ("headerless.csv", "wrong_header", f"a,b,{TIME},Positive"),
            ],
        )


def test_large_file_reader_matches_whole_file_reader_on_sample_data(
    spark, data_dir, tmp_path, monkeypatch
):
    legacy_files = read_table(spark, data_dir, "archive_files")
    for file_id, _, text in collect_rows(legacy_files):
        (tmp_path / f"{file_id}.csv").write_bytes((text or "").encode())
    monkeypatch.setattr(archive, "MAX_WHOLE_FILE_BYTES", 0)
    posts = archive.filter_valid_posts(
        archive.read_records(spark, str(tmp_path))
    ).select(*legacy_archive.POST_COLUMNS)
    assert_rows_equal(
        posts,
        collect_rows(
            legacy_archive.extract_valid_posts(legacy_files).select(posts.columns)
        ),
    )


def test_batches_are_committed_exactly_once_by_manifest_without_moving_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "move")
    rows = [(str(batch_id), "b", at(), "Positive") for batch_id in range(12)]
    archive.create(spark, str(tmp_path))
    # Simulate a partial file left by a failed attempt to write the first batch.
    partial_file = tmp_path / "_scored" / "batch=job-0000000000" / "part-0.csv"
    partial_file.parent.mkdir()
    partial_file.write_text(f"{HEADER}\nhalf,written,{TIME},Pos")
    for batch_id in [*range(12), 11, 3]:
        archive.append_batch(
            make_dataframe(spark, POST_SCHEMA, [rows[batch_id]]),
            str(tmp_path),
            MicroBatch("job", batch_id),
        )
    assert_rows_equal(archive.read_archive(spark, str(tmp_path)), rows)
    assert_rows_equal(
        archive.read_records(spark, str(tmp_path)).select(*legacy_archive.POST_COLUMNS),
        rows,
    )


ONE = ("a", None, at(), "Positive")
TWO = (None, "a", None, "Positive")
FILES = {
    1: [ONE, TWO, TWO],
    2: [TWO, ONE, TWO],
    3: [ONE, ONE, TWO],
    4: [ONE, TWO],
    5: [TWO, TWO, ONE],
}
ARCHIVED = [(file_id, *row) for file_id, rows in FILES.items() for row in rows]


def test_only_fully_duplicated_files_are_flagged_as_replays(spark):
    assert_rows_equal(
        archive_upkeep.replayed_files(make_dataframe(spark, "scored_posts", ARCHIVED)),
        [(2, 1, 3), (5, 1, 3)],
    )


def test_compaction_overwrites_only_affected_day_partitions(spark, tmp_path):
    table = archive_upkeep.compacted_table(spark, str(tmp_path))
    other_day_row = (9, "b", "b", at(days=3), "Negative")
    for rows in ([other_day_row], ARCHIVED, ARCHIVED):
        archive_upkeep.compact(
            make_dataframe(spark, "scored_posts", rows).repartition(4), table
        )
    assert_rows_equal(
        table.read().drop("post_day"),
        [other_day_row, *(row for row in ARCHIVED if row[0] in (1, 3, 4))],
    )
    assert len(list(tmp_path.glob("*/*.parquet"))) == 3


def test_compaction_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    miscounted_replays = make_dataframe(
        spark, "file_id bigint, original_file_id bigint, n_rows bigint", [(2, 1, 1)]
    )
    monkeypatch.setattr(
        archive_upkeep, "replayed_files", lambda _posts: miscounted_replays
    )
    with pytest.raises(RuntimeError, match="would keep"):
        archive_upkeep.compact(
            make_dataframe(spark, "scored_posts", ARCHIVED),
            archive_upkeep.compacted_table(spark, str(tmp_path)),
        )
    assert not list(tmp_path.iterdir())


def test_compaction_aborts_before_swap_if_written_files_are_missing_rows(
    spark, tmp_path, monkeypatch
):
    table = archive_upkeep.compacted_table(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    archive_upkeep.compact(make_dataframe(spark, "scored_posts", ARCHIVED), table)
    original_rows = collect_rows(table.read())

    def write_truncated(writer, path, *args, **kwargs):
        original_write(
            writer._df.limit(4).write if str(tmp_path) in path else writer,
            path,
            *args,
            **kwargs,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_truncated)
    with pytest.raises(
        RuntimeError, match="expected 8 rows, but the written files hold 4"
    ):
        archive_upkeep.compact(make_dataframe(spark, "scored_posts", ARCHIVED), table)
    assert_rows_equal(table.read(), original_rows)
