"""Read and write the archive, a folder of CSV files that stores labelled posts losslessly.

New-format files follow RFC 4180 with LF line endings. Null is an empty field, and the empty string is ``""``. The
scoring job writes to the ``_scored`` subfolder, whose manifest lists the committed files. The archive may also contain
legacy files, which share the header but use a different CSV dialect. The format is detected from the file path.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from undertone.functions.sql import string_literal
from undertone.sources import files, legacy_archive
from undertone.sources.legacy_archive import FIELDS, HEADER, POST_COLUMNS
from undertone.sources.sinks import MANIFEST, MicroBatch, commit_csv, find_committed_csv

CSV_SCHEMA = StructType(
    [
        StructField(name, TimestampType() if name == "Time" else StringType())
        for name in FIELDS
    ]
)
REJECTS_SCHEMA = "file_id string, problem string, content string"
# Legacy files up to this size are loaded whole; larger ones are parsed incrementally.
MAX_WHOLE_FILE_BYTES = 8 << 20

# File listings skip this name, so a stream over the other files never scans the scoring job's history.
_SCORED_SUBFOLDER = "_scored"
# New-format files either have this prefix or are in a micro-batch folder.
_NEW_FORMAT_PREFIX = "posts-rfc4180"
_IS_NEW_FORMAT = (
    rf"(file_id RLIKE r'/({_NEW_FORMAT_PREFIX}|batch[-=][^/]+-\d{{10}}/part)-[^/]+$')"
)
# Limit file size, because multiline CSV is not splittable and each file is read by a single task.
_MAX_FILE_RECORDS = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # This defaults to NUL, which makes the reader drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": _MAX_FILE_RECORDS,
    "mapreduce.output.basename": _NEW_FORMAT_PREFIX,
}
_LEGACY_ESCAPE_OPTIONS = {"escape": "\\", "charToEscapeQuoteEscaping": "\\"}

Reader = DataFrameReader | DataStreamReader


def _build_read_options() -> dict:
    # The reader replaces empty fields with nullValue, then converts every value equal to nullValue to
    # null. Use a random sentinel so that it cannot collide with the text of a post.
    return {
        **_CSV_OPTIONS,
        "multiLine": True,
        "recursiveFileLookup": True,
        "nullValue": uuid4().hex,
    }


def _to_csv_records(posts: DataFrame, extra: Sequence[str]) -> DataFrame:
    return posts.selectExpr(
        *(f"{column} AS {field}" for field, column in FIELDS.items()), *extra
    )


def create(spark: SparkSession, folder: str) -> None:
    """Initialize an archive in ``folder``, preserving any existing files."""
    files.make_folder(spark, f"{folder}/{_SCORED_SUBFOLDER}/{MANIFEST}")


def append_csv(posts: DataFrame, folder: str, extra: Sequence[str] = ()) -> None:
    """Append labelled posts to an archive on any filesystem. ``extra`` columns follow the four standard fields."""
    _to_csv_records(posts, extra).write.options(**_WRITE_OPTIONS).csv(
        folder, mode="append"
    )


def append_batch(
    posts: DataFrame, folder: str, batch: MicroBatch, extra: Sequence[str] = ()
) -> str:
    """Idempotently append a micro-batch of posts and return its output folder."""
    return commit_csv(
        _to_csv_records(posts, extra),
        f"{folder}/{_SCORED_SUBFOLDER}",
        batch,
        _WRITE_OPTIONS,
    )


def find_batch(spark: SparkSession, folder: str, batch: MicroBatch) -> str | None:
    """Return a micro-batch's output folder, or None if the batch has not been committed."""
    return find_committed_csv(spark, f"{folder}/{_SCORED_SUBFOLDER}", batch)


def read_archive(
    spark: SparkSession, folder: str, extra: Sequence[StructField] = ()
) -> DataFrame:
    """Read all posts from an archive with only new-format files. ``extra`` fields follow the standard ones."""
    schema = StructType([*CSV_SCHEMA, *extra])
    dfs = [
        spark.read.options(**_build_read_options()).csv(path, schema)
        for path in _list_source_folders(spark, folder)
    ]
    return reduce(DataFrame.union, dfs).withColumnsRenamed(FIELDS)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the existing files. This is the batch equivalent of ``stream_records``."""
    return _load_records(spark, lambda: spark.read, folder, HEADER)


def stream_records(
    spark: SparkSession,
    folder: str,
    *,
    infer_schema: bool = False,
    max_batch_files: int | None = None,
) -> DataFrame:
    """Stream records from legacy and new-format files as they arrive. The folder may be empty or missing.

    Each row has the file's path (``file_id``) and ``written_at``, plus either a post or a ``problem`` with the rejected
    ``content``. A file with an unexpected first line yields one ``wrong_header`` row. A ``bad_record`` has the wrong
    field count or an invalid timestamp; in legacy files, a missing timestamp or invalid label also counts.
    With ``infer_schema``, the expected header is the most common one among the existing files.
    """
    create(spark, folder)
    header = _infer_header(spark, folder) if infer_schema else HEADER
    rate_limit_options = (
        {"maxFilesPerTrigger": max_batch_files} if max_batch_files else {}
    )
    # By default a stream ignores files a week older than its newest file, which could skip copied legacy files.
    return _load_records(
        spark,
        lambda: spark.readStream.options(**rate_limit_options, maxFileAge="36500d"),
        folder,
        header,
    )


def watch_archive(
    spark: SparkSession,
    folder: str,
    *,
    infer_schema: bool = False,
    max_batch_files: int | None = None,
) -> DataFrame:
    """Stream only the valid posts from ``stream_records``."""
    return filter_valid_posts(
        stream_records(
            spark, folder, infer_schema=infer_schema, max_batch_files=max_batch_files
        )
    )


def filter_valid_posts(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    valid_df = records_df.filter("problem IS NULL")
    return valid_df.selectExpr(
        "* EXCEPT (written_at, file_id, problem, content)", "written_at", "file_id"
    )


def rejects(records_df: DataFrame) -> DataFrame:
    """Return the files and records that failed validation."""
    return records_df.filter("problem IS NOT NULL").select(
        "file_id", "problem", "content"
    )


def _list_source_folders(spark: SparkSession, folder: str) -> list[str]:
    return (
        [folder, f"{folder}/{_SCORED_SUBFOLDER}"]
        if files.exists(spark, f"{folder}/{_SCORED_SUBFOLDER}")
        else [folder]
    )


def _infer_header(spark: SparkSession, folder: str) -> tuple[str, ...]:
    text_dfs = [
        spark.read.text(path, recursiveFileLookup=True)
        for path in _list_source_folders(spark, folder)
    ]
    headers_df = (
        reduce(DataFrame.union, text_dfs)
        .selectExpr("split(value, ',') AS names")
        .filter(
            "array_contains(names, 'Time') AND array_contains(names, 'PolarityScore')"
        )
    )
    most_common = (
        headers_df.groupBy("names").count().orderBy(desc("count"), "names").first()
    )
    return tuple(most_common.names) if most_common else HEADER


def _load_records(
    spark: SparkSession,
    reader: Callable[[], Reader],
    folder: str,
    header: Sequence[str],
) -> DataFrame:
    max_bytes = min(
        MAX_WHOLE_FILE_BYTES,
        int(spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
    )
    small_legacy_df = legacy_archive.read_files(reader(), folder, max_bytes).filter(
        f"NOT {_IS_NEW_FORMAT}"
    )
    large_legacy_df = _read_csv_rows(
        reader(), folder, header, _LEGACY_ESCAPE_OPTIONS
    ).filter(f"NOT {_IS_NEW_FORMAT} AND size > {max_bytes}")
    dfs = [
        legacy_archive.validate_records(small_legacy_df, header),
        _validate_rows(large_legacy_df, header, old=True),
    ]
    for path in _list_source_folders(spark, folder):
        new_format_df = _read_csv_rows(
            reader(),
            path,
            header,
            {"pathGlobFilter": f"{{{_NEW_FORMAT_PREFIX},part}}-*"},
        ).filter(_IS_NEW_FORMAT)
        dfs.append(_validate_rows(new_format_df, header, old=False))
    columns = (
        "file_id",
        "written_at",
        *POST_COLUMNS,
        "problem",
        "if(problem IS NULL, NULL, content) AS content",
    )
    return reduce(DataFrame.union, (df.selectExpr(*columns) for df in dfs))


def _read_csv_rows(
    reader: Reader, folder: str, header: Sequence[str], options: dict
) -> DataFrame:
    """Read all rows, including headers, into ``fields``. ``misfit`` holds the raw text if the field count is wrong."""
    field_names = [f"field_{index}" for index in range(len(header))]
    read_options = (
        _build_read_options()
        | {
            "header": False,
            "columnNameOfCorruptRecord": "misfit",
            "columnPruning": False,
        }
        | options
    )
    return (
        reader.options(**read_options)
        .csv(folder, ", ".join(f"{name} string" for name in (*field_names, "misfit")))
        .selectExpr(
            f"array({', '.join(field_names)}) AS fields",
            "misfit",
            "_metadata.file_path AS file_id",
            "_metadata.file_modification_time AS written_at",
            "_metadata.file_size AS size",
        )
    )


def _validate_rows(df: DataFrame, header: Sequence[str], *, old: bool) -> DataFrame:
    field_template = "coalesce(fields[{}], '')" if old else "fields[{}]"
    column_exprs = {
        column: (
            field_template.format(header.index(name))
            if name in header
            else "string(NULL)"
        )
        for name, column in FIELDS.items()
    }
    raw_time_expr = column_exprs["stamped_at"]
    column_exprs["stamped_at"] = (
        legacy_archive.parse_timestamp_expr(raw_time_expr)
        if old
        else f"try_cast({raw_time_expr} AS timestamp)"
    )
    is_valid = (
        legacy_archive.IS_VALID
        if old
        else f"(stamped_at IS NOT NULL OR {raw_time_expr} IS NULL)"
    )
    is_header = F.expr(
        f"misfit IS NULL AND fields <=> array({', '.join(map(string_literal, header))})"
    )
    detect_headers_udf = arrow_udf(
        _detect_file_headers, "is_first boolean, has_header boolean"
    ).asNondeterministic()
    return (
        df.withColumn("in_file", detect_headers_udf(xxhash64("file_id"), is_header))
        .filter("in_file.is_first != in_file.has_header")
        .selectExpr(
            "*", *(f"{expr} AS {column}" for column, expr in column_exprs.items())
        )
        .selectExpr(
            "*",
            f"if(in_file.is_first, 'wrong_header', if(misfit IS NULL AND {is_valid}, NULL, 'bad_record')) AS problem",
            "coalesce(misfit, array_join(fields, ',', '')) AS content",
        )
    )


def _detect_file_headers(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Flag each file's first row, and all rows of files with a valid header. Assumes one task reads a whole file."""
    prev_file_hash, has_header = None, False
    for file_hashes, is_header in batches:
        hashes = file_hashes.to_numpy()
        is_first = np.append(hashes[0] != prev_file_hash, hashes[1:] != hashes[:-1])
        header_flags = np.append(
            has_header, is_header.to_numpy(zero_copy_only=False)[is_first]
        )[np.cumsum(is_first)]
        prev_file_hash = hashes[-1]
        has_header = header_flags[-1]
        yield pa.StructArray.from_arrays(
            [is_first, header_flags], ["is_first", "has_header"]
        )
