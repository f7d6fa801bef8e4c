"""Parse legacy archive files, which use backslash escapes and millisecond timestamps and may be malformed.

Each file is passed whole in a ``csv_text`` column and split into records with regular expressions. The quantifiers
are possessive, which keeps matching time linear and stack usage constant regardless of post length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from undertone.functions.posts import HAS_VALID_LABEL
from undertone.functions.sql import with_column_computed_once, let, string_literal

# Maps archive header fields, in file order, to DataFrame column names.
FIELDS = {
    "CleanedTweets": "cleaned_text",
    "Tweets": "raw_text",
    "Time": "stamped_at",
    "PolarityScore": "polarity",
}
HEADER = tuple(FIELDS)
POST_COLUMNS = tuple(FIELDS.values())
IS_VALID = f"(stamped_at IS NOT NULL AND {HAS_VALID_LABEL}) IS TRUE"

_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# The closing quote is optional, so an unterminated field consumes the rest of the file.
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?s)(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"
_FIRST_LINE = r"substring_index(csv_text, '\n', 1)"


def has_header(header: Sequence[str] = HEADER) -> str:
    """Build a null-safe SQL predicate that checks whether the first line of ``csv_text`` is exactly ``header``."""
    return f"{_FIRST_LINE} <=> {string_literal(','.join(header))}"


def parse_timestamp_expr(raw_time_expr: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it is valid and has milliseconds and a zone offset."""
    return f"if({raw_time_expr} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({raw_time_expr} AS timestamp), NULL)"


def _parse_record_expr(header: Sequence[str]) -> str:
    """Build SQL that parses ``record`` into a post struct, yielding null if the field count is wrong."""
    unquote_expr = rf"""if(
        startswith(field, '"') AND field RLIKE r'(?s)\A"{_QUOTED_CONTENT_PATTERN}"\z',
        regexp_replace(substr(field, 2, length(field) - 2), r'\\(["\\])', '$1'),
        field)"""
    fields_expr = f"transform(regexp_extract_all(',' || record, r'(?s),({_FIELD_PATTERN})'), field -> {unquote_expr})"
    column_exprs = {
        column: f"parts[{header.index(name)}]" if name in header else "string(NULL)"
        for name, column in FIELDS.items()
    }
    column_exprs["stamped_at"] = parse_timestamp_expr(column_exprs["stamped_at"])
    post_expr = f"struct({', '.join(f'{expr} AS {column}' for column, expr in column_exprs.items())})"
    return let(
        "parts", fields_expr, f"if(size(parts) = {len(header)}, {post_expr}, NULL)"
    )


def validate_records(files_df: DataFrame, header: Sequence[str] = HEADER) -> DataFrame:
    """Parse files in one pass, returning a row per record with its raw ``content``, post columns and any ``problem``.

    A record is a ``bad_record`` unless it has the expected field count, a valid timestamp and a valid label.
    A file without the expected header yields only its first line, flagged as ``wrong_header``.
    """
    body_expr = f"substr(csv_text, {len(','.join(header)) + 2})"
    records_expr = f"if({has_header(header)}, regexp_extract_all({body_expr}, r'{_RECORD_PATTERN}', 0), array({_FIRST_LINE}))"
    records_df = files_df.selectExpr(
        "*", f"{has_header(header)} AS _has_header"
    ).selectExpr("* EXCEPT (csv_text)", f"explode({records_expr}) AS record")
    posts_df = with_column_computed_once(
        records_df, "_post", _parse_record_expr(header)
    ).selectExpr("* EXCEPT (_post)", "_post.*")
    problem_expr = f"CASE WHEN NOT _has_header THEN 'wrong_header' WHEN NOT ({IS_VALID}) THEN 'bad_record' END"
    return posts_df.selectExpr(
        "* EXCEPT (_has_header, record)",
        "record AS content",
        f"{problem_expr} AS problem",
    )


def split_records(files_df: DataFrame, header: Sequence[str] = HEADER) -> DataFrame:
    """Split files with the expected header into rows of raw ``record`` text, post columns and an ``is_good`` flag."""
    records_df = validate_records(files_df.filter(has_header(header)), header)
    return records_df.selectExpr(
        "* EXCEPT (content, problem)", "content AS record", "problem IS NULL AS is_good"
    )


def extract_valid_posts(
    files_df: DataFrame, header: Sequence[str] = HEADER
) -> DataFrame:
    """Extract posts from all valid records, keeping the other file-level columns."""
    return split_records(files_df, header).filter("is_good").drop("record", "is_good")


def read_files(
    reader: DataFrameReader | DataStreamReader, folder: str, max_bytes: int
) -> DataFrame:
    """Recursively read non-empty files up to ``max_bytes`` as ``file_id`` (path), ``written_at`` and ``csv_text``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.load(folder, "binaryFile", schema, recursiveFileLookup=True)
        .filter(f"length <= {max_bytes}")
        .selectExpr(
            "path AS file_id",
            "modificationTime AS written_at",
            "make_valid_utf8(string(content)) AS csv_text",
        )
    )
