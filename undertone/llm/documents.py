"""Column expressions for document tables, and helpers that add result columns regardless of the input schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Composite key that identifies a document in intermediate tables. It also defines the document sort order.
IDENTITY_COLUMNS = ["id", "text_hash"]
# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def split_words(text_expr: str) -> str:
    """Return SQL that splits a text expression into words. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), r'{WORD}', 0)"


def to_binary(text: str) -> Column:
    """Cast a text column, which may contain invalid UTF-8, to binary. Null yields empty bytes."""
    return F.expr(f"binary(coalesce({quote_identifier(text)}, ''))")


def identity_columns(key: str, text: str) -> list[Column]:
    """Build the ``IDENTITY_COLUMNS``. They are never null and match only for rows with the same id and text."""
    exprs = (
        f"coalesce(bigint({quote_identifier(key)}), {MAX_ID}L)",
        f"xxhash64({quote_identifier(text)})",
    )
    return [F.expr(expr).alias(name) for name, expr in zip(IDENTITY_COLUMNS, exprs)]


def temp_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    name = temp_column_name(docs)
    df = docs.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint that ``results`` should be joined to the documents with a shuffled hash join.

    This avoids both sorting the texts and broadcasting the results, which grow with the corpus.
    """
    return results.hint("shuffle_hash")


def join_results(
    docs: DataFrame,
    results: DataFrame,
    key: str,
    text: str,
    fields: Callable[[str], str],
) -> DataFrame:
    """Left join ``docs`` to ``results``, which must be unique on ``IDENTITY_COLUMNS``, and add derived columns.

    ``fields`` takes the name of a struct column with the matched row, or null, and returns SQL for a struct of the
    columns to add.
    """
    name = temp_column_name(docs)
    conditions = [
        col == F.col(name)[field]
        for col, field in zip(identity_columns(key, text), IDENTITY_COLUMNS)
    ]
    joined = docs.join(
        hint_shuffle_hash(results.select(struct("*").alias(name))), conditions, "left"
    )
    return with_struct_fields(joined, F.expr(fields(name))).drop(name)
