"""Builders for small test tables and streams. All posts, handles and valences in the tests are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.operators.word_lists import WordLists
from undertone.sources.tables import SCHEMAS
from undertone.streaming.schedule import Schedule

LEXICON = {
    "love": 3.0,
    "best": 3.0,
    "happy": 2.5,
    "good": 2.0,
    "kind": 2.4,
    "like": 1.5,
    "luck": 1.0,
    "yeah": 1.2,
    "faint": 0.1,
    "plain": 0.0,
    "slow": -1.0,
    "problem": -1.5,
    "ugly": -2.0,
    "bad": -2.5,
    "ass": -2.2,
    "nope": -0.8,
    "seriously": -0.7,
    ":)": 1.8,
    ":D": 2.6,
}
BOOSTERS = {
    "really": 0.293,
    "very": 0.293,
    "seriously": 0.293,
    "barely": -0.293,
    "hardly": -0.293,
}
NEGATORS = ["never", "not", "without", "dont", "nope", "hardly"]
IDIOMS = {
    "yeah right": -2.0,
    "bad ass": 1.5,
    "good luck finding": -1.3,
    "good luck": 2.2,
}
STOP_WORDS = [
    "this",
    "THE",
    "the",
    "and",
    "not",
    "very",
    "but",
    "have",
    "don",
    "now",
    "don't",
]
NOUNS = [
    "problem",
    "chip",
    "box",
    "party",
    "wolf",
    "woman",
    "glass",
    "glasses",
    "goose",
    "love",
    "luck",
    "x",
    "phone",
]
IRREGULARS = [
    ("geese", "goose"),
    ("geese", "goose"),
    ("loves", "unknown"),
    ("boxen", "box"),
    ("boxen", "wolf"),
]

SMALL_WORD_LISTS = {
    "lexicon": [
        (0, "good", -4.0),
        *((line, *entry) for line, entry in enumerate(LEXICON.items(), 1)),
    ],
    "boosters": list(BOOSTERS.items()),
    "negators": [(word,) for word in NEGATORS],
    "idioms": list(IDIOMS.items()),
    "stop_words": [(word,) for word in STOP_WORDS],
    "nouns": [(word,) for word in NOUNS],
    "irregulars": IRREGULARS,
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC timestamp at the given offset from 2024-03-04 00:00."""
    return datetime(2024, 3, 4) + timedelta(minutes=minutes, **timedelta_kwargs)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    utc_rows = [
        [
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in utc_rows],
        arrow_schema,
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def texts(
    spark: SparkSession, values: Iterable[str | None], column: str = "raw_text"
) -> DataFrame:
    """Build a DataFrame of texts, using each text's index as its ``id``."""
    return make_dataframe(spark, f"id int, {column} string", enumerate(values))


def make_message(
    offset: int,
    text,
    timestamp: datetime = at(),
    key="ann",
    topic: str = "t",
    partition: int = 0,
) -> tuple:
    """Build a row for the messages table. ``key`` and ``text`` may be strings, bytes or None."""
    key, value = (
        field.encode() if isinstance(field, str) else field for field in (key, text)
    )
    return topic, partition, offset, key, value, timestamp, 0


def make_word_lists(spark: SparkSession) -> WordLists:
    """Build word lists small enough to verify results by hand."""
    return WordLists.of(
        spark,
        **{
            name: make_dataframe(spark, name, rows)
            for name, rows in SMALL_WORD_LISTS.items()
        },
    )


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables as Parquet and return the path. Omitted tables use the small word lists or are left empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, (SMALL_WORD_LISTS | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


class StreamFeeder:
    """A file-based streaming source that tests feed batch by batch, with a schedule for the consuming job."""

    def __init__(self, spark: SparkSession, folder: Path, table: str = "messages"):
        self._table = table
        self._inbox = folder / f"{table}-inbox"
        self._inbox.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self._inbox))
        self.schedule = Schedule(str(folder / f"{table}-checkpoint"), every=None)

    def deliver(self, *rows: tuple) -> None:
        """Add the rows to the stream as a single Parquet file."""
        file_index = len(list(self._inbox.iterdir()))
        pq.write_table(make_arrow_table(self._table, rows), self._inbox / "_hidden")
        (self._inbox / "_hidden").rename(self._inbox / f"{file_index}.parquet")

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
        commits_dir = Path(self.schedule.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
                path.unlink()
