"""Small test corpora. All texts, including the low-quality and corrupted ones, are synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate columns, lambda variables and output columns.
CLASHING_NAMES = (
    "id",
    "text_hash",
    "_work",
    "row",
    "data",
    "words",
    "lines",
    "spans",
    "given",
    "n",
    "a.b",
    "length",
)
# The text of ``invalid_utf8_documents`` with invalid bytes replaced by U+FFFD.
REPAIRED_UTF8 = "ab\ufffd \ufffd cd\ufffd\n" * 60


def generate_prose(
    seed: int,
    n_words: int,
    syllables: str = "ta ri on el mu sa ken lo ver é",
    glue: str = "the of and",
) -> str:
    """Generate sentences of random pseudowords mixed with the function words in ``glue``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    function_words = glue.split()
    words = (
        (
            rng.choice(function_words)
            if rng.random() < 0.25
            else "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and blank texts, duplicate IDs and rows, unusual characters and long text."""
    duplicate_text = generate_prose(901, 120)
    shared_line = generate_prose(902, 90)
    return [
        (None, None),
        (None, generate_prose(903, 80)),
        (None, f"{shared_line}\n{generate_prose(904, 30)}"),
        (-(2**63), ""),
        (-5, " \t\r\n\x0b\x0c"),
        (1001, None),
        (1002, duplicate_text),
        (1002, duplicate_text),
        (1003, "one"),
        (1003, f"{generate_prose(905, 40)}\n\n{shared_line}\n"),
        (
            1004,
            "ÀB\x00c 😀 漢字かな \u00a0x\u2028y\x1cz\x85 e\u0301 it's 1234 <|endoftext|> ΟΔΟΣ İ",
        ),
        (1005, "\n".join(generate_prose(1000 + line, 150) for line in range(200))),
        (1006, "z" * 5000),
        (2**63 - 1, generate_prose(906, 70)),
    ]


def table(
    spark: SparkSession, documents: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    ids, texts = list(zip(*documents)) or ((), ())
    arrow_table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(arrow_table).repartition(n_partitions)


def with_extra_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with those used by an operator."""
    return docs.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    """Assert that the default columns added by ``with_extra_columns`` are unchanged."""
    assert {row[name] for row in rows for name in CLASHING_NAMES} == {"extra"}


def invalid_utf8_documents(spark: SparkSession) -> DataFrame:
    """Return two documents with the same deliberately invalid UTF-8 text."""
    return spark.range(2).selectExpr(
        "id AS doc_id", "repeat(string(X'6162FF20C3206364800A'), 60) AS text"
    )


def load_sample_documents(data_dir: str) -> list[Document]:
    """Load the documents in ``data_dir`` as ``(doc_id, text)`` tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def vocabulary_path(filename: str) -> str:
    """Return the path to a published tokenizer vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
