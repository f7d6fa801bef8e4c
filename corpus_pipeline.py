"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. A stage that shortens a text updates ``n_chars`` and drops the document if no words
remain. The quality rules filter out null and empty texts. Each operator documents how it handles null IDs and
duplicate rows.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from undertone.functions.sql import with_column_computed_once
from undertone.llm.documents import WORD
from undertone.llm.jobs import load_documents, word_encoder
from undertone.llm.line_dedup import dedup_lines
from undertone.llm.packing import pack_documents
from undertone.llm.quality_rules import filter_by_rules
from undertone.llm.repeats import remove_repeats
from undertone.llm.simhash import drop_near_duplicates
from undertone.session import build_session
from undertone.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule."""
    return filter_by_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    return _apply_kept_text(dedup_lines(_wrap_row(docs)))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate passages of at least 400 bytes or more than 50 words."""
    return _apply_kept_text(
        remove_repeats(_wrap_row(docs), window=400, passage_words=51)
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into sequences of at most 4,096 tokens."""
    return pack_documents(docs, word_encoder(spark), capacity=4096)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory, materializing each result as Parquet."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns added by an operator."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _apply_kept_text(deduped_df: DataFrame) -> DataFrame:
    df = with_column_computed_once(deduped_df, "new_text", "kept_text")
    is_unchanged = expr("new_text <=> text")
    row = col("row").withField("text", col("new_text"))
    row_schema = deduped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        df.filter(is_unchanged | col("new_text").rlike(WORD))
        .select(row.alias("row"))
        .select("row.*")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
