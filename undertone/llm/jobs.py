"""Jobs that run each operator with its production settings on the full ``documents`` table of a data directory.

The jobs output digests instead of full texts and token lists. Vocabularies are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from undertone.functions.sql import is_in
from undertone.llm.byte_bpe import BytePairCodec
from undertone.llm.language_id import LanguageIdentifier
from undertone.llm.line_dedup import dedup_lines
from undertone.llm.minhash import MinHasher, to_hex
from undertone.llm.packing import assign_slots, chunk_documents
from undertone.llm.quality_classifier import QualityClassifier
from undertone.llm.quality_rules import BASE_RULES, apply_rules
from undertone.llm.repeats import remove_repeats
from undertone.llm.simhash import cluster_near_duplicates
from undertone.llm.token_store import TokenStore
from undertone.llm.tokenizing import TokenEncoder
from undertone.sources import files
from undertone.sources.workspace import create_scratch_folder

# Predicate for the holdout set: the third of the documents whose labels must not be used for training.
HELD_OUT = "(crc32(binary(string(doc_id))) % 3 <=> 1)"
END_ID = 1
_ROW_GROUP_BYTES = 128 << 20


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it if it is only a few small files, since Spark cannot split row groups."""
    path = f"{data_dir}/documents.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = (
        2 * len(docs.inputFiles()) <= n_cores
        and files.size(spark, path) < _ROW_GROUP_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def word_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> TokenEncoder:
    """Create the tokenizer used by the token store and packing jobs."""
    return TokenEncoder(
        spark, _vocabulary_file(tokenizer_dir, "word_bpe_49k.json"), END_ID
    )


def _vocabulary_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder.

    The last two columns report repeated passages of more than 50 words, which may be shorter than 400 bytes.
    """
    return remove_repeats(
        load_documents(spark, data_dir), passage_words=51, keep_passages=True
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeated_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "aggregate(passage_spans, 0L, (n, span) -> n + span.end - span.start) AS n_passage_bytes",
        "size(passage_spans) > 0 AS has_repeated_passage",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    return apply_rules(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"exists(failed_rules, name -> {is_in('name', (rule.name for rule in BASE_RULES))}) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``labels`` outside the holdout set and predict each document's probability of being high quality."""
    docs = load_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = QualityClassifier.fit(docs, labels.filter(f"NOT {HELD_OUT}")).score(docs)
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the count and digest of each document's byte-level BPE tokens, and a digest of the decoded output."""
    codec = BytePairCodec.from_file(
        spark, _vocabulary_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return codec.decode(codec.encode(load_documents(spark, data_dir))).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 4)."""
    return cluster_near_duplicates(load_documents(spark, data_dir)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's MinHash fingerprint."""
    fingerprints = MinHasher().fingerprint(load_documents(spark, data_dir))
    return fingerprints.select("doc_id", to_hex("fingerprint").alias("fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(load_documents(spark, data_dir)).selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed_lines", "kept_text"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read back each document's location, length and checksum."""
    docs = load_documents(spark, data_dir)
    encoder = word_encoder(spark, tokenizer_dir)
    return TokenStore.write(
        docs, create_scratch_folder(spark, "tokens"), encoder
    ).documents(with_tokens=False)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and report each chunk's position and checksum."""
    chunks = chunk_documents(
        load_documents(spark, data_dir), word_encoder(spark, tokenizer_dir)
    )
    return assign_slots(
        chunks.selectExpr("* EXCEPT (tokens)", "crc32(tokens) AS ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents outside the holdout set and report each document's primary language and span count."""
    docs = load_documents(spark, data_dir)
    scored = LanguageIdentifier.fit(docs.filter(f"NOT {HELD_OUT}")).predict(docs)
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "size(lang_spans) AS n_spans",
    )
