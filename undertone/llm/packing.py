"""Pack documents into training sequences with best-fit bin packing, never splitting one that fits in a sequence.

Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Chunks of equal length are interchangeable, so the
packing plan is built from the length histogram (Krell et al., "Efficient Sequence Packing without Cross-contamination",
2021) and its size depends only on the capacity. Each chunk is then assigned a slot by its rank within its length.
"""

from bisect import bisect_left, insort
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from undertone.functions.sql import named
from undertone.llm.documents import quote_identifier
from undertone.llm.tokenizing import TOKEN_DTYPE, TokenEncoder
from undertone.operators.sequences import with_running_aggregates
from undertone.sources.workspace import materialize


class SlotRange(NamedTuple):
    """Slots for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4096,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign each chunk a ``sequence_id`` and an ``offset`` within it."""
    return assign_slots(
        chunk_documents(docs, encoder, capacity, key=key, text=text), capacity
    )


def chunk_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4096,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens. The last chunk may be shorter.

    Returns the id and ``piece, start, length, tokens`` per chunk. Every row is treated as a document, including
    duplicates and rows with a null id. A null or empty text yields one chunk containing only the end token.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    bytes_per_token = TOKEN_DTYPE.itemsize
    encoded = docs.select(
        col(quote_identifier(key)).alias("id"), encoder.column(text).alias("tokens")
    )
    starts = f"posexplode(sequence(0L, length(tokens) DIV {bytes_per_token} - 1, {capacity}L)) AS (piece, start)"
    return encoded.selectExpr("*", starts).selectExpr(
        f"id AS {quote_identifier(key)}",
        "piece",
        "start",
        f"least({capacity}, length(tokens) DIV {bytes_per_token} - start) AS length",
        f"substring(tokens, int(start) * {bytes_per_token} + 1, {capacity * bytes_per_token}) AS tokens",
    )


def assign_slots(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``.

    Sequence ids and offsets start at 0 and leave no gaps. Chunks of equal length are ordered by a hash of the full row,
    so the result is independent of partitioning, and a heavily skewed length is ranked across many small buckets.
    """
    hashed = materialize(
        chunks.selectExpr(
            "bigint(length) AS length", "xxhash64(*) AS turn", "struct(*) AS row"
        )
    )
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(SlotRange._fields))
        .T
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(columns), SlotRange._fields)
    )

    bucket_expr = f"shiftright(turn, {63 - isqrt(max(histogram.values(), default=0)).bit_length()})"
    ranked = with_running_aggregates(
        hashed, ["length"], ["turn"], {"rank": ("sum", "1L")}, bucket_expr
    )
    joined = ranked.join(broadcast(plan), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    row_with_slot = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return joined.select(row_with_slot.alias("row")).select("row.*")


def plan_slots(histogram: dict[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from a histogram of chunk lengths.

    Sequences with the same layout are tracked as one run. Each length adds at most two runs, and each fill at least
    halves a run's free space, so the plan has at most about ``2 * capacity * log2(capacity)`` entries.
    """
    # Runs are (free space, first sequence id, sequence count), sorted by free space. The last holds unused sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            free, start, n_sequences = runs.pop(bisect_left(runs, (length,)))
            # A sequence remains the best fit after receiving a chunk, so assign it as many as it can hold.
            per_sequence = min(free // length, n_chunks - rank)
            n_filled = min(n_sequences, (n_chunks - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_filled * per_sequence,
                    start,
                    capacity - free,
                    per_sequence,
                )
            )
            rank = plan[-1].end_rank
            insort(runs, (free - per_sequence * length, start, n_filled))
            if n_filled < n_sequences:
                insort(runs, (free, start + n_filled, n_sequences - n_filled))
    return plan


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into training sequences.

    Returns ``sequence_id, offsets, tokens``, where ``offsets`` holds the start of each chunk.
    """
    grouped = packed.groupBy("sequence_id").agg(
        *named(parts="sort_array(collect_list((offset, tokens)))")
    )
    # array_join only accepts string arrays. Casting to string and back preserves the bytes.
    tokens_expr = "binary(array_join(transform(parts.tokens, piece -> string(piece)), '')) AS tokens"
    return grouped.selectExpr("sequence_id", "parts.offset AS offsets", tokens_expr)
