"""Exact substring deduplication: remove all long repeated substrings from a corpus using per-shard suffix arrays.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer) is the smallest hash
among its substrings of a fixed shorter length. Identical windows have the same anchor, so sharding by anchor avoids
cross-shard comparisons, and a window whose anchor occurs only once must be unique. Adjacent windows usually share an
anchor and are shuffled together as one *piece*.

Duplicate pieces are counted rather than shuffled. Skewed anchors with too many distinct pieces, such as those at the
boundary of a common passage, are resharded by longer anchors and finally by the hash of the whole window.

A *passage* is a repeat measured in words. It uses the same search, with each word replaced by a fixed-width hash.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from undertone.functions.sql import let, named
from undertone.llm.documents import (
    IDENTITY_COLUMNS,
    to_binary,
    identity_columns,
    quote_identifier,
    with_struct_fields,
    join_results,
)
from undertone.llm.suffix_array import common_prefix_lengths, sort_suffixes
from undertone.llm.tasks import map_slices, iter_slices, rebatch_by_key
from undertone.sources.workspace import materialize, materialize_result

# An anchor with more distinct pieces than this is treated as skewed and resharded.
CROWDED_PIECES = 128
_PIECES_PER_SHARD = 256
_HASH_BATCH_SIZE = 1 << 16
_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
# A word hash collision only matters at the same position in otherwise identical passages.
_WORD_HASH_BYTES = 6

_PIECE_FIELDS = ("anchor", "piece", "start", "size", "periodic")
_CUTS_SCHEMA = ", ".join(
    f"{name} long" for name in (*IDENTITY_COLUMNS, "copies", *_PIECE_FIELDS)
)
_PIECE_SPANS_SCHEMA = "anchor long, piece long, first long, last long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    *,
    passage_words: int | None = None,
    keep_passages: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find and remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    All occurrences count, including the first and those that overlap within a document. Matches never cross document
    boundaries. All rows are returned, with three additional columns:

    - ``repeated_spans``: the maximal runs of repeated bytes, as ``start, end`` offsets into the UTF-8 text.
    - ``kept_bytes``: the remaining bytes.
    - ``kept_text``: the remaining bytes as text, excluding characters split by a span boundary.

    Text shorter than the window is unchanged. Null text has no spans or bytes and stays null. Duplicate rows count as
    repeats of each other. The result does not depend on the ids.

    If ``passage_words`` is set, repeated sequences of that many words also count, regardless of their byte length or
    the whitespace between them. A fourth column, ``passage_spans``, holds the byte offsets of their maximal runs.
    With ``keep_passages`` they are reported but not removed, and the other three columns depend only on ``window``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    texts = docs.select(
        *identity_columns(key, text),
        lit(1).cast("long").alias("copies"),
        to_binary(text).alias("data"),
    )
    byte_spans = materialize_result(
        lambda: _find_repeated_spans(texts, window, _anchor_lengths(window))
    )
    if passage_words is None:
        return join_results(
            docs,
            byte_spans,
            key,
            text,
            lambda result: _remove_spans(quote_identifier(text), f"{result}.spans"),
        )

    width = passage_words * _WORD_HASH_BYTES
    word_spans = materialize_result(
        lambda: _find_repeated_spans(
            texts, width, _anchor_lengths(width), in_words=True
        )
    )
    all_spans = byte_spans.join(
        word_spans.withColumnRenamed("spans", "words"), IDENTITY_COLUMNS, "full"
    )
    annotated = join_results(
        docs,
        all_spans,
        key,
        text,
        lambda result: f"({result}.spans AS repeated_spans, {result}.words AS passage_spans)",
    )
    data = when(col("passage_spans").isNotNull(), to_binary(text)).alias("data")
    annotated = annotated.withColumn(
        "passage_spans",
        map_slices(_to_byte_offsets, struct(data, "passage_spans"), _SPANS_TYPE),
    )
    to_remove = (
        "repeated_spans"
        if keep_passages
        else _union_spans("coalesce(repeated_spans, array())", "passage_spans")
    )
    return with_struct_fields(
        annotated, expr(_remove_spans(quote_identifier(text), to_remove))
    )


def _anchor_lengths(window: int) -> list[int]:
    return sorted(
        {max(window // 4, 1), window - window // 12, window - window // 64, window}
    )


def _merge_spans(spans: str) -> str:
    """Build SQL that merges overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    starts = f"filter({spans}, (s, i) -> i = 0 OR {spans}[i - 1].end < s.start).start"
    ends = f"filter({spans}, (s, i) -> i = size({spans}) - 1 OR s.end < {spans}[i + 1].start).end"
    return f"zip_with({starts}, {ends}, (a, b) -> (a AS start, b AS end))"


def _union_spans(left: str, right: str) -> str:
    # Sorting starts and ends independently covers the same bytes and eliminates nested spans.
    sorted_spans = "zip_with(sort_array(mixed.start), sort_array(mixed.end), (a, b) -> (a AS start, b AS end))"
    return let(
        "mixed",
        f"concat({left}, {right})",
        let("in_order", sorted_spans, _merge_spans("in_order")),
    )


def _remove_spans(text: str, spans: str) -> str:
    def align_to_char_boundary(offset: str, step: int) -> str:
        candidates = f"sequence({offset}, greatest({offset} + {3 * step}, 0))"
        char_starts = f"filter({candidates}, p -> substring(data, p + 1, 1) NOT BETWEEN X'80' AND X'BF')"
        return f"coalesce(get({char_starts}, 0), {offset})"

    def concat_gaps(start: str, end: str) -> str:
        return f"array_join(transform(gaps, gap -> string(substring(data, {start} + 1, {end} - {start}))), '')"

    aligned_text = concat_gaps(
        align_to_char_boundary("gap.start", 1), align_to_char_boundary("gap.end", -1)
    )
    fields = f"""(
        spans AS repeated_spans,
        binary({concat_gaps("gap.start", "gap.end")}) AS kept_bytes,
        if(size(spans) = 0, given, {aligned_text}) AS kept_text
    )"""
    gaps = """zip_with(
        array_prepend(spans.end, 0L),
        array_append(spans.start, bigint(length(data))),
        (a, b) -> (int(a) AS start, int(b) AS end)
    )"""
    body = let("spans", f"coalesce({spans}, array())", let("gaps", gaps, fields))
    return let("given", text, let("data", "binary(coalesce(given, ''))", body))


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: list[int], in_words: bool = False
) -> DataFrame:
    """Return the ``IDENTITY_COLUMNS`` and maximal ``spans`` of each text that contains a repeat.

    Each input row represents ``copies`` occurrences of its ``data``. With ``in_words``, the search runs over word
    hashes and the spans are word offsets.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    data, unit_bytes = (
        (map_slices(_hash_words, col("data"), "binary"), _WORD_HASH_BYTES)
        if in_words
        else (col("data"), 1)
    )
    encoded = texts.withColumn("data", data)
    occurrences = materialize(
        encoded.mapInArrow(
            partial(_split_texts, window=window, anchor_length=anchor_length),
            _CUTS_SCHEMA,
        )
    )
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(*named(n="sum(copies + periodic)"))
        .filter("n > 1")
        .select("anchor")
    )
    occurrences = materialize(occurrences.join(materialize(repeated_anchors), "anchor"))

    pieces = materialize(
        _distinct_pieces(texts, data, occurrences, can_split=bool(remaining_lengths))
    )
    shards = (
        pieces.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = shards.mapInArrow(
        partial(_search_shards, window=window), _PIECE_SPANS_SCHEMA
    )
    skewed = pieces.filter("crowded").selectExpr(
        "anchor AS id", "piece AS text_hash", "copies", "data"
    )
    if not skewed.isEmpty():
        spans = spans.union(
            _find_repeated_spans(skewed, window, remaining_lengths).selectExpr(
                *IDENTITY_COLUMNS, "inline(spans)"
            )
        )
    aligned_span = f"((start + first + {unit_bytes - 1}) DIV {unit_bytes} AS start, (start + last) DIV {unit_bytes} AS end)"
    spans_agg = f"sort_array(collect_set({aligned_span}))"
    text_spans = (
        occurrences.join(materialize(spans), ["anchor", "piece"])
        .groupBy(*IDENTITY_COLUMNS)
        .agg(*named(spans=spans_agg))
    )
    return text_spans.selectExpr(*IDENTITY_COLUMNS, f"{_merge_spans('spans')} AS spans")


def _distinct_pieces(
    texts: DataFrame, data: Column, occurrences: DataFrame, can_split: bool
) -> DataFrame:
    """Return ``anchor, piece, copies, crowded, data`` per distinct piece, reading its bytes from one occurrence."""
    pieces = materialize(
        occurrences.groupBy("anchor", "piece").agg(
            *named(copies="sum(copies)", place="min((id, text_hash, start, size))")
        )
    )
    skewed_anchors = materialize(
        pieces.groupBy("anchor")
        .count()
        .filter(f"{can_split} AND count > {CROWDED_PIECES}")
    )
    pieces_by_text = (
        pieces.join(skewed_anchors, "anchor", "left")
        .selectExpr(
            "place.*", "anchor", "piece", "copies", "count IS NOT NULL AS crowded"
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            *named(
                wanted="sort_array(collect_list((start, size, anchor, piece, copies, crowded)))"
            )
        )
    )
    piece_struct = "(w.anchor, w.piece, w.copies, w.crowded, substring(whole, int(w.start) + 1, int(w.size)) AS data)"
    # Spark copies a binary column on every access, so read it once for all of its pieces.
    piece_array = let("whole", "data", f"transform(wanted, w -> {piece_struct})")
    sources = texts.dropDuplicates(IDENTITY_COLUMNS).join(
        pieces_by_text, IDENTITY_COLUMNS
    )
    # Word hashes do not compress, so recompute them after the shuffle.
    return sources.withColumn("data", data).selectExpr(f"inline({piece_array})")


def _hash_words(texts: pa.Array) -> list[bytes]:
    digests = (
        b"".join(map(xxh3_64_digest, data.split())) for data in texts.to_pylist()
    )
    return [
        np.frombuffer(digest, np.uint8).reshape(-1, 8)[:, :_WORD_HASH_BYTES].tobytes()
        for digest in digests
    ]


def _to_byte_offsets(rows: pa.Array) -> list[list[tuple[int, int]]]:
    """Convert word spans to byte spans that run from the start of the first word to the end of the last."""

    def convert_spans(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
        values = np.frombuffer(data, np.uint8)
        in_word = (values != 0x20) & ((values < 0x09) | (values > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        return [(starts[span["start"]], ends[span["end"] - 1]) for span in spans]

    return [
        convert_spans(row["data"], row["passage_spans"]) if row["passage_spans"] else []
        for row in rows.to_pylist()
    ]


def _split_texts(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch):
            occurrences = [
                (row_index, *piece)
                for row_index, data in enumerate(chunk["data"].to_pylist())
                for piece in _split_into_pieces(data, window, anchor_length)
            ]
            row_indices, *columns = (
                np.array(occurrences, np.int64).reshape(-1, 1 + len(_PIECE_FIELDS)).T
            )
            source_columns = {
                name: chunk[name].take(row_indices)
                for name in (*IDENTITY_COLUMNS, "copies")
            }
            yield pa.record_batch(source_columns | dict(zip(_PIECE_FIELDS, columns)))


def _split_into_pieces(
    data: bytes, window: int, anchor_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PIECE_FIELDS`` per piece. Each window is in exactly one piece, with at most ``window`` per piece."""
    for offset in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        values = (
            np.frombuffer(
                data[offset : offset + _HASH_BATCH_SIZE + window - 1], np.uint8
            )
            + _MULTIPLIER
        )
        hashes = _sliding_reduce(
            values,
            anchor_length,
            lambda left, right: (left ^ left >> 29) * _MULTIPLIER + right,
        )
        anchors = _sliding_reduce(hashes, window - anchor_length + 1, np.minimum)
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        for anchor, (run_start, run_end) in zip(
            anchors[run_starts].tolist(), pairwise([*run_starts.tolist(), len(anchors)])
        ):
            for start in range(offset + run_start, offset + run_end, window):
                last_window = min(offset + run_end - start, window) - 1
                piece = data[start : start + last_window + window]
                # If a piece has two identical windows, the bytes shared by all its windows also occur earlier in it.
                is_periodic = piece.find(piece[last_window:window]) < last_window
                yield anchor, xxh3_64_intdigest(piece) - 2**63, start, len(
                    piece
                ), is_periodic


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows in each piece as half-open byte ranges ``[first, last)``."""
    for shard in rebatch_by_key(batches, "anchor", _PIECES_PER_SHARD):
        # One extra copy of a piece is enough to represent all of its duplicates.
        pieces = (
            shard["data"].to_pylist()
            + shard["data"].filter(shard["copies"].to_numpy() > 1).to_pylist()
        )
        text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
        n_windows = np.array([len(piece) - window + 1 for piece in pieces])
        run_lengths = np.column_stack([n_windows, np.full(len(pieces), window)])
        is_window_start = np.repeat(
            np.tile([True, False], len(pieces)), run_lengths.ravel()
        )

        suffix_array = sort_suffixes(text, is_window_start, window)
        equals_next = common_prefix_lengths(text, suffix_array, window) == window
        is_repeated = np.zeros(len(text), bool)
        is_repeated[suffix_array[:-1][equals_next]] = is_repeated[
            suffix_array[1:][equals_next]
        ] = True

        offsets = np.append(0, np.cumsum(n_windows[: len(shard)] + window))
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated[: offsets[-1]], prepend=False))
            .reshape(-1, 2)
            .T
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        spans = {
            "first": starts - offsets[row_indices],
            "last": ends - offsets[row_indices] + window - 1,
        }
        yield pa.record_batch(
            {name: shard[name].take(row_indices) for name in ("anchor", "piece")}
            | spans
        )
