"""Look up every word of a text in a table, keeping one row per text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.functions.sql import named
from undertone.sources.workspace import materialize, create_scratch_folder, save

MAX_BROADCAST_WORDS = 500_000
MAX_SHIPPED_BYTES = 32 << 20
_CHUNKS_PER_CORE = 32


class WordTable:
    """A lookup table with a unique ``word`` key and an ``entry`` of any type.

    A table within the size limits is broadcast to the tasks, making each lookup a projection with no explode
    or shuffle. Larger tables fall back to a join with identical results. Both strategies are stateless, so any
    stateful streaming operator can run downstream, and checkpoints stay valid as the table grows.
    """

    def __init__(self, table: DataFrame, max_words: int = MAX_BROADCAST_WORDS):
        head = (
            table.selectExpr("word", "entry", "hash(word) AS hash")
            .limit(max_words + 1)
            .toArrow()
        )
        self.is_shipped = (
            head.num_rows <= max_words and head.nbytes <= MAX_SHIPPED_BYTES
        )
        if self.is_shipped:
            self._n_buckets = head.num_rows // 2 + 1
            self._table = table.sparkSession.createDataFrame(
                _build_hash_buckets(head, self._n_buckets)
            )
        else:
            self._table = save(
                table, f"{create_scratch_folder(table.sparkSession, 'words')}/table"
            )

    def look_up(self, df: DataFrame, words: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the entry for each word in the array expression ``words``, or null if unmatched."""
        df = df.selectExpr("*", f"{words} AS _words")
        if self.is_shipped:
            return self._project(df, output_col)
        return (
            self._join_stream(df, output_col)
            if df.isStreaming
            else self._join(df, output_col)
        )

    def _project(self, df: DataFrame, output_col: str) -> DataFrame:
        # A SQL lambda cannot reference a subquery, so pass it in as a column. Both helper columns are used exactly
        # once, which makes Spark collapse the projections instead of copying the table into every row.
        entries_expr = f"transform(_words, word -> _buckets[pmod(hash(word), {self._n_buckets})][word])"
        return df.withColumn("_buckets", self._table.scalar()).selectExpr(
            "* EXCEPT (_words, _buckets)", f"{entries_expr} AS {output_col}"
        )

    def _join(self, df: DataFrame, output_col: str) -> DataFrame:
        # Materialize the row IDs to keep them stable across task retries. Both sides of the word join are
        # fresh shuffles, which lets adaptive query execution split partitions skewed by frequent words.
        indexed = materialize(
            df.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        entries_by_row = (
            indexed.selectExpr("_row", "posexplode(_words) AS (place, word)")
            .join(self._table, "word", "left")
            .groupBy("_row")
            .agg(
                *named(
                    _found="array_sort(collect_list(struct(place, entry)), (a, b) -> a.place - b.place)"
                )
            )
        )
        return indexed.join(entries_by_row, "_row", "left").selectExpr(
            "* EXCEPT (_row, _words, _found)",
            f"if(size(_words) = 0, array(), _found.entry) AS {output_col}",
        )

    def _join_stream(self, df: DataFrame, output_col: str) -> DataFrame:
        """Join a stream to the table, regrouping each micro-batch in small chunks to avoid a stateful aggregation.

        Words are deduplicated within each chunk, so even the most frequent word is joined only once per chunk.
        """
        n_chunks = df.sparkSession.sparkContext.defaultParallelism * _CHUNKS_PER_CORE
        # The input rows also pass through the join, with a row hash as the join key to distribute them evenly.
        chunks = df.selectExpr(
            "struct(* EXCEPT (_words)) AS row", "_words AS words"
        ).selectExpr(
            "*",
            "string(xxhash64(string(row))) AS word",
            f"pmod(hash(word), {n_chunks}) AS lot",
        )
        joined = _map_chunks(chunks, _append_word_lookup_rows, chunks.schema).join(
            self._table, "word", "left"
        )
        schema = joined.selectExpr("row", "array(entry) AS entries").schema
        return _map_chunks(joined, _collect_entries_by_row, schema).selectExpr(
            "row.*", f"entries AS {output_col}"
        )


def _map_chunks(
    chunks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema.toNullable())
    return chunks.groupBy("lot").applyInArrow(
        lambda lot: func(lot).cast(arrow_schema), schema.toNullable()
    )


def _append_word_lookup_rows(lot: pa.Table) -> pa.Table:
    words = pc.unique(pc.list_flatten(lot["words"]))
    null_cols = {
        name: pa.nulls(len(words), lot[name].type) for name in ("row", "words")
    }
    lookup_rows = pa.table(
        null_cols | {"word": words, "lot": pa.repeat(lot["lot"][0], len(words))},
        lot.schema,
    )
    return pa.concat_tables([lot, lookup_rows])


def _collect_entries_by_row(lot: pa.Table) -> pa.Table:
    input_rows = lot.filter(lot["row"].is_valid())
    words = input_rows["words"].combine_chunks()
    entries = lot["entry"].combine_chunks().take(pc.index_in(words.values, lot["word"]))
    entries_by_row = pa.ListArray.from_arrays(
        words.offsets, entries, mask=words.is_null()
    )
    return pa.table({"row": input_rows["row"], "entries": entries_by_row})


def _build_hash_buckets(table: pa.Table, n_buckets: int) -> pa.Table:
    """Build one row holding an array of small maps indexed by word hash, since Spark scans map keys linearly."""
    bucket_ids = table["hash"].to_numpy() % n_buckets
    sort_indices = np.argsort(bucket_ids)
    offsets = np.searchsorted(
        bucket_ids[sort_indices], np.arange(n_buckets + 1)
    ).astype(np.int32)
    words, entries = (
        table[name].combine_chunks().take(sort_indices) for name in ("word", "entry")
    )
    maps = pa.MapArray.from_arrays(offsets, words, entries)
    return pa.table({"buckets": pa.ListArray.from_arrays([0, n_buckets], maps)})
