"""Window functions for skewed keys that may have too many rows for one task.

Each key's rows are split into consecutive blocks. One window runs within each block, and a second window, over
one summary row per block, aggregates the preceding blocks. The result is equivalent to a single window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from undertone.functions.sql import named
from undertone.sources.workspace import materialize

# A block has at most 2 ** 14 rows.
_BLOCK_BITS = 14
# Offsets are unique within a topic partition, so they can be bucketed into blocks without scanning the data.
OFFSET_BLOCK = f"shiftright(msg_offset, {_BLOCK_BITS})"

# SQL templates that merge the aggregate of the preceding blocks with the within-block aggregate.
_MERGE_TEMPLATES = {
    "sum": "coalesce({inside}, 0) + coalesce({earlier}, 0)",
    "max": "greatest({inside}, {earlier})",
    "min": "least({inside}, {earlier})",
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``block`` ID that splits the sorted rows into blocks of bounded size, regardless of key or time skew.

    Range partitioning samples its boundaries, so ``df`` is read twice and the result must be materialized before
    it is used in more than one place.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.selectExpr(
        "*", f"shiftright(monotonically_increasing_id(), {_BLOCK_BITS}) AS block"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, tuple[str, str]],
    block: str | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of the same key, each given as ``name: (function, expression)``.

    Supports ``sum``, ``min`` and ``max``. Keys must not be null. ``block`` is an expression that must be
    non-decreasing along ``order_by`` and have a bounded number of rows per value. If it is omitted, balanced
    blocks are computed at the cost of an extra shuffle.
    """
    blocks_df = (
        df.selectExpr("*", f"{block} AS block")
        if block
        else materialize(with_balanced_blocks(df, keys, order_by))
    )
    block_keys = [*keys, "block"]
    block_aggs = {}
    prefix_exprs = []
    result_exprs = []
    for name, (agg_fn, value_expr) in aggregates.items():
        block_aggs[name] = f"{agg_fn}({value_expr})"
        prefix_exprs.append(
            f"{agg_fn}({name}) {over_clause(keys, ['block'], _PRECEDING_ROWS_FRAME)} AS _{name}"
        )
        within_block_expr = f"{agg_fn}({value_expr}) {over_clause(block_keys, order_by, _PRECEDING_ROWS_FRAME)}"
        result_exprs.append(
            f"{_MERGE_TEMPLATES[agg_fn].format(inside=within_block_expr, earlier=f'_{name}')} AS {name}"
        )
    prefix_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*named(**block_aggs))
        .selectExpr(*block_keys, *prefix_exprs)
    )
    return blocks_df.join(prefix_df, block_keys).selectExpr(*df.columns, *result_exprs)


def top_n_per_key(
    df: DataFrame, n: int, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    return df.selectExpr(
        "*", f"row_number() {over_clause(keys, order_by)} AS place"
    ).filter(f"place <= {n}")
