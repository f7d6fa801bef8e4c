"""Replay a stored backlog in ordered slices."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from undertone.sources import files
from undertone.sources.workspace import create_scratch_folder


def compute_slice_boundaries(
    df: DataFrame, order_expr: str, n_slices: int
) -> list[int]:
    """Return quantiles of the integer expression ``order_expr`` that split ``df`` into roughly equal slices."""
    percentiles = ", ".join(f"{index / n_slices}D" for index in range(1, n_slices))
    return (
        df.selectExpr(
            f"percentile_approx({order_expr}, array({percentiles}), 100)"
        ).first()[0]
        or []
    )


def slice_number_expr(df: DataFrame, order_expr: str, n_slices: int) -> str:
    """Build a SQL expression that assigns rows to roughly equal slices, numbered from 0."""
    return f"({' + '.join(f'int({order_expr} > {boundary})' for boundary in compute_slice_boundaries(df, order_expr, n_slices)) or 0})"


class Backfill:
    """Replays a table as a stream, one slice at a time, for jobs whose results depend on arrival order.

    ``slice_expr`` is an integer SQL expression. Rows are staged once, unchanged, in the shared scratch space.
    """

    def __init__(self, df: DataFrame, slice_expr: str):
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, "backfill")
        df.selectExpr("*", f"{slice_expr} AS slice").write.parquet(
            f"{self._folder}/waiting", partitionBy="slice"
        )
        files.make_folder(self._spark, f"{self._folder}/arrived")
        reader = self._spark.readStream.schema(df.schema)
        self.stream = reader.parquet(
            f"{self._folder}/arrived", recursiveFileLookup=True
        )

    def arrivals(self) -> Iterator[int]:
        """Move slices into the stream's input folder in ascending order, yielding each slice number."""
        partition_dirs = files.list_matching(
            self._spark, f"{self._folder}/waiting", "slice=*"
        )
        for slice_number in sorted(
            int(name.removeprefix("slice=")) for name in partition_dirs
        ):
            files.move(
                self._spark,
                f"{self._folder}/waiting/slice={slice_number}",
                f"{self._folder}/arrived/{slice_number}",
            )
            yield slice_number
