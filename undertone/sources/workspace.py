"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from undertone.session import defaults, is_local
from undertone.sources import files
from undertone.sources.files import OwnedPath

RUN_FOLDER_GLOB = "run-[0-9][0-9][0-9][0-9]"
_MATERIALIZE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}
_temp_paths: ContextVar[list[OwnedPath] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="undertone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared scratch storage. It is removed when the application exits."""
    folder = OwnedPath(spark, get_shared_folder(spark), f"{prefix}-")
    folder.keep_until_exit()
    return folder.location


def create_run_folder(spark: SparkSession, base_path: str | None, prefix: str) -> str:
    """Return a job run's output folder: ``base_path`` for the first run, then ``base_path/run-0002`` and so on.

    Output from earlier runs is never overwritten. If ``base_path`` is None, a scratch folder is used.
    """
    if base_path is None:
        return create_scratch_folder(spark, prefix)
    run_ids = [
        int(name.removeprefix("run-"))
        for name in files.list_matching(spark, base_path, RUN_FOLDER_GLOB)
    ]
    return (
        f"{base_path}/run-{max(run_ids, default=1) + 1:04d}"
        if files.list_matching(spark, base_path)
        else base_path
    )


def save(rows: DataFrame, table_path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Upstream shuffle files are cleaned up."""
    with defaults(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Cheaper than writing a table, but lacks accurate size statistics."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result in a scratch table.

    This truncates the lineage and lets Spark plan downstream joins from the actual table size instead of an estimate.
    """
    spark = rows.sparkSession
    temp_paths = _temp_paths.get()
    if temp_paths is None:
        return save(rows, f"{create_scratch_folder(spark, 'step')}/rows")
    temp_paths.append(OwnedPath(spark, get_shared_folder(spark), "step-"))
    return save(rows, temp_paths[-1].location)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's size is within the session's auto-broadcast join threshold."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return (
        sum(files.size(spark, unquote(path)) for path in df.inputFiles()) <= threshold
    )


def materialize_result(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute_fn``, then remove the intermediate tables it materialized."""
    outer_context = copy_context()
    with short_lived_tables():
        return outer_context.run(materialize, compute_fn())


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Remove tables materialized in this block on exit, so they do not accumulate in long-running jobs."""
    temp_paths = []
    token = _temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in temp_paths:
            path.remove()
