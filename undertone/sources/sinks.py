"""File-based sinks whose writes are safe to retry after a failure."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from undertone.functions.sql import named
from undertone.sources import files
from undertone.sources.files import OwnedPath

# Metadata directory that Spark's file sink and readers use to track committed files.
MANIFEST = "_spark_metadata"


def read_if_present(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    paths = [table_path] if files.exists(spark, table_path) else []
    return spark.read.schema(schema).parquet(*paths)


def write_once(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a staging path and commit its output to ``folder/name`` idempotently.

    Files are staged and then renamed, so readers never see a partial file. Object stores rename one
    file at a time; if that is interrupted, the next call completes the rename instead of writing again.
    """
    target_path = f"{folder}/{name}"
    staging_path = f"{folder}/_staging"
    for previous_attempt in files.list_matching(spark, staging_path, f"{name}.*"):
        if files.exists(spark, f"{staging_path}/{previous_attempt}/complete"):
            _move_missing(spark, f"{staging_path}/{previous_attempt}/rows", target_path)
    if files.exists(spark, target_path):
        return
    attempt = OwnedPath(spark, staging_path, f"{name}.")
    write_fn(f"{attempt.location}/rows")
    files.touch(spark, f"{attempt.location}/complete")
    files.move(spark, f"{attempt.location}/rows", target_path)
    attempt.remove()


def _move_missing(spark: SparkSession, source: str, target: str) -> None:
    files.make_folder(spark, target)
    for name in sorted(
        set(files.list_matching(spark, source))
        - set(files.list_matching(spark, target))
    ):
        files.move(spark, f"{source}/{name}", f"{target}/{name}")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier. ``job`` identifies the checkpoint, so batches from different jobs never collide."""

    job: str
    number: int

    @property
    def name(self) -> str:
        """The name of the batch's output folder."""
        return f"batch-{self.job}-{self.number:010d}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table that stores each micro-batch exactly once, tagged with its ``batch_id``."""

    spark: SparkSession
    folder: str
    schema: str

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)

    def append(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        tagged_df = df.selectExpr("*", f"{batch.number}L AS batch_id")
        write_once(self.spark, self.folder, batch.name, tagged_df.write.parquet)
        return self._read(f"{self.folder}/{batch.name}")

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._read(
            *([self.folder] if files.exists(self.spark, self.folder) else [])
        )

    def has(self, batch: MicroBatch) -> bool:
        """Return whether the batch has already been written."""
        return files.exists(self.spark, f"{self.folder}/{batch.name}")

    def next_batch(self, job: str) -> MicroBatch:
        """Return the next batch identifier, for jobs that have no checkpoint to assign batch IDs."""
        return MicroBatch(
            job, len(files.list_matching(self.spark, self.folder, "batch-*"))
        )

    def before(self, batch: MicroBatch) -> DataFrame:
        """Read the batch immediately before ``batch``. Used to carry job state between batches."""
        previous_paths = (
            [f"{self.folder}/{MicroBatch(batch.job, batch.number - 1).name}"]
            if batch.number
            else []
        )
        return self._read(*previous_paths).drop("batch_id")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, for logs in which later batches supersede earlier ones."""
        df = self.read()
        fields = ", ".join(name for name in df.columns if name != "batch_id")
        return (
            df.groupBy(*keys)
            .agg(*named(newest=f"max_by(struct({fields}), batch_id)"))
            .select("newest.*")
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table that is updated by overwriting only the affected partitions."""

    spark: SparkSession
    folder: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Read the table."""
        return read_if_present(self.spark, self.folder, self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Small partitions get one file and large ones are split."""
        writer = df.hint("rebalance", self.partition).write.partitionBy(self.partition)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        n_rows: int | None = None,
    ) -> DataFrame:
        """Rewrite the partitions present in ``changes_df`` by applying ``merge_fn`` to their rows, and return them.

        ``changes_df`` is read more than once, so it should be materialized or cached. The new partitions are
        staged first. If the job fails during the overwrite, the next merge starts by completing it.
        If ``n_rows`` is given, the written row count is validated against it before and after the overwrite.
        """
        self.complete_interrupted_merge()
        partitions = self.partitions_of(changes_df)
        is_affected = col(self.partition).isin(partitions) | (
            isnull(self.partition) & lit(None in partitions)
        )
        if partitions:
            pending = OwnedPath(self.spark, f"{self.folder}/_pending", "merge-")
            merge_fn(self.read().filter(is_affected)).write.parquet(pending.location)
            _check_row_count(
                self.spark.read.schema(self.schema).parquet(pending.location), n_rows
            )
            files.touch(self.spark, f"{pending.location}/_complete")
            self._apply(pending.location)
            _check_row_count(self.read().filter(is_affected), n_rows)
            pending.remove()
        return self.read().filter(is_affected)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes_df``, matching existing rows on ``keys`` with null-safe equality."""

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            join_condition = expr(
                " AND ".join(f"stored.{key} <=> changed.{key}" for key in keys)
            )
            unchanged_df = existing_df.alias("stored").join(
                changes_df.alias("changed"), join_condition, "left_anti"
            )
            return unchanged_df.unionByName(changes_df)

        self.merge(changes_df, apply_changes)

    def complete_interrupted_merge(self) -> None:
        """Apply any staged partitions left by an interrupted merge."""
        for name in files.list_matching(self.spark, f"{self.folder}/_pending"):
            pending_path = f"{self.folder}/_pending/{name}"
            if files.list_matching(
                self.spark, pending_path, "{_applied,_complete}"
            ) == ["_complete"]:
                self._apply(pending_path)

    def _apply(self, pending_path: str) -> None:
        self.replace(self.spark.read.schema(self.schema).parquet(pending_path))
        files.touch(self.spark, f"{pending_path}/_applied")


def _check_row_count(written_df: DataFrame, n_rows: int | None) -> None:
    if n_rows is not None and (n_written := written_df.count()) != n_rows:
        raise RuntimeError(
            f"expected {n_rows} rows, but the written files hold {n_written}"
        )


@dataclass(frozen=True)
class BucketedHistoryTable(PartitionedTable):
    """Job history partitioned by the integer bucket ``cell``, so a batch lists and reads only the buckets it needs.

    A replayed batch appends duplicates, so rows should be unique within a batch and be read with ``distinct``.
    """

    partition: str = "cell"

    def add(self, df: DataFrame) -> None:
        """Append ``df`` in a single pass without modifying existing files."""
        self.add_as_dealt(df.hint("rebalance", self.partition))

    def add_as_dealt(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. Each task writes one file per bucket, so it should span few buckets."""
        self.complete_interrupted_merge()
        df.write.parquet(self.folder, "append", self.partition)

    def cells(self, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets."""
        folders = [
            folder
            for folder in map(self._folder_of, sorted(set(buckets)))
            if files.exists(self.spark, folder)
        ]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.folder).parquet(*folders)
            if folders
            else reader.parquet()
        )

    def n_files(self, bucket: int) -> int:
        """Return the number of Parquet files in a bucket."""
        return len(
            files.list_matching(self.spark, self._folder_of(bucket), "*.parquet")
        )

    def _folder_of(self, bucket: int) -> str:
        return f"{self.folder}/{self.partition}={bucket}"


def find_committed_csv(
    spark: SparkSession, folder: str, batch: MicroBatch
) -> str | None:
    """Return the batch's subfolder if ``commit_csv`` has committed its files, otherwise None."""
    subfolder = _batch_subfolder(batch)
    if not files.exists(spark, f"{folder}/{subfolder}"):
        return None
    committed_files = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    return (
        f"{folder}/{subfolder}"
        if any(f"/{subfolder}/" in path for path in committed_files)
        else None
    )


def commit_csv(df: DataFrame, folder: str, batch: MicroBatch, options: dict) -> str:
    """Idempotently commit a non-empty batch to a CSV folder and return the batch's subfolder.

    This calls the sink behind ``writeStream.csv`` directly, since ``foreachBatch`` does not expose it. Tasks write
    each file once to its final path and the sink then commits the paths to a manifest, so no renames are needed.
    Spark's readers use that manifest instead of listing the folder, so they never see files from a failed attempt.
    Manifest entries are numbered per folder, not per job, so successive jobs can share a folder. If two jobs commit
    concurrently, one fails and rewrites its batch on restart.
    """
    spark = df.sparkSession
    subfolder = _batch_subfolder(batch)
    if committed_path := find_committed_csv(spark, folder, batch):
        return committed_path
    sink = _create_file_sink(spark, folder, "csv.CSVFileFormat", ["batch"], options)
    entry_ids = [
        int(name.partition(".")[0])
        for name in files.list_matching(spark, f"{folder}/{MANIFEST}", "[0-9]*")
    ]
    sink.addBatch(
        max(entry_ids, default=-1) + 1,
        df.withColumn("batch", lit(subfolder.partition("=")[2]))._jdf,
    )
    if not files.exists(spark, f"{folder}/{subfolder}"):
        raise RuntimeError(f"another job is writing to {folder}")
    return f"{folder}/{subfolder}"


def commit_parquet(df: DataFrame, folder: str, batch: MicroBatch) -> None:
    """Idempotently commit a batch to a Parquet folder and its manifest. The folder must get every batch of one job."""
    _create_file_sink(
        df.sparkSession, folder, "parquet.ParquetFileFormat", [], {}
    ).addBatch(batch.number, df._jdf)


def _batch_subfolder(batch: MicroBatch) -> str:
    return f"batch={batch.job}-{batch.number:010d}"


def _create_file_sink(
    spark: SparkSession,
    folder: str,
    file_format: str,
    partition_cols: list[str],
    options: dict,
):
    execution = spark._jvm.org.apache.spark.sql.execution
    python_utils = spark._jvm.PythonUtils
    return execution.streaming.sinks.FileStreamSink(
        spark._jsparkSession,
        folder,
        getattr(execution.datasources, file_format)(),
        python_utils.toSeq(partition_cols),
        python_utils.toScalaMap({name: str(value) for name, value in options.items()}),
    )
