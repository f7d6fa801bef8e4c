"""Collect Spark task metrics for a block of test code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    """Scan and shuffle totals, plus the maximum number of shuffle rows read by a single task."""

    scanned_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    largest_task_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Yield metrics for the stages that run inside the block. The values are populated when the block exits."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    metrics = QueryMetrics()
    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.scanned_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.shuffleReadRecords() > metrics.largest_task_rows:
            tasks = context.statusStore().taskList(
                stage_id, stage.attemptId(), stage.numTasks()
            )
            for task in map(tasks.apply, range(tasks.size())):
                records_read = (
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                )
                metrics.largest_task_rows = max(metrics.largest_task_rows, records_read)
