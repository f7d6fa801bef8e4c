"""Test that results are unchanged when tasks and shuffle output are recomputed, as happens after executor loss."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm import corpus
from undertone.llm import jobs

pytestmark = pytest.mark.usefixtures("many_partitions")

JOBS_BETWEEN_FAILURES = 4


@contextmanager
def losing_work(spark):
    """Kill the running tasks and unregister all shuffle output every few jobs. Yield the IDs of the killed tasks."""
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    killed_task_ids = []

    def inject_failures():
        running_task_ids = context.taskScheduler().taskIdToTaskSetManager().keySet()
        next_failure_job_id = 0
        while not stop_event.wait(0.01):
            job_id = max(
                spark.sparkContext.statusTracker().getActiveJobsIds(), default=-1
            )
            task_ids = (
                running_task_ids.toArray() if job_id >= next_failure_job_id else []
            )
            if newly_killed := [
                task_id
                for task_id in task_ids
                if context.killTaskAttempt(task_id, False, "lost")
            ]:
                context.env().mapOutputTracker().removeOutputsOnExecutor(
                    context.env().executorId()
                )
                killed_task_ids.extend(newly_killed)
                next_failure_job_id = job_id + JOBS_BETWEEN_FAILURES

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield killed_task_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, jobs.stored_tokens], ids=["pipeline", "token store"]
)
def test_results_are_unchanged_after_task_and_shuffle_loss(spark, tmp_path, job):
    passage = corpus.generate_prose(500, 90)
    texts = [
        f"{corpus.generate_prose(i % 70, 120)} {passage * (i % 9 == 0)}\nAll rights reserved, page {i}"
        for i in range(90)
    ]
    corpus.table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    baseline_rows = [tuple(row) for row in job(spark, str(tmp_path)).collect()]
    with losing_work(spark) as killed_task_ids:
        rows = [tuple(row) for row in job(spark, str(tmp_path)).collect()]
    assert killed_task_ids and rows
    assert_rows_equal(rows, baseline_rows)
