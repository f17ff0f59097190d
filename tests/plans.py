"""Test helpers for inspecting physical plans and stage metrics."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def get_latest_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    previous_job_id = get_latest_job_id()
    yield stages
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(previous_job_id + 1, get_latest_job_id() + 1))
    # Stage info may be missing: long-running sessions evict skipped stages first.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages += map(jvm_context.statusStore().lastStageAttempt, sorted(stage_ids))
