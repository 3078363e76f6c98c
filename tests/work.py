"""Collect Spark input and shuffle metrics, which are deterministic, unlike execution time."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def counted_work(spark):
    """Collect metrics for the Spark jobs run inside the ``with`` block.

    Yields a namespace whose ``rows_read``, ``shuffled_bytes`` and ``shuffled_rows``
    attributes are only set once the block exits.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Ignore missing stages: Spark evicts skipped stages first, and they contribute no metrics.
    stages = list(
        map(
            scala_sc.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
