"""Collect Spark shuffle metrics for a block of test code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle write totals and the highest per-stage average of shuffle rows read per task."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run in the block. Values are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.rows_per_task = max(
                metrics.rows_per_task, stage.shuffleReadRecords() / info.numTasks
            )
