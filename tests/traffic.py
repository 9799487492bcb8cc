"""Helpers for collecting input and shuffle metrics from Spark's status store."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A stage's completed task count, shuffle read records, shuffle write records and bytes, and input records."""

    tasks: int
    rows_taken: int
    rows_sent: int
    bytes_sent: int
    rows_read: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run `action` and return metrics for each stage it executed."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages from the status store first, so some IDs may be missing.
    stages = (
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.shuffleWriteBytes(),
            stage.inputRecords(),
        )
        for stage in stages
        if stage.numCompleteTasks()
    ]


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of input rows it scanned."""
    return sum(stage.rows_read for stage in collect_stage_metrics(spark, action))
