"""Partition and broadcast sizing for joins. Uses only Spark config and plan statistics, so no job is triggered."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a join key may produce in one task before it is split."""
    return int(spark.conf.get("spark.hemicycle.rowsPerTask", "200000"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return enough partitions to use every core and stay within the rows-per-task limit."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(num_rows / rows_per_task(spark))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a DataFrame is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
