"""SparkSession factory with the settings the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Building a layer generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark decodes variants with the default charset, which depends on the system locale before Java 18.
    "spark.driver.defaultJavaOptions": "-Dfile.encoding=UTF-8",
    "spark.executor.defaultJavaOptions": "-Dfile.encoding=UTF-8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used.

    The jobs give the same results in any session; these settings only make them faster.
    """
    builder = SparkSession.builder.appName("hemicycle").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
