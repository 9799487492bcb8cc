"""Entry points for the ingestion jobs. Each reads a directory of raw tables and writes only to scratch storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.ingest import bronze, drift, monitoring
from hemicycle.operators.reshape import conform_to_schema
from hemicycle.silver.entities import (
    ENTITIES,
    EVENTS,
    EXPENSES,
    LONG,
    TERM_YEARS,
    TEXT,
    make_struct,
)
from hemicycle.sources.committed import AppendTable
from hemicycle.sources.scratch import new_scratch_folder
from hemicycle.sources.tables import LANDED_LINES, REQUEST_LOG, read_raw
from hemicycle.sources.warehouse import Warehouse


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paginated load as complete, truncated or stalled, based on its ``Link`` headers."""
    return monitoring.check_pagination_chains(read_raw(spark, data_dir, REQUEST_LOG))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, latency and error rate per run and endpoint."""
    return monitoring.compute_run_metrics(read_raw(spark, data_dir, REQUEST_LOG))


def report_rows_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines into bronze and count the rows of the ten entity tables by their ``endpoint`` column."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_bronze(
        warehouse, read_raw(spark, data_dir, LANDED_LINES), expected=ENTITIES.values()
    )
    return bronze.count_rows_by_endpoint(warehouse)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields of the landed records are added, removed or change type between deliveries."""
    return drift.compute_field_drift(read_raw(spark, data_dir, LANDED_LINES))
