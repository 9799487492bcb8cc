"""Entry points that run the reports on a directory of raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from hemicycle.plans.products import build_products, get_product_builders
from hemicycle.plans.queries import REPORTING_DAY_SETTINGS, PRODUCT_SOURCES
from hemicycle.plans.star import MEMBER_STAR_TABLES, write_star_table
from hemicycle.reports.catalog import REPORTS, build_report_pack, table_counts
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table, read_raw
from hemicycle.sources.warehouse import AUDIT, Warehouse


def _run_report_from_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    report = REPORTS[name]
    return report.run(
        get_product_builders()[report.table](Silver.over_raw(spark, data_dir))
    )


def report_most_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten caucuses with the highest party diversity."""
    return _run_report_from_raw(spark, data_dir, "report_most_diverse")


def report_top_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten members with the highest attendance rate."""
    return _run_report_from_raw(spark, data_dir, "report_top_attendance")


def report_most_cohesive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten caucuses with the highest voting alignment, among those with at least five ballots."""
    return _run_report_from_raw(spark, data_dir, "report_most_cohesive")


def report_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by total amount received."""
    return _run_report_from_raw(spark, data_dir, "report_top_suppliers")


def report_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten expenses with the highest z-score relative to their peer group."""
    return _run_report_from_raw(spark, data_dir, "report_top_anomalies")


def report_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inquiry committees, newest first."""
    return _run_report_from_raw(spark, data_dir, "report_inquiries")


def report_most_engaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most engaged members, with their percentile."""
    return _run_report_from_raw(spark, data_dir, "report_most_engaged")


def report_most_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten members who missed the most ballots."""
    return _run_report_from_raw(spark, data_dir, "report_most_absent")
