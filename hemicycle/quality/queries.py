"""Entry points that run the quality checks on a directory of raw tables. Any writes go to scratch storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemicycle.quality import categories, consistency, expense_rules, lineage, profile
from hemicycle.silver.entities import EXPENSES, TERM_YEARS
from hemicycle.silver.layer import Silver
from hemicycle.sources.tables import LANDED_LINES, read_raw
from hemicycle.sources.warehouse import Warehouse


def expense_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation counts, failure flag and published row count for each monthly expense load."""
    raw_df = read_raw(spark, data_dir, EXPENSES.name)
    rules = expense_rules.build_load_rules(TERM_YEARS)
    return expense_rules.publish_validated_loads(
        Warehouse.scratch(spark), raw_df, rules
    ).drop("failed_by")


def expense_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined expenses with the rules they violate."""
    raw_df = read_raw(spark, data_dir, EXPENSES.name)
    rules = expense_rules.build_quarantine_rules(TERM_YEARS)
    quarantined_df = expense_rules.quarantine(Warehouse.scratch(spark), raw_df, rules)
    return quarantined_df.select(
        "seq", *EXPENSES.key, "ano", "data_texto", "valor_liquido", "failed_rules"
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, key uniqueness and critical-column null count for each raw entity."""
    return profile.profile_entities(partial(read_raw, spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned references for each foreign key."""
    return consistency.count_orphan_references(Silver.over_raw(spark, data_dir))


def roll_call_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ballot's announced total with its ingested vote count."""
    return consistency.reconcile_roll_calls(Silver.over_raw(spark, data_dir))


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the receipts and amounts lost to deduplication when distinct receipts share an expense key."""
    return lineage.find_receipt_key_collisions(read_raw(spark, data_dir, EXPENSES.name))


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL, ingestion times and revision count for each silver expense."""
    return lineage.build_expense_lineage(read_raw(spark, data_dir, EXPENSES.name))


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per category, after mapping spelling variants to the landed code list."""
    codes_df = categories.parse_code_list(read_raw(spark, data_dir, LANDED_LINES))
    return categories.spend_by_standard_category(
        Silver.over_raw(spark, data_dir).expenses, codes_df
    )
