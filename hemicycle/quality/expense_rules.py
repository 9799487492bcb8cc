"""Data quality rules for expense claims, and the loads that enforce them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import utc_date
from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.joins import equi_join
from hemicycle.operators.rules import (
    ViolationPolicy,
    Rule,
    violation_counts,
    failed_rule_names,
    filter_valid_rows,
    filter_quarantined_rows,
)
from hemicycle.silver.conform import (
    conform_raw_rows,
    rename_raw_columns,
    cast_entity_columns,
)
from hemicycle.silver.entities import EXPENSES, term_years_to_date
from hemicycle.sources.scratch import materialize, scratch_scope
from hemicycle.sources.warehouse import AUDIT, SILVER, Warehouse

NOT_NEGATIVE = Rule("valor_positivo", "valor_liquido >= 0")
HAS_MEMBER = Rule("tem_deputado", "id_deputado IS NOT NULL")
HAS_DATE = Rule("data_valida", "data_documento IS NOT NULL")

PUBLISHED_TABLE = "despesas_publicadas"
RULE_COUNTS_TABLE = "expense_rule_counts"
QUARANTINE_TABLE = "expenses_set_aside"
QUARANTINE = "expense_quarantine"


def build_term_rule(years: Sequence[int] | None = None) -> Rule:
    """Require the booking year to be in the range of ``years``, by default from the term's start to this year."""
    years = years or term_years_to_date()
    return Rule("ano_valido", f"ano BETWEEN {min(years)} AND {max(years)}")


def build_load_rules(years: Sequence[int] | None = None) -> list[Rule]:
    """Return rules that count negative amounts, drop rows without a member, and fail on an out-of-range year."""
    return [
        NOT_NEGATIVE,
        HAS_MEMBER.under(ViolationPolicy.DROP),
        build_term_rule(years).under(ViolationPolicy.FAIL),
    ]


def build_quarantine_rules(years: Sequence[int] | None = None) -> list[Rule]:
    """Return the year, date, member and amount rules used to quarantine expenses."""
    return [build_term_rule(years), HAS_DATE, HAS_MEMBER, NOT_NEGATIVE]


def publish_validated_loads(
    warehouse: Warehouse, raw_df: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Validate each monthly expense load against the rules, and publish the loads that pass.

    Violation counts per load go to the audit table ``expense_rule_counts``, with ``failed_by`` listing the
    rules that failed the load. Valid rows from passing loads go to the silver table
    ``despesas_publicadas``, and quarantined rows to the audit table ``expenses_set_aside``.
    Returns the counts, with ``rows_published`` read back from the published table.
    """
    rules = build_load_rules() if rules is None else rules
    # Take the month from the date string, because formatting a timestamp depends on the session time zone.
    load_month = F.substring(utc_date("ingest_ts").cast("string"), 1, 7)
    expenses_df = conform_raw_rows(raw_df, EXPENSES).withColumn(
        "load_month", load_month
    )
    fatal_violations = (
        F.when(F.col(rule.name) > 0, rule.name)
        for rule in rules
        if rule.policy is ViolationPolicy.FAIL
    )
    load_results_df = (
        expenses_df.groupBy("load_month")
        .agg(*violation_counts(rules))
        .withColumn(
            "failed_by", F.nullif(F.concat_ws(",", *fatal_violations), F.lit(""))
        )
        .withColumn("failed", F.isnotnull("failed_by"))
    )
    load_results_df = warehouse.write(AUDIT, RULE_COUNTS_TABLE, load_results_df)
    warehouse.write(
        AUDIT, QUARANTINE_TABLE, filter_quarantined_rows(expenses_df, rules)
    )

    # Safe to broadcast: there are at most twelve rows per year.
    failed_months_df = F.broadcast(load_results_df.where("failed").select("load_month"))
    valid_df = filter_valid_rows(expenses_df, rules)
    published_df = warehouse.write(
        SILVER,
        PUBLISHED_TABLE,
        equi_join(
            valid_df, failed_months_df, ["load_month"], "left_anti", null_safe=True
        ),
    )
    published_counts_df = published_df.groupBy("load_month").agg(
        F.count("*").alias("rows_published")
    )
    return equi_join(
        load_results_df, published_counts_df, ["load_month"], "left", null_safe=True
    ).fillna(0, ["rows_published"])


def quarantine(
    warehouse: Warehouse, raw_df: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Split the latest expenses between the silver table and the audit table ``expense_quarantine``.

    A row that violates any rule is quarantined, regardless of the rule's policy. Rules are evaluated after
    deduplication, so an older valid version never replaces a newer invalid one.

    Returns the quarantined rows with all columns, the original date string and their ``failed_rules``.
    """
    rules = build_quarantine_rules() if rules is None else rules
    latest_df = deduplicate_latest(
        rename_raw_columns(raw_df, EXPENSES), EXPENSES.key
    ).withColumn("data_texto", F.col("data_documento"))
    is_valid = F.col("failed_rules") == ""
    with scratch_scope(warehouse.spark):
        checked_df = materialize(
            cast_entity_columns(latest_df, EXPENSES).withColumn(
                "failed_rules", failed_rule_names(rules)
            )
        )
        warehouse.write(
            SILVER,
            EXPENSES.name,
            checked_df.where(is_valid).drop("_audit", "data_texto", "failed_rules"),
        )
        return warehouse.write(AUDIT, QUARANTINE, checked_df.where(~is_valid))
