"""Test the tables written by loads with data quality rules, in addition to their return values."""

from __future__ import annotations

from hemicycle.operators.rules import ViolationPolicy, Rule
from hemicycle.quality.expense_rules import (
    PUBLISHED_TABLE,
    QUARANTINE,
    RULE_COUNTS_TABLE,
    QUARANTINE_TABLE,
    publish_validated_loads,
    quarantine,
)
from hemicycle.quality.profile import profile_entities
from hemicycle.silver.entities import EXPENSES, term_years_to_date
from hemicycle.sources.warehouse import AUDIT, SILVER
from tests.support import make_raw_table, rows, settings
from tests.traffic import collect_stage_metrics


def make_expense(code: str, ingest_ts: str = "2024-01-15", **overrides) -> dict:
    defaults = {
        "_parent_id": 1,
        "ano": 2024,
        "valorLiquido": 5.0,
        "dataDocumento": "2024-01-02",
    }
    return {
        **defaults,
        "codDocumento": code,
        "_audit": {"ingest_ts": ingest_ts},
        **overrides,
    }


def test_violation_policies_apply_only_to_the_affected_load(spark, warehouse):
    january = [
        make_expense("fine"),
        make_expense("refund", valorLiquido=-1.0),
        make_expense("nobody's", _parent_id=None),
    ]
    february = [
        make_expense("innocent", "2024-01-31T23:00-03:00"),
        make_expense("undated", "2024-02-09", ano=None),
    ]
    raw_df = make_raw_table(spark, EXPENSES, january + february)

    report = publish_validated_loads(warehouse, raw_df)
    assert rows(report, "load_month", "rows_published") == [
        ("2024-01", 2),
        ("2024-02", 0),
    ]
    assert rows(warehouse.read(SILVER, PUBLISHED_TABLE), "cod_documento") == [
        ("fine",),
        ("refund",),
    ]
    expected_counts = [
        ("2024-01", 3, 1, 1, 0, None, False),
        ("2024-02", 2, 0, 0, 1, "ano_valido", True),
    ]
    assert rows(warehouse.read(AUDIT, RULE_COUNTS_TABLE)) == expected_counts

    report = publish_validated_loads(
        warehouse,
        raw_df,
        [Rule("short_code", "length(cod_documento) < 8", ViolationPolicy.QUARANTINE)],
    )
    assert rows(report, "short_code", "failed", "rows_published") == [
        (1, False, 1),
        (1, False, 2),
    ]
    assert rows(warehouse.read(AUDIT, QUARANTINE_TABLE), "cod_documento") == [
        ("innocent",),
        ("nobody's",),
    ]


def test_latest_expenses_are_valid_or_quarantined_and_rerun_overwrites_both_tables(
    spark, warehouse
):
    expenses = [
        make_expense("fine"),
        make_expense("spoilt"),
        make_expense("spoilt", ano=24, dataDocumento="ontem", nomeFornecedor="Loja"),
    ]
    quarantine(warehouse, make_raw_table(spark, EXPENSES, expenses))
    assert rows(warehouse.read(SILVER, EXPENSES.name), "cod_documento") == [("fine",)]
    columns = ["nome_fornecedor", "data_texto", "_audit.ingest_ts", "failed_rules"]
    quarantined_rows = rows(warehouse.read(AUDIT, QUARANTINE), *columns)
    assert quarantined_rows == [
        ("Loja", "ontem", "2024-01-15", "ano_valido,data_valida")
    ]

    assert (
        quarantine(
            warehouse, make_raw_table(spark, EXPENSES, [make_expense("spoilt")])
        ).count()
        == 0
    )
    assert rows(warehouse.read(SILVER, EXPENSES.name), "cod_documento") == [("spoilt",)]


def test_default_rules_accept_current_year_and_reject_next_year(spark, warehouse):
    expenses = [
        make_expense("now", ano=term_years_to_date()[-1]),
        make_expense("ahead", ano=term_years_to_date()[-1] + 1),
    ]
    assert rows(
        quarantine(warehouse, make_raw_table(spark, EXPENSES, expenses)),
        "cod_documento",
    ) == [("ahead",)]


def test_profiling_scales_tasks_with_row_count_and_counts_hot_key_once(spark):
    rows_per_task = 500
    num_rows = 2000 * spark.sparkContext.defaultParallelism
    raw_df = spark.range(num_rows).selectExpr(
        "id seq", "id % 2 _parent_id", "if(id % 2 = 0, string(id), NULL) codDocumento"
    )
    raw_df, profile_rows = raw_df.union(raw_df.where("seq < 10")), []
    with settings(spark, {"spark.hemicycle.rowsPerTask": str(rows_per_task)}):
        stages = collect_stage_metrics(
            spark,
            lambda: profile_rows.extend(
                profile_entities(lambda name: raw_df, [EXPENSES]).collect()
            ),
        )
    assert profile_rows == [
        (
            EXPENSES.name,
            num_rows + 10,
            num_rows // 2 + 1,
            6,
            10,
            num_rows // 2 + 5,
            num_rows + 10,
            False,
        )
    ]
    assert max(stage.rows_taken / stage.tasks for stage in stages) <= rows_per_task
