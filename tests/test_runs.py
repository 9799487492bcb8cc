"""Test end-to-end runs from the API or landing folder to the gold layer, including resumed runs."""

from __future__ import annotations

import json
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hemicycle.cli import main
from hemicycle.plans.star import EXPENSE_FACT, reload_expense_year, write_star_table
from hemicycle.silver.layer import Silver
from hemicycle.sources.tables import REQUEST_LOG
from hemicycle.sources.warehouse import GOLD
from tests.support import get_data_file_mtimes, rows, settings, make_silver


def test_each_stage_runs_independently_from_cli(spark, data_root, tmp_path):
    landing_args = ["--landing", str(tmp_path / "landing")]
    staged_args, rebuild_args = (
        ["--warehouse", str(tmp_path / name), "--schema-prefix", name]
        for name in ("one_", "two_")
    )
    assert main(["gold", *staged_args]) == 1

    collect_args = [
        "collect",
        "--replay",
        f"{data_root}/sf0.001/{REQUEST_LOG}.parquet",
        *landing_args,
    ]
    assert (
        main(collect_args)
        == main([*collect_args, "--endpoints", "deputado_despesas", "--years", "2024"])
        == 0
    )
    for command in (
        ["bronze", *landing_args],
        ["resume"],
        ["silver"],
        ["gold", "--as-of", "2024-01-01T00:00-03:00"],
    ):
        assert main([*command, *staged_args]) == 0
    assert (
        main(
            [
                "rebuild",
                "--skip-collection",
                *landing_args,
                *rebuild_args,
                "--as-of",
                "2024-01-01T03:00",
            ]
        )
        == 0
    )

    for table in (
        "fato_despesa",
        "fato_voto",
        "gold_eventos_futuros",
        "gold_engajamento",
    ):
        assert (
            rows(spark.table(f"one_gold.{table}"))
            == rows(spark.table(f"two_gold.{table}"))
            != []
        )
    assert (
        rows(
            spark.table("one_bronze.deputado_despesas").where(
                "_audit.source_url NOT LIKE '%ano=2024%'"
            )
        )
        == []
    )


def test_expense_fact_is_partitioned_by_year_and_clustered_by_member(
    spark, warehouse, data_root
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fact_df = write_star_table(
            warehouse, Silver.over_raw(spark, f"{data_root}/sf0.01"), EXPENSE_FACT
        )
    files = sorted(Path(warehouse.path(GOLD, EXPENSE_FACT), "ano=2024").glob("part-*"))
    member_ids = [
        member_id
        for file in files
        for member_id in pq.read_table(file)["id_deputado"].drop_null().to_pylist()
    ]
    assert 1 < len(files) < 8 and all(
        prev_id <= next_id for prev_id, next_id in pairwise(member_ids)
    )
    assert (
        len(member_ids)
        == fact_df.where("ano = 2024 AND id_deputado IS NOT NULL").count()
    )


def test_reloading_year_overwrites_only_its_partition_even_with_no_rows(
    spark, warehouse
):
    def make_silver_expenses(*years):
        return make_silver(
            spark,
            deputado_despesas=[
                {"_parent_id": n, "ano": year} for n, year in enumerate(years)
            ],
        )

    write_star_table(warehouse, make_silver_expenses(2024, 2025, None), EXPENSE_FACT)
    other_partition_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(warehouse.root).items()
        if "ano=2025" not in path
    }
    reload_expense_year(warehouse, make_silver_expenses(2025, 2025, 2023), 2025)
    reloaded = rows(warehouse.read(GOLD, EXPENSE_FACT), "ano", "id_deputado")
    assert reloaded == [(2024, 0), (2025, 0), (2025, 1), (None, 2)]
    reload_expense_year(warehouse, make_silver_expenses(2023), 2025)
    assert rows(warehouse.read(GOLD, EXPENSE_FACT), "ano") == [(2024,), (None,)]
    assert (
        other_partition_mtimes.items() <= get_data_file_mtimes(warehouse.root).items()
    )
