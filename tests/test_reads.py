"""Test that jobs avoid redundant scans of large inputs while still handling edge-case rows correctly."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from hemicycle.analytics.engagement import materialize_member_activity
from hemicycle.analytics.voting import get_yes_no_votes
from hemicycle.operators.joins import find_hot_keys, find_fan_out_keys
from hemicycle.silver.entities import EXPENSES
from hemicycle.sources.committed import KeyedTable
from hemicycle.sources.scratch import materialize
from hemicycle.streaming.silver import expenses_to_silver
from tests.support import make_raw_table, rows, settings, make_silver
from tests.traffic import rows_read, collect_stage_metrics


def test_precomputed_activity_counts_yield_same_hot_keys_as_full_scan(
    spark, as_if_large
):
    vote_by_member = {1: "Sim", 2: "Abstenção", 3: "Não", None: "Sim"}
    caucus_counts = {1: 20, 2: 4, 3: 4, None: 40}
    silver = make_silver(
        spark,
        deputados=[{"id": 1}, {"id": 1}, {"id": 2}, {"id": None}],
        frente_membros=[
            {"_parent_id": n, "id": member}
            for member, count in caucus_counts.items()
            for n in range(count)
        ],
        votacao_votos=[
            {"_parent_id": f"b{n}", "deputado_": {"id": member}, "tipoVoto": choice}
            for member, choice in vote_by_member.items()
            for n in range(8)
        ],
    )
    activity = materialize_member_activity(silver)
    memberships = silver.memberships
    votes = get_yes_no_votes(silver)
    join_keys = ["id_deputado"]
    hot_keys = find_hot_keys(
        memberships, join_keys, activity.select(*join_keys, "n_frentes")
    )
    fan_out_keys = find_fan_out_keys(
        votes,
        memberships,
        join_keys,
        activity.select(*join_keys, "n_sim_nao", "n_frentes"),
    )
    assert (
        rows(hot_keys)
        == rows(find_hot_keys(memberships, join_keys))
        == [(1, 2, 1), (None, 3, 1)]
    )
    assert (
        rows(fan_out_keys)
        == rows(find_fan_out_keys(votes, memberships, join_keys))
        == [(1, 2, 5), (3, 2, 1)]
    )


def test_batch_is_counted_once_and_target_table_is_scanned_once(spark, tmp_path):
    job = expenses_to_silver(spark, str(tmp_path))
    batch_size = 1000
    raw_df = spark.range(2 * batch_size).selectExpr(
        "id AS seq", "id AS _parent_id", "'a' AS codDocumento", "2024 AS ano"
    )
    first_batch, second_batch = (
        materialize(job.prepare(raw_df.where(f"seq % 2 = {parity}")))
        for parity in (0, 1)
    )
    job.apply(first_batch, 0)
    assert rows_read(spark, lambda: job.apply(second_batch, 1)) == 3 * batch_size
    assert job.result().count() == 2 * batch_size


def test_empty_invalid_and_duplicate_batches_are_counted_without_corrupting_output(
    spark, tmp_path
):
    valid_record = {"seq": 1, "_parent_id": 1, "ano": 2024}
    invalid_records = [
        {"seq": 2, "_parent_id": 1},
        {"seq": 3},
        {"seq": 4, "ano": 2024, "valorLiquido": 1.0},
    ]
    job = expenses_to_silver(spark, str(tmp_path))
    for batch_id, expenses in enumerate(
        [[], [valid_record, valid_record], invalid_records * 2, []]
    ):
        job.apply(job.prepare(make_raw_table(spark, EXPENSES, expenses)), batch_id)
    assert rows(job.result(), "id_deputado", "cod_documento", "seq") == [(1, None, 1)]
    assert rows(job.quarantine.read(), "seq") == [(2,), (3,)]
    assert rows(job.breaches.read()) == [
        (0, 0, 0, 0, 0),
        (1, 2, 2, 0, 0),
        (2, 6, 4, 4, 4),
        (3, 0, 0, 0, 0),
    ]


def test_merge_task_count_accounts_for_existing_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with settings(
        spark, {"spark.hemicycle.buckets": "1", "spark.hemicycle.rowsPerTask": "100"}
    ):
        table.merge(spark.range(1000), 0)
        stages = collect_stage_metrics(spark, lambda: table.merge(spark.range(1), 1))
    assert [stage.tasks for stage in stages if stage.rows_taken > 1000] == [11]
