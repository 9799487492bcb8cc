"""Test raw record cleaning and the silver layer build."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest

from hemicycle.silver import queries
from hemicycle.silver.conform import conform
from hemicycle.silver.entities import (
    ATTENDANCE,
    BODIES,
    EVENTS,
    EXPENSES,
    MEMBERS,
    PARTIES,
    VOTES,
)
from hemicycle.silver.layer import Silver, build_silver
from hemicycle.sources.tables import read_raw
from tests.support import make_raw_table, rows


def test_deduplication_keeps_whole_last_record_regardless_of_ingest_timestamp(spark):
    first = {
        "id": 1,
        "nome": "Ana",
        "siglaPartido": "SOL",
        "_audit": {"ingest_ts": "2025-06-01"},
    }
    last = {"id": 1, "nome": " ana ", "_audit": {"ingest_ts": "2023-01-01"}}
    members = conform(make_raw_table(spark, MEMBERS, [first, last]), MEMBERS)
    assert rows(members, "id_deputado", "nome", "sigla_partido") == [(1, " ana ", None)]
    assert not any(name.startswith("_") for name in members.columns)


def test_undeclared_fields_are_kept_and_missing_fields_are_typed_nulls(spark):
    raw_df = spark.sql(
        "SELECT 1L AS seq, '7' AS id, named_struct('cidade', 'X') AS sede, 'r1' AS run_id"
    )
    bodies = conform(raw_df, BODIES)
    assert rows(bodies, "id_orgao", "sede_cidade", "data_inicio") == [(7, "X", None)]
    assert dict(bodies.dtypes)["data_fim"] == "date" and "run_id" not in bodies.columns


def test_missing_key_column_raises(spark):
    with pytest.raises(ValueError, match="without deputado_"):
        conform(spark.sql("SELECT 1L AS seq, 'b' AS _parent_id"), VOTES)


def test_voter_struct_is_flattened_and_undeclared_fields_are_dropped(spark):
    records = [
        {"_parent_id": "b", "deputado_": {"id": 1, "siglaUf": "AA", "uri": "u"}},
        {"_parent_id": "b"},
    ]
    votes = conform(make_raw_table(spark, VOTES, records), VOTES)
    assert rows(votes, "id_votacao", "id_deputado", "sigla_uf") == [
        ("b", 1, "AA"),
        ("b", None, None),
    ]
    assert not any("uri" in name for name in votes.columns)


def test_event_timestamps_are_parsed_in_source_time_zone(spark):
    raw_df = make_raw_table(
        spark,
        EVENTS,
        [{"id": 1, "dataHoraInicio": "2025-03-15T10:00", "dataHoraFim": "x"}],
    )
    events = conform(raw_df, EVENTS, zone="America/Sao_Paulo")
    assert rows(events, "data_hora_inicio", "data_hora_fim") == [
        (datetime(2025, 3, 15, 13), None)
    ]


def test_extended_expense_key_distinguishes_receipts_without_document_code(spark):
    raw_df = make_raw_table(
        spark, EXPENSES, [{"_parent_id": 1, "numDocumento": number} for number in "AB"]
    )
    assert rows(conform(raw_df, EXPENSES), "num_documento") == [("B",)]
    assert (
        conform(raw_df, replace(EXPENSES, key=(*EXPENSES.key, "num_documento"))).count()
        == 2
    )


def test_missing_and_failed_entities_are_reported_without_blocking_others(
    spark, warehouse, tmp_path
):
    make_raw_table(spark, MEMBERS, [{"id": 1}, {"id": 1}, {}]).write.parquet(
        f"{tmp_path}/deputados.parquet"
    )
    spark.sql("SELECT 1L AS seq").write.parquet(f"{tmp_path}/partidos.parquet")
    for _ in range(2):
        report = build_silver(
            warehouse,
            partial(read_raw, spark, str(tmp_path)),
            [PARTIES, BODIES, MEMBERS],
        )
        assert rows(report.drop("reason")) == [
            ("deputados", 3, 2, 1, "built"),
            ("orgaos", None, None, None, "missing"),
            ("partidos", None, None, None, "failed"),
        ]
    assert rows(Silver.stored(warehouse).members, "id_deputado") == [(1,), (None,)]
