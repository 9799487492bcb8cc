"""Tests for the analytics on small, hand-verifiable datasets, and for the bounds of the estimates."""

from __future__ import annotations
from decimal import Decimal

import pytest

from hemicycle.analytics import (
    anomalies,
    caucuses,
    engagement,
    events,
    queries,
    spending,
    suppliers,
    voting,
)
from hemicycle.functions.times import utc_midnight
from hemicycle.reports.catalog import REPORTS
from hemicycle.silver.layer import Silver
from hemicycle.sources.tables import literal_table
from tests.support import assert_same_rows, rows, make_silver


def make_member(
    member_id: int, party: str | None = "SOL", state: str | None = "AA"
) -> dict:
    return {
        "id": member_id,
        "nome": f"M{member_id}",
        "siglaPartido": party,
        "siglaUf": state,
    }


def make_vote(ballot_id: str, voter: dict, choice: str) -> dict:
    return {"_parent_id": ballot_id, "deputado_": voter, "tipoVoto": choice}


def make_expense(
    member_id: int | None, document_code: str | None, amount: float | None, **fields
) -> dict:
    return {
        "_parent_id": member_id,
        "codDocumento": document_code,
        "valorLiquido": amount,
        "ano": 2024,
        "mes": 1,
        **fields,
    }


@pytest.fixture(scope="module")
def chamber(spark):
    members = [make_member(1), make_member(2), make_member(3, "MAR", "BB")]
    return make_silver(
        spark,
        deputados=members,
        frentes=[{"id": 10, "titulo": "F1"}, {"id": 20, "titulo": "F2"}],
        frente_membros=[
            {"_parent_id": caucus_id, "id": member_id}
            for caucus_id, member_id in [(10, 1), (10, 2), (10, 3), (20, 1)]
        ],
        votacoes=[{"id": "a"}, {"id": "symbolic"}],
        votacao_votos=[
            make_vote("a", voter, choice)
            for voter, choice in zip(members, ["Sim", "Sim", "Nao"])
        ],
        eventos=[{"id": 1}],
        evento_deputados=[{"_parent_id": 1, "id": 1}, {"_parent_id": 1, "id": 2}],
        deputado_despesas=[
            make_expense(1, "D1", 100.0, tipoDespesa="FUEL", nomeFornecedor="S1"),
            make_expense(2, "D2", 5000.0, tipoDespesa="FUEL", nomeFornecedor="S2"),
        ],
    )


def test_caucus_metrics(chamber):
    assert caucuses.atlas(chamber).count() == 4
    assert rows(caucuses.party_concentration(chamber)) == [
        (10, "F1", 3, 2, 2, 5 / 9),
        (20, "F2", 1, 1, 1, 1.0),
    ]
    assert rows(
        caucuses.busiest_members(chamber, top=2), "id_deputado", "n_frentes"
    ) == [(1, 2), (2, 1)]
    assert rows(caucuses.compute_overlap(chamber)) == [(10, 20, 3, 1, 1, 1 / 3)]


def test_cohesion_requires_at_least_two_votes(chamber):
    assert rows(voting.party_cohesion(chamber)) == [("SOL", 1.0, 1)]
    assert rows(voting.caucus_cohesion(chamber)) == [(10, 2 / 3, 1, "F1")]
    assert rows(voting.compute_ballot_cohesion(chamber, group="sigla_uf")) == [
        ("a", "AA", 2, 0, 2, 1.0)
    ]


def test_spending_metrics(chamber):
    assert rows(
        suppliers.ranking(chamber, top=1), "nome_fornecedor", "valor_total"
    ) == [("S2", 5000)]
    assert rows(spending.monthly_spend(chamber)) == [(2024, 1, "SOL", 5100, 2)]
    assert rows(spending.largest_per_category(chamber), "rank", "valor_liquido") == [
        (1, 5000),
        (2, 100),
    ]
    assert rows(anomalies.by_zscore(chamber)) == []
    assert_same_rows(
        rows(anomalies.by_zscore(chamber, threshold=0.5), "zscore"),
        [(-(0.5**0.5),), (0.5**0.5,)],
    )


def test_participation_metrics(chamber):
    assert rows(events.attendance_rate(chamber), "id_deputado", "taxa_presenca") == [
        (1, 1.0),
        (2, 1.0),
    ]
    scores = rows(
        engagement.score(chamber),
        "id_deputado",
        "engajamento",
        "percentil",
        "percentil_rank",
    )
    assert scores == [(1, 0.5, 5 / 6, 0.5), (2, 0.5, 5 / 6, 0.5), (3, 0, 1 / 3, 0)]
    assert (
        rows(engagement.absenteeism(chamber), "taxa_ausencia", "taxa_ausencia_geral")
        == [(0, 0.5)] * 3
    )


def test_cohesion_counts_both_spellings_of_no_unless_labels_are_overridden(spark):
    choices = ["Sim", "Sim", "Sim", "Não", "Nao", "Abstenção", "sim", None]
    silver = make_silver(
        spark,
        votacao_votos=[
            make_vote("a", make_member(n), choice) for n, choice in enumerate(choices)
        ],
    )
    assert rows(voting.party_cohesion(silver)) == [("SOL", 3 / 5, 1)]
    assert rows(voting.party_cohesion(silver, voting.VoteLabels(no=("Nao",)))) == [
        ("SOL", 3 / 4, 1)
    ]


def test_caucuses_with_identical_members_have_same_opponents(spark, at_any_size):
    voters_by_choice = {"Sim": [1, 2], "Não": [3, 4]}
    votes = [
        make_vote(str(ballot_id), make_member(member_id), choice)
        for ballot_id in range(5)
        for choice in voters_by_choice
        for member_id in voters_by_choice[choice]
    ]
    yes_caucus_ids = range(0, 12, 2)
    no_caucus_ids = range(1, 12, 2)
    memberships = [
        {"_parent_id": caucus_id, "id": member_id}
        for choice, caucus_ids in (("Sim", yes_caucus_ids), ("Não", no_caucus_ids))
        for caucus_id in caucus_ids
        for member_id in (*voters_by_choice[choice], 9)
    ]
    opposed_df = voting.find_opposed_caucuses(
        make_silver(spark, votacao_votos=votes, frente_membros=memberships)
    )
    assert rows(opposed_df) == sorted(
        (min(a, b), max(a, b), 1, 5, 5) for a in yes_caucus_ids for b in no_caucus_ids
    )


def test_unmatched_member_counts_toward_concentration_index_and_state_count_but_not_party_count(
    spark,
):
    memberships = [
        {"_parent_id": 10, "id": 1},
        {"_parent_id": 10, "id": 99, "siglaPartido": "SOL"},
    ]
    silver = make_silver(spark, deputados=[make_member(1)], frente_membros=memberships)
    assert rows(caucuses.party_concentration(silver)) == [(10, None, 2, 1, 2, 0.5)]


def test_weekly_density_uses_iso_week_year(spark):
    start_times = ["2024-12-30", "2023-01-01", "2023-01-01T22:00-03:00", None]
    silver = make_silver(
        spark,
        eventos=[
            {"id": n, "dataHoraInicio": start} for n, start in enumerate(start_times)
        ],
    )
    assert rows(events.weekly_density(silver)) == [
        (2022, 52, 1),
        (2023, 1, 1),
        (2025, 1, 1),
    ]


def test_upcoming_events_start_strictly_after_reference_time_defaulting_to_now(spark):
    start_times = ["2020-01-01", "2020-01-01T00:00:01", "2999-01-01"]
    silver = make_silver(
        spark,
        eventos=[
            {"id": n, "dataHoraInicio": start} for n, start in enumerate(start_times)
        ],
    )
    assert rows(events.upcoming(silver, utc_midnight(2020, 1, 1)), "id_evento") == [
        (1,),
        (2,),
    ]
    assert rows(events.upcoming(silver), "id_evento") == [(2,)]


def test_attendance_rate_is_empty_without_events(spark):
    assert (
        rows(
            events.attendance_rate(
                make_silver(spark, evento_deputados=[{"_parent_id": 1, "id": 1}])
            )
        )
        == []
    )


def test_null_amounts_sum_to_zero_and_null_join_keys_do_not_match(spark):
    silver = make_silver(
        spark,
        deputados=[{"siglaPartido": "SOL"}],
        deputado_despesas=[make_expense(None, None, None)],
    )
    assert rows(suppliers.ranking(silver)) == [(None, None, 0, 0, 0)]
    assert rows(spending.monthly_spend(silver)) == [(2024, 1, None, 0, 0)]


def test_small_peer_groups_are_flagged_only_by_ceiling(spark):
    expenses = [
        make_expense(1, str(n), amount, tipoDespesa="TAXI")
        for n, amount in enumerate([10.0] * 11 + [900.0])
    ]
    expenses.append(make_expense(9, "by an unknown member", 50.01, tipoDespesa="TAXI"))
    silver = make_silver(spark, deputados=[make_member(1)], deputado_despesas=expenses)
    columns = ("valor_liquido", "n_grupo", "by_zscore", "by_ceiling")
    assert rows(anomalies.find_guarded_anomalies(silver, min_peers=12), *columns) == [
        (900, 12, True, False)
    ]
    ceiling_anomalies = rows(
        anomalies.find_guarded_anomalies(silver, ceilings={"TAXI": 50}), *columns
    )
    assert ceiling_anomalies == [
        (Decimal("50.01"), None, False, True),
        (900, 12, False, True),
    ]


def test_reports_round_half_up_despite_floating_point_error(spark):
    input_rows = [(1, "a", 0.8125 - 1e-16, 5), (2, "b", 0.8134, 9), (3, "c", 0.99, 4)]
    gold_df = literal_table(
        spark,
        input_rows,
        "id_frente int, nome_frente string, alinhamento_medio double, qtd_votacoes int",
    )
    assert rows(REPORTS["report_most_cohesive"].run(gold_df)) == [
        (1, 1, "a", 0.813, 5),
        (2, 2, "b", 0.813, 9),
    ]


def test_many_near_duplicate_caucuses_without_opponents_produce_no_pairs(spark):
    memberships_df = spark.range(4 * 20_000).selectExpr(
        "id div 4 AS id_frente", "if(id % 4 < 3, id % 4, id) AS id_deputado"
    )
    regular_votes_df = spark.range(3 * 64).selectExpr(
        "string(id div 3) AS id_votacao", "id % 3 AS id_deputado"
    )
    occasional_votes_df = spark.range(3, 4 * 20_000, 8).selectExpr(
        "string(id % 64)", "id"
    )
    votes_df = regular_votes_df.union(occasional_votes_df).selectExpr(
        "*", "'Sim' AS tipo_voto"
    )
    assert (
        rows(
            voting.find_opposed_caucuses(
                Silver(
                    {"frente_membros": memberships_df, "votacao_votos": votes_df}.get
                )
            )
        )
        == []
    )
