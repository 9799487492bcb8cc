"""Tests for model quality: explaining votes, predicting held-out audit outcomes and detecting injected anomalies."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hemicycle.analytics import anomalies
from hemicycle.crosscheck import build_standalone_sql
from hemicycle.learning import disallowance, habits, positions, queries
from hemicycle.silver.entities import EXPENSES
from hemicycle.silver.layer import Silver
from tests.support import rows, run_duckdb, settings, make_silver
from tests.traffic import collect_stage_metrics

REGULAR_VOTER_VOTES_SQL = build_standalone_sql(
    """SELECT id_votacao, id_deputado, is_yes::INTEGER AS yes, 1 - yes AS no FROM counted_votes
    QUALIFY count(id_deputado) OVER (PARTITION BY id_deputado) >= 5"""
)


def join_votes_with_model(model_df, data_dir: str) -> pd.DataFrame:
    """Join yes/no votes to the per-member model output, asserting that it covers exactly the regular voters."""
    votes = run_duckdb(data_dir, REGULAR_VOTER_VOTES_SQL).to_pandas()
    members = model_df.toPandas()
    assert (
        dict(zip(members.id_deputado, members.n_votos))
        == votes.id_deputado.value_counts().to_dict()
    )
    return votes.merge(members, validate="many_to_one")


def count_dissenting_votes(votes: pd.DataFrame, *group_columns: str) -> int:
    return (
        votes.groupby(["id_votacao", *group_columns])[["yes", "no"]]
        .sum()
        .min(axis=1)
        .sum()
    )


def count_best_threshold_errors(votes: pd.DataFrame) -> int:
    by_ballot = (
        votes.groupby(["id_votacao", "ideal_point"])[["yes", "no"]]
        .sum()
        .groupby("id_votacao")
    )
    below = by_ballot.cumsum()
    above = by_ballot.transform("sum") - below
    return (
        np.minimum(below.yes + above.no, below.no + above.yes)
        .groupby("id_votacao")
        .min()
        .sum()
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_ideal_points_and_voting_blocs_explain_most_dissent(spark, data_root, size):
    data_dir = f"{data_root}/{size}"
    votes_with_points = join_votes_with_model(
        queries.member_ideal_points(spark, data_dir), data_dir
    )
    assert votes_with_points.ideal_point.between(-1, 1).all()
    assert count_best_threshold_errors(
        votes_with_points
    ) <= 0.45 * count_dissenting_votes(votes_with_points)

    votes_with_blocs = join_votes_with_model(
        queries.voting_blocs(spark, data_dir), data_dir
    )
    assert set(votes_with_blocs.bloc) == {0, 1, 2, 3}
    assert count_dissenting_votes(
        votes_with_blocs, "bloc"
    ) <= 0.45 * count_dissenting_votes(votes_with_blocs)


def test_ideal_points_generalize_to_held_out_ballots(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    train_df = Silver.over_raw(spark, data_dir).votes.where(
        "NOT id_votacao RLIKE '[012]$'"
    )
    ideal_points = positions.estimate_ideal_points(
        Silver(lambda _: train_df)
    ).toPandas()
    votes = (
        run_duckdb(data_dir, REGULAR_VOTER_VOTES_SQL).to_pandas().merge(ideal_points)
    )
    held_out = votes[votes.id_votacao.str.contains("[012]$")]
    assert count_best_threshold_errors(held_out) <= 0.6 * count_dissenting_votes(
        held_out
    )


def test_ideal_points_separate_blocs_in_evenly_split_chamber(spark):
    votes = [
        {
            "_parent_id": str(ballot_id),
            "deputado_": {"id": member_id},
            "tipoVoto": ("Sim", "Não")[(member_id + ballot_id) % 2],
        }
        for ballot_id in range(6)
        for member_id in range(10)
    ]
    ideal_points = [
        point
        for _, _, point in rows(
            positions.estimate_ideal_points(make_silver(spark, votacao_votos=votes))
        )
    ]
    assert all(a * b < -0.5 for a, b in zip(ideal_points[::2], ideal_points[1::2]))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_disallowance_risk_meets_auc_and_calibration_targets_on_held_out_year(
    spark, data_root, size
):
    scored = queries.disallowance_risk(spark, f"{data_root}/{size}").toPandas()
    assert scored.risk.between(0, 1).all()
    labeled = scored.dropna(subset="glosada").astype({"glosada": bool})
    n_disallowed = labeled.glosada.sum()
    n_allowed = (~labeled.glosada).sum()
    concordant_pairs = (
        labeled.risk.rank()[labeled.glosada].sum()
        - n_disallowed * (n_disallowed + 1) / 2
    )
    roc_auc = concordant_pairs / (n_disallowed * n_allowed)
    assert roc_auc >= 0.72
    assert abs(labeled.risk.mean() - labeled.glosada.mean()) <= 0.02


def test_disallowance_risk_defaults_to_one_half_without_history(spark):
    expenses_df = make_silver(spark, deputado_despesas=[{"_parent_id": 1}]).expenses
    assert rows(
        disallowance.score(disallowance.fit(expenses_df), expenses_df), "risk"
    ) == [(pytest.approx(0.5),)]


def test_behavioral_anomalies_rank_first_despite_normal_zscore(spark, at_any_size):
    rng = Random(7)

    def make_claim(member_id: int, document_code: str, **overrides) -> dict:
        amount = rng.uniform(25, 50) if member_id % 2 else rng.uniform(450, 900)
        member_defaults = {"valorLiquido": amount, "cnpjCpfFornecedor": str(member_id)}
        shared_defaults = {
            "ano": 2025,
            "mes": 3,
            "dataDocumento": "2025-03-12",
            "tipoDespesa": "TAXI",
        }
        return {
            "_parent_id": member_id,
            "codDocumento": document_code,
            **member_defaults,
            **shared_defaults,
            **overrides,
        }

    anomalous_claims = [
        make_claim(1, "amount", valorLiquido=800.0),
        make_claim(2, "supplier", cnpjCpfFornecedor="3"),
        make_claim(3, "category", tipoDespesa="BOAT"),
        make_claim(4, "timing", dataDocumento="2024-08-04"),
    ]
    normal_claims = [
        make_claim(member_id, str(n)) for member_id in range(1, 7) for n in range(40)
    ]
    silver = make_silver(
        spark,
        deputados=[{"id": member_id, "siglaUf": "AA"} for member_id in range(1, 7)],
        deputado_despesas=[
            *normal_claims,
            *anomalous_claims,
            make_claim(5, "blatant", valorLiquido=5000.0),
            {"valorLiquido": 1.0},
        ],
    )
    ranked_df = habits.rank_unusual_claims(silver, top=None)
    assert rows(anomalies.by_zscore(silver), "cod_documento") == [("blatant",)]
    assert rows(ranked_df, "posicao") == [
        (index + 1,) for index in range(len(normal_claims) + len(anomalous_claims))
    ]
    top_ranked = rows(
        ranked_df.where(F.col("posicao") <= len(anomalous_claims)),
        "cod_documento",
        "main_trait",
    )
    assert top_ranked == sorted(
        (claim["codDocumento"],) * 2 for claim in anomalous_claims
    )


def make_random_expenses(spark, claim_counts: list[int]) -> Silver:
    """Build a silver layer in which member ``i`` has ``claim_counts[i]`` random expense claims."""
    rng = Random(3)
    claims = [
        {
            "_parent_id": member_id,
            "codDocumento": str(n) if n else None,
            "tipoDespesa": rng.choice(["TAXI", "Táxi.", "BOAT", None]),
            "valorLiquido": rng.lognormvariate(4, 1),
            "cnpjCpfFornecedor": rng.choice([None, *map(str, range(9))]),
            "dataDocumento": f"2025-0{rng.randint(1, 4)}-1{rng.randint(0, 9)}",
            "ano": 2025,
            "mes": 3,
        }
        for member_id, count in enumerate(claim_counts)
        for n in range(count)
    ]
    members = [
        {"id": member_id, "siglaUf": "AA"} for member_id in range(len(claim_counts))
    ]
    return make_silver(spark, deputados=members, deputado_despesas=claims)


def test_claims_are_not_shuffled_once_per_feature(spark):
    silver = make_random_expenses(spark, [20] * 200)
    stages = collect_stage_metrics(
        spark, lambda: habits.rank_unusual_claims(silver).collect()
    )
    assert sum(stage.rows_sent for stage in stages) < 5 * 20 * 200


def test_scores_are_unchanged_when_skewed_member_exceeds_rows_per_task(spark):
    silver = make_random_expenses(spark, [300, 40, 40, 1])
    columns = ("posicao", *EXPENSES.key, "score", "main_trait")
    expected = rows(habits.rank_unusual_claims(silver), *columns)
    with settings(spark, {"spark.hemicycle.rowsPerTask": "100"}):
        assert rows(habits.rank_unusual_claims(silver), *columns) == expected
