"""Member engagement and participation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.analytics import anomalies
from hemicycle.analytics.voting import VoteLabels
from hemicycle.functions.money import TOTAL_TYPE, money_sum
from hemicycle.functions.times import utc_date
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.reshape import union_by_name
from hemicycle.operators.scores import with_blended_score
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize

_ACTIVITY_COLUMNS = ("n_presencas", "n_votos")
_SCORE_COLUMN_ALIASES = {
    "first_scaled": "presencas_norm",
    "second_scaled": "votos_norm",
    "score": "engajamento",
    "mean_rank": "percentil",
    "percent_rank": "percentil_rank",
}


def _count_rows_by_key(
    key: list[str], *counted: DataFrame, **tables: DataFrame
) -> DataFrame:
    """Count each table's rows per key in a single shuffle, naming each count column after its keyword argument.

    ``counted`` DataFrames are already aggregated by ``key``; their count columns are included in the result.
    """
    tagged_dfs = (
        df.select(*key, F.lit(True).alias(name)) for name, df in tables.items()
    )
    passthrough_aggs = (
        F.sum(name).alias(name)
        for counts in counted
        for name in counts.drop(*key).columns
    )
    return (
        union_by_name([*tagged_dfs, *counted])
        .groupBy(*key)
        .agg(*(F.count(name).alias(name) for name in tables), *passthrough_aggs)
    )


def _count_votes(silver: Silver, *extra_aggs: Column) -> tuple[DataFrame, Column]:
    """Return per-member ballot counts (``n_votou``) with any ``extra_aggs``, and the number of ballots with a vote."""
    # Grouping sets produce a row per member and a row per ballot in a single scan of the votes.
    grouped_votes = silver.votes.groupingSets(
        [["id_deputado"], ["id_votacao"]], "id_deputado", "id_votacao"
    )
    counts = materialize(
        grouped_votes.agg(F.count("id_votacao").alias("n_votou"), *extra_aggs)
    )
    return (
        counts.where(F.isnotnull("id_deputado")).drop("id_votacao"),
        counts.agg(F.count("id_votacao")).scalar(),
    )


def materialize_member_activity(
    silver: Silver, labels: VoteLabels = VoteLabels()
) -> DataFrame:
    """Materialize the per-member counts shared by several analyses, scanning each table once.

    Every member in the members table gets a row with their labels. IDs found only in other tables, including null,
    also get a row, with a null ``is_listed``. ``n_sim_nao`` counts yes and no votes. ``roll_calls`` is the
    number of ballots with individual votes and is the same in every row.
    """
    vote_count = F.count("*").alias("n_votos")
    yes_no_count = F.count_if(labels.counts()).alias("n_sim_nao")
    member_vote_counts, roll_call_count = _count_votes(silver, vote_count, yes_no_count)
    counts = _count_rows_by_key(
        ["id_deputado"],
        member_vote_counts,
        n_frentes=silver.memberships,
        n_presencas=silver.attendance,
        n_despesas=silver.expenses,
    )
    activity = silver.member_labels.withColumn("is_listed", F.lit(True)).join(
        counts, "id_deputado", "full"
    )
    return materialize(
        activity.fillna(0, counts.drop("id_deputado").columns).withColumn(
            "roll_calls", roll_call_count
        )
    )


def score(silver: Silver, activity: DataFrame | None = None) -> DataFrame:
    """Score each member as the mean of their attendance and vote counts scaled to [0, 1], with two percentile ranks.

    Pass ``activity`` from :func:`materialize_member_activity` to reuse its counts.
    """
    if activity is None:
        counts = _count_rows_by_key(
            ["id_deputado"], n_presencas=silver.attendance, n_votos=silver.votes
        )
        members = materialize(
            silver.member_labels.join(counts, "id_deputado", "left").fillna(
                0, _ACTIVITY_COLUMNS
            )
        )
    else:
        members = activity.where("is_listed").select(
            *silver.member_labels.columns, *_ACTIVITY_COLUMNS
        )
    scored = with_blended_score(members, *_ACTIVITY_COLUMNS)
    return scored.select(*members.columns, *_SCORE_COLUMN_ALIASES).withColumnsRenamed(
        _SCORE_COLUMN_ALIASES
    )


def compute_quarterly_engagement(silver: Silver) -> DataFrame:
    """Compute every member's engagement score and percentile for each quarter in which any member was active."""
    dated_attendance = lookup_join(
        silver.attendance.select("id_evento", "id_deputado"),
        silver.events.select("id_evento", "data_hora_inicio"),
        "id_evento",
        "inner",
    )
    key = ["id_deputado", "trimestre"]
    members = silver.members.select("id_deputado")
    counts = _count_rows_by_key(
        key,
        n_presencas=dated_attendance.withColumn(
            "trimestre", F.trunc(utc_date("data_hora_inicio"), "quarter")
        ),
        n_votos=silver.votes.withColumn(
            "trimestre", F.trunc(utc_date("data_registro_voto"), "quarter")
        ),
    )
    counts = materialize(counts.join(members, "id_deputado", "left_semi"))
    # collect_set is safe here: there are at most four distinct values per year.
    quarters = counts.agg(F.collect_set("trimestre")).scalar()
    activity = (
        members.withColumn("trimestre", quarters)
        .withColumn("trimestre", F.explode("trimestre"))
        .join(counts, key, "left")
        .fillna(0, _ACTIVITY_COLUMNS)
    )
    scored = with_blended_score(
        materialize(activity), *_ACTIVITY_COLUMNS, within=["trimestre"]
    )
    return scored.withColumnsRenamed(_SCORE_COLUMN_ALIASES).select(
        *key, *_ACTIVITY_COLUMNS, "engajamento", "percentil"
    )


def absenteeism(silver: Silver, activity: DataFrame | None = None) -> DataFrame:
    """Compute the share of ballots each member missed. Any recorded vote counts as present.

    The denominator of ``taxa_ausencia`` is the number of ballots with individual votes. That of
    ``taxa_ausencia_geral`` is the number of all listed ballots, most of which are not roll calls.
    Pass ``activity`` from :func:`materialize_member_activity` to reuse its vote counts.
    """
    if activity is None:
        member_vote_counts, roll_call_count = _count_votes(silver)
        members = silver.member_labels.join(
            member_vote_counts, "id_deputado", "left"
        ).fillna(0, ["n_votou"])
        members = members.withColumn("roll_calls", roll_call_count)
    else:
        members = activity.where("is_listed").select(
            *silver.member_labels.columns, "n_votou", "roll_calls"
        )
    ballot_count = silver.ballots.agg(F.count("id_votacao")).scalar()
    missed_count = F.col("roll_calls") - F.col("n_votou")
    absence_columns = {
        "n_ausencias": missed_count,
        "taxa_ausencia": F.try_divide(missed_count, "roll_calls"),
        "taxa_ausencia_geral": F.try_divide(
            F.col("listed") - F.col("n_votou"), "listed"
        ),
    }
    return (
        members.withColumn("listed", ballot_count)
        .withColumns(absence_columns)
        .drop("roll_calls", "listed")
    )


def build_scorecard(silver: Silver) -> DataFrame:
    """Build one row per non-null member ID summarizing caucuses, attendance, votes, spending and expense anomalies."""
    amounts = anomalies.prepare_expense_amounts(silver)
    tables_to_count = {
        "n_frentes": silver.memberships,
        "n_presencas": silver.attendance,
        "n_votos": silver.votes,
        "n_anomalias": anomalies.find_zscore_outlier_keys(silver, amounts),
    }
    spending = amounts.groupBy("id_deputado").agg(
        F.count("*").alias("n_despesas"),
        money_sum("valor_liquido").alias("valor_total"),
    )
    members = silver.member_labels.where(F.isnotnull("id_deputado"))
    return (
        members.join(
            _count_rows_by_key(["id_deputado"], **tables_to_count),
            "id_deputado",
            "left",
        )
        .join(spending, "id_deputado", "left")
        .fillna(0, [*tables_to_count, "n_despesas"])
        .withColumn("valor_total", F.coalesce("valor_total", F.lit(0).cast(TOTAL_TYPE)))
        .select(
            *members.columns,
            "n_frentes",
            *_ACTIVITY_COLUMNS,
            "n_despesas",
            "valor_total",
            "n_anomalias",
        )
    )
