"""Membership, party diversity and overlap of cross-party caucuses."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.components import connected_components
from hemicycle.operators.joins import LookupTable, lookup_join, with_group_aggregates
from hemicycle.operators.overlap import (
    SimilarityThresholds,
    count_shared_items,
    build_similarity_edges,
)
from hemicycle.operators.scores import herfindahl
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize

STRONG_OVERLAP = SimilarityThresholds(min_jaccard=Fraction(3, 10), min_shared=2)


def atlas(silver: Silver, sizes: DataFrame | None = None) -> DataFrame:
    """Enrich each membership with the member's current name, party and state, and the caucus's name and term.

    Rows with an unmatched member or caucus are kept, with nulls. ``sizes`` optionally provides precomputed
    caucus counts per member.
    """
    memberships = silver.memberships.select("id_frente", "id_deputado")
    caucus_lookup = LookupTable(
        memberships,
        silver.caucuses.select("id_frente", "nome_frente", "id_legislatura"),
        "id_frente",
    )
    return caucus_lookup.join(
        lookup_join(memberships, silver.member_labels, "id_deputado", sizes=sizes)
    )


def party_concentration(silver: Silver, seats: DataFrame | None = None) -> DataFrame:
    """Compute each caucus's Herfindahl index over its members' current parties (low is diverse, 1 is a single party).

    A null party counts as one party in the index but is excluded from ``n_partidos``. A null state counts
    as one state in ``n_ufs``. A materialized :func:`atlas` result can be passed as ``seats``.
    """
    if seats is None:
        seats = lookup_join(
            silver.memberships.select("id_frente", "id_deputado"),
            silver.member_labels.drop("nome"),
            "id_deputado",
        )
    seat_counts = seats.groupingSets(
        [["id_frente", "sigla_partido"], ["id_frente", "sigla_uf"]],
        "id_frente",
        "sigla_partido",
        "sigla_uf",
    ).agg(F.count("*").alias("seats"), (F.grouping("sigla_uf") == 1).alias("is_party"))
    party_seats = F.when(F.col("is_party"), F.col("seats"))
    caucus_metrics = seat_counts.groupBy("id_frente").agg(
        F.sum(party_seats).alias("n_membros"),
        F.count("sigla_partido").alias("n_partidos"),
        F.count_if(~F.col("is_party")).alias("n_ufs"),
        herfindahl(party_seats).alias("hhi"),
    )
    return caucus_metrics.join(silver.caucus_names, "id_frente", "left").select(
        "id_frente", "nome_frente", "n_membros", "n_partidos", "n_ufs", "hhi"
    )


def busiest_members(
    silver: Silver, top: int = 20, activity: DataFrame | None = None
) -> DataFrame:
    """Return the ``top`` members by caucus count, excluding those with null labels. Ties are broken by lowest ID.

    Pass ``activity`` from :func:`~hemicycle.analytics.engagement.materialize_member_activity` to reuse its counts.
    """
    if activity is None:
        counts = silver.memberships.groupBy("id_deputado").agg(
            F.count("*").alias("n_frentes")
        )
        member_counts = silver.member_labels.dropna().join(counts, "id_deputado")
    else:
        member_counts = (
            activity.where(F.col("n_frentes") > 0)
            .select(*silver.member_labels.columns, "n_frentes")
            .dropna()
        )
    return member_counts.orderBy(F.desc("n_frentes"), "id_deputado").limit(top)


def compute_composition(silver: Silver) -> DataFrame:
    """Compute each caucus's seat counts and shares by the party and state recorded on the membership."""
    seat_counts = silver.memberships.groupBy(
        "id_frente", "sigla_partido", "sigla_uf"
    ).agg(F.count("*").alias("n_membros"))
    party_totals = seat_counts.groupBy("id_frente", "sigla_partido").agg(
        F.sum("n_membros").alias("party_seats")
    )
    party_totals = with_group_aggregates(
        party_totals, ["id_frente"], caucus_seats=F.sum("party_seats")
    )
    return lookup_join(
        seat_counts,
        party_totals,
        ["id_frente", "sigla_partido"],
        "inner",
        null_safe=True,
    ).select(
        *seat_counts.columns,
        (F.col("n_membros") / F.col("caucus_seats")).alias("share_frente"),
        (F.col("n_membros") / F.col("party_seats")).alias("share_partido"),
    )


def build_member_sets(silver: Silver) -> DataFrame:
    """Return memberships with non-null IDs as the ``(set_id, item)`` rows :mod:`hemicycle.operators.overlap` expects."""
    return (
        silver.memberships.select("id_frente", "id_deputado")
        .toDF("set_id", "item")
        .dropna()
    )


def compute_overlap(silver: Silver) -> DataFrame:
    """Compute the sizes, shared member count and Jaccard index for each pair of caucuses with a member in common."""
    pairs = count_shared_items(
        materialize(
            with_group_aggregates(
                build_member_sets(silver), ["set_id"], size=F.count("*")
            )
        )
    )
    return pairs.selectExpr(
        "set_id_a AS id_frente_a",
        "set_id_b AS id_frente_b",
        "size_a AS n_a",
        "size_b AS n_b",
        "shared AS n_comuns",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def cluster_caucus_families(
    silver: Silver, thresholds: SimilarityThresholds = STRONG_OVERLAP
) -> DataFrame:
    """Cluster caucuses into families, the connected components of the overlap graph, labeled by lowest caucus ID."""
    member_sets = materialize(build_member_sets(silver))
    components = connected_components(
        build_similarity_edges(member_sets, thresholds)
    ).toDF("id_frente", "id_familia")
    assignments = materialize(
        silver.memberships.select("id_frente")
        .distinct()
        .join(components, "id_frente", "left")
        .withColumn("id_familia", F.coalesce("id_familia", "id_frente"))
    )
    family_members = lookup_join(
        member_sets.toDF("id_frente", "id_deputado"), assignments, "id_frente"
    ).select("id_familia", "id_deputado")
    family_sizes = (
        assignments.unionByName(family_members.distinct(), allowMissingColumns=True)
        .groupBy("id_familia")
        .agg(
            F.count("id_frente").alias("n_frentes"),
            F.count("id_deputado").alias("n_deputados"),
        )
    )
    return lookup_join(assignments, family_sizes, "id_familia").select(
        "id_frente", "id_familia", "n_frentes", "n_deputados"
    )
