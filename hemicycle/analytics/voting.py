"""Voting cohesion metrics for parties and caucuses.

A group's cohesion in a ballot is the share of its yes/no votes cast for the majority position. It
requires at least two such votes; abstentions and other vote types are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.analytics.caucuses import build_member_sets
from hemicycle.operators.bridges import BridgeAggregation
from hemicycle.operators.joins import fan_out_join, lookup_join, with_group_aggregates
from hemicycle.operators.overlap import (
    find_canonical_set_ids,
    count_colocated_shared_items,
)
from hemicycle.silver.entities import MEMBERSHIPS, VOTES
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize


@dataclass(frozen=True)
class VoteLabels:
    """Source labels for yes and no votes. The no label appears both with and without the accent."""

    yes: tuple[str, ...] = ("Sim",)
    no: tuple[str, ...] = ("Não", "Nao")

    def counts(self) -> Column:
        """Return a predicate that matches yes and no votes."""
        return F.col("tipo_voto").isin(*self.yes, *self.no)

    def marks(self) -> dict[str, Column]:
        """Return the 0/1 indicator columns ``sim`` (yes) and ``nao`` (no)."""
        vote_type = F.col("tipo_voto")
        return {
            "sim": F.when(vote_type.isin(*self.yes), 1).otherwise(0),
            "nao": F.when(vote_type.isin(*self.no), 1).otherwise(0),
        }


def cohesion_score(tally: Column | None = None) -> Column:
    """Compute cohesion from the ``sim`` and ``nao`` fields of ``tally``, or null for fewer than two votes.

    Uses the top-level columns of the same names if ``tally`` is omitted.
    """
    yes, no = (F.col(name) if tally is None else tally[name] for name in ("sim", "nao"))
    return F.when(yes + no >= 2, F.greatest(yes, no) / (yes + no))


def get_yes_no_votes(silver: Silver, labels: VoteLabels = VoteLabels()) -> DataFrame:
    """Return the yes/no votes with ``sim`` and ``nao`` indicator columns."""
    return silver.votes.where(labels.counts()).withColumns(labels.marks())


def _prepare_votes(
    silver: Silver, labels: VoteLabels, *extra_columns: str
) -> DataFrame:
    return silver.for_reuse(
        get_yes_no_votes(silver, labels).select(
            "id_votacao", "id_deputado", "sim", "nao", *extra_columns
        )
    )


def compute_ballot_cohesion(
    silver: Silver, group: str = "sigla_partido", labels: VoteLabels = VoteLabels()
) -> DataFrame:
    """Compute vote counts and cohesion per ballot and ``group``, a vote column such as party or state."""
    return _tally_votes(get_yes_no_votes(silver, labels), group)


def _tally_votes(votes: DataFrame, group: str) -> DataFrame:
    return (
        votes.where(F.isnotnull(group))
        .groupBy("id_votacao", group)
        .agg(
            F.sum("sim").alias("sim"),
            F.sum("nao").alias("nao"),
            F.count("*").alias("total"),
        )
        .where(F.col("total") >= 2)
        .withColumn("alinhamento", cohesion_score())
    )


def _aggregate_caucus_scores(
    silver: Silver,
    votes: DataFrame,
    score_fn: Callable[[Column], Mapping[str, Column]],
    *extra_measures: str,
    sized_by: tuple[DataFrame, DataFrame] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Sum per-ballot scores for each caucus. A vote counts toward every caucus the voter belongs to."""
    measures = ["sim", "nao", *extra_measures]
    memberships = silver.memberships.select("id_frente", "id_deputado")
    aggregation = BridgeAggregation(
        via="id_deputado", occasion="id_votacao", group="id_frente", measures=measures
    )
    return aggregation.totals(
        votes.select("id_votacao", "id_deputado", *measures),
        memberships,
        score_fn,
        sized_by,
        sizes,
    )


def _mean_cohesion(total: str) -> Column:
    """Compute mean cohesion from its sum, clamped to [0.5, 1] to guard against floating-point error."""
    return F.least(
        F.greatest(F.col(total) / F.col("qtd_votacoes"), F.lit(0.5)), F.lit(1.0)
    ).alias(total)


def party_cohesion(silver: Silver, labels: VoteLabels = VoteLabels()) -> DataFrame:
    """Compute each party's mean cohesion across ballots, using the party recorded on the vote."""
    by_party = compute_ballot_cohesion(silver, labels=labels).groupBy("sigla_partido")
    return by_party.agg(
        F.avg("alinhamento").alias("alinhamento_medio"),
        F.count("*").alias("qtd_votacoes"),
    )


def compute_party_loyalty(
    silver: Silver, labels: VoteLabels = VoteLabels()
) -> DataFrame:
    """Compute how often each member voted with the majority of their party peers, per member and party.

    The member's own vote is excluded from the majority to avoid inflating loyalty in small parties.
    Ballots in which the peers were absent or tied are excluded.
    """
    group_keys = ["id_votacao", "sigla_partido"]
    votes = _prepare_votes(silver, labels, "sigla_partido").dropna(subset=group_keys)
    votes = votes.withColumn("choice", F.col("sim") - F.col("nao"))
    peer_majority = F.signum(F.col("margin") - F.col("choice"))
    return (
        with_group_aggregates(votes, group_keys, margin=F.sum("choice"))
        .where(F.isnotnull("id_deputado") & (peer_majority != 0))
        .groupBy("id_deputado", "sigla_partido")
        .agg(
            F.count("*").alias("n_votos"),
            F.count_if(F.col("choice") != peer_majority).alias("n_dissidencias"),
        )
        .withColumn("lealdade", 1 - F.col("n_dissidencias") / F.col("n_votos"))
    )


def caucus_cohesion(
    silver: Silver, labels: VoteLabels = VoteLabels(), sizes: DataFrame | None = None
) -> DataFrame:
    """Compute each caucus's mean cohesion across ballots.

    ``sizes`` optionally provides precomputed counts of yes/no votes and caucuses per member.
    """
    sizing_inputs = silver.for_sizing(VOTES).where(labels.counts()), silver.for_sizing(
        MEMBERSHIPS
    )
    totals = _aggregate_caucus_scores(
        silver,
        get_yes_no_votes(silver, labels),
        lambda tally: {
            "alinhamento_medio": cohesion_score(tally),
            "qtd_votacoes": F.lit(1),
        },
        sized_by=sizing_inputs if silver.cleans_on_the_fly else None,
        sizes=sizes,
    )
    means = totals.select(
        "id_frente", _mean_cohesion("alinhamento_medio"), "qtd_votacoes"
    )
    return means.join(silver.caucus_names, "id_frente", "left")


def compute_weighted_cohesion(
    silver: Silver, labels: VoteLabels = VoteLabels()
) -> DataFrame:
    """Compute party and caucus cohesion weighted by turnout, so ballots with few voters have less influence."""

    def build_scores(tally: Column) -> dict[str, Column]:
        yes, no = tally["sim"], tally["nao"]
        return {
            "qtd_votacoes": F.lit(1),
            "votos": yes + no,
            "majority": F.greatest(yes, no),
        }

    def select_weighted_cohesion(
        totals: DataFrame, group_kind: str, group: str
    ) -> DataFrame:
        group_columns = [
            F.lit(group_kind).alias("group_kind"),
            F.col(group).cast("string").alias("group_id"),
        ]
        majority_share = (F.col("majority") / F.col("votos")).alias(
            "alinhamento_ponderado"
        )
        return totals.select(*group_columns, "qtd_votacoes", "votos", majority_share)

    votes = _prepare_votes(silver, labels, "sigla_partido")
    sums = (
        F.sum(score).alias(name)
        for name, score in build_scores(F.struct("sim", "nao")).items()
    )
    parties = _tally_votes(votes, "sigla_partido").groupBy("sigla_partido").agg(*sums)
    caucuses = _aggregate_caucus_scores(silver, votes, build_scores)
    return select_weighted_cohesion(parties, "partido", "sigla_partido").unionByName(
        select_weighted_cohesion(caucuses, "frente", "id_frente")
    )


def compare_caucus_and_party_cohesion(
    silver: Silver, labels: VoteLabels = VoteLabels()
) -> DataFrame:
    """Compare each caucus's cohesion with that of its voters' parties in the same ballots.

    A caucus that scores above its parties is more cohesive than party affiliation alone explains.
    """

    def build_scores(tally: Column) -> dict[str, Column]:
        has_benchmark = tally["party_votes"] > 0
        return {
            "qtd_votacoes": F.when(has_benchmark, 1),
            "alinhamento_frente": F.when(has_benchmark, cohesion_score(tally)),
            "alinhamento_partidos": F.try_divide(
                tally["party_cohesion"], tally["party_votes"]
            ),
        }

    join_keys = ["id_votacao", "sigla_partido"]
    votes = _prepare_votes(silver, labels, "sigla_partido")
    party_scores = _tally_votes(votes, "sigla_partido").select(
        *join_keys,
        F.col("alinhamento").alias("party_cohesion"),
        F.lit(1).alias("party_votes"),
    )
    enriched_votes = materialize(
        lookup_join(votes, party_scores, join_keys).drop("sigla_partido")
    )
    totals = _aggregate_caucus_scores(
        silver, enriched_votes, build_scores, "party_cohesion", "party_votes"
    ).where("qtd_votacoes > 0")
    means = map(_mean_cohesion, ("alinhamento_frente", "alinhamento_partidos"))
    return totals.select("id_frente", "qtd_votacoes", *means)


def find_opposed_caucuses(
    silver: Silver, min_ballots: int = 5, labels: VoteLabels = VoteLabels()
) -> DataFrame:
    """Find caucus pairs that share members but disagree in most ballots where both take a position.

    Caucuses with identical voting records cannot oppose each other and have the same opponents, so only distinct
    records whose caucuses share a member are compared. Shared members are counted only for opposed pairs.
    """
    memberships = materialize(build_member_sets(silver))
    positions, voting_records = _build_voting_records(
        memberships, _prepare_votes(silver, labels), min_ballots
    )
    memberships = materialize(
        lookup_join(memberships, voting_records, "set_id", "inner")
    )
    record_members = materialize(
        memberships.select(F.col("record").alias("set_id"), "item", "words").distinct()
    )
    candidate_pairs = count_colocated_shared_items(
        record_members, positions.select("set_id", F.col("word").alias("place"))
    )

    ballot_count = F.col("qtd_votacoes")
    opposed_count = F.col("qtd_opostas")
    opposed_pairs = materialize(
        _compare_voting_records(candidate_pairs, positions).where(
            (ballot_count >= min_ballots) & (2 * opposed_count > ballot_count)
        )
    )
    members = record_members.drop("words")
    shared_members = fan_out_join(opposed_pairs, members, "set_id")
    shared_members = lookup_join(
        shared_members, members.toDF("rival", "item"), ["rival", "item"], "left_semi"
    )
    for id_column in ("set_id", "rival"):
        caucus_members = memberships.select(
            "record", "item", F.col("set_id").alias(id_column)
        )
        shared_members = materialize(
            shared_members.withColumnRenamed(id_column, "record")
        )
        shared_members = fan_out_join(
            shared_members, caucus_members, ["record", "item"]
        ).drop("record")
    ordered_ids = [
        F.least("set_id", "rival").alias("id_frente_a"),
        F.greatest("set_id", "rival").alias("id_frente_b"),
    ]
    shared_counts = shared_members.groupBy(
        *ordered_ids, ballot_count, opposed_count
    ).agg(F.count("*").alias("n_comuns"))
    return shared_counts.select(
        "id_frente_a", "id_frente_b", "n_comuns", ballot_count, opposed_count
    )


def _build_voting_records(
    seats: DataFrame, votes: DataFrame, min_ballots: int
) -> tuple[DataFrame, DataFrame]:
    """Return the position bitmasks of the canonical caucuses and a mapping from caucus to ``record``.

    ``record`` is the ID of a representative caucus with identical positions. The mapping only includes
    caucuses that took a position in at least ``min_ballots`` ballots. Caucuses that differ only in
    members who never vote are deduplicated before tallying.
    """
    voters = votes.select(F.col("id_deputado").alias("item")).distinct()
    seats = materialize(lookup_join(seats, voters, "item", "left_semi"))
    canonical_ids = materialize(find_canonical_set_ids(seats))
    positions = _encode_positions_as_bitmasks(
        votes,
        materialize(
            lookup_join(
                seats, canonical_ids.where("set_id = first"), "set_id", "left_semi"
            )
        ),
    )

    record_sizes = positions.groupBy("set_id").agg(
        F.count("*").alias("words"), F.sum(F.bit_count("took_side")).alias("taken")
    )
    bitmask_sets = positions.select(
        "set_id", F.struct("word", "took_side", "said_yes").alias("item")
    )
    voting_records = find_canonical_set_ids(bitmask_sets).join(
        record_sizes.where(F.col("taken") >= min_ballots), "set_id"
    )
    voting_records = voting_records.drop("taken").toDF("first", "record", "words")
    return positions, lookup_join(canonical_ids, voting_records, "first", "inner").drop(
        "first"
    )


def _compare_voting_records(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Count the ballots in which both caucuses of a pair took a position, and those in which they disagreed.

    Compares 64 ballots at a time, driving the join from the shorter of the two voting records.
    """
    a = F.col("set_id_a")
    b = F.col("set_id_b")
    a_is_shorter = F.col("words_a") <= F.col("words_b")
    pairs = pairs.select(
        F.when(a_is_shorter, a).otherwise(b).alias("set_id"),
        F.when(a_is_shorter, b).otherwise(a).alias("rival"),
    )
    rival_positions = positions.toDF(
        "rival", "word", "rival_took_side", "rival_said_yes"
    )
    paired_bitmasks = lookup_join(
        fan_out_join(materialize(pairs), positions, "set_id"),
        rival_positions,
        ["rival", "word"],
        "inner",
    )
    common_mask = F.col("took_side").bitwiseAND(F.col("rival_took_side"))
    opposed_mask = common_mask.bitwiseAND(
        F.col("said_yes").bitwiseXOR(F.col("rival_said_yes"))
    )
    return paired_bitmasks.groupBy(*pairs.columns).agg(
        F.sum(F.bit_count(common_mask)).alias("qtd_votacoes"),
        F.sum(F.bit_count(opposed_mask)).alias("qtd_opostas"),
    )


def _encode_positions_as_bitmasks(votes: DataFrame, seats: DataFrame) -> DataFrame:
    """Build ``took_side`` and ``said_yes`` bitmasks per caucus (``set_id``) and block of 64 ballots (``word``)."""
    ballots = votes.select("id_votacao").distinct().orderBy("id_votacao")
    ballot_indexes = materialize(
        ballots.withColumn("slot", F.monotonically_increasing_id())
    )
    votes = lookup_join(
        votes, ballot_indexes, "id_votacao", "inner", null_safe=True
    ).withColumnRenamed("id_deputado", "item")
    aggregation = BridgeAggregation(
        via="item", occasion="slot", group="set_id", measures=["sim", "nao"]
    )
    yes = F.col("sim")
    no = F.col("nao")
    bit = F.expr("shiftleft(1L, int(slot & 63))")
    return materialize(
        aggregation.listed(votes.drop("id_votacao"), seats)
        .where(yes != no)
        .groupBy("set_id", F.shiftright("slot", 6).alias("word"))
        .agg(
            F.bit_or(bit).alias("took_side"),
            F.bit_or(F.when(yes > no, bit).otherwise(0)).alias("said_yes"),
        )
    )
