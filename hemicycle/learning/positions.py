"""Estimate members' ideal points and voting blocs using only their yes/no votes.

Both models alternate between a per-ballot and a per-member aggregation over the materialized votes.
No member or ballot matrix is ever built, and each iteration is materialized before the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.analytics.voting import VoteLabels, get_yes_no_votes
from hemicycle.operators.joins import lookup_join, with_group_aggregates
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import drop_materialized, materialize

_QUANTIZATION_SCALE = 2**12
# Ridge penalty that keeps a ballot with few or like-minded voters from getting a steep slope.
_SLOPE_PENALTY = 0.5
# Magnitude of the seeded noise that breaks the symmetry of an evenly split chamber.
_NOISE = 0.02


def _quantize(value: Column) -> Column:
    """Round to a binary fraction, which makes sums exact and results independent of how rows are partitioned."""
    return F.rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _encode_vote_choices(
    silver: Silver, min_votes: int, labels: VoteLabels
) -> DataFrame:
    """Encode each vote as ``choice`` (1 for yes, -1 for no), keeping only members with at least ``min_votes`` votes."""
    choice = (F.col("sim") - F.col("nao")).cast("double").alias("choice")
    votes_df = materialize(
        get_yes_no_votes(silver, labels)
        .select("id_votacao", "id_deputado", choice)
        .dropna()
    )
    eligible_members_df = (
        votes_df.groupBy("id_deputado").count().where(F.col("count") >= min_votes)
    )
    return materialize(
        lookup_join(votes_df, eligible_members_df, "id_deputado", "left_semi")
    )


def _aggregate_by_member(
    choices_df: DataFrame, ballots_df: DataFrame, agg_expr: Column
) -> DataFrame:
    votes_df = lookup_join(choices_df, ballots_df, "id_votacao", "inner")
    return materialize(
        votes_df.groupBy("id_deputado").agg(F.count("*").alias("n_votos"), agg_expr)
    )


def _fit_axis(choices_df: DataFrame, num_iterations: int, seed: int) -> DataFrame:
    choice = F.col("choice")
    intercept = F.col("lean")
    point = F.col("ideal_point")
    slope = F.col("slope")
    # Initialize from agreement with the majority, which gives the axis the same orientation in every committee.
    noise = _NOISE * F.xxhash64(F.lit(seed), "id_deputado") / 2.0**63
    ballot_means_df = choices_df.groupBy("id_votacao").agg(
        _quantize(F.avg(choice)).alias("lean")
    )
    points_df = _aggregate_by_member(
        choices_df,
        ballot_means_df,
        _quantize(F.avg((choice - intercept) * intercept) + noise).alias("ideal_point"),
    )

    sum_squared_deviations = F.sum(point * point) - F.sum(point) * F.avg(point)
    fitted_slope = (F.sum(point * choice) - F.sum(point) * F.avg(choice)) / (
        sum_squared_deviations + _SLOPE_PENALTY
    )
    coefficient_exprs = [
        _quantize(fitted_slope).alias("slope"),
        _quantize(F.avg(choice) - fitted_slope * F.avg(point)).alias("lean"),
    ]
    centered_choice = choice - intercept
    norm_product = F.sqrt(
        F.sum(slope * slope) * F.sum(centered_choice * centered_choice)
    )
    correlation = _quantize(
        F.coalesce(
            F.try_divide(F.sum(slope * centered_choice), norm_product), F.lit(0.0)
        )
    )
    for _ in range(num_iterations):
        coefficients_df = (
            lookup_join(choices_df, points_df.drop("n_votos"), "id_deputado", "inner")
            .groupBy("id_votacao")
            .agg(*coefficient_exprs)
        )
        updated_points_df = _aggregate_by_member(
            choices_df, coefficients_df, correlation.alias("ideal_point")
        )
        drop_materialized(points_df)
        points_df = updated_points_df
    return points_df


def estimate_ideal_points(
    silver: Silver,
    min_votes: int = 5,
    num_iterations: int = 3,
    seed: int = 0,
    labels: VoteLabels = VoteLabels(),
) -> DataFrame:
    """Estimate each member's ideal point from -1 to 1, positive for those who usually vote with the majority.

    Each iteration fits a linear regression per ballot that predicts a vote from the voter's ideal point,
    then updates each member's ideal point to the correlation of their votes with the fitted slopes.
    """
    return _fit_axis(
        _encode_vote_choices(silver, min_votes, labels), num_iterations, seed
    )


def cluster_voting_blocs(
    silver: Silver,
    num_blocs: int = 4,
    min_votes: int = 5,
    num_iterations: int = 2,
    seed: int = 0,
    labels: VoteLabels = VoteLabels(),
) -> DataFrame:
    """Cluster members into ``num_blocs`` voting blocs, using k-means over the ballots each member voted in.

    Blocs are initialized as quantile bins of the ideal points, and are numbered from 0 along that axis.
    """
    choices_df = _encode_vote_choices(silver, min_votes, labels)
    choice = F.col("choice")
    # Quantized ideal points have at most 8,193 distinct values, which bounds the state of this exact percentile.
    quantiles = F.percentile(
        "ideal_point", [i / num_blocs for i in range(1, num_blocs + 1)]
    )
    initial_bloc = F.size(
        F.filter("borders", lambda boundary: boundary < F.col("ideal_point"))
    )
    assignments_df = with_group_aggregates(
        _fit_axis(choices_df, num_iterations, seed), [], borders=quantiles
    ).withColumn("bloc", initial_bloc)

    def compute_centroid(bloc: int) -> Column:
        """Return a bloc's mean choice, adding the chamber's mean as one extra vote in case none of its members voted."""
        bloc_choice = F.when(F.col("bloc") == bloc, choice)
        return _quantize(
            (F.coalesce(F.sum(bloc_choice), F.lit(0.0)) + F.avg(choice))
            / (F.count(bloc_choice) + 1)
        )

    deviations = [choice - F.col("positions")[bloc] for bloc in range(num_blocs)]
    squared_distances = F.array(
        *(F.sum(deviation * deviation) for deviation in deviations)
    )
    nearest_bloc = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")
    for _ in range(num_iterations):
        votes_df = lookup_join(
            choices_df,
            assignments_df.select("id_deputado", "bloc"),
            "id_deputado",
            "inner",
        )
        centroids_df = votes_df.groupBy("id_votacao").agg(
            F.array(*map(compute_centroid, range(num_blocs))).alias("positions")
        )
        assignments_df = _aggregate_by_member(
            choices_df, centroids_df, nearest_bloc.alias("bloc")
        )
    return assignments_df.select("id_deputado", "n_votos", "bloc")
