"""Entry points for the models. Each reads a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.learning import disallowance, habits, positions
from hemicycle.silver.entities import EXPENSES, TERM_YEARS
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize, new_scratch_folder


def member_ideal_points(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate a one-dimensional ideal point for each member with at least five yes/no votes."""
    return positions.estimate_ideal_points(Silver.over_raw(spark, data_dir), seed=seed)


def voting_blocs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster members into four voting blocs, without using party affiliation."""
    return positions.cluster_voting_blocs(Silver.over_raw(spark, data_dir), seed=seed)


def disallowance_risk(
    spark: SparkSession,
    data_dir: str,
    year: int = TERM_YEARS[-1],
    model_path: str | None = None,
) -> DataFrame:
    """Score one year's claims with a model trained on earlier years, and save the model to ``model_path``."""
    expenses_df = materialize(
        Silver.over_raw(spark, data_dir).expenses.select(
            *EXPENSES.key, "ano", *disallowance.INPUT_COLUMNS
        )
    )
    model = disallowance.fit(expenses_df.where(F.col("ano") < year))
    model.save(model_path or new_scratch_folder(spark, "model"))
    scored_df = disallowance.score(model, expenses_df.where(F.col("ano") == year))
    return scored_df.select(
        *EXPENSES.key, disallowance.was_disallowed().alias("glosada"), "risk"
    )


def expense_pattern_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all claims that aren't z-score outliers by how far they deviate from the member's spending pattern."""
    return habits.rank_unusual_claims(Silver.over_raw(spark, data_dir))
