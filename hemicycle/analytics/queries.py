"""Convenience wrappers that run each analysis with default parameters on a directory of raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hemicycle.analytics import (
    anomalies,
    caucuses,
    engagement,
    events,
    spending,
    suppliers,
    voting,
)
from hemicycle.functions.times import utc_midnight
from hemicycle.silver.layer import Silver

# Default reference date for calendar queries, fixed so that results are reproducible.
DEFAULT_AS_OF = utc_midnight(2026, 7, 1)


def membership_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every caucus membership with the member's current party and state and the caucus's name."""
    return caucuses.atlas(Silver.over_raw(spark, data_dir))


def concentration_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each caucus's party concentration as a Herfindahl index."""
    return caucuses.party_concentration(Silver.over_raw(spark, data_dir))


def top_members_by_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 members by caucus count."""
    return caucuses.busiest_members(Silver.over_raw(spark, data_dir))


def caucus_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each caucus's membership by party and state."""
    return caucuses.compute_composition(Silver.over_raw(spark, data_dir))


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute membership overlap for each pair of caucuses with a member in common."""
    return caucuses.compute_overlap(Silver.over_raw(spark, data_dir))


def caucus_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster caucuses with strongly overlapping membership into families."""
    return caucuses.cluster_caucus_families(Silver.over_raw(spark, data_dir))


def attendance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's attendance rate across all events."""
    return events.attendance_rate(Silver.over_raw(spark, data_dir))


def attendance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's attendance rate per event type."""
    return events.compute_attendance_by_type(Silver.over_raw(spark, data_dir))


def weekly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per ISO week."""
    return events.weekly_density(Silver.over_raw(spark, data_dir))


def upcoming_events(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return events that start after ``as_of``; pass ``None`` to use the current time."""
    return events.upcoming(Silver.over_raw(spark, data_dir), as_of)


def ballot_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's voting cohesion per ballot."""
    return voting.compute_ballot_cohesion(Silver.over_raw(spark, data_dir))


def party_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's mean cohesion."""
    return voting.party_cohesion(Silver.over_raw(spark, data_dir))


def party_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each member votes with the rest of their party."""
    return voting.compute_party_loyalty(Silver.over_raw(spark, data_dir))


def caucus_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each caucus's mean cohesion."""
    return voting.caucus_cohesion(Silver.over_raw(spark, data_dir))


def weighted_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout-weighted cohesion for parties and caucuses."""
    return voting.compute_weighted_cohesion(Silver.over_raw(spark, data_dir))


def caucus_vs_party_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each caucus's cohesion with that of its members' parties."""
    return voting.compare_caucus_and_party_cohesion(Silver.over_raw(spark, data_dir))


def opposed_caucuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find caucuses that share members but usually vote against each other."""
    return voting.find_opposed_caucuses(Silver.over_raw(spark, data_dir))


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by month and current party."""
    return spending.monthly_spend(Silver.over_raw(spark, data_dir))


def top_n_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest expenses in each category."""
    return spending.largest_per_category(Silver.over_raw(spark, data_dir))


def repeated_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts that were claimed more than once."""
    return spending.find_duplicate_receipts(Silver.over_raw(spark, data_dir))


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 suppliers by total amount received."""
    return suppliers.ranking(Silver.over_raw(spark, data_dir))


def supplier_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier concentration of each member's spending."""
    return suppliers.compute_supplier_concentration(Silver.over_raw(spark, data_dir))


def approx_supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct members who pay each supplier."""
    return suppliers.estimate_supplier_reach(Silver.over_raw(spark, data_dir))


def supplier_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve tax IDs to supplier entities and compute the total each supplier received."""
    return suppliers.resolve_supplier_identities(Silver.over_raw(spark, data_dir))


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses more than three standard deviations from the mean for their category and state."""
    return anomalies.by_zscore(Silver.over_raw(spark, data_dir))


def guarded_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score outliers in sufficiently large peer groups, and expenses above their category's ceiling."""
    return anomalies.find_guarded_anomalies(Silver.over_raw(spark, data_dir))


def clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expense outliers by iterative sigma clipping."""
    return anomalies.find_sigma_clipped_anomalies(Silver.over_raw(spark, data_dir))


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of expense amounts per category and state."""
    return anomalies.estimate_expense_quantiles(Silver.over_raw(spark, data_dir))


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's engagement score and percentiles from attendance and votes."""
    return engagement.score(Silver.over_raw(spark, data_dir))


def engagement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's engagement score per quarter."""
    return engagement.compute_quarterly_engagement(Silver.over_raw(spark, data_dir))


def absenteeism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ballots each member missed."""
    return engagement.absenteeism(Silver.over_raw(spark, data_dir))


def member_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per member summarizing caucuses, attendance, votes, spending and anomalies."""
    return engagement.build_scorecard(Silver.over_raw(spark, data_dir))
