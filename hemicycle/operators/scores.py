"""Shares, concentration and rank-based scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join, with_group_aggregates
from hemicycle.operators.ordering import with_cumulative_counts

_COUNT_DECIMAL_TYPE = "decimal(18,0)"
# Scores are ranked in log-scale blocks, which keeps the block count under 3,000 however large the counts are.
_BLOCKS_PER_LOG_UNIT = 32


def herfindahl(size: Column) -> Column:
    """Aggregate sizes into the Herfindahl-Hirschman index (HHI), the sum of their squared shares."""
    size = size.cast("double")
    return F.try_divide(F.sum(size * size), F.sum(size) * F.sum(size))


def with_blended_score(
    df: DataFrame, first_col: str, second_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Min-max scale two count columns to [0, 1], average them and rank the result.

    Adds ``first_scaled`` and ``second_scaled`` (0 for a constant column), their mean ``score``,
    ``mean_rank`` (the rank averaged over ties, divided by the row count) and ``percent_rank``
    (the fraction of other rows with a lower score).

    Results are computed per distinct pair of counts and joined back. Scores are compared as integer
    numerators over a common denominator, so mathematically equal scores tie exactly.
    """
    distinct_pairs = with_group_aggregates(
        df.groupBy(*within, first_col, second_col).agg(F.count("*").alias("_rows")),
        within,
        _first_low=F.min(first_col),
        _first_span=F.greatest(F.max(first_col) - F.min(first_col), F.lit(1)),
        _second_low=F.min(second_col),
        _second_span=F.greatest(F.max(second_col) - F.min(second_col), F.lit(1)),
    )
    first_offset = F.col(first_col) - F.col("_first_low")
    first_span = F.col("_first_span")
    second_offset = F.col(second_col) - F.col("_second_low")
    second_span = F.col("_second_span")
    numerator = _exact_product(first_offset, second_span) + _exact_product(
        second_offset, first_span
    )
    block = F.floor(F.log1p("_points") * _BLOCKS_PER_LOG_UNIT)
    ranked = with_cumulative_counts(
        distinct_pairs.withColumn("_points", numerator),
        "_points",
        "_rows",
        block,
        within,
    )
    lower_count = F.col("below")
    tie_count = F.col("tied")
    total_count = F.col("among")
    scores = ranked.select(
        *within,
        first_col,
        second_col,
        (first_offset / first_span).alias("first_scaled"),
        (second_offset / second_span).alias("second_scaled"),
        (F.col("_points").cast("double") / (2.0 * first_span * second_span)).alias(
            "score"
        ),
        ((lower_count + (tie_count + 1) / 2) / total_count).alias("mean_rank"),
        (lower_count / F.greatest(total_count - 1, F.lit(1))).alias("percent_rank"),
    )
    return lookup_join(df, scores, [*within, first_col, second_col])


def _exact_product(left: Column, right: Column) -> Column:
    return left.cast(_COUNT_DECIMAL_TYPE) * right.cast(_COUNT_DECIMAL_TYPE)
