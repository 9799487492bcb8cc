"""Per-group z-scores and outlier detection.

Group statistics are aggregated and joined back, because a window would sort the largest group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.columns import as_column
from hemicycle.operators.joins import LookupTable, lookup_join
from hemicycle.operators.reshape import union_by_name
from hemicycle.sources.scratch import materialize

# Prevents floating-point rounding error from flagging a score that equals the threshold.
_ROUNDING_TOLERANCE = 1e-12


def group_moments(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``size``, min (``least``), max (``greatest``), ``mean`` and sample stddev (``deviation``).

    ``deviation`` is null if all values are equal. Rows with a null group key or value are ignored.
    """
    numeric_value = F.col(value_col).cast("double")
    return (
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("size"),
            F.min(numeric_value).alias("least"),
            F.max(numeric_value).alias("greatest"),
            (F.sum(value_col).cast("double") / F.count("*")).alias("mean"),
            F.when(
                F.min(numeric_value) < F.max(numeric_value),
                F.stddev_samp(numeric_value),
            ).alias("deviation"),
        )
    )


def compute_tightest_bounds(
    moments: DataFrame, key_col: str, threshold: float
) -> DataFrame:
    """Compute bounds per ``key_col`` such that every outlier in its groups is below ``low`` or above ``high``.

    A bound is null if no group has an outlier on that side. Rows within the bounds can be filtered
    out before their group is known.
    """
    margin = threshold * F.col("deviation")
    low = F.col("mean") - margin
    high = F.col("mean") + margin
    return moments.groupBy(key_col).agg(
        F.max(F.when(F.col("least") < low, low)).alias("low"),
        F.min(F.when(F.col("greatest") > high, high)).alias("high"),
    )


def zscore(
    value: Column | str, mean: Column | str = "mean", stddev: Column | str = "deviation"
) -> Column:
    """Return the signed z-score, or null if the standard deviation is null or zero."""
    return F.try_divide(as_column(value).cast("double") - as_column(mean), stddev)


def exceeds_threshold(score: Column | str, threshold: float) -> Column:
    """Return true if the absolute score is strictly above the threshold; false for null scores."""
    return F.coalesce(F.abs(score) > threshold + _ROUNDING_TOLERANCE, F.lit(False))


def with_zscores(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Add group statistics and a ``zscore`` column, preserving all rows. The statistics include the row itself.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same groups and values as ``measured_on``.
    """
    stats_source = df if measured_on is None else measured_on
    moments = LookupTable(
        stats_source, group_moments(stats_source, group_cols, value_col), group_cols
    )
    return moments.join(df).withColumn("zscore", zscore(value_col))


def find_outliers_iteratively(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    threshold: float,
    max_passes: int,
) -> DataFrame:
    """Return the outliers removed by iterative z-score filtering, with the ``pass_no`` and ``zscore`` at removal.

    The input is materialized once and never rewritten. A group's inliers form an interval of values, so
    each pass only narrows that interval for the groups that still have an outlier.
    """
    df = materialize(
        df.dropna(subset=[*group_cols, value_col]).withColumn(
            "_number", F.col(value_col).cast("double")
        )
    )
    numeric_value = F.col("_number")
    margin = (threshold + _ROUNDING_TOLERANCE) * F.col("deviation")
    bounds = {
        "low": F.greatest("least", F.col("mean") - margin),
        "high": F.least("greatest", F.col("mean") + margin),
    }

    def is_within(band: Column) -> Column:
        return numeric_value.between(band["low"], band["high"])

    inliers, bands_by_pass = df, []
    for pass_no in range(1, max_passes + 1):
        narrowed_bands = materialize(
            group_moments(inliers, group_cols, "_number")
            .withColumns(bounds)
            .where("low > least OR high < greatest")
            .select(
                *group_cols,
                F.struct(
                    F.lit(pass_no).alias("pass_no"), *bounds, "mean", "deviation"
                ).alias("_band"),
            )
        )
        bands_by_pass.append(narrowed_bands)
        if pass_no == max_passes or narrowed_bands.isEmpty():
            break
        inliers = lookup_join(df, narrowed_bands, group_cols, "inner").where(
            is_within(F.col("_band"))
        )

    bands = (
        union_by_name(bands_by_pass)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("_band")).alias("_bands"))
    )
    return (
        lookup_join(df, bands, group_cols, "inner")
        .where(~is_within(F.element_at("_bands", -1)))
        .withColumn("_band", F.filter("_bands", lambda band: ~is_within(band))[0])
        .withColumns(
            {
                "pass_no": F.col("_band.pass_no"),
                "zscore": zscore(numeric_value, "_band.mean", "_band.deviation"),
            }
        )
        .drop("_number", "_bands", "_band")
    )
