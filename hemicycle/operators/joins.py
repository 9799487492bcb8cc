"""Skew-resistant equi-joins based on key salting.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which is
not the case for a deduplicated or aggregated side. These joins therefore salt hot keys explicitly. A hot key's
rows are split into salt buckets on each side, and every pair of buckets (a tile) is joined independently.
Salts are derived from a row hash, so a retried task assigns every row to the same bucket.

Hot keys are held in a materialized DataFrame of any size: the key columns and the salt bucket count for each side.
If there are no hot keys, ``None`` is used instead and the join is not salted.

Detecting hot keys requires a scan of the data. Callers with precomputed counts can skip it by passing ``sizes``:
the key columns followed by the row count per key, or by one row count per side for a many-to-many join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.columns import row_hash
from hemicycle.operators.sizes import (
    fits_broadcast,
    rows_per_task,
    get_shuffle_partitions,
)
from hemicycle.sources.scratch import materialize, materialize_if_nonempty

_LEFT_SLICE, _RIGHT_SLICE = _TILE = ("_left_slice", "_right_slice")
_LEFT_ROWS = "_left_rows"
_RIGHT_ROWS = "_right_rows"


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner or left-sided join on identically named columns. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {key: f"_other_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class LookupTable:
    """A dimension table with one or a few rows per key, prepared for joins with skewed facts or any subset of them.

    If the dimension's measured size is small enough, Spark broadcasts it and the facts are not shuffled.
    Otherwise, fact rows are counted per key once and the hot keys, including null, are salted.
    """

    def __init__(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        on: str | Sequence[str],
        sizes: DataFrame | None = None,
    ):
        self.keys = _normalize_join_keys(on)
        self.dimension = (
            dimension if fits_broadcast(dimension) else materialize(dimension)
        )
        self.hot = (
            None
            if fits_broadcast(self.dimension)
            else find_hot_keys(facts, self.keys, sizes)
        )

    def join(
        self, facts: DataFrame, how: str = "left", null_safe: bool = False
    ) -> DataFrame:
        """Join the facts to the dimension table."""
        return equi_join(
            *_salt_both_sides(facts, self.dimension, self.keys, self.hot),
            how,
            null_safe,
        ).drop(*_TILE)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a single join using a :class:`LookupTable`. Prune both sides to the required columns first."""
    return LookupTable(facts, dimension, on, sizes).join(facts, how, null_safe)


def salt_hot_keys(
    facts: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the fact rows of each hot key and replicate the matching ``right`` rows for every salt bucket.

    Returns both sides and the join keys, extended with any salt columns.
    """
    return _salt_both_sides(facts, right, keys, find_hot_keys(facts, keys))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame | None:
    """Return the keys, including null, whose row count exceeds the per-task limit."""
    row_count = F.col(_LEFT_ROWS)
    max_rows = rows_per_task(df.sparkSession)
    if sizes is None:
        sizes = df.groupBy(*keys).count()
    hot_keys = sizes.toDF(*keys, _LEFT_ROWS).where(row_count > max_rows)
    return _filter_salted_keys(
        hot_keys.select(
            *keys,
            F.ceil(row_count / max_rows).alias(_LEFT_SLICE),
            F.lit(1).alias(_RIGHT_SLICE),
        )
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner many-to-many join, salting keys to keep the output roughly balanced across tasks."""
    return tiled_join(left, right, on, find_fan_out_keys(left, right, on))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Run a :func:`fan_out_join` with hot keys precomputed by :func:`find_fan_out_keys`."""
    left, right, keys = _salt_both_sides(
        left, right, _normalize_join_keys(on), hot_keys
    )
    if hot_keys is not None:
        # A fixed partition count stops AQE from coalescing partitions with small input but large join output.
        left, right = (
            df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
            for df in (left, right)
        )
    return left.join(right, keys).drop(*_TILE)


def find_fan_out_keys(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame | None:
    """Return the keys whose many-to-many join output exceeds the per-task row limit."""
    keys = _normalize_join_keys(on)
    max_rows = rows_per_task(left.sparkSession)
    if sizes is None:
        tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
            right.select(*keys, F.lit(False))
        )
        sizes = tagged_keys.groupBy(*keys).agg(
            F.count_if("_is_left"), F.count_if(~F.col("_is_left"))
        )
    sizes = sizes.toDF(*keys, _LEFT_ROWS, _RIGHT_ROWS).dropna(subset=keys)
    # An unmatched key produces no output, but its rows would still all be shuffled to one task.
    n_left, n_right = (F.greatest(name, F.lit(1)) for name in (_LEFT_ROWS, _RIGHT_ROWS))

    def get_salt_count(n_rows: Column, n_other_rows: Column) -> Column:
        return F.ceil(
            n_rows
            / F.greatest(F.lit(isqrt(max_rows)), F.floor(max_rows / n_other_rows))
        )

    salt_counts = get_salt_count(n_left, n_right).alias(_LEFT_SLICE), get_salt_count(
        n_right, n_left
    ).alias(_RIGHT_SLICE)
    return _filter_salted_keys(sizes.select(*keys, *salt_counts))


def get_hottest_key(hot_keys: DataFrame) -> tuple:
    """Return the values of the hot key with the most salt bucket pairs."""
    return (
        hot_keys.orderBy(-F.col(_LEFT_SLICE) * F.col(_RIGHT_SLICE), *hot_keys.columns)
        .drop(*_TILE)
        .first()
    )


def with_hot_flag(df: DataFrame, hot_keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a hot key."""
    return (
        _with_salt_counts(df, hot_keys)
        .withColumn(flag_col, F.isnotnull(_LEFT_SLICE))
        .select(*df.columns, flag_col)
    )


def split_hot_and_cold(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into the rows with hot keys and the remaining rows."""
    flagged_df = with_hot_flag(df, hot_keys, "_is_hot")
    return flagged_df.where("_is_hot").drop("_is_hot"), flagged_df.where(
        "NOT _is_hot"
    ).drop("_is_hot")


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group or global aggregates to each row without shuffling an entire group to one task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if group_cols:
        return lookup_join(
            df,
            df.groupBy(*group_cols).agg(*agg_exprs),
            group_cols,
            "inner",
            null_safe=True,
        )
    global_aggs = df.agg(F.struct(*agg_exprs)).scalar()
    return (
        df.withColumn("_totals", global_aggs).select("*", "_totals.*").drop("_totals")
    )


def map_distinct_values(
    df: DataFrame, output_col: str, func: Callable[[str], Column], input_col: str
) -> DataFrame:
    """Add a column by evaluating an expensive function once per distinct value of a low-cardinality column."""
    lookup_df = df.select(input_col).distinct().withColumn(output_col, func(input_col))
    return lookup_join(df, materialize(lookup_df), input_col, null_safe=True)


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _filter_salted_keys(sizes: DataFrame) -> DataFrame | None:
    return materialize_if_nonempty(sizes.where(F.greatest(*_TILE) > 1))


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Left-join the hot keys' salt counts to ``df``, salting this join too if they are too large to broadcast."""
    keys = hot_keys.drop(*_TILE).columns
    spark = df.sparkSession
    if fits_broadcast(hot_keys):
        return equi_join(df, hot_keys, keys, "left", null_safe=True)
    n_salts = min(get_shuffle_partitions(spark), rows_per_task(spark))
    df = df.withColumn("_salt", F.pmod(row_hash(df), F.lit(n_salts)).cast("int"))
    hot_keys = hot_keys.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return equi_join(df, hot_keys, [*keys, "_salt"], "left", null_safe=True).drop(
        "_salt"
    )


def _salt_both_sides(
    left: DataFrame, right: DataFrame, keys: list[str], hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign each row to one salt bucket on its own side and replicate it for every bucket on the other side."""

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            _with_salt_counts(df, hot_keys)
            .fillna(1, _TILE)
            .withColumn(salt_col, F.pmod(row_hash(df), F.col(salt_col)))
            .withColumn(
                other_salt_col,
                F.explode(
                    F.sequence(F.lit(0), F.col(other_salt_col).cast("bigint") - 1)
                ),
            )
        )

    if hot_keys is None:
        return left, right, keys
    return (
        add_salt(left, _LEFT_SLICE, _RIGHT_SLICE),
        add_salt(right, _RIGHT_SLICE, _LEFT_SLICE),
        [*keys, *_TILE],
    )
