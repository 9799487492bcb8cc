"""Running totals and row numbers that avoid shuffling a whole group to one task.

Rows are range-partitioned into blocks by sort order. Each block is aggregated independently, and only
one summary row per block is used to compute the offsets between blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.joins import equi_join, lookup_join
from hemicycle.sources.scratch import materialize


def with_cumulative_counts(
    histogram: DataFrame,
    value_col: str,
    count_col: str,
    block_expr: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the total count for lower values (``below``), equal values (``tied``) and the whole group (``among``).

    ``block_expr`` must be non-decreasing in ``value_col`` and should have bounded cardinality.
    """
    with_blocks = histogram.withColumn("_block", block_expr)
    across_blocks = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = (
        with_blocks.groupBy(*group_cols, "_block")
        .agg(F.sum(count_col).alias("_size"))
        .select(
            *group_cols,
            "_block",
            (F.sum("_size").over(across_blocks) - F.col("_size")).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*group_cols)).alias("among"),
        )
    )
    within_block = Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    tied = F.sum(count_col).over(
        within_block.rangeBetween(Window.currentRow, Window.currentRow)
    )
    local_counts = with_blocks.withColumns(
        {"tied": tied, "below": F.sum(count_col).over(within_block) - tied}
    )
    return (
        equi_join(local_counts, offsets, [*group_cols, "_block"], null_safe=True)
        .withColumn("below", F.col("below") + F.col("_offset"))
        .drop("_block", "_offset")
    )


def renumber_across_blocks(
    df: DataFrame,
    row_number_col: str,
    block_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert ``row_number_col`` from consecutive numbers within each block to 1-based numbers across blocks.

    ``df`` is read twice, so Spark-generated ids must be materialized first.
    """
    across_blocks = Window.partitionBy(*group_cols).orderBy(*block_cols)
    preceding_rows = F.sum("_size").over(across_blocks) - F.col("_size")
    offsets = (
        df.groupBy(*group_cols, *block_cols)
        .agg(F.count("*").alias("_size"), F.min(row_number_col).alias("_first"))
        .select(
            *group_cols,
            *block_cols,
            (preceding_rows - F.col("_first") + 1).alias("_shift"),
        )
    )
    with_offsets = lookup_join(
        df, offsets, [*group_cols, *block_cols], "inner", null_safe=True
    )
    return with_offsets.withColumn(
        row_number_col, F.col(row_number_col) + F.col("_shift")
    ).drop("_shift")


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column], top: int | None = None
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order, optionally keeping only the first ``top`` rows."""
    if top is not None:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return (
            df.orderBy(*order_by).limit(top).select(row_number.alias(output_col), "*")
        )
    range_partitioned = df.orderBy(*order_by).select(
        F.monotonically_increasing_id().alias(output_col),
        F.spark_partition_id().alias("_range"),
        "*",
    )
    return renumber_across_blocks(
        materialize(range_partitioned), output_col, ["_range"]
    ).drop("_range")
