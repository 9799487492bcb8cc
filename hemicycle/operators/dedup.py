"""Deduplicate to one row per key. Null key values are treated as equal.

Both operators reduce each input partition before the shuffle, so even a heavily skewed key
sends only one row per partition to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .where("_age = 1")
        .drop("_age")
    )


def deduplicate_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key when there is no ordering column. The choice is deterministic across task retries."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    min_rows = df.groupBy(*keys).agg(F.min(F.struct(*value_cols)).alias("_row"))
    return min_rows.select(*keys, "_row.*").select(*df.columns)
