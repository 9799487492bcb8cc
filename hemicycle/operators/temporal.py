"""SCD Type 2 versions with half-open validity intervals, and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.columns import any_null
from hemicycle.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_period_index,
)
from hemicycle.operators.joins import find_hot_keys, salt_hot_keys, with_hot_flag
from hemicycle.operators.reshape import union_by_name

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def build_scd2_versions(
    observations: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
    at: str,
) -> DataFrame:
    """Build a Type 2 slowly changing dimension from observations that are unique per key and timestamp.

    A new version starts at a key's first observation and whenever ``tracked_cols`` change. Versions
    have ``valid_from``, an exclusive ``valid_to`` and ``is_current``.

    Changes are detected per key and hour, and only each hour's first and last change are reconciled
    across hours. This spreads a key with a very long history across many tasks.
    """
    state = F.struct(*tracked_cols)
    hour = F.col("_hour")
    hour_window = Window.partitionBy(*key_cols, hour).orderBy("valid_from")
    candidates = (
        observations.select(
            *key_cols,
            *tracked_cols,
            F.col(at).alias("valid_from"),
            epoch_period_index(at, SECONDS_PER_HOUR).alias("_hour"),
        )
        .withColumn("_before", F.lag(state).over(hour_window))
        .where(~state.eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(hour_window))
    )

    # Resolve the hour boundaries: whether the first row is a real change, and the last row's valid_to.
    is_boundary = any_null(["_before", "valid_to"])
    cross_hour_window = Window.partitionBy(*key_cols, "_lane")
    previous_state = F.coalesce(
        "_before", F.lag(state).over(cross_hour_window.orderBy("valid_from"))
    )
    next_valid_from = F.min(
        F.when(F.col("_opens"), F.col("valid_from")).otherwise(F.col("valid_to"))
    ).over(
        cross_hour_window.orderBy(F.desc("valid_from")).rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        candidates.withColumn("_lane", F.when(~is_boundary, hour))
        .withColumn("_opens", ~state.eqNullSafe(previous_state))
        .withColumn("valid_to", F.coalesce("valid_to", next_valid_from))
        .where("_opens")
        .select(
            *key_cols,
            *tracked_cols,
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def get_versions_as_of(
    versions: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the versions valid at each of a small number of timestamps, with the timestamp in ``as_of``."""
    as_of = F.col("as_of")
    exploded = versions.select(
        F.explode(F.array(*map(F.lit, timestamps))).alias("as_of"), "*"
    )
    return exploded.where(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (as_of < F.col("valid_to")))
    )


def as_of_join(
    facts: DataFrame, states: DataFrame, key_col: str, at: str, since: str
) -> DataFrame:
    """Join each fact to the latest state for its key that started at or before the fact's timestamp.

    ``states`` has one row per key and ``since``. Facts with a null key, a null timestamp or no prior state
    get nulls. Both sides are unioned and forward-filled rather than joined, so the work is linear even
    for a key with many facts and states. Hot keys are partitioned by day, and hot days are salted.
    """
    state = F.struct(*(name for name in states.columns if name != key_col))
    changes = states.dropna(subset=[key_col, since]).select(
        key_col, F.col(since).alias("_at"), state.alias("_state")
    )
    tagged_facts = facts.withColumns({"_at": F.col(at), "_is_fact": F.lit(True)})
    partition_cols = [key_col]
    if (
        hot_keys := find_hot_keys(union_by_name([tagged_facts, changes]), [key_col])
    ) is not None:
        day = F.when(F.col("_day"), epoch_period_index("_at", SECONDS_PER_DAY))
        tagged_facts, changes = (
            with_hot_flag(df, hot_keys, "_day").withColumn("_day", day)
            for df in (tagged_facts, changes)
        )
        changes = union_by_name(
            [
                changes,
                _get_start_of_day_states(
                    union_by_name([tagged_facts, changes]), key_col
                ),
            ]
        )
        tagged_facts, changes, partition_cols = salt_hot_keys(
            tagged_facts, changes, [key_col, "_day"]
        )

    timeline_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_first("_at"), F.asc_nulls_first("_is_fact")
    )
    return (
        union_by_name([tagged_facts, changes])
        .withColumn(
            "_state",
            F.last("_state", ignorenulls=True).over(
                timeline_window.rowsBetween(*_PRECEDING_ROWS)
            ),
        )
        .where("_is_fact")
        .select(*facts.columns, "_state.*")
    )


def _get_start_of_day_states(timeline: DataFrame, key_col: str) -> DataFrame:
    """For each key and day with facts, return the last state carried forward from earlier days."""
    prior_days_window = (
        Window.partitionBy(key_col).orderBy("_day").rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        timeline.where(F.isnotnull("_day"))
        .groupBy(key_col, "_day")
        .agg(
            F.max_by("_state", F.when(F.isnotnull("_state"), F.col("_at"))).alias(
                "_evening"
            ),
            F.max("_is_fact").alias("_has_facts"),
        )
        .withColumn(
            "_state", F.last("_evening", ignorenulls=True).over(prior_days_window)
        )
        .where(F.col("_has_facts") & F.isnotnull("_state"))
        .select(key_col, "_day", "_state")
    )
