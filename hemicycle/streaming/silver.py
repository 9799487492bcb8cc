"""Incrementally update silver tables and the member history from streams of raw records."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.columns import quoted
from hemicycle.history.members import MemberHistory
from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.joins import find_hot_keys, split_hot_and_cold
from hemicycle.operators.rules import (
    ViolationPolicy,
    Rule,
    RuleViolationError,
    violation_counts,
    is_quarantined,
    passes_rules,
    filter_valid_rows,
    filter_quarantined_rows,
)
from hemicycle.operators.sizes import rows_per_task, get_shuffle_partitions
from hemicycle.quality.expense_rules import HAS_MEMBER, NOT_NEGATIVE, build_term_rule
from hemicycle.silver.conform import conform_raw_rows
from hemicycle.silver.entities import EXPENSES, VOTES, Entity
from hemicycle.sources.committed import KeyedTable
from hemicycle.sources.tables import literal_table
from hemicycle.streaming.job import UpsertJob


class RawToSilver(UpsertJob):
    """Clean an entity's raw records, apply data quality rules, and upsert the valid rows by key.

    Besides ``table``, the job maintains ``breaches`` (violation counts per batch) and ``quarantine``. Violating
    a rule with the ``FAIL`` policy stops the stream before the batch has written anything.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity: Entity,
        rules: Sequence[Rule] = (),
    ):
        super().__init__(spark, folder)
        self.entity = entity
        self.rules = rules
        self.table = KeyedTable(spark, f"{folder}/{entity.name}", entity.key)
        self.breaches = KeyedTable(spark, f"{folder}/breaches", ["batch"])
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["seq"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_raw_rows(stream_df, self.entity)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_group = F.pmod(
            F.hash(*self.table.key),
            F.lit(get_shuffle_partitions(batch_df.sparkSession)),
        )
        bucket_stats = self._census(batch_df, key_group)
        counts = {
            "batch": batch_id,
            **{name: sum(row[name] for row in bucket_stats) for name in self._counters},
        }
        violated_rules = [rule for rule in self.rules if counts[rule.name]]
        if fatal_rule_names := [
            rule.name for rule in violated_rules if rule.policy is ViolationPolicy.FAIL
        ]:
            raise RuleViolationError(
                f"batch {batch_id} of {self.entity.name} breaks {', '.join(fatal_rule_names)}"
            )
        counts_schema = ", ".join(f"{quoted(name)} bigint" for name in counts)
        self.breaches.merge(
            literal_table(self.spark, [list(counts.values())], counts_schema), batch_id
        )

        quarantined_df = deduplicate_latest(
            filter_quarantined_rows(batch_df, violated_rules), self.quarantine.key
        )
        self.quarantine.upsert(
            quarantined_df,
            batch_id,
            counted=_count_rows_by_bucket(bucket_stats, "quarantine_bucket"),
        )

        valid_df = filter_valid_rows(batch_df, violated_rules)
        updates_df = self._thinned(
            valid_df,
            key_group.isin(
                [group for row in bucket_stats for group in row.crowded_groups]
            ),
        )
        bucket_counts = (
            _count_rows_by_bucket(bucket_stats, "table_bucket")
            if updates_df is valid_df
            else None
        )
        self.table.merge(updates_df, batch_id, order="seq", counted=bucket_counts)

    @property
    def _counters(self) -> list[str]:
        return ["rows_in", *(rule.name for rule in self.rules)]

    def _census(self, batch_df: DataFrame, key_group: Column) -> list[Row]:
        """Count rows and rule violations in one pass, grouped by target bucket in the silver or quarantine table.

        All versions of a key share a bucket and a ``key_group``, so hot keys can only occur in ``crowded_groups``.
        """
        bucket_columns = {
            "table_bucket": F.when(
                passes_rules(self.rules), self.table.bucket_of(batch_df)
            ),
            "quarantine_bucket": F.when(
                is_quarantined(self.rules), self.quarantine.bucket_of(batch_df)
            ),
        }
        grouped = batch_df.groupBy(
            *(bucket.alias(name) for name, bucket in bucket_columns.items()),
            key_group.alias("key_group"),
        )
        is_oversized = F.isnotnull("table_bucket") & (
            F.col("rows_in") > rows_per_task(batch_df.sparkSession)
        )
        oversized_groups = F.collect_set(
            F.when(is_oversized, F.col("key_group"))
        ).alias("crowded_groups")
        sums = (F.sum(quoted(name)).alias(name) for name in self._counters)
        return (
            grouped.agg(*violation_counts(self.rules))
            .groupBy(*bucket_columns)
            .agg(oversized_groups, *sums)
            .collect()
        )

    def _thinned(self, df: DataFrame, may_be_hot: Column) -> DataFrame:
        """Keep only the latest row of hot keys, which are too large for one task. The merge deduplicates the rest."""
        hot_keys = find_hot_keys(df.where(may_be_hot), self.table.key)
        if hot_keys is None:
            return df
        hot_df, cold_df = split_hot_and_cold(df, hot_keys)
        return cold_df.unionByName(deduplicate_latest(hot_df, self.table.key))

    def result(self) -> DataFrame:
        return self.table.read()


def _count_rows_by_bucket(bucket_stats: Sequence[Row], bucket_column: str) -> Counter:
    counts = Counter()
    for row in bucket_stats:
        if row[bucket_column] is not None:
            counts[row[bucket_column]] += row.rows_in
    return counts


def expenses_to_silver(
    spark: SparkSession,
    folder: str,
    outside_term: ViolationPolicy = ViolationPolicy.QUARANTINE,
    years: Sequence[int] | None = None,
) -> RawToSilver:
    """Build the expenses job, which counts negative amounts and drops rows without a member.

    Rows outside ``years`` follow the ``outside_term`` policy and are quarantined by default.
    """
    rules = [
        NOT_NEGATIVE,
        HAS_MEMBER.under(ViolationPolicy.DROP),
        build_term_rule(years).under(outside_term),
    ]
    return RawToSilver(spark, folder, EXPENSES, rules)


def votes_to_silver(spark: SparkSession, folder: str) -> RawToSilver:
    """Build the votes job, which counts and drops rows without a member."""
    return RawToSilver(spark, folder, VOTES, [HAS_MEMBER.under(ViolationPolicy.DROP)])


class MembersToHistory(UpsertJob):
    """Merge raw member rows into the SCD Type 2 member dimension, correcting history for late-arriving rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = MemberHistory(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.history.read()
