"""Entry points for the history jobs. Each reads a directory of raw tables and writes only to scratch storage.

Raw tables contain the records of every ingestion run. The incremental jobs replay them as two batches:
an initial load of the rows ingested before ``cutoff``, and an incremental load of the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.money import money_sum
from hemicycle.functions.times import is_before, time_text, utc_midnight
from hemicycle.history import loads, members, votes
from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.joins import equi_join
from hemicycle.operators.temporal import get_versions_as_of
from hemicycle.plans.star import EXPENSE_FACT, reload_expense_year, write_star_table
from hemicycle.silver.conform import conform, conform_raw_rows
from hemicycle.silver.entities import EXPENSES, MEMBERS, VOTES
from hemicycle.silver.layer import Silver
from hemicycle.sources.committed import AppendTable, KeyedTable
from hemicycle.sources.scratch import materialize, new_scratch_folder
from hemicycle.sources.tables import literal_table, read_raw
from hemicycle.sources.warehouse import GOLD, Warehouse


def _split_at_cutoff(
    raw_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = is_before(time_text("_audit.ingest_ts"), cutoff)
    return raw_df.where(is_before_cutoff), raw_df.where(~is_before_cutoff)


def _load_affiliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        members.build_affiliation_history(
            members.observations(read_raw(spark, data_dir, MEMBERS.name))
        )
    )


def upsert_by_hash(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc_midnight(2025, 1, 1)
) -> DataFrame:
    """Upsert the incremental expenses into the initial load and return each row with its merge action."""
    table = KeyedTable(spark, new_scratch_folder(spark, "expenses"), EXPENSES.key)
    initial_df, incremental_df = _split_at_cutoff(
        read_raw(spark, data_dir, EXPENSES.name), cutoff
    )
    loads.merge_by_hash(table, conform(initial_df, EXPENSES).drop("seq"))
    actions_df = loads.merge_by_hash(
        table, conform(incremental_df, EXPENSES).drop("seq")
    )
    merged_df = table.read().select(
        *EXPENSES.key, "ano", "mes", "valor_liquido", "valor_glosa"
    )
    return equi_join(
        merged_df, actions_df, EXPENSES.key, "left", null_safe=True
    ).fillna({"action": "kept"})


def reload_year(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    cutoff: datetime = utc_midnight(2025, 7, 1),
) -> DataFrame:
    """Write the expense fact table as of the cutoff, reprocess one year from all raw rows, and return monthly totals."""
    warehouse = Warehouse.scratch(spark)
    initial_df, _ = _split_at_cutoff(read_raw(spark, data_dir, EXPENSES.name), cutoff)
    write_star_table(
        warehouse, Silver(lambda _: conform(initial_df, EXPENSES)), EXPENSE_FACT
    )
    reload_expense_year(warehouse, Silver.over_raw(spark, data_dir), year)
    fact_df = warehouse.read(GOLD, EXPENSE_FACT)
    return fact_df.groupBy("ano", "mes").agg(
        F.count("*").alias("linhas"), money_sum("valor_liquido").alias("total")
    )


def fact_vote_changes(
    spark: SparkSession, data_dir: str, since: datetime = utc_midnight(2026, 6, 1)
) -> DataFrame:
    """Return the votes inserted or updated since the given timestamp."""
    return votes.get_changes_since(read_raw(spark, data_dir, VOTES.name), since)


def scd2_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc_midnight(2025, 1, 1)
) -> DataFrame:
    """Build the SCD Type 2 member dimension from the initial load, then merge in the incremental load."""
    history = members.MemberHistory(spark, new_scratch_folder(spark, "members"))
    for batch_df in _split_at_cutoff(read_raw(spark, data_dir, MEMBERS.name), cutoff):
        history.merge(batch_df)
    return history.read()


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = (
        utc_midnight(2024, 5, 10),
        utc_midnight(2026, 6, 1),
    ),
) -> DataFrame:
    """Return point-in-time snapshots of the member dimension from its version history."""
    return get_versions_as_of(
        _load_affiliation_history(spark, data_dir), instants
    ).drop("valid_to")


def party_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who switched parties, by year, previous party and new party."""
    return members.count_party_switches(_load_affiliation_history(spark, data_dir))


def temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote to the member's party and state at the time of the vote."""
    return members.join_votes_to_affiliations(
        Silver.over_raw(spark, data_dir), _load_affiliation_history(spark, data_dir)
    )


def spend_by_party_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly spending by the member's party as of the document date with spending by current party."""
    return members.compare_historical_and_current_spend(
        Silver.over_raw(spark, data_dir), _load_affiliation_history(spark, data_dir)
    )
