"""Entry points that run the silver jobs on a directory of raw tables. Any writes go to scratch storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators.dedup import deduplicate_any
from hemicycle.silver import entities
from hemicycle.silver.conform import rename_raw_columns
from hemicycle.silver.layer import build_silver, write_silver_table
from hemicycle.sources.tables import read_raw
from hemicycle.sources.warehouse import Warehouse


def _write_scratch_silver(
    spark: SparkSession, data_dir: str, entity: entities.Entity, zone: str = "UTC"
) -> DataFrame:
    raw_df = read_raw(spark, data_dir, entity.name)
    return write_silver_table(Warehouse.scratch(spark), raw_df, entity, zone).drop(
        "seq"
    )


def silver_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each member, by arrival order."""
    return _write_scratch_silver(spark, data_dir, entities.MEMBERS)


def silver_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per party id. Two parties may share an acronym."""
    return _write_scratch_silver(spark, data_dir, entities.PARTIES)


def silver_caucuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per caucus, across all legislative terms."""
    return _write_scratch_silver(spark, data_dir, entities.CAUCUSES)


def silver_caucus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per caucus and member, including rows with orphaned foreign keys."""
    return _write_scratch_silver(spark, data_dir, entities.MEMBERSHIPS)


def silver_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per committee or inquiry, with its start and end cast to dates."""
    return _write_scratch_silver(spark, data_dir, entities.BODIES)


def silver_events(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return one flattened row per event with its host body count. The stored table keeps the full array."""
    events_df = _write_scratch_silver(spark, data_dir, entities.EVENTS, zone)
    return events_df.withColumn("n_orgaos", F.array_size("orgaos")).drop("orgaos")


def silver_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and attending member."""
    return _write_scratch_silver(spark, data_dir, entities.ATTENDANCE)


def silver_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ballot, whether or not it has individual votes."""
    return _write_scratch_silver(spark, data_dir, entities.BALLOTS)


def silver_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ballot and member, with the nested voter struct flattened."""
    return _write_scratch_silver(spark, data_dir, entities.VOTES).select(
        "id_votacao",
        "id_deputado",
        "nome_deputado",
        "sigla_partido",
        "sigla_uf",
        "tipo_voto",
        "data_registro_voto",
    )


def silver_expenses(
    spark: SparkSession, data_dir: str, entity: entities.Entity = entities.EXPENSES
) -> DataFrame:
    """Return one row per ``entity`` key (member and document by default), with amounts exact to the cent."""
    return _write_scratch_silver(spark, data_dir, entity)


def silver_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten silver tables and return their row counts before and after deduplication."""
    report_df = build_silver(
        Warehouse.scratch(spark), partial(read_raw, spark, data_dir)
    )
    return report_df.select("tabela", "bronze_rows", "silver_rows", "null_key_rows")


def dedup_any_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attendance by event and member, for when arrival order doesn't matter."""
    entity = entities.ATTENDANCE
    attendance_df = rename_raw_columns(read_raw(spark, data_dir, entity.name), entity)
    return deduplicate_any(
        attendance_df.select(*entity.key, "sigla_partido", "sigla_uf"), entity.key
    )
