"""Entry points that run layer builds on a directory of raw tables. Any writes go to a scratch warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.analytics.queries import DEFAULT_AS_OF
from hemicycle.functions.money import money_sum
from hemicycle.operators.reshape import count_table_rows
from hemicycle.plans import star
from hemicycle.plans.products import ProductSettings, build_products
from hemicycle.silver.entities import ENTITIES, PARTIES
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize, new_scratch_folder
from hemicycle.sources.tables import REQUEST_LOG, read_raw
from hemicycle.sources.warehouse import GOLD, Warehouse

REPORTING_DAY_SETTINGS = ProductSettings(as_of=DEFAULT_AS_OF)
# The gold products read every entity except parties.
PRODUCT_SOURCES = tuple(name for name in ENTITIES if name != PARTIES.name)


def fact_expense_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expense fact table, partitioned by year and clustered by member, and return a yearly summary."""
    expenses = star.write_star_table(
        Warehouse.scratch(spark), Silver.over_raw(spark, data_dir), star.EXPENSE_FACT
    )
    return expenses.groupBy("ano").agg(
        F.count("*").alias("linhas"),
        F.count_distinct("id_deputado").alias("deputados"),
        money_sum("valor_liquido").alias("valor_total"),
        F.min("data_documento").alias("primeira_data"),
        F.max("data_documento").alias("ultima_data"),
    )


def dim_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the member dimension, with each member's current party and state."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "dim_deputado")


def dim_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the party dimension."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "dim_partido")


def dim_caucus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the caucus dimension."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "dim_frente")


def dim_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legislative body dimension: committees, inquiries and the plenary."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "dim_orgao")


def dim_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event dimension: sittings and hearings."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "dim_evento")


def fact_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vote fact table, with one row per ballot and member."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "fato_voto")


def fact_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attendance fact table, with one row per event and member."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "fato_presenca")


def fact_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expense fact table, with one row per member and document."""
    return star.build_star_table(Silver.over_raw(spark, data_dir), "fato_despesa")
