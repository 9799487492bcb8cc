"""The star schema: five dimensions and three fact tables, each a projection of one silver table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.money import money_sum
from hemicycle.operators.reshape import union_by_name
from hemicycle.parallel import run_each
from hemicycle.silver import entities
from hemicycle.silver.layer import Silver
from hemicycle.sources.warehouse import GOLD, Warehouse, get_load_id

EXPENSE_FACT = "fato_despesa"

# Table name -> (source entity, columns selected after the entity's key).
STAR_TABLES = {
    "dim_deputado": (
        entities.MEMBERS,
        ("nome", "sigla_partido", "sigla_uf", "id_legislatura", "email"),
    ),
    "dim_partido": (entities.PARTIES, ("sigla_partido", "nome_partido")),
    "dim_frente": (entities.CAUCUSES, ("nome_frente", "id_legislatura")),
    "dim_orgao": (
        entities.BODIES,
        ("sigla_orgao", "nome_orgao", "tipo_orgao", "cod_tipo_orgao"),
    ),
    "dim_evento": (
        entities.EVENTS,
        ("data_hora_inicio", "data_hora_fim", "descricao_tipo", "situacao"),
    ),
    "fato_voto": (entities.VOTES, ("tipo_voto", "data_registro_voto")),
    "fato_presenca": (entities.ATTENDANCE, ("sigla_partido", "sigla_uf")),
    EXPENSE_FACT: (
        entities.EXPENSES,
        (
            "ano",
            "mes",
            "tipo_despesa",
            "valor_liquido",
            "nome_fornecedor",
            "cnpj_fornecedor",
            "data_documento",
        ),
    ),
}
# The member dimension and the fact tables that reference it.
MEMBER_STAR_TABLES = ("dim_deputado", "fato_voto", "fato_presenca", EXPENSE_FACT)


def build_star_table(silver: Silver, name: str) -> DataFrame:
    """Build a dimension or fact table. No rows are filtered, so null keys and orphan facts are kept."""
    entity, columns = STAR_TABLES[name]
    return silver.table(entity.name).select(*entity.key, *columns)


def write_star_table(
    warehouse: Warehouse, silver: Silver, name: str, metadata: Mapping | None = None
) -> DataFrame:
    """Overwrite a dimension or fact table and record its source load ID. The expense fact is partitioned by year."""
    df = build_star_table(silver, name)
    metadata = {
        "source": get_load_id(silver.table(STAR_TABLES[name][0].name)),
        **(metadata or {}),
    }
    if name == EXPENSE_FACT:
        return warehouse.write(
            GOLD, name, _cluster_by_member(df), partition_by="ano", notes=metadata
        )
    return warehouse.write(GOLD, name, df, notes=metadata)


def reload_expense_year(warehouse: Warehouse, silver: Silver, year: int) -> None:
    """Overwrite one year's partition of the expense fact table, leaving other partitions untouched."""
    expenses = build_star_table(silver, EXPENSE_FACT).where(F.col("ano") == year)
    warehouse.replace_partition(GOLD, EXPENSE_FACT, year, _cluster_by_member(expenses))


def _cluster_by_member(expenses: DataFrame) -> DataFrame:
    """Range-partition and sort expenses to produce evenly sized files that each cover few members.

    The document code is part of the sort key so that a member with many expenses can span several files.
    """
    sort_cols = ["ano", "id_deputado", "cod_documento"]
    return expenses.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def build_star_schema(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite all eight tables from the stored silver layer and return the written tables."""
    silver = Silver.stored(warehouse)
    return run_each(
        warehouse.spark,
        lambda name: write_star_table(warehouse, silver, name),
        STAR_TABLES,
    )


def summarize_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, where applicable, its distinct member count and total net amount."""
    metrics = {
        "id_deputado": F.count_distinct("id_deputado").alias("deputados"),
        "valor_liquido": money_sum("valor_liquido").alias("valor_total"),
    }
    return union_by_name(
        df.agg(
            F.lit(name).alias("tabela"),
            F.count("*").alias("linhas"),
            *(metric for column, metric in metrics.items() if column in df.columns),
        )
        for name, df in tables.items()
    )
