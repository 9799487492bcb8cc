"""Ranking, concentration and entity resolution for suppliers paid from members' expense allowances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.money import money_sum
from hemicycle.functions.text import name_key, tax_key
from hemicycle.operators.components import connected_components
from hemicycle.operators.joins import with_group_aggregates
from hemicycle.operators.scores import herfindahl
from hemicycle.silver.layer import Silver
from hemicycle.sources.scratch import materialize

# 2 ** 14 buckets keep the relative error under 1%; sketches for suppliers with few customers take only a few bytes.
_HLL_PRECISION = 14


def ranking(silver: Silver, top: int = 100) -> DataFrame:
    """Return the ``top`` suppliers by total amount received, keyed by unnormalized tax ID and name."""
    supplier_columns = ["cnpj_fornecedor", "nome_fornecedor"]
    totals = silver.expenses.groupBy(*supplier_columns).agg(
        money_sum("valor_liquido").alias("valor_total"),
        F.count("cod_documento").alias("qtd_documentos"),
        F.count_distinct("id_deputado").alias("qtd_deputados"),
    )
    return totals.orderBy(
        F.desc("valor_total"), *map(F.asc_nulls_last, supplier_columns)
    ).limit(top)


def compute_supplier_concentration(silver: Silver) -> DataFrame:
    """Compute the Herfindahl index of each member's spending across suppliers, and the largest supplier's share.

    Suppliers are keyed by the digits of their tax ID and are included only if the total net of refunds is positive.
    """
    member_supplier_totals = (
        silver.expenses.groupBy(
            "id_deputado", tax_key("cnpj_fornecedor").alias("tax_key")
        )
        .agg(F.sum("valor_liquido").alias("paid"))
        .dropna()
        .where(F.col("paid") > 0)
    )
    return member_supplier_totals.groupBy("id_deputado").agg(
        F.count("*").alias("n_fornecedores"),
        money_sum("paid").alias("valor_total"),
        herfindahl(F.col("paid")).alias("hhi"),
        F.min(F.struct(-F.col("paid"), "tax_key"))["tax_key"].alias("maior_fornecedor"),
        (F.max("paid").cast("double") / F.sum("paid")).alias("share_maior"),
    )


def estimate_supplier_reach(silver: Silver) -> DataFrame:
    """Compute exact totals and a HyperLogLog estimate of distinct paying members for each tax ID."""
    approx_member_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("id_deputado", _HLL_PRECISION)
    )
    return (
        silver.expenses.where(F.isnotnull("cnpj_fornecedor"))
        .groupBy("cnpj_fornecedor")
        .agg(
            F.count("*").alias("qtd_despesas"),
            money_sum("valor_liquido").alias("valor_total"),
            approx_member_count.alias("qtd_deputados"),
        )
    )


def resolve_supplier_identities(silver: Silver) -> DataFrame:
    """Cluster tax IDs that share a normalized name, directly or transitively, into supplier entities.

    Each tax ID is linked to the smallest tax ID with the same name. This yields the same connected components
    as linking all pairs, with only one edge per ID and name.
    """
    payments = materialize(
        silver.expenses.groupBy("cnpj_fornecedor", "nome_fornecedor")
        .agg(F.sum("valor_liquido").alias("paid"))
        .select(
            tax_key("cnpj_fornecedor").alias("tax_key"),
            name_key("nome_fornecedor").alias("name_key"),
            "paid",
        )
        .dropna(subset=["tax_key"])
    )
    tax_name_pairs = payments.select("tax_key", "name_key").dropna()
    edges = with_group_aggregates(
        tax_name_pairs, ["name_key"], least_key=F.min("tax_key")
    ).select("tax_key", "least_key")
    tax_key_totals = materialize(
        payments.groupBy("tax_key")
        .agg(money_sum("paid").alias("valor_total"))
        .join(
            connected_components(edges).toDF("tax_key", "supplier_key"),
            "tax_key",
            "left",
        )
        .withColumn("supplier_key", F.coalesce("supplier_key", "tax_key"))
    )
    suppliers = with_group_aggregates(
        tax_key_totals,
        ["supplier_key"],
        n_tax_keys=F.count("*"),
        valor_supplier=money_sum("valor_total"),
    )
    return suppliers.select(
        "tax_key", "supplier_key", "n_tax_keys", "valor_total", "valor_supplier"
    )
