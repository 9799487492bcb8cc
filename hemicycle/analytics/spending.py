"""Spending analytics for members' expense allowances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.money import TOTAL_TYPE, money_sum
from hemicycle.functions.text import tax_key
from hemicycle.functions.times import utc_date
from hemicycle.silver.layer import Silver

# Columns a reader needs to look up the original receipt.
RECEIPT_COLUMNS = ("nome_fornecedor", "cnpj_fornecedor", "data_documento")


def monthly_spend(silver: Silver) -> DataFrame:
    """Aggregate spending by accounting month and the member's current party. Null keys are kept so totals reconcile.

    Expenses are pre-aggregated by member and month to limit join skew: each member contributes
    at most one row per month to the join.
    """
    member_monthly_totals = silver.expenses.groupBy("id_deputado", "ano", "mes").agg(
        F.sum("valor_liquido").alias("total"), F.count("cod_documento").alias("qtd")
    )
    return (
        member_monthly_totals.join(
            silver.members.select("id_deputado", "sigla_partido"), "id_deputado", "left"
        )
        .groupBy("ano", "mes", "sigla_partido")
        .agg(money_sum("total").alias("total"), F.sum("qtd").alias("qtd"))
    )


def largest_per_category(silver: Silver, top: int = 10) -> DataFrame:
    """Return the ``top`` largest expenses in each category, breaking ties by earliest arrival.

    Spark applies the limit within each partition before the shuffle, and only the final top rows are joined to members.
    """
    rank_window = Window.partitionBy("tipo_despesa").orderBy(
        F.desc("valor_liquido"), "seq"
    )
    return (
        silver.expenses.dropna(subset=["tipo_despesa", "valor_liquido"])
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top)
        .join(silver.member_labels, "id_deputado", "left")
        .select(
            "tipo_despesa",
            "rank",
            "id_deputado",
            "cod_documento",
            "nome",
            "sigla_partido",
            "sigla_uf",
            "valor_liquido",
            *RECEIPT_COLUMNS,
        )
    )


def find_duplicate_receipts(silver: Silver) -> DataFrame:
    """Find receipts claimed under more than one expense key, by the same member or by different members.

    A receipt is keyed by supplier tax ID, invoice number and date, all of which must be non-null. IDs and numbers
    with no digit from 1 to 9, such as ``S/N`` or ``000``, are placeholders and are excluded. Refunds legitimately
    repeat a receipt, so only positive amounts count. ``valor_repetido`` is the total paid minus the largest claim.
    """
    amount = F.col("valor_liquido")
    receipt_date = utc_date("data_documento").alias("data_documento")
    return (
        silver.expenses.where(
            (amount > 0)
            & F.col("num_documento").rlike("[1-9]")
            & F.isnotnull("data_documento")
        )
        .groupBy(
            tax_key("cnpj_fornecedor").alias("tax_key"), "num_documento", receipt_date
        )
        .agg(
            F.count("*").alias("qtd_despesas"),
            (F.min("id_deputado") < F.max("id_deputado"))
            .eqNullSafe(True)
            .alias("varios_deputados"),
            money_sum(amount).alias("valor_total"),
            (F.sum(amount) - F.max(amount)).cast(TOTAL_TYPE).alias("valor_repetido"),
        )
        .where(F.col("tax_key").rlike("[1-9]") & (F.col("qtd_despesas") > 1))
    )
