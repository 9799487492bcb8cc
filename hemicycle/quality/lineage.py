"""Record lineage for silver expenses, and an audit of the data lost to deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.money import TOTAL_TYPE, money, money_sum
from hemicycle.silver.conform import conform_raw_rows, rename_raw_columns
from hemicycle.silver.entities import EXPENSES

# Columns that identify a distinct receipt, compared by their raw source values.
RECEIPT_COLUMNS = ("num_documento", "data_documento", "cnpj_fornecedor")
# A key's versions are sorted within buckets (spans) of 2 ** 20 sequence numbers, which bounds each array's size.
_SPAN_BITS = 20


def find_receipt_key_collisions(raw_df: DataFrame) -> DataFrame:
    """Return the keys shared by distinct receipts, with the amounts that deduplication retains and drops."""
    receipts_df = (
        rename_raw_columns(raw_df, EXPENSES)
        .groupBy(*EXPENSES.key, *RECEIPT_COLUMNS)
        .agg(
            F.max("seq").alias("seq"),
            money(F.max_by("valor_liquido", "seq")).alias("amount"),
        )
    )
    retained_amount = F.max_by("amount", "seq")
    dropped_amount = money_sum("amount") - F.coalesce(retained_amount, F.lit(0))
    return (
        receipts_df.groupBy(*EXPENSES.key)
        .agg(
            F.count("*").alias("receipts"),
            retained_amount.alias("valor_kept"),
            dropped_amount.cast(TOTAL_TYPE).alias("valor_lost"),
        )
        .where(F.col("receipts") >= 2)
    )


def build_expense_lineage(raw_df: DataFrame) -> DataFrame:
    """Return each expense's version count, ingestion time range, source URL and number of amount changes.

    ``out_of_order`` flags expenses whose latest version by ``seq`` was ingested before another version.
    """
    key_columns = EXPENSES.key
    versions = F.col("versions")
    buckets_df = (
        conform_raw_rows(raw_df, EXPENSES)
        .groupBy(*key_columns, F.shiftright("seq", _SPAN_BITS).alias("span"))
        .agg(
            F.sort_array(F.collect_set(F.struct("seq", "valor_liquido"))).alias(
                "versions"
            ),
            F.min("ingest_ts").alias("earliest"),
            F.max("ingest_ts").alias("latest"),
            F.max_by(F.struct("source_url", "ingest_ts"), "seq").alias("survivor"),
        )
    )
    # Prepend the previous bucket's last version so that changes across bucket boundaries are counted.
    previous_version = F.lag(F.slice(versions, -1, 1)).over(
        Window.partitionBy(*key_columns).orderBy("span")
    )
    amounts = F.col("amounts")
    changes = F.filter(
        amounts, lambda amount, i: (i > 0) & ~amount.eqNullSafe(F.get(amounts, i - 1))
    )
    latest_version = F.max_by("survivor", "span")
    return (
        buckets_df.withColumn(
            "amounts",
            F.concat(F.coalesce(previous_version, F.array()), versions)[
                "valor_liquido"
            ],
        )
        .groupBy(*key_columns)
        .agg(
            F.sum(F.size(versions)).alias("versions"),
            F.min("earliest").alias("first_ingest_ts"),
            F.max("latest").alias("last_ingest_ts"),
            latest_version["source_url"].alias("source_url"),
            F.sum(F.size(changes)).alias("revisions"),
            F.coalesce(
                latest_version["ingest_ts"] < F.max("latest"), F.lit(False)
            ).alias("out_of_order"),
        )
    )
