"""Standardize expense category spellings against the source's code list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.money import money_sum
from hemicycle.functions.text import label_key
from hemicycle.silver.entities import LONG, TEXT, make_struct
from hemicycle.sources.jsonl import records_in, with_fields
from hemicycle.sources.landing import landed_files

CODE_LIST_ENDPOINT = "tipos_despesa"


def parse_code_list(lines: DataFrame) -> DataFrame:
    """Parse the landed code list into one ``cod`` and ``nome`` per ``label``, preferring the lowest code, then the earliest landed."""
    entries = with_fields(
        records_in(landed_files(lines, CODE_LIST_ENDPOINT)),
        make_struct(cod=LONG, nome=TEXT),
    )
    return (
        entries.dropna(subset=["cod", "nome"])
        .groupBy(label_key("nome").alias("label"))
        .agg(F.min(F.struct("cod", "seq", "nome")).alias("entry"))
        .select("label", "entry.cod", "entry.nome")
    )


def spend_by_standard_category(expenses: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate spending by standard category. An unmatched spelling becomes its own category with a null code.

    Expenses are pre-aggregated by spelling, so each spelling is normalized and looked up only once.
    """
    totals_by_spelling = expenses.groupBy(F.col("tipo_despesa").alias("spelling")).agg(
        F.count("*").alias("qtd"), F.sum("valor_liquido").alias("total")
    )
    return (
        totals_by_spelling.withColumn("label", label_key("spelling"))
        .join(codes, "label", "left")
        .groupBy("cod", F.coalesce("nome", "spelling").alias("tipo_despesa"))
        .agg(
            F.count("spelling").alias("spellings"),
            F.sum("qtd").alias("qtd"),
            money_sum("total").alias("total"),
        )
    )
