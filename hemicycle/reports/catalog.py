"""Definitions of the eight reports, each a Spark SQL query over one gold table plus a sort order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.ordering import with_global_row_number
from hemicycle.operators.reshape import count_table_rows, union_by_name
from hemicycle.plans.star import MEMBER_STAR_TABLES
from hemicycle.sources.warehouse import GOLD, Warehouse


@dataclass(frozen=True)
class Report:
    """A ranked view of a gold table.

    Attributes:
        table: The gold table, referenced in ``sql`` as ``{gold}``.
        subject, measure: The identifier and metric columns used in the combined report pack.
        highest, lowest: Sort columns: ``highest`` descending, then ``lowest`` ascending, nulls last.
            A column named ``unrounded`` is used only for sorting and is dropped from the output.
        top: The maximum number of rows to return; ``None`` for all.
    """

    table: str
    sql: str
    subject: str
    measure: str
    highest: tuple[str, ...] = ()
    lowest: tuple[str, ...] = ()
    top: int | None = 10

    def run(self, gold_df: DataFrame) -> DataFrame:
        """Return the report's rows with a 1-based row number in ``posicao``."""
        sort_order = [
            *map(F.desc_nulls_last, self.highest),
            *map(F.asc_nulls_last, self.lowest),
        ]
        return with_global_row_number(
            gold_df.sparkSession.sql(self.sql, gold=gold_df),
            "posicao",
            sort_order,
            self.top,
        ).drop("unrounded")


REPORTS = {
    "report_most_diverse": Report(
        "gold_frente_diversidade_hhi",
        "SELECT id_frente, nome_frente, n_membros, n_partidos, round(hhi, 4) AS hhi FROM {gold}",
        lowest=("hhi", "id_frente"),
        subject="id_frente",
        measure="hhi",
    ),
    "report_top_attendance": Report(
        "gold_taxa_presenca",
        """SELECT id_deputado, nome, sigla_partido, sigla_uf, n_presencas, round(taxa_presenca, 3) AS taxa_presenca
        FROM {gold}""",
        highest=("n_presencas",),
        lowest=("id_deputado",),
        subject="id_deputado",
        measure="taxa_presenca",
    ),
    "report_most_cohesive": Report(
        "gold_alinhamento_frente",
        # Round to 12 decimals first so that floating-point error in the mean can't make an exact half round down.
        """SELECT id_frente, nome_frente, round(round(alinhamento_medio, 12), 3) AS alinhamento, qtd_votacoes
        FROM {gold} WHERE qtd_votacoes >= 5""",
        highest=("alinhamento",),
        lowest=("id_frente",),
        subject="id_frente",
        measure="alinhamento",
    ),
    "report_top_suppliers": Report(
        "gold_ceap_ranking_fornecedor",
        "SELECT nome_fornecedor, cnpj_fornecedor, valor_total, qtd_documentos, qtd_deputados FROM {gold}",
        highest=("valor_total",),
        lowest=("cnpj_fornecedor", "nome_fornecedor"),
        subject="cnpj_fornecedor",
        measure="valor_total",
    ),
    "report_top_anomalies": Report(
        "gold_ceap_anomalia_zscore",
        """SELECT id_deputado, cod_documento, nome, sigla_uf, tipo_despesa, valor_liquido AS valor,
            round(zscore, 1) AS zscore
        FROM {gold}""",
        highest=("zscore",),
        lowest=("id_deputado", "cod_documento"),
        subject="id_deputado",
        measure="zscore",
    ),
    "report_inquiries": Report(
        "gold_cpis",
        "SELECT * FROM {gold}",
        highest=("data_inicio",),
        lowest=("id_orgao",),
        top=None,
        subject="id_orgao",
        measure="duracao_dias",
    ),
    "report_most_engaged": Report(
        "gold_engajamento",
        """SELECT id_deputado, nome, sigla_partido, sigla_uf, n_presencas, n_votos, engajamento AS unrounded,
            round(engajamento, 3) AS engajamento, round(percentil, 3) AS percentil
        FROM {gold}""",
        highest=("unrounded",),
        lowest=("id_deputado",),
        subject="id_deputado",
        measure="engajamento",
    ),
    "report_most_absent": Report(
        "gold_absenteismo",
        """SELECT id_deputado, nome, sigla_partido, sigla_uf, n_ausencias, round(taxa_ausencia, 3) AS taxa_ausencia
        FROM {gold} WHERE n_ausencias > 0""",
        highest=("n_ausencias",),
        lowest=("id_deputado",),
        subject="id_deputado",
        measure="taxa_ausencia",
    ),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run one report on its stored gold table. This also makes the table queryable by name in SQL."""
    return REPORTS[name].run(warehouse.table(GOLD, REPORTS[name].table))


def build_report_pack(warehouse: Warehouse) -> DataFrame:
    """Union all reports into one DataFrame with columns ``report``, ``posicao``, ``subject`` and ``measure``."""
    return union_by_name(
        run_report(warehouse, name).select(
            F.lit(name).alias("report"),
            "posicao",
            F.col(report.subject).cast("string").alias("subject"),
            F.col(report.measure).cast("double").alias("measure"),
        )
        for name, report in REPORTS.items()
    )


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the member dimension and the three fact tables, largest first."""
    return count_table_rows(
        {name: warehouse.table(GOLD, name) for name in MEMBER_STAR_TABLES}
    ).orderBy(F.desc("linhas"), "tabela")
