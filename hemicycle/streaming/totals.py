"""Incrementally maintained gold aggregates over a stream whose records can be updated."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.analytics.voting import VoteLabels, cohesion_score
from hemicycle.functions.money import TOTAL_TYPE
from hemicycle.operators.joins import lookup_join
from hemicycle.silver.conform import conform_raw_rows
from hemicycle.silver.entities import EXPENSES, VOTES
from hemicycle.sources.committed import KeyedTable
from hemicycle.sources.scratch import materialize
from hemicycle.streaming.job import UpsertJob, select_newer_rows


class IncrementalTotals(UpsertJob):
    """Maintain per-group sums over the latest version of each record.

    Each micro-batch adds its new record versions and retracts the superseded versions from the groups
    they belonged to. A group is deleted when its record count reaches zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        record_key: Sequence[str],
        group: Sequence[str],
    ):
        super().__init__(spark, base_dir)
        self.records = KeyedTable(spark, f"{base_dir}/records", record_key)
        self.totals = KeyedTable(spark, f"{base_dir}/totals", group)

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return a non-null expression for a record's contribution to each total."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(select_newer_rows(self.records, batch_df))
        group = self.totals.key
        measures = {**self.measures(), "records": F.lit(1).cast("bigint")}
        added_df = changes_df.select(
            *group, *(expr.alias(name) for name, expr in measures.items())
        )
        replaced_df = changes_df.where(F.isnotnull("replaced")).select(
            *self.records.key, "replaced.*"
        )
        deltas_df = added_df.union(
            replaced_df.select(*group, *(-expr for expr in measures.values()))
        )
        sum_exprs = [
            F.sum(name).cast(deltas_df.schema[name].dataType).alias(name)
            for name in measures
        ]
        totals_df = (
            deltas_df.unionByName(self.totals.matching(deltas_df))
            .groupBy(*group)
            .agg(*sum_exprs)
        )
        self.totals.upsert(totals_df, batch_id, remove=F.col("records") == 0)
        self.records.upsert(changes_df.drop("replaced"), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop("records")


class StreamingPartyCohesion(IncrementalTotals):
    """Compute vote counts and cohesion per ballot and party from a stream of raw votes."""

    def __init__(
        self, spark: SparkSession, base_dir: str, labels: VoteLabels = VoteLabels()
    ):
        super().__init__(spark, base_dir, VOTES.key, ["id_votacao", "sigla_partido"])
        self.labels = labels

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_raw_rows(stream_df, VOTES).select(
            *VOTES.key, "seq", "sigla_partido", "tipo_voto"
        )

    def measures(self) -> dict[str, Column]:
        indicators = {
            name: indicator.cast("bigint")
            for name, indicator in self.labels.marks().items()
        }
        return {**indicators, "outros": 1 - indicators["sim"] - indicators["nao"]}

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .where(F.isnotnull("sigla_partido"))
            .withColumn("alinhamento", cohesion_score())
        )


class StreamingMonthlySpend(IncrementalTotals):
    """Aggregate spending by month and party from a stream of raw expenses and the silver members table.

    An expense is attributed to the party listed in ``members_df`` when its latest version arrived.
    """

    def __init__(self, spark: SparkSession, base_dir: str, members_df: DataFrame):
        super().__init__(spark, base_dir, EXPENSES.key, ["ano", "mes", "sigla_partido"])
        self.parties = members_df.select("id_deputado", "sigla_partido")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return conform_raw_rows(stream_df, EXPENSES).select(
            *EXPENSES.key, "seq", "ano", "mes", "valor_liquido"
        )

    def measures(self) -> dict[str, Column]:
        return {
            "total": F.coalesce("valor_liquido", F.lit(0)).cast(TOTAL_TYPE),
            "qtd": F.isnotnull("cod_documento").cast("bigint"),
        }

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(lookup_join(batch_df, self.parties, "id_deputado"), batch_id)
