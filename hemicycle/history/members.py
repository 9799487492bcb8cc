"""SCD Type 2 history of each member's party and state, and point-in-time queries over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.money import money_sum
from hemicycle.functions.times import utc_date
from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.temporal import as_of_join, build_scd2_versions
from hemicycle.silver.conform import conform_raw_rows
from hemicycle.silver.entities import MEMBERS
from hemicycle.silver.layer import Silver
from hemicycle.sources.committed import KeyedTable
from hemicycle.sources.scratch import materialize

MEMBER_KEY = MEMBERS.key
TRACKED_COLUMNS = ("sigla_partido", "sigla_uf")


def observations(raw_df: DataFrame) -> DataFrame:
    """Return one observation per member and collection time (``ingest_ts``), keeping the last row to arrive."""
    conformed = conform_raw_rows(raw_df, MEMBERS).select(
        *MEMBER_KEY, "ingest_ts", *TRACKED_COLUMNS, "seq"
    )
    return deduplicate_latest(
        conformed.dropna(subset=[*MEMBER_KEY, "ingest_ts"]), [*MEMBER_KEY, "ingest_ts"]
    )


def build_affiliation_history(observations_df: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version per member and contiguous period with the same party and state."""
    return build_scd2_versions(
        observations_df, MEMBER_KEY, TRACKED_COLUMNS, "ingest_ts"
    )


class MemberHistory:
    """The persisted SCD Type 2 member dimension.

    Observations are stored alongside it because late-arriving data can split, shift or remove versions
    in ways that cannot be derived from the versions alone. A merge rebuilds only the members in the
    incoming batch and rewrites only the buckets with changed versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.observations = KeyedTable(
            spark,
            f"{path}/observations",
            [*MEMBER_KEY, "ingest_ts"],
            bucket_by=MEMBER_KEY,
        )
        self.versions = KeyedTable(
            spark, f"{path}/versions", [*MEMBER_KEY, "valid_from"], bucket_by=MEMBER_KEY
        )

    def read(self) -> DataFrame:
        """Return all versions, with ``valid_from``, ``valid_to`` and ``is_current``."""
        return self.versions.read()

    def merge(self, raw_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge raw member rows as the zero-based batch ``batch_id``, which defaults to the next batch.

        Merges are idempotent and order-independent: the result always matches a full rebuild.
        """
        batch_id = self.versions.last_batch() + 1 if batch_id is None else batch_id
        incoming = materialize(observations(raw_df))
        existing = self.observations.matching(incoming)
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumn("is_new", F.lit(True))
        )
        combined = materialize(deduplicate_latest(combined, self.observations.key))
        self.observations.upsert(combined.where("is_new").drop("is_new"), batch_id)

        rebuilt_versions = materialize(build_affiliation_history(combined))
        stored_versions = self.versions.matching(rebuilt_versions)
        payload = F.struct(*TRACKED_COLUMNS, "valid_to", "is_current")
        joined = rebuilt_versions.join(
            stored_versions.select(*self.versions.key, payload.alias("stored")),
            self.versions.key,
            "full",
        )
        changed_versions = joined.where(~payload.eqNullSafe(F.col("stored"))).select(
            *rebuilt_versions.columns
        )
        self.versions.upsert(changed_versions, batch_id, remove=F.isnull("is_current"))


def count_party_switches(versions: DataFrame) -> DataFrame:
    """Count direct switches between non-null parties, and the distinct members who made them, per UTC year.

    Self-joins consecutive versions on ``valid_to = valid_from`` to avoid gathering each member's full history.
    """
    origins = versions.select(
        *MEMBER_KEY,
        F.col("valid_to").alias("at"),
        F.col("sigla_partido").alias("partido_origem"),
    )
    destinations = versions.select(
        *MEMBER_KEY,
        F.col("valid_from").alias("at"),
        F.col("sigla_partido").alias("partido_destino"),
    )
    return (
        origins.join(destinations, [*MEMBER_KEY, "at"])
        .where(F.col("partido_origem") != F.col("partido_destino"))
        .groupBy(
            F.year(utc_date("at")).alias("ano"), "partido_origem", "partido_destino"
        )
        .agg(
            F.count("*").alias("qtd_trocas"),
            F.count_distinct("id_deputado").alias("qtd_deputados"),
        )
    )


def join_votes_to_affiliations(silver: Silver, versions: DataFrame) -> DataFrame:
    """Join each vote to the member's party and state as of the time it was cast."""
    votes = silver.votes.select(
        "id_votacao", "id_deputado", "tipo_voto", "data_registro_voto"
    )
    affiliations = versions.select(*MEMBER_KEY, *TRACKED_COLUMNS, "valid_from")
    return as_of_join(
        silver.for_reuse(votes),
        affiliations,
        "id_deputado",
        at="data_registro_voto",
        since="valid_from",
    )


def compare_historical_and_current_spend(
    silver: Silver, versions: DataFrame
) -> DataFrame:
    """Compare each party's yearly spending by affiliation as of the document date and by current affiliation."""
    expenses = silver.expenses.select(
        "id_deputado", "cod_documento", "ano", "data_documento", "valor_liquido"
    )
    affiliations = versions.select(
        *MEMBER_KEY, F.col("sigla_partido").alias("party_then"), "valid_from"
    )
    member_spend = (
        as_of_join(
            silver.for_reuse(expenses),
            affiliations,
            "id_deputado",
            at="data_documento",
            since="valid_from",
        )
        .groupBy("id_deputado", "ano", "party_then")
        .agg(F.count("*").alias("qtd"), F.sum("valor_liquido").alias("total"))
        .join(
            silver.members.select(
                "id_deputado", F.col("sigla_partido").alias("party_now")
            ),
            "id_deputado",
            "left",
        )
    )
    unpivoted = member_spend.unpivot(
        ["ano", "qtd", "total"], ["party_then", "party_now"], "way", "sigla_partido"
    )

    def build_aggregates(attribution: str) -> list[Column]:
        matches_attribution = F.col("way") == f"party_{attribution}"
        return [
            F.sum(F.when(matches_attribution, F.col("qtd")).otherwise(0)).alias(
                f"qtd_{attribution}"
            ),
            money_sum(F.when(matches_attribution, F.col("total"))).alias(
                f"total_{attribution}"
            ),
        ]

    return unpivoted.groupBy("ano", "sigla_partido").agg(
        *build_aggregates("then"), *build_aggregates("now")
    )
