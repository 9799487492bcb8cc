"""Referential integrity and reconciliation checks across entities."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.reshape import union_by_name
from hemicycle.silver import entities
from hemicycle.silver.entities import ROLL_CALL_MARKER, Entity
from hemicycle.silver.layer import Silver
from hemicycle.sources.tables import literal_table


class ForeignKey(NamedTuple):
    """A silver column that references another entity. With ``in_list``, it is a field in an array of structs."""

    entity: Entity
    column: str
    target: Entity
    target_column: str
    in_list: bool = False

    @property
    def name(self) -> str:
        """The qualified source name of the referencing field."""
        return f"{self.entity.name}.{self.entity.source_of(self.column)}"

    @property
    def target_name(self) -> str:
        """The qualified name of the referenced column."""
        return f"{self.target.name}.{self.target_column}"


FOREIGN_KEYS = (
    ForeignKey(entities.MEMBERSHIPS, "id_deputado", entities.MEMBERS, "id_deputado"),
    ForeignKey(entities.ATTENDANCE, "id_deputado", entities.MEMBERS, "id_deputado"),
    ForeignKey(entities.VOTES, "id_deputado", entities.MEMBERS, "id_deputado"),
    ForeignKey(entities.EXPENSES, "id_deputado", entities.MEMBERS, "id_deputado"),
    ForeignKey(entities.MEMBERSHIPS, "id_frente", entities.CAUCUSES, "id_frente"),
    ForeignKey(entities.ATTENDANCE, "id_evento", entities.EVENTS, "id_evento"),
    ForeignKey(entities.VOTES, "id_votacao", entities.BALLOTS, "id_votacao"),
    ForeignKey(entities.MEMBERS, "sigla_partido", entities.PARTIES, "sigla_partido"),
    ForeignKey(entities.EVENTS, "orgaos.id", entities.BODIES, "id_orgao", in_list=True),
)


def count_orphan_references(
    silver: Silver, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the null and orphaned references for each foreign key.

    Values are aggregated before the join, so a hot key is joined only once.
    """

    def select_key_values(
        entity: Entity, column: str, in_list: bool = False, **labels: str
    ) -> DataFrame:
        values_df = silver.table(entity.name).select(
            (F.explode(column) if in_list else F.col(column)).alias("value")
        )
        label_columns = {name: F.lit(label) for name, label in labels.items()}
        return values_df.withColumns(
            {"value": F.col("value").cast("string"), **label_columns}
        )

    references_df = union_by_name(
        select_key_values(
            fk.entity, fk.column, fk.in_list, link=fk.name, target=fk.target_name
        )
        for fk in foreign_keys
    )
    fk_by_target = {fk.target_name: fk for fk in foreign_keys}
    target_keys_df = union_by_name(
        select_key_values(fk.target, fk.target_column, target=name)
        for name, fk in fk_by_target.items()
    )

    ref_count = F.col("count")
    is_null = F.isnull("value")
    is_orphan = ~is_null & F.isnull("is_known")
    metrics_df = (
        references_df.groupBy("link", "target", "value")
        .count()
        .join(
            target_keys_df.distinct().withColumn("is_known", F.lit(True)),
            ["target", "value"],
            "left",
        )
        .groupBy("link")
        .agg(
            F.sum(ref_count).alias("refs"),
            F.sum(F.when(is_null, ref_count)).alias("null_refs"),
            F.sum(F.when(is_orphan, ref_count)).alias("orphans"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    fk_names_df = literal_table(
        references_df.sparkSession, [(fk.name,) for fk in foreign_keys], "link string"
    )
    return fk_names_df.join(metrics_df, "link", "left").fillna(0)


def reconcile_roll_calls(silver: Silver) -> DataFrame:
    """Compare the total stated in each ballot's description with the number of votes ingested for it.

    Votes are ingested only for ballots that state a total. ``missed`` marks a roll call that this heuristic
    did not detect; ``no_votes`` and ``mismatch`` indicate a load problem.
    """
    is_roll_call = F.coalesce(
        F.col("descricao").contains(ROLL_CALL_MARKER), F.lit(False)
    )
    text_after_marker = F.substr(
        "descricao", F.instr("descricao", ROLL_CALL_MARKER) + len(ROLL_CALL_MARKER)
    )
    announced_total = F.when(
        is_roll_call,
        F.nullif(
            F.regexp_extract(text_after_marker, r"^ *(\d{1,9})(?!\d)", 1), F.lit("")
        ),
    )
    ballots_df = silver.ballots.select(
        "id_votacao",
        is_roll_call.alias("nominal"),
        announced_total.cast("bigint").alias("announced"),
    )
    vote_counts_df = silver.votes.groupBy("id_votacao").agg(
        F.count("*").alias("landed")
    )

    has_votes = F.isnotnull("landed")
    status = (
        F.when(F.isnull("nominal"), "unlisted")
        .when(~F.col("nominal"), F.when(has_votes, "missed").otherwise("symbolic"))
        .when(~has_votes, "no_votes")
        .when(F.col("announced") == F.col("landed"), "match")
        .otherwise("mismatch")
    )
    joined_df = ballots_df.join(vote_counts_df, "id_votacao", "full").where(
        F.isnotnull("id_votacao")
    )
    return joined_df.withColumn("verdict", status).fillna(
        {"nominal": False, "landed": 0}
    )
