"""Calendar and attendance metrics for legislative sessions and hearings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.times import utc_date
from hemicycle.operators.joins import lookup_join
from hemicycle.silver.layer import Silver


def attendance_rate(silver: Silver, activity: DataFrame | None = None) -> DataFrame:
    """Compute each attendee's attendance count as a share of all listed events. Return no rows if there are no events.

    Pass ``activity`` from :func:`~hemicycle.analytics.engagement.materialize_member_activity` to reuse its counts.
    """
    if activity is None:
        counts = silver.attendance.groupBy("id_deputado").agg(
            F.count("*").alias("n_presencas")
        )
        activity = counts.join(silver.member_labels, "id_deputado", "left")
    event_count = silver.events.agg(F.count("id_evento")).scalar()
    return (
        activity.where(F.isnotnull("id_deputado") & (F.col("n_presencas") > 0))
        .withColumn("total_eventos", event_count)
        .where(F.col("total_eventos") > 0)
        .withColumn("taxa_presenca", F.try_divide("n_presencas", "total_eventos"))
        .select(
            "id_deputado",
            "n_presencas",
            "total_eventos",
            "taxa_presenca",
            "nome",
            "sigla_partido",
            "sigla_uf",
        )
    )


def compute_attendance_by_type(silver: Silver) -> DataFrame:
    """Compute each member's attendance rate per event type, counting only events in the events table."""
    event_types = silver.events.select("id_evento", "descricao_tipo").where(
        F.isnotnull("id_evento")
    )
    event_counts = event_types.groupBy("descricao_tipo").agg(
        F.count("*").alias("total_eventos")
    )
    attendance = silver.attendance.select("id_evento", "id_deputado").where(
        F.isnotnull("id_deputado")
    )
    attendance_counts = (
        lookup_join(attendance, event_types, "id_evento", "inner")
        .groupBy("id_deputado", "descricao_tipo")
        .agg(F.count("*").alias("n_presencas"))
    )
    with_totals = lookup_join(
        attendance_counts, event_counts, "descricao_tipo", "inner", null_safe=True
    )
    return with_totals.withColumn(
        "taxa_presenca", F.col("n_presencas") / F.col("total_eventos")
    )


def weekly_density(silver: Silver) -> DataFrame:
    """Count events by ISO start week. ``ano`` is the ISO week-year, which can differ from the calendar year."""
    return (
        silver.events.groupBy(utc_date("data_hora_inicio").alias("day"))
        .count()
        .dropna()
        .groupBy(
            F.extract(F.lit("YEAROFWEEK"), "day").alias("ano"),
            F.weekofyear("day").alias("semana"),
        )
        .agg(F.sum("count").alias("qtd_eventos"))
    )


def upcoming(silver: Silver, as_of: datetime | None = None) -> DataFrame:
    """Return events that start strictly after ``as_of`` (default: now), with their number of host bodies."""
    cutoff = F.current_timestamp() if as_of is None else F.lit(as_of)
    future_events = silver.events.where(F.col("data_hora_inicio") > cutoff)
    return future_events.withColumn("n_orgaos", F.array_size("orgaos")).drop(
        "orgaos", "seq"
    )
