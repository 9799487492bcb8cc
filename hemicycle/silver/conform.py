"""Conform raw records to the silver schema given by their entity definition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.money import money
from hemicycle.functions.times import time_text, utc_date
from hemicycle.operators.dedup import deduplicate_latest
from hemicycle.operators.reshape import flatten, conform_to_schema
from hemicycle.silver.entities import Entity

# Metadata columns that the bronze load adds to every record.
LOAD_METADATA_COLUMNS = ("ingest_ts", "run_id", "endpoint")


def conform(raw_df: DataFrame, entity: Entity, zone: str = "UTC") -> DataFrame:
    """Flatten, rename, deduplicate and cast raw records, keeping the row with the highest ``seq`` per key.

    ``seq`` is retained so that later loads and ties can be resolved by arrival order. Timestamp strings without
    an offset are parsed in ``zone``. To deduplicate on another key, pass ``dataclasses.replace(entity, key=...)``.
    """
    return cast_entity_columns(
        deduplicate_latest(
            rename_raw_columns(raw_df, entity).drop("_audit"), entity.key
        ),
        entity,
        zone,
    )


def conform_raw_rows(raw_df: DataFrame, entity: Entity, zone: str = "UTC") -> DataFrame:
    """Conform every raw row to the silver schema, adding the lineage columns ``ingest_ts`` and ``source_url``.

    Rows are not deduplicated, so this also works on a streaming DataFrame.
    """
    lineage_columns = {
        "ingest_ts": time_text("_audit.ingest_ts"),
        "source_url": F.col("_audit.source_url"),
    }
    return (
        cast_entity_columns(rename_raw_columns(raw_df, entity), entity, zone)
        .withColumns(lineage_columns)
        .drop("_audit")
    )


def rename_raw_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Flatten raw columns to their silver names, keeping ``_audit``. Only the key and ``seq`` are required."""
    required_columns = [
        "seq",
        *(entity.source_of(column).split(".")[0] for column in entity.key),
    ]
    missing_columns = [name for name in required_columns if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(
            f"{entity.name} can't be deduplicated without {', '.join(missing_columns)}"
        )
    conformed_df = conform_to_schema(raw_df, entity.landed_fields)
    return flatten(
        conformed_df,
        entity.renames,
        drop=(*entity.lifted, *LOAD_METADATA_COLUMNS),
        keep_whole=("seq", "_audit"),
    )


def cast_entity_columns(df: DataFrame, entity: Entity, zone: str = "UTC") -> DataFrame:
    """Cast the entity's timestamp, date and monetary columns. Unparseable values become null."""
    casts = {
        **{name: time_text(name, zone) for name in entity.timestamps},
        **{name: utc_date(time_text(name)) for name in entity.dates},
        **{name: money(name) for name in entity.amounts},
    }
    return df.withColumns(casts) if casts else df
