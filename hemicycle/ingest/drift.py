"""Detect schema drift in the source and append records with schema evolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from hemicycle.functions.columns import make_unique_names
from hemicycle.functions.records import (
    check_variant_charset,
    json_value_type,
    safe_cast,
)
from hemicycle.operators.joins import with_group_aggregates
from hemicycle.sources.committed import AppendTable
from hemicycle.sources.jsonl import records_in, with_variant
from hemicycle.sources.landing import jsonl_files
from hemicycle.sources.scratch import materialize

_JSON_VALUE_TYPES = ("null", "text", "number", "other")
_FIELD_MAP_TYPE = "map<string, variant>"


def compute_field_drift(lines_df: DataFrame) -> DataFrame:
    """Profile each endpoint's top-level fields: counts by value type, missing count, and first and last delivery."""
    values_df = with_variant(records_in(jsonl_files(lines_df))).select(
        "endpoint",
        "delivery",
        F.posexplode_outer(F.col("record").cast(_FIELD_MAP_TYPE)).alias(
            "place", "field", "value"
        ),
    )
    type_counts = {
        f"n_{value_type}": F.when(
            F.col("kind") == value_type, F.col("values")
        ).otherwise(0)
        for value_type in _JSON_VALUE_TYPES
    }
    # Each record yields exactly one row whose position is 0 (or null if it has no fields), so the same pass counts records.
    field_stats_df = materialize(
        values_df.groupBy(
            "endpoint", "field", "delivery", json_value_type("value").alias("kind")
        )
        .agg(
            F.count("*").alias("values"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("first_in"),
        )
        .groupBy("endpoint", "field")
        .agg(
            *(F.sum(count).alias(name) for name, count in type_counts.items()),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
            F.sum("values").alias("present"),
            F.sum("first_in").alias("first_in"),
        )
    )
    absent_count = F.col("records") - F.col("present")
    return (
        with_group_aggregates(field_stats_df, ["endpoint"], records=F.sum("first_in"))
        .where(F.isnotnull("field"))
        .withColumn("field", check_variant_charset("field"))
        .select(
            "endpoint",
            "field",
            *type_counts,
            absent_count.alias("n_absent"),
            "first_delivery",
            "last_delivery",
        )
    )


def append_records(
    table: AppendTable, lines_df: DataFrame, field_types: Mapping[str, DataType]
) -> None:
    """Append landed records with their ``delivery`` and ``seq``, adding a column for each new field.

    Fields listed in ``field_types`` are cast to that type once they appear. All others are stored as
    variants, so that a later type change can't fail a load or lose data.
    """
    records_df = with_variant(records_in(lines_df)).select(
        "delivery", "seq", F.col("record").cast(_FIELD_MAP_TYPE).alias("fields")
    )
    field_names_df = records_df.select(
        F.explode(F.map_keys("fields")).alias("field")
    ).distinct()
    fields = sorted(
        row[0]
        for row in field_names_df.select(check_variant_charset("field")).collect()
    )

    existing_schema = table.read().schema if table.last_batch() >= 0 else StructType()
    field_to_column = {
        column.metadata["field"]: column.name
        for column in existing_schema
        if "field" in column.metadata
    }
    new_fields = [field for field in fields if field not in field_to_column]
    field_to_column.update(
        zip(
            new_fields,
            make_unique_names(
                new_fields, taken=["delivery", "seq", *existing_schema.names]
            ),
        )
    )

    def extract_field(field: str) -> Column:
        value = safe_cast(F.col("fields")[field], field_types.get(field, VariantType()))
        return value.alias(field_to_column[field], metadata={"field": field})

    table.append(records_df.select("delivery", "seq", *map(extract_field, fields)))
