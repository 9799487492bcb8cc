"""Load landed JSON Lines files into bronze tables, preserving every record and field as received."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from hemicycle.functions.columns import make_unique_names
from hemicycle.functions.records import check_variant_charset, is_blank
from hemicycle.functions.times import format_run_id
from hemicycle.operators.reshape import union_by_name
from hemicycle.parallel import attempt_each
from hemicycle.silver.conform import LOAD_METADATA_COLUMNS
from hemicycle.silver.entities import ENTITIES, Entity
from hemicycle.sources.jsonl import mark_corrupt, with_fields, with_variant
from hemicycle.sources.landing import (
    empty_endpoints,
    jsonl_files,
    landed_files,
    with_line_numbers,
    with_line_order,
)
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table
from hemicycle.sources.warehouse import AUDIT, BRONZE, Warehouse, to_safe_table_name

log = logging.getLogger(__name__)

CORRUPT_LINES_TABLE = "corrupt_lines"

_REPORT_SCHEMA = (
    "endpoint string, linhas bigint, corrupt bigint, status string, reason string"
)
_UNQUOTED_OBJECT_PATTERN = re.compile(r"(`[^`]*`)|\bOBJECT<")


def load_bronze(
    warehouse: Warehouse,
    lines_df: DataFrame,
    started_at: datetime | None = None,
    expected: Iterable[Entity] = (),
    read_back: bool = True,
) -> DataFrame:
    """Overwrite one bronze table per endpoint (landed file name) and report each as ``loaded``, ``failed`` or ``empty``.

    ``lines_df`` is the output of :func:`~hemicycle.sources.landing.read_landing`, or a table of numbered
    lines. Every observed field becomes a column, stored as a variant if its type varies. Each row also
    gets its line number as ``seq``, the load's ``ingest_ts`` and ``run_id``, and its ``endpoint``.

    Corrupt lines are quarantined in the audit table ``corrupt_lines``. An endpoint fails if all its lines
    are corrupt, or with a ``reason`` if its table can't be written. Failures don't affect other endpoints.
    If an endpoint isn't loaded, its previous table is removed so that stale rows aren't mistaken for new ones.

    The ``expected`` entities always get a table with all their declared fields, even without records.

    Row counts in the report are read back from the written tables. Callers that count them later can
    disable ``read_back`` to get the input record counts instead.
    """
    spark, started_at = warehouse.spark, started_at or datetime.now(timezone.utc)
    declared_schemas = {entity.name: entity.landed_fields for entity in expected}
    warehouse.create_schemas()

    flagged_df = materialize(mark_corrupt(jsonl_files(lines_df)))
    stats_df = (
        with_variant(flagged_df, _valid_record_text())
        .groupBy("endpoint")
        .agg(
            F.count_if(~F.col("corrupt")).alias("records"),
            F.count_if("corrupt").alias("corrupt"),
            check_variant_charset(F.schema_of_variant_agg("record")).alias("shape"),
        )
    )
    # Safe to collect: there is only one row per output table.
    endpoint_stats = {row.endpoint: row for row in stats_df.collect()}
    record_counts = {name: row.records for name, row in endpoint_stats.items()}
    inferred_schemas = {
        name: row.shape for name, row in endpoint_stats.items() if row.records
    }
    if isinstance(flagged_df.schema["seq"].dataType, StructType):
        flagged_df = with_line_numbers(flagged_df, "seq", within="endpoint")

    def load_endpoint(name: str) -> int:
        records_df = flagged_df.where((F.col("endpoint") == name) & ~F.col("corrupt"))
        metadata_columns = {
            "ingest_ts": F.lit(started_at),
            "run_id": F.lit(format_run_id(started_at)),
            "endpoint": F.lit(name),
        }
        bronze_df = _parse_records_to_columns(
            records_df,
            _merge_schema_fields(
                name, inferred_schemas.get(name), declared_schemas.get(name)
            ),
        ).withColumns(metadata_columns)
        written_df = warehouse.write(BRONZE, to_safe_table_name(name), bronze_df)
        return written_df.count() if read_back else record_counts.get(name, 0)

    futures = attempt_each(
        spark, load_endpoint, sorted({*inferred_schemas, *declared_schemas})
    )
    corrupt_df = (
        flagged_df.where("corrupt")
        if any(row.corrupt for row in endpoint_stats.values())
        else flagged_df.limit(0)
    )
    warehouse.write(AUDIT, CORRUPT_LINES_TABLE, corrupt_df.drop("corrupt"))

    report_rows = []
    for name in sorted(
        {
            *endpoint_stats,
            *declared_schemas,
            *empty_endpoints(lines_df, besides=endpoint_stats),
        }
    ):
        corrupt_count = endpoint_stats[name].corrupt if name in endpoint_stats else 0
        if name not in futures or futures[name].exception():
            warehouse.withdraw(BRONZE, to_safe_table_name(name))
        if name in futures and (error := futures[name].exception()):
            log.warning("bronze table %s was not loaded: %s", name, error)
            report_rows.append((name, 0, corrupt_count, "failed", str(error)))
        elif name in inferred_schemas:
            report_rows.append(
                (name, futures[name].result(), corrupt_count, "loaded", None)
            )
        else:
            report_rows.append(
                (name, 0, corrupt_count, "failed" if corrupt_count else "empty", None)
            )
    return literal_table(spark, report_rows, _REPORT_SCHEMA)


def count_rows_by_endpoint(
    warehouse: Warehouse, names: Iterable[str] = ENTITIES
) -> DataFrame:
    """Count the rows of the bronze tables by their ``endpoint`` column, to validate a load."""
    bronze_dfs = (
        warehouse.read(BRONZE, to_safe_table_name(name)).select("endpoint")
        for name in names
    )
    return (
        union_by_name(bronze_dfs).groupBy("endpoint").agg(F.count("*").alias("linhas"))
    )


def scan_entity(
    warehouse: Warehouse,
    scanned_df: DataFrame,
    entity: Entity,
    fail_on_corrupt: bool = False,
) -> DataFrame:
    """Parse an entity's landed lines with its declared schema, numbering them as ``record_no`` within each delivery.

    ``scanned_df`` comes from :func:`~hemicycle.sources.landing.scan_landing`. A ``corrupt`` line has null
    fields and its text is quarantined in the audit table ``corrupt_lines``. If ``fail_on_corrupt`` is set,
    it fails the job instead.
    """
    lines_df = with_line_order(
        landed_files(scanned_df, entity.name).where(~is_blank("line_text"))
    )
    parsed_df = with_fields(
        mark_corrupt(lines_df, fail_on_corrupt),
        entity.landed_fields,
        _valid_record_text(),
    )
    materialized_df = materialize(
        parsed_df.withColumn("line_text", F.when(F.col("corrupt"), F.col("line_text")))
    )
    warehouse.write(
        AUDIT,
        CORRUPT_LINES_TABLE,
        materialized_df.where("corrupt").select(*lines_df.columns),
    )
    return with_line_numbers(
        materialized_df.drop("line_text"), "record_no", within="delivery"
    )


def _valid_record_text() -> Column:
    return F.when(~F.col("corrupt"), F.col("line_text"))


def _merge_schema_fields(
    name: str, inferred_schema: str | None, declared_schema: StructType | None
) -> list[StructField]:
    """Return the fields of the inferred variant schema plus any missing declared fields, with known fields first."""
    ddl = _UNQUOTED_OBJECT_PATTERN.sub(
        lambda match: match[1] or "STRUCT<", inferred_schema or "OBJECT<>"
    )
    field_types = {field.name: field.dataType for field in declared_schema or ()}
    field_types.update(
        (field.name, _to_parquet_compatible_type(field.dataType))
        for field in StructType.fromDDL(ddl)
    )
    known_fields = ENTITIES[name].landed_fields.names if name in ENTITIES else []
    return [
        StructField(field, field_types[field])
        for field in dict.fromkeys([*known_fields, *field_types])
        if field in field_types
    ]


def _to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Replace types that Parquet can't store: null types, and structs that are empty or have duplicate field names.

    Fractional types become variants, so each number keeps its own type and one record can't coerce the others.
    """
    if isinstance(data_type, FractionalType):
        return VariantType()
    if isinstance(data_type, NullType):
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_compatible_type(data_type.elementType))
    if isinstance(data_type, StructType):
        if not data_type.names or make_unique_names(data_type.names) != data_type.names:
            return VariantType()
        return StructType(
            [
                StructField(field.name, _to_parquet_compatible_type(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def _parse_records_to_columns(
    records_df: DataFrame, fields: list[StructField]
) -> DataFrame:
    column_names = make_unique_names(
        (field.name for field in fields), taken=("seq", *LOAD_METADATA_COLUMNS)
    )
    output_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(column_names, fields)]
    )
    # Corrupt lines are already filtered out. Use a random corrupt-record column name so it can't collide with a source field.
    parsed_record = F.from_json(
        "line_text", StructType(fields), {"columnNameOfCorruptRecord": uuid4().hex}
    ).cast(output_schema)
    return records_df.withColumn("record", parsed_record).select("seq", "record.*")
