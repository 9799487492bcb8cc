"""Resumable load of the silver and star schema tables.

All progress is tracked in the warehouse. Each attempt registers under ``_attempts`` and records its number in
the commit metadata of every table it completes. That metadata also holds the source table's load ID, so
a stale table from an earlier load is treated as incomplete, just like an uncommitted one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from hemicycle.operators.reshape import count_table_rows
from hemicycle.parallel import run_each
from hemicycle.plans.star import MEMBER_STAR_TABLES, STAR_TABLES, write_star_table
from hemicycle.silver.conform import conform
from hemicycle.silver.entities import ENTITIES
from hemicycle.silver.layer import Silver, TableReader
from hemicycle.sources import files
from hemicycle.sources.tables import literal_table
from hemicycle.sources.warehouse import GOLD, SILVER, Warehouse, get_load_id


def resume_star_load(
    warehouse: Warehouse,
    raw_reader: TableReader,
    tables: Sequence[str] = MEMBER_STAR_TABLES,
) -> int | None:
    """Write any missing or stale star schema tables and their silver sources.

    Returns the attempt number, or ``None`` if all tables are up to date.
    """
    sources = {name: STAR_TABLES[name][0].name for name in tables}
    silver = Silver.stored(warehouse)

    def needs_rebuild(layer: str, name: str, reader: TableReader, source: str) -> bool:
        return not warehouse.exists(layer, name) or warehouse.notes(layer, name).get(
            "source"
        ) != get_load_id(reader(source))

    pending_silver = [
        name
        for name in sources.values()
        if needs_rebuild(SILVER, name, raw_reader, name)
    ]
    pending_gold = [
        name
        for name, source in sources.items()
        if source in pending_silver or needs_rebuild(GOLD, name, silver.table, source)
    ]
    if not pending_gold:
        return None

    attempt = _register_attempt(warehouse)

    def write_silver_table(name: str) -> None:
        raw_df = raw_reader(name)
        metadata = {"attempt": attempt, "source": get_load_id(raw_df)}
        warehouse.write(SILVER, name, conform(raw_df, ENTITIES[name]), notes=metadata)

    run_each(warehouse.spark, write_silver_table, pending_silver)
    for name in pending_gold:
        write_star_table(warehouse, silver, name, {"attempt": attempt})
    return attempt


def build_load_report(
    warehouse: Warehouse, tables: Sequence[str] = MEMBER_STAR_TABLES
) -> DataFrame:
    """Return each stored star schema table's row count and the attempt that wrote it."""
    attempts = [(name, warehouse.notes(GOLD, name).get("attempt")) for name in tables]
    counts = count_table_rows({name: warehouse.read(GOLD, name) for name in tables})
    return counts.join(
        literal_table(warehouse.spark, attempts, "tabela string, attempt int"), "tabela"
    )


def _register_attempt(warehouse: Warehouse) -> int:
    attempts_dir = f"{warehouse.root}/_attempts"
    attempt = 1 + sum(
        name.endswith(".json")
        for name in files.list_folder(warehouse.spark, attempts_dir)
    )
    files.write_json_atomic(
        warehouse.spark,
        f"{attempts_dir}/{attempt}.json",
        {"started": datetime.now(timezone.utc).isoformat()},
    )
    return attempt
