"""Incremental loads based on payload hashes or a stored cursor (high-water mark)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import equi_join
from hemicycle.sources.committed import AppendTable, KeyedTable
from hemicycle.sources.scratch import materialize

PAYLOAD_HASH_COLUMN = "payload_hash"

_HASH_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def payload_hash(columns: list[str]) -> Column:
    """Hash column names and values. Ignores column order and added null columns, but not which column is null."""
    return F.sha2(F.to_json(F.struct(*sorted(columns)), _HASH_JSON_OPTIONS), 256)


def merge_by_hash(table: KeyedTable, source: DataFrame) -> DataFrame:
    """Upsert new and changed rows, detected by payload hash. Never deletes rows or rewrites unchanged buckets.

    ``source`` must have one row per key. Returns each source key with the ``action`` taken: ``inserted``,
    ``updated`` or ``unchanged``. Change detection shuffles only keys and hashes.
    """
    batch_id = table.last_batch() + 1
    hash_expr = payload_hash(source.columns)
    if batch_id == 0:
        table.merge(source, batch_id, derived={PAYLOAD_HASH_COLUMN: hash_expr})
        return source.select(*table.key, F.lit("inserted").alias("action"))

    source = materialize(source)
    incoming_hashes = source.select(
        *table.key, F.unhex(hash_expr).alias("arrived_hash")
    )
    stored_hashes = table.read_buckets_of(source).select(
        *table.key, F.unhex(PAYLOAD_HASH_COLUMN).alias("stored_hash")
    )
    action = (
        F.when(F.isnull("stored_hash"), "inserted")
        .when(F.col("stored_hash") != F.col("arrived_hash"), "updated")
        .otherwise("unchanged")
    )
    joined = equi_join(
        incoming_hashes, stored_hashes, table.key, "left", null_safe=True
    )
    actions = materialize(joined.select(*table.key, action.alias("action")))
    in_changed_bucket = table.shares_bucket_with(
        actions.where(F.col("action") != "unchanged")
    )
    table.merge(
        source.where(in_changed_bucket),
        batch_id,
        derived={PAYLOAD_HASH_COLUMN: hash_expr},
    )
    return actions


def append_with_cursor(table: AppendTable, df: DataFrame, cursor: Column) -> int:
    """Append rows, store the maximum ``cursor`` value so far in the same commit, and return the row count.

    ``cursor`` must be an integer, such as an offset or a timestamp in microseconds.
    """
    stored_cursor = F.lit(table.figures().get("cursor")).cast("bigint")
    return table.append(
        df, {"cursor": F.greatest(F.max(cursor), stored_cursor), "rows": F.count("*")}
    )["rows"]


def append_incremental(table: AppendTable, source: DataFrame, cursor: Column) -> int:
    """Append the source rows past the table's stored cursor and return the row count.

    The target table is not scanned, and the cursor is pushed down to the source scan as a literal.
    Late-arriving rows at or below the cursor, and rows with a null cursor value, are never loaded.
    """
    stored_cursor = table.figures().get("cursor")
    return append_with_cursor(
        table,
        source.where(
            cursor.isNotNull() if stored_cursor is None else cursor > stored_cursor
        ),
        cursor,
    )
