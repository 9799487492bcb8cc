"""Helpers for conforming schemas, flattening structs and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemicycle.functions.columns import make_unique_names, quoted
from hemicycle.functions.records import safe_cast
from hemicycle.sources.tables import literal_table


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, add missing columns as typed nulls, and keep extra columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    updates = {}
    for field in schema:
        if field.name not in actual_types:
            updates[field.name] = F.lit(None).cast(field.dataType)
        elif actual_types[field.name].simpleString() != field.dataType.simpleString():
            updates[field.name] = safe_cast(
                F.col(field.name), field.dataType, actual_types[field.name]
            )
    return df.withColumns(updates) if updates else df


def leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path to every non-struct field. Arrays are treated as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in leaf_paths(field.dataType))
        else:
            yield (field.name,)


def flatten(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
    keep_whole: Iterable[str] = (),
) -> DataFrame:
    """Flatten nested fields into top-level columns named by their underscore-joined path.

    ``renames`` maps dotted paths to output names. Columns in ``drop`` are removed except for their
    renamed fields, and columns in ``keep_whole`` are not flattened.
    """
    renames, drop, keep_whole = renames or {}, set(drop), set(keep_whole)
    paths = dict.fromkeys(
        path[:1] if path[0] in keep_whole else path for path in leaf_paths(df.schema)
    )
    aliases = {
        path: renames[".".join(path)] for path in paths if ".".join(path) in renames
    }
    unmapped_paths = [
        path for path in paths if path not in aliases and path[0] not in drop
    ]
    aliases.update(
        zip(
            unmapped_paths,
            make_unique_names(map("_".join, unmapped_paths), taken=aliases.values()),
        )
    )
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(aliases[path])}"
            for path in paths
            if path in aliases
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (``tabela``) and row count (``linhas``) in a single job, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = literal_table(
        spark, [(name, 0) for name in tables], "tabela string, linhas bigint"
    )
    unit_counts = (
        df.select(F.lit(name).alias("tabela"), F.lit(1).alias("linhas"))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, unit_counts, zero_counts)
        .groupBy("tabela")
        .agg(F.sum("linhas").alias("linhas"))
    )
