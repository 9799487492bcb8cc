"""Data profiling for the raw entities: row counts, key uniqueness and null counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.columns import any_null
from hemicycle.operators.reshape import union_by_name
from hemicycle.operators.sizes import estimate_num_partitions
from hemicycle.silver.conform import rename_raw_columns
from hemicycle.silver.entities import ENTITIES, Entity
from hemicycle.silver.layer import TableReader
from hemicycle.sources.tables import literal_table


def profile_entities(
    raw_reader: TableReader, selected_entities: Iterable[Entity] = ENTITIES.values()
) -> DataFrame:
    """Return one profile row per raw entity, showing how many rows deduplication will remove and why.

    The keys of all entities go through the same aggregations, so the number of shuffles is fixed. Nearly all
    keys are distinct, so partial aggregation barely reduces what a task holds. Keys are therefore repartitioned
    before counting, with a partition count that scales with the input. Hot keys are salted by ``seq``.
    """
    keys_by_entity = {
        entity.name: _select_entity_keys(raw_reader(entity.name), entity)
        for entity in selected_entities
    }
    all_keys_df = union_by_name(keys_by_entity.values())
    key_columns = [name for name in all_keys_df.columns if name.startswith("key_")]
    group_columns = ["tabela", "null_key", *key_columns]
    row_count = F.col("rows")
    num_partitions = estimate_num_partitions(
        all_keys_df.sparkSession, all_keys_df.count()
    )
    metrics_df = (
        all_keys_df.withColumn(
            "slice", F.pmod(F.xxhash64("seq"), F.lit(num_partitions))
        )
        .repartition(num_partitions, *key_columns, "slice")
        .groupBy(*group_columns, "slice")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("seq").alias("versions"),
            F.count_if("lacks_critical").alias("lacks_critical"),
        )
        .repartition(num_partitions, *key_columns)
        .groupBy(*group_columns)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "versions", "lacks_critical")
            )
        )
        .groupBy("tabela")
        .agg(
            F.sum(row_count).alias("linhas"),
            F.count("*").alias("distinct_keys"),
            F.count_if(row_count > 1).alias("repeated_keys"),
            F.sum(row_count - F.col("versions")).alias("exact_repeats"),
            F.sum(F.when(F.col("null_key"), row_count)).alias("null_key_rows"),
            F.sum("lacks_critical").alias("null_critical"),
        )
    )
    table_names_df = literal_table(
        all_keys_df.sparkSession, [(name,) for name in keys_by_entity], "tabela string"
    )
    return (
        table_names_df.join(metrics_df, "tabela", "left")
        .fillna(0)
        .withColumn("key_unique", F.col("repeated_keys") == 0)
    )


def _select_entity_keys(raw_df: DataFrame, entity: Entity) -> DataFrame:
    renamed_df = rename_raw_columns(raw_df, entity)
    dtypes = dict(renamed_df.dtypes)
    return renamed_df.select(
        F.lit(entity.name).alias("tabela"),
        "seq",
        any_null(entity.key).alias("null_key"),
        F.isnull(entity.critical).alias("lacks_critical"),
        *(
            F.col(name).alias(f"key_{i}_{dtypes[name]}")
            for i, name in enumerate(entity.key)
        ),
    )
