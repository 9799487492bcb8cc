"""Traverse chains of forward links between numbered steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.sources.scratch import drop_materialized, materialize

# At most 2 ** 8 consecutive steps of a chain are collected into one row.
_BLOCK_BITS = 8


def _block_id(step: Column | str) -> Column:
    return F.shiftright(step, _BLOCK_BITS)


def traverse_chains(
    edges: DataFrame, chain_keys: Sequence[str], start: int
) -> DataFrame:
    """Traverse each chain from step ``start``. Chains without that step produce no row.

    ``edges`` has one row per chain and ``step``, with a greater ``target`` (null at the end of the
    chain) and a string ``label``. The result has ``visited`` (the step count), ``last_step``, that
    step's ``label``, and ``target``: the missing step that ended the traversal early, or null.

    Blocks of steps are traversed in parallel from every possible entry step. The resulting segments
    are then concatenated by pointer jumping, which doubles their reach on each iteration.
    """
    segments = materialize(_compute_block_segments(edges, chain_keys, start))
    is_from_start = F.col("entry") == start
    merged_cols = {
        "entry": F.col("_before.entry"),
        "visited": F.col("_before.visited") + F.col("visited"),
        # A segment whose entry step is missing visits nothing, so keep the previous segment's last step.
        "last_step": F.coalesce("last_step", "_before.last_step"),
        "label": F.when(F.col("visited") > 0, F.col("label")).otherwise(
            F.col("_before.label")
        ),
    }
    while not segments.where(is_from_start & F.col("goes_on")).isEmpty():
        prev_segment = F.struct(*merged_cols).alias("_before")
        unfinished = segments.where("goes_on").select(
            *chain_keys, F.col("target").alias("entry"), prev_segment
        )
        extended = lookup_join(
            unfinished, segments, [*chain_keys, "entry"], "inner", null_safe=True
        ).withColumns(merged_cols)
        next_segments = materialize(
            segments.where("NOT goes_on").unionByName(extended.drop("_before"))
        )
        drop_materialized(segments)
        segments = next_segments
    return segments.where(is_from_start).drop("entry", "goes_on")


def _compute_block_segments(
    edges: DataFrame, chain_keys: Sequence[str], start: int
) -> DataFrame:
    step = F.col("step").cast("bigint")
    target = F.col("target").cast("bigint")
    edge = F.struct(step.alias("last_step"), target.alias("target"), "label")
    start_entry = F.when(step == start, step).alias("entry")
    block_edges = edges.select(
        *chain_keys, _block_id(step).alias("_block"), edge.alias("_hop"), start_entry
    )
    cross_block_entries = edges.where(_block_id(target) != _block_id(step)).select(
        *chain_keys, _block_id(target), F.lit(None), target
    )
    blocks = (
        block_edges.union(cross_block_entries)
        .groupBy(*chain_keys, "_block")
        .agg(
            F.sort_array(F.collect_list("_hop")).alias("_hops"),
            F.collect_set("entry").alias("entry"),
        )
        .withColumn("entry", F.explode("entry"))
    )

    def advance(state: Column, next_edge: Column) -> Column:
        next_state = F.struct(
            (state["visited"] + 1).alias("visited"), next_edge.alias("hop")
        )
        return F.when(
            next_edge["last_step"] == state["hop"]["target"], next_state
        ).otherwise(state)

    entry_edge = F.struct(
        F.lit(None).cast("bigint").alias("last_step"),
        F.col("entry").alias("target"),
        F.lit(None).cast("string").alias("label"),
    )
    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("visited"), entry_edge.alias("hop")
    )
    return (
        blocks.withColumn("_walk", F.aggregate("_hops", initial_state, advance))
        .select(*chain_keys, "_block", "entry", "_walk.visited", "_walk.hop.*")
        .withColumn(
            "goes_on", F.coalesce(_block_id("target") != F.col("_block"), F.lit(False))
        )
        .drop("_block")
    )
