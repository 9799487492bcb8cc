"""Aggregate facts over a many-to-many bridge table.

``facts`` has one row per occasion and member, and the bridge has one per group and member. A cell is an
(occasion, group) pair and aggregates the facts of that group's members on that occasion. A cell qualifies
only if at least two members have a fact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.columns import set_fingerprint
from hemicycle.operators.joins import (
    fan_out_join,
    get_hottest_key,
    split_hot_and_cold,
    lookup_join,
    find_fan_out_keys,
    tiled_join,
)
from hemicycle.sources.scratch import materialize

_MEMBER_COUNT_COL = "_members"


@dataclass(frozen=True)
class BridgeAggregation:
    """A bridge aggregation defined by its member (``via``), ``occasion``, ``group`` and ``measures`` columns."""

    via: str
    occasion: str
    group: str
    measures: Sequence[str]

    def listed(self, facts: DataFrame, bridge: DataFrame) -> DataFrame:
        """Return one row per qualifying cell, with its measures summed.

        The joined rows are never materialized, and each task pre-aggregates them before the shuffle.

        A member in most occasions and most groups would alone produce the cross product of the two. Since one
        member is not enough for a cell to qualify, the hottest member is excluded from the join and added
        afterwards to the cells produced by the other members.
        """
        cell_keys = [self.occasion, self.group]
        hot_keys = find_fan_out_keys(facts, bridge, self.via)
        if hot_keys is None:
            return (
                self._summed(self._packed_join(facts, bridge), cell_keys)
                .where(_has_multiple_members())
                .drop(_MEMBER_COUNT_COL)
            )

        is_hottest = F.col(self.via) == get_hottest_key(hot_keys)[0]
        (hot_facts, cold_facts), (hot_bridge, cold_bridge) = split_hot_and_cold(
            facts, hot_keys
        ), split_hot_and_cold(bridge, hot_keys)
        hot_joined = tiled_join(
            hot_facts.where(~is_hottest),
            hot_bridge.where(~is_hottest),
            self.via,
            hot_keys,
        )
        cells = self._summed(
            self._packed_join(cold_facts, cold_bridge).unionByName(hot_joined),
            cell_keys,
        )
        hottest_groups = bridge.where(is_hottest).select(
            self.group, F.lit(True).alias("_belongs")
        )
        fact_struct = F.struct(F.lit(1).alias(_MEMBER_COUNT_COL), *self.measures).alias(
            "_fact"
        )
        hottest_facts = facts.where(is_hottest).select(self.occasion, fact_struct)
        cells = lookup_join(cells, hottest_groups, self.group, null_safe=True)
        cells = lookup_join(cells, hottest_facts, self.occasion, null_safe=True)
        combined_sums = self._plus(F.when(F.col("_belongs"), F.col("_fact")))
        return (
            cells.select(*cell_keys, *combined_sums)
            .where(_has_multiple_members())
            .drop(_MEMBER_COUNT_COL)
        )

    def totals(
        self,
        facts: DataFrame,
        bridge: DataFrame,
        score_fn: Callable[[Column], Mapping[str, Column]],
        sizing_inputs: tuple[DataFrame, DataFrame] | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the scores of each group's qualifying cells. ``score_fn`` computes them from a struct of a cell's measures.

        Hot members would produce a cell for nearly every occasion and group. To avoid that, groups with the same
        hot members form an equivalence class, as do occasions with the same hot-member facts, and only the classes
        are aggregated. Cells in which a cold member has a fact then contribute a correction to their class's result.

        If the two inputs are expensive to compute, pass cheaper supersets of their rows as ``sizing_inputs``. Hot
        members are then detected there, which doesn't affect the result, and the facts are computed only once.
        ``sizes`` optionally provides precomputed fact and group counts per member.
        """

        def score_if_qualifying(cell_sums: Column) -> dict[str, Column]:
            return {
                name: F.when(_has_multiple_members(cell_sums), score)
                for name, score in score_fn(cell_sums).items()
            }

        def sum_by_key(
            df: DataFrame, key: str, values: Mapping[str, Column]
        ) -> DataFrame:
            return df.groupBy(key).agg(
                *(F.sum(value).alias(name) for name, value in values.items())
            )

        cell_keys = [self.occasion, self.group]
        sums_struct = F.struct(_MEMBER_COUNT_COL, *self.measures)
        hot_keys = find_fan_out_keys(
            *(sizing_inputs or (facts, bridge)), self.via, sizes
        )
        if hot_keys is None:
            return sum_by_key(
                self._summed(self._packed_join(facts, bridge), cell_keys).where(
                    _has_multiple_members()
                ),
                self.group,
                score_fn(sums_struct),
            )

        facts = materialize(facts) if sizing_inputs else facts
        (hot_facts, cold_facts), (hot_bridge, cold_bridge) = split_hot_and_cold(
            facts, hot_keys
        ), split_hot_and_cold(bridge, hot_keys)
        class_keys = ["_occasion_class", "_group_class"]
        occasion_classes, class_facts = _build_equivalence_classes(
            hot_facts, self.occasion, [self.via, *self.measures], class_keys[0]
        )
        group_classes, class_bridge = _build_equivalence_classes(
            hot_bridge, self.group, [self.via], class_keys[1]
        )
        class_cells = materialize(
            self._summed(fan_out_join(class_facts, class_bridge, self.via), class_keys)
        )

        weights = occasion_classes.groupBy(class_keys[0]).agg(
            F.count("*").alias("_weight")
        )
        weighted_scores = {
            name: score * F.col("_weight")
            for name, score in score_fn(sums_struct).items()
        }
        class_totals = sum_by_key(
            lookup_join(
                class_cells.where(_has_multiple_members()), weights, class_keys[0]
            ),
            class_keys[1],
            weighted_scores,
        )
        base_totals = lookup_join(
            group_classes, class_totals, class_keys[1], "inner"
        ).drop(class_keys[1])

        cells = materialize(
            self._summed(self._packed_join(cold_facts, cold_bridge), cell_keys)
        )
        cells = lookup_join(
            lookup_join(cells, occasion_classes, self.occasion, null_safe=True),
            group_classes,
            self.group,
            null_safe=True,
        )
        cells = lookup_join(
            cells,
            class_cells.select(*class_keys, sums_struct.alias("_hot")),
            class_keys,
        )
        combined_sums = F.struct(*self._plus(F.col("_hot")))
        hot_scores = score_if_qualifying(F.col("_hot"))
        deltas = (
            (F.zeroifnull(score) - F.zeroifnull(hot_scores[name])).alias(name)
            for name, score in score_fn(combined_sums).items()
        )
        corrections = cells.where(_has_multiple_members(combined_sums)).select(
            self.group, *deltas
        )
        return sum_by_key(
            base_totals.unionByName(corrections),
            self.group,
            {name: F.col(name) for name in hot_scores},
        )

    def _summed(self, joined: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.measures)
        return joined.groupBy(*cell_keys).agg(
            F.count("*").alias(_MEMBER_COUNT_COL), *sums
        )

    def _plus(self, other: Column) -> list[Column]:
        names = [_MEMBER_COUNT_COL, *self.measures]
        return [
            F.coalesce(F.col(name) + other[name], name, other[name]).alias(name)
            for name in names
        ]

    def _packed_join(self, facts: DataFrame, bridge: DataFrame) -> DataFrame:
        """Join each fact to every group of its member. The inputs must not contain hot members.

        A cold member has a bounded number of groups. They are attached to the fact as one array and exploded
        only after rebalancing by occasion, so the exploded rows are aggregated in the task that produces them.
        """
        groups = F.collect_list(F.struct(self.group)).alias("_groups")
        groups_by_member = (
            bridge.where(F.isnotnull(self.via)).groupBy(self.via).agg(groups)
        )
        return (
            facts.join(groups_by_member, self.via)
            .hint("rebalance", self.occasion)
            .select(*facts.columns, F.inline("_groups"))
        )


def _has_multiple_members(cell_sums: Column | None = None) -> Column:
    return (
        F.col(_MEMBER_COUNT_COL) if cell_sums is None else cell_sums[_MEMBER_COUNT_COL]
    ) >= 2


def _build_equivalence_classes(
    df: DataFrame, key_col: str, value_cols: Sequence[str], class_col: str
) -> tuple[DataFrame, DataFrame]:
    """Group keys with identical sets of rows into classes. Return the key-to-class mapping and each class's rows."""
    df = materialize(df)
    key_classes = materialize(
        df.groupBy(key_col).agg(
            set_fingerprint(F.to_json(F.struct(*value_cols))).alias(class_col)
        )
    )
    return key_classes, materialize(
        lookup_join(df, key_classes, key_col, null_safe=True)
        .select(class_col, *value_cols)
        .distinct()
    )
