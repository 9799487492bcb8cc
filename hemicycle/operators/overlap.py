"""Set overlap and similarity joins over distinct (``set_id``, ``item``) rows."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.columns import set_fingerprint
from hemicycle.operators.joins import (
    fan_out_join,
    split_hot_and_cold,
    lookup_join,
    find_fan_out_keys,
    tiled_join,
    with_group_aggregates,
)
from hemicycle.sources.scratch import materialize


def _suffix_join_sides(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    return [
        df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in df.columns if name != "item"}
        )
        for df, suffix in ((left, "a"), (right, "b"))
    ]


def _join_on_item(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per item shared by a set in ``left`` (columns ``*_a``) and a set in ``right`` (``*_b``)."""
    return fan_out_join(*_suffix_join_sides(left, right), "item").drop("item")


def _count_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*matches.columns).agg(F.count("*").alias("shared"))


def find_canonical_set_ids(df: DataFrame) -> DataFrame:
    """Map each ``set_id`` to its canonical ID (``first``), the lowest ID among sets with identical items."""
    sets = materialize(
        df.groupBy("set_id").agg(set_fingerprint("item").alias("fingerprint"))
    )
    return with_group_aggregates(sets, ["fingerprint"], first=F.min("set_id")).select(
        "set_id", "first"
    )


def merge_equivalent_items(df: DataFrame) -> DataFrame:
    """Deduplicate items that belong to exactly the same sets, keeping the lowest with their count as ``weight``."""
    items = df.groupBy("item").agg(set_fingerprint("set_id").alias("fingerprint"))
    canonical_items = items.groupBy("fingerprint").agg(
        F.min("item").alias("item"), F.count("*").alias("weight")
    )
    return lookup_join(df, canonical_items.drop("fingerprint"), "item", "inner")


def count_shared_items(df: DataFrame) -> DataFrame:
    """Count the common items (``shared``) of each pair of overlapping sets, with ``set_id_a`` < ``set_id_b``.

    Any other columns must be set-level attributes; they are carried through with the same suffixes. Sets are
    joined on ``item``, so disjoint sets are never compared. Items that belong to the same sets are merged
    before the join, and hot items are spread across tasks.
    """
    merged = materialize(merge_equivalent_items(df))
    matches = _join_on_item(merged, merged.drop("weight")).where("set_id_a < set_id_b")
    return matches.groupBy(*matches.drop("weight_a").columns).agg(
        F.sum("weight_a").alias("shared")
    )


def count_colocated_shared_items(df: DataFrame, places: DataFrame) -> DataFrame:
    """Like :func:`count_shared_items`, for when only sets that share a ``place`` matter; other pairs may be omitted.

    ``places`` has distinct (``set_id``, ``place``) rows. A hot item would pair every set that contains
    it, so hot items are joined on both item and place.
    """

    def count_overlaps(memberships: DataFrame) -> DataFrame:
        return _count_matches(
            tiled_join(*_suffix_join_sides(memberships, memberships), "item", None)
            .where("set_id_a < set_id_b")
            .drop("item")
        )

    hot_keys = find_fan_out_keys(df, df, "item")
    if hot_keys is None:
        return count_overlaps(df)
    hot_df, cold_df = split_hot_and_cold(df, hot_keys)
    cold_counts = count_overlaps(cold_df)
    hot_by_place = fan_out_join(
        materialize(merge_equivalent_items(hot_df)), places, "set_id"
    )
    hot_by_place = materialize(
        hot_by_place.withColumns(
            {"via": F.col("item"), "item": F.xxhash64("item", "place")}
        ).drop("place")
    )
    hot_matches = (
        _join_on_item(hot_by_place, hot_by_place)
        .where("set_id_a < set_id_b AND via_a = via_b")
        .distinct()
    )
    hot_counts = hot_matches.withColumn("shared", F.col("weight_a"))
    pair_cols = [name for name in cold_counts.columns if name != "shared"]
    return (
        cold_counts.union(hot_counts.select(*cold_counts.columns))
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
    )


class SimilarityThresholds(NamedTuple):
    """Minimum intersection size (``min_shared``) and Jaccard index (``min_jaccard``) for two sets to be similar."""

    min_jaccard: Fraction
    min_shared: int

    def is_met(self, shared: Column, union_size: Column) -> Column:
        """Check both thresholds using exact integer arithmetic."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        return (shared >= self.min_shared) & (
            shared * denominator >= union_size * numerator
        )

    def is_met_by_pair(self, shared: Column) -> Column:
        """Check both thresholds for two sets with sizes ``size_a`` and ``size_b``."""
        return self.is_met(shared, F.col("size_a") + F.col("size_b") - shared)


def build_similarity_edges(
    df: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Build edges (``set_id_a``, ``set_id_b``) with the same connected components as the graph of all similar pairs.

    Similar sets of equal size that are identical, or differ only in items no other set has, are duplicates.
    They are detected by fingerprint and linked to a canonical set, and only that set is compared with
    the others. This avoids a quadratic number of pairs for a large group of duplicates.
    """
    df = materialize(with_group_aggregates(df, ["item"], frequency=F.count("*")))
    is_common = F.col("frequency") > 1
    size = F.col("size")
    common_count = F.col("common")
    fingerprint = set_fingerprint(F.when(is_common, F.col("item"))).alias("fingerprint")
    sets = df.groupBy("set_id").agg(
        F.count("*").alias("size"), F.count_if(is_common).alias("common"), fingerprint
    )
    sets = with_group_aggregates(
        sets.where(thresholds.is_met(common_count, size)),
        ["size", "fingerprint"],
        first=F.min("set_id"),
    )
    is_duplicate = (F.col("set_id") != F.col("first")) & thresholds.is_met(
        common_count, 2 * size - common_count
    )
    sets = materialize(
        sets.select("first", "set_id", "size", is_duplicate.alias("is_copy"))
    )

    deduplicated = lookup_join(
        df.where(is_common),
        sets.where("NOT is_copy").select("set_id", "size"),
        "set_id",
        "inner",
    )
    return _find_similar_pairs(deduplicated, thresholds).union(
        sets.where("is_copy").select("first", "set_id")
    )


def _find_similar_pairs(df: DataFrame, thresholds: SimilarityThresholds) -> DataFrame:
    """Run an exact similarity join using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

    A set that must share k items must share one outside its k - 1 most frequent. Those form its suffix
    and generate no candidates, so an item in nearly every set adds no join cost. If a prefix item is still
    hot, two sets that are both similar to its anchor set are already connected and are not paired.
    """
    df = materialize(_with_suffix_bounds(df, thresholds))
    prefixes = df.where("frequency <= cut").drop("frequency")
    hot_keys = find_fan_out_keys(prefixes, prefixes, "item")
    if hot_keys is None:
        return _verify_candidates(
            tiled_join(*_suffix_join_sides(prefixes, prefixes), "item", None).drop(
                "item"
            ),
            df,
            thresholds,
        )

    hot_prefixes, _ = split_hot_and_cold(prefixes, hot_keys)
    anchors = materialize(
        hot_prefixes.groupBy("item").agg(
            F.min_by("set_id", F.xxhash64("set_id")).alias("anchor")
        )
    )
    set_items = df.select("set_id", "item", "size")
    anchor_items = lookup_join(
        set_items, anchors.select("anchor").toDF("set_id"), "set_id", "left_semi"
    )
    anchor_edges = _count_matches(_join_on_item(anchor_items, set_items)).where(
        thresholds.is_met_by_pair(F.col("shared"))
    )
    anchor_edges = materialize(anchor_edges.select("set_id_a", "set_id_b"))

    anchor_flags = anchor_edges.toDF("anchor", "set_id").withColumn(
        "is_near", F.lit(True)
    )
    flagged = materialize(
        lookup_join(
            lookup_join(prefixes, anchors, "item"), anchor_flags, ["anchor", "set_id"]
        )
    )
    anchored, unanchored = (
        flagged.where(condition).select(*prefixes.columns)
        for condition in ("is_near", "is_near IS NULL")
    )
    return _verify_candidates(
        _join_on_item(unanchored, prefixes).unionByName(
            _join_on_item(anchored, unanchored)
        ),
        df,
        thresholds,
    ).union(anchor_edges)


def _with_suffix_bounds(df: DataFrame, thresholds: SimilarityThresholds) -> DataFrame:
    """Add each set's frequency cutoff (``cut``), above which items are in its suffix, and suffix length (``tail``)."""
    # One row per distinct frequency in a set: at most about sqrt(2n) per set for n memberships in total.
    frequency_counts = df.groupBy("set_id", "size", "frequency").agg(
        F.count("*").alias("_items")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("frequency"))
    cutoffs = (
        frequency_counts.withColumn(
            "_commoner", F.sum("_items").over(frequency_window) - F.col("_items")
        )
        .where(~thresholds.is_met(F.col("_commoner"), F.col("size")))
        .groupBy("set_id")
        .agg(F.min("frequency").alias("cut"), F.max("_commoner").alias("tail"))
    )
    return lookup_join(df, cutoffs, "set_id", "inner")


def _verify_candidates(
    prefix_matches: DataFrame, df: DataFrame, thresholds: SimilarityThresholds
) -> DataFrame:
    """Return the candidate pairs that meet the thresholds once suffix matches are counted.

    Any shared item missed by the prefix join is in the suffix of the set with the lower cutoff.
    """
    a = F.col("set_id_a")
    b = F.col("set_id_b")
    shared = F.col("shared")
    a_has_lower_cutoff = F.col("cut_a") <= F.col("cut_b")
    suffix_length = F.when(a_has_lower_cutoff, F.col("tail_a")).otherwise(
        F.col("tail_b")
    )
    candidates = materialize(
        _count_matches(
            prefix_matches.where(
                (a < b) & thresholds.is_met_by_pair(F.least("size_a", "size_b"))
            )
        )
        .where(thresholds.is_met_by_pair(shared + suffix_length))
        .withColumn("set_id", F.when(a_has_lower_cutoff, a).otherwise(b))
    )
    pair_cols = ["set_id_a", "set_id_b", "size_a", "size_b"]
    suffixes = df.where("frequency > cut").select("set_id", "item")
    suffix_matches = (
        fan_out_join(candidates.select(*pair_cols, "set_id"), suffixes, "set_id")
        .withColumn("set_id", F.when(F.col("set_id") == a, b).otherwise(a))
        .join(df, ["set_id", "item"], "left_semi")
        .select(*pair_cols, F.lit(1).alias("shared"))
    )
    totals = (
        candidates.select(*pair_cols, shared)
        .union(suffix_matches)
        .groupBy(*pair_cols)
        .agg(F.sum(shared).alias("shared"))
    )
    return totals.where(thresholds.is_met_by_pair(shared)).select(a, b)
