"""Test the reusable operators against brute-force references on small datasets with hot keys and nulls."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from hemicycle.operators.bridges import BridgeAggregation
from hemicycle.operators.chains import traverse_chains
from hemicycle.operators.components import connected_components
from hemicycle.operators.dedup import deduplicate_any, deduplicate_latest
from hemicycle.operators.joins import (
    equi_join,
    fan_out_join,
    find_hot_keys,
    lookup_join,
    find_fan_out_keys,
)
from hemicycle.operators.ordering import with_global_row_number
from hemicycle.operators.outliers import (
    find_outliers_iteratively,
    exceeds_threshold,
    with_zscores,
)
from hemicycle.operators.overlap import (
    SimilarityThresholds,
    merge_equivalent_items,
    count_shared_items,
    count_colocated_shared_items,
    build_similarity_edges,
)
from hemicycle.operators.reshape import flatten, count_table_rows
from hemicycle.operators.scores import with_blended_score
from hemicycle.operators.temporal import as_of_join, build_scd2_versions
from hemicycle.sources.tables import literal_table
from tests.support import assert_same_rows, physical_plan, rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NEW_YEAR = datetime(2025, 1, 1)


def largest_task_share(df) -> float:
    sizes = Counter(
        row.task for row in df.select(F.spark_partition_id().alias("task")).collect()
    )
    return max(sizes.values()) / sizes.total()


def sets_to_dataframe(spark, sets: list[set], schema: str):
    return literal_table(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        schema,
    )


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_deduplication_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    records = [
        (1, 1, "a", "x"),
        (1, 3, None, "z"),
        (1, 3, None, "z"),
        (None, 2, "b", None),
        (None, 0, "a", "y"),
    ]
    df = literal_table(
        spark, records, "id int, seq int, p string, q string"
    ).repartition(3)
    assert rows(deduplicate_latest(df, ["id"])) == [
        (1, 3, None, "z"),
        (None, 2, "b", None),
    ]
    deduplicated = rows(deduplicate_any(df, ["id"]))
    assert [row[0] for row in deduplicated] == [1, None] and set(deduplicated) <= set(
        records
    )


def test_deduplication_reduces_before_the_shuffle(spark):
    plan = physical_plan(
        deduplicate_latest(
            spark.range(9).selectExpr("id % 2 AS key", "id AS seq"), ["key"]
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_flatten_names_nested_fields_by_path_and_avoids_collisions(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b', named_struct('c', 1), 'd', 2) AS a, 3 AS a_d, 4 AS `x.y`, 5 AS z"
    )
    assert flatten(nested_df, {"a.b.c": "z"}).first().asDict() == {
        "z": 1,
        "a_d": 2,
        "a_d_": 3,
        "x.y": 4,
        "z_": 5,
    }


def test_row_counts_include_empty_tables(spark):
    assert rows(count_table_rows({"none": spark.range(0), "some": spark.range(3)})) == [
        ("none", 0),
        ("some", 3),
    ]


@pytest.mark.parametrize(
    "how, null_safe",
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", True)],
)
def test_lookup_join_matches_equi_join(spark, at_any_size, how, null_safe):
    facts = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    dimension = literal_table(
        spark,
        [(7, "a"), (7, "b"), (10, "c"), (None, "d"), (999, "e")],
        "key long, label string",
    )
    expected = rows(equi_join(facts, dimension, ["key"], how, null_safe))
    assert rows(lookup_join(facts, dimension, "key", how, null_safe)) == expected


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    facts = spark.range(4000).selectExpr(f"if(id % 4 > 0, {hot_key}, id) AS key", "id")
    with settings(spark, NO_COALESCE_SETTINGS):
        assert (
            largest_task_share(
                lookup_join(
                    facts, spark.range(4000).selectExpr("id AS key", "-id AS x"), "key"
                )
            )
            < 0.3
        )


def test_fan_out_join_emits_each_pair_once_without_skew(spark, as_if_large):
    left = spark.range(60).selectExpr("if(id < 50, 1, id) AS key", "id AS x")
    right = spark.range(70).selectExpr("if(id < 40, 1, id) AS key", "id AS y")
    joined = fan_out_join(left, right, "key")
    assert rows(joined) == rows(left.join(right, "key"))
    assert largest_task_share(joined) < 0.3


def test_unmatched_key_with_too_many_rows_is_hot(spark, as_if_large):
    left = spark.range(40).selectExpr("if(id < 33, 1, id) AS key")
    right = spark.range(30, 40).toDF("key")
    assert rows(find_fan_out_keys(left, right, "key")) == [(1, 3, 1)]


def test_all_hot_keys_are_salted_regardless_of_count(spark, as_if_large):
    facts = spark.range(1500 * 40).selectExpr("id % 1500 AS key", "id")
    assert rows(find_hot_keys(facts, ["key"])) == [(key, 3, 1) for key in range(1500)]
    with settings(spark, NO_COALESCE_SETTINGS):
        joined = lookup_join(
            facts, spark.range(1500).selectExpr("id AS key", "-id AS x"), "key"
        )
        partitioned_rows = rows(joined.select("key", "x", F.spark_partition_id()))
    assert len(partitioned_rows) == 1500 * 40 and all(
        x == -key for key, x, _ in partitioned_rows
    )
    # With eight partitions, all three salts of a key hash to the same one with probability 1/64.
    assert (
        sum(
            num_partitions > 1
            for num_partitions in Counter(
                key for key, *_ in set(partitioned_rows)
            ).values()
        )
        > 1450
    )


@pytest.mark.parametrize("busy", [(0,), (0, 1, 2)])
def test_bridge_aggregation_with_hot_members_matches_brute_force(
    spark, at_any_size, busy
):
    def sample_members() -> list[int]:
        return [member for member in busy if rng.random() < 0.8] + rng.choices(
            range(3, 30), k=2
        )

    rng, ids = Random(2), [*range(14), None]
    facts = {
        (occasion, member): rng.choice([None, 1, 5])
        for occasion in ids
        for member in sample_members()
    }
    memberships = {(group, member) for group in ids for member in sample_members()}
    values_by_cell = defaultdict(list)
    for (occasion, member), value in facts.items():
        for group in (
            group for group, group_member in memberships if group_member == member
        ):
            values_by_cell[occasion, group].append(value)
    expected_cells = {
        (*cell, sum(filter(None, values)) or None)
        for cell, values in values_by_cell.items()
        if len(values) >= 2
    }
    squares_by_group = defaultdict(list)
    for _, group, total in expected_cells:
        squares_by_group[group].append((total or 0) ** 2)

    aggregation = BridgeAggregation(
        via="member", occasion="occasion", group="team", measures=["x"]
    )
    tables = (
        literal_table(
            spark,
            [(*key, value) for key, value in facts.items()],
            "occasion int, member int, x int",
        ),
        literal_table(spark, memberships, "team int, member int"),
    )
    assert Counter(rows(aggregation.listed(*tables))) == Counter(expected_cells)
    totals = aggregation.totals(
        *tables,
        lambda sums: {"n": F.lit(1), "squares": F.zeroifnull(sums["x"] * sums["x"])},
    )
    assert Counter(rows(totals)) == Counter(
        (group, len(squares), sum(squares))
        for group, squares in squares_by_group.items()
    )


def test_bridge_aggregation_avoids_cartesian_product_for_hot_members(spark):
    memberships = spark.range(3 * 60_000).selectExpr(
        "id div 3 AS team", "id % 3 AS member"
    )
    facts = memberships.selectExpr("team AS occasion", "member", "team % 2 AS x")
    totals = BridgeAggregation("member", "occasion", "team", ["x"]).totals(
        facts, memberships, lambda sums: {"x": sums["x"]}
    )
    assert rows(totals.groupBy("x").count()) == [(90_000, 60_000)]


def test_merging_equivalent_items_preserves_shared_counts(spark):
    sets = [{*range(50), 100 + n // 2, 200 + n} for n in range(4)]
    items_df = sets_to_dataframe(spark, sets, "set_id int, item long")
    assert rows(
        merge_equivalent_items(items_df).where("set_id = 0"), "item", "weight"
    ) == [(0, 50), (100, 1), (200, 1)]
    assert rows(count_shared_items(items_df)) == [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(4), 2)
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered = with_global_row_number(
            spark.range(500).repartition(5), "place", [F.desc("id")]
        )
    assert rows(numbered) == [(i + 1, 499 - i) for i in range(500)]


def test_mathematically_equal_scores_tie(spark, at_any_size):
    # In floating point, 0.1 + 0.2 is greater than 0.3.
    counts = literal_table(spark, [(0, 0), (0, 3), (1, 2), (10, 10)], "a long, b long")
    scored = rows(
        with_blended_score(counts, "a", "b"),
        "a",
        "b",
        "score",
        "mean_rank",
        "percent_rank",
    )
    assert [row[2:] for row in scored] == [
        (0, 0.25, 0),
        (0.15, 0.625, 1 / 3),
        (0.15, 0.625, 1 / 3),
        (1, 1, 1),
    ]


def test_single_row_has_zero_score_mean_rank_one_and_percent_rank_zero(spark):
    scored = with_blended_score(
        literal_table(spark, [(4, 9)], "a long, b long"), "a", "b"
    )
    assert rows(scored) == [(4, 9, 0, 0, 0, 1, 0)]


def test_outliers_require_nonzero_variance_and_zscore_strictly_above_threshold(spark):
    groups = {
        "constant": [0.1] * 20,
        "single": [5.0],
        "exactly three": [-0.3, 0.3] + [0.0] * 17,
    }
    groups["out"] = [0.0] * 10 + [100.0]
    values = literal_table(
        spark,
        [(name, x) for name, group in groups.items() for x in group],
        "g string, x double",
    )
    flagged = with_zscores(values, ["g"], "x").where(exceeds_threshold("zscore", 3))
    assert_same_rows(rows(flagged, "g", "zscore"), [("out", 10 / 11**0.5)])


@pytest.mark.parametrize("max_passes", [2, 9])
def test_iterative_sigma_clipping_finds_masked_outliers(spark, max_passes):
    masked_outliers = [float(n % 5) for n in range(40)] + [30.0, -400.0, 5e3, 7e4]
    groups = {"deep": masked_outliers, "calm": [1.0, 2.0], "flat": [0.0] * 12 + [9.0]}
    expected = []
    for name, values in groups.items():
        for pass_no in range(1, max_passes + 1):
            zscores = (
                {x: (x - mean(values)) / stdev(values) for x in values}
                if stdev(values)
                else {}
            )
            expected += [
                (name, x, pass_no, z) for x, z in zscores.items() if abs(z) > 3
            ]
            values = [x for x in values if abs(zscores.get(x, 0)) <= 3]
    records = [(name, x) for name, group in groups.items() for x in group] + [
        (None, 1e9),
        ("deep", None),
    ]
    outliers = find_outliers_iteratively(
        literal_table(spark, records, "g string, x double"), ["g"], "x", 3, max_passes
    )
    assert_same_rows(rows(outliers), expected)


def test_item_in_every_set_pairs_only_colocated_sets(spark, as_if_large):
    sets = [{0, 1, 100 + n // 3} for n in range(30)]
    locations = [{n // 5, (n + 1) // 5} for n in range(30)]
    pairs = count_colocated_shared_items(
        sets_to_dataframe(spark, sets, "set_id int, item long"),
        sets_to_dataframe(spark, locations, "set_id int, place int"),
    )
    actual = {(a, b): shared for a, b, shared in rows(pairs)}
    colocated = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(range(30), 2)
        if locations[a] & locations[b]
    }
    assert colocated.items() <= actual.items()
    assert all(a // 3 == b // 3 for a, b in actual.keys() - colocated.keys())


@pytest.mark.parametrize("seed", [0, 1])
def test_similarity_edges_connect_similar_representatives_and_add_one_edge_per_duplicate(
    spark, at_any_size, seed
):
    def are_similar(left: set, right: set) -> bool:
        return len(left & right) >= max(2, Fraction(3, 10) * len(left | right))

    rng = Random(seed)
    sets = [
        {0} | {int(rng.paretovariate(0.7)) for _ in range(rng.randrange(14))}
        for _ in range(70)
    ]
    sets += [
        {90, 91, 92},
        {90, 91, 92, *range(1000, 1007)},
        {90, 91, 92, *range(2000, 2008)},
    ] + [sets[3]] * 5
    sets += [
        {90, 91, 92, *range(3000, 3007)},
        {80, 81, 4000},
        {80, 81, 4001},
        {80, 81, 4002},
    ]
    shared_items = {
        item
        for item, count in Counter(item for items in sets for item in items).items()
        if count > 1
    }
    signatures = [(len(items), items & shared_items) for items in sets]
    duplicate_edges = [
        (signatures.index(signature), set_id)
        for set_id, signature in enumerate(signatures)
    ]
    duplicate_edges = [
        (first_id, set_id)
        for first_id, set_id in duplicate_edges
        if first_id < set_id and are_similar(sets[first_id], sets[set_id])
    ]
    representatives = sorted(
        set(range(len(sets))) - {set_id for _, set_id in duplicate_edges}
    )

    edges = rows(
        build_similarity_edges(
            sets_to_dataframe(spark, sets, "set_id int, item long"),
            SimilarityThresholds(Fraction(3, 10), 2),
        )
    )
    expected = sorted(
        duplicate_edges
        + [
            (a, b)
            for a, b in combinations(representatives, 2)
            if are_similar(sets[a], sets[b])
        ]
    )
    if at_any_size == "small":
        assert edges == expected
    # With hot items, a similar pair may instead be connected through an anchor set that is similar to both.
    anchors_by_set = {
        set_id: {set_id} | {a for a, b in edges if b == set_id}
        for set_id in range(len(sets))
    }
    assert all(anchors_by_set[a] & anchors_by_set[b] for a, b in expected)
    assert all(are_similar(sets[a], sets[b]) for a, b in edges)
    all_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b])
    ]
    assert reference_components(edges) == reference_components(all_pairs)


def test_near_duplicates_connect_to_anchors_instead_of_pairwise(spark, as_if_large):
    rng = Random(8)
    sets = [set(rng.sample(range(20), 16)) for _ in range(120)]
    edges = rows(
        build_similarity_edges(
            sets_to_dataframe(spark, sets, "set_id int, item long"),
            SimilarityThresholds(Fraction(3, 10), 2),
        )
    )
    assert reference_components(edges) == dict.fromkeys(range(120), 0)
    assert len(edges) < 6 * len(sets)


def test_connected_components_on_path_star_and_random_graphs(spark, at_any_size):
    rng = Random(3)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(400, 460)]
        + [(900, 900)]
    )
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)]
    components = connected_components(
        literal_table(spark, [*edges, (1, None)], "a int, b int").repartition(4)
    )
    assert dict(rows(components)) == reference_components(edges)


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert (
        rows(
            connected_components(
                literal_table(spark, [("a", "a")], "a string, b string")
            )
        )
        == []
    )


def test_chains_are_traversed_across_many_blocks(spark, at_any_size):
    rng = Random(4)
    chains = {
        "long": {
            step: step + rng.choice([1, 1, 2, 3]) if step < 1500 else None
            for step in range(1, 1503)
        },
        "leaping": {1: 700, 2: 700, 700: 9000, 9000: None},
        "cut at a block's edge": {step: step + 1 for step in range(1, 256)},
        "cut inside": {0: 1, 1: 2, 2: 5, 3: None},
        None: {1: None},
        "never started": {2: 3, 3: None},
    }
    expected = {}
    for name, successors in chains.items():
        step, visited = 1, 0
        while step in successors:
            visited += 1
            expected[name], step = (
                visited,
                step,
                f"at {step}",
                successors[step],
            ), successors[step]
    records = [
        (name, step, target, f"at {step}")
        for name, successors in chains.items()
        for step, target in successors.items()
    ]
    traversals = traverse_chains(
        literal_table(
            spark, records, "name string, step int, target int, label string"
        ),
        ["name"],
        1,
    )
    assert {
        row[0]: row[1:]
        for row in rows(traversals, "name", "visited", "last_step", "label", "target")
    } == expected


def test_scd2_versions_start_on_changes_within_and_across_hours(spark):
    rng = Random(5)
    observations, expected = [], []
    for key in range(6):
        times = [
            NEW_YEAR + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(600), 2 + 8 * key))
        ]
        states = rng.choices(["a", "b", None], [6, 1, 1], k=len(times))
        observations += [(key, state, time) for state, time in zip(states, times)]
        change_indices = [
            i for i in range(len(times)) if i == 0 or states[i] != states[i - 1]
        ]
        end_times = [times[i] for i in change_indices[1:]] + [None]
        expected += [
            (key, times[i], end, states[i], end is None)
            for i, end in zip(change_indices, end_times)
        ]
    versions = build_scd2_versions(
        literal_table(spark, observations, "id int, state string, at timestamp"),
        ["id"],
        ["state"],
        "at",
    )
    assert (
        rows(versions, "id", "valid_from", "valid_to", "state", "is_current")
        == expected
    )


def test_as_of_join_finds_latest_state_at_or_before_each_fact(spark, at_any_size):
    rng = Random(6)

    def random_timestamp() -> datetime:
        return NEW_YEAR + timedelta(hours=3 * rng.randrange(200))

    states = {
        (rng.choice([1] * 30 + [2, 3]), random_timestamp()): rng.choice(
            ["a", "b", None]
        )
        for _ in range(150)
    }
    facts = [
        (
            n,
            rng.choice([1, 1, 2, 3, 4, None]),
            rng.choice([random_timestamp()] * 9 + [None]),
        )
        for n in range(300)
    ]
    facts += [
        (n, 1, NEW_YEAR + timedelta(days=9, hours=n % 24)) for n in range(300, 400)
    ]
    facts += [(400, 5, NEW_YEAR + timedelta(days=9)), (401, 5, None)]
    states[5, NEW_YEAR] = "seldom asked for"
    expected = []
    for n, key, event_time in facts:
        valid_from = max(
            (
                valid_from
                for state_key, valid_from in states
                if state_key == key and event_time and valid_from <= event_time
            ),
            default=None,
        )
        expected.append((n, key, event_time, valid_from, states.get((key, valid_from))))
    joined = as_of_join(
        literal_table(spark, facts, "n int, id int, at timestamp"),
        literal_table(
            spark,
            [(*key, state) for key, state in states.items()],
            "id int, since timestamp, state string",
        ),
        "id",
        at="at",
        since="since",
    )
    assert rows(joined) == expected
