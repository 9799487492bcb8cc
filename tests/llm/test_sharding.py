"""Tests for resharding: min-cost flow against the known optimum, and output files against the input data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemicycle.llm.flow import FlowNetwork
from hemicycle.llm.queries import resharding
from hemicycle.llm.sharding import infer_layout, plan_transfers, read_shards, reshard
from hemicycle.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    stored,
    with_conflicting_columns,
)
from tests.support import get_data_file_mtimes, rows


@pytest.mark.parametrize("seed", range(5))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng, network = Random(seed), FlowNetwork()
    costs = [[rng.randint(1, 20) for _ in range(5)] for _ in range(5)]
    for row in range(5):
        network.connect("source", ("row", row), 1)
        network.connect(("column", row), "sink", 1)
        for column in range(5):
            network.connect(("row", row), ("column", column), 1, costs[row][column])
    total_cost = sum(
        costs[path[0][1]][path[1][1]] * amount
        for path, amount in network.cheapest_flow("source", "sink")
    )
    assert total_cost == min(
        sum(costs[row][column] for row, column in enumerate(assignment))
        for assignment in permutations(range(5))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 10**12), max_size=8),
    st.lists(st.integers(1, 5), min_size=1, max_size=8),
)
def test_transfer_plan_minimises_bytes_moved_across_shards_and_zones(sizes, capacities):
    transfers = plan_transfers(
        dict(enumerate(sizes)), capacities, zone_of=lambda shard: shard % 2
    )
    new_sizes, zone_surplus = Counter(), Counter()
    for src, dst, size in transfers:
        new_sizes[dst] += size
        zone_surplus.update({src % 2: size})
        zone_surplus.update({dst % 2: -size})
    assert all(
        abs(new_sizes[shard] - sum(sizes) * capacity / sum(capacities)) < 1.01
        for shard, capacity in enumerate(capacities)
    )
    surplus = sum(max(0, size - new_sizes[shard]) for shard, size in enumerate(sizes))
    assert sum(size for src, dst, size in transfers if src != dst) == surplus
    assert sum(size for src, dst, size in transfers if src % 2 != dst % 2) == abs(
        zone_surplus[0]
    )


def test_resharding_balances_sample_without_data_loss(spark, sample_dir, sample):
    actual = rows(resharding(spark, sample_dir))
    texts = {doc_id: row["text"].encode() for doc_id, row in sorted(sample.items())}
    assert [row[:4] for row in actual] == [
        (doc_id, len(text) + 8, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    sizes, slots = Counter(), defaultdict(list)
    for _, size, _, _, shard, slot, _ in actual:
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max(row[1] for row in actual)
        for shard in range(24)
    )


def test_rewrites_only_files_that_lose_rows_and_supports_removing_shards(
    spark, tmp_path
):
    table_path = str(tmp_path / "my [table]")
    for ids in (range(30), range(30, 120)):
        literal_table(
            spark, [(n, "é" * 46) for n in ids], "doc_id int, text string"
        ).coalesce(1).write.save(f"{table_path}/from-{ids[0]}")
    initial_layout = infer_layout(
        spark, table_path.replace("[", r"\[").replace("]", r"\]")
    )
    initial_mtimes = get_data_file_mtimes(table_path)
    grown_layout = reshard(spark, initial_layout, [1, 1, 2], str(tmp_path / "grown"))
    assert (
        grown_layout.files[0] == initial_layout.files[0]
        and get_data_file_mtimes(table_path) == initial_mtimes
    )
    expected = [(n, min(n // 30, 2), n % 30 if n < 60 else n - 60) for n in range(120)]
    assert rows(read_shards(spark, grown_layout), "doc_id", "shard", "slot") == expected
    assert (
        reshard(spark, grown_layout, [1, 1, 2], str(tmp_path / "unused"))
        == grown_layout
    )

    shrunk_layout = reshard(spark, grown_layout, [1, 1], str(tmp_path / "shrunk"))
    assert set(grown_layout.files[:2]) < set(shrunk_layout.files)
    assert rows(read_shards(spark, shrunk_layout), "shard", "slot") == [
        divmod(n, 60) for n in range(120)
    ]


def test_preserves_edge_case_long_and_duplicate_rows_with_all_columns(spark, tmp_path):
    docs_df = make_corpus(spark, [*EDGE_CASE_TEXTS, "long " * 200_000]).selectExpr(
        "nullif(doc_id, 1) AS doc_id", "text"
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df),
        "shard",
        "row",
        "url",
        "place",
        "size",
        "cuts",
        "_metadata",
    )
    layout = infer_layout(spark, f"{stored(docs_df, tmp_path, 'docs')}/docs.parquet")
    resharded_df = read_shards(
        spark, reshard(spark, layout, [1, 0, 1], str(tmp_path / "moved"))
    )
    assert rows(resharded_df.drop("shard", "slot")) == rows(docs_df.drop("shard"))
    assert rows(resharded_df.where("length(text) > 1000"), "shard") == [(0,), (2,)]


def test_handles_empty_table_and_rejects_zero_capacity(spark, tmp_path):
    assert (
        rows(resharding(spark, stored(make_corpus(spark, []), tmp_path, "documents")))
        == []
    )
    with pytest.raises(ValueError, match="capacities"):
        plan_transfers({0: 5}, [0])
