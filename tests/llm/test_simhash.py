"""Tests for SimHash fingerprints, edges and near-duplicate groups against a brute-force pairwise reference."""

from __future__ import annotations

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hemicycle.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_bits,
    find_spanning_edges,
)
from hemicycle.llm.queries import near_duplicates
from hemicycle.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from hemicycle.sources.scratch import materialize
from hemicycle.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, settings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_pairs(fingerprints: dict, distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def test_near_duplicates_match_brute_force_on_sample(spark, sample_dir, sample):
    fingerprints = {
        doc_id: plain_fingerprint(row["text"]) for doc_id, row in sorted(sample.items())
    }
    groups = reference_components(fingerprints, find_near_pairs(fingerprints, 4))
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert rows(near_duplicates(spark, sample_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]


def test_fingerprint_matches_reference_for_edge_case_short_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\x0bB ",
        "a\x1cb",
        "Ä b c d",
        "a b c d e",
        "la " * 70_000,
        generate_text(1, 70_000),
    ]
    actual = rows(make_corpus(spark, texts).select("doc_id", fingerprint("text")))
    assert [value % 2**64 for _, value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("distance, parts", [(4, None), (4, 3), (2, 2), (3, 7)])
def test_spanning_edges_preserve_connected_components_with_fewer_edges(
    spark, distance, parts
):
    def flip_random_bits(value: int, bits: range, max_flips: int) -> int:
        return value ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    rng = Random(distance)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    values = {
        flip_random_bits(center, range(64), distance + 1)
        for center in centers
        for _ in range(4)
    }
    values |= {flip_random_bits(centers[2], range(20, 40), 4) for _ in range(900)}
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = materialize(
        literal_table(spark, zip(fingerprints), "fingerprint bigint").coalesce(2)
    )
    with settings(spark, {"spark.hemicycle.rowsPerTask": "400"}):
        edges = rows(find_spanning_edges(fingerprints_df, distance, parts))
    pairs = find_near_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < min(len(pairs), 8 * len(fingerprints))


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 40, 6)).cumsum(axis=2)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and len(
        {tuple(row_thresholds) for row_thresholds in thresholds.T}
    ) > 3
    for row, row_thresholds in enumerate(thresholds.T):
        allocations = [
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert costs[range(3), row, row_thresholds + 1].sum() == pytest.approx(
            min(costs[range(3), row, a].sum() for a in allocations)
        )


def test_correlated_bits_share_a_partition_and_partition_count_decreases_with_corpus_size():
    bit_clusters = np.arange(64) % 4
    assert {
        frozenset(bit_clusters[list(partition)])
        for partition in group_bits(1.0 * (bit_clusters[:, None] == bit_clusters), 4)
    } == {frozenset([cluster]) for cluster in range(4)}
    assert [
        choose_partition_count(count, 4) for count in (10**3, 10**7, 10**11)
    ] == [5, 3, 2]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 5000)
    other_text = generate_text(2, 50)
    input_rows = [
        (5, long_text),
        (3, long_text + " end"),
        (None, long_text),
        (3, other_text),
        (3, other_text),
        (8, None),
        (7, " "),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        literal_table(spark, input_rows, "doc_id int, text string"),
        "fingerprint",
        "row_id",
        "rank",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        set(rows(deduplicated_df, "doc_id", "text"))
        == {input_rows[1], input_rows[3], input_rows[6], input_rows[7]}
        and deduplicated_df.count() == 4
    )
    groups = rows(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [(3, 3)] * 3 + [(5, 3), (7, 7), (8, 7), (None, 3), (None, None)]
    assert rows(near_duplicate_groups(docs_df.limit(0))) == []
