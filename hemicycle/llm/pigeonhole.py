"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1, such that the thresholds sum to d - m + 1.
Two fingerprints within distance d then differ by at most t_i bits in some partition i, however the thresholds are
allocated (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018). Each fingerprint therefore picks the
thresholds with the lowest estimated cost, probes every key within them, and verifies the resulting candidates.
The cost estimates affect only performance, never correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.shipping import ship_package
from hemicycle.operators.joins import fan_out_join, with_group_aggregates
from hemicycle.sources.scratch import materialize

FINGERPRINT_BITS = 64

_CHUNK_SIZE = 256
_HISTOGRAM_BITS = 11
# Probes are shuffled, so each one costs about as much as this many local comparisons.
_PROBE_COST = 16
_PROBE_BATCH_SIZE = 2**19
_ROW_BATCH_SIZE = 2048


class BitPartition(NamedTuple):
    """A subset of bit positions, with the distance tables used to estimate selectivity.

    ``nearby`` has one table per segment of ``bits``, holding the fraction of all fingerprints at each Hamming
    distance from each segment value.
    """

    bits: tuple[int, ...]
    nearby: tuple[np.ndarray, ...]

    @property
    def mask(self) -> np.int64:
        """The partition's bitmask as a signed 64-bit integer."""
        return _build_bitmask(self.bits)

    def share_within(self, bits: np.ndarray) -> np.ndarray:
        """For each row, estimate the fraction of all fingerprints within 0, 1, ... bits of it in this partition."""
        pmf, *other_pmfs = (
            table[_bits_to_ints(bits, segment)]
            for segment, table in zip(_runs(self.bits), self.nearby)
        )
        for other in other_pmfs:
            pmf = np.column_stack(
                [
                    (pmf[:, : distance + 1] * other[:, distance::-1]).sum(axis=1)
                    for distance in range(other.shape[1])
                ]
            )
        return pmf.cumsum(axis=1)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. ``num_partitions`` is the number of
    bit partitions and is derived from the row count by default. Skewed keys are split into chunks that are compared
    across many tasks, and each task reduces its matches to a spanning forest, so a large cluster is never expanded
    into one row per pair.
    """
    ship_package(fingerprints.sparkSession)
    count = fingerprints.count()
    if count < 2:
        return fingerprints.select(
            "fingerprint", F.col("fingerprint").alias("other")
        ).limit(0)
    groups = group_bits(
        _compute_bit_correlations(fingerprints, count),
        num_partitions or choose_partition_count(count, max_distance),
    )
    layout = _build_bit_partitions(fingerprints, count, groups, max_distance)

    keys = F.transform(
        F.lit([int(part.mask) for part in layout]),
        lambda mask: mask.bitwiseAND(F.col("fingerprint")),
    )
    entries = fingerprints.select(
        F.col("fingerprint").alias("other"), F.posexplode(keys).alias("part", "key")
    )
    bucket = F.xxhash64("part", "key").alias("bucket")
    with_sizes = with_group_aggregates(
        entries.select(bucket, "other"), ["bucket"], size=F.count("*")
    )
    chunk = F.pmod(F.xxhash64("other"), F.ceil(F.col("size") / _CHUNK_SIZE)).alias(
        "chunk"
    )
    index = materialize(
        with_sizes.groupBy("bucket", chunk)
        .agg(F.collect_list("other").alias("others"))
        .drop("chunk")
    )

    probes = fingerprints.mapInArrow(
        partial(_generate_probes, layout, count, max_distance),
        "fingerprint bigint, part int, key bigint",
    )
    query = F.col("fingerprint")
    neighbors = F.filter(
        "others",
        lambda other: (other < query)
        & (F.bit_count(query.bitwiseXOR(other)) <= max_distance),
    )
    matches = fan_out_join(probes.select(bucket, query), index, "bucket").select(
        query, neighbors.alias("others")
    )
    return matches.where(F.size("others") > 0).mapInArrow(
        _reduce_to_spanning_forest, "fingerprint bigint, other bigint"
    )


def choose_partition_count(count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer partitions mean more probes but smaller buckets, which pays off as the number of fingerprints grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        budgets = np.array_split(range(max_distance + 1), num_partitions)
        num_probes = sum(
            comb(width, flips) for budget in budgets for flips in range(len(budget))
        )
        return num_probes * (_PROBE_COST + count / 2**width)

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[tuple[int, ...]]:
    """Split the bits into partitions of near-equal width, greedily adding the most correlated unassigned bit to each.

    This confines skew from common bit patterns to a few partitions, whose threshold budget can shift to the others.
    """
    abs_corr = np.abs(correlations).round(9)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), num_partitions)):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each fingerprint, given ``costs[partition, fingerprint, threshold + 1]``.

    A partition with threshold t accounts for t + 1 of the d + 1 differing bits needed to rule out a pair.
    """
    _, count, num_levels = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = np.full((count, num_levels, num_levels), np.inf)
        for used in range(num_levels):
            options[:, used:, used] = (
                min_costs[:, : num_levels - used] + part_costs[:, used, None]
            )
        min_costs = options.min(axis=2)
        choices.append(options.argmin(axis=2))
    remaining = np.full(count, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(count), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _build_bitmask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _runs(bits: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))


def _bits_to_ints(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _summed(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length count arrays that ``count_fn`` computes from the unpacked bits of each batch."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(
                count_fn(_unpack_bits(batch["fingerprint"].to_numpy()))
                for batch in batches
            )
        ).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

    cell_counts = (
        fingerprints.mapInArrow(sum_batches, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    return np.array([count for _, count in sorted(cell_counts.collect())])


def _compute_bit_correlations(fingerprints: DataFrame, count: int) -> np.ndarray:
    joint_probs = (
        _summed(fingerprints, lambda bits: bits.T.astype(np.float64) @ bits).reshape(
            FINGERPRINT_BITS, FINGERPRINT_BITS
        )
        / count
    )
    means = joint_probs.diagonal()
    stddevs = np.sqrt(means * (1 - means)).clip(min=1e-9)
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _build_bit_partitions(
    fingerprints: DataFrame,
    count: int,
    groups: Sequence[tuple[int, ...]],
    max_distance: int,
) -> list[BitPartition]:
    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_bits_to_ints(bits, segment), minlength=1 << len(segment))
                for segment in segments
            ]
        )

    def build_distance_table(frequencies: np.ndarray) -> np.ndarray:
        table = np.zeros((len(frequencies), max_distance + 1))
        table[:, 0] = frequencies
        for bit in range(int(log2(len(frequencies)))):
            table[:, 1:] += table[np.arange(len(frequencies)) ^ (1 << bit), :-1]
        return table

    segments = [segment for group in groups for segment in _runs(group)]
    end_offsets = np.cumsum([1 << len(segment) for segment in segments])
    tables = map(
        build_distance_table,
        np.split(_summed(fingerprints, compute_histograms) / count, end_offsets[:-1]),
    )
    return [
        BitPartition(group, tuple(next(tables) for _ in _runs(group)))
        for group in groups
    ]


def _generate_probes(
    layout: Sequence[BitPartition],
    count: int,
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def estimate_costs(part: BitPartition, bits: np.ndarray) -> np.ndarray:
        num_probes = np.cumsum(
            [float(comb(len(part.bits), flips)) for flips in range(max_distance + 1)]
        )
        return np.pad(
            _PROBE_COST * num_probes + count * part.share_within(bits), [(0, 0), (1, 0)]
        )

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = _unpack_bits(fingerprints)
        thresholds = allocate_thresholds(
            np.array([estimate_costs(part, bits) for part in layout])
        )
        for part_id, (part, part_thresholds) in enumerate(zip(layout, thresholds)):
            for distance in range(part_thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _build_bitmask(flipped)
                        for flipped in combinations(part.bits, distance)
                    ]
                )
                queries = fingerprints[part_thresholds >= distance]
                for chunk in np.array_split(
                    queries, 1 + len(queries) * len(flip_masks) // _PROBE_BATCH_SIZE
                ):
                    keys = ((chunk & part.mask)[:, None] ^ flip_masks).ravel()
                    part_ids = np.full(len(keys), part_id, np.int32)
                    yield pa.record_batch(
                        {
                            "fingerprint": chunk.repeat(len(flip_masks)),
                            "part": part_ids,
                            "key": keys,
                        }
                    )


def _reduce_to_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each slice of matches to one edge from each fingerprint to the minimum of its connected component."""
    for rows in (
        batch.slice(i, _ROW_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), _ROW_BATCH_SIZE)
    ):
        queries = (
            rows["fingerprint"]
            .to_numpy()
            .repeat(rows["others"].value_lengths().to_numpy())
        )
        nodes, edges = np.unique(
            np.concatenate([queries, rows["others"].flatten().to_numpy()]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        edges = edges.reshape(2, -1)
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, ancestors := roots[roots]):
                roots = ancestors
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"fingerprint": nodes[has_parent], "other": nodes[roots][has_parent]}
        )
