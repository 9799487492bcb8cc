"""Exact top-k inner product search using one ball tree per shard (Ram and Gray, KDD 2012).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches
one (shard, block) pair. Shards are searched in batches of increasing size. After each batch, a query's current
k-th best score becomes its threshold (``floor``) for the remaining shards, which prune nodes that can't reach it
and return only better results.
"""

from __future__ import annotations

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hemicycle.llm.shipping import ship_package
from hemicycle.operators.sizes import get_shuffle_partitions
from hemicycle.sources.scratch import drop_materialized, materialize

_LEAF_SIZE = 128
_BATCH_GROWTH_FACTOR = 8
# Size limits for shards and blocks: fewer rows aren't worth the task overhead, and more values strain task memory.
_LEAST_SHARD_ROWS = 8192
_LEAST_BLOCK_ROWS = 4096
_MOST_NUMBERS = 2**23
# Relative tolerance for rounding error, so that floating-point bounds never prune a true result.
_EPSILON = 1e-9
_SENTINEL_ID = np.iinfo(np.int64).max


class BallTreeNode(NamedTuple):
    """A node covering the shard ``rows`` within ``radius`` of ``centre``. ``halves`` holds its children, if any."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallTreeNode, ...]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int | None = None,
    block_queries: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Candidates with the query's own id are
    excluded. Ties are broken by the smaller id, and if there are fewer than ``k`` candidates, all are returned.
    Scores are exact ``bigint`` values if both embedding columns have integer elements, and ``double`` otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated on id and vector; distinct queries with the same id share one ranking.
    If either input is empty, the result is empty.

    Each shard is shuffled once per block and each block once per shard, so by default both sizes scale with the
    inputs, up to the task memory limit. The sizes don't affect the result.
    """
    ship_package(queries.sparkSession)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "bigint" if is_integral else "double"
    queries, candidates = input_dfs = [
        materialize(_select_valid_vectors(df, numeric_type))
        for df in (queries, candidates)
    ]
    num_blocks = _count_partitions(queries, block_queries, _LEAST_BLOCK_ROWS)
    num_shards = _count_partitions(candidates, shard_rows, _LEAST_SHARD_ROWS)
    partition_hash = F.xxhash64("vec_id", "embedding")
    queries = queries.withColumn(
        "block", F.pmod(partition_hash, F.lit(num_blocks)).cast("int")
    )
    candidates = candidates.withColumn(
        "shard", F.pmod(partition_hash, F.lit(num_shards)).cast("int")
    )

    hits_schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k_df = queries.sparkSession.createDataFrame(
        [], f"{hits_schema}, rank int"
    ).limit(0)
    next_shard = 0
    while next_shard < num_shards:
        first_shard = next_shard
        last_shard = min(max(1, next_shard * _BATCH_GROWTH_FACTOR), num_shards) - 1
        thresholds_df = (
            top_k_df.where(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "floor_id", "floor")
        )
        batch_queries = queries.join(thresholds_df, "vec_id", "left")
        batch_queries = batch_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
        )
        batch_candidates = candidates.where(
            F.col("shard").between(first_shard, last_shard)
        )
        batch_candidates = batch_candidates.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        cogrouped = batch_queries.groupBy("shard", "block").cogroup(
            batch_candidates.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(
            partial(_search_shard, k), hits_schema
        ).unionByName(top_k_df.drop("rank"))
        previous_df = top_k_df
        top_k_df = materialize(
            hits_df.withColumn("rank", rank).where(F.col("rank") <= k)
        )
        drop_materialized(previous_df)
        next_shard = last_shard + 1
    for df in input_dfs:
        drop_materialized(df)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def compute_partition_rows(
    num_rows: int, dimensions: int, tasks: int, least: int
) -> int:
    """Return the rows per partition: an even split across tasks, at least ``least``, capped by the memory limit.

    Each row needs memory for its vector and its scores against one leaf.
    """
    return min(
        max(ceil(num_rows / tasks), least),
        ceil(_MOST_NUMBERS / (dimensions + _LEAF_SIZE)),
    )


def _count_partitions(
    vectors_df: DataFrame, partition_rows: int | None, least: int
) -> int:
    num_rows, dimensions = vectors_df.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    partition_rows = partition_rows or compute_partition_rows(
        num_rows, dimensions, get_shuffle_partitions(vectors_df.sparkSession), least
    )
    return max(1, ceil(num_rows / partition_rows))


def _select_valid_vectors(vectors_df: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_df = vectors_df.where(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    ).distinct()


def build_ball_tree(points: np.ndarray, rows: np.ndarray) -> BallTreeNode:
    """Build a ball tree by recursively splitting the rows at the median along the axis between two distant points."""
    node_points = points[rows]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    children = ()
    if len(rows) > _LEAF_SIZE:
        pivot = node_points[distances.argmax()]
        split_axis = (
            node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()] - pivot
        )
        children = tuple(
            build_ball_tree(points, child_rows)
            for child_rows in np.array_split(
                rows[np.argsort(node_points @ split_axis)], 2
            )
        )
    return BallTreeNode(rows, centre, distances.max(), children)


class ShardSearch:
    """Branch-and-bound search for a block of queries. Each query's top k starts as k copies of its threshold."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int):
        self.query_ids = queries["vec_id"].to_numpy()
        self.ids = candidates["vec_id"].to_numpy()
        exact_vectors = _to_matrix(
            pa.concat_arrays(
                [*queries["embedding"].chunks, *candidates["embedding"].chunks]
            )
        )
        self.exact_queries, self.exact_points = np.split(exact_vectors, [len(queries)])
        self.queries, self.points = np.split(
            exact_vectors.astype(np.float64), [len(queries)]
        )
        self.norms = np.linalg.norm(self.queries, axis=1)
        self.slack = _EPSILON * self.norms * np.linalg.norm(self.points, axis=1).max()

        sentinel_score = -_SENTINEL_ID if exact_vectors.dtype.kind == "i" else -np.inf
        self.best_scores = np.repeat(
            queries["floor"].fill_null(sentinel_score).to_numpy()[:, None], k, axis=1
        )
        self.best_ids = np.repeat(
            queries["floor_id"].fill_null(_SENTINEL_ID).to_numpy()[:, None], k, axis=1
        )
        self.found = np.zeros(len(queries), np.int64)
        self.compared = 0
        self._visit(
            build_ball_tree(self.points, np.arange(len(candidates))),
            np.arange(len(queries)),
            np.inf,
        )

    def hits(self) -> pa.Table:
        """Return up to k results per query from this shard that beat the query's threshold."""
        is_hit = np.arange(self.best_ids.shape[1]) < self.found[:, None]
        query_ids = np.repeat(self.query_ids, is_hit.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.best_ids[is_hit],
                "score": self.best_scores[is_hit],
            }
        )

    def _visit(
        self,
        node: BallTreeNode,
        active_queries: np.ndarray,
        upper_bounds: np.ndarray | float,
    ) -> None:
        active_queries = active_queries[upper_bounds >= self._needed(active_queries)]
        if not len(active_queries):
            return
        if not node.halves:
            self._scan(node.rows, active_queries)
            return
        left, right = node.halves
        vectors = self.queries[active_queries]
        norms = self.norms[active_queries]
        left_bounds, right_bounds = (
            vectors @ child.centre + norms * child.radius for child in node.halves
        )
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        self._visit(left, active_queries[left_first], left_bounds[left_first])
        self._visit(right, active_queries, right_bounds)
        self._visit(left, active_queries[~left_first], left_bounds[~left_first])

    def _needed(self, active_queries: np.ndarray) -> np.ndarray:
        return self.best_scores[active_queries, -1] - self.slack[active_queries]

    def _scan(self, rows: np.ndarray, active_queries: np.ndarray) -> None:
        """Prefilter a leaf in floating point, rescore the remaining pairs exactly, and update each query's top k."""
        self.compared += len(rows) * len(active_queries)
        query_idx, point_idx = np.nonzero(
            self.queries[active_queries] @ self.points[rows].T
            >= self._needed(active_queries)[:, None]
        )
        query_idx = active_queries[query_idx]
        point_idx = rows[point_idx]
        scores = np.empty(len(query_idx), self.best_scores.dtype)
        ids = self.ids[point_idx]
        for start in range(0, len(query_idx), _LEAF_SIZE * 8):
            chunk = slice(start, start + _LEAF_SIZE * 8)
            scores[chunk] = (
                self.exact_queries[query_idx[chunk]]
                * self.exact_points[point_idx[chunk]]
            ).sum(axis=1)
        kth_score = self.best_scores[query_idx, -1]
        kth_id = self.best_ids[query_idx, -1]
        is_better = (ids != self.query_ids[query_idx]) & (
            (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        )
        if not is_better.any():
            return

        k = self.best_ids.shape[1]
        updated_queries, new_hit_counts = np.unique(
            query_idx[is_better], return_counts=True
        )
        query_idx = np.concatenate(
            [query_idx[is_better], np.repeat(updated_queries, k)]
        )
        scores = np.concatenate(
            [scores[is_better], self.best_scores[updated_queries].ravel()]
        )
        ids = np.concatenate([ids[is_better], self.best_ids[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.best_scores[updated_queries], self.best_ids[updated_queries] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
        self.found[updated_queries] += new_hit_counts


def _search_shard(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    if not len(queries) or not len(candidates):
        return queries.select(["vec_id", "floor_id", "floor"]).rename_columns(
            ["query_id", "vec_id", "score"]
        )[:0]
    return ShardSearch(queries, candidates, k).hits()


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
