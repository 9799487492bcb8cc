"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa

from hemicycle.llm import queries
from hemicycle.llm.search import ShardSearch, compute_partition_rows, top_k_search
from hemicycle.sources.tables import literal_table
from tests.llm.support import query_expected_rows, stored, with_conflicting_columns
from tests.support import rows


def brute_force_top_k(
    query_vectors: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query_vector in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors
        )
        top_k = [(vec_id, -score) for score, vec_id in scores if vec_id != query_id][:k]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, start=1)]
    return results


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert rows(queries.top_k_search(spark, sample_dir)) == query_expected_rows(
        sample_dir, "embeddings", "top_k_search"
    )


def test_sharded_search_is_exact_with_ties_duplicates_and_large_scores(spark):
    rng = Random(1)
    vectors = [
        (n, [rng.randint(-3, 3) for _ in range(4)] if n % 3 else [2, 2, 2, 2])
        for n in range(1800)
    ]
    vectors += [(2000 + n, [2**30, n % 2]) for n in range(9)] + [
        (3000, []),
        (3100, [0, 0, 0, 0, 7]),
    ]
    vectors_df = literal_table(
        spark, vectors + vectors[:50], "vec_id bigint, embedding array<bigint>"
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "shard", "block", "score", "floor"
    )
    result_df = top_k_search(
        vectors_df.where("vec_id % 100 = 0"),
        vectors_df,
        5,
        shard_rows=200,
        block_queries=8,
    )
    assert rows(result_df) == brute_force_top_k(
        [row for row in vectors if row[0] % 100 == 0], vectors, 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    vectors = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [-0.25, 0.0]),
        (None, [1.0, 1.0]),
        (20, None),
    ]
    vectors += [(40, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0])]
    vectors_df = literal_table(spark, vectors, "vec_id bigint, embedding array<float>")
    data_dir = stored(vectors_df, tmp_path, "embeddings")
    assert rows(queries.top_k_search(spark, data_dir)) == [
        (0, 1, 1, 1984),
        (0, 2, 2, -512),
    ]
    assert rows(top_k_search(vectors_df.where("vec_id >= 2"), vectors_df, 1)) == [
        (2, 1, 0, -0.125)
    ]
    assert (
        rows(top_k_search(vectors_df, vectors_df.limit(0), 3))
        == rows(top_k_search(vectors_df.limit(0), vectors_df, 3))
        == []
    )


def test_bounds_prune_distant_clusters_and_score_threshold_prunes_entire_shard():
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(16, 8)).repeat(256, axis=0) + rng.normal(size=(4096, 8)) / 100
    )
    shard = pa.table({"vec_id": np.arange(4096), "embedding": points.tolist()})

    def count_comparisons(score_threshold: float | None) -> int:
        query_table = shard[:10].append_column(
            "floor", pa.array([score_threshold] * 10, pa.float64())
        )
        return ShardSearch(
            query_table.append_column("floor_id", pa.nulls(10, pa.int64())), shard, 5
        ).compared

    assert 0 == count_comparisons(1000) < count_comparisons(None) < 10 * 4096 / 4


def test_shard_size_grows_with_row_count_up_to_task_memory_limit():
    sizes = [
        compute_partition_rows(num_rows, 64, tasks=100, least=8192)
        for num_rows in (0, 2 * 10**6, 10**8, 10**10)
    ]
    assert sizes == [8192, 20_000, 43_691, 43_691]
    assert (
        compute_partition_rows(10**10, 4096, tasks=100, least=8192) * 4096 * 8
        <= 64 * 2**20
    )
