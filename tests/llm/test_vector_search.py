"""Test top-k inner product search against brute-force scoring of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallydock.llm.vector_search import (
    ApproximationFile,
    build_approximation_index,
    to_fixed_point,
    find_top_inner_products,
)
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        exact_scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for vec_id, score in exact_scores.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def collect_search_results(vectors_df, k: int, **index_options) -> list[tuple]:
    index = build_approximation_index(vectors_df, **index_options)
    results_df = find_top_inner_products(
        index, vectors_df.where("vec_id % 5 = 0"), k, block_components=400
    )
    return sorted(map(tuple, results_df.collect()))


@pytest.mark.parametrize(
    ("bits", "spread"), [(1, 40), (6, 40), (3, 1), (4, 2**31), (4, 2**62)]
)
def test_search_results_match_brute_force(spark, bits, spread):
    rng = random.Random(bits)
    vectors = [[rng.randint(-spread, spread) for _ in range(8)] for _ in range(300)]
    vectors += [vectors[0]] * 150 + [[0] * 8, [], [spread], [1] * 11] * 5
    vectors = dict(zip(rng.sample(range(-300, 300), len(vectors)), vectors))
    assert collect_search_results(
        table(spark, list(vectors.items()), VECTORS_SCHEMA), 7, bits=bits
    ) == brute_force_knn(vectors, 7)


def test_search_ignores_invalid_rows_and_handles_fewer_than_k_vectors(spark):
    rows = [
        (0, [1, 2], 9),
        (0, [1, 2], 9),
        (1, [3, -4], None),
        (5, None, 9),
        (10, [1, None], 9),
        (None, [9, 9], 9),
    ]
    assert collect_search_results(
        table(spark, rows, f"{VECTORS_SCHEMA}, score int").withColumn(
            "block", F.lit("x")
        ),
        20,
    ) == [(0, 1, 1, -5)]
    assert collect_search_results(table(spark, [(0, [1])], VECTORS_SCHEMA), 20) == []
    assert collect_search_results(table(spark, [], VECTORS_SCHEMA), 20) == []


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.01, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    fixed_point_df = table(
        spark, [(vector,) for vector in vectors], "x array<float>"
    ).select(to_fixed_point(F.col("x"), 64))
    assert [row[0] for row in fixed_point_df.collect()] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_score_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 8, (5000, 64)).astype(np.int64)
    approximation_file = ApproximationFile.of(
        pa.table({"vec_id": range(5000), "vector": vectors.tolist()}), bits=6
    )
    read_counts = []
    original_scores = ApproximationFile._scores

    def spy_on_scores(self, queries, query_indices, row_indices):
        read_counts.append(len(row_indices))
        return original_scores(self, queries, query_indices, row_indices)

    monkeypatch.setattr(ApproximationFile, "_scores", spy_on_scores)
    approximation_file.search(np.arange(100), vectors[:100], 20)
    assert sum(read_counts) < 0.03 * 100 * 5000


def test_search_caps_task_count_without_losing_results(spark, monkeypatch):
    monkeypatch.setattr("tallydock.llm.vector_search._MOST_TASKS", 3)
    vectors_df = table(spark, [(n, [n, 1]) for n in range(1, 41)], VECTORS_SCHEMA)
    results_df = find_top_inner_products(
        build_approximation_index(vectors_df, block_components=8),
        vectors_df,
        1,
        block_components=16,
    )
    assert {row.query_id: row.vec_id for row in results_df.collect()} == dict.fromkeys(
        range(1, 40), 40
    ) | {40: 39}
    assert re.search(
        r"hashpartitioning\(block#\w+, batch#\w+, 3\)",
        results_df._jdf.queryExecution().toString(),
    )
