"""Test top-k inner product search against a brute-force sort of all scores."""

import math
import random

import pytest

from spendsift.llm.search import quantize, top_inner_products
from spendsift.workspace import local_frame
from tests.llm.corpus import with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        local_frame(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options):
    top_k_df = top_inner_products(
        vectors(spark, queries), vectors(spark, candidates), k, **options
    )
    return sorted(map(tuple, top_k_df.collect()))


@pytest.mark.parametrize("options", [{}, {"block_components": 100, "fan_in": 3}])
def test_top_k_matches_brute_force_with_ties_and_skew(spark, options):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(4)] if vec_id % 3 else [3] * 4)
        for vec_id in range(-50, 450)
    ]
    assert search(spark, rows[::7], rows, 5, **options) == brute_force_top_k(
        rows[::7], rows, 5
    )


def test_handles_nulls_duplicate_ids_and_mismatched_dimensions(spark):
    valid_rows = [(1, [2, 1]), (2, [5]), (3, []), (4, [-1, -1, 9])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [6]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    assert search(spark, rows, rows, 5) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_large_scores_are_exact_and_saturate_at_int64_max(spark):
    rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1, 0]),
        (3, [2**31 + 1, 1]),
        (4, [2**62, 0]),
    ]
    square = (2**31 + 1) ** 2
    assert search(spark, rows[:1], rows, 3) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, square + 1),
        (1, 3, 2, square),
    ]


def test_returns_no_matches_for_empty_tables_or_single_row(spark):
    rows = [(1, [1])]
    assert (
        search(spark, [], rows, 5)
        == search(spark, rows, [], 5)
        == search(spark, rows, rows, 5)
        == []
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        local_frame(spark, rows, "embedding array<float>")
        .select(quantize("embedding", 256))
        .collect()
    )
    assert [vector for vector, in actual] == [[128, -1, 0], [], None, None, None, None]
