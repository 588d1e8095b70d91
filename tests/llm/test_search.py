import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from afterbell.llm import search
from tests.llm.corpus import rows_equal, with_conflicting_columns


def brute_force(rows, query_stride, k=10):
    quantized, expected = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }, []
    dim = max(map(len, quantized.values()))
    quantized = {
        vec_id: vector + [0] * (dim - len(vector))
        for vec_id, vector in quantized.items()
    }
    for query_id in (vec_id for vec_id in quantized if vec_id % query_stride == 0):
        scores = sorted(
            (-math.sumprod(quantized[query_id], quantized[candidate_id]), candidate_id)
            for candidate_id in quantized
            if candidate_id != query_id
        )
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(scores[:k], 1)
        ]
    return expected


def run_search(spark, rows, query_stride, **options):
    quantized_df = search.quantize_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    return search.top_k_inner_products(
        quantized_df.filter(f"vec_id % {query_stride} = 0"), quantized_df, **options
    ).collect()


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = 1000 * rng.normal(size=(30, 64))
    return (
        centroids[rng.integers(30, size=count)] + rng.normal(0, 50, (count, 64))
    ).astype(int)


@pytest.mark.parametrize(("count", "block_rows"), [(400, 64), (3, 8192)])
def test_top_k_matches_brute_force(spark, count, block_rows):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(count, 4)) * rng.uniform(0.1, 3, (count, 1)))
        .astype(np.float32)
        .tolist()
    )
    valid_rows = [
        *enumerate(vectors),
        *((1000 + i, vectors[0]) for i in range(count // 20)),
        (2000, []),
        (2001, [-0.0001, 2.0]),
        (2002, [3e6]),
        (2003, [2.0**37, 1.0]),
    ]
    invalid_rows = [
        (3000, None),
        (3001, [1.0, None]),
        (3002, [math.nan]),
        (3003, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, valid_rows[1], *invalid_rows],
            "vec_id long, embedding array<float>",
        )
    )
    quantized_df = search.quantize_vectors(vectors_df)
    actual = search.top_k_inner_products(
        quantized_df.filter("vec_id % 5 = 0"), quantized_df, block_rows=block_rows
    ).collect()
    assert rows_equal(actual, brute_force(valid_rows, 5))


def test_int64_overflow_raises_only_for_top_k_scores(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0**42, 2.0**120]),
        (2, [-(2.0**120), 1.0]),
        (3, [0.5, 2.0**100]),
    ]
    assert rows_equal(run_search(spark, rows, 5, k=2), brute_force(rows, 5, k=2))
    with pytest.raises(PySparkException, match="score of 0 with 2 does not fit"):
        run_search(spark, rows, 5, k=3)


def test_shuffle_size_scales_linearly_for_clustered_vectors(spark, monkeypatch):
    shuffled_dfs = []
    original_in_tiles = search._in_tiles
    monkeypatch.setattr(
        search,
        "_in_tiles",
        lambda *args: shuffled_dfs.append(original_in_tiles(*args)) or shuffled_dfs[-1],
    )
    for count in (750, 3000):
        shuffled_dfs.clear()
        rows = list(enumerate((make_clustered_vectors(count) / 1024).tolist()))
        assert rows_equal(
            run_search(spark, rows, 5, block_rows=64), brute_force(rows, 5)
        )
        # A cross join of query and vector blocks would shuffle 5 and 19 rows per vector at these two sizes.
        assert sum(df.count() for df in shuffled_dfs) < 3 * count


def test_pivot_bounds_prune_most_candidates_for_clustered_vectors():
    vectors = make_clustered_vectors(6000)
    pivot_distances = np.column_stack(
        [
            search._distances_to_pivot(vectors, pivot)
            for pivot in search._select_farthest_pivots(vectors[:500], 32)
        ]
    )
    upper_bounds = search._compute_score_upper_bounds(
        pivot_distances[:5], pivot_distances
    )
    assert (upper_bounds >= vectors[:5] @ vectors.T).all()
    assert all(
        len(
            search.score_with_pruning(
                vectors[query_id], vectors, upper_bounds[query_id], 10
            )[0]
        )
        < 600
        for query_id in range(5)
    )
