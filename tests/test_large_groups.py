"""Tests for operators that handle arbitrarily large groups, using tiny block sizes to cover every boundary case."""

import random
from datetime import timedelta
from itertools import accumulate, combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ceil, lit

from afterbell.models import lookalikes
from afterbell.models.lookalikes import group_linked_tickers
from afterbell.operators import neighbours
from afterbell.operators.components import connected_components
from afterbell.operators.neighbours import TILE, in_tiles, find_nearest_neighbours
from afterbell.operators.ordered import forward_fill, with_sequence_columns
from afterbell.operators.selection import (
    compute_exact_medians,
    compute_order_statistics,
    join_group_state,
)
from afterbell.sources.scratch import snapshot
from tests.brute_force import neighbour_recall
from tests.helpers import bar, approx_rows, day, get_executed_plan, collect_sorted_rows


def expected_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        labels_to_merge = {labels[a], labels[b]}
        labels = {
            node: min(labels_to_merge) if label in labels_to_merge else label
            for node, label in labels.items()
        }
    return labels


def test_forward_fill_crosses_empty_blocks_but_not_group_boundaries(spark):
    groups = {1: [None, None, 5, *[None] * 20, 7, 8, None], 2: [None] * 9, 3: [4, None]}
    rows = [
        (group, 2 * n - 7, value)
        for group, values in groups.items()
        for n, value in enumerate(values)
    ]
    filled_df = forward_fill(
        spark.createDataFrame(rows[::-1], "g int, n int, v int"),
        "v",
        ["g"],
        "n",
        block_rows=5,
    )
    expected = [
        v
        for values in groups.values()
        for v in accumulate(values, lambda acc, x: acc if x is None else x)
    ]
    assert [row[2] for row in collect_sorted_rows(filled_df)] == expected


def test_row_numbers_span_multiple_blocks_in_skewed_group(spark):
    sizes = {"a": 3, "hot": 400, "one": 1, "z": 60}
    rows = [
        (group, n, None if n % 7 == 0 else -n)
        for group, size in sizes.items()
        for n in range(size)
    ]
    df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "g string, n int, v int"
    )
    actual_rows = collect_sorted_rows(
        with_sequence_columns(df, ["g"], ["n"], carry=["v"], blocks=13)
    )
    assert actual_rows == [
        (*row, row[1] + 1, sizes[row[0]], rows[index - 1][2:] if row[1] else None)
        for index, row in enumerate(rows)
    ]


def test_order_statistics_are_exact_with_ties_and_outliers(spark):
    rng = np.random.default_rng(0)
    samples = {
        "smooth": rng.normal(size=901),
        "tied": rng.integers(0, 4, 500).astype(float),
        "wild": np.append(1 + rng.random(300) * 1e-9, [1e12, 1e-12]),
        "single": np.array([3.0]),
    }
    values_df = snapshot(
        spark.createDataFrame(
            [(name, float(v)) for name, sample in samples.items() for v in sample],
            ["g", "value"],
        )
    )
    ranks = {
        0: lambda size: lit(1),
        1: lambda size: ceil(size / 3),
        2: lambda size: size,
    }
    assert collect_sorted_rows(
        compute_order_statistics(values_df, ["g"], ranks, bins=16),
        "g",
        "label",
        "value",
        "bottom_sum",
    ) == approx_rows(
        [
            (name, label, np.sort(sample)[rank - 1], np.sort(sample)[:rank].sum())
            for name, sample in sorted(samples.items())
            for label, rank in enumerate([1, -(-len(sample) // 3), len(sample)])
        ]
    )
    assert collect_sorted_rows(compute_exact_medians(values_df, ["g"])) == [
        (name, len(sample), np.median(sample))
        for name, sample in sorted(samples.items())
    ]


def test_connected_components_on_long_chain_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)),
    ]
    labels = expected_component_labels(range(300), edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (500, 500)], "a int, b int")
    )
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in labels.items() if node != root
    ]


@pytest.mark.parametrize("variants", [7, 12])
def test_ticker_groups_are_exact_with_frequent_price_collisions(table_of, variants):
    rng = random.Random(variants)
    closes = {
        f"T{n:02}": [rng.randrange(variants) for _ in range(12)] for n in range(40)
    }
    closes |= {f"copy{n}": closes["T39"] for n in range(10)}
    bars = [
        bar(ticker, day("2020-01-01") + timedelta(n), 0.5, 1 + close)
        for ticker, series in closes.items()
        for n, close in enumerate(series)
    ]
    edges = [
        (a, b)
        for a, b in combinations(closes, 2)
        if sum(x == y for x, y in zip(closes[a], closes[b])) >= 5
    ]
    labels = expected_component_labels(closes, edges)
    assert collect_sorted_rows(
        group_linked_tickers(table_of("daily_bars", bars * 2), min_shared=5)
    ) == sorted(
        (ticker, label, list(labels.values()).count(label))
        for ticker, label in labels.items()
    )


def test_overlaps_below_threshold_need_about_one_comparison_per_ticker(
    table_of, monkeypatch
):
    # Tickers in the same grid row or column share nine bars, too few to link. Only exact duplicates are linked.
    cells = {
        f"T{row:02}.{column:02}": (row, column)
        for row, column in product(range(50), repeat=2)
    }
    duplicated_tickers = ["T17.23", "T31.08", "T49.49"]
    cells |= {f"{ticker} twin": cells[ticker] for ticker in duplicated_tickers}
    bars = [
        bar(ticker, day("2020-01-01") + timedelta(n), 0.5, 1 + cell[n // 9])
        for ticker, cell in cells.items()
        for n in range(18)
    ]
    original_candidates = lookalikes._candidates
    candidate_counts = []

    def spy_on_candidates(members, leaders):
        candidate_counts.append(original_candidates(members, leaders).count())
        return original_candidates(members, leaders)

    monkeypatch.setattr(lookalikes, "_candidates", spy_on_candidates)
    linked_df = group_linked_tickers(table_of("daily_bars", bars)).where(
        "group_size > 1"
    )
    assert collect_sorted_rows(linked_df) == [
        (ticker, root, 2)
        for root in duplicated_tickers
        for ticker in (root, f"{root} twin")
    ]
    assert sum(candidate_counts) < 2 * len(cells)


def make_points_df(spark, vectors: pd.DataFrame):
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    return snapshot(
        spark.createDataFrame(
            list(zip(vectors.index, unit_vectors.tolist())),
            "id string, vector array<double>",
        )
    )


def test_neighbour_recall_with_split_cells_and_one_third_collinear_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 12))
    vectors[1000:] = np.outer(np.arange(1, 501), vectors[0])
    vectors = pd.DataFrame(vectors, index=[f"v{n}" for n in range(len(vectors))])
    neighbours_pdf = find_nearest_neighbours(
        make_points_df(spark, vectors), 5, part_size=40
    ).toPandas()
    assert neighbour_recall(neighbours_pdf, vectors, 5) >= 0.93


def count_compared_pairs(queries_df, members_df) -> int:
    probes_df = queries_df.selectExpr(*TILE, "explode(cells) AS home")
    join_keys = [*TILE, "home"]
    count_dfs = [
        df.groupBy(*join_keys).count().toDF(*join_keys, alias)
        for df, alias in zip((probes_df, members_df), "ab")
    ]
    return (
        count_dfs[0].join(count_dfs[1], join_keys).selectExpr("sum(a * b)").first()[0]
    )


def test_fraction_of_pairs_compared_decreases_with_more_unclustered_vectors(spark):
    fractions = []
    for size in (1000, 8000):
        vectors = pd.DataFrame(
            np.random.default_rng(0).normal(size=(size, 24)),
            index=[f"v{n}" for n in range(size)],
        )
        fractions.append(
            count_compared_pairs(*in_tiles(make_points_df(spark, vectors), 5, 0.85))
            / size**2
        )
    assert fractions[1] < 0.15 and fractions[1] < 0.7 * fractions[0] < 0.25


@pytest.mark.parametrize("size", [1000, 4000])
def test_uncorrelated_60_month_profiles_are_shuffled_once_per_block(
    spark, monkeypatch, size
):
    tiles = []
    monkeypatch.setattr(
        neighbours, "in_tiles", lambda *args: tiles.append(in_tiles(*args)) or tiles[0]
    )
    vectors = pd.DataFrame(
        np.random.default_rng(0).normal(size=(size, 60)),
        index=[f"v{n}" for n in range(size)],
    )
    neighbours_pdf = find_nearest_neighbours(
        make_points_df(spark, vectors), 5, recall=0.9
    ).toPandas()
    queries_df, members_df = tiles[0]
    assert (
        queries_df.count() <= neighbours.FEWEST_BLOCKS * size
        and members_df.count() == size
    )
    assert neighbour_recall(neighbours_pdf, vectors, 5) >= 0.9


def test_clustered_profiles_probe_only_nearby_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(16, 60)).repeat(250, axis=0) + 0.3 * rng.normal(
        size=(4000, 60)
    )
    points_df = make_points_df(
        spark, pd.DataFrame(vectors, index=[f"v{n}" for n in range(len(vectors))])
    )
    queries_df, members_df = in_tiles(points_df, 5, 0.9)
    assert (
        queries_df.count() < 3 * len(vectors)
        and count_compared_pairs(queries_df, members_df) < 0.07 * len(vectors) ** 2
    )


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_neighbours_with_fewer_than_k_vectors(spark, size):
    vectors = pd.DataFrame(
        np.random.default_rng(0).normal(size=(size, 4)), index=list("abc")[:size]
    )
    assert (
        neighbour_recall(
            find_nearest_neighbours(make_points_df(spark, vectors), 5).toPandas(),
            vectors,
            5,
        )
        == 1
    )


def test_aqe_splits_skewed_join_before_aggregation_without_force_flag(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "10k")
    values_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id < 99000, 0, id % 50) AS key", "id AS value"
    )
    state_df = session.range(50).toDF("key").hint("merge")
    joined_dfs = values_df.join(state_df, "key"), join_group_state(
        values_df, state_df, ["key"]
    )
    baseline_df, optimized_df = (df.groupBy("key").sum("value") for df in joined_dfs)
    assert "skew=true" in get_executed_plan(
        optimized_df
    ) and "skew=true" not in get_executed_plan(baseline_df)
    assert collect_sorted_rows(optimized_df) == collect_sorted_rows(baseline_df)
