from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from afterbell.llm import mixing
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rows_equal,
    words_of,
)


def expected_source_allocation(sizes, weights):
    targets, uncapped, budget = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        scale = budget / sum(weights[source] for source in uncapped)
        capped = {
            source for source in uncapped if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in capped}
        uncapped, budget = uncapped - capped, budget - sum(
            2 * sizes[source] for source in capped
        )


def test_fills_source_targets_with_full_epochs_then_by_sampling_key(spark):
    rows = [
        (seed, generate_text(seed, 5 + seed % 7 * 20)) for seed in range(300)
    ] + make_edge_case_rows()
    df = documents(spark, rows, sources=("b", "a", None, "Z", "a", "é"))
    weights = mixing.assign_cyclic_weights(df, (3, 1, 2))
    assert dict(weights.collect()) == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    keyed_df = df.withColumn("draw", mixing.sampling_key(mixing.prose_quality()))
    mixed_df = mixing.mix_sources(
        keyed_df,
        weights,
        mixing.prose_quality(),
        keep=["doc_id", "source", "text", "draw"],
    )

    by_source = defaultdict(list)
    actual = mixed_df.collect()
    for row in sorted(actual, key=lambda row: row.draw):
        assert (
            row.size == len(words_of(row.text))
            and row.taken == row.copies * row.size
            and row.copies <= 2
        )
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_source_allocation(
        sizes, dict(weights.collect())
    ).items():
        source_rows = by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
    assert len(actual) == len(rows) and mixing.explode_copies(mixed_df).count() == sum(
        row.copies for row in actual
    )

    repartitioned_df = mixing.mix_sources(
        df.repartition(5), weights, mixing.prose_quality()
    ).select("doc_id", "taken")
    assert rows_equal(
        repartitioned_df.collect(), [(row.doc_id, row.taken) for row in actual]
    )


def test_sampling_favors_high_quality_and_skips_unweighted_sources(spark):
    df = documents(
        spark,
        [(doc_id, "word") for doc_id in range(4000)],
        sources=("a", "a", "a", "b"),
    )
    quality = when(col("doc_id") % 4 == 0, 4.0).when(col("doc_id") % 4 == 1, 1.0)
    mixed_df = mixing.mix_sources(
        df,
        spark.createDataFrame([("a", 1.0)], "source string, weight double"),
        quality,
        share=0.05,
    )
    sampled = dict(mixed_df.groupBy(col("doc_id") % 4).sum("taken").collect())
    assert (
        sampled[0] + sampled[1] == 200
        and 2.5 < sampled[0] / sampled[1] < 6
        and sampled[2] == sampled[3] == 0
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_are_sampled_together_unless_ids_differ(spark):
    rows = [(2 * i, "five words in each copy") for i in range(100)] + [
        (1, "five words in each copy")
    ] * 100
    df = documents(spark, rows, sources=("copies", "repeats"))
    mixed_df = mixing.mix_sources(
        df, mixing.assign_cyclic_weights(df, [1]), lit(1.0), share=1.3, keep=["source"]
    )
    assert dict(mixed_df.groupBy("source").sum("taken").collect()) == {
        "copies": 650,
        "repeats": 500,
    }
