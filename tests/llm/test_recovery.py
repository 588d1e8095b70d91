"""Results must remain readable after Spark loses all executor state: shuffle output and cached blocks."""

import pytest
from pyspark.sql.functions import lit

from afterbell.llm import (
    divergence,
    manifest,
    mixing,
    near_duplicates,
    packing,
    substrings,
    tokens,
)
from tests.llm.corpus import documents, replace_words, generate_text, rows_equal

OPERATORS = {
    "near duplicates": near_duplicates.near_duplicate_groups,
    "substrings": substrings.remove_repeated_substrings,
    "mixing": lambda df: mixing.mix_sources(
        df, mixing.assign_cyclic_weights(df, (3, 1, 2)), lit(1.0)
    ),
    "packing": lambda df: packing.pack_pieces(tokens.tokenize_and_chunk(df, 64), 64),
    "divergence": divergence.audit_sources,
    "manifest": manifest.build_manifest,
}


def clear_executor_state(spark) -> None:
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_ids = tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        tracker.unregisterAllMapAndMergeOutput(shuffle_ids.next())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_executor_loss(spark, name):
    texts = [generate_text(seed, 120) for seed in range(20)]
    result = OPERATORS[name](
        documents(
            spark, list(enumerate([*texts, texts[0], replace_words(texts[1], {60})]))
        )
    )
    before = result.collect()
    clear_executor_state(spark)
    assert before and rows_equal(result.collect(), before)
