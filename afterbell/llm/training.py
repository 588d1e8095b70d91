"""Shared classifier helpers for sampling labelled examples and converting scores to predictions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from afterbell.llm.frames import whole_text


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by hash and return each distinct full `text` with its `label`.

    `labels` has `doc_id` and a `label` of 0 or 1; rows with a null or any other value are ignored. Conflicting labels
    for the same id or text resolve to 1. If an id has several texts, the first in byte order is used.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    resolved_labels = matched_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", whole_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples_by_id = examples.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return examples_by_id.groupBy("text").agg(F.max("label").alias("label"))


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
