"""Validate queries on the sample tables against brute-force references or held-out labels."""

import hashlib
import html
import itertools
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import regexp_replace
from tokenizers import Tokenizer

import corpus_pipeline
from afterbell.llm import extraction, queries, tokens
from tests.comparing import assert_tables_equal, run_sql
from tests.llm import (
    test_manifest,
    test_mixing,
    test_near_duplicates,
    test_repetition,
    test_search,
    test_substrings,
)
from tests.llm.corpus import rows_equal, words_of

pytestmark = pytest.mark.sample


@pytest.fixture(scope="module")
def texts(spark, sample_data):
    return [
        tuple(row)
        for row in queries.read_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    ]


def test_piece_checksums_match_token_ids(spark, sample_data, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER))
    )
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    actual = queries.pack_documents(spark, sample_data).collect()
    assert rows_equal([row[:5] for row in actual], expected)
    assert sum(row.length for row in actual) > 0.99 * 4096 * len(
        {row.sequence_id for row in actual}
    )


def test_repeated_substrings(spark, sample_data):
    cleaned = test_substrings.brute_force(
        queries.read_table(spark, sample_data, "documents"), 100
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(text_bytes).hexdigest())
        for *counts, spans, text_bytes in cleaned
    ]
    assert rows_equal(
        queries.repeated_substrings(spark, sample_data).collect(), expected
    )


def test_near_duplicate_groups(spark, sample_data, texts):
    actual = queries.near_duplicate_documents(spark, sample_data).collect()
    assert rows_equal(
        [row[:3] for row in actual], test_near_duplicates.expected_components(texts)
    )


def test_repetition_counts(spark, sample_data, texts):
    actual = {
        row.doc_id: row[:6]
        for row in queries.repetition_rules(spark, sample_data).collect()
    }
    assert len(actual) == len(texts)
    # The brute-force search for the longest repeat takes cubic time, so only check short texts.
    assert all(
        actual[row[0]] == test_repetition.brute_force(*row)[:6]
        for row in texts
        if len(row[1]) < 700
    )


def article(page):
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


def test_extracts_articles_without_semantic_tags_or_classes(spark, larger_sample_data):
    pages = queries.read_table(spark, larger_sample_data, "pages")
    generic_html = regexp_replace(
        "html", r"<(/?)(?:article|nav|footer|div|h1)\b[^>]*>", "<$1div>"
    )
    extracted_df = extraction.extract_main_text(pages.withColumn("html", generic_html))
    texts = dict(extracted_df.select("page_id", "text").collect())
    assert (
        np.mean([texts[row.page_id] == article(row.html) for row in pages.collect()])
        > 0.9
    )


def test_extracts_article_text(spark, sample_data):
    pages = queries.read_table(spark, sample_data, "pages").collect()
    expected = [
        (row.page_id, row.url, article(row.html), len(article(row.html)))
        for row in pages
    ]
    assert rows_equal(
        [row[:4] for row in queries.extract_pages(spark, sample_data).collect()],
        expected,
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_per_class_recall_on_held_out_labels(spark, larger_sample_data, query, label):
    labels = pd.read_parquet(larger_sample_data / "labels.parquet")
    held_out = (
        query(spark, larger_sample_data).where("held_out").toPandas().merge(labels)
    )
    recall_per_class = (
        (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
    )
    assert len(held_out) > 500 and recall_per_class.min() > 0.85


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.source_divergence, queries.SOURCE_DIVERGENCE_SQL),
    ],
    ids=["contamination", "divergence"],
)
def test_queries_match_reference_sql(spark, sample_data, query, sql):
    assert_tables_equal(
        query(spark, sample_data).toArrow(),
        run_sql(sample_data, sql, ["documents", "benchmark"]),
    )


def test_document_manifest(spark, sample_data):
    expected = test_manifest.brute_force(
        queries.read_table(spark, sample_data, "documents").collect()
    )
    assert rows_equal(
        test_manifest.entries(queries.document_manifest(spark, sample_data)), expected
    )


def test_nearest_embeddings(spark, sample_data):
    rows = (
        queries.read_table(spark, sample_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert rows_equal(
        queries.nearest_embeddings(spark, sample_data).collect(),
        test_search.brute_force(rows, 100),
    )


def test_mixture_meets_source_targets(spark, sample_data):
    documents = pd.read_parquet(sample_data / "documents.parquet")
    mixed = (
        queries.mix_documents(spark, sample_data)
        .toPandas()
        .merge(documents, validate="1:1")
    )
    assert (
        len(mixed) == len(documents)
        and (mixed["size"] == mixed["text"].map(words_of).map(len)).all()
    )
    by_source = mixed.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    targets = pd.Series(
        test_mixing.expected_source_allocation(
            sizes, dict(zip(sorted(sizes), itertools.cycle([3, 1, 2])))
        )
    )
    assert (
        (by_source["taken"].sum() - targets).abs() - by_source["size"].max() / 2
    ).max() <= 0


def test_detects_licenses_in_exactly_the_documents_that_mention_one(
    spark, sample_data, texts
):
    expected_ids = {
        doc_id
        for doc_id, text in texts
        if re.search("(?i)licen[cs]e|all rights reserved", text)
    }
    actual = (
        queries.document_licenses(spark, sample_data)
        .where("license IS NOT NULL")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in actual} == expected_ids


def test_pipeline_packs_sequences_without_gaps(spark, sample_data, texts):
    pieces = (
        corpus_pipeline.run(spark, str(sample_data))
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == pieces["offset"] + pieces["length"]
    ).all() and end_offsets.max() <= 4096
    retained_texts = [text for doc_id, text in texts if doc_id in set(pieces["doc_id"])]
    assert len(texts) / 2 < len(retained_texts) == len(set(retained_texts)) < len(texts)
