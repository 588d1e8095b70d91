"""Queries that run each operator with its production parameters on the full tables in a data directory.

Where a query can be expressed in plain SQL, the adjacent `<NAME>_SQL` constant holds the DuckDB equivalent.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from afterbell.llm import (
    decontamination,
    divergence,
    extraction,
    licenses,
    manifest,
    mixing,
    near_duplicates,
    packing,
    quality,
    repetition,
    search,
    substrings,
    tokens,
    toxicity,
)
from afterbell.session import DEFAULT_SPARK_CONF, ARROW_BATCH_BYTES_KEY

SOURCE_WEIGHTS = (3, 1, 2)
# Per label, the (modulus, remainder) of the doc_id checksum that selects the holdout set.
HELD_OUT = {"quality": (5, 0), "toxic": (4, 2)}
QUERY_EVERY = 100


def tune_session(spark: SparkSession) -> None:
    """Apply the small Arrow batch size that `build_session` uses, unless the session already sets one.

    Results are evaluated lazily, so the setting cannot be restored afterwards. Only the predefined jobs call this;
    operators never modify the session.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONF[ARROW_BATCH_BYTES_KEY])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    tune_session(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores, since text processing costs far more than the scan."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def held_out(label: str) -> Column:
    """Return the holdout predicate for `label`. Documents with a null id have no label, so they are held out."""
    modulus, remainder = HELD_OUT[label]
    return coalesce(
        crc32(col("doc_id").cast("string")) % modulus == remainder, lit(True)
    )


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out(label))
        .select("doc_id", col(label).alias("label"))
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokens.tokenize_and_chunk(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mixture 1.5 times the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        mixing.prose_quality(),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the repetition rules."""
    metrics_df = repetition.check_repetition(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all of its licence matches."""
    licenses_df = licenses.scan_licenses(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return licenses_df.select(
        "doc_id", "license", "dice", size("matches").alias("n_matches"), "matches"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    scored_df = toxicity.score_toxicity(repartition_if_small(documents), model)
    return scored_df.select(
        "doc_id", held_out("toxic").alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with a model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    scored_df = quality.score_quality(repartition_if_small(documents), model)
    return scored_df.select(
        "doc_id",
        held_out("quality").alias("held_out"),
        "score",
        "predicted",
        "key_passage",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether deduplication retains it."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th id."""
    vectors = search.quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return search.top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 100+ bytes that duplicate earlier text, returning per-document counts and a hash of the rest."""
    deduplicated_df = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching items."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return decontamination.decontaminate(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _lowercase_tokens_sql(text: str, pattern: str) -> str:
    lowercase_sql = (
        f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_WORDS = _lowercase_tokens_sql("text", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
phrases AS (
    SELECT item_id, size,
           unnest([array_to_string(words[n : n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
passages AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n : n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM phrases)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT *, unnest(range(start, start + size)) AS place FROM passages JOIN phrases USING (size, phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term divergence between same-language sources, and each source's 200 most overrepresented terms."""
    return divergence.audit_sources(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


_TERMS = _lowercase_tokens_sql("text", r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SOURCE_DIVERGENCE_SQL = f"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text
    FROM documents),
used AS (SELECT row_no, lang, source, unnest({_TERMS}) AS term FROM texts),
kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM used GROUP BY lang, term HAVING count(DISTINCT row_no) >= 3),
groups AS (SELECT DISTINCT lang, source FROM texts),
shares AS (
    SELECT lang, source, term, q, count(row_no) AS uses,
           1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM groups JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term) GROUP BY lang, source, term, q),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200"""


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest: the corpus root hash, plus each document's leaf, source subroot and inclusion proof."""
    return manifest.build_manifest(read_table(spark, data_dir, "documents"))
