"""Build training sequences from raw documents: filter, deduplicate documents and passages, mix, pack.

Each stage consumes the full output of the previous one. All but the last return the five columns of `documents` and
drop any others. See each operator's docstring for its handling of null and empty texts, null ids and sources, and
duplicate rows. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from afterbell.llm import mixing, near_duplicates, packing, quality, substrings, tokens
from afterbell.llm.frames import store
from afterbell.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    read_training_labels,
    tune_session,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Packing shuffles all token ids, which fills the heap, so its tokenizers use a smaller word cache than the default.
CACHED_WORDS = 600_000


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    return (
        quality.score_quality(docs, model, keep=COLUMNS)
        .filter(col("predicted") == 1)
        .select(*COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Documents without words are never clustered."""
    tune_session(spark)
    return near_duplicates.drop_near_duplicates(docs, keep=COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents emptied as a result. Null text becomes an empty string."""
    tune_session(spark)
    cleaned = substrings.remove_repeated_substrings(
        docs, keep=("doc_id", "lang", "source"), as_text=True
    )
    remaining = cleaned.withColumnRenamed("kept", "text").filter(
        (col("text") != "") | (col("n_bytes") == 0)
    )
    return remaining.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the weighted source mixture. Each document appears zero, one or two times, with its original id."""
    mixed = mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        mixing.prose_quality(),
        keep=COLUMNS,
    )
    return mixing.explode_copies(mixed).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, assigning each chunk a sequence and offset for `packing.assemble_sequences`."""
    tune_session(spark)
    chunks = tokens.tokenize_and_chunk(docs, cached_words=CACHED_WORDS)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
