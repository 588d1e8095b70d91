"""Source divergence audit: compare term distributions across a language's sources and find their distinctive terms.

A group is a (language, source) pair. Its add-one smoothed term probabilities are fixed-point integers in billionths,
and two distributions are compared using Pearson's chi-squared terms, rounded down. All arithmetic is on integers, so
results do not depend on partitioning and two runs can be compared exactly.

Counts are sparse: only nonzero term counts are stored or shuffled. All terms missing from a group have the same
smoothed probability, so the contribution of the terms missing from both groups of a pair is a single product.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from afterbell.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    to_list_array,
    run_offsets,
    run_start_mask,
    segment_sum,
)
from afterbell.llm.frames import (
    map_partitions,
    store,
    split_batches_by_bytes,
    whole_text,
)
from afterbell.sources.scratch import broadcast_if_small

SCALE = 1_000_000_000
# Translation table: lowercase ASCII letters, map other ASCII bytes to spaces, and leave non-ASCII bytes unchanged.
TERM_BYTES = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
# Sentinel term that never occurs in text. Every document emits it with a count of 0, so groups with no terms are kept.
PRESENT = b""
TALLIED_TERMS = 1_000_000
TILE_SOURCES, TILE_TERMS = 32, 8_192

GROUP = ["lang", "source"]
TALLY = "lang string, term string, sources array<string>, counts array<long>, documents long"
PAIRS = pa.schema(
    [
        ("lang", pa.string()),
        ("source", pa.string()),
        ("item", pa.string()),
        ("value", pa.int64()),
    ]
)


def tokenize_and_count(text: bytes) -> Counter:
    return Counter(text.translate(TERM_BYTES).split())


def _count_document_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each document's group key, its distinct `terms` and their `counts`."""
    terms, counts, lengths = [], [], []
    for text in batch["text"].cast(pa.binary()).to_pylist():
        term_counts = tokenize_and_count(text)
        term_counts[PRESENT] = 0
        terms += term_counts
        counts += term_counts.values()
        lengths.append(len(term_counts))
    list_columns = [
        to_list_array(values, lengths_to_offsets(lengths))
        for values in (pa.array(terms, pa.binary()), np.int32(counts))
    ]
    return pa.record_batch(
        [batch["lang"], batch["source"], *list_columns], [*GROUP, "terms", "counts"]
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the sum of `counts` per key, and the number of entries per key."""
    order = np.argsort(keys)
    offsets = run_offsets(run_start_mask(keys[order]))
    return (
        keys[order[offsets[:-1]]],
        segment_sum(counts[order], offsets),
        np.diff(offsets),
    )


def _aggregate_by_term(doc_terms: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Aggregate per-document counts into a sparse term-by-group matrix with the `TALLY` schema."""
    langs, sources = (doc_terms[name].dictionary_encode() for name in GROUP)
    group_keys = np.column_stack((as_numpy(langs.indices), as_numpy(sources.indices)))
    groups, group_idx = np.unique(group_keys, axis=0, return_inverse=True)
    terms = doc_terms["terms"].flatten().dictionary_encode()
    group_idx = group_idx.repeat(doc_terms["terms"].value_lengths())
    keys, counts, doc_freqs = _sum_by_key(
        as_numpy(terms.indices).astype(np.int64) * len(groups) + group_idx,
        as_numpy(doc_terms["counts"].flatten()),
    )
    # Groups are sorted by language, so entries with the same term and language are contiguous.
    term_idx, (lang_idx, source_idx) = keys // len(groups), groups[keys % len(groups)].T
    row_offsets = run_offsets(run_start_mask(term_idx, lang_idx))
    columns = {
        "lang": langs.dictionary.take(lang_idx[row_offsets[:-1]]),
        "term": terms.dictionary.take(term_idx[row_offsets[:-1]]).cast(pa.string()),
        "sources": to_list_array(sources.dictionary.take(source_idx), row_offsets),
        "counts": to_list_array(counts, row_offsets),
        "documents": segment_sum(doc_freqs, row_offsets),
    }
    return pa.table(columns).to_batches(1 << 15)


def _aggregate_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's term counts, flushing whenever the buffer reaches `TALLIED_TERMS` entries."""
    buffer, num_entries = [], 0
    for batch in split_batches_by_bytes(batches):
        buffer.append(_count_document_terms(batch))
        num_entries += len(buffer[-1]["terms"].values)
        if num_entries >= TALLIED_TERMS:
            doc_terms = pa.concat_batches(buffer)
            buffer = []
            num_entries = 0
            yield from _aggregate_by_term(doc_terms)
    if num_entries:
        yield from _aggregate_by_term(pa.concat_batches(buffer))


def count_terms(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """Return the `count` of each `term` per group, for terms in at least `min_documents` documents of the `lang`.

    `lang_count` is the term's count across all sources, and `is_first` flags one row per term. Each group also has a
    sentinel row with the empty term. Both aggregations share one shuffle, and each term contributes one row to it per
    pre-aggregated batch, regardless of its frequency.
    """
    texts = documents.select(*map(whole_text, (*GROUP, "text")))
    partial_counts = map_partitions(
        texts, _aggregate_partition_terms, TALLY
    ).repartition("lang", "term")
    exploded = partial_counts.select(
        "lang", "term", "documents", posexplode(arrays_zip("sources", "counts"))
    )
    counts = exploded.groupBy("lang", "term", col("col.sources").alias("source")).agg(
        F.sum("col.counts").alias("count"),
        F.sum(when(col("pos") == 0, col("documents"))).alias("documents"),
    )
    ordered_window = Window.partitionBy("lang", "term").orderBy("source")
    term_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": (row_number().over(ordered_window) == 1) & (col("count") > 0),
    }
    is_frequent_or_sentinel = (col("documents") >= min_documents) | (col("count") == 0)
    return (
        counts.withColumns(window_columns)
        .filter(is_frequent_or_sentinel)
        .drop("documents")
    )


def _compute_group_stats(counts: DataFrame) -> DataFrame:
    """Return, per group, its language's number of `terms` and `sources` and the smoothed totals `mass` and `lang_mass`."""
    group_totals = counts.groupBy(*GROUP).agg(
        F.sum("count").alias("total"), count_if("is_first").alias("terms")
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("terms").over(lang_window)
    return group_totals.select(
        *GROUP,
        vocab_size.alias("terms"),
        F.count("*").over(lang_window).alias("sources"),
        (col("total") + vocab_size).alias("mass"),
        (F.sum("total").over(lang_window) + vocab_size).alias("lang_mass"),
    )


def _smoothed_probability(count: Column, total_col: str) -> Column:
    """Return the scaled add-one probability. Uses decimals, as scaling a count above nine billion overflows a long."""
    scaled = (count + 1).cast("decimal(20, 0)") * SCALE
    return 1 + call_function("div", scaled, greatest(total_col, lit(1)))


def _chi_squared(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_tiles(table: pa.Table) -> pa.Table:
    """Compute one term bucket's contribution to the divergences between two tiles of sources, in both directions.

    Bucket 0 adds a baseline that treats every term as missing from both sources. Each bucket then corrects that
    baseline for the terms it contains.
    """
    key = table.slice(0, 1).to_pylist()[0]
    sentinel_rows = table.filter(table["term"].is_null())
    term_rows = table.drop_null()
    sources = sentinel_rows["source"].combine_chunks()
    tiles = as_numpy(sentinel_rows["tile"])
    default_probs = as_numpy(sentinel_rows["share"])
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(default_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        as_numpy(pc.index_in(term_rows["source"], sources)), as_numpy(terms.indices)
    ] = as_numpy(term_rows["share"])
    missing_term_adjustment = key["terms"] * (key["bucket"] == 0) - len(
        terms.dictionary
    )

    pair_mask = (tiles[:, None] + tiles == key["low"] + key["high"]) & ~np.eye(
        len(tiles), dtype=bool
    )
    left_idx, right_idx = np.nonzero(pair_mask)
    observed_divergences = np.concatenate(
        [
            _chi_squared(row, probs[row_mask]).sum(axis=1)
            for row, row_mask in zip(probs, pair_mask)
        ]
    )
    values = observed_divergences + missing_term_adjustment * _chi_squared(
        default_probs[left_idx], default_probs[right_idx]
    )
    return pa.table(
        [
            pa.repeat(key["lang"], len(left_idx)),
            sources.take(left_idx),
            sources.take(right_idx),
            values,
        ],
        schema=PAIRS,
    )


def _compute_pairwise_divergences(term_probs: DataFrame) -> DataFrame:
    """Compute each group's divergence from every other source of the same language.

    Sources are hashed into tiles and terms into buckets. Each UDF call compares two tiles on one bucket, so memory
    stays bounded for any number of sources or terms. A group's sentinel row is replicated to every bucket to supply
    its default probability for missing terms.
    """
    num_tiles = ceil(col("sources") / TILE_SOURCES)
    num_buckets = greatest(ceil(col("terms") / TILE_TERMS), lit(1))
    is_observed = col("count") > 0
    target_buckets = when(
        is_observed, array(pmod(xxhash64("term"), num_buckets))
    ).otherwise(sequence(lit(0), num_buckets - 1))
    bucketed = term_probs.withColumn(
        "tile", pmod(xxhash64("source"), num_tiles)
    ).withColumn("bucket", explode(target_buckets))
    tile_pairs = bucketed.withColumn(
        "partner", explode(sequence(lit(0), num_tiles - 1))
    ).select(
        *(*GROUP, "terms", "bucket", "tile", "share"),
        when(is_observed, col("term")).alias("term"),
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
    )
    partial_divergences = tile_pairs.groupBy(
        "lang", "bucket", "low", "high"
    ).applyInArrow(
        lambda table: _compare_tiles(table),
        "lang string, source string, item string, value long",
    )
    return partial_divergences.groupBy(*GROUP, "item").agg(
        F.sum("value").alias("value")
    )


def _score_overrepresented_terms(term_probs: DataFrame) -> DataFrame:
    """Score the terms that are more probable in a group than in its language overall."""
    with_baseline = term_probs.filter(col("count") > 0).withColumn(
        "usual", _smoothed_probability(col("lang_count"), "lang_mass")
    )
    excess = col("share") - col("usual")
    score = call_function("div", excess * excess, col("usual"))
    return with_baseline.filter(excess > 0).select(
        *GROUP, col("term").alias("item"), score.alias("value")
    )


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(desc("value"), "item"))
    return values.select(
        *GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    documents: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return `lang`, `source`, `part`, `item`, `value` and `rank`, ranked by descending value, then by item bytes.

    Terms are runs of ASCII letters and non-ASCII characters, with ASCII letters lowercased. A language's vocabulary is
    the V terms that occur in at least `min_documents` of its documents. In a group or language with N occurrences of
    these terms, each has the scaled probability 1 + floor(`SCALE` * (count + 1) / (N + V)). The divergence of a
    probability p from q is floor((p - q)^2 / q).

    Where `part` is 'pair', the items are the language's other sources, with the divergence summed over all V terms.
    Where it is 'term', they are the `top_terms` terms most overrepresented relative to the whole language.

    A null text, language or source is treated as empty, and a group with no terms is still compared. Rows are not
    deduplicated and ids are ignored. A very long text uses about ten times its size in memory.
    """
    counts = store(count_terms(documents, min_documents))
    term_probs = counts.join(broadcast_if_small(_compute_group_stats(counts)), GROUP)
    term_probs = term_probs.withColumn(
        "share", _smoothed_probability(col("count"), "mass")
    )
    distinctive_terms = _rank_values(
        _score_overrepresented_terms(term_probs), "term"
    ).filter(col("rank") <= top_terms)
    return _rank_values(_compute_pairwise_divergences(term_probs), "pair").union(
        distinctive_terms
    )
