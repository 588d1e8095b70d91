"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is repeated for as many full epochs as its target allows. The remainder is filled by the documents with
the smallest sampling keys, where a key is an exponential variate divided by the document's quality. The plan for a
source is just an epoch count and a cutoff key, so the text is never sorted. Everything runs in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from afterbell.llm.frames import (
    assign_range_blocks,
    with_running_totals,
    get_shuffle_partitions,
    store,
)
from afterbell.llm.words import WORD_PATTERN
from afterbell.sources.scratch import broadcast_if_small

MIN_QUALITY = 1e-9
MIX_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def word_count(text_col: str = "text") -> Column:
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_quality(text_col: str = "text") -> Column:
    """Return a heuristic quality score from 0 to 1: 1 for plain prose, 0.5 at one symbol per ten bytes."""
    symbol_count = regexp_count(text_col, lit("[#*$%&|<>!]"))
    return 1 / (
        1 + 10 * coalesce(try_divide(symbol_count, octet_length(text_col)), lit(0))
    )


def sampling_key(quality: Column, seed: int = 0) -> Column:
    """Return a deterministic sampling key per document. Null, NaN or non-positive quality sorts it last."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(1 << 52)
    weight = least(
        greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY)), lit(1 / MIN_QUALITY)
    )
    return -ln(uniform) / weight


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order of name, nulls last."""
    order = [col("source").asc_nulls_last()]
    sources = assign_range_blocks(documents.select("source").distinct(), *order)
    ranked = with_running_totals(sources, {"place": lit(1)}, order)
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source",
        weights[((col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def _with_null_safe_source_key(df: DataFrame) -> DataFrame:
    """Replace `source` with the null-safe join key `_source`. Structs compare equal even if their fields are null."""
    return df.withColumn("_source", struct("source")).drop("source")


def _allocate_source_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing what exceeds a source's capacity to the other sources.

    This is water-filling: sources saturate in order of capacity / weight. Assuming that a prefix of them is saturated
    and splitting the rest by weight never overestimates the words per unit of weight, so the true rate is the maximum
    over all prefixes.
    """
    weights = (
        _with_null_safe_source_key(weights)
        .groupBy("_source")
        .agg(F.max(nanvl("weight", lit(0.0))).alias("weight"))
    )
    weight = greatest("weight", lit(0.0))
    sources = source_sizes.join(weights, "_source", "left").select(
        "_source",
        "source_size",
        weight.alias("weight"),
        (max_epochs * col("source_size")).alias("capacity"),
    )
    order = [try_divide("capacity", "weight").asc_nulls_last(), col("_source")]
    sources = assign_range_blocks(sources, *order)
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cumulative = with_running_totals(
        sources, {"full": col("capacity"), "spent": col("weight")}, order
    )
    words_per_weight = try_divide(
        share * (total_words or 0) - (col("full") - col("capacity")),
        (total_weight or 0.0) - (col("spent") - col("weight")),
    )
    words_per_weight = (
        cumulative.filter(col("weight") > 0).agg(F.max(words_per_weight)).first()[0]
        or 0.0
    )
    return sources.select(
        "_source",
        "source_size",
        least("capacity", words_per_weight * col("weight")).alias("target"),
    )


def plan_mixture(
    candidates: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Return each source's `source_size`, `target`, number of full `epochs`, and `cutoff` key for the partial epoch.

    `candidates` holds `source`, `size` and `key` per document and is scanned twice. The targets sum to `share` times
    the total size, or as much as `max_epochs` allows. A document is selected if at least half of it fits the budget,
    so a source misses its target by at most half a document. Rows with the same key, such as duplicates, count as one
    document of their combined size.
    """
    candidates = _with_null_safe_source_key(candidates.select("source", "size", "key"))
    source_sizes = candidates.groupBy("_source").agg(F.sum("size").alias("source_size"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = store(
        _allocate_source_targets(source_sizes, weights, share, max_epochs).withColumn(
            "epochs", epochs
        )
    )

    # ln(key) spans several units regardless of the quality distribution, which keeps the range blocks small.
    block = floor(ln("key") * get_shuffle_partitions(candidates))
    key_sizes = (
        candidates.filter(col("size") > 0)
        .groupBy("_source", "key")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = with_running_totals(
        key_sizes.withColumn("block", block),
        {"so_far": col("size")},
        ["key"],
        ["_source"],
    )
    budget = col("target") - col("epochs") * col("source_size")
    selected = cumulative.join(broadcast_if_small(targets), "_source").filter(
        col("so_far") - col("size") / 2 <= budget
    )
    cutoffs = selected.groupBy("_source").agg(F.max("key").alias("cutoff"))
    return targets.join(cutoffs, "_source", "left").select(
        "_source.source", "source_size", "target", "epochs", "cutoff"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    quality: Column,
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mixture of sources.

    `weights` has `source` and `weight` columns; a source without a positive weight is not sampled. Returns one row
    per input row: `keep`, `size` in words, `source_size`, `target`, `taken` (words across all copies) and `copies`.

    Null is treated as a regular source. Null or empty text has size 0 and uses none of the budget, and long documents
    are never split. Null ids are allowed. Rows with the same id and text get the same result, so a source can miss its
    target by half their combined size; duplicate texts with different ids are sampled independently.
    """
    keep = [name for name in keep if name.lower() not in MIX_COLUMNS]
    scored = documents.select(
        struct(*keep).alias("row"),
        "source",
        word_count().alias("size"),
        sampling_key(quality, seed).alias("key"),
    )
    # Re-read the text from the input rather than materializing it.
    candidates = store(scored.drop("row") if "text" in keep else scored)
    plan = broadcast_if_small(
        _with_null_safe_source_key(plan_mixture(candidates, weights, share, max_epochs))
    )
    copies = col("epochs") + when(col("key") <= col("cutoff"), 1).otherwise(0)
    mixture = (
        _with_null_safe_source_key(scored if "text" in keep else candidates)
        .join(plan, "_source")
        .withColumn("copies", copies)
    )
    return mixture.withColumn("taken", col("copies") * col("size")).select(
        "row.*", *MIX_COLUMNS
    )


def explode_copies(mixture: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times to produce the mixed dataset."""
    return mixture.withColumn(
        "copies", explode(array_repeat("copies", col("copies").cast("int")))
    )
