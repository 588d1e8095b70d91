"""Group near-duplicate documents, using MinHash LSH to find candidates and full shingle sets to verify them.

Identical shingle sets are first collapsed into one node. Each LSH bucket then generates candidate pairs as a star
graph: the other members (spokes) are compared with a single centre, so a bucket of any size costs one comparison per
member. This can miss an edge between two spokes, so the few buckets whose spokes end up in different groups get a
second pass, limited to the spokes that an exact upper bound on overlap cannot prune. The result matches an all-pairs
comparison within each bucket without materializing those pairs as rows: the bound is evaluated on short bitmaps, in
fixed-size tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from afterbell.llm import minhash
from afterbell.llm.arrays import (
    as_numpy,
    to_list_array,
    run_offsets,
    run_start_mask,
    splitmix64,
    segment_sum,
)
from afterbell.llm.frames import Columns, Workspace, map_texts, map_groups, store
from afterbell.operators.components import connected_components
from afterbell.sources.scratch import broadcast_if_small

BITMAP_WORDS = 16
TILE_SPOKES, TILE_CENTRES = 256, 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding settings.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`
    percent. LSH misses a pair with similarity s with probability (1 - s^band_rows)^bands: 5e-6 at the default
    threshold and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def links[Numbers: (Column, np.ndarray)](
        self, overlap: Numbers, size: Numbers, other_size: Numbers
    ) -> Numbers:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Add `row_key`, which sorts by id with nulls last and uses a text hash to distinguish duplicate or null ids."""
    key = struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return documents.withColumn("row_key", key)


def _compute_sketches(documents: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts) -> Columns:
        shingles, offsets = minhash.compute_shingle_sets(texts, rule.shingle_words)
        buckets = minhash.compute_lsh_buckets(
            minhash.compute_signatures(shingles, offsets, rule.bands * rule.band_rows),
            rule.bands,
        )
        return {
            "n_shingles": np.diff(offsets),
            "set_high": segment_sum(shingles, offsets).view(np.int64),
            "set_low": segment_sum(splitmix64(shingles), offsets).view(np.int64),
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(texts) + 1) * rule.bands
            ),
        }

    schema = "n_shingles long, set_high long, set_low long, buckets array<long>"
    return map_texts(documents, sketch_batch, schema, ["row_key"]).withColumn(
        "node", monotonically_increasing_id()
    )


def _compute_document_shingles(
    documents: DataFrame, node_keys: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def shingle_batch(texts) -> Columns:
        shingles, offsets = minhash.compute_shingle_sets(texts, rule.shingle_words)
        return {"shingles": to_list_array(shingles.view(np.int64), offsets)}

    texts = (
        documents.join(broadcast_if_small(node_keys), "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_texts(texts, shingle_batch, "shingles array<long>", ["node"])


def _join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Join `df` to an aggregate grouped by the same `key`.

    The aggregate is materialized first because Spark's skew join optimization only splits a hot key across tasks
    when both sides come directly from a shuffle.
    """
    return df.join(workspace.store(aggregate_df), key)


def _find_shared_buckets(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    members = nodes.select(explode("buckets").alias("bucket"), "node", "n_shingles")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("members"))
    return _join_aggregate(
        members, bucket_sizes.filter(col("members") > 1), "bucket", workspace
    )


def _pair_with_bucket_centres(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each member with its bucket's centre.

    The centre is the node with the largest total bucket size across all bands, making it the most representative.
    """
    node_scores = members.groupBy("node").agg(F.sum("members").alias("company"))
    top_node = F.max(struct("company", "node", "n_shingles")).alias("best")
    centres = members.join(node_scores, "node").groupBy("bucket").agg(top_node)
    centres = centres.select(
        "bucket",
        col("best.node").alias("centre"),
        col("best.n_shingles").alias("centre_size"),
    )
    return _join_aggregate(members, centres, "bucket", workspace).filter(
        col("node") != col("centre")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the (`node`, `centre`) pairs whose full shingle sets meet the Jaccard threshold."""
    with_node_shingles = pairs.select("node", "centre").distinct().join(sets, "node")
    pair_shingles = with_node_shingles.join(
        sets.toDF("centre", "centre_shingles"), "centre"
    )
    overlap = F.size(array_intersect("shingles", "centre_shingles")).cast("long")
    sizes = F.size("shingles").cast("long"), F.size("centre_shingles").cast("long")
    return pair_shingles.filter(
        (100 + rule.percent) * overlap >= rule.percent * (sizes[0] + sizes[1])
    ).select("node", "centre")


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _filter_cross_group_keys(
    df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Keep the rows whose `key` occurs in more than one group."""
    key_flags = df.groupBy(key).agg((F.min("root") != F.max("root")).alias("spread"))
    return _join_aggregate(df, key_flags.filter("spread").select(key), key, workspace)


def _filter_link_candidates(
    unresolved: DataFrame, sets: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Keep the unresolved spokes that could still match another group, adding their `reach` and `bitmap`.

    `reach` counts a node's shingles that also occur in an unresolved node of another group, so it is an upper bound on
    cross-group overlap. This prunes large sets of documents that share a passage but have enough unique text. Each
    counted shingle also toggles one bit of `bitmap`, so the Hamming distance between two bitmaps is a lower bound on
    the number of differing shingles (Sandes et al., 2020).
    """
    nodes = unresolved.select("node", "root").distinct().join(sets, "node")
    shingles = nodes.select("node", "root", explode("shingles").alias("shingle"))
    word_index = pmod("shingle", lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(shingle, 58)))")
    bitmap = array(
        *(
            bit_xor(when(word_index == i, bit_mask).otherwise(0))
            for i in range(BITMAP_WORDS)
        )
    )
    shared_shingles = _filter_cross_group_keys(shingles, "shingle", workspace)
    overlap_bounds = shared_shingles.groupBy("node").agg(
        count("*").alias("reach"), bitmap.alias("bitmap")
    )
    return unresolved.join(overlap_bounds, "node").filter(
        100 * col("reach") >= rule.percent * col("n_shingles")
    )


def _find_candidate_pairs(batch: pa.RecordBatch, rule: SimilarityConfig) -> Columns:
    """Return the spoke-centre pairs in each tile that pass the bitmap filter, deduplicated across the batch."""
    nodes, roots, sizes, max_overlap = (
        as_numpy(batch[name]) for name in ("node", "root", "n_shingles", "reach")
    )
    is_centre = as_numpy(batch["is_centre"])
    outside_largest_group = as_numpy(batch["is_outsider"])
    bitmaps = (
        as_numpy(batch["bitmap"].flatten()).view(np.uint64).reshape(-1, BITMAP_WORDS).T
    )
    # The Hamming distance between two matching nodes is at most the sum of their slacks.
    slack = (max_overlap - 2 * rule.percent * sizes // (100 + rule.percent)).astype(
        np.int32
    )
    tile_pairs = []
    tile_offsets = run_offsets(run_start_mask(as_numpy(batch["tile"])))
    for tile_rows in map(np.arange, tile_offsets, tile_offsets[1:]):
        spokes = tile_rows[~is_centre[tile_rows]]
        centres = tile_rows[is_centre[tile_rows]]
        hamming_distances = np.zeros((len(spokes), len(centres)), np.uint16)
        for words in bitmaps:
            hamming_distances += np.bitwise_count(words[spokes, None] ^ words[centres])
        within_slack = np.nonzero(
            hamming_distances <= slack[spokes, None] + slack[centres]
        )
        spoke = spokes[within_slack[0]]
        centre = centres[within_slack[1]]
        bitmap_bound = (
            max_overlap[spoke] + max_overlap[centre] - hamming_distances[within_slack]
        ) // 2
        may_match = rule.links(
            np.min([max_overlap[spoke], max_overlap[centre], bitmap_bound], axis=0),
            sizes[spoke],
            sizes[centre],
        )
        is_canonical_pair = ~outside_largest_group[spoke] | (
            roots[spoke] < roots[centre]
        )
        tile_pairs.append(
            np.stack((nodes[spoke], nodes[centre]))[:, may_match & is_canonical_pair]
        )
    return dict(
        zip(("node", "centre"), np.unique(np.concatenate(tile_pairs, axis=1), axis=1))
    )


def _tile_buckets(candidates: DataFrame, workspace: Workspace) -> DataFrame:
    """Partition each bucket's comparisons into tiles of about `TILE_SPOKES` candidates by up to `TILE_CENTRES` centres.

    The centres are the candidates outside the bucket's largest group (`is_outsider`). There are usually few of them.
    """
    largest_group = F.max(struct("count", "root"))
    total_count = F.sum("count")
    grid = (
        candidates.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            largest_group["root"].alias("largest"),
            ceil(total_count / TILE_SPOKES).alias("spoke_parts"),
            ceil((total_count - largest_group["count"]) / TILE_CENTRES).alias(
                "centre_parts"
            ),
        )
    )
    with_grid = _join_aggregate(
        candidates, grid.filter(col("centre_parts") > 0), "bucket", workspace
    )

    def assign_tiles(
        is_centre: bool, own_parts_col: str, other_parts_col: str
    ) -> Column:
        def build_assignment(other_index: Column) -> Column:
            coordinates = pmod(xxhash64("node"), own_parts_col), other_index
            tile = xxhash64(
                "bucket", *(coordinates[::-1] if is_centre else coordinates)
            )
            return struct(tile.alias("tile"), lit(is_centre).alias("is_centre"))

        return transform(sequence(lit(0), col(other_parts_col) - 1), build_assignment)

    spoke_tiles = assign_tiles(False, "spoke_parts", "centre_parts")
    centre_tiles = assign_tiles(True, "centre_parts", "spoke_parts")
    outside_largest_group = col("root") != col("largest")
    assignments = inline(
        when(outside_largest_group, concat(spoke_tiles, centre_tiles)).otherwise(
            spoke_tiles
        )
    )
    return with_grid.select(
        "node",
        "root",
        "n_shingles",
        "reach",
        "bitmap",
        outside_largest_group.alias("is_outsider"),
        assignments,
    )


def _find_cross_group_pairs(
    candidates: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Pair each `centre` outside its bucket's largest group with every `node` of another group that it might match."""
    tiles = _tile_buckets(candidates, workspace)
    return map_groups(
        tiles,
        "tile",
        lambda batch: _find_candidate_pairs(batch, rule),
        "node long, centre long",
    )


def _compute_component_roots(
    documents: DataFrame, nodes: DataFrame, rule: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    members = workspace.store(_find_shared_buckets(nodes, workspace))
    sets = workspace.store(
        _compute_document_shingles(
            documents,
            nodes.join(members, "node", "semi").select("row_key", "node"),
            rule,
        )
    )
    spokes = workspace.store(_pair_with_bucket_centres(members, workspace))
    sizes = col("n_shingles"), col("centre_size")
    roots = connected_components(
        _confirmed(spokes.filter(rule.links(least(*sizes), *sizes)), sets, rule)
    )

    spokes = _with_component_root(
        spokes.filter(col("members") > 2).select("bucket", "node", "n_shingles"), roots
    )
    unresolved = workspace.store(_filter_cross_group_keys(spokes, "bucket", workspace))
    if unresolved.isEmpty():
        return roots
    candidates = workspace.store(
        _filter_link_candidates(unresolved, sets, rule, workspace)
    )
    new_edges = workspace.store(
        _confirmed(_find_cross_group_pairs(candidates, rule, workspace), sets, rule)
    )
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _assign_duplicate_groups(documents: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each row's `row_key` and `n_shingles`, with the smallest row key in its group as `first`."""
    with Workspace(documents.sparkSession) as workspace:
        sketches = workspace.store(_compute_sketches(documents, rule))
        non_empty = sketches.filter(col("n_shingles") > 0)
        fingerprint_cols = ["set_high", "set_low"]
        distinct_sets = workspace.store(
            non_empty.groupBy(*fingerprint_cols).agg(
                F.min("node").alias("node"), F.min("row_key").alias("first")
            )
        )
        roots = _compute_component_roots(
            documents, non_empty.join(distinct_sets, "node", "semi"), rule, workspace
        )
        distinct_sets = _with_component_root(distinct_sets, roots)
        group_min_keys = distinct_sets.groupBy("root").agg(
            F.min("first").alias("first")
        )
        set_groups = _join_aggregate(
            distinct_sets.drop("first"), group_min_keys, "root", workspace
        )
        grouped = non_empty.join(set_groups, fingerprint_cols).select(
            "row_key", "n_shingles", "first"
        )
        empty_documents = sketches.filter(col("n_shingles") == 0).select(
            "row_key", "n_shingles", "row_key"
        )
        return store(grouped.union(empty_documents))


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Text that is null or has no words matches nothing. Long texts are shingled without truncation. Rows are matched on
    their text, regardless of id. Null ids sort last, a text hash breaks ties between equal ids, and rows with the same
    id and text get the same result.
    """
    groups = _assign_duplicate_groups(
        _with_row_key(documents.select("doc_id", "text")), rule
    )
    is_canonical = col("row_key") == col("first")
    return groups.select(
        "row_key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    keep: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Deduplicate documents, returning the `keep` columns of the row `near_duplicate_groups` retains for each group.

    A retained row is returned once, even if it has exact duplicates.
    """
    keyed_rows = _with_row_key(
        documents.select("doc_id", "text", struct(*keep).alias("row"))
    )
    key_counts = (
        _assign_duplicate_groups(keyed_rows.drop("row"), rule)
        .groupBy("row_key", "first")
        .count()
    )
    duplicate_keys = key_counts.filter(
        (col("row_key") != col("first")) | (col("count") > 1)
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys.select(
            "row_key", (col("row_key") == col("first")).alias("repeated")
        )
    )
    unique_rows = keyed_rows.join(duplicate_keys, "row_key", "anti").select("row.*")
    if duplicate_keys.filter("repeated").isEmpty():
        return unique_rows
    deduplicated_rows = keyed_rows.join(
        duplicate_keys.filter("repeated"), "row_key", "semi"
    ).dropDuplicates(["row_key"])
    return unique_rows.union(deduplicated_rows.select("row.*"))
