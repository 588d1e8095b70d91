"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

K-means partitions the n vectors into O(sqrt(n)) cells. Each vector is assigned to its nearest cell and probes
its few nearest cells. The probe count is calibrated against exact neighbours, computed in one pass for a
sample large enough to meet the target recall with high probability.

Nearby cells are grouped into blocks. A vector is shuffled once to each block it probes, along with the list of
cells to probe there, and only its top matches across the whole block are returned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from afterbell.sources.scratch import broadcast_if_small, snapshot

CELLS_PER_ROOT = 4
# By Hoeffding's inequality, the sample overestimates recall by more than the margin with probability <= RECALL_RISK.
RECALL_MARGIN, RECALL_RISK = 0.03, 0.05
SAMPLE_SIZE = math.ceil(math.log(1 / RECALL_RISK) / (2 * RECALL_MARGIN**2))
# Larger blocks are split into tiles, each pairing a query partition and a candidate partition of about this size.
PART_SIZE = 10_000
FEWEST_BLOCKS = 8
TILE = ("block", "searchers_part", "members_part")
_CHUNK = 256


def _top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of each query's top `count` candidates, unsorted."""
    count = min(count, len(candidates))
    indices, scores = [], []
    for start in range(0, len(queries), _CHUNK):
        dot_products = queries[start : start + _CHUNK] @ candidates.T
        indices.append(np.argpartition(dot_products, -count, axis=1)[:, -count:].copy())
        scores.append(np.take_along_axis(dot_products, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(scores)


def _keep_top_k(pairs_df: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "peer")
    peers_df = pairs_df.where(col("id") != col("peer"))
    return (
        peers_df.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= count)
        .drop("place")
    )


def _fit_cell_centroids(points_df: DataFrame, size: int) -> np.ndarray:
    num_cells = max(2, min(size // 2, CELLS_PER_ROOT * math.isqrt(size)))
    model = KMeans(k=num_cells, initMode="random", maxIter=3, seed=1, solver="row").fit(
        points_df.select(array_to_vector(col("vector")).alias("features"))
    )
    centroids = np.array(model.clusterCenters())
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _order_by_locality(centroids: np.ndarray, block_size: int) -> np.ndarray:
    """Order centroids into compact blocks of `block_size` by recursive bisection along the principal axis."""
    if len(centroids) <= block_size:
        return centroids
    centred = centroids - centroids.mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    split_index = math.ceil(len(centroids) / block_size) // 2 * block_size
    halves = np.split(
        centroids[np.argsort(centred @ principal_axis, stable=True)], [split_index]
    )
    return np.concatenate([_order_by_locality(half, block_size) for half in halves])


def _estimate_probe_count(
    points_df: DataFrame, centroids: np.ndarray, count: int, recall: float
) -> int:
    """Estimate the minimum number of cells each vector must probe to reach the target `recall`."""
    sample = points_df.orderBy(xxhash64("id")).limit(SAMPLE_SIZE).collect()
    ids = np.array([row.id for row in sample], object)
    vectors = np.array([row.vector for row in sample])

    def exact_search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            indices, scores = _top_k_candidates(
                vectors, np.stack(batch["vector"]), count + 1
            )
            matches_pdf = batch.iloc[indices.ravel()].rename(columns={"id": "peer"})
            yield matches_pdf.assign(
                id=ids.repeat(indices.shape[1]), similarity=scores.ravel()
            )

    matches_df = points_df.mapInPandas(
        exact_search, "id string, peer string, similarity double, vector array<double>"
    )
    ground_truth_pdf = _keep_top_k(matches_df, count).toPandas()
    vector_by_id = dict(zip(ids, vectors))
    queries = np.stack(ground_truth_pdf["id"].map(vector_by_id))
    peer_cells = _top_k_candidates(np.stack(ground_truth_pdf["vector"]), centroids, 1)[
        0
    ]
    probe_counts = [
        (centroids @ q >= centroids[cell] @ q - 1e-12).sum()
        for q, cell in zip(queries, peer_cells)
    ]
    return int(
        np.quantile(probe_counts, min(1, recall + RECALL_MARGIN), method="higher")
    )


def in_tiles(
    points_df: DataFrame, count: int, recall: float, part_size: int = PART_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with the `cells` they probe and the candidates with their `home` cell, keyed by `TILE`.

    Within a block, each query shares exactly one tile with each candidate.
    """
    num_points = points_df.count()
    centroids = _fit_cell_centroids(points_df, num_points)
    block_size = math.ceil(len(centroids) / max(FEWEST_BLOCKS, num_points / part_size))
    centroids = _order_by_locality(centroids, block_size)
    num_probes = _estimate_probe_count(points_df, centroids, count, recall)
    broadcast_centroids = points_df.sparkSession.sparkContext.broadcast(centroids)

    @pandas_udf("home int, visits array<array<int>>")
    def assign_cells(vectors: pd.Series) -> pd.DataFrame:
        cells, scores = _top_k_candidates(
            np.stack(vectors), broadcast_centroids.value, num_probes
        )
        nearest_cells = cells[np.arange(len(cells)), scores.argmax(axis=1)]
        sorted_cells = np.sort(cells).astype(np.int32)
        probes_by_block = [
            np.split(row, np.flatnonzero(np.diff(row // block_size)) + 1)
            for row in sorted_cells
        ]
        return pd.DataFrame({"home": nearest_cells, "visits": probes_by_block})

    assigned_df = snapshot(points_df.withColumn("route", assign_cells("vector")))
    probes_df = assigned_df.select(
        "id", "vector", "route.home", explode("route.visits").alias("cells")
    )
    probes_df = probes_df.withColumn("block", floor(col("cells")[0] / block_size))
    is_member = floor(col("home") / block_size) == col("block")
    sizes_df = probes_df.groupBy("block").agg(
        F.count("*").alias("searchers"), count_if(is_member).alias("members")
    )
    probes_df = probes_df.join(
        broadcast_if_small(sizes_df.where(col("members") > 0)), "block"
    )

    def assign_tiles(
        df: DataFrame, cell_col: str, side: str, other_side: str
    ) -> DataFrame:
        num_parts, num_other_parts = (
            ceil(col(name) / part_size) for name in (side, other_side)
        )
        own_part = pmod(xxhash64("id"), num_parts).alias(f"{side}_part")
        other_part = explode(sequence(lit(0), num_other_parts - 1)).alias(
            f"{other_side}_part"
        )
        tiled_df = df.select("id", "vector", cell_col, "block", own_part, other_part)
        # Re-alias the columns to avoid ambiguous references between the two sides.
        return tiled_df.toDF(*tiled_df.columns)

    return assign_tiles(probes_df, "cells", "searchers", "members"), assign_tiles(
        probes_df.where(is_member), "home", "members", "searchers"
    )


def _search_tile(
    queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Return each query's top `count` matches among the candidates in the cells it probes."""
    if queries_pdf.empty or candidates_pdf.empty:
        return pd.DataFrame()
    queries = np.stack(queries_pdf["vector"])
    candidates = np.stack(candidates_pdf["vector"])
    query_indices = np.arange(len(queries)).repeat(queries_pdf["cells"].map(len))
    probes_by_cell = (
        pd.Series(query_indices)
        .groupby(np.concatenate(queries_pdf["cells"].tolist()))
        .indices
    )
    scores = np.full((len(queries), count), -np.inf)
    peers = np.zeros((len(queries), count), np.int64)
    for cell, candidate_rows in candidates_pdf.groupby("home").indices.items():
        if cell in probes_by_cell:
            rows = query_indices[probes_by_cell[cell]]
            indices, cell_scores = _top_k_candidates(
                queries[rows], candidates[candidate_rows], count
            )
            merged = np.hstack((scores[rows], cell_scores)), np.hstack(
                (peers[rows], candidate_rows[indices])
            )
            top_k = np.argpartition(merged[0], -count, axis=1)[:, -count:]
            scores[rows], peers[rows] = (
                np.take_along_axis(values, top_k, axis=1) for values in merged
            )
    is_match = scores > -np.inf
    ids = queries_pdf["id"].to_numpy().repeat(is_match.sum(axis=1))
    peer_ids = candidates_pdf["id"].to_numpy()[peers[is_match]]
    return pd.DataFrame(
        {"id": ids, "peer": peer_ids, "similarity": np.minimum(scores[is_match], 1.0)}
    )


def find_nearest_neighbours(
    points_df: DataFrame, count: int, recall: float = 0.95, part_size: int = PART_SIZE
) -> DataFrame:
    """Return up to `count` rows of `peer` and exact cosine `similarity` for each `id` and its unit `vector`.

    `recall` is the minimum target fraction of true nearest neighbours. `points_df` is scanned several
    times, so it should be materialized.
    """
    # Index only a few copies of vectors that are equal up to rounding error; they are the neighbours of the rest.
    points_df = points_df.withColumn(
        "shape", transform("vector", lambda x: floor(x * 1e10 + 0.5))
    )
    duplicate_rank = row_number().over(Window.partitionBy("shape").orderBy("id"))
    retained_df = snapshot(
        points_df.withColumn("twin_no", duplicate_rank).where(
            col("twin_no") <= count + 1
        )
    )
    representatives_df = retained_df.where(col("twin_no") <= count).select(
        col("id").alias("peer"), "shape"
    )
    excluded_df = points_df.join(retained_df, "id", "left_anti")
    duplicate_pairs_df = excluded_df.join(representatives_df, "shape").select(
        "id", "peer", lit(1.0).alias("similarity")
    )

    vectors_df = retained_df.select("id", "vector")
    if vectors_df.count() < 2:
        return duplicate_pairs_df
    queries_df, candidates_df = in_tiles(vectors_df, count, recall, part_size)
    tiles = queries_df.groupBy(*TILE).cogroup(candidates_df.groupBy(*TILE))
    # Request one extra neighbour because each vector matches itself.
    matches_df = tiles.applyInPandas(
        lambda left, right: _search_tile(left, right, count + 1),
        duplicate_pairs_df.schema,
    )
    return _keep_top_k(matches_df, count).unionByName(duplicate_pairs_df)
