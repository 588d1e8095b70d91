"""Exact top-k search by inner product, with a pivot table (LAESA; Micó, Oncina and Vidal, 1994).

Each vector's distances to a set of pivots are computed once. By the triangle inequality, the largest difference
between a query's and a candidate's distances to a pivot is a lower bound on the distance between them, which gives
an upper bound on their inner product. Candidates are scored in order of that bound until none can enter the top k.

The same bound reduces shuffling. Vectors are partitioned into cells by nearest pivot. Each query searches its own
cell first, and is then routed only to the cells whose distance ranges could still beat its kth score.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    get,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from afterbell.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from afterbell.llm.frames import store

PIVOT_SAMPLE = 2_048
QUERIES_AT_ONCE, FIRST_STEP = 16, 64
# Every integer below this is exactly representable as a double, and every double above it is an integer.
EXACT_DOUBLES = 2.0**52
LONGS = np.iinfo(np.int64)
PLACED = "vec_id long, vector array<double>, distances array<double>, cell long"
HITS = "query_id long, vec_id long, score long, overflow long"


def quantize_vectors(
    vectors: DataFrame, scale: float = 1024, column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x to floor(`scale` * x).

    Components are stored as doubles, which hold the result exactly at any magnitude. Rows are dropped if the id or
    vector is null, or if any component is null or non-finite. Duplicate ids are resolved by keeping the greatest vector.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(
            F.abs(scaled) < EXACT_DOUBLES, floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_df = vectors.filter(
        col("vec_id").isNotNull() & forall(column, lambda x: F.abs(x) < float("inf"))
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(transform(column, quantize)).alias("vector")
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = as_numpy(pc.list_value_length(lists))
    values = as_numpy(pc.list_flatten(lists))
    matrix = np.zeros((len(lists), width))
    matrix[
        segment_ids(lengths_to_offsets(lengths)),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = values
    return matrix


def _distances_to_pivot(vectors: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors - pivot, axis=1)


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin, which gives the Cauchy-Schwarz bound."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(count, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, _distances_to_pivot(sample, pivots[-1])
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batches):
        for batch in batches:
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            distance_matrix = np.column_stack(
                [_distances_to_pivot(matrix, pivot) for pivot in pivots]
            )
            distances = to_list_array(
                distance_matrix.ravel(),
                np.arange(len(distance_matrix) + 1) * len(pivots),
            )
            yield batch.append_column("distances", distances).append_column(
                "cell", pa.array(distance_matrix.argmin(axis=1))
            )

    return vectors.mapInArrow(add_distances, PLACED)


def _compute_score_upper_bounds(
    query_distances: np.ndarray,
    min_distances: np.ndarray,
    max_distances: np.ndarray | None = None,
) -> np.ndarray:
    """Compute upper bounds on the inner products, with slack for rounding error. The first pivot must be the origin.

    A candidate is either a vector, with its pivot distances in `min_distances`, or a cell, whose pivot distances
    range from `min_distances` to `max_distances`.
    """
    upper = min_distances if max_distances is None else max_distances
    gap = np.zeros((len(query_distances), len(min_distances)))
    for query_dist, low, high in zip(
        query_distances.T[:, :, None], np.ascontiguousarray(min_distances.T), upper.T
    ):
        np.maximum(
            gap,
            (
                np.abs(query_dist - low)
                if max_distances is None
                else np.maximum(low - query_dist, query_dist - high)
            ),
            out=gap,
        )
    slack = 1 + 1e-9 * max(query_distances.max(), upper.max(initial=0)) ** 2
    return np.nan_to_num(
        (query_distances[:, :1] ** 2 + upper[:, 0] ** 2 - gap**2) / 2 + slack,
        nan=np.inf,
    )


def _compute_exact_scores(
    vectors: np.ndarray, query: np.ndarray, use_bigint: bool
) -> np.ndarray:
    to_int = np.frompyfunc(int, 1, 1)
    return (
        to_int(vectors) @ to_int(query)
        if use_bigint
        else (vectors @ query).astype(np.int64)
    )


def score_with_pruning(
    query: np.ndarray,
    vectors: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
    use_bigint: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the candidates that were not pruned. A bound of -inf always prunes.

    Set `use_bigint` if a product could lose precision as a double; the scores are then Python integers.
    """
    order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds > -np.inf)]
    scores = np.zeros(0, object if use_bigint else np.int64)
    num_candidates = len(order)
    while len(scores) < num_candidates:
        batch_idx = order[
            len(scores) : min(num_candidates, max(FIRST_STEP, k, 4 * len(scores)))
        ]
        scores = np.append(
            scores, _compute_exact_scores(vectors[batch_idx], query, use_bigint)
        )
        if len(scores) >= k:
            num_candidates = min(
                num_candidates,
                np.count_nonzero(upper_bounds >= float(np.partition(scores, -k)[-k])),
            )
    return order[: len(scores)], scores


def _search_block(
    query_block: pa.Table, vector_block: pa.Table, k: int, num_pivots: int, width: int
) -> pa.Table:
    """Return each query's top `k` among the candidates that could reach its score threshold, `bar`.

    A score that does not fit in 64 bits is clipped, and `overflow` holds its sign.
    """
    query_ids = as_numpy(query_block["vec_id"])
    vector_ids = as_numpy(vector_block["vec_id"])
    thresholds = as_numpy(query_block["bar"])
    queries = _to_matrix(query_block["vector"], width)
    vectors = _to_matrix(vector_block["vector"], width)
    query_distances = _to_matrix(query_block["distances"], num_pivots)
    vector_distances = _to_matrix(vector_block["distances"], num_pivots)
    use_bigint = ~(
        query_distances[:, 0] * vector_distances[:, 0].max(initial=0) < EXACT_DOUBLES
    )
    hits = [np.zeros((4, 0), np.int64)]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        for i, upper_bounds in enumerate(
            _compute_score_upper_bounds(
                query_distances[start : start + QUERIES_AT_ONCE], vector_distances
            ),
            start,
        ):
            upper_bounds[
                (vector_ids == query_ids[i]) | (upper_bounds < thresholds[i])
            ] = -np.inf
            scored_idx, scores = score_with_pruning(
                queries[i], vectors, upper_bounds, k, use_bigint[i]
            )
            top_mask = (
                scores >= np.partition(scores, -k)[-k]
                if len(scores) > k
                else slice(None)
            )
            candidate_ids = vector_ids[scored_idx[top_mask]]
            scores = scores[top_mask]
            top_k_idx = np.lexsort((candidate_ids, -scores))[:k]
            clipped = scores[top_k_idx].clip(LONGS.min, LONGS.max)
            columns = (
                np.full(len(top_k_idx), query_ids[i]),
                candidate_ids[top_k_idx],
                clipped,
                np.sign(scores[top_k_idx] - clipped),
            )
            hits.append(np.array(columns, np.int64))
    return pa.table(
        list(np.concatenate(hits, axis=1)),
        names=["query_id", "vec_id", "score", "overflow"],
    )


def _count_rows_per_cell(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("cell").count().collect())


def _in_tiles(
    rows: DataFrame, own: Mapping[int, int], other: Mapping[int, int], block_rows: int
) -> DataFrame:
    """Hash each row to an `own_block` of its cell, and replicate it for each `other_block` on the other join side."""

    def num_blocks(cell_sizes: Mapping[int, int]) -> Column:
        blocks_per_cell = [
            -(-cell_sizes.get(cell, 0) // block_rows)
            for cell in range(max([0, *own, *other]) + 1)
        ]
        return get(lit(blocks_per_cell), col("cell").cast("int")).cast("long")

    bucketed_df = rows.filter(num_blocks(other) > 0).withColumn(
        "own_block", pmod(xxhash64("vec_id"), num_blocks(own))
    )
    return bucketed_df.withColumn(
        "other_block", explode(sequence(lit(0), num_blocks(other) - 1))
    )


def _compute_cell_ranges(vectors: DataFrame, num_pivots: int) -> pa.Table:
    """Return each `cell` with its `size` and its minimum (`nearest`) and maximum (`farthest`) distance to each pivot."""
    min_distances, max_distances = (
        array(*(agg_func(col("distances")[n]) for n in range(num_pivots)))
        for agg_func in (F.min, F.max)
    )
    aggregations = (
        F.count("*").alias("size"),
        min_distances.alias("nearest"),
        max_distances.alias("farthest"),
    )
    return vectors.groupBy("cell").agg(*aggregations).toArrow()


def _route_to_candidate_cells(
    queries: DataFrame, cell_ranges: pa.Table, num_pivots: int
) -> DataFrame:
    """Replicate each query to every other `cell` in which a vector could reach its score threshold, `bar`."""
    cells = as_numpy(cell_ranges["cell"])
    distance_ranges = [
        _to_matrix(cell_ranges[name], num_pivots) for name in ("nearest", "farthest")
    ]

    def route(batches):
        for batch in batches:
            is_candidate = (
                _compute_score_upper_bounds(
                    _to_matrix(batch["distances"], num_pivots), *distance_ranges
                )
                >= as_numpy(batch["bar"])[:, None]
            )
            query_idx, cell_idx = np.nonzero(
                is_candidate & (cells != as_numpy(batch["cell"])[:, None])
            )
            yield batch.append_column(
                "cells",
                to_list_array(
                    cells[cell_idx], np.searchsorted(query_idx, range(len(batch) + 1))
                ),
            )

    routed_df = queries.mapInArrow(route, f"{PLACED}, bar double, cells array<long>")
    return routed_df.withColumn("cell", explode("cells")).drop("cells")


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("score"), desc("overflow"), "vec_id"
        )
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    num_pivots: int = 32,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find the `k` highest-scoring `vectors` for each query, excluding the query's own id.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`. Both inputs must be in the format returned by
    `quantize_vectors`. Ties are broken by the smaller id, shorter vectors are zero-padded, and a query with fewer
    than `k` candidates returns all of them. Vectors of any length are supported; an error is raised only if a
    top-k score does not fit in 64 bits.

    Within a cell, both sides are hash-partitioned by id into blocks of about `block_rows`, and every query block is
    cogrouped with every vector block, so neither side is broadcast and duplicate vectors do not cause skew. Pivots come
    from a sample of `PIVOT_SAMPLE` rows and affect only performance. Pruning is less effective on unclustered vectors.
    """
    queries, vectors = (
        df.select("vec_id", col("vector").cast("array<double>"))
        for df in (queries, vectors)
    )
    queries, vectors = store(queries), store(vectors)
    width = queries.union(vectors).agg(F.max(size("vector"))).first()[0] or 1
    sample = vectors.orderBy(xxhash64("vec_id")).limit(PIVOT_SAMPLE).toArrow()["vector"]
    pivots = _select_farthest_pivots(_to_matrix(sample, width), num_pivots)
    queries, vectors = (
        store(_with_pivot_distances(df, pivots)) for df in (queries, vectors)
    )
    cell_ranges = _compute_cell_ranges(vectors, len(pivots))
    vector_counts = dict(
        zip(cell_ranges["cell"].to_pylist(), cell_ranges["size"].to_pylist())
    )

    def search_cells(query_df: DataFrame) -> DataFrame:
        query_counts = _count_rows_per_cell(query_df)
        left = _in_tiles(query_df, query_counts, vector_counts, block_rows).groupBy(
            "cell", "own_block", "other_block"
        )
        right = _in_tiles(vectors, vector_counts, query_counts, block_rows).groupBy(
            "cell", "other_block", "own_block"
        )
        return left.cogroup(right).applyInArrow(
            lambda own, other: _search_block(own, other, k, *pivots.shape), HITS
        )

    own_cell_hits = store(
        _top_k_per_query(search_cells(queries.withColumn("bar", lit(-np.inf))), k)
    )
    kth_hits = own_cell_hits.filter((col("rank") == k) & (col("overflow") >= 0))
    queries_with_threshold = queries.join(
        kth_hits.selectExpr("query_id AS vec_id", "double(score) AS bar"),
        "vec_id",
        "left",
    )
    other_cell_hits = search_cells(
        store(
            _route_to_candidate_cells(
                queries_with_threshold.fillna(-np.inf, ["bar"]),
                cell_ranges,
                len(pivots),
            )
        )
    )
    overflow_message = format_string(
        "the score of %d with %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(overflow_message)
    )
    return _top_k_per_query(
        own_cell_hits.drop("rank").union(other_cell_hits), k
    ).select("query_id", "rank", "vec_id", score.alias("score"))
