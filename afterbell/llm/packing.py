"""Sequence packing by non-negative least squares on the length histogram (Krell et al., 2021).

Planning uses only the histogram, which has one entry per length. The plan is a list of patterns, each a
combination of lengths and the number of sequences that use it, so its size depends only on the window.
Spark numbers the pieces of each length, and that number maps each piece to a slot in the plan. The pieces
stay in the files their tasks wrote; only the per-file counts of each length are shuffled.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)

from afterbell.llm.frames import materialize_in_blocks

type Pattern = tuple[Counter, int]

SLOT_COLUMNS = (
    "slot_length",
    "first_number",
    "end_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def _iter_combinations(
    total: int, max_value: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield the non-increasing tuples of `depth` non-negative integers that sum to `total`."""
    if depth == 1:
        yield (total,)
        return
    for first in range(-(-total // depth), min(max_value, total) + 1):
        for rest in _iter_combinations(total - first, first, depth - 1):
            yield (first, *rest)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each combination that best fits the histogram, using Lawson-Hanson NNLS.

    Class 0 represents an unused slot.
    """
    scale = max(histogram[1:].sum(), 1)
    target = np.append(0, histogram[1:]) / scale
    packing_matrix = np.zeros((len(combinations), len(target)), np.int8)
    np.add.at(packing_matrix, (np.arange(len(combinations))[:, None], combinations), 1)
    packing_matrix[:, 0] = 0
    active, weights = np.zeros(0, int), np.zeros(0)
    for _ in range(10 * len(target)):
        gradient = (target - weights @ packing_matrix[active])[combinations].sum(axis=1)
        if gradient.max() < 1e-9:
            break
        active = np.append(active, gradient.argmax())
        weights = np.append(weights, 0)
        while True:
            columns = packing_matrix[active].astype(float)
            unconstrained = np.linalg.solve(columns @ columns.T, columns @ target)
            if (unconstrained > 0).all():
                weights = unconstrained
                break
            steps = np.where(
                unconstrained > 0,
                np.inf,
                weights / np.maximum(weights - unconstrained, 1e-300),
            )
            weights = weights + steps.min() * (unconstrained - weights)
            keep_mask = (weights > 0) & (np.arange(len(active)) != steps.argmin())
            active = active[keep_mask]
            weights = weights[keep_mask]
    counts = np.zeros(len(combinations))
    counts[active] = weights * scale
    return counts


def _fill_combination(
    combination: np.ndarray, repeats: int, classes: np.ndarray, remaining: np.ndarray
) -> Iterator[Pattern]:
    """Yield patterns for a combination of classes, consuming `remaining`. The last slot takes the longest piece that fits."""
    window = len(remaining) - 1
    while repeats > 0:
        lengths, capacity, available = Counter(), window, remaining.copy()
        for slot, target_class in enumerate(combination, 1):
            fits = available[: capacity + 1] > 0
            candidates = np.flatnonzero(
                fits
                if slot == len(combination)
                else fits & (classes == target_class)[: capacity + 1]
            )
            if not len(candidates):
                return
            length = int(candidates[-1])
            lengths[length] += 1
            available[length] -= 1
            capacity -= length
        count = min(
            repeats,
            *(int(remaining[length]) // copies for length, copies in lengths.items()),
        )
        for length, copies in lengths.items():
            remaining[length] -= copies * count
        repeats -= count
        yield lengths, count


def _pack_best_fit(patterns: list[Pattern], remaining: np.ndarray) -> list[Pattern]:
    """Pack the `remaining` pieces by best-fit decreasing: longest first, each into the fullest sequence it fits."""
    window = len(remaining) - 1
    patterns_by_capacity = defaultdict(list)
    capacities = []

    def add_pattern(lengths, count):
        if count:
            capacity = window - sum(
                length * copies for length, copies in lengths.items()
            )
            patterns_by_capacity[capacity].append((lengths, count))
            insort(capacities, capacity)

    for pattern in patterns:
        add_pattern(*pattern)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_unpacked = int(remaining[length])
        while num_unpacked:
            if (index := bisect_left(capacities, length)) < len(capacities):
                capacity = capacities.pop(index)
                lengths, count = patterns_by_capacity[capacity].pop()
            else:
                capacity, lengths, count = window, Counter(), num_unpacked
            copies = min(capacity // length, num_unpacked)
            num_filled = min(count, num_unpacked // copies)
            add_pattern(lengths + Counter({length: copies}), num_filled)
            add_pattern(lengths, count - num_filled if lengths else 0)
            num_unpacked -= num_filled * copies
    return [
        pattern
        for capacity in sorted(patterns_by_capacity)
        for pattern in patterns_by_capacity[capacity]
    ]


def plan_patterns(
    histogram: np.ndarray, depth: int = 4, length_classes: int = 128
) -> list[Pattern]:
    """Return patterns that cover exactly the pieces in `histogram`, which is indexed by length from 0 to the window.

    Lengths are rounded to `length_classes` classes to enumerate the combinations of up to `depth` pieces.
    """
    window = len(histogram) - 1
    max_class = min(length_classes, window)
    classes = np.rint(np.arange(window + 1) * max_class / window).astype(int)
    combinations = np.array(list(_iter_combinations(max_class, max_class, depth)))
    counts = np.rint(
        solve_repeat_counts(combinations, np.bincount(classes, histogram))
    ).astype(np.int64)
    remaining, patterns = histogram.copy(), []
    for index in np.flatnonzero(counts)[::-1]:
        patterns += _fill_combination(
            np.trim_zeros(combinations[index]), int(counts[index]), classes, remaining
        )
    return _pack_best_fit(patterns, remaining)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with the range of piece numbers assigned to each length of each pattern."""
    slots, next_number, sequence_id = [], Counter(), 0
    for lengths, count in patterns:
        offset = 0
        for length, copies in lengths.items():
            slots.append(
                (
                    length,
                    next_number[length],
                    next_number[length] + count * copies,
                    sequence_id,
                    copies,
                    offset,
                )
            )
            next_number[length] += count * copies
            offset += length * copies
        sequence_id += count
    return pa.table(
        dict(
            zip(
                SLOT_COLUMNS, np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
            )
        )
    )


def _with_piece_number(blocks_df: DataFrame, num_buckets: int) -> DataFrame:
    """Assign each piece a zero-based `number` within its length: its position in its block plus a per-block offset."""
    runs = blocks_df.groupBy("block", "length").agg(
        F.count("*").alias("pieces"), (F.max("place") + 1).alias("end")
    )
    length_window = Window.partitionBy("length").orderBy(
        xxhash64("block", "length"), "block"
    )
    runs = runs.withColumn(
        "shift", F.sum("pieces").over(length_window) - col("end")
    ).repartition(num_buckets, "block")
    shifts = runs.groupBy("block").agg(
        map_from_entries(collect_list(struct("length", "shift"))).alias("shifts")
    )
    piece_number = col("place") + col("shifts")[col("length")]
    return blocks_df.join(shifts.hint("shuffle_hash"), "block").select(
        "piece", "length", piece_number.alias("number")
    )


def pack_pieces(
    pieces: DataFrame, window: int = 4096, depth: int = 4, length_classes: int = 128
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, so that sequences are contiguous and nearly `window` long.

    All columns of `pieces` are passed through without a shuffle; `length` must be between 1 and `window`. Pieces
    are never split or dropped: duplicate rows each get a slot. Pieces of equal length are assigned task by task, with
    both tasks and pieces in hash order, so a very common length does not cause partition skew.
    """
    columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    row_hash = xxhash64(monotonically_increasing_id())
    input_df = pieces.select(
        struct(*columns).alias("piece"), "length", row_hash.alias("serial")
    )
    blocks_df, num_buckets = materialize_in_blocks(input_df, "length", "serial")
    length_or_zero = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in blocks_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, depth, length_classes))
    )

    piece_number = col("number")
    join_condition = (col("length") == col("slot_length")) & piece_number.between(
        col("first_number"), col("end_number") - 1
    )
    assigned_df = _with_piece_number(blocks_df, num_buckets).join(
        broadcast(slots), join_condition
    )
    assigned_df = assigned_df.withColumn("place", piece_number - col("first_number"))
    return assigned_df.select(
        "piece.*",
        expr("first_sequence + place div per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `n_tokens`, `doc_ids`, `offsets` and token `ids`.

    The ids are padded to `window` unless the token count is a power of two, which can be batched without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
