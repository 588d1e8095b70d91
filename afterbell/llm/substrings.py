"""Exact substring deduplication: a byte goes if it lies in a window that also starts earlier in the corpus.

One suffix array of everything would shuffle many times the corpus, mostly for text that occurs once. So the
array is built only where it can tell something, and in independent parts:

1. The seed of a window is its part with the least rolling hash, so equal windows have equal seeds. Consecutive
   windows with one seed form a stretch. Stretches meet by seed, as hashes and positions without their text.
2. A stretch that is alone with its seed repeats nothing. A later copy of a whole stretch is all repeats.
3. What is left are different stretches around one seed. That text is highly repetitive, and prefix-free parsing
   sorts its suffixes, which puts equal windows side by side.

A common seed would overload its task, so a sample names such seeds beforehand. The copies of their stretches are
reduced to the earliest by an aggregate first. If a seed is also found in very many settings, like a stock phrase, its
windows travel singly. The sample affects the balance only, never the result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    xxhash64,
)

from afterbell.llm.arrays import (
    as_numpy,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    merge_spans,
    segment_ids,
    concat_ranges,
    get_binary_buffers,
    run_offsets,
    run_start_indices,
    run_start_mask,
    segment_sum,
)
from afterbell.llm.frames import (
    Columns,
    Workspace,
    map_batches,
    map_groups,
    store,
    build_output_schema,
)
from afterbell.llm.prefix_free import RollingHash, compute_window_ids
from afterbell.sources.scratch import broadcast_if_small

CHUNK_BITS = 16
SAMPLE_SHARE = 0.02
# In the sample: the occurrences that make a seed common, and the different stretches that have it split.
HOT_SEED_OCCURRENCES = HOT_SEED_SETTINGS = 16
MOST_HOT_SEEDS = 1_000_000
SORTED_BYTES = 1 << 20

DOCUMENT = ["doc", "variant"]
SPAN = "doc long, variant long, start int, windows int"
STRETCH = f"{SPAN}, seed long, digest long, is_common boolean"
FETCHED = f"{SPAN}, seed long, bytes binary"
CLEANED = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"


class HotSeeds(NamedTuple):
    """Sorted seeds: those that occur often, and those of them that occur in many different stretches."""

    common: np.ndarray = np.zeros(0, np.uint64)
    varied: np.ndarray = np.zeros(0, np.uint64)


def _isin_sorted(seeds: np.ndarray, listed: np.ndarray) -> np.ndarray:
    return np.searchsorted(listed, seeds, "right") > np.searchsorted(listed, seeds)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _compute_minimizer_segments(
    data: np.ndarray, bounds: np.ndarray, width: int, hot: HotSeeds
) -> np.ndarray:
    """Rows of position, number of windows, seed, digest and a mark for common seeds. They hold every window."""
    seed_bytes = max(1, 2 * width // 5)
    chunk = (1 << CHUNK_BITS) - width
    rolling = RollingHash(1 << CHUNK_BITS)
    places = np.arange(1 << CHUNK_BITS, dtype=np.uint64)
    low_bits = np.uint64(CHUNK_BITS)
    whole = np.ones(len(data), bool)
    tails = np.minimum(np.diff(bounds), width - 1)
    whole[concat_ranges(bounds[1:] - tails, tails)] = False
    found = [np.zeros((5, 0), np.int64)]
    for first in range(0, len(data) - width + 1, chunk):
        prefixes = rolling.prefixes(data[first : first + chunk + width - 1])
        hashes = rolling.of_windows(prefixes, seed_bytes)
        least = _sliding_minimum(
            hashes >> low_bits << low_bits | places[: len(hashes)],
            width - seed_bytes + 1,
        )
        runs = run_offsets(run_start_mask(least, whole[first : first + len(least)]))
        inside = whole[first + runs[:-1]]
        starts = runs[:-1][inside]
        windows = np.diff(runs)[inside]
        seeds = hashes[(least[starts] & places[-1]).astype(np.int64)]
        split = _isin_sorted(seeds, hot.varied)
        parts = np.where(split, windows, 1)
        common = np.repeat(_isin_sorted(seeds, hot.common), parts)
        starts = concat_ranges(starts, parts)
        windows = np.repeat(np.where(split, 1, windows), parts)
        digests = rolling.of_spans(prefixes, starts, starts + windows + width - 1)
        seeds = np.where(np.repeat(split, parts), digests, np.repeat(seeds, parts))
        found.append(
            np.stack(
                [
                    first + starts,
                    windows,
                    seeds.view(np.int64),
                    digests.view(np.int64),
                    common,
                ]
            )
        )
    return np.concatenate(found, axis=1)


def _mark_first_and_later(
    kinds: Sequence[np.ndarray], places: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Marks one earliest row of each kind, and the rows that lie strictly after it. Keys are given major first."""
    order = np.lexsort((*places[::-1], *kinds[::-1]))
    opens = run_start_mask(*(key[order] for key in kinds))
    at_first = opens[
        run_start_indices(opens | run_start_mask(*(key[order] for key in places)))
    ]
    first = np.empty(len(order), bool)
    later = np.empty(len(order), bool)
    first[order], later[order] = opens, ~at_first
    return first, later


def _repeated_key_mask(keys: np.ndarray) -> np.ndarray:
    """Marks the sorted keys that occur more than once."""
    opens = run_start_mask(keys)
    return ~(opens & np.roll(opens, -1))


def _make_segment_scanner(
    width: int, hot: Callable[[], HotSeeds]
) -> Callable[[pa.RecordBatch], Columns]:
    """Each distinct stretch of a batch once; its later copies are settled at once and have no seed."""

    def survey(batch):
        data, bounds = get_binary_buffers(batch["bytes"])
        positions, windows, seeds, digests, common = _compute_minimizer_segments(
            data, bounds, width, hot()
        )
        docs, variants = (as_numpy(batch[name]) for name in DOCUMENT)
        row = np.searchsorted(bounds, positions, "right") - 1
        first = np.ones(len(row), bool)
        later = np.zeros(len(row), bool)
        order = np.argsort(digests)
        some = order[_repeated_key_mask(digests[order])]
        places = (
            docs[row[some]],
            variants[row[some]],
            positions[some] - bounds[row[some]],
        )
        first[some], later[some] = _mark_first_and_later(
            [digests[some], seeds[some]], places
        )
        # Adding the row number keeps the runs of neighbouring texts apart.
        starts, ends = merge_spans(
            (positions + row)[later], (positions + row + windows)[later]
        )
        settled = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
        row = np.append(row[first], settled)
        no_seed = np.arange(len(row)) >= first.sum()
        return {
            "doc": docs[row],
            "variant": variants[row],
            "start": np.append(positions[first], starts - settled) - bounds[row],
            "windows": np.append(windows[first], ends - starts),
            "seed": pa.array(np.append(seeds[first], settled), mask=no_seed),
            "digest": pa.array(np.append(digests[first], settled), mask=no_seed),
            "is_common": np.append(common[first] == 1, np.zeros(len(settled), bool)),
        }

    return survey


def _find_hot_seeds(texts: DataFrame, width: int) -> HotSeeds:
    """At most `MOST_HOT_SEEDS` seeds. Any other has at most that small a share of all stretches."""

    def stretches(batch):
        return dict(
            zip(
                ("seed", "digest"),
                _compute_minimizer_segments(
                    *get_binary_buffers(batch["bytes"]), width, HotSeeds()
                )[2:],
            )
        )

    sampled = map_batches(
        texts.sample(SAMPLE_SHARE, seed=0), stretches, "seed long, digest long", "bytes"
    )
    counts = sampled.groupBy("seed").agg(
        count("*").alias("found"), count_distinct("digest").alias("settings")
    )
    hot = (
        counts.filter(col("found") >= HOT_SEED_OCCURRENCES)
        .orderBy(desc("found"))
        .limit(MOST_HOT_SEEDS)
        .toArrow()
    )
    seeds = as_numpy(hot["seed"]).view(np.uint64)
    return HotSeeds(
        np.sort(seeds), np.sort(seeds[as_numpy(hot["settings"]) >= HOT_SEED_SETTINGS])
    )


def _deduplicate_segments(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earliest copy of each stretch, and the spans of all later ones. No task sees all copies of a stretch."""
    place = struct(*DOCUMENT, "start", "windows")
    earliest = broadcast_if_small(
        stretches.groupBy("seed", "digest").agg(F.min(place).alias("earliest"))
    )
    later = stretches.join(earliest, ["seed", "digest"]).filter(place > col("earliest"))
    return earliest.select("earliest.*", "seed", "digest"), later.select(
        *DOCUMENT, "start", "windows"
    )


def _compare_segments(batch: pa.RecordBatch) -> Columns:
    """Later copies of a stretch, without a seed, and the first copies that share their seed with another stretch."""
    batch = batch.filter(_repeated_key_mask(as_numpy(batch["seed"])))
    column = {name: as_numpy(batch[name]) for name in batch.schema.names}
    first, later = _mark_first_and_later(
        [column["seed"], column["digest"]],
        [column[name] for name in (*DOCUMENT, "start")],
    )
    first[first] = _repeated_key_mask(column["seed"][first])
    chosen = {name: values[first | later] for name, values in column.items()}
    return {**chosen, "seed": pa.array(chosen["seed"], mask=later[first | later])}


def _fetch_segment_bytes(batch: pa.RecordBatch, width: int) -> Columns:
    data, bounds = get_binary_buffers(batch["bytes"])
    row = as_numpy(batch["wanted"].value_parent_indices())
    starts, windows, seeds = map(as_numpy, batch["wanted"].flatten().flatten())
    lengths = windows + width - 1
    return {
        **{name: batch[name].take(row) for name in DOCUMENT},
        "start": starts,
        "windows": windows,
        "seed": seeds,
        "bytes": to_binary_array(
            data[concat_ranges(bounds[row] + starts, lengths)],
            lengths_to_offsets(lengths),
        ),
    }


def _find_duplicate_windows(batch: pa.RecordBatch, width: int) -> Columns:
    """The runs of windows in these stretches that have an equal window at an earlier place."""
    data, bounds = get_binary_buffers(batch["bytes"])
    docs, variants, starts, windows = (
        as_numpy(batch[name]) for name in (*DOCUMENT, "start", "windows")
    )
    positions = concat_ranges(bounds[:-1], windows)
    row = segment_ids(lengths_to_offsets(windows))
    order = np.lexsort((variants, docs))
    turn = np.empty(len(order), np.int64)
    turn[order] = np.cumsum(run_start_mask(docs[order], variants[order]))
    places = (turn << 32 | starts)[row] + positions - bounds[row]
    kinds = compute_window_ids(data, bounds, positions, width)
    earliest = np.full(len(kinds) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, kinds, places)
    later = places > earliest[kinds]
    runs = run_offsets(run_start_mask(later, row))
    heads = runs[:-1][later[runs[:-1]]]
    lengths = np.diff(runs)[later[runs[:-1]]]
    return {
        "doc": docs[row[heads]],
        "variant": variants[row[heads]],
        "start": places[heads] & 0xFFFFFFFF,
        "windows": lengths,
    }


def _remove_spans(batch: pa.RecordBatch, width: int, as_text: bool) -> Columns:
    data, bounds = get_binary_buffers(batch["bytes"])
    row = as_numpy(batch["repeats"].value_parent_indices())
    starts, windows = map(as_numpy, batch["repeats"].flatten().flatten())
    apart = bounds + np.arange(len(bounds))
    starts, ends = merge_spans(
        apart[row] + starts, apart[row] + starts + windows + width - 1
    )
    span_bounds = np.searchsorted(starts, apart)
    row = segment_ids(span_bounds)
    stays = np.ones(len(data), bool)
    stays[concat_ranges(starts - row, ends - starts)] = False
    removed = segment_sum(ends - starts, span_bounds)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - apart[row]), pa.array(ends - apart[row])], ["start", "end"]
    )
    kept = to_binary_array(data[stays], bounds - lengths_to_offsets(removed))
    return {
        **dict(
            zip((field.name for field in batch["row"].type), batch["row"].flatten())
        ),
        "n_bytes": np.diff(bounds),
        "n_removed": removed,
        "spans": to_list_array(spans, span_bounds),
        "kept": (
            [text.decode(errors="ignore") for text in kept.to_pylist()]
            if as_text
            else kept
        ),
    }


def remove_repeated_substrings(
    documents: DataFrame,
    width: int = 100,
    keep: Sequence[str] = ("doc_id",),
    as_text: bool = False,
) -> DataFrame:
    """Remove each byte of `text` that lies in `width` bytes which also start earlier, by `doc_id` and then by offset.

    Returns `keep`, `n_bytes`, `n_removed`, the maximal removed `spans`, and the remaining UTF-8 bytes as `kept`.
    A span may end inside a character; `as_text` makes `kept` a string without such remnants. Matches are judged on
    the input and never cross documents. Whole stretches are compared by two 64-bit hashes, all else byte by byte.

    A null or empty text has no bytes, and a very long one is hashed in overlapping chunks. Null ids come last.
    Different texts under one id are ordered by their hash. Rows equal in id and text are one document: neither
    is earlier than the other, and both get its result.
    """
    doc = coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias("doc")
    ids_repeat = not documents.groupBy(doc).count().filter(col("count") > 1).isEmpty()
    variant = xxhash64("text") if ids_repeat else xxhash64(doc) % 2
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    texts = documents.select(
        doc,
        coalesce(variant, lit(0)).alias("variant"),
        text_bytes.alias("bytes"),
        struct(*keep).alias("row"),
    )

    hot = documents.sparkSession.sparkContext.broadcast(
        _find_hot_seeds(texts.drop("row"), width)
    )
    with Workspace(documents.sparkSession) as work:
        stretches = work.store(
            map_batches(
                texts.drop("row"),
                _make_segment_scanner(width, lambda: hot.value),
                STRETCH,
                "bytes",
            )
        )
        settled = col("seed").isNull()
        earliest, later = _deduplicate_segments(
            stretches.filter("is_common").drop("is_common")
        )
        rest = stretches.filter(~col("is_common")).drop("is_common")
        compared = map_groups(
            rest.filter(~settled).union(earliest),
            "seed",
            _compare_segments,
            f"{SPAN}, seed long",
        )
        findings = store(
            compared.union(rest.filter(settled).drop("digest")).unionByName(later, True)
        )

    # Both joins take the same columns of the texts, so that one shuffle serves them.
    to_fetch = collect_list(struct("start", "windows", "seed")).alias("wanted")
    wanted = texts.join(
        findings.filter(~settled).groupBy(*DOCUMENT).agg(to_fetch), DOCUMENT
    )
    contested = map_batches(
        wanted,
        lambda batch: _fetch_segment_bytes(batch, width),
        FETCHED,
        "bytes",
        SORTED_BYTES,
    )
    repeats = map_groups(
        contested,
        "seed",
        lambda batch: _find_duplicate_windows(batch, width),
        SPAN,
        SORTED_BYTES,
    )
    repeats = repeats.union(findings.filter(settled).drop("seed"))
    per_document = repeats.groupBy(*DOCUMENT).agg(
        collect_list(struct("start", "windows")).alias("repeats")
    )
    located = texts.join(per_document, DOCUMENT, "left")
    schema = build_output_schema(
        documents, keep, f"{CLEANED}, kept {'string' if as_text else 'binary'}"
    )
    return map_batches(
        located, lambda batch: _remove_spans(batch, width, as_text), schema, "bytes"
    )
