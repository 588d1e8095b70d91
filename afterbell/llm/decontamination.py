"""Benchmark decontamination: find and remove passages of benchmark items from training text.

The corpus is not shuffled. Each task splits its documents into size-bounded shards and builds a word-level FM-index
per shard. All benchmark n-grams whose words occur in the shard go through one vectorized backward search. Matches are
then located and merged into removal spans. Words are compared exactly, without hashing.

The benchmark is broadcast in size-bounded blocks. It usually fits in a single block, so the job runs in one pass
without a shuffle. Each additional block adds a pass over the corpus, of which only the matches are materialized.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    octet_length,
    sha2,
    size,
    struct,
    zeroifnull,
)

from afterbell.llm.arrays import (
    as_numpy,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    to_list_array,
    merge_spans,
    segment_ids,
    concat_ranges,
    get_binary_buffers,
    remaining_lengths,
    run_offsets,
    run_start_mask,
    segment_sum,
)
from afterbell.llm.fm_index import FmIndex
from afterbell.llm.frames import (
    Columns,
    assign_range_blocks,
    map_batches,
    with_running_totals,
    store,
    whole_text,
    build_output_schema,
)
from afterbell.llm.words import TokenizedTexts
from afterbell.sources.scratch import broadcast_if_small

SHARD_BYTES = 2 << 20
# A shard with more words than this, such as one very long text, is indexed in overlapping sections.
SECTION_WORDS = 1 << 19
BLOCK_BYTES = 8 << 20
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

FINDINGS = "items array<string>, words array<struct<start: long, end: long>>"
CLEANED = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>, kept string"


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), SEPARATORS)


def _to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(ends)], ["start", "end"]
        ),
        offsets,
    )


class BenchmarkNgrams:
    """The `window`-word n-grams of a block of benchmark items. A shorter item yields one n-gram of all its words."""

    def __init__(self, items: pa.Table, window: int):
        words = _words(items["text"].combine_chunks())
        remaining_words = remaining_lengths(words.bounds)
        is_ngram_start = remaining_words >= window
        is_ngram_start[words.bounds[:-1][words.counts > 0]] = True
        self.window = window
        self.vocabulary = words.vocabulary
        self.words = words.ids
        self.starts = np.flatnonzero(is_ngram_start).astype(np.int32)
        self.lengths = np.minimum(remaining_words[is_ngram_start], window).astype(
            np.int32
        )
        self.items = segment_ids(words.bounds)[is_ngram_start].astype(np.int32)
        self.item_ids = items["item_id"].to_pylist()


class _DocumentShard:
    """A batch of documents, with the benchmark items and word spans matched so far in each."""

    def __init__(self, texts: pa.Array):
        self._texts, self._words = texts, _words(texts)
        self._items = [set() for _ in range(len(texts))]
        # Per-document base offsets for spans. The gap after each document stops spans from merging across documents.
        self._origins = self._words.bounds + np.arange(len(texts) + 1)
        self._starts = self._ends = np.zeros(0, np.int64)

    def _add_spans(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self._starts, self._ends = merge_spans(
            np.append(self._starts, starts), np.append(self._ends, ends)
        )

    def search(self, ngrams: BenchmarkNgrams) -> None:
        words = self._words
        symbols = as_numpy(
            pc.index_in(ngrams.vocabulary, value_set=words.vocabulary).fill_null(-1)
        )[ngrams.words]
        for start in range(0, len(words.ids), SECTION_WORDS):
            self._search_section(
                ngrams, symbols, start, start + SECTION_WORDS + ngrams.window - 1
            )

    def _search_section(
        self,
        ngrams: BenchmarkNgrams,
        symbols: np.ndarray,
        start_word: int,
        end_word: int,
    ) -> None:
        words = self._words
        index = FmIndex(
            words.ids[start_word:end_word],
            distinct(words.bounds.clip(start_word, end_word)) - start_word,
        )
        first_rows, counts = index.search(symbols, ngrams.starts, ngrams.lengths)

        # Identical n-grams match the same index rows, so deduplicate across items and locate each only once.
        matched = np.flatnonzero(counts)
        matched = matched[np.lexsort((ngrams.lengths[matched], first_rows[matched]))]
        group_offsets = run_offsets(
            run_start_mask(first_rows[matched], ngrams.lengths[matched])
        )
        unique_ngrams = matched[group_offsets[:-1]]
        positions = start_word + index.locate(
            concat_ranges(first_rows[unique_ngrams], counts[unique_ngrams])
        )
        ngram_idx = segment_ids(lengths_to_offsets(counts[unique_ngrams]))
        doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
        self._add_spans(
            positions + doc_idx,
            positions + doc_idx + ngrams.lengths[unique_ngrams][ngram_idx],
        )

        doc_idx, ngram_idx = np.divmod(
            distinct(doc_idx * len(unique_ngrams) + ngram_idx), len(unique_ngrams)
        )
        doc_offsets = run_offsets(run_start_mask(doc_idx))
        for start, end in zip(doc_offsets, doc_offsets[1:]):
            doc_ngrams = ngram_idx[start:end]
            items = distinct(
                ngrams.items[
                    matched[
                        concat_ranges(
                            group_offsets[doc_ngrams],
                            group_offsets[doc_ngrams + 1] - group_offsets[doc_ngrams],
                        )
                    ]
                ]
            )
            self._items[doc_idx[start]].update(ngrams.item_ids[item] for item in items)

    def add_findings(self, items: pa.Array, words: pa.Array) -> None:
        for doc_items, new_items in zip(self._items, items.to_pylist()):
            doc_items.update(new_items or ())
        base_offsets = self._origins[as_numpy(words.value_parent_indices())]
        self._add_spans(
            *(
                base_offsets + as_numpy(endpoints)
                for endpoints in words.flatten().flatten()
            )
        )

    def _item_lists(self) -> list[list[str]]:
        return [sorted(doc_items - {None}) for doc_items in self._items]

    def findings(self) -> Columns:
        span_offsets = np.searchsorted(self._starts, self._origins)
        base_offsets = self._origins[segment_ids(span_offsets)]
        return {
            "items": self._item_lists(),
            "words": _to_span_list_array(
                self._starts - base_offsets, self._ends - base_offsets, span_offsets
            ),
        }

    def cleaned(self) -> Columns:
        words = self._words
        span_offsets = np.searchsorted(self._starts, self._origins)
        doc_idx = segment_ids(span_offsets)
        first_word = self._starts - doc_idx
        last_word = self._ends - doc_idx - 1
        byte_starts = words.starts[first_word]
        byte_ends = words.starts[last_word] + as_numpy(
            pc.binary_length(words.vocabulary.take(words.ids[last_word]))
        )
        data, _ = get_binary_buffers(self._texts)
        segment_lengths = np.diff(
            np.column_stack((byte_starts, byte_ends)).ravel(),
            prepend=0,
            append=len(data),
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        return {
            "n_words": words.counts,
            "n_hit": segment_sum(last_word - first_word + 1, span_offsets),
            "items": self._item_lists(),
            "spans": _to_span_list_array(
                byte_starts - words.edges[doc_idx],
                byte_ends - words.edges[doc_idx],
                span_offsets,
            ),
            "kept": to_binary_array(
                retained_bytes,
                words.edges
                - lengths_to_offsets(
                    segment_sum(byte_ends - byte_starts, span_offsets)
                ),
            ).view(pa.large_string()),
        }


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[DataFrame]:
    """Split the benchmark into one or more blocks, each at most `BLOCK_BYTES` plus one item in size."""
    items = (
        benchmark.select(col("item_id").cast("string"), whole_text())
        .filter(col("text") != "")
        .distinct()
    )
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= BLOCK_BYTES:
        yield items
        return
    items_with_offsets = store(
        with_running_totals(
            assign_range_blocks(items, *items.columns),
            {"reach": item_bytes},
            items.columns,
        )
    )
    for start in range(0, total_bytes, BLOCK_BYTES):
        yield items_with_offsets.filter(
            col("reach").between(start + 1, start + BLOCK_BYTES)
        )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove from each document's `text` every `window`-word n-gram that also occurs in a benchmark item's `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An item shorter
    than `window` is matched as a whole, and an item with no words is ignored. Returns the `keep` columns, `n_words`,
    `n_hit` (the number of words removed), `items` (the sorted, distinct matched `item_id` values as strings), `spans`
    (the removed UTF-8 byte ranges) and `kept` (the remaining text).

    Rows are processed independently, so duplicate rows get identical results and null ids pass through. A null text
    has no words. A text longer than `SHARD_BYTES` gets its own shard and uses up to 10 times its size in memory.
    Benchmark rows with the same id count as one item. Matches of an item with a null id are removed but not listed.
    """
    sc = documents.sparkSession.sparkContext

    def make_searcher(block: DataFrame):
        ngrams_broadcast = sc.broadcast(BenchmarkNgrams(block.toArrow(), window))

        def search_batch(batch: pa.RecordBatch) -> _DocumentShard:
            shard = _DocumentShard(batch["text"])
            shard.search(ngrams_broadcast.value)
            return shard

        return search_batch, ngrams_broadcast

    def find_block_matches(block: DataFrame) -> DataFrame:
        search_batch, ngrams_broadcast = make_searcher(block)
        block_matches = map_batches(
            rows.drop("row"),
            lambda batch: {
                "content": batch["content"],
                **search_batch(batch).findings(),
            },
            f"content string, {FINDINGS}",
            batch_bytes=SHARD_BYTES,
        )
        stored_matches = store(
            block_matches.filter(size("words") > 0).dropDuplicates(["content"])
        )
        ngrams_broadcast.destroy()
        return stored_matches

    rows = documents.select(struct(*keep).alias("row"), whole_text())
    *earlier_blocks, last_block = _iter_benchmark_blocks(benchmark)
    if earlier_blocks:
        rows = rows.withColumn("content", sha2("text", 256))
        agg_exprs = (
            flatten(collect_list(name)).alias(name) for name in ("items", "words")
        )
        matches = (
            reduce(DataFrame.union, map(find_block_matches, earlier_blocks))
            .groupBy("content")
            .agg(*agg_exprs)
        )
        rows = rows.join(broadcast_if_small(matches), "content", "left")
    search_batch, _ = make_searcher(last_block)

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        shard = search_batch(batch)
        if "words" in batch.schema.names:
            shard.add_findings(batch["items"], batch["words"])
        return {
            **dict(zip(batch["row"].type.names, batch["row"].flatten())),
            **shard.cleaned(),
        }

    return map_batches(
        rows,
        clean_batch,
        build_output_schema(documents, keep, CLEANED),
        batch_bytes=SHARD_BYTES,
    )
