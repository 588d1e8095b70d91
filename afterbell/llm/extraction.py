"""Extract the main text of web pages by detecting the template shared by the pages of each host.

The token streams of a host's pages are concatenated into one suffix array. Each LCP interval is a repeated substring,
and the number of distinct pages in the interval is its page frequency. Blocks covered by long, frequent substrings are
removed as site template, leaving the text unique to each page. The `content` module does the final classification.

A host too large for one suffix array is hash-partitioned into shards. Counts are aggregated across shards by a 64-bit
hash of each token n-gram (a "run"), so every page is compared against its entire host.
"""

import hashlib
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from afterbell.llm import markup
from afterbell.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    distinct,
    to_list_array,
    segment_ids,
    remaining_lengths,
    splitmix64,
    segment_sum,
)
from afterbell.llm.content import MAJORITY_THRESHOLD, BlockClassifier, TemplateRules
from afterbell.llm.frames import Columns, map_batches, map_groups, map_cogroups, store
from afterbell.llm.suffixes import SuffixArray
from afterbell.llm.words import TokenizedTexts, hash_strings
from afterbell.sources.scratch import broadcast_if_small

HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
PARSED = (
    "shard long, copies int, identity long, blocks array<string>, elements array<string>, linky array<boolean>, "
    "boxes array<int>"
)
SHARD_PAGES, SHARD_BYTES = 400, 16 << 20
TASK_BYTES = 16 << 20
RUN_BUCKETS = 1 << 16


def _identity(
    blocks: list[markup.TextBlock], boxes: list[markup.ElementSpan], min_words: int
) -> int:
    """Return a content fingerprint, so that repeated fetches of a page count once and its article is not seen as template.

    Boilerplate elements and short blocks such as dates or counters can vary between fetches, so they are excluded
    unless the page has nothing else.
    """
    is_content = np.array(
        [block.text.count(" ") + 1 >= min_words for block in blocks], bool
    )
    for kind, start, end in boxes:
        if kind in (markup.FURNITURE, markup.NAMED):
            is_content[start:end] = False
    content = "\n".join(
        block.text
        for block, is_included in zip(blocks, is_content | ~is_content.any())
        if is_included
    )
    return int.from_bytes(
        hashlib.blake2b(content.encode(), digest_size=8).digest(), signed=True
    )


def _parse_pages(batch: pa.RecordBatch, rules: TemplateRules) -> Columns:
    """Parse a batch of pages, collapsing duplicate rows into one with a `copies` count so they do not skew a shard."""
    _, first_indices, duplicate_counts = np.unique(
        as_numpy(batch["row_hash"]), return_index=True, return_counts=True
    )
    batch = batch.take(first_indices)
    pages = [markup.parse_page(html or "") for html in batch["html"].to_pylist()]
    blocks = [block for page_blocks, _ in pages for block in page_blocks]
    offsets = lengths_to_offsets([len(page_blocks) for page_blocks, _ in pages])
    columns = {
        "blocks": pa.array([block.text for block in blocks], pa.string()),
        "elements": pa.array([block.element for block in blocks], pa.string()),
        "linky": pa.array(
            [block.link_share > MAJORITY_THRESHOLD for block in blocks], pa.bool_()
        ),
    }
    return {
        **{"row": batch["row"], "shard": batch["shard"], "copies": duplicate_counts},
        **{name: to_list_array(values, offsets) for name, values in columns.items()},
        "boxes": [[value for span in spans for value in span] for _, spans in pages],
        "identity": [_identity(*page, rules.run_tokens) for page in pages],
    }


class _TokenizedShards:
    """The tokenized pages of one or more complete shards, and their n-grams of `rules.run_tokens` tokens."""

    def __init__(self, batch: pa.RecordBatch, rules: TemplateRules):
        self._batch, self._rules = batch, rules
        self._words = words = TokenizedTexts(batch["blocks"].flatten())
        self._elements = elements = batch["elements"].flatten().dictionary_encode()
        self._page_blocks = lengths_to_offsets(
            as_numpy(pc.list_value_length(batch["blocks"]))
        )
        self._block_tokens = lengths_to_offsets(words.counts + 1)
        # Each block is tokenized as its element name followed by its words.
        self._tokens = np.insert(
            words.ids.astype(np.int64),
            words.bounds[:-1],
            len(words.vocabulary) + as_numpy(elements.indices),
        )
        page_token_offsets = self._block_tokens[self._page_blocks]
        self._room = remaining_lengths(page_token_offsets)
        self._page = segment_ids(page_token_offsets)
        self._shard = np.unique(as_numpy(batch["shard"]), return_inverse=True)[1]
        self._identities, self._identity = np.unique(
            as_numpy(batch["identity"]), return_inverse=True
        )

    def distinct_pages(self) -> np.ndarray:
        """Return, for each page, the number of distinct pages in its shard."""
        num_fingerprints = len(self._identities)
        return np.bincount(
            distinct(self._shard * num_fingerprints + self._identity)
            // num_fingerprints
        )[self._shard]

    def pages_per_run(self) -> np.ndarray:
        """Return, for each token, the number of distinct pages in its shard that contain the n-gram starting there.

        The LCP intervals of longer repeats nest inside those of shorter ones, so the outermost interval that meets the
        minimum length has the highest page count.
        """
        ngram_size = self._rules.run_tokens
        num_fingerprints = len(self._identities)
        # Offset token ids by shard so that substrings never match across shards.
        vocab_size = len(self._words.vocabulary) + len(self._elements.dictionary)
        suffix_order, lcp = SuffixArray(
            self._tokens + self._shard[self._page] * vocab_size, self._room
        ).common_prefixes()
        interval_ids = np.empty(len(suffix_order), np.int64)
        interval_ids[suffix_order] = np.cumsum(lcp < ngram_size)
        page_intervals = (
            distinct(interval_ids * num_fingerprints + self._identity[self._page])
            // num_fingerprints
        )
        return np.bincount(page_intervals)[interval_ids] * (self._room >= ngram_size)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each complete n-gram, and a hash of it that is stable across shards."""
        vocab_hashes = np.concatenate(
            (
                hash_strings(self._words.vocabulary),
                ~hash_strings(self._elements.dictionary),
            )
        )
        token_hashes = splitmix64(vocab_hashes)[self._tokens]
        starts = np.flatnonzero(self._room >= self._rules.run_tokens)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._rules.run_tokens):
            hashes = splitmix64(hashes ^ token_hashes[starts + offset])
        return starts, hashes.view(np.int64)

    def busy_buckets(self, min_pages: int) -> np.ndarray:
        """Return the hash buckets of the n-grams that occur in at least `min_pages` distinct pages."""
        starts, hashes = self.runs()
        return distinct(hashes[self.pages_per_run()[starts] >= min_pages] % RUN_BUCKETS)

    def holders(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (n-gram hash, page fingerprint) pairs for the n-grams in `buckets`."""
        starts, hashes = self.runs()
        in_buckets = np.isin(hashes % RUN_BUCKETS, buckets)
        num_fingerprints = len(self._identities)
        unique_hashes, ngram_idx = np.unique(hashes[in_buckets], return_inverse=True)
        pairs = distinct(
            ngram_idx * num_fingerprints
            + self._identity[self._page[starts[in_buckets]]]
        )
        return (
            unique_hashes[pairs // num_fingerprints],
            self._identities[pairs % num_fingerprints],
        )

    def looked_up(self, ngram_hashes: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Look up `pages_per_run` from the sorted `ngram_hashes` and their counts in `pages`. Other n-grams get 0."""
        starts, hashes = self.runs()
        is_matched = np.isin(hashes, ngram_hashes)
        page_counts = np.zeros(len(self._tokens), np.int64)
        page_counts[starts[is_matched]] = pages[
            np.searchsorted(ngram_hashes, hashes[is_matched])
        ]
        return page_counts

    def pages_per_block(self, ngram_page_counts: np.ndarray) -> np.ndarray:
        """Return, for each block, the largest k such that n-grams in at least k pages cover most of its tokens."""
        token_page_counts = ngram_page_counts.copy()
        block_offsets = self._block_tokens
        for shift in range(1, self._rules.run_tokens):
            np.maximum(
                token_page_counts[shift:],
                ngram_page_counts[:-shift],
                out=token_page_counts[shift:],
            )
        sorted_keys = np.sort(segment_ids(block_offsets) << 40 | token_page_counts)
        return (
            sorted_keys[(block_offsets[:-1] + block_offsets[1:] - 1) // 2]
            & (1 << 40) - 1
        )

    def extract(self, ngram_page_counts: np.ndarray, host_pages: np.ndarray) -> Columns:
        """Extract each page's main text, given host-wide distinct page counts per n-gram and in total."""
        rules = self._rules
        batch = self._batch
        word_counts = self._words.counts
        page_offsets = self._page_blocks
        page_counts = self.pages_per_block(ngram_page_counts)
        is_link_heavy = as_numpy(batch["linky"].flatten())
        is_bare_text = as_numpy(
            pc.is_in(batch["elements"].flatten(), pa.array(markup.CONTAINER_TAGS))
        )
        # Counts below the threshold are not collected for multi-shard hosts, so ignore them for all hosts.
        page_counts[
            page_counts
            < np.maximum(rules.pages, rules.share * host_pages)[
                segment_ids(page_offsets)
            ]
        ] = 1
        is_main_text, is_template = np.zeros((2, len(word_counts)), bool)
        for page_slice, num_host_pages, flat_spans in zip(
            map(slice, page_offsets, page_offsets[1:]),
            host_pages,
            batch["boxes"].to_pylist(),
        ):
            classifier = BlockClassifier(
                word_counts[page_slice],
                page_counts[page_slice],
                is_link_heavy[page_slice],
                is_bare_text[page_slice],
                list(itertools.batched(flat_spans, 3)),
            )
            is_main_text[page_slice], is_template[page_slice] = classifier.judge(
                num_host_pages, rules
            )
        text = pc.binary_join(
            to_list_array(
                batch["blocks"].flatten().filter(is_main_text),
                lengths_to_offsets(segment_sum(is_main_text, page_offsets)),
            ),
            " ",
        )
        removed_masks = {
            "template_words": is_template,
            "furniture_words": ~is_main_text & ~is_template,
        }
        removed_counts = {
            name: segment_sum(word_counts * mask, page_offsets)
            for name, mask in removed_masks.items()
        }
        return {
            "row": batch["row"],
            "copies": batch["copies"],
            "text": text,
            **removed_counts,
        }


def _extract_single_shard_hosts(
    parsed: DataFrame, rules: TemplateRules, schema: str, tasks: int
) -> DataFrame:
    def extract_batch(batch):
        shards = _TokenizedShards(batch, rules)
        return shards.extract(shards.pages_per_run(), shards.distinct_pages())

    return map_groups(parsed, "shard", extract_batch, schema, tasks=tasks)


def _extract_multi_shard_hosts(
    parsed: DataFrame,
    large_hosts: DataFrame,
    rules: TemplateRules,
    schema: str,
    tasks: int,
) -> DataFrame:
    """Aggregate page and n-gram counts across each host's shards, then extract. All passes reuse one shuffle of the pages.

    An n-gram that meets the threshold on a host with k shards must reach 1/k of it in at least one shard, so only the
    hash buckets containing such an n-gram are counted. Pages are counted by distinct fingerprint, because duplicates
    of a page can land in different shards.
    """

    def map_shards(hosts, func, schema):
        host_parts = hosts.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        shards = host_parts.withColumn("shard", xxhash64("host", "part"))
        return map_cogroups(parsed, shards, "shard", func, schema, tasks)

    def with_host_column(host, **columns):
        return {
            "host": np.full(len(next(iter(columns.values()))), host["host"].as_py()),
            **columns,
        }

    def get_fingerprints(batch, host):
        return with_host_column(host, identity=distinct(as_numpy(batch["identity"])))

    def find_candidate_buckets(batch, host):
        return with_host_column(
            host,
            bucket=_TokenizedShards(batch, rules).busy_buckets(host["least"].as_py()),
        )

    def get_ngram_page_pairs(batch, host):
        ngram_hashes, fingerprints = _TokenizedShards(batch, rules).holders(
            as_numpy(host["buckets"].values)
        )
        return with_host_column(host, run=ngram_hashes, identity=fingerprints)

    def extract_shard(batch, host):
        shard, (ngram_hashes, page_counts) = _TokenizedShards(batch, rules), map(
            as_numpy, host["common"].values.flatten()
        )
        return shard.extract(
            shard.looked_up(ngram_hashes, page_counts),
            np.full(len(batch), host["host_pages"].as_py()),
        )

    distinct_page_count = count_distinct("identity")
    host_page_counts = (
        map_shards(large_hosts, get_fingerprints, "host long, identity long")
        .groupBy("host")
        .agg(distinct_page_count.alias("host_pages"))
    )
    min_pages = greatest(lit(rules.pages), rules.share * col("host_pages"))
    hosts = large_hosts.join(host_page_counts, "host").withColumn(
        "least", ceil(min_pages / col("parts"))
    )
    candidate_buckets = map_shards(
        hosts, find_candidate_buckets, "host long, bucket long"
    )
    hosts_with_buckets = large_hosts.join(
        candidate_buckets.groupBy("host").agg(collect_set("bucket").alias("buckets")),
        "host",
    )
    ngram_page_pairs = map_shards(
        hosts_with_buckets, get_ngram_page_pairs, "host long, run long, identity long"
    )
    ngram_counts = (
        ngram_page_pairs.groupBy("host", "run")
        .agg(distinct_page_count.alias("pages"))
        .join(host_page_counts, "host")
    )
    frequent_ngrams = ngram_counts.filter(col("pages") >= min_pages).groupBy("host")
    frequent_ngrams = frequent_ngrams.agg(
        sort_array(collect_list(struct("run", "pages"))).alias("common")
    )
    hosts_with_ngrams = hosts.join(frequent_ngrams, "host", "left").withColumn(
        "common", coalesce("common", array())
    )
    return map_shards(hosts_with_ngrams, extract_shard, schema)


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns, main `text`, `n_chars` and removed word counts for each row with `url` and `html`.

    `template_words` counts words removed because they repeat across the host, and `furniture_words` counts words
    removed as boilerplate based on the page alone. Blocks are joined in page order with a single space. A large host is
    split into shards of about `SHARD_PAGES` pages, each with its own suffix array. Page counts are host-wide, so
    sharding does not affect the result. One task runs per `TASK_BYTES` of HTML, regardless of the session's partition
    count.

    A null or empty page yields an empty text, and long pages are not truncated. A page whose URL is null or has no host
    is not compared with other pages. Duplicate rows each get a result but count as one page; null ids pass through.
    """
    count_cols = ["template_words", "furniture_words"]
    keep = [
        name for name in keep if name.lower() not in ("text", "n_chars", *count_cols)
    ]
    host = regexp_extract(lower(trim("url")), HOST, 1)
    rows = pages.select(struct(*keep).alias("row"), "url", "html")
    # xxhash64 skips nulls, so include explicit null flags in the hash.
    row_hash = xxhash64(
        "row", "url", "html", *(isnull(col("row")[name]) for name in keep)
    )
    rows = rows.withColumn("host", when(host != "", xxhash64(host)).otherwise(row_hash))
    html_bytes = zeroifnull(F.sum(octet_length("html")))
    num_shards = ceil(greatest(count("*") / SHARD_PAGES, html_bytes / SHARD_BYTES))
    host_stats = store(
        rows.groupBy("host").agg(num_shards.alias("parts"), html_bytes.alias("size"))
    )
    large_hosts = broadcast_if_small(host_stats.filter(col("parts") > 1).drop("size"))
    bytes_by_multi_shard = dict(
        host_stats.groupBy(col("parts") > 1).sum("size").collect()
    )
    row_type = f"row {rows.schema['row'].dataType.simpleString()}"

    def parse_rows(df: DataFrame, shard_key: Column) -> DataFrame:
        html = make_valid_utf8("html").alias("html")
        input_df = df.select(
            "row", shard_key.alias("shard"), row_hash.alias("row_hash"), html
        )
        return map_batches(
            input_df,
            lambda batch: _parse_pages(batch, rules),
            f"{row_type}, {PARSED}",
            "html",
        )

    def get_num_tasks(is_multi_shard: bool) -> int:
        return max(
            pages.sparkSession.sparkContext.defaultParallelism,
            math.ceil(bytes_by_multi_shard.get(is_multi_shard, 0) / TASK_BYTES),
        )

    single_shard_pages = parse_rows(rows.join(large_hosts, "host", "anti"), col("host"))
    multi_shard_pages = parse_rows(
        rows.join(large_hosts, "host"), xxhash64("host", pmod(row_hash, "parts"))
    )
    schema = f"{row_type}, copies int, text string, template_words long, furniture_words long"
    extracted = _extract_single_shard_hosts(
        single_shard_pages, rules, schema, get_num_tasks(False)
    )
    if True in bytes_by_multi_shard:
        extracted = extracted.union(
            _extract_multi_shard_hosts(
                multi_shard_pages, large_hosts, rules, schema, get_num_tasks(True)
            )
        )
    with_duplicates = extracted.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    )
    return with_duplicates.select(
        "row.*", "text", length("text").cast("long").alias("n_chars"), *count_cols
    )
