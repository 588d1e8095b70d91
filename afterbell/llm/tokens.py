"""Tokenize texts and split the token ids into chunks that fit a training context window."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from afterbell.llm.arrays import (
    as_numpy,
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    get_binary_buffers,
    segment_sum,
)
from afterbell.llm.frames import map_batches, whole_text, build_output_schema
from afterbell.llm.words import TokenizedTexts

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORD_CACHE_SIZE = 2_000_000
ENCODE_BATCH_WORDS = 10_000
# Every batch scans the whole cache, so the batch size scales with the cache size.
BATCH_BYTES_PER_CACHED_WORD = 2


def _normalise_case_and_punctuation(texts: pa.Array) -> pa.Array:
    """Rewrite ' Word, ' and ' Word. ' as ' word , ' and ' word . ' to reduce the number of distinct words.

    Only characters between a space and a letter from a to z are changed, so combining accents are unaffected.
    """
    data, offsets = get_binary_buffers(texts)
    is_lower = data - ord("a") < 26
    is_space = data == ord(" ")
    inner = data[1:-1]
    punctuation = 1 + np.flatnonzero(
        is_lower[:-2] & ((inner == ord(",")) | (inner == ord("."))) & is_space[2:]
    )
    capitals = 1 + np.flatnonzero(
        is_space[:-2] & (inner - ord("A") < 26) & is_lower[2:]
    )
    data = np.insert(data, punctuation, ord(" "))
    data[capitals + np.searchsorted(punctuation, capitals)] += ord("a") - ord("A")
    return to_binary_array(data, offsets + np.searchsorted(punctuation, offsets)).view(
        pa.large_string()
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word, if the tokenizer discards whitespace."""

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE):
        # Imported lazily: only packing needs this library, so the other operators work without it.
        from tokenizers import Tokenizer

        self._cached_words = cached_words
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " One  word,\tor\n2 more "
        self._by_word = self._plain(probe) == [
            token for word in probe.split() for token in self._plain(word)
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._takes_plain_words = self._plain("a Word, Etc. Zqx.") == self._plain(
            "a word , etc . zqx ."
        )
        self._takes_plain_words &= all(
            re.fullmatch(r"<\S+>|\[\S+]", token) for token in added_tokens
        )
        self._forget()

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for start in range(0, len(words), ENCODE_BATCH_WORDS):
            word_batch = words[start : start + ENCODE_BATCH_WORDS].to_pylist()
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            encoded = [
                np.array(self._plain(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        if len(self._words) > self._cached_words:
            self._forget()
        words = TokenizedTexts(
            _normalise_case_and_punctuation(texts) if self._takes_plain_words else texts
        )
        # Build the hash table on the batch vocabulary, which is the smaller side, and probe it with the cache.
        vocab_indices = as_numpy(
            pc.index_in(self._words, value_set=words.vocabulary).fill_null(-1)
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.vocabulary.take(misses))
        starts = lengths_to_offsets(self._lengths)[cache_indices][words.ids]
        lengths = self._lengths[cache_indices][words.ids]
        return self._ids[concat_ranges(starts, lengths)], segment_sum(
            lengths, words.bounds
        )


def tokenize_and_chunk(
    documents: DataFrame,
    window: int = 4096,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    cached_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split into chunks only if the ids exceed `window`.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids`, packed as
    little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only `end_id`. Each row
    is treated as a separate document, even if it is a duplicate or has a null id.

    `tokenizer_path` points to a `tokenizers` library file and defaults to one in `TOKENIZER_DIR`. Its contents are
    broadcast, so executors need no local copy. Each worker caches the ids of `cached_words` words, which trades
    memory for speed and does not affect the result.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize_batch(batch):
        # A Python worker reuses its copy of a broadcast across tasks, so the word cache stored in it persists too.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(
                worker_state["definition"], cached_words
            )
        ids, counts = worker_state["encoder"].encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
        doc_tokens = counts + 1
        chunk_counts = -(-doc_tokens // window)
        doc_indices = segment_ids(lengths_to_offsets(chunk_counts))
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids.view(np.uint8), 4 * lengths_to_offsets(lengths)),
        }

    schema = build_output_schema(
        documents, ["doc_id"], "start long, length long, doc_tokens long, ids binary"
    )
    batch_bytes = BATCH_BYTES_PER_CACHED_WORD * cached_words
    return map_batches(
        documents.select("doc_id", whole_text()),
        tokenize_batch,
        schema,
        batch_bytes=batch_bytes,
    )
