"""Detect benchmark contamination in a training corpus, using one FM-index per shard.

Each task indexes its documents in shards of a few megabytes and searches each index for all word
n-grams of the benchmark. Words are compared exactly, not by hash, and the corpus is not shuffled.

Overlapping n-grams share *seeds*: consecutive chunks of the benchmark's words, each half an n-gram
long. Seeds are searched first, and an n-gram is searched only if its first seed matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from termloom.llm.batches import CHUNK_BYTES, map_texts
from termloom.llm.kernels.fm_index import END_OF_TEXT, FmIndex
from termloom.llm.kernels.words import (
    TextBuffer,
    Words,
    to_list_array,
    byte_class,
    enumerate_groups,
)
from termloom.llm.rows import pack_documents, bloom_left_join, unpack_documents
from termloom.llm.spans import merge_spans, replace_spans
from termloom.operators.skew import KeyCounts
from termloom.runtime import materialize

# ASCII digits and lowercase letters, and all non-ASCII characters.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_OVERLAP_SCHEMA = (
    "n_words bigint, item_ids array<string>,"
    " spans array<struct<start: bigint, end: bigint, first_word: bigint, last_word: bigint>>"
)
_WINDOWS_PER_SEARCH = 1 << 17


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the spans of each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id, text``; an item shorter than ``window`` is a single n-gram. Words
    are runs of ASCII letters, digits and non-ASCII characters, case-insensitive for A to Z. The
    benchmark is measured and sent to the tasks in blocks of about ``block_bytes``, with one pass
    over the corpus per block.

    Returns all rows and columns, plus ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings
    and the merged ``spans`` to remove, in code points. These replace input columns of the same
    names. Null and empty texts in either input have no words. Matching depends only on the text, so
    ids may be null or duplicated. An item with a null id still matches but is not listed. Texts of
    any length are searched in full. An empty benchmark matches nothing, and an empty corpus returns
    no rows.
    """
    matches = _match_benchmark_blocks(
        documents, benchmark, window, shard_bytes, block_bytes
    )
    return unpack_documents(
        matches, **{name: col(name) for name in matches.drop("document").columns}
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_hit_share: float = 0.0,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``.

    By default, any match drops the document. The spans from :func:`find_benchmark_overlap` are
    removed from the remaining documents. The output has the same columns as the input.
    """
    matches = _match_benchmark_blocks(
        documents, benchmark, window, shard_bytes, block_bytes
    )
    retained = matches.filter(col("n_hit") <= max_hit_share * col("n_words"))
    text = col("document.text")
    cleaned_text = when(col("n_hit") > 0, replace_spans(text, col("spans"))).otherwise(
        text
    )
    return unpack_documents(retained, text=cleaned_text)


def _match_benchmark_blocks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each ``document`` with its matches merged across all benchmark blocks."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = max(ceil((n_bytes or 0) / block_bytes), 1)

    def search_block(block_id: int) -> Column:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        ngrams = BenchmarkNgrams.of(block.toArrow(), window)
        return map_texts(
            "document.text", ngrams.find_in, _OVERLAP_SCHEMA, shard_bytes
        ).alias("found")

    def collect_field(field: str) -> Column:
        return flatten(collect_set(f"found.{field}")).alias(field)

    rows, spans, item_ids = (
        pack_documents(documents),
        col("found.spans"),
        col("found.item_ids"),
    )
    if n_blocks > 1:
        passes = (
            rows.select("key", search_block(block_id))
            for block_id in range(1, n_blocks)
        )
        hits = reduce(
            DataFrame.union, (materialize(df.filter(size(spans) > 0)) for df in passes)
        )
        hits_by_key = hits.groupBy("key").agg(
            collect_field("spans"), collect_field("item_ids")
        )
        rows = bloom_left_join(
            rows, materialize(hits_by_key), KeyCounts.of(hits, "key", at_least=2)
        )
        spans = concat(spans, coalesce("spans", array()))
        item_ids = array_union(item_ids, coalesce("item_ids", array()))

    word_spans = merge_spans(spans["first_word"], spans["last_word"])
    n_hit = aggregate(
        word_spans, lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start + 1
    )
    return rows.select("*", search_block(0)).select(
        "document",
        "found.n_words",
        n_hit.alias("n_hit"),
        sort_array(item_ids).alias("item_ids"),
        merge_spans(spans["start"], spans["end"]).alias("spans"),
    )


@dataclass(frozen=True)
class BenchmarkNgrams:
    """Benchmark n-grams, each stored as ``words[end - length:end]``, indices into ``vocabulary``.

    ``seeds`` holds the index of each n-gram's first seed, or -1 if a short n-gram contains none.
    """

    item_ids: list[str | None]
    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    seed_length: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> BenchmarkNgrams:
        """Extract the n-grams from a table of ``item_id, text``."""
        words = Words.of(TextBuffer.of(items["text"], fold_case=True), _WORD_BYTES)
        word_ids, vocabulary = words.encode()
        sizes = np.minimum(words.counts, window)
        item_idx, offsets = enumerate_groups(
            np.where(sizes > 0, words.counts - sizes + 1, 0)
        )
        starts = words.bounds[item_idx] + offsets
        seed_length = (window + 1) // 2
        ends = starts + sizes[item_idx]
        seeds = -(-starts // seed_length)
        ngrams = (
            item_idx,
            ends,
            sizes[item_idx],
            np.where((seeds + 1) * seed_length <= ends, seeds, -1),
        )
        int32_arrays = (values.astype(np.int32) for values in ngrams)
        return cls(
            items["item_id"].to_pylist(),
            vocabulary,
            word_ids,
            *int32_arrays,
            seed_length,
        )

    def find_in(self, texts: pa.Array) -> pa.Array:
        """Index a shard and return each text's word count, matching item ids and matched spans."""
        buffer = TextBuffer.of(texts, fold_case=True)
        words = Words.of(buffer, _WORD_BYTES)
        word_ids, vocabulary = words.encode()
        index = FmIndex(np.insert(word_ids + 1, words.bounds[1:], END_OF_TEXT))
        items_by_ngram = self._occurring(index, vocabulary)

        low, high, length = np.array(list(items_by_ngram), np.int64).reshape(-1, 3).T
        ngram_idx, occurrence = enumerate_groups(high - low)
        positions = index.locate(low[ngram_idx] + occurrence)
        text_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(texts) + 1), positions, "right"
            )
            - 1
        )

        item_ids: list[set[str]] = [set() for _ in range(len(texts))]
        ngram_item_ids = list(items_by_ngram.values())
        for text_id, ngram_id in set(zip(text_idx.tolist(), ngram_idx.tolist())):
            item_ids[text_id] |= ngram_item_ids[ngram_id]
        first_words = positions - text_idx
        result = {
            "n_words": words.counts,
            "item_ids": pa.array(map(list, item_ids), pa.list_(pa.string())),
            "spans": _merge_match_spans(
                words, first_words, first_words + length[ngram_idx] - 1
            ),
        }
        return pa.record_batch(result).to_struct_array()

    def _occurring(self, index: FmIndex, vocabulary: pa.Array) -> dict[tuple, set[str]]:
        """Map the FM-index row range and length of each distinct matched n-gram to its item ids."""
        shard_word_ids = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(END_OF_TEXT - 1)
            .to_numpy()
        )
        symbols = (shard_word_ids + 1)[self.words]

        def search(ends: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
            """Yield batches of (pattern index, low, high, length) rows for matching patterns."""
            for start in range(0, len(ends), _WINDOWS_PER_SEARCH):
                batch = slice(start, start + _WINDOWS_PER_SEARCH)
                low, high = index.search(symbols, ends[batch], lengths[batch])
                hits = np.flatnonzero(low < high)
                yield np.column_stack(
                    (start + hits, low[hits], high[hits], lengths[batch][hits])
                )

        seed_ends = np.arange(self.seed_length, len(symbols) + 1, self.seed_length)
        # The trailing sentinel ensures that n-grams without a seed (index -1) are always searched.
        seed_matched = np.append(np.zeros(len(seed_ends), bool), True)
        for matches in search(seed_ends, np.full(len(seed_ends), self.seed_length)):
            seed_matched[matches[:, 0]] = True

        candidates = np.flatnonzero(seed_matched[self.seeds])
        items_by_ngram: dict[tuple, set[str]] = {}
        for matches in search(self.ends[candidates], self.lengths[candidates]):
            for item_idx, ngram in zip(
                self.items[candidates[matches[:, 0]]], matches[:, 1:].tolist()
            ):
                items_by_ngram.setdefault(tuple(ngram), set()).update(
                    {self.item_ids[item_idx]} - {None}
                )
        return items_by_ngram


def _merge_match_spans(
    words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> pa.Array:
    """Merge matches that overlap by at least one word, and group the spans by text."""
    first = np.sort(first_words)
    last = np.sort(last_words)
    is_gap = np.ones(len(first) + 1, bool)
    is_gap[1:-1] = first[1:] > last[:-1]
    first, last = first[is_gap[:-1]], last[is_gap[1:]]
    text_idx = words.buffer.text_at(words.starts[first])
    spans = {
        "start": words.buffer.code_points_before(words.starts[first]),
        "end": words.buffer.code_points_before(words.ends[last]),
        "first_word": first - words.bounds[text_idx],
        "last_word": last - words.bounds[text_idx],
    }
    counts = np.bincount(text_idx, minlength=len(words.counts))
    return to_list_array(counts, pa.record_batch(spans).to_struct_array())
