"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is written to shared scratch storage and read in blocks, so it need not fit in memory.
It is scanned once per shard, so the default shard size scales with it, up to ``MAX_SHARD_BYTES``.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunk_batches,
    to_list_array,
    parent_indices,
    make_text_udf,
    concat_ranges,
    count_flags_per_row,
    to_struct_array,
)
from tailrace.llm.columns import document_id, sanitized_text, with_struct_fields
from tailrace.llm.suffix_array import Matches, QuerySearch, SuffixArray
from tailrace.llm.words import byte_classes, vocabulary_indices, split_words
from tailrace.sources.file_tasks import connect
from tailrace.sources.filesystem import StorePath
from tailrace.sources.scratch import new_scratch_path

WINDOW_WORDS = 10
MAX_SHARD_BYTES = 8 * 2**20

# Tasks cache a benchmark up to this size across shards; larger ones are re-read for each shard.
KEPT_BYTES = 64 * 2**20

_WORD = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_BLOCK_BYTES = 2**20
_OVERLAP = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_spans array<struct<first_word: long, n_words: long>>"
)
_MATCH = "item_id string, n_words long, item_word long, doc_id long, doc_word long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` to every row.

    ``benchmark`` has ``item_id`` and ``text``. Items are matched as n-grams of ``window_words``
    words, or in full if shorter. A document word is a hit if any matching n-gram covers it.
    ``item_ids`` lists the matched items as sorted distinct strings, and ``hit_spans`` gives the
    ranges of consecutive hits. ``shard_bytes`` trades memory for time and never changes the result.

    Null and empty texts have no words in either input. An item with a null ID produces hits but is
    omitted from ``item_ids``. Each row's result depends only on its text, so null document IDs and
    duplicate rows have no effect.
    """
    return with_struct_fields(
        docs, _build_overlap_expr(benchmark, window_words, shard_bytes)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Keep only rows with no benchmark overlap, as defined by :func:`find_contamination`."""
    return docs.filter(
        _build_overlap_expr(benchmark, window_words, shard_bytes)["n_hit"] == 0
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int | None = None
) -> DataFrame:
    """Find each benchmark item's longest exact match in the corpus, with no minimum length.

    Returns ``item_id``, ``n_words``, and the start of the match as ``item_word``, ``doc_id`` and
    ``doc_word``. Ties are broken by those three columns in ascending order, null IDs first. Items
    that share no words with the corpus are omitted.
    """
    texts = docs.select(document_id().alias("doc_id"), sanitized_text().alias("text"))
    stored = store_benchmark(benchmark)
    search = partial(
        _longest_matches_by_shard, stored, shard_bytes or stored.shard_bytes
    )
    matches = texts.mapInArrow(search, _MATCH)
    position_cols = ["item_word", "doc_id", "doc_word"]
    best_match = F.min_by(
        F.struct("n_words", *position_cols), F.struct(-F.col("n_words"), *position_cols)
    )
    return (
        matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def store_benchmark(
    benchmark: DataFrame, max_cache_bytes: int = KEPT_BYTES
) -> StoredBenchmark:
    """Write benchmark items to shared scratch storage, rebalancing to avoid small files."""
    spark = benchmark.sparkSession
    folder = StorePath(spark, new_scratch_path(spark, "benchmark"))
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    )
    items.hint("rebalance").write.parquet(str(folder))
    files = [
        (folder / name).uri
        for name in folder.child_names()
        if name.endswith(".parquet")
    ]
    return StoredBenchmark(files, folder.n_bytes(), max_cache_bytes)


class BenchmarkItems(NamedTuple):
    """A block of benchmark items, tokenized into words."""

    item_ids: pa.Array
    words: pa.DictionaryArray
    bounds: np.ndarray


class StoredBenchmark:
    """Benchmark items in shared scratch storage, read directly by each task."""

    def __init__(self, files: list[str], n_bytes: int, max_cache_bytes: int) -> None:
        self._files = files
        self._kept_bytes = max_cache_bytes
        self._kept: list[BenchmarkItems] | None = None
        self.shard_bytes = min(max(n_bytes, CHUNK_BYTES), MAX_SHARD_BYTES)

    def blocks(self) -> Iterator[BenchmarkItems]:
        """Yield all items in blocks, caching them if the benchmark fits within the cache limit."""
        if self._kept is not None:
            yield from self._kept
            return
        cache, n_bytes = [], 0
        for batch in chunk_batches(self._read(), "text", _BLOCK_BYTES):
            words, offsets = split_words(batch["text"], _WORD)
            items = BenchmarkItems(
                batch["item_id"], pc.dictionary_encode(words), offsets
            )
            n_bytes += batch.nbytes
            cache = [*cache, items] if n_bytes <= self._kept_bytes else None
            yield items
        self._kept = cache

    def _read(self) -> Batches:
        for uri in self._files:
            filesystem, path = connect(uri)
            with filesystem.open_input_file(path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    batch_size=4096, use_threads=False
                )


class _SearchBlock(NamedTuple):
    """Matches for a block of items in a shard. ``item`` and ``longest`` have an entry per suffix."""

    item_ids: pa.Array
    bounds: np.ndarray
    item: np.ndarray
    search: QuerySearch
    longest: Matches


class _Shard:
    """Documents concatenated into one array of word IDs, each terminated by a unique sentinel."""

    def __init__(self, texts: pa.Array) -> None:
        words, offsets = split_words(texts, _WORD)
        encoded = pc.dictionary_encode(words)
        self._vocabulary = encoded.dictionary
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        symbols, self.bounds = _append_sentinels(
            encoded.indices.to_numpy(), offsets, sentinels
        )
        self.suffixes = SuffixArray(symbols)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def search(self, benchmark: StoredBenchmark) -> Iterator[_SearchBlock]:
        for item_ids, words, offsets in benchmark.blocks():
            symbols = vocabulary_indices(words.dictionary, self._vocabulary)[
                words.indices.to_numpy()
            ]
            query, offsets = _append_sentinels(symbols, offsets, -1)
            search = self.suffixes.search(query)
            item_indices = parent_indices(offsets)
            starts = np.arange(len(query))
            longest = search.longest(starts, offsets[1:][item_indices] - starts)
            yield _SearchBlock(item_ids, offsets, item_indices, search, longest)


def _build_overlap_expr(
    benchmark: DataFrame, window_words: int, shard_bytes: int | None
) -> Column:
    stored = store_benchmark(benchmark)
    compute_overlap = partial(_compute_shard_overlap, stored, window_words)
    return make_text_udf(compute_overlap, _OVERLAP, shard_bytes or stored.shard_bytes)(
        sanitized_text()
    )


def _append_sentinels(
    symbols: np.ndarray, offsets: np.ndarray, sentinels: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], sentinels), offsets + np.arange(len(offsets))


def _compute_shard_overlap(
    benchmark: StoredBenchmark, window_words: int, texts: pa.Array
) -> pa.Array:
    shard = _Shard(texts)
    coverage_deltas = np.zeros(shard.bounds[-1], np.int64)
    doc_item_tables = [
        pa.table({"doc": np.empty(0, np.int64), "item_id": pa.array([], pa.string())})
    ]
    for block in shard.search(benchmark):
        min_lengths = np.clip(np.diff(block.bounds) - 1, 1, window_words)[block.item]
        matched_suffixes = np.flatnonzero(block.longest.length >= min_lengths)
        if not len(matched_suffixes):
            continue
        # Identical n-grams share a suffix array range, so deduplicate before listing occurrences.
        matches = block.search.longest(matched_suffixes, min_lengths[matched_suffixes])
        (length, low, high), ngram_ids = np.unique(matches, axis=1, return_inverse=True)
        hit_ngram_ids = np.repeat(np.arange(len(low)), high - low)
        positions = shard.suffixes.starts[concat_ranges(low, high - low)]
        np.add.at(coverage_deltas, positions, 1)
        np.add.at(coverage_deltas, positions + length[hit_ngram_ids], -1)

        doc_ngrams = _distinct(
            pa.table({"window": hit_ngram_ids, "doc": shard.document_at(positions)})
        )
        item_ids = block.item_ids.take(block.item[matched_suffixes])
        item_ngrams = _distinct(
            pa.table({"window": ngram_ids, "item_id": item_ids})
        ).drop_null()
        pairs = doc_ngrams.join(
            item_ngrams, "window", join_type="inner", use_threads=False
        )
        doc_item_tables.append(_distinct(pairs.select(["doc", "item_id"])))

    doc_items = _distinct(pa.concat_tables(doc_item_tables))
    doc_items = doc_items.sort_by([("doc", "ascending"), ("item_id", "ascending")])
    item_offsets = np.searchsorted(
        doc_items["doc"].to_numpy(), np.arange(len(texts) + 1)
    )
    is_hit = np.cumsum(coverage_deltas) > 0
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    first_words = starts - shard.bounds[shard.document_at(starts)]
    spans = to_struct_array(first_word=first_words, n_words=ends - starts)
    return to_struct_array(
        n_words=np.diff(shard.bounds) - 1,
        n_hit=count_flags_per_row(is_hit, shard.bounds),
        item_ids=to_list_array(doc_items["item_id"].combine_chunks(), item_offsets),
        hit_spans=to_list_array(spans, np.searchsorted(starts, shard.bounds)),
    )


def _distinct(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _longest_matches_by_shard(
    benchmark: StoredBenchmark, shard_bytes: int, batches: Batches
) -> Batches:
    for chunk in chunk_batches(batches, "text", shard_bytes):
        docs = chunk.sort_by("doc_id", null_placement="at_start")
        shard = _Shard(docs["text"])
        for block in shard.search(benchmark):
            length, low, high = block.longest
            best_suffixes = np.lexsort((-length, block.item))[block.bounds[:-1]]
            best_suffixes = best_suffixes[length[best_suffixes] > 0]
            positions = np.array(
                [shard.suffixes.starts[low[i] : high[i]].min() for i in best_suffixes],
                int,
            )
            item_indices = block.item[best_suffixes]
            doc_indices = shard.document_at(positions)
            yield pa.record_batch(
                {
                    "item_id": block.item_ids.take(item_indices),
                    "n_words": length[best_suffixes],
                    "item_word": best_suffixes - block.bounds[item_indices],
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "doc_word": positions - shard.bounds[doc_indices],
                }
            )
