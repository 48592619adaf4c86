"""Cross-document line deduplication using a sharded minimal perfect hash.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. Keys are
counted by their 128-bit hashes, which are partitioned into shards. Each shard's perfect hash
indexes three arrays: a fingerprint for membership checks, the document count, and the largest
document id. This takes under 21 bytes per key. Lines are never used as join keys. Documents are
shuffled only if the index is too large to broadcast, and then just once, to join the probe results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tailrace.frames import union_all
from tailrace.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunk_batches,
    to_list_array,
    parent_indices,
    make_text_udf,
    count_flags_per_row,
    to_struct_array,
)
from tailrace.llm.columns import (
    document_id,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from tailrace.llm.perfect_hash import PerfectHash
from tailrace.sources.scratch import materialize, materialized

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_KEYS = 2**18

# Broadcast an index up to this size. Above it, shuffle the line hashes to the shards instead.
BROADCAST_BYTES = 64 * 2**20

_KEY_BYTES = 21
_PROBES_PER_TASK = 2**22
_NO_ID = -(2**63)
_PROBE = "line_hash long, fingerprint long, doc_id long, text_hash long"
_SHARD = (
    "shard long, level_bits array<long>, words binary, "
    "fingerprints binary, counts binary, keepers binary"
)
_TRIMMED = "kept_text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """Index of the keys found in at least ``min_count`` documents, stored as one row per shard."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_chars: int
    min_count: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_count: int = 2,
    shard_keys: int = SHARD_KEYS,
) -> LineIndex:
    """Build a document frequency index of the keys with at least ``min_chars`` code points.

    Most keys occur once. By default they are not stored, as a fingerprint mismatch identifies them.
    """
    counts_df = (
        _build_probes(docs, min_chars)
        .groupBy("line_hash", "fingerprint")
        .agg(F.count("*").alias("count"), F.max("doc_id").alias("keeper"))
        .filter(F.col("count") >= min_count)
    )
    with materialized(counts_df) as keys_df:
        n_keys = keys_df.count()
        n_shards = max(
            -(-n_keys // shard_keys), docs.sparkSession.sparkContext.defaultParallelism
        )
        shards_df = (
            _with_shard(keys_df, n_shards)
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD)
        )
        return LineIndex(materialize(shards_df), n_shards, n_keys, min_chars, min_count)


def trim_duplicate_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines whose key occurs in at least ``min_documents`` documents are removed from all but the one
    with the largest ``doc_id``. ``index`` is built from ``docs`` by default. ``broadcast_bytes``
    selects the execution plan and never affects the result.

    Null or empty text counts as one empty line. Every row counts as a document, including duplicate
    rows, and all rows with the largest id keep the line. Null ids rank lowest.
    """
    index = index or build_line_index(docs, min_count=min(min_documents, 2))
    if min_documents < index.min_count:
        raise ValueError(
            f"the index lacks the keys of fewer than {index.min_count} documents"
        )
    if index.n_keys * _KEY_BYTES <= broadcast_bytes:
        shards = {row["shard"]: row.asDict() for row in index.shards.collect()}
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)
        trim = partial(
            _probe_and_trim,
            broadcast_shards,
            index.n_shards,
            index.min_chars,
            min_documents,
        )
        return with_struct_fields(
            docs, make_text_udf(trim, _TRIMMED)(sanitized_text(), _ranking_id())
        )

    join_key = temp_column_name()
    duplicates_col = temp_column_name()
    duplicates_df = _probe_with_shuffle(docs, index, min_documents).toDF(
        join_key, duplicates_col
    )
    joined_df = docs.withColumn(join_key, F.struct(*_row_key())).join(
        duplicates_df, join_key, "left"
    )
    trim = make_text_udf(partial(_trim_by_fingerprint, index.min_chars), _TRIMMED)
    return with_struct_fields(joined_df, trim(sanitized_text(), duplicates_col)).drop(
        join_key, duplicates_col
    )


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Replace ``text`` with the deduplicated text from :func:`trim_duplicate_lines`.

    All rows and other columns are preserved, even if every line is removed. Null text stays null.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    trimmed_df = trim_duplicate_lines(nested_df, min_documents=min_documents)
    return trimmed_df.select(
        F.col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")


class _Lines:
    """Lines of a batch of texts. ``keys`` and ``doc`` cover only lines that meet ``min_chars``."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        lines_by_doc = pc.split_pattern(texts, "\n")
        self._lines = lines_by_doc.flatten()
        self._bounds = lines_by_doc.offsets.to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self._keyed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxh3_128_digest, keys.take(self._keyed).cast(pa.binary()).to_pylist()
        )
        self.keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        self.doc = parent_indices(self._bounds)[self._keyed]

    def without(self, lost: np.ndarray) -> pa.Array:
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._keyed[lost]] = False
        n_lines = np.diff(self._bounds)
        n_kept = count_flags_per_row(keep_mask, self._bounds)
        kept_lines = to_list_array(
            self._lines.filter(keep_mask), lengths_to_offsets(n_kept)
        )
        text = pc.binary_join(kept_lines, pa.scalar("\n", self._lines.type))
        return to_struct_array(
            kept_text=text, n_lines=n_lines, n_dropped=n_lines - n_kept
        )


class _Shard:
    """An index shard deserialized for lookups."""

    def __init__(self, row: Mapping) -> None:
        self._hash = PerfectHash(row["level_bits"], np.frombuffer(row["words"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._keepers = np.frombuffer(row["keepers"], "<i8")

    def loses(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        slots = self._hash.slots(keys.view(np.uint64))
        is_member = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_member
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


def _ranking_id() -> Column:
    return F.coalesce(document_id(), F.lit(_NO_ID))


def _row_key() -> list[Column]:
    return [_ranking_id().alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def _with_shard(keys: DataFrame, n_shards: int) -> DataFrame:
    return keys.withColumn("shard", F.pmod("line_hash", F.lit(n_shards)))


def _build_probes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one probe row per distinct line key in each document."""

    def emit_distinct_keys(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            lines = _Lines(batch["text"], min_chars)
            keys = pa.table(
                [lines.doc, *lines.keys.T], ["doc", "line_hash", "fingerprint"]
            )
            keys = keys.group_by(keys.column_names, use_threads=False).aggregate([])
            for name in ("doc_id", "text_hash"):
                keys = keys.append_column(name, batch[name].take(keys["doc"]))
            yield from keys.drop_columns("doc").to_batches()

    return docs.select(*_row_key(), sanitized_text().alias("text")).mapInArrow(
        emit_distinct_keys, _PROBE
    )


def _extract_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [rows["line_hash"].to_numpy(), rows["fingerprint"].to_numpy()]
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _extract_keys(rows).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    rows = rows.take(np.argsort(perfect_hash.slots(keys)))
    shard = {
        "shard": rows["shard"][0].as_py(),
        "level_bits": perfect_hash.level_bits,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": rows["fingerprint"].to_numpy().astype("<i8").tobytes(),
        "counts": np.minimum(rows["count"].to_numpy(), 2**32 - 1)
        .astype("<u4")
        .tobytes(),
        "keepers": rows["keeper"].to_numpy().astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard_ids, kind="stable")
    unique_ids, starts = np.unique(shard_ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(order, starts)[1:], strict=True)


def _probe_and_trim(
    shards: Broadcast,
    n_shards: int,
    min_chars: int,
    min_documents: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> pa.Array:
    lines = _Lines(texts, min_chars)
    line_doc_ids = doc_ids.to_numpy()[lines.doc]
    drop_mask = np.zeros(len(lines.doc), bool)
    for shard_id, indices in _group_by_shard(lines.keys[:, 0] % n_shards):
        if shard_id in shards.value:
            shard = _Shard(shards.value[shard_id])
            drop_mask[indices] = shard.loses(
                lines.keys[indices], line_doc_ids[indices], min_documents
            )
    return lines.without(drop_mask)


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle line hashes to their shards and return the fingerprints to drop from each row.

    To mitigate skew, each shard is replicated once per few million probes, which spreads a hot key
    across many tasks.
    """
    with materialized(
        _with_shard(_build_probes(docs, index.min_chars), index.n_shards)
    ) as probes_df:
        n_replicas = F.ceil(F.count("*") / _PROBES_PER_TASK).alias("n_copies")
        replica_counts_df = materialize(probes_df.groupBy("shard").agg(n_replicas))
        probe_salt = F.pmod(F.xxhash64("doc_id", "text_hash"), "n_copies")
        shard_salts = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
        salted_dfs = [
            index.shards.join(replica_counts_df, "shard").withColumn(
                "copy", shard_salts
            ),
            probes_df.join(replica_counts_df, "shard").withColumn("copy", probe_salt),
        ]
        return materialize(
            union_all(salted_dfs)
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", F.isnull("words"))
            .mapInArrow(partial(_filter_duplicate_probes, min_documents), _PROBE)
            .groupBy(F.struct("doc_id", "text_hash").alias("row"))
            .agg(F.collect_set("fingerprint").alias("lost"))
        )


def _filter_duplicate_probes(min_documents: int, batches: Batches) -> Batches:
    """Yield the probes whose lines should be dropped. Each shard's row must precede its probes."""
    loaded_shard_id, shard = None, None
    for batch in batches:
        for shard_id, indices in _group_by_shard(batch["shard"].to_numpy()):
            rows = batch.slice(indices[0], len(indices))
            if rows["words"][0].is_valid:
                loaded_shard_id = shard_id
                shard = _Shard(rows[:1].to_pylist()[0])
            if loaded_shard_id == shard_id:
                probes = rows.select(
                    ["line_hash", "fingerprint", "doc_id", "text_hash"]
                )
                probes = probes.drop_null()
                doc_ids = probes["doc_id"].to_numpy()
                yield probes.filter(
                    shard.loses(_extract_keys(probes), doc_ids, min_documents)
                )


def _trim_by_fingerprint(min_chars: int, texts: pa.Array, lost: pa.Array) -> pa.Array:
    lines = _Lines(texts, min_chars)
    duplicates_by_doc = [set(fingerprints or ()) for fingerprints in lost.to_pylist()]
    doc_key_pairs = zip(lines.doc.tolist(), lines.keys[:, 1].tolist(), strict=True)
    return lines.without(
        np.array([key in duplicates_by_doc[doc] for doc, key in doc_key_pairs], bool)
    )
