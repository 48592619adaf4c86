"""Apply a chat template to training conversations using vectorized byte operations.

Each turn has five segments: opening marker, role name, name marker, escaped text and closing
marker. Their lengths give cumulative offsets, and one scatter per segment type copies all turns of
a batch into a single preallocated Arrow buffer. This avoids building a string per turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailrace.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunk_batches,
    chunk_slices,
    from_bytes,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
    to_bytes,
    rebatch_by_group,
)
from tailrace.llm.columns import sanitized_text

TURNS_PER_PART = 1024

_PART_KEY = ["conv_id", "stretch", "part"]
_FORMATTED_SCHEMA = (
    "conv_id long, stretch long, part long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)
_TEXT_SEGMENT_INDEX = 3


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit each role's turns, and the roles included in the training loss.

    An unknown role's name is written between the first two ``other_role`` markers. Text is escaped
    by doubling backslashes and inserting one after the first character of each marker and
    ``reserved`` string. This prevents control token injection and is fully reversible.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ("<s>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} is too short, or could overlap another marker"
                )
        if any(
            token.startswith(prefix) for token, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("no marker may begin with another")
        if len({self.other_role[0], *(pair[0] for pair in self.roles.values())}) <= len(
            self.roles
        ):
            raise ValueError("every role needs an opening marker of its own")

    @property
    def controls(self) -> list[str]:
        """All control tokens that must be escaped in text."""
        markers = (marker for pair in self.roles.values() for marker in pair)
        return sorted({*markers, *self.other_role, *self.reserved})

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control tokens in ``texts``."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for token in self.controls:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the ``(role, text)`` of each turn in a formatted conversation."""
        role_by_marker = {opening: role for role, (opening, _) in self.roles.items()}
        segments = iter(
            re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)[1:]
        )
        for opening in segments:
            role = role_by_marker.get(opening)
            if role is None:
                role, _ = self.unescape(next(segments)), next(segments)
            text, _, _ = next(segments), next(segments), next(segments)
            yield role, self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``n_turns``, ``text`` and ``loss_spans``, the code point ranges to train on. Each
    conversation produces one row unless it exceeds ``part_turns``. Longer conversations are
    partitioned into ranges of ``part_turns`` turn numbers (``stretch``), and each range is split
    into chunks of at most ``part_turns`` rows (``part``). Concatenating the texts in
    ``(stretch, part)`` order gives the full conversation.

    A null role or text is treated as empty, and null turns sort last. Ties are broken by role, then
    text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation.
    """
    max_long = F.lit(2**63 - 1)
    turns_df = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(F.col("turn") / part_turns).cast("long"), max_long).alias(
            "stretch"
        ),
        "turn",
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
    )
    order_by = ["turn", "role", "text"]
    row_index = (
        F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(*order_by))
        - 1
    )
    return (
        turns_df.withColumn("part", F.floor(row_index / part_turns))
        .sortWithinPartitions("conv_id", "stretch", *order_by)
        .mapInArrow(partial(_format_batches, template), _FORMATTED_SCHEMA)
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, so it can be
    compared with the source rows. Hashing is sequential: one task streams a conversation's parts.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_partition(batches: Batches) -> Batches:
        parts = (
            part
            for batch in chunk_batches(batches, "text")
            for part in batch.to_pylist()
        )
        rows = (
            _audit_conversation(template, *group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema) for chunk in batched(rows, 4096)
        )

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(*_PART_KEY)
    return sorted_df.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _format_batches(template: ChatTemplate, batches: Batches) -> Batches:
    for turns, part_offsets in rebatch_by_group(batches, _PART_KEY):
        data, turn_offsets = to_bytes(turns["text"])
        for span in chunk_slices(from_bytes(data, turn_offsets[part_offsets])):
            offsets = part_offsets[span.start : span.stop + 1]
            yield _assemble_parts(
                template, turns[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


def _build_segments(template: ChatTemplate, turns: pa.RecordBatch) -> list[pa.Array]:
    role_markers = [
        (opening, "", closing) for opening, closing in template.roles.values()
    ]
    role_indices = pc.index_in(
        turns["role"], pa.array(list(template.roles), pa.string())
    )
    opening, name_marker, closing = (
        pa.array(markers).take(role_indices.fill_null(len(role_markers)))
        for markers in zip(*role_markers, template.other_role, strict=True)
    )
    role_name = pc.if_else(role_indices.is_valid(), "", template.escape(turns["role"]))
    return [opening, role_name, name_marker, template.escape(turns["text"]), closing]


def _assemble_parts(
    template: ChatTemplate, turns: pa.RecordBatch, part_offsets: np.ndarray
) -> pa.RecordBatch:
    segments = _build_segments(template, turns)
    sources = [to_bytes(segment) for segment in segments]
    lengths = np.column_stack(
        [np.diff(source_offsets) for _, source_offsets in sources]
    )
    byte_offsets = lengths_to_offsets(lengths.ravel())
    n_segments = len(segments)

    target = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for i, (data, _) in enumerate(sources):
        target[concat_ranges(byte_offsets[i:-1:n_segments], lengths[:, i])] = data

    n_chars = np.column_stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments]
    )
    char_offsets = lengths_to_offsets(n_chars.ravel())
    loss_turns = np.flatnonzero(
        pc.is_in(turns["role"], pa.array(template.loss_roles, pa.string()))
    )
    part_starts = char_offsets[
        part_offsets[parent_indices(part_offsets)[loss_turns]] * n_segments
    ]
    starts = char_offsets[loss_turns * n_segments + _TEXT_SEGMENT_INDEX] - part_starts
    spans = to_struct_array(
        start=starts, end=starts + n_chars[loss_turns, _TEXT_SEGMENT_INDEX]
    )
    return pa.record_batch(
        {
            **{name: turns[name].take(part_offsets[:-1]) for name in _PART_KEY},
            "n_turns": np.diff(part_offsets),
            "text": from_bytes(target, byte_offsets[part_offsets * n_segments]).cast(
                pa.string()
            ),
            "loss_spans": to_list_array(
                spans, np.searchsorted(loss_turns, part_offsets)
            ),
        }
    )


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
