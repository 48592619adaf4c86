"""Tests for tokenization and lossless round trips through token files."""

import io
import json
import os
import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from tokenizers import Tokenizer

from tailrace.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tailrace.llm.seekable import CorruptFileError, SeekableReader
from tailrace.llm.token_files import Layout, TokenFiles, read_documents
from tailrace.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows_of

SMALL_LAYOUT = Layout(frame_bytes=400, file_bytes=3000, file_docs=25)


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def read_token_rows(files, doc_ids_df=None):
    rows = rows_of(files.read(doc_ids_df), "start", "doc_id", "n_tokens", "ids")
    return [
        (*row, np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist())
        for *row, token_bytes in rows
    ]


def assert_matches_reference_tokenizer(path):
    rng, fragments = random.Random(0), [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *" \n." * 9,
        "'ll",
        "the",
    ]
    fragments += ["<|endoftext|>"] * 3
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=30)) for _ in range(2000)),
        "",
    ]
    encoder = Encoder(str(path), end_id=7)
    reference_tokenizer = Tokenizer.from_file(str(path))
    for batch in ([""], texts[:1200], texts[800:]):
        token_ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in batch
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(name):
    assert_matches_reference_tokenizer(vocabulary(name))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(vocabulary(BYTE_TOKENIZER).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    assert_matches_reference_tokenizer(tmp_path / "prefixing.json")


@pytest.fixture(scope="module")
def stored(spark, encoder, ids_of, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000),
        *(generate_text(n % 70, n) for n in range(300)),
    ]
    rows = [(3 * n - 50, text) for n, text in enumerate(texts)]
    rows += [(2000, "copy")] * 120 + [(None, "nameless")]
    output_dir = tmp_path_factory.mktemp("tokens")
    files = TokenFiles(spark, str(output_dir))
    files.write(
        add_conflicting_columns(documents(spark, rows[::-1]), "tie", "start"),
        encoder,
        SMALL_LAYOUT,
    )
    token_ids = [ids_of(text) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    return (
        output_dir,
        files,
        [
            (start, row[0], len(ids), ids)
            for start, row, ids in zip(starts, rows, token_ids)
        ],
    )


def test_round_trip_preserves_all_documents_in_order(stored):
    _, files, expected = stored
    assert files.manifest().count() > 5
    assert read_token_rows(files) == expected


def test_reads_only_requested_documents(spark, stored):
    _, files, expected = stored
    doc_ids_df = documents(
        spark, [(n, None) for n in (-50, 100, 100, 101, 2000, 0, None, 10**15)]
    )
    assert read_token_rows(files, doc_ids_df) == [
        row for row in expected if row[1] in (-50, 100, 2000)
    ]


def test_standard_zstd_reader_returns_raw_token_ids(stored):
    output_dir, _, expected = stored
    compressed = b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("*.tokens.zst"))
    )
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(compressed), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == [
        n for *_, ids in expected for n in ids
    ]


def test_detects_corruption_only_in_accessed_frames(stored):
    file_bytes = sorted(stored[0].glob("*.tokens.zst"))[2].read_bytes()

    def read_doc_ids(data, requested_ids=None):
        frames = read_documents(
            SeekableReader(pa.BufferReader(data), "f"), wanted=requested_ids
        )
        return [n for frame in frames for n in frame["doc_id"].to_pylist()]

    # Corrupt individual bytes in the first frame, then truncate the file.
    first_id, *_, last_id = read_doc_ids(file_bytes)
    for offset in range(8, 100, 7):
        corrupted = (
            file_bytes[:offset]
            + bytes([file_bytes[offset] ^ 0x11])
            + file_bytes[offset + 1 :]
        )
        assert read_doc_ids(corrupted, [last_id]) == [last_id]
        with pytest.raises(CorruptFileError):
            read_doc_ids(corrupted, [first_id])
    for truncated in (file_bytes[:-1], b""):
        with pytest.raises(CorruptFileError, match="no seek table"):
            read_doc_ids(truncated)


def test_task_retries_write_each_document_exactly_once(
    spark, encoder, ids_of, tmp_path
):
    def encode_but_fail_once(texts):
        if TaskContext.get().attemptNumber() == 0 and "last" in texts.to_pylist():
            raise ConnectionError("executor lost")
        return encoder.encode(texts)

    # The task fails on the second batch of texts, after some files have already been written.
    texts = ["word " * 30_000] * 20 + ["last"]
    flaky_encoder = SimpleNamespace(
        encode=encode_but_fail_once, largest_id=encoder.largest_id
    )
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, enumerate(texts)), flaky_encoder, Layout(file_docs=3))
    assert rows_of(files.read(), "doc_id", "n_tokens") == [
        *((n, len(ids_of(texts[0]))) for n in range(20)),
        (20, 2),
    ]


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        documents(spark, [(1, "")]), Encoder(str(vocabulary(BYTE_TOKENIZER)), 2**16)
    )
    assert read_token_rows(files) == [(0, 1, 1, [2**16])]


def test_empty_dataset_round_trips_and_cannot_be_overwritten(spark, encoder, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), encoder)
    assert (
        read_token_rows(files)
        == read_token_rows(files, documents(spark, [(1, None)]))
        == []
    )
    with pytest.raises(FileExistsError):
        files.write(documents(spark, [(1, "more")]), encoder)
