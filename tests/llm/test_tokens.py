"""Tests for encoding, packing and token files, using whole-text tokenization as the reference."""

import io
import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelmill.llm import reports, tokens
from panelmill.llm.packing import pack_by_powers_of_two, write_buckets
from panelmill.llm.plane_format import Layout, PlaneReader, PlaneWriter
from panelmill.llm.reports import END_ID, PACKING_VOCABULARY, STREAM_VOCABULARY
from panelmill.llm.token_files import read_token_files, write_token_files
from panelmill.llm.tokens import ID_TYPE, Encoder
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal

EDGE_CASE_FRAGMENTS = [
    *"aZs'., \n\t\r1é_ΣßИ漢",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "́",
    "\x1c",
    "'re",
    "<|endoftext|>",
]

get_tokenizer = cache(lambda path: Tokenizer.from_file(str(path)))
get_encoder = cache(lambda path: Encoder(str(path), END_ID))


def get_reference_token_ids(path, text: str | None) -> list[int]:
    return [
        *get_tokenizer(path).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def assert_matches_reference_tokenizer(
    encoder: Encoder, path, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        get_reference_token_ids(path, text) for text in texts
    ]


def split_into_chunks(doc_id: int | None, ids: list[int], longest: int) -> list[tuple]:
    chunks, start = [], 0
    while start < len(ids):
        length = min(longest, 2 ** ((len(ids) - start).bit_length() - 1))
        chunks.append(
            (doc_id, start, length, len(ids), as_bytes(ids[start : start + length]))
        )
        start += length
    return chunks


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, STREAM_VOCABULARY])
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=80).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=400)
def test_word_cache_does_not_change_token_ids(tokenizer_dir, vocabulary, texts):
    assert_matches_reference_tokenizer(
        get_encoder(tokenizer_dir / vocabulary), tokenizer_dir / vocabulary, texts
    )


def test_resetting_full_cache_does_not_change_token_ids(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 1000)
    path = tokenizer_dir / STREAM_VOCABULARY
    encoder = Encoder(str(path), END_ID)
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizer(encoder, path, [generate_text(seed, 200)])


def test_invalid_utf8_is_decoded_as_replacement_characters(tokenizer_dir):
    # The input is intentionally invalid UTF-8.
    ids, _ = get_encoder(tokenizer_dir / STREAM_VOCABULARY).encode(
        pa.array([b"caf\xc3 au lait"])
    )
    assert ids.tolist() == get_reference_token_ids(
        tokenizer_dir / STREAM_VOCABULARY, "caf\ufffd au lait"
    )


def test_cross_word_normalizer_falls_back_to_whole_text_encoding(
    tokenizer_dir, tmp_path
):
    tokenizer_config = json.loads(
        (tokenizer_dir / STREAM_VOCABULARY).read_text("utf-8")
    )
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (path := tmp_path / "joining.json").write_text(json.dumps(tokenizer_config))
    assert_matches_reference_tokenizer(Encoder(str(path), END_ID), path, ["a b, a b."])


def test_packing_handles_edge_case_rows(spark, tokenizer_dir, tmp_path):
    path = tokenizer_dir / PACKING_VOCABULARY
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    sequences_df = pack_by_powers_of_two(
        docs_df, Encoder(str(path), END_ID), longest=256, batch_tokens=512
    )
    expected_chunks = [
        chunk
        for doc_id, text in make_edge_case_rows()
        for chunk in split_into_chunks(doc_id, get_reference_token_ids(path, text), 256)
    ]
    assert_rows_exactly_equal(
        sequences_df.drop("sequence_id", "batch"), expected_chunks
    )

    lengths = sorted((chunk[2] for chunk in expected_chunks), reverse=True)
    expected_numbering = [
        (sequence_id, (sequence_id - lengths.index(length)) * length // 512, length)
        for sequence_id, length in enumerate(lengths)
    ]
    assert_rows_exactly_equal(
        sequences_df.select("sequence_id", "batch", "length"), expected_numbering
    )
    write_buckets(sequences_df, str(tmp_path / "buckets"))
    assert spark.read.parquet(
        str(tmp_path / "buckets" / "length=256")
    ).count() == lengths.count(256)


def test_packing_requires_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(
            make_documents_df(spark, []),
            reports.load_encoder(PACKING_VOCABULARY),
            longest=3000,
        )


def test_handles_empty_input(spark, tmp_path):
    encoder = reports.load_encoder(STREAM_VOCABULARY)
    assert pack_by_powers_of_two(make_documents_df(spark, []), encoder).collect() == []
    assert (
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), encoder
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def build_plane_file(docs: list[list[int]], layout: Layout) -> io.BytesIO:
    writer = PlaneWriter(stream := io.BytesIO(), layout)
    for doc_index, ids in enumerate(docs):
        writer.add(
            pa.array([doc_index or None], pa.int64()),
            np.array(ids, ID_TYPE),
            np.array([0, len(ids)]),
        )
    writer.finish()
    return stream


@given(
    st.builds(Layout, st.integers(1, 4), st.sampled_from([1, 8]), st.integers(1, 20)),
    st.data(),
)
@settings(deadline=None)
def test_plane_file_round_trips_any_token_range(layout, data):
    docs = data.draw(
        st.lists(
            st.lists(st.integers(0, 256**layout.id_bytes - 1), max_size=30), max_size=5
        )
    )
    reader = PlaneReader(build_plane_file(docs, layout))
    ids = sum(docs, [])
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        reader.read(0, len(ids)).tolist() == ids
        and reader.read(start, end).tolist() == ids[start:end]
    )
    assert reader.doc_ids.to_pylist() == [
        doc_index or None for doc_index in range(len(docs))
    ]
    assert reader.bounds.tolist() == [0, *accumulate(map(len, docs))]


def test_layout_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x0102, 0x0304, 0x0501], ID_TYPE)
    assert Layout(2, 8, 3).shuffle(ids) == [bytes([2, 4, 1]), bytes([1, 3, 5])]
    assert b"".join(Layout(2, 1, 3).shuffle(ids)) == bytes(
        [4, 1, 2, 0, 0, 0, 0, 0, 7, 2, 4, 0, 0, 0, 0, 0]
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    contents = bytearray(
        build_plane_file([list(range(200))], Layout(2, 8, 100)).getvalue()
    )
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(io.BytesIO(contents[:-1]))
    # Intentionally corrupt one byte of the first plane.
    contents[50] ^= 1
    reader = PlaneReader(io.BytesIO(contents))
    assert reader.read(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_edge_case_rows_in_order(
    spark, as_if_large, tokenizer_dir, tmp_path, plane_bits
):
    path = tokenizer_dir / STREAM_VOCABULARY
    output_dir = tmp_path / "token ids"
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    encoder = Encoder(str(path), END_ID)
    manifest = write_token_files(
        docs_df, str(output_dir), encoder, plane_bits, block_ids=1000, file_ids=1500
    ).collect()
    assert (
        all((output_dir / row.file).stat().st_size == row.n_bytes for row in manifest)
        and len(manifest) > 8
    )
    # Simulate a partial file left by a failed task.
    (output_dir / "ids-0000000-00000-unfinished.planes").write_bytes(b"half a file")

    stored_df = read_token_files(spark, str(output_dir))
    expected_rows = [
        (doc_id, as_bytes(get_reference_token_ids(path, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_exactly_equal(stored_df.select("doc_id", "ids"), expected_rows)
    doc_ids, start_offsets, token_counts = zip(
        *stored_df.drop("ids").orderBy("start").collect()
    )
    assert start_offsets == (0, *accumulate(token_counts[:-1]))
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), encoder)


def test_packed_sequences_report_matches_reference(
    spark, sample_dir, sample_rows, tokenizer_dir
):
    path = tokenizer_dir / PACKING_VOCABULARY
    expected_chunks = [
        chunk
        for doc_id, text in sample_rows
        for chunk in split_into_chunks(
            doc_id, get_reference_token_ids(path, text), 4096
        )
    ]
    report_df = reports.packed_sequences(spark, sample_dir).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert_rows_exactly_equal(
        report_df, [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks]
    )


def test_token_stream_report_matches_reference(
    spark, sample_dir, sample_rows, tokenizer_dir
):
    token_ids_by_doc = {
        doc_id: get_reference_token_ids(tokenizer_dir / STREAM_VOCABULARY, text)
        for doc_id, text in sorted(sample_rows)
    }
    start_offsets = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), start in zip(token_ids_by_doc.items(), start_offsets)
    ]
    assert_rows_exactly_equal(
        reports.stored_token_stream(spark, sample_dir), expected_rows
    )
