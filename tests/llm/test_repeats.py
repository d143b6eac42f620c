"""Tests for word-level and byte-level substring deduplication, which share minimiser bucketing."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from panelmill.llm import minimisers, parcels, reports
from panelmill.llm.arrays import sizes_to_offsets
from panelmill.llm.substring_dedup import WordWindows, remove_repeated_words
from panelmill.llm.suffix_array import suffix_arrays
from panelmill.llm.suffix_dedup import (
    ByteWindows,
    remove_repeated_passages,
    remove_repeated_bytes,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.results import assert_rows_exactly_equal

OPERATORS = pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (remove_repeated_words, brute_force.repeated_words),
        (remove_repeated_bytes, brute_force.repeated_bytes),
    ],
    ids=["words", "bytes"],
)
SMALL_ALPHABET_BYTES = st.text("ab", max_size=60).map(str.encode)


def make_duplicate_heavy_rows() -> list[tuple]:
    """Build rows where a third share a passage, a third are exact duplicates, and a third are near-duplicates."""
    passage = generate_text("passage", 60)
    page = generate_text("page", 90)
    texts = [
        text
        for seed in range(150)
        for text in (
            f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}",
            generate_text("copy", 50),
            replace_words(page, seed, 2),
        )
    ]
    return list(zip(random.Random(1).sample(range(1000), len(texts)), texts))


@given(st.lists(st.one_of(SMALL_ALPHABET_BYTES, st.binary(max_size=30)), max_size=6))
@settings(deadline=None, max_examples=300)
def test_suffix_arrays_sort_suffixes_of_each_text(texts):
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))
    suffix_orders = [
        sorted(range(len(text)), key=lambda pos: text[pos:]) for text in texts
    ]
    expected = [
        offset + pos for offset, order in zip(offsets, suffix_orders) for pos in order
    ]
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def find_spans_in_single_bucket(
    texts: list[str], windows: minimisers.WindowStrategy
) -> list[list[tuple]]:
    """Return each text's repeated spans without Spark, packing two texts at a time into a single bucket."""
    ids = list(range(len(texts)))
    docs_batch = pa.record_batch(
        {"doc_id": ids, "text_hash": ids, "start": [0] * len(ids), "text": texts}
    )
    batches = [docs_batch[offset : offset + 2] for offset in ids[::2]]
    payloads = [
        columns
        for batch in batches
        for columns in minimisers._pack_runs_for_shuffle(
            [batch], windows, [], 1, parcels.NO_DICTIONARY
        )
    ]
    repeated_positions = [set() for _ in texts]
    for spans in minimisers._find_repeats_in_partition(
        map(pa.record_batch, payloads), windows, parcels.NO_DICTIONARY
    ):
        for doc_id, start, end in zip(
            spans["doc_id"].to_pylist(), spans["start"], spans["end"]
        ):
            repeated_positions[doc_id].update(range(start, end))
    return [
        brute_force.positions_to_spans(positions) for positions in repeated_positions
    ]


@given(
    st.lists(st.text("ab ", max_size=80), min_size=1, max_size=6),
    st.integers(1, 9),
    st.data(),
)
@settings(deadline=None, max_examples=200)
def test_spans_match_brute_force_for_any_window_ngram_and_family_size(
    texts, window_size, data
):
    window_args = (
        window_size,
        data.draw(st.integers(1, window_size)),
        data.draw(st.sampled_from([0, 30, 10_000])),
    )
    for strategy_cls, reference_fn in (ByteWindows, brute_force.repeated_bytes), (
        WordWindows,
        brute_force.repeated_words,
    ):
        assert find_spans_in_single_bucket(texts, strategy_cls(*window_args)) == [
            row[3] for row in reference_fn(list(enumerate(texts)), window_size)
        ]


def test_skips_suffix_sort_when_texts_share_only_a_short_line(monkeypatch):
    sort_input_sizes = []

    def suffix_arrays_spy(data, offsets):
        sort_input_sizes.append(len(data))
        return suffix_arrays(data, offsets)

    monkeypatch.setattr("panelmill.llm.suffix_dedup.suffix_arrays", suffix_arrays_spy)
    windows = ByteWindows(200, 33, 4096)
    texts = [
        f"{generate_text(seed, 40)} {generate_text('line', 15)} {generate_text(-seed, 40)}"
        for seed in range(1, 9)
    ]
    assert not any(find_spans_in_single_bucket(texts, windows)) and not sort_input_sizes
    texts.append(texts[0][50:300])
    expected_spans = [
        row[3] for row in brute_force.repeated_bytes(list(enumerate(texts)))
    ]
    assert (
        find_spans_in_single_bucket(texts, windows) == expected_spans
        and sort_input_sizes
    )


def test_incremental_bucket_deduplication_matches_brute_force(monkeypatch):
    monkeypatch.setattr(minimisers, "BUCKET_BYTES", 2000)
    texts = [text for _, text in make_duplicate_heavy_rows()[:60]]
    for windows, reference_fn in [
        (ByteWindows(200, 33, 4096), brute_force.repeated_bytes),
        (WordWindows(13, 4, 4096), brute_force.repeated_words),
    ]:
        assert find_spans_in_single_bucket(texts, windows) == [
            row[3] for row in reference_fn(list(enumerate(texts)))
        ]


def test_periodic_text_compares_only_distinct_runs():
    run_counts = []

    class SpyWordWindows(WordWindows):
        def repeats(self, runs):
            run_counts.append(len(runs))
            return super().repeats(runs)

    assert find_spans_in_single_bucket(
        ["la " * 50_000, "la " * 21], SpyWordWindows(13, 4, 4096)
    ) == [[], [(0, 21)]]
    assert sum(run_counts) < 5


def test_compression_dictionary_shrinks_single_run_payloads_losslessly(spark):
    trained_dictionary = parcels.train_dictionary(
        make_documents_df(
            spark, [(seed, generate_text(seed, 200)) for seed in range(300)]
        )
    )
    held_out_batch = pa.record_batch(
        {
            "doc_id": [1],
            "text_hash": [0],
            "start": [0],
            "text": [generate_text("unseen", 3000)],
        }
    )
    runs = minimisers._split_into_runs(held_out_batch, WordWindows(13, 4, 4096), 4)
    compressed_sizes, unpacked = [], []
    for dictionary in (trained_dictionary, parcels.NO_DICTIONARY):
        packed = parcels.pack(runs, 2**20, dictionary)
        compressed_sizes.append(packed["texts"].nbytes)
        unpacked += parcels.unpack(
            zip(packed["headers"].to_pylist(), packed["texts"].to_pylist()),
            2**30,
            dictionary,
        )
    assert unpacked[0] == unpacked[1] and sorted(
        unpacked[0]["text"].to_pylist()
    ) == sorted(runs["text"].to_pylist())
    assert compressed_sizes[0] < 0.85 * compressed_sizes[1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short")]])
def test_insufficient_training_text_returns_no_dictionary(spark, rows):
    assert (
        parcels.train_dictionary(make_documents_df(spark, rows))
        == parcels.NO_DICTIONARY
    )


@OPERATORS
def test_edge_case_rows_match_brute_force(spark, operator, expected):
    assert_rows_exactly_equal(
        operator(make_documents_df(spark, make_edge_case_rows())).drop("text"),
        expected(make_edge_case_rows()),
    )


@OPERATORS
@pytest.mark.parametrize("ids", [(1, 2, 0, None), (1, 2, 2, 3), (1, None, None, 2)])
def test_spans_join_to_correct_row_with_unique_or_duplicate_ids(
    spark, operator, expected, ids
):
    passage = generate_text("passage", 60)
    rows = list(
        zip(
            ids,
            [
                passage,
                f"{generate_text(1, 9)} {passage}",
                generate_text(2, 90),
                f"{passage} {generate_text(3, 20)}",
            ],
        )
    )
    assert_rows_exactly_equal(
        operator(make_documents_df(spark, rows)).drop("text"), expected(rows)
    )


def test_resolved_duplicates_are_distributed_across_all_buckets():
    zeros = [0] * 2000
    windows = WordWindows(13, 4, 4096)
    duplicates = pa.record_batch(
        {
            "doc_id": range(2000),
            "text_hash": zeros,
            "start": zeros,
            "text": [generate_text(1, 13)] * 2000,
        }
    )
    (packed,) = minimisers._pack_runs_for_shuffle(
        [duplicates], windows, [], 16, parcels.NO_DICTIONARY
    )
    assert packed["bucket"].tolist() == list(range(16))


@OPERATORS
def test_resplitting_heavy_families_does_not_change_results(
    spark, monkeypatch, operator, expected
):
    monkeypatch.setattr(minimisers, "SAMPLE_RATE", 1)
    monkeypatch.setattr(minimisers, "HEAVY_RUNS", 8)
    assert_rows_exactly_equal(
        operator(make_documents_df(spark, make_duplicate_heavy_rows())).drop("text"),
        expected(make_duplicate_heavy_rows()),
    )


def test_resplitting_reduces_skew_at_shared_passage_boundary(spark):
    docs_df = make_documents_df(spark, make_duplicate_heavy_rows()).withColumns(
        {"text_hash": xxhash64("text"), "start": lit(0)}
    )
    windows, (batch,) = (
        ByteWindows(200, 33, 4096),
        docs_df.toArrow().combine_chunks().to_batches(),
    )

    def get_max_family_size(heavy_families: list) -> int:
        runs = pa.concat_batches(
            minimisers._split_documents(batch, windows, heavy_families)
        )
        return np.unique(
            runs.filter(runs["text"].is_valid())["family"], return_counts=True
        )[1].max()

    assert (
        get_max_family_size(minimisers._detect_heavy_families(docs_df, windows).value)
        < minimisers.HEAVY_RUNS
        < get_max_family_size([])
    )


@OPERATORS
def test_handles_empty_input(spark, operator, expected):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, [(1, "short")]))
    assert_columns_preserved(remove_repeated_words(docs_df), "n_words", "spans")
    assert_columns_preserved(remove_repeated_bytes(docs_df), "spans")


def test_ignores_repeats_below_min_length_or_spanning_document_boundaries(spark):
    shared_text = generate_text("shared", 80).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{shared_text[:199]}>"),
        (2, f"[{shared_text[:199]}]"),
        (3, shared_text[200:300]),
        (4, shared_text[300:400]),
    ]
    rows += [
        (5, shared_text[200:400]),
        (6, f"({shared_text[::-1][:200]})"),
        (7, shared_text[::-1][:200]),
    ]
    modified_df = remove_repeated_bytes(make_documents_df(spark, rows, 1)).where(
        "n_removed > 0"
    )
    assert_rows_exactly_equal(
        modified_df.select("doc_id", "spans"), [(6, [(1, 201)]), (7, [(0, 200)])]
    )


def test_passage_removal_respects_utf8_character_boundaries(spark):
    passage = generate_text("passage", 60)
    # The two-byte characters on either side differ only in the byte farthest from the passage.
    rows = [(1, f"left é{passage}ä right"), (2, f"up ©{passage}ö down"), (3, passage)]
    clean_rows = [(4, None), (5, ""), (6, "clean")]
    assert_rows_exactly_equal(
        remove_repeated_passages(make_documents_df(spark, rows + clean_rows)),
        [(1, "left  right"), (2, "up  down"), *clean_rows],
    )


def test_repeated_words_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected_rows = [
        (*row[:3], brute_force.sha256(row[4]))
        for row in brute_force.repeated_words(sample_rows)
    ]
    assert_rows_exactly_equal(
        reports.repeated_words_report(spark, sample_dir), expected_rows
    )


def test_repeated_bytes_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected_rows = [
        (*row[:3], len(row[3]), brute_force.sha256(row[4]))
        for row in brute_force.repeated_bytes(sample_rows)
    ]
    assert_rows_exactly_equal(
        reports.repeated_bytes_report(spark, sample_dir), expected_rows
    )
