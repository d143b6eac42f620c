"""Remove long byte sequences that occur more than once, using suffix arrays.

A corpus-wide suffix array would not fit on one machine, and would mostly order unrelated suffixes. Instead,
`panelmill.llm.minimisers` partitions the corpus into small families so that equal strings are always co-located, and
resolves runs that are exact duplicates. Each family then gets its own suffix array, in which equal strings are adjacent
(Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022). Sorting dominates the cost, so runs
whose window hashes are all unique are filtered out first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from panelmill.llm.arrays import (
    MIX_1,
    sizes_to_offsets,
    run_start_mask,
    merge_spans,
    parent_indices,
    concat_ranges,
    sliding_hashes,
)
from panelmill.llm.minimisers import (
    TextUnits,
    WindowStrategy,
    batch_by_family,
    to_document_spans,
    with_repeated_spans,
)
from panelmill.llm.suffix_array import suffix_arrays
from panelmill.llm.tasks import Columns, PassthroughColumns, extend_chunks
from panelmill.llm.texts import SPANS_TYPE, Spans, flatten, unflatten

# Bytes to suffix-sort per batch, and the maximum bytes per family, which determines the number of sort steps.
SORT_BYTES = 2**19
FAMILY_BYTES = 2**12
PAIRS_PER_COMPARISON = 2**14
HASHED_BYTES = 2**16


class ByteWindows(WindowStrategy):
    """Byte-level windows. A window is a duplicate if the same bytes occur at any other position."""

    def units(self, texts: pa.Array) -> TextUnits:
        data, bounds = flatten(texts)
        return TextUnits(data, data, bounds)

    def among_copies(
        self, runs: pa.RecordBatch, text_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        return first_indices, np.flatnonzero(counts[text_codes] > 1)

    def repeats(self, runs: pa.RecordBatch) -> Iterator[Columns]:
        candidates = [
            self._suspects(batch) for batch in batch_by_family(runs, HASHED_BYTES)
        ]
        for batch in batch_by_family(
            pa.concat_batches([runs[:0], *candidates]), SORT_BYTES
        ):
            data, bounds = flatten(batch["text"])
            suffixes = suffix_arrays(
                data,
                bounds[np.append(run_start_mask(batch["family"].to_numpy()), True)],
            )
            run_ids = parent_indices(np.diff(bounds))
            duplicates = self._like_a_neighbour(
                data, suffixes[suffixes + self.size <= bounds[run_ids[suffixes] + 1]]
            )
            starts = duplicates - bounds[run_ids[duplicates]]
            yield to_document_spans(
                batch, *merge_spans(run_ids[duplicates], starts, starts + self.size)
            )

    def _suspects(self, runs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the candidate runs, those with a window hash that occurs more than once, in input order."""
        data, bounds = flatten(runs["text"])
        counts = np.diff(bounds) - self.size + 1
        index_bits = len(runs).bit_length()
        hashes = (
            sliding_hashes(data.astype(np.uint64), self.size)[
                concat_ranges(bounds[:-1], counts)
            ]
            * MIX_1
        )
        keys = np.sort(
            hashes.view(np.int64) >> index_bits << index_bits | parent_indices(counts)
        )
        is_first = run_start_mask(keys >> index_bits)
        is_unique = is_first & np.append(is_first[1:], True)
        return runs.filter(
            np.bincount(keys[~is_unique] & 2**index_bits - 1, minlength=len(runs)) > 0
        )

    def _like_a_neighbour(self, data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return, in text order, the suffixes that start with the same window as an adjacent suffix in sort order."""
        windows = sliding_window_view(data, self.size)
        is_duplicate = np.zeros(len(data), bool)
        for batch_start in range(0, len(suffixes), PAIRS_PER_COMPARISON):
            positions = suffixes[batch_start : batch_start + PAIRS_PER_COMPARISON + 1]
            prefixes = windows[positions]
            is_match = (prefixes[1:] == prefixes[:-1]).all(axis=1)
            is_duplicate[positions[1:][is_match]] = is_duplicate[
                positions[:-1][is_match]
            ] = True
        return np.flatnonzero(is_duplicate)


def _with_repeated_byte_spans(df: DataFrame, min_bytes: int) -> DataFrame:
    return with_repeated_spans(
        df,
        ByteWindows(min_bytes, gram=max(1, min_bytes // 6), family_bytes=FAMILY_BYTES),
    )


def _remove_spans(spans: Spans, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return unflatten(
        data[spans.outside(bounds)], bounds - sizes_to_offsets(spans.lengths())
    )


def _remove_bytes(docs: pa.RecordBatch) -> Columns:
    (data, bounds), spans = flatten(docs["text"]), Spans.merging(docs["spans"])
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": spans.lengths(),
        "spans": spans.column(),
        "kept_bytes": _remove_spans(spans, data, bounds),
    }


def remove_repeated_bytes(df: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every sequence of ``min_bytes`` UTF-8 bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries and are detected in the original input, not in the text left after removal. Adds ``n_bytes``,
    ``n_removed``, ``spans`` (the maximal removed ranges, zero-based and end-exclusive) and ``kept_bytes``, which may
    contain partial UTF-8 characters.

    Null texts are treated as empty, and long texts are not truncated. Ids do not affect matching: rows with null or
    duplicate ids are compared like any others, so duplicate rows match each other. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(df, "doc_id", "text")
    ddl = f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept_bytes binary"
    deduped_df = extend_chunks(
        _with_repeated_byte_spans(passthrough.rows, min_bytes), _remove_bytes, ddl
    )
    return passthrough.restore(
        deduped_df, "n_bytes", "n_removed", "spans", "kept_bytes"
    )


def _remove_characters(docs: pa.RecordBatch) -> Columns:
    (data, bounds), (rows, starts, ends, _) = flatten(docs["text"]), Spans.merging(
        docs["spans"]
    )
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[bounds] = False
    for _ in range(3):
        starts = starts - is_continuation[bounds[rows] + starts]
        ends = ends + is_continuation[bounds[rows] + ends]
    spans = Spans(*merge_spans(rows, starts, ends), len(docs))
    kept_text = _remove_spans(spans, data, bounds).view(pa.large_string())
    return {
        "remaining": kept_text.take(
            pa.array(np.arange(len(docs)), mask=spans.lengths() == 0)
        )
    }


def remove_repeated_passages(
    df: DataFrame, min_bytes: int = 200, length_col: str = "n_chars"
) -> DataFrame:
    """Remove from ``text`` every character that overlaps a span found by `remove_repeated_bytes`.

    Documents whose entire text is removed are dropped. Documents with no removals are unchanged, even if their text is
    null or empty. For the rest, the character count in ``length_col`` is recomputed if that column exists.
    """
    passthrough = PassthroughColumns(df, "doc_id", "text", length_col)
    deduped_df = extend_chunks(
        _with_repeated_byte_spans(passthrough.rows, min_bytes),
        _remove_characters,
        "remaining string",
    )
    result_df = deduped_df.where(~col("remaining").eqNullSafe(""))
    if length_col in df.columns:
        result_df = result_df.withColumn(
            length_col,
            coalesce(
                length("remaining").cast(df.schema[length_col].dataType), length_col
            ),
        )
    return passthrough.restore(
        result_df.withColumn("text", coalesce("remaining", "text"))
    )
