"""Remove word sequences that also occur in an earlier document, using super-k-mer partitioning.

`panelmill.llm.minimisers` partitions runs of windows into buckets. Within each bucket the windows are expanded and
sorted, which gives exact counts and identifies the first document containing each window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelmill.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    merge_spans,
    parent_indices,
    concat_ranges,
    find_runs,
)
from panelmill.llm.minimisers import (
    TextUnits,
    WindowStrategy,
    batch_by_family,
    to_document_spans,
    with_repeated_spans,
)
from panelmill.llm.tasks import Columns, PassthroughColumns, extend_chunks
from panelmill.llm.texts import PRESERVE_CASE, SPANS_TYPE, Spans, Words, unflatten

# Bytes of run text to expand into windows and sort per batch.
SORT_BYTES = 2**20


class WordWindows(WindowStrategy):
    """Word-level windows. A window is a duplicate if it also occurs in a document with a smaller id."""

    def units(self, texts: pa.Array) -> TextUnits:
        words = Words.of(texts, PRESERVE_CASE)
        data, word_offsets = words.normal_form()
        return TextUnits(data, words.hashes(), words.bounds, word_offsets)

    def among_copies(
        self, runs: pa.RecordBatch, text_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort(
            (runs["start"], runs["text_hash"], runs["doc_id"], text_codes)
        )
        doc_ids, *location_keys = (
            runs[name].to_numpy()[order] for name in ("doc_id", "text_hash", "start")
        )
        group_starts, group_sizes = find_runs(run_start_mask(text_codes[order]))
        is_duplicate = doc_ids > np.repeat(doc_ids[group_starts], group_sizes)
        return (
            order[~is_duplicate & run_start_mask(text_codes[order], *location_keys)],
            order[is_duplicate],
        )

    def repeats(self, runs: pa.RecordBatch) -> Iterator[Columns]:
        for batch in batch_by_family(runs, SORT_BYTES):
            words = Words.of(batch["text"], PRESERVE_CASE)
            windows = words.windows(self.size)
            counts = words.window_counts(self.size)
            order = pc.sort_indices(windows).to_numpy()
            windows = windows.take(order)
            rows = parent_indices(counts)[order]
            group_starts, group_sizes = find_runs(
                np.append(True, pc.not_equal(windows[1:], windows[:-1]))
            )
            doc_ids = batch["doc_id"].to_numpy()[rows]
            is_duplicate = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, group_starts), group_sizes
            )
            starts = concat_ranges(np.zeros_like(counts), counts)[order[is_duplicate]]
            yield to_document_spans(
                batch, *merge_spans(rows[is_duplicate], starts, starts + self.size)
            )


def _remove_words(docs: pa.RecordBatch) -> Columns:
    words = Words.of(docs["text"], PRESERVE_CASE)
    spans = Spans.merging(docs["spans"])
    data, word_offsets = words.normal_form()
    keep_mask = spans.outside(words.bounds)
    lengths = np.diff(word_offsets)
    kept_text = unflatten(
        data[np.repeat(keep_mask, lengths)],
        sizes_to_offsets(keep_mask * lengths)[words.bounds],
    )
    return {
        "n_words": words.counts,
        "n_removed": spans.lengths(),
        "spans": spans.column(),
        "kept_text": pc.ascii_rtrim(kept_text.view(pa.large_string()), " "),
    }


def remove_repeated_words(df: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected in the original input, not in the
    text left after removal. Adds ``n_words``, ``n_removed``, ``spans`` (the removed word ranges, zero-based and
    end-exclusive) and ``kept_text`` (the remaining words joined by single spaces).

    Null or empty texts have no words, and nothing is removed from texts shorter than one window. Long texts are not
    truncated. Rows with the same id are not deduplicated against each other. Rows with a null id have no ordering, so
    they neither lose words nor cause removals from other rows. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(df, "doc_id", "text")
    strategy = WordWindows(
        window_words, gram=max(1, window_words // 3), family_bytes=SORT_BYTES
    )
    span_df = with_repeated_spans(
        passthrough.rows, strategy, eligible=passthrough.rows.dropna(subset="doc_id")
    )
    ddl = f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string"
    return passthrough.restore(
        extend_chunks(span_df, _remove_words, ddl),
        "n_words",
        "n_removed",
        "spans",
        "kept_text",
    )
