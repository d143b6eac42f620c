"""Vectorised byte, word and span operations on a chunk of texts. Null texts are treated as empty."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmill.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    hash_integers,
    parent_indices,
    concat_ranges,
)

SPACE = ord(" ")
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Copy views in batches, because Arrow uses on the order of a hundred bytes per view while copying.
VIEWS_PER_COPY = 2**12

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    target_letters = ascii_lowercase if lower_case else ascii_uppercase
    return bytes.maketrans(
        (separators + ascii_uppercase).encode(),
        (" " * len(separators) + target_letters).encode(),
    )


PRESERVE_CASE = _build_translation_table(whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(whitespace, lower_case=True)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    lower_case=True,
)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def unflatten(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` at ``bounds`` into a binary array without copying the values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[start:end]`` for each range as a binary array. Ranges may overlap."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    parts = [
        views.slice(offset, VIEWS_PER_COPY).flatten()
        for offset in range(0, len(views), VIEWS_PER_COPY)
    ]
    return unflatten(
        np.concatenate([data[:0], *parts]), sizes_to_offsets(ends - starts)
    )


def factorize(strings: pa.Array) -> np.ndarray:
    """Encode strings as zero-based integer codes, one code per distinct value."""
    return strings.dictionary_encode().indices.to_numpy()


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.Array:
    """Group ``values`` into ``row_count`` lists, one per row. Values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)), values
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Apply the translation table and split the texts on spaces. In ``data``, a space follows each text."""
        raw, text_starts = flatten(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        # Pad the buffer so that `hashes` can load eight bytes at any offset.
        data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        starts, ends = (
            np.flatnonzero(np.diff(data != SPACE, prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def normal_form(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by exactly one space, and the word offsets into those bytes."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of `windows` in each text."""
        return np.maximum(self.counts - width + 1, self.counts > 0)

    def windows(self, width: int) -> pa.Array:
        """Return all sliding windows of ``width`` words in normal form. A shorter, non-empty text yields one window."""
        data, offsets = self.normal_form()
        counts = self.window_counts(width)
        starts = concat_ranges(self.bounds[:-1], counts)
        return slice_bytes(
            data,
            offsets[starts],
            offsets[starts + np.repeat(np.minimum(self.counts, width), counts)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = hash_integers(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        parts = (
            blocks[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(hashes, word_ids, hash_integers(parts ^ hash_integers(offsets)))
        return hashes


class Spans(NamedTuple):
    """Sorted, disjoint, half-open ``[start, end)`` spans over the texts in a chunk."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_count: int

    @classmethod
    def merging(cls, column: pa.Array) -> "Spans":
        """Merge each row's list of spans into maximal disjoint spans."""
        spans = column.flatten()
        rows = parent_indices(column.value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            spans.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
        )
        return cls(*merge_spans(rows, starts, ends), len(column))

    def column(self) -> pa.Array:
        """Return an Arrow array with one list of spans per text."""
        return to_list_array(
            self.rows,
            pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"]),
            self.row_count,
        )

    def lengths(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.rows, self.ends - self.starts, self.row_count).astype(
            np.int64
        )

    def outside(self, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the elements not covered by any span, for texts delimited by ``bounds``."""
        span_offsets = (
            np.column_stack([self.starts, self.ends]) + bounds[self.rows, None]
        )
        segment_sizes = np.diff(span_offsets.ravel(), prepend=0, append=bounds[-1])
        return np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
