"""A blocked Bloom filter of phrases, used as a prefilter for a slower exact search.

The high bits of a phrase's hash select a 64-bit cell and the low bits select a few bits within it, so each lookup costs
one memory read (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_set, count, shiftrightunsigned

from panelmill.llm.arrays import concat_ranges, sliding_hashes
from panelmill.llm.tasks import Columns
from panelmill.llm.texts import Words

PREFILTER_ENTRY_SCHEMA = "width int, hash bigint, bits bigint"
BITS_PER_PHRASE = 6
CELLS_PER_PHRASE = 16
# The filter is broadcast, so cap it at 16 MB. Overfilling it adds false positives but never false negatives.
MOST_CELLS = 2**21


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for i in range(BITS_PER_PHRASE):
        masks |= 1 << (hashes >> 6 * i & 63)
    return masks


def build_prefilter_entries(words: Words, window_words: int) -> Columns:
    """Build one `PREFILTER_ENTRY_SCHEMA` row for each window in `Words.windows`."""
    counts = words.window_counts(window_words)
    word_hashes = words.hashes()
    starts = concat_ranges(words.bounds[:-1], counts)
    widths = np.repeat(np.minimum(words.counts, window_words), counts)
    hashes = np.empty(len(starts), np.uint64)
    for width in np.unique(widths).tolist():
        hashes[widths == width] = sliding_hashes(word_hashes, width)[
            starts[widths == width]
        ]
    return {
        "width": widths,
        "hash": hashes.view(np.int64),
        "bits": _bit_masks(hashes).view(np.int64),
    }


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter: its cells, the shift that maps a hash to a cell index, and the phrase lengths in words."""

    cells: np.ndarray
    shift: int
    widths: list[int]

    @classmethod
    def of(cls, entries_df: DataFrame) -> "Sieve":
        """Build the filter from a materialized DataFrame with the `PREFILTER_ENTRY_SCHEMA` columns."""
        n_phrases, widths = entries_df.agg(count("*"), collect_set("width")).first()
        index_bits = min(
            CELLS_PER_PHRASE * max(n_phrases, 1), MOST_CELLS - 1
        ).bit_length()
        cell_index = shiftrightunsigned("hash", 64 - index_bits).alias("cell")
        cell_masks = (
            entries_df.groupBy(cell_index).agg(bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(2**index_bits, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells.view(np.uint64), 64 - index_bits, widths)

    def passing(self, words: Words) -> np.ndarray:
        """Return the sorted indices of all words covered by a phrase match. May include false positives."""
        word_hashes = words.hashes()
        is_candidate = np.zeros(len(words.starts), bool)
        for width in self.widths:
            hashes = sliding_hashes(word_hashes, width)
            cells = self.cells[(hashes >> self.shift).view(np.int64)]
            starts = np.flatnonzero(cells)
            starts = starts[_bit_masks(hashes[starts]) & ~cells[starts] == 0]
            for offset in range(width):
                is_candidate[starts + offset] = True
        return np.flatnonzero(is_candidate)
