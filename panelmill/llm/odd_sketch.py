"""MinHash signatures, their LSH bands, and the odd sketches built from them.

Each MinHash sample flips one bit of a bitmap. Matching samples cancel out in the XOR of two bitmaps, so its population
count depends only on those that differ. The estimate is therefore most precise at high similarity (Mitzenmacher, Pagh
and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from panelmill.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    hash_integers,
    parent_indices,
    slices_by_size,
    concat_ranges,
    sliding_hashes,
)
from panelmill.llm.texts import LOWER_CASE, Words, factorize, unflatten

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024
# Probability that a pair exactly at the threshold shares no band. It falls steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 5e-6
# How many standard deviations a pair's estimate may fall below the threshold and still be verified on full sets.
MARGIN = 5
SHINGLES_PER_BATCH = 2**16

_PERMUTATIONS = (hash_integers(np.arange(NUM_PERMUTATIONS)) >> 32).astype(np.uint32) | 1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between odd sketches stored along the last axis."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def estimated_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    correlation = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(correlation), 0)


def _sliding_keys(numbers: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Return a collision-free key for each window of ``width`` words. Each input number encodes ``span`` words."""
    bits = int(numbers.max(initial=1)).bit_length()
    extra_span = min(width, 63 // bits * span) - span
    keys = numbers[extra_span:].astype(np.int64)
    for offset in range(0, extra_span, span):
        keys = keys << bits | numbers[offset : offset + len(keys)]
    return (
        keys
        if span + extra_span == width
        else _sliding_keys(pd.factorize(keys)[0], width, span + extra_span)
    )


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: texts match if their word shingle sets have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle counts as one shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 10 and 100 percent"
            )

    @property
    def band_rows(self) -> int:
        """The most rows per band, from 1 to 10, that give a pair at the threshold at least a 25% collision chance."""
        return max(
            rows
            for rows in range(1, 11)
            if rows == 1 or (self.percent / 100) ** rows >= 0.25
        )

    @property
    def band_count(self) -> int:
        """The minimum number of bands needed to stay within `FALSE_NEGATIVE_RATE`."""
        band_miss_rate = max(
            1 - (self.percent / 100) ** self.band_rows, FALSE_NEGATIVE_RATE
        )
        return math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_rate))

    @property
    def least_estimate(self) -> float:
        """The lowest plausible estimate for a pair at the threshold, allowing for sampling error and bit collisions."""
        threshold = self.percent / 100
        flips = 2 * NUM_PERMUTATIONS * (1 - threshold)
        decay = math.exp(-4 * flips / SKETCH_BITS)
        flip_variance = max(SKETCH_BITS * (1 / decay - 1) / 4 - flips, 0)
        return threshold - MARGIN * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS
            + flip_variance / (2 * NUM_PERMUTATIONS) ** 2
        )

    def _distinct(
        self, words: Words, values: np.ndarray, shingle_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``shingle_fn`` to the word values and return each text's sorted distinct shingles and their count."""
        counts = words.window_counts(self.shingle_words)
        padding = (self.shingle_words - words.counts).clip(0)
        padded = np.insert(values, np.repeat(words.bounds[1:], padding), 0)
        shingles = shingle_fn(padded, self.shingle_words)[
            concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], counts)
        ]
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        doc_indices = parent_indices(counts)
        is_first = run_start_mask(doc_indices, shingles)
        return shingles[is_first], np.bincount(
            doc_indices[is_first], minlength=len(counts)
        )

    def shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and the count per text."""
        hashes, sizes = self._distinct(words, words.hashes(), sliding_hashes)
        return hash_integers(hashes), sizes

    def sketch(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a row of band keys and a row of odd-sketch bytes for each set of hashes."""
        values = (hashes >> 32).astype(np.uint32) | 1
        offsets = sizes_to_offsets(sizes[sizes > 0])
        minhashes = np.empty((NUM_PERMUTATIONS, len(offsets) - 1), np.uint32)
        for chunk in slices_by_size(np.diff(offsets), SHINGLES_PER_BATCH):
            chunk_values = values[offsets[chunk.start] : offsets[chunk.stop]]
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(chunk_values)
            for samples, multiplier in zip(minhashes, _PERMUTATIONS):
                np.minimum.reduceat(
                    np.multiply(chunk_values, multiplier, out=permuted),
                    starts,
                    out=samples[chunk],
                )

        samples = np.zeros((len(sizes), NUM_PERMUTATIONS), np.int64)
        samples[sizes > 0] = hash_integers(
            minhashes.T + (np.arange(NUM_PERMUTATIONS) << 32)
        ).view(np.int64)
        banded = samples[:, : self.band_count * self.band_rows].reshape(
            len(sizes), self.band_count, self.band_rows
        )
        bit_indices = (
            samples % SKETCH_BITS + SKETCH_BITS * np.arange(len(sizes))[:, None]
        )
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(sizes) * SKETCH_BITS) & 1
        )
        return banded.sum(axis=2), np.packbits(
            parity.reshape(len(sizes), SKETCH_BITS), axis=1
        )

    def full_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted, collision-free integer keys, comparable within this call."""
        words = Words.of(texts, LOWER_CASE)
        keys, sizes = self._distinct(
            words, factorize(unflatten(*words.normal_form())) + 1, _sliding_keys
        )
        return np.split(keys, sizes_to_offsets(sizes)[1:-1])

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets from `full_sets` meet the Jaccard threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap) > 0
