"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Posting lists are split into blocks that cover the same examples for all terms, and each block's maximum weight is
stored. These maxima give an upper bound on the score of any example in a block. A query scans blocks in descending
order of upper bound and stops when none can improve its top k (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011; Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024).
"""

from typing import NamedTuple

import numpy as np

from panelmill.llm.arrays import (
    run_start_mask,
    lookup_sorted,
    parent_indices,
    slices_by_size,
    concat_ranges,
    find_runs,
)

# Approximate number of array elements held in memory per batch of queries.
CELLS_PER_BATCH = 2**20
ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Sparse vectors with positive weights in coordinate (COO) format, sorted by row, then by term."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    row_count: int

    def where(self, selector: np.ndarray) -> "Vectors":
        """Select entries by boolean mask or index array."""
        return Vectors(
            self.rows[selector],
            self.terms[selector],
            self.weights[selector],
            self.row_count,
        )

    def normalised(self) -> "Vectors":
        """Scale the vectors to unit L2 norm, so that dot products are cosine similarities."""
        norms = np.sqrt(np.bincount(self.rows, self.weights**2, self.row_count))
        return self._replace(weights=self.weights / norms[self.rows])


class Neighbours(NamedTuple):
    """Top-k examples per query, by descending score, then by index. Unfilled slots have example -1 and score 0."""

    examples: np.ndarray
    scores: np.ndarray
    blocks_read: int


class BlockMaxIndex:
    """An inverted index of example vectors."""

    def __init__(self, examples: Vectors, block_size: int = 64):
        # Cluster examples into blocks by their highest-weighted term to keep the upper bounds tight.
        weight_order = np.lexsort((-examples.weights, examples.rows))
        top_entries = weight_order[run_start_mask(examples.rows[weight_order])]
        sorted_rows = examples.rows[
            top_entries[np.argsort(examples.terms[top_entries], kind="stable")]
        ]
        positions = np.zeros(examples.row_count, np.int64)
        positions[sorted_rows] = np.arange(len(sorted_rows))
        self._examples = np.append(
            sorted_rows, np.full(-len(sorted_rows) % block_size, -1)
        ).reshape(-1, block_size)

        self._terms, term_indices = np.unique(examples.terms, return_inverse=True)
        blocks, slots = np.divmod(positions[examples.rows], block_size)
        self._maxima = np.zeros((len(self._terms), len(self._examples)))
        np.maximum.at(self._maxima, (term_indices, blocks), examples.weights)
        term_block_ids = term_indices * len(self._examples) + blocks
        order = np.argsort(term_block_ids, kind="stable")
        self._slots = slots[order].astype(np.int32)
        self._weights = examples.weights[order]
        self._bounds = np.searchsorted(
            term_block_ids[order], np.arange(self._maxima.size + 1)
        )

    def _block_scores(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every example in that query's block."""
        block_count, block_size = self._examples.shape
        term_block_ids = queries.terms * block_count + blocks[queries.rows]
        sizes = self._bounds[term_block_ids + 1] - self._bounds[term_block_ids]
        postings = concat_ranges(self._bounds[term_block_ids], sizes)
        score_indices = (
            np.repeat(queries.rows * block_size, sizes) + self._slots[postings]
        )
        products = np.repeat(queries.weights, sizes) * self._weights[postings]
        return np.bincount(score_indices, products, len(blocks) * block_size).reshape(
            -1, block_size
        )

    def _search_step(self, queries: Vectors, k: int) -> Neighbours:
        starts, sizes = find_runs(run_start_mask(queries.rows))
        upper_bounds = np.add.reduceat(
            self._maxima[queries.terms] * queries.weights[:, None], starts
        )
        examples = np.full((len(starts), k), -1)
        scores = np.zeros((len(starts), k))
        active, blocks_read = np.arange(len(starts)), 0
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            active = active[
                upper_bounds[active, blocks[active]] * (1 + ROUNDING_TOLERANCE)
                > scores[active, -1]
            ]
            if not len(active):
                break
            active_queries = queries.where(
                concat_ranges(starts[active], sizes[active])
            )._replace(rows=parent_indices(sizes[active]))
            candidates = np.hstack([examples[active], self._examples[blocks[active]]])
            candidate_scores = np.hstack(
                [scores[active], self._block_scores(active_queries, blocks[active])]
            )
            top_k = np.lexsort((candidates, -candidate_scores))[:, :k]
            examples[active], scores[active] = np.take_along_axis(
                candidates, top_k, 1
            ), np.take_along_axis(candidate_scores, top_k, 1)
            blocks_read += len(active)
        return Neighbours(examples, scores, blocks_read)

    def search(self, queries: Vectors, k: int) -> Neighbours:
        """Return the ``k`` examples with the highest positive dot product for each query."""
        term_indices = lookup_sorted(self._terms, queries.terms)
        queries = queries._replace(terms=term_indices).where(term_indices >= 0)
        examples = np.full((queries.row_count, k), -1)
        scores = np.zeros((queries.row_count, k))
        (starts, sizes), blocks_read = find_runs(run_start_mask(queries.rows)), 0
        for batch in slices_by_size(sizes * sum(self._examples.shape), CELLS_PER_BATCH):
            rows = queries.rows[starts[batch]]
            result = self._search_step(
                queries.where(concat_ranges(starts[batch], sizes[batch])), k
            )
            examples[rows], scores[rows], blocks_read = (
                result.examples,
                result.scores,
                blocks_read + result.blocks_read,
            )
        return Neighbours(examples, scores, blocks_read)
