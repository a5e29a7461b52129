"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index (Ding and Suel, 2011)."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from airtally.llm.arrays import expand_ranges, lengths_to_offsets, run_start_mask

_MAX_BLOCKS_PER_STEP = 16
# Queries are processed in chunks that access about this many block entries and upper bounds.
_MAX_CELLS_PER_CHUNK = 100_000


class SparseVectors(NamedTuple):
    """The positive entries of ``count`` sparse vectors in COO format, sorted by row and then by term."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def between(self, start: int, stop: int) -> Self:
        """Return the vectors in rows ``[start, stop)``, reindexed from 0."""
        span = slice(*np.searchsorted(self.rows, [start, stop]))
        return self._make(
            [
                stop - start,
                self.rows[span] - start,
                self.terms[span],
                self.weights[span],
            ]
        )


class BlockMaxIndex(NamedTuple):
    """Posting lists split at the same block boundaries for all terms, with each term's maximum weight per block.

    An entry holds one term's postings within one block. A query's weights times its terms' maxima give an upper bound
    on its dot product with any example in a block, so blocks whose bound is below the current k-th best are skipped.
    """

    members: np.ndarray
    term_entries: np.ndarray
    entry_blocks: np.ndarray
    entry_maxima: np.ndarray
    entry_postings: np.ndarray
    seats: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, examples: SparseVectors, term_count: int, block_size: int = 64) -> Self:
        """Build the index. Examples with the same top-weighted term share blocks, which tightens the bounds."""
        by_weight = np.lexsort((-examples.weights, examples.rows))
        top_indices = by_weight[run_start_mask(examples.rows[by_weight])]
        row_order = examples.rows[
            top_indices[
                np.lexsort(
                    (-examples.weights[top_indices], examples.terms[top_indices])
                )
            ]
        ]
        positions = np.zeros(examples.count, np.int64)
        positions[row_order] = np.arange(len(row_order))
        members = np.pad(
            row_order, (0, -len(row_order) % block_size), constant_values=-1
        ).reshape(-1, block_size)

        order = np.lexsort((positions[examples.rows], examples.terms))
        blocks, slots = np.divmod(positions[examples.rows[order]], block_size)
        terms = examples.terms[order]
        weights = examples.weights[order]
        entry_starts = np.flatnonzero(run_start_mask(terms, blocks))
        term_entries = lengths_to_offsets(
            np.bincount(terms[entry_starts], minlength=term_count)
        )
        maxima = np.maximum.reduceat(weights, entry_starts)
        posting_offsets = np.append(entry_starts, len(weights))
        return cls(
            members,
            term_entries,
            blocks[entry_starts],
            maxima,
            posting_offsets,
            slots.astype(np.int16),
            weights,
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and dot-product scores of each query's top ``k`` examples, best first.

        Ties go to the lower id. If fewer examples share a term with the query, the row is padded with id -1, score 0.
        """
        top_ids = np.full((queries.count, k), -1)
        top_scores = np.zeros((queries.count, k))
        entry_counts = np.bincount(
            queries.rows, np.diff(self.term_entries)[queries.terms], queries.count
        )
        chunks = (
            lengths_to_offsets(entry_counts.astype(np.int64) + sum(self.members.shape))[
                :-1
            ]
            // _MAX_CELLS_PER_CHUNK
        )
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(chunks)), queries.count]
        ):
            self._search(
                queries.between(start, stop),
                top_ids[start:stop],
                top_scores[start:stop],
            )
        return top_ids, top_scores

    def _search(
        self, queries: SparseVectors, top_ids: np.ndarray, top_scores: np.ndarray
    ) -> None:
        """Update the top-k arrays in place, scoring each query's blocks a few at a time by descending upper bound."""
        block_count, block_size = self.members.shape
        entry_counts = np.diff(self.term_entries)[queries.terms]
        entries = expand_ranges(self.term_entries[queries.terms], entry_counts)
        rows = np.repeat(queries.rows, entry_counts)
        query_weights = np.repeat(queries.weights, entry_counts)
        cells = rows * block_count + self.entry_blocks[entries]
        bounds = np.bincount(
            cells,
            query_weights * self.entry_maxima[entries],
            queries.count * block_count,
        )
        bounds = bounds.reshape(queries.count, block_count)
        by_bound = np.argsort(-bounds, axis=1)
        block_ranks = np.argsort(by_bound, axis=1).ravel()[cells]
        entry_bounds = bounds.ravel()[cells]

        scanned, step = 0, 1
        while len(
            pending := np.flatnonzero(
                (block_ranks >= scanned) & (entry_bounds >= top_scores[rows, -1])
            )
        ):
            step = min(2 * step, _MAX_BLOCKS_PER_STEP, block_count - scanned)
            pending = pending[block_ranks[pending] < scanned + step]
            active, local_rows = np.unique(rows[pending], return_inverse=True)
            starts = self.entry_postings[entries[pending]]
            sizes = self.entry_postings[entries[pending] + 1] - starts
            postings = expand_ranges(starts, sizes)
            slots = (
                np.repeat(
                    (local_rows * step + block_ranks[pending] - scanned) * block_size,
                    sizes,
                )
                + self.seats[postings]
            )
            term_scores = (
                np.repeat(query_weights[pending], sizes) * self.weights[postings]
            )
            scores = np.bincount(
                slots, term_scores, len(active) * step * block_size
            ).reshape(len(active), -1)
            ids = self.members[by_bound[active, scanned : scanned + step]].reshape(
                scores.shape
            )

            ids = np.hstack([top_ids[active], np.where(scores > 0, ids, -1)])
            scores = np.hstack([top_scores[active], scores])
            top_k = np.lexsort((ids, -scores))[:, : top_ids.shape[1]]
            top_ids[active], top_scores[active] = np.take_along_axis(
                ids, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
            scanned += step
