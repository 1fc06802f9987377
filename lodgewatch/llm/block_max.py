"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Indexed vectors are numbered and partitioned into blocks. Each term stores its postings and its maximum weight per
block, which gives a query an upper bound on a block's scores before scanning it (Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
"""

from typing import NamedTuple

import numpy as np

from lodgewatch.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 64
# Round scores before comparing them, so floating-point summation order cannot affect ties.
DECIMALS = 9


class SparseRows(NamedTuple):
    """CSR vectors with positive weights. Row i is the slice `offsets[i]:offsets[i + 1]` of `terms` and `weights`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of the vector at `index`."""
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[span], self.weights[span]


class BlockMaxIndex(NamedTuple):
    """Postings sorted by (term, block), with the start offset and maximum weight of each (term, block) run.

    Only non-empty runs are stored, keyed by an integer with the term in the high 32 bits and the block in the low 32.
    """

    runs: np.ndarray
    block_max: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, term_count: int) -> "BlockMaxIndex":
        """Build the index, clustering vectors by their highest-weighted term to keep the block bounds tight."""
        row_indices = offsets_to_parent_indices(vectors.offsets)
        row_count = len(vectors.offsets) - 1
        top_terms = np.full(row_count, term_count)
        weight_order = np.argsort(vectors.weights, kind="stable")
        top_terms[row_indices[weight_order]] = vectors.terms[weight_order]
        rows = np.argsort(top_terms, kind="stable")

        block, slot = np.divmod(np.argsort(rows)[row_indices], BLOCK_SIZE)
        run_keys, run_indices = np.unique(
            (vectors.terms.astype(np.int64) << 32) | block, return_inverse=True
        )
        block_max = np.zeros(len(run_keys))
        np.maximum.at(block_max, run_indices, vectors.weights)
        posting_order = np.argsort(run_indices, kind="stable")
        starts = sizes_to_offsets(np.bincount(run_indices)).astype(np.int32)
        slots = slot[posting_order].astype(np.uint8)
        return cls(
            run_keys, block_max, starts, slots, vectors.weights[posting_order], rows
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows and scores by positive inner product, descending, with ties broken by lowest row.

        Blocks are scanned by descending upper bound, doubling the batch size until none can reach the k-th best score.
        """
        terms = terms.astype(np.int64)
        start, stop = np.searchsorted(self.runs, [terms << 32, (terms + 1) << 32])
        runs = concat_ranges(start, stop - start)
        bounds = np.bincount(
            self.runs[runs].astype(np.int32),
            np.repeat(weights, stop - start) * self.block_max[runs],
        )
        candidates = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(candidates):
            new_rows, new_scores = self._read_blocks(
                terms, weights, candidates[:batch_size]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                candidates = candidates[
                    bounds[candidates] >= scores[-1] - 10.0**-DECIMALS
                ]
        return rows, scores

    def _read_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_keys = ((terms[:, None] << 32) | blocks).ravel()
        start, stop = self.starts[np.searchsorted(self.runs, [run_keys, run_keys + 1])]
        lengths = stop - start
        postings = concat_ranges(start, lengths)
        term, block = np.divmod(
            np.repeat(np.arange(len(run_keys)), lengths), len(blocks)
        )
        scores = np.bincount(
            block * BLOCK_SIZE + self.slots[postings],
            weights[term] * self.weights[postings],
        )
        block, slot = np.divmod(hit_indices := np.flatnonzero(scores), BLOCK_SIZE)
        return self.rows[blocks[block] * BLOCK_SIZE + slot], scores[hit_indices].round(
            DECIMALS
        )
