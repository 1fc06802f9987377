"""Compute exact pairwise intersection sizes between two blocks of sets."""

from collections.abc import Sequence

import numpy as np

from lodgewatch.llm.batches import slice_by_size, concat_ranges
from lodgewatch.llm.words import distinct

# Elements that occur in more sets than this are counted by matrix multiplication; the rest are counted pairwise.
RARE_ELEMENT_THRESHOLD = 16
MAX_PAIRS_PER_BATCH = 1 << 20
MAX_COLUMNS_PER_BATCH = 2048


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a matrix whose (i, j) entry is the size of the intersection of `left[i]` and `right[j]`."""
    left_elements, left_set_ids = _build_postings(left)
    right_elements, right_set_ids = (
        (left_elements, left_set_ids) if right is left else _build_postings(right)
    )
    match_starts = np.searchsorted(right_elements, left_elements)
    match_counts = (
        np.searchsorted(right_elements, left_elements, "right") - match_starts
    )
    frequent_elements = distinct(left_elements[match_counts > RARE_ELEMENT_THRESHOLD])
    match_counts[match_counts > RARE_ELEMENT_THRESHOLD] = 0

    sizes = np.zeros((len(left), len(right)), np.int64)
    for batch_slice in slice_by_size(match_counts, MAX_PAIRS_PER_BATCH):
        flat_indices = (
            np.repeat(left_set_ids[batch_slice] * len(right), match_counts[batch_slice])
            + right_set_ids[
                concat_ranges(match_starts[batch_slice], match_counts[batch_slice])
            ]
        )
        sizes += np.bincount(flat_indices, minlength=sizes.size).reshape(sizes.shape)
    for start in range(0, len(frequent_elements), MAX_COLUMNS_PER_BATCH):
        columns = frequent_elements[start : start + MAX_COLUMNS_PER_BATCH]
        left_incidence = _build_incidence_matrix(
            left_elements, left_set_ids, len(left), columns
        )
        sizes += (
            left_incidence
            @ _build_incidence_matrix(
                right_elements, right_set_ids, len(right), columns
            ).T
        ).astype(np.int64)
    return sizes


def _build_postings(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return all elements in ascending order, along with the index of each element's source set."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    return (
        elements[order],
        np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order],
    )


def _build_incidence_matrix(
    elements: np.ndarray, set_ids: np.ndarray, set_count: int, columns: np.ndarray
) -> np.ndarray:
    starts = np.searchsorted(elements, columns)
    counts = np.searchsorted(elements, columns, "right") - starts
    matrix = np.zeros((set_count, len(columns)), np.float32)
    matrix[
        set_ids[concat_ranges(starts, counts)],
        np.repeat(np.arange(len(columns)), counts),
    ] = 1
    return matrix
