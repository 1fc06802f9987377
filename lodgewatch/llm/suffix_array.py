"""Find maximal repeats in a set of short byte strings using an enhanced suffix array.

The suffixes are sorted and their longest common prefix (LCP) array is scanned with a stack, which traverses the LCP
interval tree bottom-up. Each interval lists all occurrences of a right-maximal substring. If it is also left-diverse
(the preceding bytes differ), the substring is a maximal repeat (Abouelhoda, Kurtz and Ohlebusch, "Replacing
Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lodgewatch.llm.batches import sizes_to_offsets, concat_ranges


class EnhancedSuffixArray(NamedTuple):
    """The string index, offset, length and preceding byte (-1 if none) of each sorted suffix, plus the LCP array.

    `common[i]` is the LCP length of suffixes i and i - 1. The LCP array ends with a sentinel 0.
    """

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    before: np.ndarray
    common: np.ndarray


class RepeatGroups(NamedTuple):
    """The `length` and occurrences (`string`, `offset`) of each repeat. Group i spans `bounds[i]:bounds[i + 1]`."""

    length: np.ndarray
    bounds: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def build_enhanced_suffix_array(
    data: np.ndarray, offsets: np.ndarray, suffix_counts: np.ndarray
) -> EnhancedSuffixArray:
    """Build the array from the first `suffix_counts[i]` suffixes of each string i. Suffixes end at string boundaries."""
    string_indices = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    starts = concat_ranges(offsets[:-1], suffix_counts)
    lengths = offsets[string_indices + 1] - starts
    width = int(lengths.max())

    keys = sliding_window_view(np.pad(data, (0, width + 4)), width + 4)[starts]
    keys *= np.tri(width + 1, width + 4, -1, np.uint8)[lengths]
    # End each sort key with the suffix length to distinguish padding from real zero bytes.
    keys[:, width:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width + 4}").ravel(), kind="stable")
    keys = keys[order]
    string_indices = string_indices[order]
    starts = starts[order]
    lengths = lengths[order]

    is_mismatch = keys[1:] != keys[:-1]
    is_mismatch[:, width] = True
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    suffix_offsets = starts - offsets[string_indices]
    preceding_bytes = np.where(
        suffix_offsets > 0, data[starts - 1].astype(np.int16), -1
    )
    return EnhancedSuffixArray(
        string_indices, suffix_offsets, lengths, preceding_bytes, np.pad(lcp, 1)
    )


def find_maximal_repeat_groups(
    suffixes: EnhancedSuffixArray, copy_counts: np.ndarray, min_length: int
) -> RepeatGroups:
    """Return all maximal repeats of at least `min_length` bytes, where string i occurs `copy_counts[i]` times."""
    lcp = np.where(suffixes.common >= min_length, suffixes.common, 0)
    left_changes = sizes_to_offsets(
        (suffixes.before[1:] != suffixes.before[:-1]) | (suffixes.before[1:] < 0)
    )

    # Skip subtrees whose suffixes all have the same preceding byte, since none of their intervals is left-diverse.
    first, last = np.flatnonzero(np.diff(lcp > 0)).reshape(-1, 2).T
    is_left_diverse = left_changes[last] > left_changes[first]
    ranks_to_scan = concat_ranges(
        first[is_left_diverse] + 1, (last - first + 1)[is_left_diverse]
    )
    interval_lcp, first, last = np.fromiter(
        _iter_lcp_intervals(ranks_to_scan.tolist(), lcp[ranks_to_scan].tolist()),
        (np.int64, 3),
    ).T
    is_left_diverse = left_changes[last] > left_changes[first]

    # A duplicated string is itself a repeat. It is a leaf of the tree unless it is a prefix of another suffix.
    is_duplicate_string = (suffixes.offset == 0) & (copy_counts[suffixes.string] > 1)
    leaves = np.flatnonzero(
        is_duplicate_string & (suffixes.length > np.maximum(lcp[:-1], lcp[1:]))
    )

    first, last = (
        np.concatenate([bound[is_left_diverse], leaves]) for bound in (first, last)
    )
    members = concat_ranges(first, last - first + 1)
    lengths = np.concatenate([interval_lcp[is_left_diverse], suffixes.length[leaves]])
    return RepeatGroups(
        lengths,
        sizes_to_offsets(last - first + 1),
        suffixes.string[members],
        suffixes.offset[members],
    )


def _iter_lcp_intervals(
    ranks: list[int], common: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, first rank, last rank) for each LCP interval in post-order."""
    stack = [(0, 0)]
    for rank, lcp in zip(ranks, common):
        first = rank - 1
        while lcp < stack[-1][0]:
            length, first = stack.pop()
            yield length, first, rank - 1
        if lcp > stack[-1][0]:
            stack.append((lcp, first))
