"""Tokenize batches of texts into 64-bit hashes of words and word shingles.

A word is a sequence of letters, digits and combining marks in any script, compared in lowercase.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lodgewatch.llm.batches import sizes_to_offsets, concat_ranges
from lodgewatch.llm.hashing import GOLDEN_RATIO_64, mix64

BLOCK_CHARS = 1 << 17

# Combining marks all lie in the first two planes of Unicode, apart from invisible variation selectors.
_MARKS_END = 0x20000


class Hashes(NamedTuple):
    """Concatenated hashes of multiple texts. The hashes of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def split(self) -> list[np.ndarray]:
        """Return one hash array per text."""
        return [
            self.values[start:stop]
            for start, stop in zip(self.offsets[:-1], self.offsets[1:])
        ]


def build_case_fold_table(digits: bool = True) -> np.ndarray:
    """Build a code point lookup table that maps word characters to lowercase and all others to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    mark_candidates = np.flatnonzero(~is_word_char[:_MARKS_END]).tolist()
    is_word_char[
        [code for code in mark_candidates if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    uppercase_codes = np.flatnonzero(np.strings.istitle(characters))
    codes[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes.tolist()
    ]
    return codes * is_word_char


def fold_case(text: str, table: np.ndarray) -> np.ndarray:
    """Map each character through a lookup table from `build_case_fold_table`."""
    return table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))


def iter_case_folded_blocks(
    text: str, table: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Split a `joined` text at word boundaries, yielding each block's start offset and case-folded code points."""
    start, pending = 0, []
    for position in range(0, len(text), BLOCK_CHARS):
        codes = fold_case(text[position : position + BLOCK_CHARS], table)
        if codes.all():
            pending.append(codes)
        else:
            end = len(codes) - int(codes[::-1].argmin())
            yield start, np.concatenate([*pending, codes[:end]])
            start, pending = position + end, [codes[end:]]


def joined(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Concatenate the texts with a space after each, and return the result with their offsets."""
    return " ".join([*texts, ""]), sizes_to_offsets([len(text) + 1 for text in texts])


class WordHasher:
    """Computes polynomial hashes of words from their code points. Create one per task and reuse it across batches."""

    def __init__(self):
        self._table = build_case_fold_table()
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def words(self, texts: Sequence[str]) -> Hashes:
        """Return the word hashes of each text, in order."""
        return self.words_and_stems(texts, ())[0]

    def words_and_stems(
        self, texts: Sequence[str], stem_lengths: Sequence[int]
    ) -> list[Hashes]:
        """Return the word hashes, then for each stem length the prefix hashes of words longer than that length."""
        text, offsets = joined(texts)
        buffers = [
            ([np.empty(0, np.uint64)], [np.empty(0, np.int64)])
            for _ in (0, *stem_lengths)
        ]
        for block_start, codes in iter_case_folded_blocks(text, self._table):
            starts, ends = (
                np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            sums = self._running_sums(codes)
            for length, (hashes, positions) in zip((0, *stem_lengths), buffers):
                begin = starts[ends - starts > length]
                polynomials = (
                    sums[begin + length if length else ends] - sums[begin]
                ) * self._inverse_powers[begin]
                hashes.append(mix64(polynomials + np.uint64(length << 32)))
                positions.append(begin + block_start)
        return [
            Hashes(
                np.concatenate(hashes), np.searchsorted(np.concatenate(pos), offsets)
            )
            for hashes, pos in buffers
        ]

    def _running_sums(self, codes: np.ndarray) -> np.ndarray:
        if len(codes) > len(self._powers):
            size = max(len(codes), 2 * BLOCK_CHARS)
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=sums[1:])
        return sums


def shingles(words: Hashes, width: int) -> Hashes:
    """Hash each text's `width`-word shingles, in order. A shorter text yields one shingle, or none if it has no words."""
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    num_windows = max(len(padded) - width + 1, 0)
    window_hashes = padded[:num_windows].copy()
    for position in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[position : position + num_windows]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    return Hashes(
        mix64(window_hashes[concat_ranges(starts, shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
