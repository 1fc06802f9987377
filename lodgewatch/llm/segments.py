"""Split a corpus into short segments that can be partitioned so that identical byte windows land in the same task.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Identical windows have identical
anchors (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). Consecutive windows
usually share an anchor, and each such run forms a segment. Every window belongs to exactly one segment.

A window's core is its anchor extended towards the side with more room, so identical windows also have identical cores.
A segment has one or two cores, and cannot contain a repeat if they are unique in the corpus. Core hashes are therefore
shuffled first as a prefilter, and only candidate segments are extracted from the texts. Anchors are too short for this
filter: the larger the corpus, the more of them recur by chance.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    binary_array,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    run_offsets,
    split_text_batches,
)
from lodgewatch.llm.hashing import GOLDEN_RATIO_64, mix64, high_32_bits
from lodgewatch.llm.stages import checkpoint_table, compute_and_checkpoint, task_count
from lodgewatch.operators.ranking import drop_duplicates_by_key

# Bytes of text whose core hashes are compared in one task. There is roughly one hash per ten bytes.
BUCKET_BYTES = 16 << 20
PACKET_SLICE_BYTES = 4 << 20

# Cap each part's segment bytes at this fraction of the corpus size, with a floor so that each part justifies a job.
PART_SHARE = 0.6
MIN_PART_BYTES = 256 << 20

_PACKETS_SCHEMA = (
    "bucket bigint, slice bigint, directory binary, cores binary, places binary"
)
_BLOCK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
_KNOWN_DUPLICATE = 0


def anchor_length(window: int) -> int:
    """Return the anchor length in bytes. Longer anchors match less often by chance; shorter ones give fewer segments."""
    return max(1, 2 * window // 5)


def find_candidate_segments(texts: DataFrame, window: int) -> list[DataFrame]:
    """Return the segments of `texts` (doc_id, row, text as bytes) that may contain a repeated window.

    The output columns are doc_id, row, start, anchor and segment. Segments overlap, so their total size can be several
    times that of the input. They are returned as lazily evaluated DataFrames with disjoint anchors, for the caller to
    process one at a time.
    """
    if not 1 <= window < _BLOCK_BYTES:
        raise ValueError(f"The window must have 1 to {_BLOCK_BYTES - 1} bytes.")
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    buckets = max(task_count(texts.sparkSession), -(-total_bytes // BUCKET_BYTES))
    candidates_df = compute_and_checkpoint(
        texts.sparkSession,
        partial(_with_candidate_positions, texts, window, buckets),
        "marked-texts",
    )
    segment_bytes = (
        2 * window * candidates_df.agg(F.zeroifnull(F.sum(F.size("places")))).first()[0]
    )
    num_parts = max(
        1, math.ceil(segment_bytes / max(PART_SHARE * total_bytes, MIN_PART_BYTES))
    )

    positions_df = candidates_df.withColumn("place", F.explode("places"))
    start = _extract_bits("place", 32, 31)
    num_windows = _extract_bits("place", 16, 16)
    anchor_offset = _extract_bits("place", 0, 16)
    segments_df = positions_df.select(
        "doc_id",
        "row",
        start.alias("start"),
        F.xxhash64(
            F.substring("text", start + anchor_offset + 1, anchor_length(window))
        ).alias("anchor"),
        F.substring("text", start + 1, num_windows + (window - 1)).alias("segment"),
    )
    return [
        segments_df.filter(
            f"pmod(anchor, {num_parts}) = {part} AND length(segment) >= {window}"
        )
        for part in range(num_parts)
    ]


def _with_candidate_positions(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return the texts that have candidate segments, with the packed segment positions in a `places` column."""
    packets_df = texts.select("row", "text").mapInArrow(
        partial(_build_packets, window=window, buckets=buckets), _PACKETS_SCHEMA
    )
    duplicates_df = packets_df.groupBy("bucket").applyInArrow(
        lambda group: _keep_duplicate_cores(group, window),
        "slice bigint, directory binary, places binary",
    )
    positions_df = duplicates_df.groupBy("slice").applyInArrow(
        lambda group: _group_positions_by_text(group, window),
        "row bigint, places array<bigint>",
    )
    return texts.join(
        drop_duplicates_by_key(checkpoint_table(positions_df, "places"), "row").hint(
            "merge"
        ),
        "row",
    )


def _extract_bits(column: str, start_bit: int, count: int) -> Column:
    return F.shiftright(column, start_bit).bitwiseAND((1 << count) - 1).cast("int")


def _position_dtype(window: int) -> np.dtype:
    """Return a compact structured dtype for a segment's start within its slice, window count and anchor offset."""
    compact_dtype = np.min_scalar_type(window)
    return np.dtype(
        [
            ("start", np.uint32),
            ("windows", compact_dtype),
            ("anchor_offset", compact_dtype),
        ]
    )


def _build_packets(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per slice and bucket, containing its core hashes and their segment positions.

    Only two occurrences of a core per slice go to its hash bucket. The rest are marked as known duplicates and spread
    across all buckets, to avoid skew when a passage appears in every document. The first packet of a slice also
    carries its `directory`: the `row` of each text, followed by each text's start offset.
    """
    for batch in split_text_batches(batches, PACKET_SLICE_BYTES):
        data, offsets = flatten_to_bytes(batch["text"])
        starts, stops, anchors = _find_segments(data, offsets, window)
        if not len(starts):
            continue
        hashes, segment_indices = _hash_cores(data, starts, stops, anchors, window)
        bucket_ids = high_32_bits(hashes) % buckets
        cores = hashes.astype(np.uint32)
        hash_order = np.argsort(hashes)
        extra_duplicates = hash_order[2:][
            hashes[hash_order[2:]] == hashes[hash_order[:-2]]
        ]
        bucket_ids[extra_duplicates], cores[extra_duplicates] = (
            extra_duplicates % buckets,
            _KNOWN_DUPLICATE,
        )

        bucket_order = (
            np.sort((bucket_ids.astype(np.int64) << 32) | np.arange(len(bucket_ids)))
            & 0xFFFFFFFF
        )
        runs = run_offsets(bucket_ids[bucket_order])
        positions = np.rec.fromarrays(
            [starts, stops - starts, anchors - starts], _position_dtype(window)
        )
        directory = np.concatenate([batch["row"].to_numpy(), offsets[:-1]])
        slice_id = (
            mix64(
                directory.view(np.uint64)
                + np.arange(len(directory), dtype=np.uint64) * GOLDEN_RATIO_64
            )
            .view(np.int64)
            .sum()
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_order[runs[:-1]]].astype(np.int64),
                "slice": np.full(len(runs) - 1, slice_id),
                "directory": pa.array([directory.tobytes()] + [None] * (len(runs) - 2)),
                "cores": binary_array(runs * cores.itemsize, cores[bucket_order]),
                "places": binary_array(
                    runs * positions.itemsize,
                    positions.take(segment_indices[bucket_order]).view(np.uint8),
                ),
            }
        )


def _keep_duplicate_cores(packets: pa.Table, window: int) -> pa.Table:
    """Filter a bucket's packets down to the positions whose core hash occurs more than once."""
    (cores, offsets), (positions, _) = (
        flatten_to_bytes(packets[name].combine_chunks()) for name in ("cores", "places")
    )
    cores = cores.view(np.uint32)
    positions = positions.view(_position_dtype(window))
    order = np.argsort(cores)
    adjacent_matches = np.flatnonzero(cores[order[1:]] == cores[order[:-1]])
    is_duplicate = cores == _KNOWN_DUPLICATE
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    offsets = (
        sizes_to_offsets(is_duplicate)[offsets // cores.itemsize] * positions.itemsize
    )
    duplicate_positions = binary_array(
        offsets, positions.compress(is_duplicate).view(np.uint8)
    )
    return packets.select(["slice", "directory"]).append_column(
        "places", duplicate_positions
    )


def _group_positions_by_text(packets: pa.Table, window: int) -> pa.Table:
    """Group a slice's distinct segments by text, packing each start, window count and anchor offset into an int64."""
    row_ids, offsets = np.frombuffer(
        packets["directory"].drop_null()[0].as_py(), np.int64
    ).reshape(2, -1)
    positions = flatten_to_bytes(packets["places"].combine_chunks())[0].view(
        _position_dtype(window)
    )
    starts, window_counts, anchor_offsets = (
        positions[name].astype(np.int64) for name in positions.dtype.names
    )
    packed = np.sort((starts << 32) | (window_counts << 16) | anchor_offsets)
    packed = packed[run_offsets(packed)[:-1]]
    text_indices = np.searchsorted(offsets, packed >> 32, "right") - 1
    runs = run_offsets(text_indices)
    return pa.table(
        {
            "row": row_ids[text_indices[runs[:-1]]],
            "places": list_array(runs, packed - (offsets[text_indices] << 32)),
        }
    )


def _hash_cores(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each core's hash and segment index. Anchors extend left if the window has room, otherwise right."""
    margin = (window - anchor_length(window)) // 2
    length = anchor_length(window) + margin
    left_extended = np.flatnonzero(anchors - starts >= margin)
    right_extended = np.flatnonzero(anchors - (stops - 1) < margin)
    core_starts = np.concatenate(
        [anchors[left_extended] - margin, anchors[right_extended]]
    )
    uint64_words = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)
    hashes = np.zeros(len(core_starts), np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes = mix64(
            hashes
            ^ (uint64_words[core_starts + offset] << np.uint64(8 * max(8 - length, 0)))
        )
    return hashes, np.concatenate([left_extended, right_extended])


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start window, stop window (exclusive) and anchor, as positions in `data`."""
    num_windows = max(len(data) - window + 1, 0)
    block_runs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for block_start in range(0, num_windows, _BLOCK_BYTES):
        starts, anchors = _anchor_runs(
            data[block_start : block_start + _BLOCK_BYTES + window - 1], window
        )
        block_runs.append((starts + block_start, anchors + block_start))
    starts, anchors = map(np.concatenate, zip(*block_runs))
    run_starts = run_offsets(anchors)[:-1]
    starts = starts[run_starts]
    anchors = anchors[run_starts]

    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    stops = np.minimum(
        np.append(starts, num_windows)[1:], offsets[text_indices + 1] - window + 1
    )
    starts = np.maximum(starts, offsets[text_indices])
    is_nonempty = stops > starts
    return starts[is_nonempty], stops[is_nonempty], anchors[is_nonempty]


def _anchor_runs(block: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window and the anchor position of each run of windows that share an anchor."""
    length = anchor_length(window)
    uint64_words = np.ndarray(
        len(block), "<u8", np.pad(block, (0, 7)), strides=1
    ) << np.uint64(8 * max(8 - length, 0))
    hashes = np.zeros(len(block) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes ^= uint64_words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64

    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span, num_candidates = 1, window - length + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    starts = run_offsets(minimizers)[:-1]
    return starts, (minimizers[starts] & _POSITION_MASK).astype(np.int64)
