"""Find and remove repeated byte strings across a corpus using suffix arrays (exact substring deduplication).

The corpus is split into overlapping segments, partitioned so that identical windows of `min_length` bytes are
co-located (see `segments`). Each task builds an enhanced suffix array over its distinct segments and extracts the
maximal repeats, each with all its occurrences in the corpus (see `suffix_array`). Hashes are used only for routing;
matches are determined by comparing bytes.

These repeats are maximal within their segments, which are shorter than twice `min_length`. That is sufficient for
removal. For reporting, they are extended to the full passages that contain them (see `passages`).
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    binary_array,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    split_text_batches,
    rebatch_by_key,
)
from lodgewatch.llm.passages import extend_seeds_to_passages
from lodgewatch.llm.segments import find_candidate_segments
from lodgewatch.llm.stages import checkpoint_table, compute_and_checkpoint
from lodgewatch.llm.suffix_array import (
    build_enhanced_suffix_array,
    find_maximal_repeat_groups,
)
from lodgewatch.operators.combine import union_all

MIN_LENGTH = 50
# Skew threshold. An anchor with more segments than this has its duplicates pre-aggregated before repartitioning. One
# with more distinct segments than this is split into windows that are partitioned individually.
SEGMENTS_PER_ANCHOR = 1000

_MAX_DOC_ID = 2**63 - 1
_REPEAT_OCCURRENCES_SCHEMA = (
    "bucket bigint, piece_key bigint, piece_first_doc bigint, whole boolean, offset int, length int, "
    "first_doc bigint, occurrences bigint"
)
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least `min_length` UTF-8 bytes in `docs` (doc_id, text).

    A repeat group is described by `repeat` (its bytes), its number of `occurrences` and its `first_doc_id`; each
    occurrence by `doc_id` and the byte offset `start`. No group can be extended in either direction without losing an
    occurrence, and every repeated string of `min_length` bytes is contained in a group with exactly the same
    occurrences.

    A long repeat may be omitted if each of its substrings of `min_length` bytes is more frequent than the repeat itself.
    Otherwise n near-duplicates, each edited at a different position, would produce on the order of n^2 groups. Repeats
    within a single text and across duplicate rows are included. See `remove_repeats` for nulls and other edge cases.
    """
    texts = _texts(docs)
    pieces = _build_bucketed_pieces(
        union_all(find_candidate_segments(texts, min_length)),
        min_length,
        segments_per_anchor,
    )
    occurrences = pieces.join(
        checkpoint_table(_find_repeat_occurrences(pieces, min_length), "repeats"),
        ["bucket", "piece_key"],
    )
    seeds = occurrences.select(
        F.xxhash64(F.substring("piece", F.col("offset") + 1, F.col("length"))).alias(
            "seed"
        ),
        "row",
        (F.col("start") + F.col("offset")).alias("start"),
        "length",
        "occurrences",
        F.nullif("first_doc", F.lit(_MAX_DOC_ID)).alias("first_doc_id"),
        "doc_id",
    )
    return extend_seeds_to_passages(seeds, texts).selectExpr(
        "passage AS repeat",
        "occurrences",
        "first_doc_id",
        "doc_id",
        "bigint(start) AS start",
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller doc_id.

    Matching uses the original input, not the deduplicated text. For each row of `docs` (doc_id, text), the result has
    its doc_id, `n_bytes`, the remaining bytes in `kept` and the maximal `removed` byte ranges. `kept` may be invalid
    UTF-8 if a range boundary falls inside a character.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Other columns are ignored, and an empty input produces an empty result.
    """
    texts = _texts(docs)
    spark = docs.sparkSession

    def find_all_spans() -> DataFrame:
        segment_parts = find_candidate_segments(texts, min_length)
        steps = (
            partial(_find_duplicate_spans, segments, min_length, segments_per_anchor)
            for segments in segment_parts
        )
        return union_all(
            compute_and_checkpoint(spark, step, "part-spans") for step in steps
        )

    spans_by_text = compute_and_checkpoint(spark, find_all_spans, "spans").groupBy(
        "standing", "row"
    )
    spans = spans_by_text.agg(F.flatten(F.collect_list("spans")).alias("spans"))
    texts_with_spans = texts.join(spans.hint("merge"), ["standing", "row"], "left")
    return texts_with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def _find_duplicate_spans(
    segments: DataFrame, min_length: int, segments_per_anchor: int
) -> DataFrame:
    """Return, for each text, the `spans` within `segments` that also occur in an earlier document.

    Each span packs its start (high 32 bits) and length (low 32 bits) into one integer.
    """
    pieces = _build_bucketed_pieces(segments, min_length, segments_per_anchor)
    # Later copies of a piece are removed whole, so a partial match matters only if it first occurs before the piece does.
    relevant_repeats = _find_repeat_occurrences(pieces, min_length).filter(
        "whole OR first_doc < piece_first_doc"
    )
    relevant_repeats = checkpoint_table(
        relevant_repeats.select("bucket", "piece_key", "offset", "length", "first_doc"),
        "repeats",
    )

    duplicates = pieces.join(relevant_repeats, ["bucket", "piece_key"]).filter(
        "standing > first_doc"
    )
    packed_span = F.shiftleft(
        (F.col("start") + F.col("offset")).cast("bigint"), 32
    ) + F.col("length")
    return duplicates.groupBy("standing", "row").agg(
        F.sort_array(F.collect_set(packed_span)).alias("spans")
    )


def _texts(docs: DataFrame) -> DataFrame:
    """Cast the texts to binary and add the `row` and `standing` keys.

    `row` is a hash that distinguishes different texts with the same id. `standing` is the sort key that determines
    which document is earlier: the doc_id, with nulls last.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return texts.withColumns(
        {
            "row": F.xxhash64("doc_id", "text"),
            "standing": F.coalesce("doc_id", F.lit(_MAX_DOC_ID)),
        }
    )


def _build_bucketed_pieces(
    segments: DataFrame, min_length: int, segments_per_anchor: int
) -> DataFrame:
    """Return one row per occurrence of each `piece`, with its `bucket`.

    A piece is a whole segment bucketed by its anchor, or a single window if the anchor has too many distinct segments.
    """
    segments = checkpoint_table(segments, "segments")
    anchor_counts = segments.groupBy("anchor").agg(
        F.count("*").alias("segments"),
        F.count_distinct(F.hash("segment")).alias("variants"),
    )
    skewed_anchors = checkpoint_table(
        anchor_counts.filter(F.col("segments") > segments_per_anchor).drop("segments"),
        "crowded-anchors",
    )

    should_split = F.col("variants") > segments_per_anchor
    max_shift = F.when(should_split, F.length("segment") - min_length).otherwise(0)
    windows = segments.join(skewed_anchors, "anchor", "left").withColumn(
        "shift", F.explode(F.sequence(F.lit(0), max_shift))
    )
    piece = F.when(
        should_split, F.substring("segment", F.col("shift") + 1, min_length)
    ).otherwise(F.col("segment"))
    return windows.withColumn("piece", piece).select(
        "doc_id",
        F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("standing"),
        "row",
        (F.col("start") + F.col("shift")).alias("start"),
        F.when(should_split, F.xxhash64("anchor", "piece"))
        .otherwise(F.col("anchor"))
        .alias("bucket"),
        F.xxhash64("piece").alias("piece_key"),
        F.isnotnull("variants").alias("crowded"),
        "piece",
    )


def _find_repeat_occurrences(pieces: DataFrame, min_length: int) -> DataFrame:
    """Locate the maximal repeats in each distinct piece. Only pieces with skewed anchors are shuffled twice."""

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        aggregations = F.min("first_doc").alias("first_doc"), F.sum("copies").alias(
            "copies"
        )
        return df.groupBy("bucket", "piece").agg(*aggregations)

    non_skewed, skewed = (
        pieces.filter(condition).selectExpr(
            "bucket", "piece", "standing AS first_doc", "1L AS copies"
        )
        for condition in ("NOT crowded", "crowded")
    )
    distinct_pieces = aggregate_duplicates(
        non_skewed.union(aggregate_duplicates(skewed)).repartition("bucket")
    ).sortWithinPartitions("bucket")
    scan = partial(_scan_buckets, min_length=min_length)
    return distinct_pieces.withColumn("piece_key", F.xxhash64("piece")).mapInArrow(
        scan, _REPEAT_OCCURRENCES_SCHEMA
    )


def _scan_buckets(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        bucket, first_doc, copies = (
            batch[name].to_numpy() for name in ("bucket", "first_doc", "copies")
        )
        data, offsets = flatten_to_bytes(batch["piece"])
        piece_sizes = np.diff(offsets)
        bucket_sizes = np.diff(run_offsets(bucket))
        # A piece in a single-piece bucket can only repeat as a whole, so index only its first suffix.
        suffix_counts = np.where(
            np.repeat(bucket_sizes, bucket_sizes) > 1, piece_sizes - min_length + 1, 1
        )
        groups = find_maximal_repeat_groups(
            build_enhanced_suffix_array(data, offsets, suffix_counts),
            copies,
            min_length,
        )

        group_indices = offsets_to_parent_indices(groups.bounds)
        piece_indices = groups.string
        yield pa.record_batch(
            {
                "bucket": bucket[piece_indices],
                "piece_key": batch["piece_key"].take(piece_indices),
                "piece_first_doc": first_doc[piece_indices],
                "whole": groups.length[group_indices] == piece_sizes[piece_indices],
                "offset": groups.offset.astype(np.int32),
                "length": groups.length[group_indices].astype(np.int32),
                "first_doc": np.minimum.reduceat(
                    first_doc[piece_indices], groups.bounds[:-1]
                )[group_indices],
                "occurrences": np.add.reduceat(
                    copies[piece_indices], groups.bounds[:-1]
                )[group_indices],
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        text_indices, starts, ends = _merge_spans(batch["spans"])
        bounds = np.concatenate(
            [
                [0],
                (np.column_stack([starts, ends]) + offsets[text_indices, None]).ravel(),
                [len(data)],
            ]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))

        span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        removed_spans = pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(ends)], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "kept": binary_array(
                    offsets - sizes_to_offsets(ends - starts)[span_offsets],
                    data[keep_mask],
                ),
                "removed": list_array(span_offsets, removed_spans),
            }
        )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their text indices, starts and ends in sorted order."""
    starts, lengths = np.divmod(spans.flatten().to_numpy(), 1 << 32)
    starts += np.repeat(
        np.arange(len(spans)) << 32, spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_run_start = starts > np.append(-1, ends)[:-1]
    text_indices, starts = np.divmod(starts[is_run_start], 1 << 32)
    return text_indices, starts, ends[np.roll(is_run_start, -1)] - (text_indices << 32)
