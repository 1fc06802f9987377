"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains it.
Items are therefore partitioned by size, and documents are scanned in windows sized to match each partition. With known
set sizes, the containment threshold translates to a MinHash collision probability, which determines how many hash
functions each partition needs to reach the target recall (based on Zhu et al., "LSH Ensemble: Internet-Scale Domain
Search", 2016). Each candidate is then verified against the exact shingles of the whole document.

Item shingles and MinHash keys are computed on the executors. An index within the size limit is broadcast and requires
one scan of the documents. A larger index is joined to the document window keys, which takes two scans at any size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    slice_by_size,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    decode_strings,
    split_text_batches,
)
from lodgewatch.llm.hashing import (
    HashSet,
    bands_for_recall,
    minhash_multipliers,
    high_32_bits,
)
from lodgewatch.llm.stages import checkpoint_table
from lodgewatch.llm.words import Hashes, WordHasher, distinct, shingles

MIN_WINDOW_SIZE = 32
# Estimated size of an item's signature in the index, excluding the eight bytes per shingle.
SIGNATURE_BYTES = 1000
MAX_VALUES_PER_BATCH = 1 << 20

_MATCHES_SCHEMA = "doc_id bigint, version bigint, item_id bigint, containment double"
_ITEM_SHINGLES_SCHEMA = (
    "item_id bigint, width bigint, window bigint, shingles array<bigint>"
)
_WINDOW_KEYS_SCHEMA = (
    "doc_id bigint, version bigint, width bigint, window bigint, key bigint"
)

# Maps each index partition's (shingle width, window size) to its number of hash functions.
_HashCounts = dict[tuple[int, int], int]


class ContainmentSettings(NamedTuple):
    """Search settings, including the fraction of an item's shingles a document must contain and the target recall.

    `shard_bytes` is the maximum index size to broadcast.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    shard_bytes: int = 64 << 20


class _IndexPartition(NamedTuple):
    """Items with the same shingle width and size class, indexed by their MinHash values."""

    width: int
    window: int
    hash_count: int
    keys: HashSet
    key_items: np.ndarray
    item_ids: pa.Array
    item_shingles: Hashes


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each document-item pair that meets the containment threshold.

    Containment is the fraction of the item's shingles found in the document. `docs` has doc_id and text, and `items`
    has item_id and text; other columns are ignored. There are no false positives, and a match at the threshold is found
    with probability `recall`, regardless of document length or where the shingles occur. An item shorter than one
    shingle must occur as a phrase. Null texts and texts without words never match, duplicate rows count once, null ids
    are preserved, and empty input produces no matches.
    """
    return (
        _find_matches(docs, items, settings)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return doc_id, a `contaminated` flag, the match count `n_items` and the max `containment` per row of `docs`."""
    matches = _find_matches(docs, items, settings).groupBy(
        F.struct("doc_id", "version").alias("key")
    )
    matches = matches.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("containment").alias("containment"),
    )
    return (
        _with_join_key(docs)
        .join(checkpoint_table(matches, "contaminated"), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            "n_items",
            "containment",
        )
        .fillna(0, ["n_items", "containment"])
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_benchmark_matches`, preserving all columns."""
    contaminated_keys = (
        _find_matches(docs, items, settings)
        .select(F.struct("doc_id", "version").alias("key"))
        .distinct()
    )
    return (
        _with_join_key(docs)
        .join(checkpoint_table(contaminated_keys, "contaminated"), "key", "left_anti")
        .select("row.*")
    )


def _with_join_key(docs: DataFrame) -> DataFrame:
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def _find_matches(
    docs: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    spark = docs.sparkSession
    texts = _with_join_key(docs).select("key.*", "row.text")
    items = (
        items.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    shingled = items.mapInArrow(
        partial(_shingle_items, full_width=settings.width), _ITEM_SHINGLES_SCHEMA
    )
    shingled = checkpoint_table(
        shingled.withColumn("item", F.monotonically_increasing_id()), "benchmark"
    )

    n_shingles = F.size("shingles").cast("bigint")
    partition_stats = (
        shingled.groupBy("width", "window")
        .agg(F.min(n_shingles), F.sum(8 * n_shingles + SIGNATURE_BYTES))
        .collect()
    )
    hash_counts = {
        (width, window): _required_hash_count(min_shingles, window, settings)
        for width, window, min_shingles, _ in partition_stats
    }
    compute_signatures = partial(_compute_item_signatures, hash_counts=hash_counts)
    item_signatures = shingled.mapInArrow(
        compute_signatures, f"{_ITEM_SHINGLES_SCHEMA}, item bigint, keys array<bigint>"
    )
    if sum(index_bytes for *_, index_bytes in partition_stats) > settings.shard_bytes:
        return _find_matches_by_join(
            texts,
            checkpoint_table(item_signatures, "benchmark-keys"),
            hash_counts,
            settings,
        )

    index = spark.sparkContext.broadcast(
        cloudpickle.dumps(
            list(_build_index_partitions(item_signatures.toArrow(), hash_counts))
        )
    )
    matches = checkpoint_table(
        texts.mapInArrow(
            partial(_search_index, index=index, threshold=settings.threshold),
            _MATCHES_SCHEMA,
        ),
        "hits",
    )
    index.destroy()
    return matches


def _shingle_items(
    batches: Iterable[pa.RecordBatch], full_width: int
) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in split_text_batches(batches):
        words = hasher.words(decode_strings(batch["text"]))
        widths = np.minimum(np.diff(words.offsets), full_width)
        for width in distinct(widths[widths > 0]).tolist():
            item_shingles, item_indices = shingles(
                words, width
            ).split(), np.flatnonzero(widths == width)
            shingle_sets = [distinct(item_shingles[item]) for item in item_indices]
            windows = [
                max(MIN_WINDOW_SIZE, 2 << (len(shingle_set) - 1).bit_length())
                for shingle_set in shingle_sets
            ]
            shingle_lists = list_array(
                sizes_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )
            ids = batch["item_id"].take(item_indices)
            yield pa.record_batch(
                {
                    "item_id": ids,
                    "width": widths[item_indices],
                    "window": windows,
                    "shingles": shingle_lists,
                }
            )


def _required_hash_count(
    min_shingles: int, window: int, settings: ContainmentSettings
) -> int:
    """Return the number of hash functions needed to reach the target recall.

    A shared shingle has the minimum hash in both the item and its window with probability >= 1 / (item size + window).
    """
    return bands_for_recall(
        math.ceil(settings.threshold * min_shingles) / (min_shingles + window),
        1,
        settings.recall,
    )


def _compute_item_signatures(
    batches: Iterable[pa.RecordBatch], hash_counts: _HashCounts
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (width, window), hash_count in hash_counts.items():
            if len(items := _filter_partition_items(batch, width, window)):
                item_shingles = _lists_to_hashes(items["shingles"])
                keys = np.column_stack(
                    list(
                        _minhash_keys(
                            item_shingles.values, item_shingles.offsets[:-1], hash_count
                        )
                    )
                )
                yield items.append_column(
                    "keys",
                    list_array(hash_count * np.arange(len(keys) + 1), keys.ravel()),
                )


def _filter_partition_items(
    items: pa.RecordBatch | pa.Table, width: int, window: int
) -> pa.RecordBatch | pa.Table:
    return items.filter(
        pa.array(
            (items["width"].to_numpy() == width)
            & (items["window"].to_numpy() == window)
        )
    )


def _lists_to_hashes(lists: pa.Array) -> Hashes:
    return Hashes(
        lists.flatten().to_numpy().view(np.uint64),
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def _build_index_partitions(
    item_signatures: pa.Table, hash_counts: _HashCounts
) -> Iterator[_IndexPartition]:
    for (width, window), hash_count in hash_counts.items():
        items = _filter_partition_items(item_signatures, width, window)
        ids, shingle_sets, signatures = (
            items[name].combine_chunks() for name in ("item_id", "shingles", "keys")
        )
        keys = signatures.flatten().to_numpy()
        order = np.argsort(keys)
        key_items = (order // hash_count).astype(np.int32)
        yield _IndexPartition(
            width,
            window,
            hash_count,
            HashSet.of(keys[order]),
            key_items,
            ids,
            _lists_to_hashes(shingle_sets),
        )


def _find_matches_by_join(
    texts: DataFrame,
    item_signatures: DataFrame,
    hash_counts: _HashCounts,
    settings: ContainmentSettings,
) -> DataFrame:
    """Find candidates by joining on MinHash keys, then verify them.

    Texts are not duplicated per candidate: each is shuffled to its verification task once, ahead of its candidates.
    """
    item_keys = item_signatures.select(
        "item", "width", "window", F.explode("keys").alias("key")
    )
    key_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_key_bitmap(item_keys, settings.shard_bytes)
    )
    window_keys = texts.mapInArrow(
        partial(_compute_window_keys, hash_counts=hash_counts, present=key_bitmap),
        _WINDOW_KEYS_SCHEMA,
    )
    pairs = window_keys.join(
        item_keys.hint("merge"), ["width", "window", "key"]
    ).select("doc_id", "version", "item")
    pairs = checkpoint_table(pairs.distinct(), "candidates")
    key_bitmap.destroy()

    candidate_items = pairs.join(item_signatures.hint("merge"), "item").select(
        "doc_id", "version", "item_id", "width", "shingles"
    )
    rows = texts.join(pairs.hint("merge"), "version", "left_semi").unionByName(
        candidate_items, allowMissingColumns=True
    )
    rows = rows.repartition("doc_id", "version").sortWithinPartitions(
        "doc_id", "version", F.asc_nulls_first("width")
    )
    return checkpoint_table(
        rows.mapInArrow(
            partial(_verify_candidates, threshold=settings.threshold), _MATCHES_SCHEMA
        ),
        "hits",
    )


def _build_key_bitmap(item_keys: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap of the item keys, used to filter out most non-matching window keys before the shuffle."""
    bitmap = np.zeros(1 + max_bytes // 32, np.int64)
    slots = item_keys.select((F.col("key") % (64 * len(bitmap))).alias("slot"))
    bits = slots.selectExpr(
        "slot DIV 64 AS word", "shiftleft(1L, int(slot % 64)) AS bit"
    )
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _compute_window_keys(
    batches: Iterable[pa.RecordBatch], hash_counts: _HashCounts, present: Broadcast
) -> Iterator[pa.RecordBatch]:
    hasher, bitmap = WordHasher(), present.value
    for batch in split_text_batches(batches):
        words = hasher.words(decode_strings(batch["text"]))
        shingles_by_width = {
            width: shingles(words, width)
            for width in {width for width, _ in hash_counts}
        }
        for (width, window), hash_count in hash_counts.items():
            rows, starts = _windows(shingles_by_width[width], window)
            for keys in _minhash_keys(
                shingles_by_width[width].values, starts, hash_count
            ):
                word_index, bit_index = np.divmod(keys % (64 * len(bitmap)), 64)
                if len(
                    candidates := np.flatnonzero((bitmap[word_index] >> bit_index) & 1)
                ):
                    doc_cols = {
                        name: batch[name].take(rows[candidates])
                        for name in ("doc_id", "version")
                    }
                    partition_cols = {
                        "width": np.full(len(candidates), width),
                        "window": np.full(len(candidates), window),
                    }
                    yield pa.record_batch(
                        doc_cols | partition_cols | {"key": keys[candidates]}
                    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield candidates that meet the threshold. Each document row must directly precede its candidate item rows."""
    hasher = WordHasher()
    words = None
    shingles_by_width = {}
    for batch in split_text_batches(batches):
        containment = np.full(len(batch), np.nan)
        rows = zip(
            decode_strings(batch["text"]),
            batch["width"].to_pylist(),
            _lists_to_hashes(batch["shingles"]).split(),
        )
        for row, (text, width, item_shingles) in enumerate(rows):
            if width is None:
                words = hasher.words([text])
                shingles_by_width = {}
                continue
            if width not in shingles_by_width:
                shingles_by_width[width] = np.sort(shingles(words, width).values)
            containment[row] = _isin_sorted(
                shingles_by_width[width], item_shingles
            ).mean()
        if len(match_indices := np.flatnonzero(containment >= threshold)):
            matches = batch.select(["doc_id", "version", "item_id"]).take(match_indices)
            yield matches.append_column(
                "containment", pa.array(containment[match_indices])
            )


def _minhash_keys(
    hashes: np.ndarray, starts: np.ndarray, hash_count: int
) -> Iterator[np.ndarray]:
    """For each hash function, yield one key per shingle segment, packing the function index and the minimum hash."""
    values = high_32_bits(hashes)
    for hash_index, multiplier in enumerate(minhash_multipliers(hash_count)):
        yield np.minimum.reduceat(values * multiplier, starts).astype(np.int64) | (
            hash_index << 32
        )


def _search_index(
    batches: Iterable[pa.RecordBatch], index: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    partitions = cloudpickle.loads(index.value)
    for batch in split_text_batches(batches):
        words = hasher.words(decode_strings(batch["text"]))
        shingles_by_width = {
            width: shingles(words, width)
            for width in {partition.width for partition in partitions}
        }
        for partition in partitions:
            rows, item_indices = _candidates(
                shingles_by_width[partition.width], partition
            )
            containment = _compute_containment(
                shingles_by_width[partition.width],
                rows,
                partition.item_shingles,
                item_indices,
            )
            if (is_match := containment >= threshold).any():
                matches = batch.select(["doc_id", "version"]).take(rows[is_match])
                matches = matches.append_column(
                    "item_id", partition.item_ids.take(item_indices[is_match])
                )
                yield matches.append_column(
                    "containment", pa.array(containment[is_match])
                )


def _windows(doc_shingles: Hashes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document row index and starting shingle offset of each window."""
    windows_per_doc = -(-np.diff(doc_shingles.offsets) // window)
    rows = np.repeat(np.arange(len(windows_per_doc)), windows_per_doc)
    return rows, doc_shingles.offsets[rows] + window * concat_ranges(
        np.zeros_like(windows_per_doc), windows_per_doc
    )


def _candidates(
    doc_shingles: Hashes, partition: _IndexPartition
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (document, item) pairs where a window and the item share a MinHash value, sorted by document."""
    rows, starts = _windows(doc_shingles, partition.window)
    pairs = np.empty(0, np.int64)
    for keys in _minhash_keys(doc_shingles.values, starts, partition.hash_count):
        window_indices, key_starts, counts = partition.keys.find(keys)
        for chunk in slice_by_size(counts, MAX_VALUES_PER_BATCH):
            item_indices = partition.key_items[
                concat_ranges(key_starts[chunk], counts[chunk])
            ]
            pairs = distinct(
                np.concatenate(
                    [
                        pairs,
                        (np.repeat(rows[window_indices[chunk]], counts[chunk]) << 32)
                        | item_indices,
                    ]
                )
            )
    return np.divmod(pairs, 1 << 32)


def _compute_containment(
    doc_shingles: Hashes,
    rows: np.ndarray,
    item_shingles: Hashes,
    item_indices: np.ndarray,
) -> np.ndarray:
    """Return the fraction of item shingles found in the document for each pair. Expects pairs sorted by document."""
    containment = np.zeros(len(rows))
    group_offsets = run_offsets(rows)
    for start, stop in zip(group_offsets[:-1], group_offsets[1:]):
        doc_hashes = np.sort(
            doc_shingles.values[
                doc_shingles.offsets[rows[start]] : doc_shingles.offsets[
                    rows[start] + 1
                ]
            ]
        )
        item_starts = item_shingles.offsets[item_indices[start:stop]]
        sizes = item_shingles.offsets[item_indices[start:stop] + 1] - item_starts
        item_hashes = item_shingles.values[concat_ranges(item_starts, sizes)]
        containment[start:stop] = (
            np.add.reduceat(
                _isin_sorted(doc_hashes, item_hashes), sizes_to_offsets(sizes)[:-1]
            )
            / sizes
        )
    return containment


def _isin_sorted(sorted_hashes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, probes), mode="clip")
        == probes
    )
