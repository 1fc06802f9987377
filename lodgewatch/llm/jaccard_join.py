"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

1. Compute a MinHash signature per text and split it into bands. The target recall determines their number and size.
2. Deduplicate texts with identical words to one canonical document, so a million copies cost the same as one text.
3. Shuffle the band hashes to group canonical documents into buckets, and deduplicate buckets with identical members.
4. Split each bucket into blocks of bounded size. Each pair of blocks forms a tile, processed by one task. The task
   compares the full n-gram sets of pairs that first collide in that band, so every candidate is verified exactly once.

Candidate pairs are only materialized within a tile. When clustering, a tile emits one row per member, not per edge.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import (
    list_array,
    sizes_to_offsets,
    decode_strings,
    split_text_batches,
)
from lodgewatch.llm.hashing import (
    bands_for_recall,
    mix64,
    minhash_multipliers,
    high_32_bits,
)
from lodgewatch.llm.overlaps import intersection_sizes
from lodgewatch.llm.stages import checkpoint_table, task_count
from lodgewatch.llm.words import Hashes, WordHasher, distinct, shingles
from lodgewatch.operators.combine import join_lookup, materialize_lookup
from lodgewatch.operators.components import connected_components, find_component_roots
from lodgewatch.operators.ranking import first_per_group

ROWS_PER_BATCH = 10_000

_BUCKET_KEYS = ("band", "hash")
_TILE_KEYS = (*_BUCKET_KEYS, "low_block", "high_block")


class JaccardSettings(NamedTuple):
    """Similarity criteria, target recall at the threshold, and block size limits for the join."""

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    max_hashes: int = 160
    block_texts: int = 1000
    block_shingles: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return (band count, rows per band) for the longest, most selective bands that meet the target recall."""
        best = bands_for_recall(self.threshold, 1, self.recall), 1
        for rows_per_band in range(2, self.max_hashes + 1):
            band_count = bands_for_recall(self.threshold, rows_per_band, self.recall)
            if band_count * rows_per_band > self.max_hashes:
                break
            best = band_count, rows_per_band
        return best


class _TileMember(NamedTuple):
    tile: tuple[int, int, int, int]
    in_low_block: bool
    doc_id: int
    copies: int
    earlier_bands: list[int]
    shingles: np.ndarray


class _TileEdges(NamedTuple):
    """A tile's member IDs and copy counts, with edge endpoints stored as indices into those arrays."""

    ids: np.ndarray
    copies: np.ndarray
    a: np.ndarray
    b: np.ndarray
    similarity: np.ndarray


class JaccardJoin:
    """Find pairs in `docs` (doc_id, text) with a Jaccard similarity at or above the threshold.

    There are no false positives. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs are far less likely to be missed. Texts are never truncated. A text with fewer than n words is a single
    n-gram, and a text with no words matches only exact duplicates; null is treated as empty. Rows are deduplicated by
    ID, keeping the text with the lowest hash. Rows with a null ID and any extra columns are ignored. Empty input
    produces empty output.
    """

    def __init__(self, docs: DataFrame, settings: JaccardSettings = JaccardSettings()):
        self._settings = settings
        texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(
            subset="doc_id"
        )
        self._texts = texts.withColumn("version", F.xxhash64("text"))
        sketches = self._texts.mapInArrow(
            partial(_compute_minhash_sketches, settings=settings),
            "doc_id bigint, version bigint, digest binary, size bigint, bands array<bigint>",
        )
        self._sketches = checkpoint_table(
            first_per_group(sketches, ["doc_id"], ["version"]), "sketches"
        )
        canonical_docs = self._sketches.groupBy("digest").agg(
            F.min(F.struct("doc_id", "size", "bands")).alias("first"),
            F.count("*").alias("copies"),
        )
        self._originals = checkpoint_table(
            canonical_docs.select("digest", "first.*", "copies"), "originals"
        )

    def membership(self) -> DataFrame:
        """Map each doc_id to the lowest ID (`original_id`) and count (`copies`) of documents with identical words."""
        canonical_docs = self._originals.select(
            "digest", F.col("doc_id").alias("original_id"), "copies"
        )
        return self._sketches.join(canonical_docs, "digest").select(
            "doc_id", "original_id", "copies"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of canonical documents once (`left_id` < `right_id`) with its exact `similarity`."""
        return self._verified(
            self._all_tiles(),
            _pair_rows,
            "left_id bigint, right_id bigint, similarity double",
        )

    def classes(self) -> DataFrame:
        """Return each doc_id with its cluster's lowest ID (`class_id`) and its degree (`n_links`), counting copies."""
        linked_members = self._linked_members(self._all_tiles())
        degrees = linked_members.groupBy(F.col("a").alias("original_id")).agg(
            F.sum("links").alias("links")
        )
        members = self._with_class(
            connected_components(linked_members.select("a", "b"))
        )
        n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
        return join_lookup(members, degrees, ["original_id"], "left").select(
            "doc_id", "class_id", n_links
        )

    def class_ids(self) -> DataFrame:
        """Return cluster IDs without degrees, so the cost of a large near-duplicate cluster is linear in its size.

        Texts are first compared within their blocks. This merges most of a large cluster into one component, leaving
        only the remaining members of its buckets to be compared against every block.
        """
        own_block = _assign_block("blocks")
        intra_block_edges = self._linked_members(
            _assign_block_ranges(self._entries, own_block, own_block, own_block)
        ).select("a", "b")
        components = materialize_lookup(connected_components(intra_block_edges))
        assignments = checkpoint_table(self._tiles_across_classes(components), "seats")
        if not assignments.isEmpty():
            components = connected_components(
                self._linked_members(assignments).select("a", "b").union(components)
            )
        return self._with_class(components).select("doc_id", "class_id")

    @cached_property
    def _entries(self) -> DataFrame:
        """One row per canonical document and shared bucket, with its `weight` (fraction of a block) and block count."""
        size_fraction = F.col("size") / self._settings.block_shingles
        weight = F.least(
            F.greatest(size_fraction, F.lit(1 / self._settings.block_texts)), F.lit(1)
        )
        entries = self._originals.select(
            "doc_id", weight.alias("weight"), F.posexplode("bands").alias(*_BUCKET_KEYS)
        )
        buckets = entries.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("members"),
            F.min("doc_id").alias("first"),
            F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
            F.ceil(F.sum("weight")).alias("blocks"),
        )
        shared_buckets = first_per_group(
            buckets.filter("members > 1"), ["members", "first", "roster"], ["band"]
        )
        return checkpoint_table(
            join_lookup(
                entries, shared_buckets.select(*_BUCKET_KEYS, "blocks"), _BUCKET_KEYS
            ),
            "bucket-entries",
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Canonical documents that share a bucket, joined to their texts with at most one shuffle of the corpus."""
        candidate_ids = materialize_lookup(self._entries.select("doc_id").distinct())
        texts = first_per_group(
            self._texts.join(candidate_ids, "doc_id", "left_semi"),
            ["doc_id"],
            ["version"],
        )
        return checkpoint_table(
            texts.join(self._originals, "doc_id").select(
                "doc_id", "copies", "bands", "text"
            ),
            "candidates",
        )

    def _all_tiles(self) -> DataFrame:
        return _assign_block_ranges(
            self._entries, _assign_block("blocks"), F.lit(0), F.col("blocks") - 1
        )

    def _tiles_across_classes(self, components: DataFrame) -> DataFrame:
        """Reassign blocks in multi-block buckets to skip comparisons within each bucket's largest component."""
        entries = self._entries.filter("blocks > 1").join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        entries = entries.withColumn("component", F.coalesce("component", "doc_id"))
        component_weights = entries.groupBy(*_BUCKET_KEYS, "component").agg(
            F.sum("weight").alias("weight")
        )
        buckets = component_weights.groupBy(*_BUCKET_KEYS).agg(
            F.max_by("component", "weight").alias("largest"),
            F.ceil(F.max("weight")).alias("largest_blocks"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        in_largest = F.col("component") == F.col("largest")
        other_blocks = F.col("other_blocks")
        own_block = F.when(
            in_largest, other_blocks + _assign_block("largest_blocks")
        ).otherwise(_assign_block("other_blocks"))
        last_block = (
            F.when(in_largest, other_blocks).otherwise(
                other_blocks + F.col("largest_blocks")
            )
            - 1
        )
        return _assign_block_ranges(
            join_lookup(entries, buckets.filter(other_blocks > 0), _BUCKET_KEYS),
            own_block,
            F.lit(0),
            last_block,
        )

    def _linked_members(self, assignments: DataFrame) -> DataFrame:
        return checkpoint_table(
            self._verified(
                assignments, _member_rows, "a bigint, b bigint, links bigint"
            ),
            "tile-members",
        )

    def _verified(
        self,
        assignments: DataFrame,
        to_rows: Callable[[_TileEdges], dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        assignments_by_doc = assignments.groupBy("doc_id").agg(
            F.collect_list("seat").alias("seats")
        )
        members = (
            self._candidates.hint("merge")
            .join(assignments_by_doc, "doc_id")
            .select("*", F.inline("seats"))
        )
        tiles = members.withColumn(
            "other", F.explode(F.sequence("first", "last"))
        ).select(
            "band",
            F.get("bands", "band").alias("hash"),
            F.least("own", "other").alias("low_block"),
            F.greatest("own", "other").alias("high_block"),
            F.expr("own <= other AS in_low_block"),
            "doc_id",
            "copies",
            F.slice("bands", 1, F.col("band")).alias("earlier_bands"),
            "text",
        )
        partitioned_tiles = tiles.repartition(
            task_count(tiles.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS)
        return partitioned_tiles.mapInArrow(
            partial(_verify_tiles, settings=self._settings, to_rows=to_rows), schema
        )

    def _with_class(self, components: DataFrame) -> DataFrame:
        components = materialize_lookup(components.toDF("original_id", "component"))
        cluster_ids = components.groupBy("component").agg(
            F.min("original_id").alias("class_id")
        )
        members = join_lookup(
            self.membership(),
            join_lookup(components, cluster_ids, ["component"]),
            ["original_id"],
            "left",
        )
        return members.withColumn("class_id", F.coalesce("class_id", "original_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the lowest doc_id in each `JaccardJoin` cluster, preserving all columns and null-ID rows."""
    duplicate_ids = (
        JaccardJoin(docs, settings)
        .class_ids()
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    versioned_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    unique_id_docs = first_per_group(
        versioned_docs.filter(F.isnotnull("doc_id")), ["doc_id"], ["version"]
    )
    deduplicated_docs = unique_id_docs.join(
        materialize_lookup(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated_docs.select("row.*").union(docs.filter(F.isnull("doc_id")))


def _assign_block(block_count_col: str) -> Column:
    """Hash each document to a block, salted by band so that components found within blocks merge across bands."""
    return F.pmod(F.xxhash64("doc_id", "band"), block_count_col)


def _assign_block_ranges(
    entries: DataFrame, own_block: Column, first: Column, last: Column
) -> DataFrame:
    """Assign each bucket entry its own block and the inclusive range of blocks to compare it against."""
    assignment = F.struct(
        "band", own_block.alias("own"), first.alias("first"), last.alias("last")
    )
    return entries.select("doc_id", assignment.alias("seat"))


def _words(hasher: WordHasher, column: pa.Array) -> Hashes:
    """Hash the words of each text. A text with no words is hashed whole as a single word."""
    texts = decode_strings(column)
    words = hasher.words(texts)
    word_counts = np.diff(words.offsets)
    wordless_rows = np.flatnonzero(word_counts == 0)
    fallback_hashes = np.array(
        [xxhash.xxh3_64_intdigest(texts[row].encode()) for row in wordless_rows],
        np.uint64,
    )
    return Hashes(
        np.insert(words.values, words.offsets[wordless_rows], fallback_hashes),
        sizes_to_offsets(np.maximum(word_counts, 1)),
    )


def _compute_minhash_sketches(
    batches: Iterable[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    hasher, (band_count, rows_per_band) = WordHasher(), settings.banding()
    multipliers = minhash_multipliers(band_count * rows_per_band)
    for batch in split_text_batches(batches):
        words = _words(hasher, batch["text"])
        ngrams = shingles(words, settings.width)
        ngram_hashes = high_32_bits(ngrams.values)
        signatures = np.array(
            [
                np.minimum.reduceat(ngram_hashes * multiplier, ngrams.offsets[:-1])
                for multiplier in multipliers
            ]
        )
        band_hashes = np.zeros((band_count, len(batch)), np.uint64)
        for row in signatures.reshape(rows_per_band, band_count, -1):
            band_hashes = mix64(band_hashes + row)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": [
                    xxhash.xxh3_128_digest(doc_words) for doc_words in words.split()
                ],
                "size": np.diff(ngrams.offsets),
                "bands": list_array(
                    band_count * np.arange(len(batch) + 1),
                    band_hashes.T.ravel().view(np.int64),
                ),
            }
        )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch],
    settings: JaccardSettings,
    to_rows: Callable[[_TileEdges], dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for (_, _, low_block, high_block), members in groupby(
        _read_tile_members(batches, settings.width), key=lambda member: member.tile
    ):
        members = list(members)
        left = [member for member in members if member.in_low_block]
        right = (
            left
            if low_block == high_block
            else [member for member in members if not member.in_low_block]
        )
        if (
            left
            and right
            and (edges := _find_similar_pairs(left, right, settings.threshold))
        ):
            buffer.append(pa.record_batch(to_rows(edges)))
            buffered_rows += len(buffer[-1])
        if buffered_rows >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_tile_members(
    batches: Iterable[pa.RecordBatch], ngram_size: int
) -> Iterator[_TileMember]:
    hasher = WordHasher()
    for batch in split_text_batches(batches):
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
        member_columns = (
            batch[name].to_pylist()
            for name in ("in_low_block", "doc_id", "copies", "earlier_bands")
        )
        yield from map(
            _TileMember,
            tile_keys,
            *member_columns,
            map(distinct, shingles(_words(hasher, batch["text"]), ngram_size).split()),
        )


def _find_similar_pairs(
    left: Sequence[_TileMember], right: Sequence[_TileMember], threshold: float
) -> _TileEdges | None:
    """Find similar pairs between two blocks or within one, skipping pairs that collided in an earlier band."""
    candidate_mask = (
        ~np.tri(len(left), dtype=bool)
        if right is left
        else np.ones((len(left), len(right)), bool)
    )
    for left_hashes, right_hashes in zip(
        *(
            np.array([member.earlier_bands for member in side]).T
            for side in (left, right)
        )
    ):
        candidate_mask &= left_hashes[:, None] != right_hashes
    rows = np.flatnonzero(candidate_mask.any(axis=1))
    columns = np.flatnonzero(candidate_mask.any(axis=0))
    if not len(rows):
        return None

    left_hashes = [left[row].shingles for row in rows]
    right_hashes = [right[column].shingles for column in columns]
    overlap_sizes = intersection_sizes(left_hashes, right_hashes)
    similarity = overlap_sizes / (
        np.add.outer(list(map(len, left_hashes)), list(map(len, right_hashes)))
        - overlap_sizes
    )
    a, b = np.nonzero((similarity >= threshold) & candidate_mask[rows][:, columns])
    members = left if right is left else [*left, *right]
    ids, copies = np.array([(member.doc_id, member.copies) for member in members]).T
    return (
        _TileEdges(
            ids,
            copies,
            rows[a],
            columns[b] + len(members) - len(right),
            similarity[a, b],
        )
        if len(a)
        else None
    )


def _pair_rows(links: _TileEdges) -> dict[str, np.ndarray]:
    a_ids = links.ids[links.a]
    b_ids = links.ids[links.b]
    return {
        "left_id": np.minimum(a_ids, b_ids),
        "right_id": np.maximum(a_ids, b_ids),
        "similarity": links.similarity,
    }


def _member_rows(links: _TileEdges) -> dict[str, np.ndarray]:
    """Return each matched member with its component root within the tile and its degree, counting copies."""
    ids, copies, a, b, _ = links
    degrees = (
        np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    ).astype(np.int64)
    has_edges = degrees > 0
    return {
        "a": ids[has_edges],
        "b": ids[find_component_roots(len(ids), a, b)[has_edges]],
        "links": degrees[has_edges],
    }
