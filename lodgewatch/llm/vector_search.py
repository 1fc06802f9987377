"""Exact top-k inner product search using vector approximation files (VA-files).

Each dimension is quantized into roughly equal-frequency cells, and a vector is approximated by its cell indices.
Scanning the approximations gives bounds on every distance, defined as the negated inner product. Exact vectors are
then read in lower-bound order until no remaining candidate can beat the k-th result (Weber, Schek and Blott,
"A Quantitative Analysis and Performance Study for Similarity-Search Methods in High-Dimensional Spaces", 1998).

The VA-file is a table of self-contained pages. Each task searches a bounded shard of pages for a bounded block of
queries and emits up to k rows per query. No vectors are collected or broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import slice_by_size
from lodgewatch.llm.stages import checkpoint_table, task_count
from lodgewatch.operators.ranking import first_per_group, top_per_group

PAGE_COMPONENTS = 1 << 18
QUERIES_PER_BATCH = 256

_PAGE_SCHEMA = "dimensions bigint, components bigint, ids binary, marks binary, cells binary, vectors binary"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class Page(NamedTuple):
    """A page of equal-length vectors. Cell c of dimension d spans `marks[c, d]` to `marks[c + 1, d]`, inclusive."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "Page":
        """Build a page by quantizing the vectors to `bits` bits per dimension."""
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, (1 << bits) + 1).round().astype(int)
        ]
        cells = np.zeros(vectors.shape, np.uint8)
        for dimension, inner_marks in enumerate(marks[1:-1].T):
            cells[:, dimension] = np.searchsorted(inner_marks, vectors[:, dimension])
        return cls(ids, marks, cells, vectors)

    def score_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on every vector's score for each query, using only the quantized cells."""
        marks = self.marks.astype(np.float64)
        centres = (marks[1:] + marks[:-1]) / 2
        # Pad the cells by a margin well above the floating-point rounding error.
        radii = np.diff(marks, axis=0) / 2 + 1e-9 * (
            np.abs(marks[1:]) + np.abs(marks[:-1])
        )
        centres, radii = (
            np.take_along_axis(table, self.cells, axis=0).T
            for table in (centres, radii)
        )
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            query_batch = queries[start : start + QUERIES_PER_BATCH].astype(np.float64)
            estimate = query_batch @ centres
            margin = np.abs(query_batch) @ radii
            yield from zip(
                np.minimum(estimate - margin, _HIGHEST),
                np.maximum(estimate + margin, _LOWEST),
            )


class TopKResults:
    """Running top `k` results for one query, highest score first. `read` counts the exact vectors scored."""

    def __init__(self, k: int, excluded_id: int | None):
        self._k, self._excluded_id = k, excluded_id
        self.ids = self.scores = np.empty(0, np.int64)
        self.read = 0

    def search(
        self, page: Page, query: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> None:
        """Update the results from a page, pruning candidates by their `lower` and `upper` score bounds."""
        allowed = page.ids != self._excluded_id
        kth_lower = (
            np.partition(lower[allowed], -self._k)[-self._k]
            if allowed.sum() >= self._k
            else -np.inf
        )
        candidates = np.flatnonzero(allowed & (upper >= max(kth_lower, self._bar())))
        candidates = candidates[np.argsort(-upper[candidates])]
        batch_size = self._k
        while len(candidates) and upper[candidates[0]] >= self._bar():
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            ids = np.concatenate([self.ids, page.ids[rows]])
            scores = np.concatenate(
                [self.scores, _inner_products(page.vectors[rows], query)]
            )
            top_indices = np.lexsort((ids, ~scores))[: self._k]
            self.ids, self.scores, self.read = (
                ids[top_indices],
                scores[top_indices],
                self.read + len(rows),
            )

    def _bar(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self._k else -np.inf


def to_fixed_point(vector: Column | str, scale: int = 1024) -> Column:
    """Convert each component x to floor(scale * x). Return null if any component is null, NaN or infinite."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def build_approximation_file(vectors: DataFrame, bits: int = 6) -> DataFrame:
    """Store `vectors` (vec_id, integer vector) as VA-file pages for `top_k`, using 1 to 8 `bits` per dimension."""
    if not 1 <= bits <= 8:
        raise ValueError("A cell number has 1 to 8 bits.")
    return checkpoint_table(
        _clean_vectors(vectors).mapInArrow(
            partial(_write_pages, bits=bits), _PAGE_SCHEMA
        ),
        "approximation-file",
    )


def top_k(
    pages: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    shard_components: int = 1 << 22,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return the `k` highest inner products for each query (vec_id, vector) as query_id, rank, vec_id and score.

    Ties are broken by the lowest vec_id, and a query with fewer than `k` candidates returns all of them. On both sides,
    rows with a null id, vector or component are dropped, and duplicate ids keep the lexicographically smallest vector.
    The shorter of two vectors is zero-padded. Scores are clamped to the int64 range. Other columns are ignored, and
    an empty input produces an empty result.
    """
    spark = pages.sparkSession
    queries = checkpoint_table(_clean_vectors(queries), "queries")
    num_blocks = _required_partition_count(
        queries, F.size("vector") + k, block_components
    )
    num_shards = max(
        _required_partition_count(pages, F.col("components"), shard_components),
        spark.sparkContext.defaultParallelism // num_blocks,
    )

    def group_by_tile(
        rows: DataFrame,
        key: str,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ):
        rows = rows.withColumn(
            hash_axis[0], F.pmod(F.xxhash64(key), F.lit(hash_axis[1])).cast("int")
        )
        rows = rows.withColumn(
            replica_axis[0], F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1)))
        )
        return rows.repartition(task_count(spark), "block", "shard").groupBy(
            "block", "shard"
        )

    tiles = group_by_tile(
        queries, "vec_id", ("block", num_blocks), ("shard", num_shards)
    ).cogroup(group_by_tile(pages, "ids", ("shard", num_shards), ("block", num_blocks)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own_id)

    candidates = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).dropna()
    return first_per_group(
        typed.filter(F.forall("vector", lambda x: x.isNotNull())),
        ["vec_id"],
        ["vector"],
    )


def _required_partition_count(
    rows: DataFrame, row_size: Column, partition_size: int
) -> int:
    return max(
        1, -(-rows.agg(F.zeroifnull(F.sum(row_size))).first()[0] // partition_size)
    )


def _write_pages(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            group = batch.filter(lengths == dimensions)
            for page_slice in slice_by_size(
                np.full(len(group), dimensions + 1), PAGE_COMPONENTS
            ):
                ids = group["vec_id"][page_slice].to_numpy()
                page = Page.of(
                    ids,
                    group["vector"][page_slice]
                    .flatten()
                    .to_numpy()
                    .reshape(len(ids), dimensions),
                    bits,
                )
                fields = {
                    name: [values.tobytes()] for name, values in page._asdict().items()
                }
                components = len(ids) * (dimensions + 1)
                yield pa.record_batch(
                    {"dimensions": [dimensions], "components": [components], **fields}
                )


def _read_pages(table: pa.Table) -> Iterator[Page]:
    for row_index in range(len(table)):
        (row,) = table.slice(row_index, 1).to_pylist()
        ids = np.frombuffer(row["ids"], np.int64)
        dimensions = row["dimensions"]
        yield Page(
            ids,
            np.frombuffer(row["marks"], np.int64).reshape(
                -1 if dimensions else 2, dimensions
            ),
            np.frombuffer(row["cells"], np.uint8).reshape(len(ids), dimensions),
            np.frombuffer(row["vectors"], np.int64).reshape(len(ids), dimensions),
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    vectors = [vector.values.to_numpy() for vector in block["vector"]]
    results = [
        TopKResults(k, query_id if exclude_own_id else None) for query_id in query_ids
    ]
    for page in _read_pages(shard):
        queries = np.zeros((len(vectors), page.vectors.shape[1]), np.int64)
        for query, vector in zip(queries, vectors):
            query[: len(vector)] = vector[: len(query)]
        for result, query, bounds in zip(results, queries, page.score_bounds(queries)):
            result.search(page, query, *bounds)
    empty = np.empty(0, np.int64)
    return pa.table(
        {
            "query_id": np.repeat(
                query_ids, [len(result.ids) for result in results] or empty
            ),
            "vec_id": np.concatenate([empty, *(result.ids for result in results)]),
            "score": np.concatenate([empty, *(result.scores for result in results)]),
        }
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors, dtype=np.float64) @ np.abs(query, dtype=np.float64)
    ).max() < 2.0**62:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LOWEST, _HIGHEST
    ).astype(np.int64)
