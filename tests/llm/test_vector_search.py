"""Tests that top-k vector search matches brute force while reading few full-precision vectors."""

import math
from random import Random

import duckdb
import numpy as np
import pytest

from lodgewatch.llm.definitions import NEAREST_EMBEDDINGS
from lodgewatch.llm.jobs import nearest_embeddings
from lodgewatch.llm.vector_search import (
    TopKResults,
    Page,
    build_approximation_file,
    to_fixed_point,
    top_k,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, vector array<bigint>")
    )


def reference_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    def clamped_dot(a: list[int], b: list[int]) -> int:
        return max(-(2**63), min(sum(x * y for x, y in zip(a, b)), 2**63 - 1))

    results = []
    for query_id, query in vectors.items():
        ranked = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_score_bounds_are_valid_and_prune_most_exact_reads():
    vectors = np.random.default_rng(1).normal(0, 128, (4000, 64)).astype(np.int64)
    page = Page.of(np.arange(4000), vectors, bits=6)
    for query, (lower_bounds, upper_bounds) in zip(
        vectors[:20], page.score_bounds(vectors[:20])
    ):
        scores = vectors @ query
        nearest = TopKResults(10, excluded_id=None)
        nearest.search(page, query, lower_bounds, upper_bounds)
        assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
        assert nearest.ids.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
        assert nearest.read < 400


@pytest.mark.parametrize(("bits", "spread"), [(1, 500), (8, 500), (4, 1)])
def test_top_k_across_blocks_and_shards_with_and_without_ties(spark, bits, spread):
    rng = Random(bits)
    rows = {
        n: [rng.randint(-spread, spread) for _ in range(6)] if n % 3 else [1] * 6
        for n in range(-20, 130)
    }
    vectors = make_vectors_df(spark, rows.items())
    pages = [
        build_approximation_file(vectors.filter(f"pmod(vec_id, 4) = {partition}"), bits)
        for partition in range(4)
    ]
    pages = pages[0].union(pages[1]).union(pages[2]).union(pages[3])
    actual = top_k(pages, vectors, 5, shard_components=400, block_components=500)
    assert_same_rows(actual.collect(), reference_top_k(rows, 5))


def test_top_k_handles_edge_case_rows(spark):
    valid_vectors = {
        1: [],
        2: [3],
        3: [1, -2, 5],
        4: [2**62, 2**62],
        5: [-(2**63), 7],
        6: [2**53 + 1],
        7: [1] * 5000,
    }
    vectors = make_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (2, [3]),
            (2, [4]),
            (8, None),
            (9, [1, None]),
            (None, [1]),
        ],
    )
    assert_same_rows(
        top_k(build_approximation_file(vectors), vectors).collect(),
        reference_top_k(valid_vectors, 10),
    )


def test_empty_and_single_row_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [2])])
    assert (
        top_k(build_approximation_file(empty_df), single_row_df).collect()
        == top_k(build_approximation_file(single_row_df), empty_df).collect()
        == []
    )
    assert top_k(
        build_approximation_file(single_row_df), single_row_df, exclude_own_id=False
    ).collect() == [(1, 1, 1, 4)]


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
    ]
    actual = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(to_fixed_point("embedding"))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[512, -1], [], None, None, None, None]


def test_sample_embeddings_match_reference_sql(spark, large_sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_same_rows(
        nearest_embeddings(spark, large_sample_dir).collect(),
        connection.sql(NEAREST_EMBEDDINGS).fetchall(),
    )
