"""Tests that similar pairs, clusters and node degrees match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from lodgewatch.llm.jaccard_join import (
    JaccardJoin,
    JaccardSettings,
    drop_near_duplicates,
)
from lodgewatch.llm.jobs import near_duplicate_classes
from lodgewatch.llm.overlaps import intersection_sizes
from lodgewatch.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, shingle_set


def reference_similar_pairs(
    texts: dict[int, str | None],
) -> list[tuple[int, int, float]]:
    sets = {
        doc_id: set(map(hash, shingle_set(text) or {text or ""}))
        for doc_id, text in sorted(texts.items())
    }
    candidates = (
        (a, b) for a, b in combinations(sets, 2) if not sets[a].isdisjoint(sets[b])
    )
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in candidates
    )
    return [pair for pair in similarities if pair[2] >= 0.8]


def reference_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b, _ in reference_similar_pairs(texts):
        degrees |= {a: degrees[a] + 1, b: degrees[b] + 1}
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_banding_meets_recall_target_within_max_hashes():
    for settings in (
        JaccardSettings(),
        JaccardSettings(threshold=0.5, recall=0.9),
        JaccardSettings(threshold=1),
    ):
        bands, rows = settings.banding()
        assert 1 - (1 - settings.threshold**rows) ** bands >= settings.recall
        assert bands * rows <= settings.max_hashes


def test_intersection_sizes_with_rare_and_common_elements():
    rng = np.random.default_rng(1)
    sets = [
        np.flatnonzero(rng.random(6000) < np.linspace(0, 1, 6000)) for _ in range(70)
    ]
    expected = [[len(np.intersect1d(a, b)) for b in sets[20:]] for a in sets[:20]]
    assert intersection_sizes(sets[:20], sets[20:]).tolist() == expected


@pytest.mark.parametrize("block_texts", [8, 1000])
def test_matches_reference_for_dense_cluster_chain_and_unrelated_documents(
    spark, block_texts
):
    original = generate_text("crowd", 150)
    chain = generate_text("chain", 300).split()
    texts = [apply_random_edits(original, n, n % 4) for n in range(80)] + [
        " ".join(chain[8 * n :][:100]) for n in range(20)
    ]
    texts = dict(
        enumerate(
            texts + [f"{generate_text(n, 60)} {original[:300]}" for n in range(40)],
            start=-5,
        )
    )
    join = JaccardJoin(
        make_documents_df(spark, texts.items()),
        JaccardSettings(recall=0.999999, block_texts=block_texts),
    )

    assert_same_rows(join.classes().collect(), reference_clusters(texts))
    assert_same_rows(
        join.class_ids().collect(), [row[:2] for row in reference_clusters(texts)]
    )
    original_ids = {row.original_id for row in join.membership().collect()}
    assert len(original_ids) == len(set(texts.values()))
    assert_same_rows(
        join.pairs().collect(),
        reference_similar_pairs({doc_id: texts[doc_id] for doc_id in original_ids}),
    )


def test_cross_block_pairs_form_a_cluster(spark):
    texts = dict(
        enumerate(
            [apply_random_edits(generate_text(1, 200), n, 1) for n in range(5)]
            + [apply_random_edits(generate_text(1, 200), 9, 7)]
        )
    )
    join = JaccardJoin(
        make_documents_df(spark, texts.items()), JaccardSettings(block_shingles=1)
    )
    assert_same_rows(join.class_ids().collect(), [(n, 0) for n in range(5)] + [(5, 5)])


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text("long", 250_000)
    texts = [None, "", "?!", "?!", "...", "Two words", "two, WORDS", "two words more"]
    texts += [long_text, apply_random_edits(long_text, 1, 9)]
    texts = dict(
        enumerate([*texts, "a b c d e f g h", "a b c d e f g h i", long_text[:700_000]])
    )
    docs = make_documents_df(
        spark,
        [
            *texts.items(),
            *[(5, "Two words")] * 3,
            (None, "Two words"),
            (None, "Two words"),
        ],
    )
    expected = reference_clusters(texts)
    assert (11, 10, 1) in expected
    assert_same_rows(JaccardJoin(docs).classes().collect(), expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id").collect(),
        [(n,) for n in (0, 2, 4, 5, 7, 8, 10, 12, None, None)],
    )


def test_duplicate_id_with_different_texts_keeps_one_row(spark):
    assert (
        drop_near_duplicates(
            make_documents_df(spark, [(1, "one text"), (1, "another")])
        ).count()
        == 1
    )


def test_empty_input(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir).collect(), reference_clusters(texts)
    )
