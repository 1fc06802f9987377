"""Tests for exact nearest-neighbour retrieval and toxicity scoring on unseen texts. The insults are invented words."""

from random import Random
from statistics import fmean

import numpy as np
import pytest

from lodgewatch.llm.batches import sizes_to_offsets
from lodgewatch.llm.block_max import DECIMALS, BlockMaxIndex, SparseRows
from lodgewatch.llm.jobs import document_toxicity
from lodgewatch.llm.toxicity import ToxicitySettings, train_toxicity_model
from lodgewatch.sources.tables import read_table
from tests.llm.corpus import make_documents_df, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "snarfle", "dunderpate"]


def generate_example_text(doc_id: int) -> str:
    return " ".join(
        [
            generate_text(doc_id, 40, 300),
            *Random(doc_id).choices(INSULTS, k=2 * (doc_id % 5 == 0)),
        ]
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = make_documents_df(
        spark,
        [
            *((n, generate_example_text(n)) for n in range(200)),
            (0, generate_example_text(0)),
            (None, "grobnik"),
            (200, None),
        ],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (200, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return docs, make_documents_df(spark, labels, LABEL_SCHEMA)


@pytest.mark.parametrize("k", [1, 7, 900])
def test_index_matches_brute_force(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 3, (700, 30)) * (rng.random((700, 30)) < 0.08)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = SparseRows(
        sizes_to_offsets((dense > 0).sum(axis=1)), dense.nonzero()[1], dense[dense > 0]
    )
    index = BlockMaxIndex.of(vectors, 30)
    for query in range(150):
        scores = (dense @ dense[query]).round(DECIMALS)
        expected = [
            row for row in np.lexsort((np.arange(700), -scores))[:k] if scores[row] > 0
        ]
        rows, actual_scores = index.nearest(*vectors.row(query), k)
        assert rows.tolist() == expected
        assert actual_scores == pytest.approx(scores[expected])


def test_scores_and_evidence_for_edge_case_texts(spark, training):
    model = train_toxicity_model(*training)
    texts = [
        None,
        "",
        generate_text("calm", 50, 300),
        "You GROBNIK!",
        "You GROBNIK!",
        generate_text("long", 300_000, 300) + " snarfle",
    ]
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    results = [result for _, result in sorted(rows)]
    assert [result.score > 0.7 for result in results] == [False] * 3 + [True] * 3
    assert (
        results[0] == results[1]
        and results[0].evidence == []
        and results[3] == results[4]
    )

    evidence = results[3].evidence
    assert evidence == sorted(
        evidence, key=lambda neighbour: (-neighbour.similarity, neighbour.example_id)
    )
    assert len(evidence) == ToxicitySettings().neighbours
    assert all(
        neighbour.toxic == 1
        and "grobnik" in generate_example_text(neighbour.example_id)
        for neighbour in evidence
    )


@pytest.mark.parametrize(
    "settings", [ToxicitySettings(), ToxicitySettings(max_terms=2)]
)
def test_detects_toxic_terms_with_few_labels(spark, settings):
    rare_insults = {200: "zorblat", 201: "zorblat", 202: "zorblat", 203: "quibmuck"}
    texts = {n: generate_example_text(n) for n in range(200)} | {
        n: f"{generate_text(n, 40, 300)} {word}" for n, word in rare_insults.items()
    }
    toxic_ids = [n for n in texts if n % 5 == 0 or n in rare_insults]
    labels = make_documents_df(
        spark, [(n, int(n in toxic_ids)) for n in texts], LABEL_SCHEMA
    )
    model = train_toxicity_model(
        make_documents_df(spark, texts.items()), labels, settings
    )
    eval_docs = make_documents_df(
        spark, [*texts.items(), (300, "What a zorblat!"), (301, "You quibmuck.")]
    )
    results = dict(eval_docs.select("doc_id", model.score("text")).collect())
    assert sorted(n for n, result in results.items() if result.score > 0.7) == [
        *toxic_ids,
        300,
        301,
    ]
    assert [neighbour.example_id for neighbour in results[300].evidence] == [
        200,
        201,
        202,
    ]


def test_per_language_recall_with_few_labels(spark, sample_dir):
    toxic_labels = read_table(spark, sample_dir, "labels").filter("toxic = 1")
    languages = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        document_toxicity(spark, sample_dir)
        .join(toxic_labels, "doc_id")
        .join(languages, "doc_id")
        .collect()
    )
    for language in ("de", "en", "es", "fr"):
        assert (
            fmean(row.predicted for row in rows if row.lang == language) >= 0.8
        ), language
    assert (
        fmean(row.predicted for row in rows if row.lang == "es" and row.held_out) == 1
    )


def test_model_respects_max_postings(training):
    docs, labels = training
    model = train_toxicity_model(docs, labels, ToxicitySettings(max_postings=30))
    evidence_ids = {
        neighbour.example_id
        for (result,) in docs.select(model.score("text")).collect()
        for neighbour in result.evidence
    }
    assert 0 < len(evidence_ids) <= 10


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, [(1, "one"), (2, "two")])
    model = train_toxicity_model(docs, make_documents_df(spark, labels, LABEL_SCHEMA))
    assert [
        result.score for (result,) in docs.select(model.score("text")).collect()
    ] == pytest.approx([score] * 2)


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        docs.select(
            train_toxicity_model(
                docs, make_documents_df(spark, [], LABEL_SCHEMA)
            ).score("text")
        ).collect()
        == []
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "labels")
    rows = (
        document_toxicity(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert fmean(row.predicted for row in rows if row.toxic) >= 0.9
    assert fmean(row.toxic for row in rows if row.predicted) >= 0.9
    assert fmean(row.score for row in rows) == pytest.approx(
        fmean(row.toxic for row in rows), abs=0.01
    )
    assert fmean((row.score - row.toxic) ** 2 for row in rows) <= 0.015
