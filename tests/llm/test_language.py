"""Tests for language identification against a naive Bayes reference and held-out data. All sentences are synthetic."""

import math
from collections import Counter

import pytest

from lodgewatch.llm.jobs import document_languages
from lodgewatch.llm.language import (
    MAX_LANGUAGES,
    filter_by_language,
    train_language_model,
)
from lodgewatch.llm.words import BLOCK_CHARS
from lodgewatch.sources.tables import read_table
from tests.llm.corpus import make_documents_df

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "The cat sat on the mat."),
    ("en", "A hat"),
    ("ru", "Кот сидел на окне"),
    ("de", "Der Hut, die Katze"),
]


def extract_ngrams(text: str) -> list[str]:
    words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def predict_languages(spark, training_rows: list, texts: list) -> list[tuple]:
    model = train_language_model(
        make_documents_df(spark, training_rows, LABELLED_SCHEMA)
    )
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_scores_match_naive_bayes_without_hashing(spark):
    counts = {
        lang: Counter(
            extract_ngrams(
                " ".join(text for label, text in TRAINING_ROWS if label == lang)
            )
        )
        for lang, _ in TRAINING_ROWS
    }
    smoothing = 0.1 / min(count.total() for count in counts.values())
    texts = ["e", "hat", "Hut 7 tat", "он", "zu"]
    for text, (lang, score) in zip(
        texts,
        predict_languages(spark, [*TRAINING_ROWS, (None, "zu"), ("fr", None)], texts),
    ):
        odds = Counter(lang for lang, _ in TRAINING_ROWS)
        for label, count in counts.items():
            odds[label] *= math.prod(
                count[ngram] / count.total() + smoothing
                for ngram in extract_ngrams(text)
            )
        assert (lang, score) == (
            odds.most_common(1)[0][0],
            pytest.approx(odds[lang] / odds.total(), rel=1e-4),
        )


def test_predict_handles_edge_case_texts(spark):
    texts = [None, "", "123 !? ́", "the cat " * 1000 + "кот на окне " * 200_000]
    assert predict_languages(spark, [*TRAINING_ROWS, ("xx", "404")], texts) == [
        ("und", 0.0)
    ] * 3 + [("ru", 1.0)]


def test_block_boundary_inside_word_does_not_change_score(spark):
    model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    )
    texts = spark.range(6, numPartitions=6).selectExpr(
        f"repeat(',', {BLOCK_CHARS} - int(id)) || 'Hat' AS text"
    )
    (lang, score), *others = (
        prediction for (prediction,) in texts.select(model.predict("text")).collect()
    )
    assert score < 1
    assert list(map(tuple, others)) == [(lang, pytest.approx(score, rel=1e-12))] * 5


def test_ties_and_empty_training_set(spark):
    assert predict_languages(spark, [("b", "same"), ("a", "same")], ["same"]) == [
        ("a", 0.5)
    ]
    assert predict_languages(spark, [], ["text"]) == [("und", 0.0)]
    assert predict_languages(spark, [], []) == []


def test_filter_preserves_rows_in_requested_languages(spark):
    docs = make_documents_df(
        spark,
        [*TRAINING_ROWS, TRAINING_ROWS[2], ("en", "!!!"), ("en", None)],
        LABELLED_SCHEMA,
    )
    model = train_language_model(docs)
    assert filter_by_language(docs, model).count() == 5
    assert filter_by_language(docs, train_language_model(docs.limit(0))).count() == 5
    assert (
        filter_by_language(docs, model, languages=["ru"]).collect()
        == docs.filter("lang = 'ru'").collect()
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            make_documents_df(
                spark,
                [(str(n), "a") for n in range(MAX_LANGUAGES + 1)],
                LABELLED_SCHEMA,
            )
        )


def test_held_out_accuracy(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )
