"""Tests that the packed sequences reflect every pipeline stage. The texts and the credential are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text, tokenizer_file
from tests.tables import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text("question", 20)
TEXTS = {
    1: generate_text(1, 100),
    2: generate_text(1, 100) + " more",
    3: "12345 !!!",
    4: None,
    5: f"{generate_text(5, 100)} {QUESTION}",
    6: f"{generate_text(6, 20)} password=made-up-value",
    7: generate_text(7, 30_000),
    None: generate_text(8, 10),
}


def write_corpus(spark, output_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, None if doc_id == 7 else "en", None, text and len(text))
        for doc_id, text in texts
    ]
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        str(output_dir / "documents.parquet")
    )
    make_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (1, TEXTS[1])]
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [None, 1, 1, 2, 5, 6, 7],
        [None, 1, 5, 6, 7],
        [None, 1, 6, 7],
        [None, 1, 6, 7],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = stage(spark, docs_df, data_dir)
        assert docs_df.dtypes == input_df.dtypes
        assert [
            row.doc_id for row in docs_df.orderBy("doc_id").collect()
        ] == expected_ids
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_packed_tokens_decode_to_cleaned_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    expected = {
        doc_id: TEXTS[doc_id].replace("made-up-value", "[SECRET]")
        for doc_id in (None, 1, 6, 7)
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    tokenizer_file()
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
