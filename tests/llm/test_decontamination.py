"""Tests that contamination detection matches a brute-force pairwise comparison. The benchmark items are synthetic."""

from random import Random

import duckdb
import pytest

from lodgewatch.llm.decontamination import (
    ContainmentSettings,
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from lodgewatch.llm.definitions import BENCHMARK_CONTAMINATION
from lodgewatch.llm.jobs import benchmark_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, generate_text, shingle_set

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "settings",
    [ContainmentSettings(), ContainmentSettings(threshold=0.5, shard_bytes=5000)],
)
def test_matches_brute_force_for_full_partial_and_split_items(spark, settings):
    rng = Random(2)
    items = [
        generate_text(f"item {n}", num_words)
        for n, num_words in enumerate([5, 6, 9, 14, 20, 21, 40, 70, 150, 600])
    ]
    texts = []
    for doc_id in range(150):
        words = rng.choice(items).split()
        words = words[: round(len(words) * rng.choice([0.3, 0.6, 0.85, 0.95, 1]))]
        split_index = rng.choice([0, len(words) // 2])
        parts = [
            generate_text(doc_id, rng.randrange(300)),
            *words[:split_index],
            generate_text(-doc_id, 200),
            *words[split_index:],
        ]
        texts.append(" ".join(parts).upper())
    doc_shingles = list(map(shingle_set, texts))
    item_shingles = list(map(shingle_set, items))
    scored_pairs = [
        (d, i, len(item & doc) / len(item))
        for d, doc in enumerate(doc_shingles)
        for i, item in enumerate(item_shingles)
    ]

    matches_df = find_benchmark_matches(
        make_documents_df(spark, enumerate(texts)),
        make_documents_df(spark, enumerate(items), ITEM_SCHEMA),
        settings,
    )
    assert_same_rows(
        matches_df.collect(),
        [pair for pair in scored_pairs if pair[2] >= settings.threshold],
    )


def test_handles_edge_case_rows(spark):
    question = generate_text("question", 12)
    items = [
        (1, question),
        (1, question),
        (2, "Blue, whale?"),
        (3, None),
        (4, "?"),
        (None, "red fox"),
    ]
    items = make_documents_df(spark, items, ITEM_SCHEMA)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "whale blue"),
        (3, "whale blue"),
        (5, "a fox"),
        (None, "calm"),
    ]
    contaminated_rows = [
        (4, f"{generate_text(4, 400_000)} {question}"),
        (5, "The blue whale and the red fox"),
        (None, "blue whale"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)

    assert_same_rows(
        find_benchmark_matches(docs_df, items).collect(),
        [(4, 1, 1.0), (5, 2, 1.0), (5, None, 1.0), (None, 2, 1.0)],
    )
    expected_report = [(doc_id, False, 0, 0.0) for doc_id, _ in clean_rows] + [
        (4, True, 1, 1.0),
        (5, True, 2, 1.0),
    ]
    assert_same_rows(
        contamination_report(docs_df, items).collect(),
        [*expected_report, (None, True, 1, 1.0)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, items).collect(),
        make_documents_df(spark, clean_rows).collect(),
    )


def test_large_benchmark_returns_same_matches_in_two_scans(spark):
    items = [(n, generate_text(f"item {n}", 30)) for n in range(12)] + [
        (None, "red fox"),
        (20, None),
        (21, "?"),
    ]
    texts = [(n, f"{generate_text(n, 90)} {text}") for n, text in items[:6]]
    texts += [
        texts[0],
        (0, "calm"),
        (None, f"A red fox {items[7][1]}"),
        (None, None),
        (8, ""),
    ]
    docs_df = make_documents_df(spark, texts)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    settings = ContainmentSettings(shard_bytes=3000)
    matches_df = find_benchmark_matches(
        docs_df.mapInArrow(count_rows_read, docs_df.schema),
        make_documents_df(spark, items * 2, ITEM_SCHEMA),
        settings,
    )
    assert_same_rows(
        matches_df.collect(),
        [*((n, n, 1.0) for n in range(6)), (None, 7, 1.0), (None, None, 1.0)],
    )
    assert rows_read.value / len(texts) == 2


def test_handles_empty_tables_and_null_text(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "text")]),
            make_documents_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, None)]),
            make_documents_df(spark, [(1, "text")], ITEM_SCHEMA),
        ).count()
        == 1
    )
    assert (
        contamination_report(
            make_documents_df(spark, []),
            make_documents_df(spark, [(1, "text")], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_matches_reference_query_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(BENCHMARK_CONTAMINATION).fetchall()
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir).collect(), expected)
