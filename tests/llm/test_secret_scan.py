"""Tests for pattern-based and model-based secret detection and redaction. All credentials are fake."""

import hashlib
import re
import string
from operator import itemgetter
from random import Random

import pytest

from lodgewatch.llm.jobs import document_secrets
from lodgewatch.llm.secret_scan import (
    generate_training_samples,
    redact_secrets,
    train_secret_model,
)
from lodgewatch.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df

SAMPLE_SCHEMA = "text string, is_secret boolean"
HEX = "0123456789abcdef" * 2
NON_SECRETS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean max_retries_per_connection DEFAULT_TIMEOUT_SECONDS
    internationalization Donaudampfschifffahrtsgesellschaft /usr/local/share/applications quarterly-report-2024-03-11
    4041894974608795 XMLHttpRequestUpload test_read_only_table_2 ________________________
""".split()


@pytest.fixture(scope="module")
def patterns_only(spark):
    return train_secret_model(
        make_documents_df(
            spark, [(None, True), ("word", None), ("word", False)], SAMPLE_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_secret_model(
        generate_training_samples(read_table(spark, sample_dir, "documents"))
    )


def spans(spark, model, texts: list) -> list[list[tuple]]:
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.spans("text"))
        .collect()
    )
    return [list(map(tuple, doc_spans)) for _, doc_spans in sorted(rows)]


def test_patterns_match_expected_spans(spark, patterns_only):
    cases = {
        None: [],
        "": [],
        '🙂 API_Key\' : "abc.def=" x': [("assign", 14, 22)],
        "password=short token\t=abcdefgh paſſword=abcdefgh": [],
        "token=secret: abcdefgh": [],
        "AKIA12345678901 AKIA123456789012x": [("access", 16, 32)],
        f"{HEX[1:]} {HEX.upper()} x{HEX}0": [("hex", 66, 99)],
        f"secret={HEX}": [("assign", 7, 39), ("hex", 7, 39)],
        "x " * 700_000 + HEX: [("hex", 1_400_000, 1_400_032)],
    }
    assert spans(spark, patterns_only, list(cases)) == list(cases.values())


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    rows = [(1, f'é token = "{HEX}"'), (2, "password=short"), (3, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    expected = [
        (*counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for *counts, serialized in expected
    ]
    assert_same_rows(document_secrets(spark, str(tmp_path)).collect(), expected)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, sample_dir):
    model = train_secret_model(
        generate_training_samples(read_table(spark, sample_dir, "documents"))
    )
    rng = Random(1)
    alphabets = [
        string.ascii_letters,
        string.ascii_letters + "+/",
        string.ascii_uppercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 4] + string.digits, k=rng.randrange(24, 48)))
        for n in range(400)
    ]
    detections = spans(spark, model, [f"see {key}." for key in keys])
    assert sum(
        doc_spans == [("random", 4, 4 + len(key))]
        for key, doc_spans in zip(keys, detections)
    ) >= 0.95 * len(keys)
    assert [
        name
        for name, doc_spans in zip(NON_SECRETS, spans(spark, model, NON_SECRETS))
        if doc_spans
    ] == []
    assert spans(spark, model, [f"token={keys[0]}"]) == [
        [("assign", 6, 6 + len(keys[0]))]
    ]


@pytest.mark.parametrize("symbols", ["", "+/", "-_"])
def test_detects_keys_inside_urls_and_paths(spark, trained, symbols):
    # These URLs and keys are fake test data.
    templates = [
        "https://hooks.example.com/services/{}",
        "https://example.com/api/webhooks/incoming/{}",
        "https://api.example.com/v1/accounts/{}/messages",
        "/var/lib/application/session_{}_backup/config.json",
        "https://example.com/projects/" + HEX + "/access/{}/download",
        "defaultConnectionManager{}RequestHandlerFactory",
    ]
    rng = Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + symbols, k=32))
        for _ in range(200)
    ]
    detections = iter(
        spans(
            spark,
            trained,
            [template.format(key) for template in templates for key in keys],
        )
    )
    for template in templates:
        key_start = template.index("{}")
        covered = [
            any(
                start <= key_start and key_start + 32 <= end
                for _, start, end in next(detections)
            )
            for _ in keys
        ]
        assert sum(covered) >= 0.9 * len(keys), template


def test_redacts_keys_in_url_and_preserves_other_path_segments(spark, trained):
    # These URLs and keys are fake test data.
    url = "https://api.example.com/v1/accounts/{}/application/connections/default/{}/messages"
    clean_urls = [url.format(name, name) for name in NON_SECRETS]
    texts = [
        url.format(
            "q7ZxK2vB9mWj4RfT8pLc3YhN6dGs1XzQ", "Jk5Vw0QzX8bN2gHy7TfM4cRp9LdK3xWq"
        ),
        *clean_urls,
    ]
    rows = redact_secrets(make_documents_df(spark, enumerate(texts)), trained).collect()
    assert [row.text for row in sorted(rows)] == [
        url.format("[SECRET]", "[SECRET]"),
        *clean_urls,
    ]


def test_model_learns_secrets_from_training_labels(spark):
    model = train_secret_model(
        make_documents_df(
            spark, [("xyzxyzxyz", True), ("abcabcabc", False)] * 50, SAMPLE_SCHEMA
        )
    )
    assert spans(spark, model, ["xyz" * 6, "abc" * 6]) == [[("random", 0, 18)], []]


def test_scores_entire_token_spanning_multiple_blocks(spark):
    model = train_secret_model(
        make_documents_df(
            spark, [("xyzxyzxyz", True), ("abcabcabc", False)], SAMPLE_SCHEMA
        )
    )
    single_score, long_score, double_score = model.log_likelihood_ratios(
        ["xyz", "xyz" * 100_001, "xyz" * 2]
    )
    assert long_score == pytest.approx(
        single_score + 100_000 * (double_score - single_score), rel=1e-9
    )


def test_redaction_preserves_rows_and_schema(spark, patterns_only):
    rows = [
        (1, f"é secret={HEX}x, {HEX}", 99),
        (None, None, 5),
        (2, "clean", None),
        (2, "clean", None),
        (3, "", 0),
    ]
    docs = make_documents_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    redacted = redact_secrets(docs, patterns_only)
    assert redacted.dtypes == docs.dtypes
    assert_same_rows(
        [row[:3] for row in redacted.collect()],
        [(1, "é secret=[SECRET], [SECRET]", 27), *rows[1:]],
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        redact_secrets(
            docs, train_secret_model(generate_training_samples(docs))
        ).collect()
        == []
    )


def test_sample_documents_match_regex_reference_without_false_positives(
    spark, large_sample_dir
):
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    expected = []
    for doc in read_table(spark, large_sample_dir, "documents").collect():
        spans_by_rule = [
            [
                (*match.span(), kind)
                for match in re.finditer(pattern, doc.text)
                if len(match[1]) >= min_length
            ]
            for kind, pattern, min_length in rules
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(sum(spans_by_rule, []), key=itemgetter(0))
        )
        expected.append(
            (
                doc.doc_id,
                *map(len, spans_by_rule),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(document_secrets(spark, large_sample_dir).collect(), expected)
