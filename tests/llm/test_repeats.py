"""Tests that maximal repeat detection and removal match brute-force reference implementations."""

import hashlib
from collections import defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgewatch import scratch
from lodgewatch.llm import segments
from lodgewatch.llm.batches import flatten_to_bytes
from lodgewatch.llm.jobs import documents_without_repeats
from lodgewatch.llm.repeats import find_maximal_repeats, remove_repeats
from lodgewatch.llm.suffix_array import (
    build_enhanced_suffix_array,
    find_maximal_repeat_groups,
)
from lodgewatch.sources.tables import read_table
from tests.llm.corpus import make_documents_df, generate_text


def reference_maximal_repeats(
    strings: list[tuple[bytes, int]], min_length: int
) -> dict[bytes, set]:
    occurrences_by_substring = defaultdict(list)
    for index, (string, copies) in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                contexts = [
                    (string[:start][-1:] or object(), string[end:][:1] or object())
                    for _ in range(copies)
                ]
                occurrences_by_substring[string[start:end]] += [
                    (index, start, *context) for context in contexts
                ]
    return {
        repeat: {occurrence[:2] for occurrence in occurrences}
        for repeat, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        )
    }


def reference_repeat_removal(rows: list[tuple], length: int) -> list[tuple]:
    texts = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(texts, key=lambda text: text[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    results = []
    for doc_id, sort_key, data in texts:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                removal_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
                spans,
            )
        )
    return results


def assert_removal_matches_reference(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = remove_repeats(make_documents_df(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(list, row.removed)))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_repeat_removal(rows, length), key=repr
    )


@given(
    st.dictionaries(
        st.text("ab\0", min_size=2, max_size=8).map(str.encode),
        st.integers(1, 2),
        min_size=1,
    )
)
def test_interval_scan_finds_all_maximal_repeats_and_occurrences(copy_counts):
    strings = list(copy_counts)
    data, offsets = flatten_to_bytes(pa.array(strings))
    suffixes = build_enhanced_suffix_array(data, offsets, np.diff(offsets) - 1)
    groups = find_maximal_repeat_groups(
        suffixes, np.array(list(copy_counts.values())), min_length=2
    )
    occurrences = list(zip(groups.string.tolist(), groups.offset.tolist()))
    actual = {
        strings[occurrences[first][0]][occurrences[first][1] :][:length]: set(
            occurrences[first:stop]
        )
        for length, first, stop in zip(groups.length, groups.bounds, groups.bounds[1:])
    }
    assert len(actual) == len(groups.length)
    assert actual == reference_maximal_repeats(list(copy_counts.items()), 2)


@pytest.mark.parametrize(
    ("length", "segments_per_anchor"), [(1, 1000), (12, 1000), (12, 3), (25, 0)]
)
def test_removal_from_random_texts(spark, length, segments_per_anchor):
    rng = Random(length)
    rows = [
        (rng.randrange(-9, 60), "".join(rng.choices("aaab\0é", k=rng.randrange(150))))
        for _ in range(80)
    ]
    assert_removal_matches_reference(
        spark, rows, length, segments_per_anchor=segments_per_anchor
    )


def test_removal_from_edge_case_rows(spark):
    passage = generate_text("shared", 30)
    long_text = generate_text("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} | {passage}"),
        (3, f"{passage} | {passage}"),
        (3, f"{passage}!"),
    ]
    rows += [
        (None, f"<{passage}>"),
        (None, generate_text(1, 20)),
        (None, generate_text(1, 20)),
        (4, passage[:49]),
        (5, passage[:50]),
    ]
    rows += [
        (6, long_text),
        (7, long_text[::-1] + long_text[90_000:]),
        (8, "z" * 70_000),
        (9, "z" * 51),
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 5)} {passage} {generate_text(-doc_id, 5)}")
        for doc_id in range(10, 60)
    ]
    assert_removal_matches_reference(spark, rows, 50, segments_per_anchor=20)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removal_from_empty_or_null_input(spark, rows):
    assert_removal_matches_reference(spark, rows, 50)


def test_half_window_repeats_produce_no_candidates(spark):
    rng = Random(2)
    phrases = [rng.randbytes(25) for _ in range(20)]
    rows = [
        (n, n, b"".join(rng.randbytes(20) + phrase for phrase in phrases))
        for n in range(10)
    ]
    texts = spark.createDataFrame(rows, "doc_id bigint, row bigint, text binary")
    assert [part.count() for part in segments.find_candidate_segments(texts, 50)] == [0]


def test_partitioned_removal_is_exact_and_keeps_only_spans_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MIN_PART_BYTES", 50_000)
    test_session = spark.newSession()
    default_root = scratch.shared_root(spark)
    monkeypatch.setattr(
        scratch,
        "shared_root",
        lambda session: str(tmp_path) if session is test_session else default_root,
    )
    assert_removal_matches_reference(
        test_session,
        [
            (n, f"{generate_text(n % 4, 100)} {generate_text(-n, 10)}")
            for n in range(20)
        ],
        50,
    )
    assert [path.name.rpartition("-")[0] for path in tmp_path.glob("*/*")] == ["spans"]


def test_group_includes_non_adjacent_occurrences(spark):
    passage = generate_text("shared", 30)[:50]
    rows = [
        (doc_id, f"{'<' * doc_id}{doc_id}{passage}{doc_id}") for doc_id in range(1, 8)
    ]
    actual = find_maximal_repeats(
        make_documents_df(spark, [*rows, (9, generate_text(9, 40))])
    ).collect()
    expected = [(passage.encode(), 7, 1, doc_id, doc_id + 1) for doc_id in range(1, 8)]
    assert sorted((bytes(row.repeat), *row[1:]) for row in actual) == expected


def test_groups_include_all_occurrences_in_corpus(spark):
    rng = Random(5)
    texts = ["".join(rng.choices("ab", k=120)) for _ in range(12)]
    actual = sorted(
        find_maximal_repeats(
            make_documents_df(spark, enumerate(texts)), 10, segments_per_anchor=40
        ).collect()
    )
    assert actual
    for repeat, group in groupby(actual, key=lambda row: row.repeat.decode()):
        occurrences = [
            (n, start)
            for n, text in enumerate(texts)
            for start in range(120)
            if text.startswith(repeat, start)
        ]
        assert [row[1:] for row in group] == [
            (len(occurrences), occurrences[0][0], *occurrence)
            for occurrence in occurrences
        ]


def collect_repeat_groups(
    spark, rows: list[tuple], *settings: int
) -> dict[bytes, list]:
    groups = defaultdict(list)
    for row in (
        find_maximal_repeats(make_documents_df(spark, rows), *settings)
        .orderBy("doc_id", "start")
        .collect()
    ):
        groups[bytes(row.repeat)].append((row.doc_id, row.start))
    return groups


@pytest.mark.parametrize("segments_per_anchor", [1000, 2])
def test_groups_are_globally_maximal_and_cover_all_repeated_windows(
    spark, segments_per_anchor
):
    rng = Random(7)
    fragments = [
        "".join(rng.choices("abcé\0", k=rng.randrange(3, 40))) for _ in range(6)
    ]
    texts = ["".join(rng.choices(fragments, k=4)) for _ in range(10)] + ["z" * 30]
    all_repeats = reference_maximal_repeats([(text.encode(), 1) for text in texts], 8)
    actual = collect_repeat_groups(
        spark, list(enumerate(texts)), 8, segments_per_anchor
    )
    assert actual == {repeat: sorted(all_repeats[repeat]) for repeat in actual}

    def get_max_count_per_window(groups: dict) -> dict[bytes, int]:
        sorted_repeats = sorted(groups, key=lambda repeat: len(groups[repeat]))
        return {
            repeat[i : i + 8]: len(groups[repeat])
            for repeat in sorted_repeats
            for i in range(len(repeat) - 7)
        }

    assert get_max_count_per_window(actual) == get_max_count_per_window(all_repeats)


def test_long_repeat_is_not_split_by_more_frequent_substring(spark):
    licence = generate_text("licence", 200)
    duplicate_text = generate_text("alone", 30)
    passage = f"{generate_text(1, 3000)}[{licence}]{generate_text(2, 3000)}"
    rows = [
        (1, passage),
        (2, f"é{passage}!"),
        (None, f"<{licence}>"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, None),
        (6, ""),
    ]
    licence_start = passage.index(licence)
    assert collect_repeat_groups(spark, rows) == {
        passage.encode(): [(1, 0), (2, 2)],
        licence.encode(): [(None, 1), (1, licence_start), (2, licence_start + 2)],
        duplicate_text.encode(): [(4, 0), (4, 0)],
    }


def test_empty_input_has_no_repeats(spark):
    assert collect_repeat_groups(spark, []) == {}


def test_sample_documents_match_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, spans in reference_repeat_removal(rows, 50)
    ]
    assert sorted(documents_without_repeats(spark, sample_dir).collect()) == sorted(
        expected
    )
