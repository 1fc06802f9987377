"""Tests for feed validation and ingestion against the reference parser. The malformed files are synthetic."""

import gzip
import io
from collections import Counter, defaultdict
from random import Random

import pytest

from lodgewatch.plans.bronze.exports import export_by_area, build_export_manifest
from lodgewatch.schemas import COMMENT_COLUMNS, DATASETS, FEED_COLUMNS
from lodgewatch.sources.csv_folders import (
    overwrite_csv,
    overwrite_partitioned_csv,
    overwrite_single_file_partitions,
    read_csv,
)
from lodgewatch.sources.downloads import (
    NO_RESPONSE_STATUS,
    fetch_feed_blocks,
    http_get,
    http_open_with_retries,
)
from lodgewatch.sources.feeds import ValidatedFeeds, unpack
from tests.comparison import assert_same_rows, runs, read_table_records
from tests.plain_csv import read_dataset, read_file, read_text, split_records
from tests.tables import as_csv, comment, make_crime, make_feed_file, make_df

CSV_FRAGMENTS = [
    "a",
    "bc",
    "é",
    "🙂",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "\t",
    "\0",
    "\ufeff",
    "\u2028",
]


def generate_random_rows(count: int) -> list[list[str]]:
    rng = Random(count)
    return [
        [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
            for _ in COMMENT_COLUMNS
        ]
        for _ in range(count)
    ]


@runs("feed_file_audit", "awkward", "sample")
def test_audit_matches_reference_parser(data_dir, result):
    expected = []
    for file in read_table_records(data_dir, "feed_files"):
        outcome, records = read_file(file)
        expected.append(
            (
                file["file_id"],
                file["dataset"],
                outcome,
                len(records) if outcome == "ok" else None,
            )
        )
    assert_same_rows(
        [(row.file_id, row.dataset, row.outcome, row.records) for row in result.rows],
        expected,
    )


@runs("landing_to_bronze", "awkward", "sample")
def test_bronze_contains_all_records_from_valid_files(data_dir, result):
    files = read_table_records(data_dir, "feed_files")
    expected = [
        (name, list(record.values()))
        for name in DATASETS
        for record in read_dataset(files, name)
    ]
    assert_same_rows(result.rows, expected)


@runs("stream_feed_to_bronze", "awkward", "sample")
def test_stream_deduplicates_files_by_content(data_dir, result):
    files = read_table_records(data_dir, "feed_files")
    expected = []
    for dataset, file_count in Counter(file["dataset"] for file in files).items():
        valid_files = [
            file
            for file in files
            if file["dataset"] == dataset and read_file(file)[0] == "ok"
        ]
        distinct_files = list({file["content"]: file for file in valid_files}.values())
        record_count = len(read_dataset(distinct_files, dataset))
        expected.append(
            (
                dataset,
                file_count,
                file_count - len(valid_files),
                len(distinct_files),
                len(valid_files) - len(distinct_files),
                record_count,
            )
        )
    assert_same_rows(result.rows, expected)


@runs("feed_header_drift", "awkward", "large_sample")
def test_header_drift_lists_distinct_headers_of_readable_files(data_dir, result):
    fetch_times_by_header = defaultdict(list)
    expected = []
    for file in read_table_records(data_dir, "feed_files"):
        if file["dataset"] in DATASETS and read_file(file)[0] in (
            "ok",
            "bad_csv",
            "missing_column",
        ):
            for header in split_records(read_text(file))[0][:1]:
                fetch_times_by_header[file["dataset"], *header].append(
                    file["fetched_at"]
                )
    for (dataset, *header), fetch_times in fetch_times_by_header.items():
        expected_columns, actual_columns = FEED_COLUMNS[dataset], list(
            dict.fromkeys(header)
        )
        missing = [name for name in expected_columns if name not in actual_columns]
        extra = [name for name in actual_columns if name not in expected_columns]
        positions = [
            expected_columns.index(name)
            for name in actual_columns
            if name in expected_columns
        ]
        expected.append(
            (
                dataset,
                header,
                len(fetch_times),
                min(fetch_times),
                max(fetch_times),
                missing,
                extra,
                positions != sorted(positions),
            )
        )
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_random_csv_matches_reference_parser_for_any_block_size(spark, block_bytes):
    rng, rows = Random(block_bytes), []
    for file_id in range(400):
        content = (
            as_csv("comments", [])
            + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(60))).encode()
        )
        use_gzip = file_id % 2
        rows.append(
            make_feed_file(
                file_id,
                "comments",
                *((gzip.compress(content), "gz") if use_gzip else (content, "csv")),
            )
        )
    feed_files_df = make_df(spark, "feed_files", rows)
    files = [row.asDict() for row in feed_files_df.collect()]

    feeds = ValidatedFeeds(unpack(feed_files_df, block_bytes))
    expected_outcomes = [(file["file_id"], read_file(file)[0]) for file in files]
    assert {outcome for _, outcome in expected_outcomes} == {"ok", "bad_csv"}
    assert_same_rows(
        feeds.files.select("file_id", "outcome").collect(), expected_outcomes
    )
    assert_same_rows(
        feeds.records("comments").collect(),
        map(dict.values, read_dataset(files, "comments")),
    )


def test_large_file_is_split_into_blocks(spark):
    content = as_csv(
        "comments", [comment(i, "7", 'say "hi",\nthen go') for i in range(2000)]
    )
    blocks = unpack(
        make_df(spark, "feed_files", [make_feed_file(1, "comments", content)]),
        block_bytes=1000,
    ).collect()
    assert max(len(row.block) for row in blocks) < 2000
    assert (
        b"".join(row.block for row in sorted(blocks, key=lambda row: row.block_number))
        == content
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, compression):
    rows = generate_random_rows(3000)
    rows += [
        [None] * 6,
        list(COMMENT_COLUMNS),
        ["007", "NaN", "null", "1e3", "N/A", "long " * 400_000],
    ]
    overwrite_csv(
        make_df(spark, "listing_comments", rows),
        str(tmp_path),
        compression,
        file_count=3,
    )
    expected = [[value or None for value in row] for row in rows]
    assert_same_rows(
        read_csv(spark, str(tmp_path), COMMENT_COLUMNS).collect(), expected
    )


def test_read_csv_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_export_overwrites_previous_output(spark, tmp_path):
    for area in ("01", "02"):
        df = make_df(
            spark, "id string, area string", [(str(i), area) for i in range(50)]
        )
        overwrite_single_file_partitions(df.repartition(4), str(tmp_path), "area")
    assert [path.parent.name for path in tmp_path.rglob("*.csv")] == ["area=02"]


@pytest.mark.parametrize(
    "write", [overwrite_partitioned_csv, overwrite_single_file_partitions]
)
def test_partitioned_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, write):
    rows = [[*row[:2], f"0{i % 3}"] for i, row in enumerate(generate_random_rows(3000))]
    write(
        make_df(spark, "a string, b string, area string", rows).repartition(5),
        str(tmp_path),
        "area",
    )
    expected = [[value or None for value in row] for row in rows]
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["a", "b", "area"]).collect(), expected
    )


def test_export_writes_one_file_per_area_for_arbitrary_values(spark, tmp_path):
    areas = [
        "01",
        "1",
        "a",
        "A",
        "a/b=%",
        "Центральный полицейский округ",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ]
    reports = [make_crime(i, area=area) for i, area in enumerate([*areas, "", None])]
    export_by_area(make_df(spark, "crimes", reports), str(tmp_path))
    manifest_df = build_export_manifest(spark, str(tmp_path)).select(
        "area", "files", "records"
    )
    assert_same_rows(
        manifest_df.collect(), [*((area, 1, 1) for area in areas), ("unknown", 1, 2)]
    )
    assert (tmp_path / "area=01").exists()


def test_failed_download_returns_status_instead_of_raising(tmp_path):
    (tmp_path / "there.csv").write_bytes(b"a\n1\n")
    responses = [
        http_get((tmp_path / name).as_uri()) for name in ("there.csv", "gone.csv")
    ]
    assert responses == [(200, b"a\n1\n"), (NO_RESPONSE_STATUS, None)]


def test_truncated_body_is_treated_as_no_response(monkeypatch):
    class TruncatedResponse(io.BytesIO):
        status, length = 200, 5

    monkeypatch.setattr(
        "urllib.request.urlopen", lambda url, timeout: TruncatedResponse(b"a\n1\n")
    )
    assert http_get("https://feeds.example/a.csv") == (NO_RESPONSE_STATUS, None)


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([503, 200], 200), ([404, 200], 404), ([NO_RESPONSE_STATUS, 429, 502], 502)],
)
def test_retries_only_transient_errors(monkeypatch, statuses, final):
    status_iter = iter(statuses)
    monkeypatch.setattr(
        "lodgewatch.sources.downloads.http_open", lambda url: (next(status_iter), None)
    )
    assert http_open_with_retries("https://feeds.example/a.csv", pauses=[0, 0]) == (
        final,
        None,
    )


def test_http_feeds_are_fetched_and_validated(spark, monkeypatch):
    content = io.BytesIO(gzip.compress(as_csv("comments", [comment(1, "7", "Fine")])))
    responses = {
        "https://feeds.example/a.csv.gz": (200, content),
        "https://feeds.example/b.csv": (404, io.BytesIO()),
    }
    monkeypatch.setattr("lodgewatch.sources.downloads.http_open", responses.get)
    feeds = ValidatedFeeds(fetch_feed_blocks(spark, {"comments": list(responses)}))
    assert_same_rows(
        feeds.files.select("outcome", "records").collect(),
        [("ok", 1), ("http_error", None)],
    )


def test_landing_files_are_read_by_glob_pattern(spark, tmp_path):
    content = as_csv("comments", [comment(1, "7", "Fine")])
    landing_files = {
        "a é 5%.csv": content,
        "b.csv.gz": gzip.compress(content),
        "c.csv.gz": content,
    }
    for name, data in landing_files.items():
        (tmp_path / name).write_bytes(data)
    feeds = ValidatedFeeds(
        fetch_feed_blocks(spark, {"comments": [f"{tmp_path}/*.csv*"]})
    )
    assert [row.comments for row in feeds.records("comments").collect()] == [
        "Fine",
        "Fine",
    ]
    assert "bad_gzip" in {row.outcome for row in feeds.files.collect()}


def test_file_exceeding_binary_max_length_is_read_in_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    (tmp_path / "large.csv").write_bytes(
        as_csv("comments", [comment(i, "7", "Two\nlines") for i in range(3000)])
    )
    blocks_df = fetch_feed_blocks(
        session, {"comments": [str(tmp_path)]}, block_bytes=1000
    )
    assert max(len(row.block) for row in blocks_df.collect()) < 2000
    assert ValidatedFeeds(blocks_df).records("comments").count() == 3000
