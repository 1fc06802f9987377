"""Tests for configured pipeline runs from feed files to silver, including failure handling and resuming."""

import gzip
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
import yaml

from lodgewatch import cli, jobs
from lodgewatch.config import AddressServiceConfig, ConfigError, PipelineConfig
from lodgewatch.operators.cleaning import MissingColumnsError
from lodgewatch.plans.bronze.landing import FailedDownloadError, load_bronze
from lodgewatch.plans.geocoding.service import IncompleteGeocodingError
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.plans.silver.dictionary import COLUMN_COMMENTS
from lodgewatch.plans.silver.refresh import (
    fetch_missing_addresses,
    refresh_silver,
    run_pipeline,
)
from lodgewatch.plans.silver.resumable import RefreshAttempt, read_published
from lodgewatch.schemas import CRIME_COLUMNS, DATASETS
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    runs,
    read_table_records,
)
from tests.plain_csv import read_dataset, read_file
from tests.tables import (
    DEFAULT_LOCATION,
    DEFAULT_ADDRESS,
    make_address,
    as_csv,
    comment,
    make_crime,
    make_feed_file,
    make_listing,
    make_response_body,
    write_tables,
)

TABLES = {"listings": "listings", "crimes": "crimes", "comments": "listing_comments"}
FEEDS = {
    "listings": [make_listing(7, name=None)],
    "crimes": [make_crime(1, "2021-03-01"), make_crime(2, "2021-03-05")],
    "comments": [comment(2, "7", 'Said "hi",\nleft'), comment(1, "7", None)],
}


def compute_control_totals(data_dir: str) -> list[tuple]:
    """Compute the expected control totals from the reference SQL for the silver tables."""
    texts, means = {}, {}
    for row in run_reference_query(data_dir, "silver_listings"):
        texts.setdefault(("listings", row.zip_code), []).append(row.description)
    for row in run_reference_query(data_dir, "silver_crimes"):
        texts.setdefault(("crimes", row.zip_code), []).append(
            row.crime_description or ""
        )
        means["crimes", row.zip_code] = row.mtbc_in_days
    texts |= {
        ("comments", row.listing_id): row.all_comments
        for row in run_reference_query(data_dir, "silver_comments")
    }
    return [
        (*group, len(values), sum(map(len, values)), means.get(group))
        for group, values in texts.items()
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture
def config(tmp_path: Path) -> PipelineConfig:
    """Return a non-strict config with one valid file per dataset and one failed download."""
    files = [
        make_feed_file(file_id, name, as_csv(name, FEEDS[name]))
        for file_id, name in enumerate(DATASETS)
    ]
    files.append(make_feed_file(9, "crimes", None, status=503))
    data_dir = write_tables(
        tmp_path / "data", feed_files=files, address_points=[make_address()]
    )
    return PipelineConfig.for_folders(data_dir, str(tmp_path / "lake"), strict=False)


def write_bronze_files(config: PipelineConfig, crime_columns: list[str]) -> None:
    for name, dataset in config.datasets.items():
        Path(dataset.bronze).mkdir(parents=True)
        content = as_csv(name, FEEDS[name], crime_columns if name == "crimes" else None)
        Path(dataset.bronze, "feed.csv").write_bytes(content)


@runs("bronze_to_silver", "awkward", "sample")
def test_bronze_to_silver_only_converts_empty_strings_to_null(
    data_dir, result, tmp_path
):
    tables = {
        table: [
            {name: value or None for name, value in row.items()}
            for row in read_table_records(data_dir, table)
        ]
        for table in TABLES.values()
    }
    reference_dir = write_tables(
        tmp_path,
        address_points=read_table_records(data_dir, "address_points"),
        **tables,
    )
    assert_same_rows(result.rows, compute_control_totals(reference_dir))


@runs("landing_to_silver", "awkward", "sample")
def test_landing_to_silver_applies_silver_rules_to_loaded_records(
    data_dir, result, tmp_path
):
    tables = {
        table: read_dataset(read_table_records(data_dir, "feed_files"), dataset)
        for dataset, table in TABLES.items()
    }
    reference_dir = write_tables(
        tmp_path,
        address_points=read_table_records(data_dir, "address_points"),
        **tables,
    )
    assert_same_rows(result.rows, compute_control_totals(reference_dir))


@runs("silver_column_catalog", "awkward", "empty")
def test_catalog_lists_stored_column_comments(result):
    expected = [
        (dataset, name, position, text)
        for dataset, comments in COLUMN_COMMENTS.items()
        for position, (name, text) in enumerate(comments.items(), start=1)
    ]
    assert_same_rows(
        [
            (row.dataset, row.column_name, row.position, row.comment)
            for row in result.rows
        ],
        expected,
    )
    assert {row.data_type for row in result.rows} == {
        "string",
        "double",
        "timestamp_ntz",
        "array<string>",
    }


def test_rerun_is_idempotent_and_writes_one_file_per_table(spark, config):
    config = replace(config, single_file=True)
    run_pipeline(spark, config)
    report = run_pipeline(spark, config)

    assert report.rejected_files.select("file_id", "reason").collect() == [
        (9, "http_error")
    ]
    assert report.silver["listings"].collect() == [
        (
            "7",
            "None",
            *DEFAULT_LOCATION,
            "Private room",
            "100",
            DEFAULT_ADDRESS,
            "90001",
        )
    ]
    assert report.silver["comments"].collect() == [("7", ["None", 'Said "hi",\nleft'])]
    gaps_df = report.silver["crimes"].select("id_crime", "diff_days", "mtbc_in_days")
    assert_same_rows(gaps_df.collect(), [("1", None, 4.0), ("2", 4.0, 4.0)])
    assert all(
        field.metadata["comment"]
        for table in report.silver.values()
        for field in table.schema
    )
    assert [
        len(list(Path(path).glob("part-*"))) for path in report.paths_written[1:]
    ] == [1] * 6


def test_strict_mode_fails_before_any_write(spark, config, tmp_path):
    with pytest.raises(FailedDownloadError, match="status 503"):
        load_bronze(spark, replace(config, strict=True))
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize(
    ("comment_files", "message"),
    [
        (
            [make_feed_file(5, "comments", None, status=404)],
            r"comments-5.csv is faulty \(http_error, status 404\)",
        ),
        ([make_feed_file(5, "comments", b"other,header\n")], "missing_column"),
        ([], "comments has no file"),
    ],
)
def test_bad_download_leaves_tables_unchanged_by_default(
    spark, config, tmp_path, comment_files, message
):
    write_bronze_files(config, list(CRIME_COLUMNS))
    Path(config.datasets["crimes"].silver, "earlier").mkdir(parents=True)
    mtimes_before = get_file_mtimes(tmp_path / "lake")
    valid_files = [
        make_feed_file(file_id, name, as_csv(name, []))
        for file_id, name in enumerate(["listings", "crimes"])
    ]
    data_dir = write_tables(
        tmp_path / "later",
        feed_files=valid_files + comment_files,
        address_points=[make_address()],
    )
    with pytest.raises(FailedDownloadError, match=message):
        run_pipeline(
            spark, PipelineConfig.for_folders(data_dir, str(tmp_path / "lake"))
        )
    assert get_file_mtimes(tmp_path / "lake") == mtimes_before


@runs("strict_feed_refresh", "awkward", "sample")
def test_strict_runs_publish_all_or_nothing(data_dir, result, tmp_path):
    files = [
        file
        for file in read_table_records(data_dir, "feed_files")
        if file["dataset"] in DATASETS
    ]
    valid_files = [file for file in files if read_file(file)[0] == "ok"]
    early_files = [
        file for file in valid_files if file["fetched_at"] < datetime(2024, 7, 4)
    ]
    expected, row_counts = [], dict.fromkeys(DATASETS, (0, 0))
    for run, input_files in enumerate([early_files, files, valid_files], start=1):
        rejected_file_datasets = [
            file["dataset"] for file in input_files if file not in valid_files
        ]
        if (
            published := not rejected_file_datasets
            and len({file["dataset"] for file in input_files}) == 3
        ):
            tables = {
                table: read_dataset(input_files, dataset)
                for dataset, table in TABLES.items()
            }
            reference_dir = write_tables(
                tmp_path / str(run),
                address_points=read_table_records(data_dir, "address_points"),
                **tables,
            )
            row_counts = {
                name: (
                    len(tables[TABLES[name]]),
                    len(run_reference_query(reference_dir, f"silver_{name}")),
                )
                for name in DATASETS
            }
        expected += [
            (
                run,
                name,
                published,
                rejected_file_datasets.count(name),
                *row_counts[name],
            )
            for name in DATASETS
        ]
    assert_same_rows(result.rows, expected)


def test_missing_address_register_fails_before_any_write(spark, config, tmp_path):
    with pytest.raises(ConfigError, match="address_points"):
        run_pipeline(spark, replace(config, address_points=str(tmp_path / "nowhere")))
    assert not (tmp_path / "lake").exists()


def test_missing_bronze_directory_or_column_fails_before_any_write(
    spark, config, tmp_path
):
    with pytest.raises(FileNotFoundError, match="bronze folder"):
        refresh_silver(spark, config)
    write_bronze_files(config, [name for name in CRIME_COLUMNS if name != "mocodes"])
    with pytest.raises(
        MissingColumnsError, match="Bronze crimes lacks the required columns: mocodes"
    ):
        refresh_silver(spark, config)
    assert not (tmp_path / "lake" / "silver").exists()


def test_silver_is_written_in_configured_format(spark, config):
    write_bronze_files(config, list(CRIME_COLUMNS))
    refresh_silver(spark, replace(config, silver_format="orc"))
    assert [
        spark.read.orc(dataset.silver).count() for dataset in config.datasets.values()
    ] == [1, 2, 1]


@pytest.fixture
def service(tmp_path, monkeypatch) -> AddressServiceConfig:
    # Use a dummy API key and a file endpoint, so every request gets the same response without network access.
    monkeypatch.setenv("MADE_UP_KEY", "not-a-key")
    (tmp_path / "reply.json").write_text(make_response_body("2 Oak St, CA 90002"))
    endpoint = f"{tmp_path.as_uri()}/reply.json#"
    return AddressServiceConfig(
        endpoint, "MADE_UP_KEY", str(tmp_path / "replies"), daily_quota=5
    )


def test_insufficient_quota_leaves_silver_unchanged(spark, config, service, tmp_path):
    config = replace(config, address_points=None, address_service=service)
    write_bronze_files(config, list(CRIME_COLUMNS))
    refresh_silver(spark, config)
    mtimes_before = get_file_mtimes(tmp_path / "lake" / "silver")
    new_location_crimes = [make_crime(10 + i, at=(30 + i, -118)) for i in range(7)]
    Path(config.datasets["crimes"].bronze, "more.csv").write_bytes(
        as_csv("crimes", new_location_crimes)
    )

    with pytest.raises(IncompleteGeocodingError, match="not answered 3 places"):
        refresh_silver(spark, config)
    assert get_file_mtimes(tmp_path / "lake" / "silver") == mtimes_before
    config = replace(config, address_service=replace(service, daily_quota=8))
    assert refresh_silver(spark, config)["crimes"].count() == 9


def test_silver_can_geocode_with_address_service(spark, config, service):
    config = replace(config, address_points=None, address_service=service)
    write_bronze_files(config, list(CRIME_COLUMNS))

    fetch_missing_addresses(spark, config)
    assert [
        row.zip_code for row in refresh_silver(spark, config)["crimes"].collect()
    ] == ["90002", "90002"]
    assert spark.read.parquet(service.reply_log).count() == 1


def test_extra_index_columns_are_ignored(spark, config):
    write_bronze_files(config, ["", "_c0", "Unnamed: 0", *CRIME_COLUMNS])
    crimes_df = refresh_silver(spark, config)["crimes"]
    assert (crimes_df.columns, crimes_df.count()) == (
        list(COLUMN_COMMENTS["crimes"]),
        2,
    )


def test_readers_never_see_unpublished_writes(spark, tmp_path):
    tables = {table: FEEDS[dataset] for dataset, table in TABLES.items()}
    inputs = JobInputs(
        spark,
        write_tables(tmp_path / "data", address_points=[make_address()], **tables),
    )
    root = tmp_path / "editions"
    doubled_feeds = {dataset: df.union(df) for dataset, df in inputs.feeds.items()}

    def make_attempt() -> RefreshAttempt:
        return RefreshAttempt(
            spark, str(root), "tuesday", doubled_feeds, inputs.register
        )

    def count_published_rows() -> list[int]:
        return [
            read_published(spark, str(root), dataset).count()
            for dataset in ("listings", "crimes")
        ]

    RefreshAttempt(spark, str(root), "monday", inputs.feeds, inputs.register).finish()
    interrupted_attempt = make_attempt()
    interrupted_attempt.publish(interrupted_attempt.write("listings"))
    interrupted_attempt.write("crimes")
    assert count_published_rows() == [2, 2]

    listing_mtimes = get_file_mtimes(root / "listings")
    make_attempt().finish()
    assert count_published_rows() == [2, 4]
    assert get_file_mtimes(root / "listings") == listing_mtimes

    all_mtimes = get_file_mtimes(root)
    make_attempt().finish()
    assert get_file_mtimes(root) == all_mtimes


def test_cli_runs_pipeline_from_config_file(spark, config, tmp_path):
    datasets = {}
    for name, dataset in config.datasets.items():
        feed_path = tmp_path / f"{name}.csv.gz"
        feed_path.write_bytes(gzip.compress(as_csv(name, FEEDS[name])))
        datasets[name] = {
            "urls": str(feed_path),
            "bronze": dataset.bronze,
            "silver": dataset.silver,
        }
    settings = {
        "datasets": datasets,
        "rejected_files": config.rejected_files,
        "address_points": config.address_points,
    }
    config_path = tmp_path / "pipeline.yaml"
    config_path.write_text(yaml.safe_dump(settings))

    assert cli.main(["run", str(config_path)]) == 0
    assert (
        cli.main(["resume", str(config_path), str(tmp_path / "editions"), "monday"])
        == 0
    )
    published = read_published(spark, str(tmp_path / "editions"), "crimes").collect()
    assert len(published) == 2
    assert_same_rows(
        spark.read.parquet(config.datasets["crimes"].silver).collect(), published
    )


def test_cli_runs_single_job(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", address_points=[make_address()])
    assert (
        cli.main(
            ["job", "address_zip_codes", data_dir, "--save", str(tmp_path / "zips")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "zips")).collect() == [(1, "90001")]


def test_cli_lists_jobs_and_reports_errors(capsys, tmp_path):
    assert cli.main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__
    assert cli.main(["run", str(tmp_path / "absent.yaml")]) == 1
    assert "Cannot read the configuration" in capsys.readouterr().err
    assert cli.main(["job", "silver_crimes", str(tmp_path)]) == 1
    assert "--output-dir" in capsys.readouterr().err
