"""Ingestion of feed files into one bronze CSV directory per dataset."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.config import PipelineConfig
from lodgewatch.operators.cleaning import require_columns
from lodgewatch.operators.combine import union_all
from lodgewatch.plans.inputs import output_path
from lodgewatch.schemas import FEED_COLUMNS
from lodgewatch.session import run_concurrently
from lodgewatch.sources import files
from lodgewatch.sources.csv_folders import overwrite_csv, read_csv
from lodgewatch.sources.downloads import fetch_feed_blocks
from lodgewatch.sources.feeds import ValidatedFeeds, validate_feed_files, unpack
from lodgewatch.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

MAX_REPORTED_ERRORS = 20


class FailedDownloadError(ConnectionError):
    """Raised in strict mode if a dataset has no files or any file is invalid. `rejected_files` lists all rejects."""

    def __init__(self, message: str, rejected_files: DataFrame):
        super().__init__(message)
        self.rejected_files = rejected_files


def load_feed_blocks(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Return the unpacked files from the configured downloads table and from a fresh fetch of the dataset URLs."""
    sources = (
        [unpack(spark.read.parquet(config.feed_files))] if config.feed_files else []
    )
    if urls := {
        name: dataset.urls for name, dataset in config.datasets.items() if dataset.urls
    }:
        sources.append(fetch_feed_blocks(spark, urls))
    return union_all(sources)


def load_bronze(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Overwrite the bronze folders with the records of all sound files; store and return the list of the others.

    Every file is judged before anything is written, so a strict run that stops leaves all tables as they were.
    """
    feeds = ValidatedFeeds(load_feed_blocks(spark, config))
    rejected = feeds.files.filter("outcome != 'ok'").selectExpr(
        "file_id", "dataset", "url", "outcome AS reason"
    )
    if config.strict and (errors := _list_feed_errors(feeds.files, config)):
        raise FailedDownloadError(f"Nothing was loaded: {'; '.join(errors)}.", rejected)

    write_bronze(
        spark, {dataset: feeds.records(dataset) for dataset in config.datasets}, config
    )
    rejected = overwrite_table(rejected, config.rejected_files)
    for reason, count in sorted(rejected.groupBy("reason").count().collect()):
        log.warning(
            "%d files rejected as %s; they are listed in %s",
            count,
            reason,
            config.rejected_files,
        )
    return rejected


def _list_feed_errors(validated_files: DataFrame, config: PipelineConfig) -> list[str]:
    conditions = [
        "outcome != 'ok'",
        *(f"dataset = '{dataset}'" for dataset in config.datasets),
    ]
    invalid_count, *file_counts = validated_files.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()
    errors = [
        f"{dataset} has no file"
        for dataset, count in zip(config.datasets, file_counts)
        if not count
    ]
    if invalid_count:
        reported_files = (
            validated_files.filter("outcome != 'ok'")
            .orderBy("file_id")
            .take(MAX_REPORTED_ERRORS)
        )
        errors += [
            f"{file.url} is faulty ({file.outcome}, status {file.status_code})"
            for file in reported_files
        ]
    if invalid_count > MAX_REPORTED_ERRORS:
        errors.append(f"so are {invalid_count - MAX_REPORTED_ERRORS} more files")
    return errors


def write_bronze(
    spark: SparkSession, records: Mapping[str, DataFrame], config: PipelineConfig
) -> None:
    """Overwrite the bronze folder of each dataset."""

    def write_dataset(dataset: str) -> None:
        overwrite_csv(
            records[dataset],
            config.datasets[dataset].bronze,
            file_count=config.file_count,
        )
        log.info("Bronze %s written to %s", dataset, config.datasets[dataset].bronze)

    run_concurrently(spark, write_dataset, records)


def read_bronze(spark: SparkSession, config: PipelineConfig) -> dict[str, DataFrame]:
    """The bronze folders as text columns, by dataset name. A missing folder or column is an error."""

    def read_dataset(dataset: str) -> DataFrame:
        path = config.datasets[dataset].bronze
        if not files.exists(spark, path):
            raise FileNotFoundError(
                f"The bronze folder of {dataset} does not exist: {path}"
            )
        return require_columns(
            read_csv(spark, path), FEED_COLUMNS[dataset], f"Bronze {dataset}"
        )

    return run_concurrently(spark, read_dataset, config.datasets)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the status, compression, encoding, header and CSV format of each downloaded file without loading it."""
    validated_files = validate_feed_files(
        unpack(read_table(spark, data_dir, "feed_files"))
    )
    return validated_files.select("file_id", "dataset", "is_gzip", "outcome", "records")


def landing_to_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid downloads into bronze and return each stored record as a dataset name and an array of fields."""
    config = PipelineConfig.for_folders(
        data_dir, output_path(spark, output_dir), strict=False
    )
    load_bronze(spark, config)
    return union_all(
        df.selectExpr(
            f"'{dataset}' AS dataset",
            f"array({', '.join(FEED_COLUMNS[dataset])}) AS fields",
        )
        for dataset, df in read_bronze(spark, config).items()
    )
