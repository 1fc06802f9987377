"""The configured runs: bronze folders to silver, and feed files all the way to silver."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.config import ConfigError, PipelineConfig
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.geocoding import (
    Geocoder,
    LookupGeocoder,
    StreetRegisterGeocoder,
)
from lodgewatch.plans.bronze.landing import load_bronze, read_bronze, write_bronze
from lodgewatch.plans.geocoding.service import (
    IncompleteGeocodingError,
    fetch_feed_addresses,
)
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.publish import publish_silver
from lodgewatch.plans.silver.resumable import RefreshAttempt, build_publication_report
from lodgewatch.plans.silver.transforms import select_silver_columns
from lodgewatch.scratch import materialize
from lodgewatch.session import run_concurrently
from lodgewatch.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The outputs written by a pipeline run."""

    silver: Mapping[str, DataFrame]
    rejected_files: DataFrame
    paths_written: tuple[str, ...]


def refresh_silver(spark: SparkSession, config: PipelineConfig) -> dict[str, DataFrame]:
    """Rebuild the silver tables from the bronze folders.

    Nothing is written unless all three folders are sound and, with an address service, every place has its answer.
    """
    bronze = read_bronze(spark, config)
    # The feeds are scanned several times, so parse each CSV directory once and materialize its columns as Parquet.
    feeds = run_concurrently(
        spark,
        lambda name: materialize(select_silver_columns(bronze[name], name), name),
        bronze,
    )
    silver = publish_silver(spark, feeds, _geocoder(spark, config, bronze), config)
    for name, dataset in config.datasets.items():
        log.info("Silver %s written to %s", name, dataset.silver)
    return silver


def run_pipeline(spark: SparkSession, config: PipelineConfig) -> RunReport:
    """Load the feed files into bronze, then rebuild silver from there."""
    _check_address_source(spark, config)
    rejected_files = load_bronze(spark, config)
    silver = refresh_silver(spark, config)
    table_paths = [
        path
        for dataset in config.datasets.values()
        for path in (dataset.bronze, dataset.silver)
    ]
    return RunReport(silver, rejected_files, (config.rejected_files, *table_paths))


def resume_refresh(
    spark: SparkSession, config: PipelineConfig, root: str, run: str
) -> DataFrame:
    """Start or resume a refresh that publishes each silver table atomically, and report what is visible to readers.

    Tables are written under `root` instead of the configured silver paths; read them with `read_published`.
    """
    bronze = read_bronze(spark, config)
    RefreshAttempt(spark, root, run, bronze, _geocoder(spark, config, bronze)).finish()
    return build_publication_report(spark, root)


def fetch_missing_addresses(spark: SparkSession, config: PipelineConfig) -> None:
    """Use today's remaining quota to geocode bronze locations that have no address service response yet."""
    if not config.address_service:
        raise ConfigError("No address_service is configured.")
    bronze = read_bronze(spark, config)
    _, pending_count = fetch_feed_addresses(
        config.address_service, bronze["crimes"], bronze["listings"]
    )
    log.info("%d places are still without an answer", pending_count)


def _check_address_source(spark: SparkSession, config: PipelineConfig) -> None:
    """Fail fast, before bronze is overwritten, if the API key or address table needed to build silver is missing."""
    if config.address_service:
        config.address_service.read_key()
    elif not files.exists(spark, config.address_points):
        raise ConfigError(
            f"The table of address_points does not exist: {config.address_points}"
        )


def _geocoder(
    spark: SparkSession, config: PipelineConfig, bronze: Mapping[str, DataFrame]
) -> Geocoder:
    if config.address_service:
        responses, pending_count = fetch_feed_addresses(
            config.address_service, bronze["crimes"], bronze["listings"]
        )
        if pending_count:
            raise IncompleteGeocodingError(
                f"The address service has not answered {pending_count} places yet, so silver was left as it is. "
                "The answers so far are kept; refresh again when the quota allows."
            )
        return LookupGeocoder(responses)
    return StreetRegisterGeocoder(spark.read.parquet(config.address_points))


def summarise_silver(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Compute silver control totals: record count and text length per zip code, or per listing for comments."""

    def summarise_by_zip(dataset: str, text_column: str, mtbc_sql: str) -> DataFrame:
        return (
            silver[dataset]
            .groupBy(
                F.lit(dataset).alias("dataset"), F.col("zip_code").alias("group_key")
            )
            .agg(
                F.count("*").alias("records"),
                F.expr(f"coalesce(sum(length({text_column})), 0) AS text_length"),
                F.expr(f"double(max({mtbc_sql})) AS mtbc_in_days"),
            )
        )

    comment_totals = silver["comments"].selectExpr(
        "'comments' AS dataset",
        "listing_id AS group_key",
        "bigint(size(all_comments)) AS records",
        "aggregate(all_comments, 0L, (total, text) -> total + length(text)) AS text_length",
    )
    return union_all(
        [
            summarise_by_zip("listings", "description", "NULL"),
            summarise_by_zip("crimes", "crime_description", "mtbc_in_days"),
            comment_totals,
        ]
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed tables as bronze CSV, rebuild silver from those directories and return its control totals."""
    config = PipelineConfig.for_folders(data_dir, output_path(spark, output_dir))
    write_bronze(spark, JobInputs(spark, data_dir).feeds, config)
    return summarise_silver(refresh_silver(spark, config))


def landing_to_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the downloaded feed files, skipping invalid ones, and return silver control totals."""
    config = PipelineConfig.for_folders(
        data_dir, output_path(spark, output_dir), strict=False
    )
    return summarise_silver(run_pipeline(spark, config).silver)
