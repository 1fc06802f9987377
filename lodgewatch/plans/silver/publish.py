"""Jobs that publish the silver tables from the bronze tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.config import PipelineConfig
from lodgewatch.operators.catalog import describe_columns
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.geocoding import Geocoder
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver import transforms
from lodgewatch.session import run_concurrently
from lodgewatch.sources.tables import overwrite_table

COMMENTS_PER_PAGE = 100


def publish_silver(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    geocoder: Geocoder,
    config: PipelineConfig,
) -> dict[str, DataFrame]:
    """Overwrite the three silver tables from the column-pruned feeds and return the written tables."""
    addresses = transforms.geocode_feeds(geocoder, feeds["listings"], feeds["crimes"])

    def publish(dataset: str) -> DataFrame:
        df = transforms.build_silver(dataset, feeds[dataset], addresses)
        return overwrite_table(
            df, config.datasets[dataset].silver, config.silver_format, config.file_count
        )

    return run_concurrently(spark, publish, feeds)


def silver_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings that were successfully reverse geocoded to a street address and zip code."""
    inputs = JobInputs(spark, data_dir)
    df = transforms.build_listings(
        inputs.trimmed("listings"), inputs.addresses("listings")
    )
    return overwrite_table(df, output_path(spark, output_dir, "silver", "listings"))


def silver_crimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish crimes with address, event time, gap since the zip code's previous crime and mean time between crimes."""
    inputs = JobInputs(spark, data_dir)
    df = transforms.build_crimes(inputs.trimmed("crimes"), inputs.addresses("crimes"))
    return overwrite_table(df, output_path(spark, output_dir, "silver", "crimes"))


def silver_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per listing with all its guest comments in date order."""
    df = transforms.build_comments(JobInputs(spark, data_dir).trimmed("comments"))
    return overwrite_table(df, output_path(spark, output_dir, "silver", "comments"))


def silver_comment_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each listing's comments in pages of `COMMENTS_PER_PAGE` to keep row size bounded."""
    df = transforms.build_comment_pages(
        JobInputs(spark, data_dir).trimmed("comments"), COMMENTS_PER_PAGE
    )
    return overwrite_table(
        df, output_path(spark, output_dir, "silver", "comment_pages")
    )


def silver_column_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three silver tables and list the name, type and comment of every stored column."""
    inputs = JobInputs(spark, data_dir)
    config = PipelineConfig.for_folders(data_dir, output_path(spark, output_dir))
    feeds = {dataset: inputs.trimmed(dataset) for dataset in config.datasets}
    return union_all(
        describe_columns(table).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, table in publish_silver(
            spark, feeds, inputs.register, config
        ).items()
    )
