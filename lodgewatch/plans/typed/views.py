"""Typed views over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.operators.cleaning import drop_unparseable
from lodgewatch.plans.inputs import JobInputs


def listing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast listing coordinates to doubles, dropping rows where either is not numeric. Ranges are not validated."""
    return drop_unparseable(
        JobInputs(spark, data_dir).listings.select("id", *COORDINATE_COLUMNS),
        COORDINATE_COLUMNS,
    )


def crime_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crime's occurrence timestamp, parsed from the feed's separate date and time strings."""
    return JobInputs(spark, data_dir).typed_crimes.select("id_crime", "occur_timestamp")


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per listing, with its zip code where available."""
    return JobInputs(spark, data_dir).zipped_listings


def typed_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per crime report, including reports filtered out of silver."""
    return JobInputs(spark, data_dir).zipped_crimes


def typed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per guest comment, excluding record fragments, duplicates and superseded versions."""
    return JobInputs(spark, data_dir).typed_comments
