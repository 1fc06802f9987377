"""Address and zip code lookups against the street register."""

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.functions.text import extract_zip
from lodgewatch.operators.cleaning import keep_valid_locations
from lodgewatch.operators.geocoding import (
    INPUT_COORDINATE_COLUMNS,
    Geocoder,
    StreetRegisterGeocoder,
)
from lodgewatch.operators.spreading import propagate_labels
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

NEIGHBOUR_RADIUS_M = 200.0


def get_feed_coordinates(crimes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct pairs of raw coordinate strings across both feeds."""
    return (
        listings.select(*COORDINATE_COLUMNS)
        .union(crimes.select("lat", "lon"))
        .distinct()
    )


def match_addresses(
    coordinates: DataFrame, register: StreetRegisterGeocoder
) -> DataFrame:
    """Left join each pair of raw coordinate strings to its nearest address point in range."""
    coordinates = materialize(coordinates, "coordinates")
    matches = register.lookup(
        keep_valid_locations(
            coordinates.toDF(*INPUT_COORDINATE_COLUMNS), *INPUT_COORDINATE_COLUMNS
        ),
        INPUT_COORDINATE_COLUMNS,
    ).drop(*COORDINATE_COLUMNS)
    return coordinates.join(
        matches.withColumnsRenamed(
            dict(zip(INPUT_COORDINATE_COLUMNS, COORDINATE_COLUMNS))
        ),
        list(COORDINATE_COLUMNS),
        "left",
    )


def fill_zips(
    coordinates: DataFrame, geocoder: Geocoder, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Impute each missing zip from the geocoded location the fewest `hops` away, breaking ties by lowest zip."""
    locations = materialize(keep_valid_locations(coordinates).distinct(), "places")
    zips = geocoder.lookup(locations, COORDINATE_COLUMNS).select(
        *COORDINATE_COLUMNS, extract_zip("address").alias("label")
    )
    seeds = materialize(zips.filter("label IS NOT NULL"), "geocoded")
    filled = propagate_labels(
        seeds, locations.join(seeds, list(COORDINATE_COLUMNS), "anti"), radius_m
    )
    return filled.selectExpr(*COORDINATE_COLUMNS, "label AS zip_code", "hops")


def address_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five-digit zip code from each address in the register."""
    addresses = JobInputs(spark, data_dir).table("address_points")
    return addresses.select(
        "address_id", extract_zip("formatted_address").alias("zip_code")
    )


def nearest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode every distinct crime and listing coordinate against the street register."""
    inputs = JobInputs(spark, data_dir)
    return match_addresses(
        get_feed_coordinates(inputs.crimes, inputs.listings), inputs.register
    )


def zip_fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zip codes that the register cannot resolve using label propagation between nearby locations."""
    inputs = JobInputs(spark, data_dir)
    return fill_zips(
        get_feed_coordinates(inputs.crimes, inputs.listings), inputs.register
    )
