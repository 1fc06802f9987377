"""Join-based reverse geocoding. Each distinct coordinate pair is looked up once, however many rows share it."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS, Coordinates, is_valid_location
from lodgewatch.functions.text import extract_zip
from lodgewatch.operators.cleaning import keep_valid_locations
from lodgewatch.operators.combine import materialize_lookup, union_all
from lodgewatch.operators.spatial import NearestIndex
from lodgewatch.scratch import materialize
from lodgewatch.sources.keyed_table import KeyedTable

# Location type requested by the pipeline: a house number interpolated between two intersections.
LOCATION_TYPE = "RANGE_INTERPOLATED"
MAX_DISTANCE_M = 250.0

# Raw coordinates, exactly as they appear in the input rows.
INPUT_COORDINATE_COLUMNS = ("given_latitude", "given_longitude")


class Geocoder(Protocol):
    """Interface for resolving coordinates to street addresses."""

    def lookup(self, locations: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the matched rows of `locations` with their `address`. Rows must be unique by `key`."""


class StreetRegisterGeocoder:
    """Geocoder that returns the nearest point in an address table, breaking ties by lowest address_id.

    For many small lookups, as in streaming, set `stored` to persist the index once so each reads only part of it.
    """

    def __init__(
        self,
        address_points: DataFrame,
        max_distance_m: float = MAX_DISTANCE_M,
        location_type: str = LOCATION_TYPE,
        stored: bool = False,
    ):
        candidates = address_points.filter(
            is_valid_location() & (F.col("location_type") == location_type)
        )
        candidates = candidates.selectExpr(
            "address_id", *COORDINATE_COLUMNS, "formatted_address AS address"
        )
        self._index = NearestIndex(candidates, max_distance_m, tie_break="address_id")
        if stored:
            self._index.store(
                shelves=2 * address_points.sparkSession.sparkContext.defaultParallelism
            )

    def lookup(self, locations: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the locations with an address point in range, adding its address_id, address and distance_m."""
        return self._index.nearest(locations, key).select(
            *locations.columns, "address_id", "address", "distance_m"
        )


class LookupGeocoder:
    """Geocoder backed by a table with one `address` per exact coordinate pair, such as a cache of paid lookups."""

    def __init__(self, answers: DataFrame):
        self._answers = answers.select(*COORDINATE_COLUMNS, "address")

    def lookup(self, locations: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the locations found in the lookup table, with their address."""
        return locations.join(self._answers, list(COORDINATE_COLUMNS))


class CachingGeocoder:
    """Geocoder that caches results at `path` and delegates to another geocoder only on cache misses."""

    def __init__(self, spark: SparkSession, path: str, geocoder: Geocoder):
        self._seen = KeyedTable(
            spark,
            path,
            "latitude double, longitude double, address string",
            COORDINATE_COLUMNS,
        )
        self._geocoder = geocoder

    def lookup(self, locations: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the matched locations with their address."""
        locations = materialize(locations, "places")
        cached = self._seen.read(keys=locations)
        misses = materialize(
            locations.select(*COORDINATE_COLUMNS)
            .distinct()
            .join(cached, list(COORDINATE_COLUMNS), "anti"),
            "unseen-places",
        )
        if not misses.isEmpty():
            self._seen.merge(
                misses.join(
                    self._geocoder.lookup(misses, COORDINATE_COLUMNS),
                    list(COORDINATE_COLUMNS),
                    "left",
                )
            )
            cached = self._seen.read(keys=locations)
        return locations.join(
            cached.filter("address IS NOT NULL"), list(COORDINATE_COLUMNS)
        )


def distinct_coordinates(*tables: DataFrame) -> DataFrame:
    """Return the distinct valid (latitude, longitude) pairs, both parsed and raw (in `INPUT_COORDINATE_COLUMNS`)."""
    return keep_valid_locations(
        union_all(table.toDF(*INPUT_COORDINATE_COLUMNS) for table in tables).distinct(),
        *INPUT_COORDINATE_COLUMNS
    )


class AddressLookup:
    """Geocoding results for the coordinates of multiple tables, computed in one shared lookup."""

    def __init__(self, geocoder: Geocoder, *tables: DataFrame):
        geocoded = geocoder.lookup(
            distinct_coordinates(*tables), INPUT_COORDINATE_COLUMNS
        )
        self._entries = materialize_lookup(
            geocoded.select(
                *INPUT_COORDINATE_COLUMNS,
                "address",
                extract_zip("address").alias("zip")
            )
        )

    def attach(
        self, rows: DataFrame, coordinates: Coordinates = COORDINATE_COLUMNS
    ) -> DataFrame:
        """Add `address` and `zip_code` to rows from the geocoded tables. Unmatched rows are kept."""
        addresses = self._entries.toDF(*coordinates, "address", "zip_code")
        return rows.join(addresses, list(coordinates), "left").select(
            *rows.columns, "address", "zip_code"
        )


def with_address(
    rows: DataFrame, geocoder: Geocoder, coordinates: Coordinates = COORDINATE_COLUMNS
) -> DataFrame:
    """Add `address` and `zip_code` by reverse geocoding string or double coordinates. Unmatched rows are kept."""
    return AddressLookup(geocoder, rows.select(*coordinates)).attach(rows, coordinates)
