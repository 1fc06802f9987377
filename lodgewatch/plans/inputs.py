"""Source tables in a data directory and the cleaned views shared across jobs."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.operators.geocoding import AddressLookup, StreetRegisterGeocoder
from lodgewatch.plans.silver.transforms import (
    build_crime_events,
    select_silver_columns,
    zip_figures,
)
from lodgewatch.plans.typed.transforms import (
    build_typed_comments,
    build_typed_crimes,
    build_typed_listings,
)
from lodgewatch.schemas import FEED_COORDINATES
from lodgewatch.scratch import new_scratch_path
from lodgewatch.sources import files
from lodgewatch.sources.tables import read_table

# Hardcoded because the feeds do not include their extraction dates.
LISTINGS_SCRAPED_ON = date(2024, 3, 11)
CRIMES_EXPORTED_ON = date(2024, 7, 1)


def output_path(spark: SparkSession, output_dir: str | None, *parts: str) -> str:
    """Return a path under `output_dir`, or under a new scratch directory if none is given."""
    return files.join(output_dir or new_scratch_path(spark, "output"), *parts)


class JobInputs:
    """Input tables and views for one job, initialized lazily on first access and then reused.

    Set `geocode_together` when a job needs both listing and crime addresses, so the street register is searched once.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, geocode_together: bool = False
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._geocode_together = geocode_together
        self._address_books: dict[tuple[str, ...], AddressLookup] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory without transforming it."""
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def listings(self) -> DataFrame:
        """The bronze listings."""
        return self.table("listings")

    @cached_property
    def crimes(self) -> DataFrame:
        """The bronze crime reports."""
        return self.table("crimes")

    @cached_property
    def comments(self) -> DataFrame:
        """The bronze guest comments."""
        return self.table("listing_comments")

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """The three bronze tables, keyed by dataset name."""
        return {
            "listings": self.listings,
            "crimes": self.crimes,
            "comments": self.comments,
        }

    @cached_property
    def register(self) -> StreetRegisterGeocoder:
        """A geocoder backed by the street register."""
        return StreetRegisterGeocoder(self.table("address_points"))

    def trimmed(self, dataset: str) -> DataFrame:
        """Select the columns of a bronze table that the silver layer uses."""
        return select_silver_columns(getattr(self, dataset), dataset)

    def addresses(self, dataset: str) -> AddressLookup:
        """Return the reverse geocoding lookup for the coordinates in 'listings' or 'crimes'."""
        datasets = tuple(FEED_COORDINATES) if self._geocode_together else (dataset,)
        if datasets not in self._address_books:
            coordinate_dfs = (
                getattr(self, name).select(*FEED_COORDINATES[name]) for name in datasets
            )
            self._address_books[datasets] = AddressLookup(
                self.register, *coordinate_dfs
            )
        return self._address_books[datasets]

    def addressed(self, dataset: str) -> DataFrame:
        """Return the bronze 'listings' or 'crimes' enriched with address and zip_code."""
        return self.addresses(dataset).attach(
            getattr(self, dataset), FEED_COORDINATES[dataset]
        )

    @cached_property
    def crime_events(self) -> DataFrame:
        """The silver crimes without their three gap columns, which few jobs need."""
        return build_crime_events(self.trimmed("crimes"), self.addresses("crimes"))

    @cached_property
    def zip_figures(self) -> DataFrame:
        """Crime metrics aggregated by zip."""
        return zip_figures(self.crime_events)

    @cached_property
    def typed_listings(self) -> DataFrame:
        """One typed row per listing, not geocoded."""
        return build_typed_listings(self.listings)

    @cached_property
    def zipped_listings(self) -> DataFrame:
        """One typed row per listing, with its zip_code."""
        return build_typed_listings(self.addressed("listings"), keep=["zip_code"])

    @cached_property
    def typed_crimes(self) -> DataFrame:
        """One typed row per report, not geocoded."""
        return build_typed_crimes(self.crimes)

    @cached_property
    def zipped_crimes(self) -> DataFrame:
        """One typed row per report, with its zip_code."""
        return build_typed_crimes(self.addressed("crimes"), keep=["zip_code"])

    @cached_property
    def typed_comments(self) -> DataFrame:
        """One typed row per comment."""
        return build_typed_comments(self.comments)
