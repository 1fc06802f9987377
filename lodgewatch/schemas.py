"""Schemas for the three feeds. Bronze stores all columns as strings."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# Header names as published by the feeds, in source order.
LISTING_COLUMNS = (
    "id",
    "name",
    "host_id",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
    "number_of_reviews_ltm",
    "license",
)
CRIME_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area",
    "area_name",
    "rpt_dist_no",
    "part_1_2",
    "crm_cd",
    "crm_cd_desc",
    "mocodes",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "premis_cd",
    "premis_desc",
    "weapon_used_cd",
    "weapon_desc",
    "status",
    "status_desc",
    "crm_cd_1",
    "crm_cd_2",
    "crm_cd_3",
    "crm_cd_4",
    "location",
    "cross_street",
    "lat",
    "lon",
)
COMMENT_COLUMNS = (
    "listing_id",
    "id",
    "date",
    "reviewer_id",
    "reviewer_name",
    "comments",
)

FEED_COLUMNS = {
    "listings": LISTING_COLUMNS,
    "crimes": CRIME_COLUMNS,
    "comments": COMMENT_COLUMNS,
}
DATASETS = tuple(FEED_COLUMNS)

# Latitude and longitude column names for the feeds that have coordinates.
FEED_COORDINATES = {"listings": ("latitude", "longitude"), "crimes": ("lat", "lon")}

# Each update is either a full replacement of a report or a withdrawal.
CRIME_UPDATE_SCHEMA = (
    "update_id bigint, received_at timestamp_ntz, withdrawn boolean, "
    + ", ".join(f"{name} string" for name in CRIME_COLUMNS)
)


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])
