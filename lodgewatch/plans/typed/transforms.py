"""Transformations that parse bronze strings into typed, deduplicated listings, crime reports and comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.functions.parsing import parse_date, to_integer, to_price
from lodgewatch.functions.temporal import assemble_timestamp
from lodgewatch.operators.cleaning import with_coordinates
from lodgewatch.operators.ranking import drop_duplicates_by_key, first_per_group

# Sort key for selecting the latest version of a comment (descending, nulls last).
COMMENT_VERSION_COLUMNS = ("review_date", "comments", "listing_id", "reviewer_id")


def build_typed_listings(listings_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per integer listing id, passing through the extra columns in `keep`.

    Conflicting duplicates are resolved by taking the first row in ascending order of the other columns, nulls last.
    """
    typed_df = with_coordinates(listings_df).select(
        to_integer("id").alias("listing_id"),
        *COORDINATE_COLUMNS,
        to_price("price").alias("price"),
        *(
            to_integer(name).alias(name)
            for name in ("host_id", "minimum_nights", "number_of_reviews")
        ),
        "neighbourhood",
        "room_type",
        "license",
        *keep,
    )
    order_by = [F.asc_nulls_last(name) for name in typed_df.columns[1:]]
    return first_per_group(
        typed_df.filter("listing_id IS NOT NULL"), ["listing_id"], order_by
    )


def is_serious() -> Column:
    """Return a predicate for crimes that the police classify as serious (Part 1) offences."""
    return F.col("part_1_2").eqNullSafe("1")


def parse_crimes(crimes_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the crime feed into typed columns, passing through the extra columns in `keep`."""
    return with_coordinates(crimes_df, "lat", "lon").select(
        F.col("dr_no").alias("id_crime"),
        assemble_timestamp("date_occ", "time_occ").alias("occur_timestamp"),
        parse_date("date_rptd").alias("reported_on"),
        "area",
        F.col("crm_cd").alias("crime_code"),
        "status",
        is_serious().alias("serious"),
        *COORDINATE_COLUMNS,
        *keep,
    )


def build_typed_crimes(crimes_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse crimes and deduplicate by report number. Duplicates are identical, so an arbitrary row is kept."""
    return drop_duplicates_by_key(parse_crimes(crimes_df, keep), "id_crime")


def parse_comments(comments_df: DataFrame) -> DataFrame:
    """Parse all comment versions into typed columns. Fragments of split records lack integer ids and are dropped."""
    return comments_df.select(
        to_integer("id").alias("comment_id"),
        to_integer("listing_id").alias("listing_id"),
        parse_date("date").alias("review_date"),
        to_integer("reviewer_id").alias("reviewer_id"),
        "comments",
    ).filter("comment_id IS NOT NULL AND listing_id IS NOT NULL")


def build_typed_comments(comments_df: DataFrame) -> DataFrame:
    """Parse comments and return the latest version of each."""
    return first_per_group(
        parse_comments(comments_df),
        ["comment_id"],
        [F.desc(name) for name in COMMENT_VERSION_COLUMNS],
    )
