"""The three silver datasets joined into one table."""

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.operators.combine import join_by_zip, join_lookup
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.plans.silver.transforms import build_comments, build_listings


def profile_listings(
    listings: DataFrame, comments: DataFrame, zip_stats: DataFrame
) -> DataFrame:
    """Return exactly one row per silver listing, with its silver comments and its zip code's crime statistics."""
    with_comments = join_lookup(
        listings, comments.withColumnRenamed("listing_id", "id"), ["id"], "left"
    )
    return join_by_zip(with_comments, zip_stats, "left").selectExpr(
        *listings.columns,
        "all_comments",
        "coalesce(crimes, 0) AS crime_count",
        "last_crime_at",
        "mtbc_in_days"
    )


def listing_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing with its guest comments and the crime frequency in its zip code."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    listings = build_listings(inputs.trimmed("listings"), inputs.addresses("listings"))
    return profile_listings(
        listings, build_comments(inputs.trimmed("comments")), inputs.zip_figures
    )
