"""Review-based estimates of nights booked and revenue, which the rental site does not publish."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.plans.inputs import LISTINGS_SCRAPED_ON, JobInputs

# Conservative assumptions: half of all stays are reviewed, a stay lasts three nights, and occupancy is capped at 70%.
STAYS_PER_REVIEW = 2
DEFAULT_NIGHTS_PER_STAY = 3
MAX_NIGHTS = 255


def estimate_occupancy(
    listings: DataFrame,
    comments: DataFrame,
    scraped_on: date,
    max_nights: int = MAX_NIGHTS,
) -> DataFrame:
    """Estimate nights booked, occupancy and revenue per typed listing from reviews in the 365 days before `scraped_on`.

    `raw_nights` is the uncapped estimate and can exceed 365; `nights` is capped at `max_nights`. Revenue is `nights`
    times the listing's current price, or null if the price is missing.
    """
    recent_comments = comments.filter(
        f"datediff(date'{scraped_on}', review_date) BETWEEN 1 AND 365"
    )
    review_counts = recent_comments.groupBy("listing_id").agg(
        F.count("*").alias("reviews")
    )
    return (
        listings.join(review_counts, "listing_id", "left")
        .fillna(0, ["reviews"])
        .withColumn(
            "raw_nights",
            F.expr(
                f"reviews * {STAYS_PER_REVIEW}D * greatest(minimum_nights, {DEFAULT_NIGHTS_PER_STAY})"
            ),
        )
        .withColumn("nights", F.expr(f"bigint(least(raw_nights, {max_nights}))"))
        .withColumns(
            {
                "occupancy": F.col("nights") / 365,
                "revenue": F.col("nights") * F.col("price"),
            }
        )
        .select(
            "listing_id",
            "neighbourhood",
            "room_type",
            "reviews",
            "raw_nights",
            "nights",
            "occupancy",
            "revenue",
        )
    )


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's nights booked and revenue over the last year from its reviews."""
    inputs = JobInputs(spark, data_dir)
    return estimate_occupancy(
        inputs.typed_listings, inputs.typed_comments, LISTINGS_SCRAPED_ON
    )
