"""Guest review activity by time and location. All transforms expect typed comments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_lookup, union_all
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14


def with_listing_column(
    comments: DataFrame, listings: DataFrame, column: str
) -> DataFrame:
    """Join `column` from typed listings onto comments, dropping comments with no matching non-null value."""
    return join_lookup(
        comments, listings.select("listing_id", column).dropna(), ["listing_id"]
    )


def compute_review_cadence(comments: DataFrame) -> DataFrame:
    """Compute days between reviews per listing, and flag listings idle for longer than their longest previous gap.

    Reviews are pre-aggregated by day, so each window partition holds at most one row per calendar day.
    """
    daily_counts = (
        comments.filter("review_date IS NOT NULL")
        .groupBy("listing_id", "review_date")
        .count()
    )
    previous_date = F.lag("review_date").over(
        Window.partitionBy("listing_id").orderBy("review_date")
    )
    cadence = (
        daily_counts.withColumn("gap", F.datediff("review_date", previous_date))
        .groupBy("listing_id")
        .agg(
            F.sum("count").alias("reviews"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
            F.expr(
                "try_divide(coalesce(sum(gap), 0), sum(count) - 1) AS mean_gap_days"
            ),
            F.expr(
                "if(sum(count) > 1, coalesce(max(gap), 0), NULL) AS longest_gap_days"
            ),
        )
    )
    cadence = materialize(cadence, "cadence")
    with_idle_days = cadence.withColumn(
        "idle_days",
        F.datediff(cadence.agg(F.max("last_review")).scalar(), "last_review"),
    )
    return with_idle_days.withColumn(
        "gone_quiet", F.expr("coalesce(idle_days > longest_gap_days, false)")
    )


def crime_as_of_reviews(
    comments: DataFrame, listings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the latest geocoded crime and 7-day crime count in the listing's zip before each dated review's day.

    The as-of join runs on a daily timeline with at most two rows per zip and day, which is then joined to the reviews.
    """
    dated_comments = comments.selectExpr(
        "comment_id", "listing_id", "unix_date(review_date) AS day"
    ).dropna()
    reviews = materialize(
        with_listing_column(dated_comments, listings, "zip_code"), "reviews"
    )
    daily_crimes = (
        events.select("zip_code", "occur_timestamp", "id_crime")
        .distinct()
        .groupBy("zip_code", F.expr("unix_date(date(occur_timestamp)) AS day"))
        .agg(
            F.count("occur_timestamp").alias("crimes"),
            F.max(F.struct("occur_timestamp", "id_crime")).alias("last"),
        )
        .filter("crimes > 0")
    )
    zip_window = Window.partitionBy("zip_code").orderBy("day")
    review_days = (
        union_all([daily_crimes, reviews.select("zip_code", "day").distinct()])
        .withColumns(
            {
                "last": F.max("last").over(
                    zip_window.rangeBetween(Window.unboundedPreceding, -1)
                ),
                "crimes_7d": F.zeroifnull(
                    F.sum("crimes").over(zip_window.rangeBetween(-7, -1))
                ),
            }
        )
        .filter("crimes IS NULL")
    )
    return join_lookup(reviews, review_days, ["zip_code", "day"]).selectExpr(
        "comment_id",
        "listing_id",
        "zip_code",
        "last.id_crime AS last_crime_id",
        "last.occur_timestamp AS last_crime_at",
        "crimes_7d",
    )


def estimate_distinct_guests(comments: DataFrame, listings: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct guests by neighbourhood and year. A null in either dimension marks a total.

    Totals are computed by merging the per-group HyperLogLog sketches, so comments are scanned only once.
    """
    reviews = comments.selectExpr(
        "listing_id", "reviewer_id", "year(review_date) AS year"
    ).dropna()
    grouped = with_listing_column(reviews, listings, "neighbourhood").groupBy(
        "neighbourhood", "year"
    )
    grouped = grouped.agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_agg("reviewer_id", SKETCH_BITS).alias("guests"),
    )
    return grouped.cube("neighbourhood", "year").agg(
        F.sum("reviews").alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guests"),
    )


def review_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's mean time between reviews as a proxy for demand, and flag inactive listings."""
    return compute_review_cadence(JobInputs(spark, data_dir).typed_comments)


def crimes_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time crime metrics for the listing's zip as of each guest review."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    return crime_as_of_reviews(
        inputs.typed_comments, inputs.zipped_listings, inputs.crime_events
    )


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per neighbourhood and year, with totals across both dimensions."""
    inputs = JobInputs(spark, data_dir)
    return estimate_distinct_guests(inputs.typed_comments, inputs.typed_listings)
