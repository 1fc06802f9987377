"""Rental supply and prices joined with crime statistics by zip code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_by_zip
from lodgewatch.operators.running import exact_median, mean_ranks
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

ENTIRE_HOME = "Entire home/apt"


def summarise_rental_market(listings: DataFrame, zip_stats: DataFrame) -> DataFrame:
    """Return one row of rental and crime statistics per zip code that has typed listings or crimes."""
    rentals = listings.filter("zip_code IS NOT NULL").select(
        "zip_code", "host_id", "room_type", "price"
    )
    rentals = materialize(rentals, "offers")
    supply = rentals.groupBy("zip_code").agg(
        F.count("*").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.count_if(F.col("room_type") == ENTIRE_HOME).alias("entire_homes"),
    )
    return (
        supply.join(
            exact_median(rentals, ["zip_code"], "price", "median_price"),
            "zip_code",
            "left",
        )
        .join(
            zip_stats.select("zip_code", "crimes", "mtbc_in_days"), "zip_code", "full"
        )
        .fillna(0, ["listings", "hosts", "entire_homes", "crimes"])
        .withColumn("crimes_per_listing", F.try_divide("crimes", "listings"))
    )


def correlate_prices(listings: DataFrame, zip_stats: DataFrame) -> DataFrame:
    """Compute slope, Pearson and Spearman correlation of log price on log(1 + days between crimes) per room type."""
    observations = join_by_zip(listings, zip_stats.select("zip_code", "mtbc_in_days"))
    observations = observations.selectExpr(
        "room_type", "ln(1 + mtbc_in_days) AS x", "ln(price) AS y"
    ).dropna()
    observations = materialize(observations, "observations")

    values = observations.unpivot("room_type", ["x", "y"], "axis", "value")
    ranks = materialize(
        mean_ranks(values, ["room_type", "axis"], "value", "rank"), "ranks"
    )
    for axis in ("x", "y"):
        axis_ranks = ranks.filter(F.col("axis") == axis).selectExpr(
            "room_type", f"value AS {axis}", f"rank AS rank_{axis}"
        )
        observations = observations.join(axis_ranks, ["room_type", axis])

    def build_correlation_sql(a: str, b: str) -> str:
        return f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"

    metrics = {
        "slope": "try_divide(covar_pop(x, y), var_pop(x))",
        "pearson": build_correlation_sql("x", "y"),
        "spearman": build_correlation_sql("rank_x", "rank_y"),
    }
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return observations.groupBy("room_type").agg(
        F.count("*").alias("listings"),
        *(
            F.expr(f"if({has_variance}, {metric_sql}, NULL) AS {name}")
            for name, metric_sql in metrics.items()
        ),
    )


def zip_rental_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zip code's rental supply and median price with its crime statistics."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    return summarise_rental_market(inputs.zipped_listings, inputs.zip_figures)


def price_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per room type, whether nightly prices rise with the time between crimes in the listing's zip code."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    return correlate_prices(inputs.zipped_listings, inputs.zip_figures)
