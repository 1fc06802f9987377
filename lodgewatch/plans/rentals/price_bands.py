"""Price bands from mergeable quantile sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.parsing import to_price
from lodgewatch.plans.inputs import JobInputs

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.001


def compute_price_bands(
    snapshots: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Return the number of priced listings and approximate price quantiles per scrape date and room type.

    Each quantile is an observed price whose relative rank is within `rank_error` of the target.
    """
    prices = snapshots.select(
        "id", "scrape_date", "room_type", to_price("price").alias("price")
    ).distinct()
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), round(1 / rank_error)
    )
    bands = prices.groupBy("scrape_date", "room_type").agg(
        F.count("price").alias("listings"),
        *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES))
    )
    return bands.filter("listings > 0")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price bands for each scrape date and room type."""
    return compute_price_bands(JobInputs(spark, data_dir).table("listing_snapshots"))
