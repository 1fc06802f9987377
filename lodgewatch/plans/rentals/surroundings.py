"""Spatial queries for crimes and competitors within walking distance of a listing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS, is_within_radius
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.crowds import merge_by
from lodgewatch.operators.running import running_min, with_running_aggregates
from lodgewatch.operators.spatial import NearestIndex, RangeIndex
from lodgewatch.plans.inputs import LISTINGS_SCRAPED_ON, JobInputs
from lodgewatch.scratch import materialize

SHORT_WALK_M = 250.0
WALK_M = 500.0
NUM_COMPETITORS = 5
COMPETITOR_RADIUS_M = 1000.0


def _index_crimes(crimes: DataFrame, conditions: dict[str, str]) -> RangeIndex:
    """Build a spatial index of typed crimes aggregated by location, with a report count for each named condition."""
    locations = crimes.filter("latitude IS NOT NULL").groupBy(*COORDINATE_COLUMNS)
    locations = locations.agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return RangeIndex(
        materialize(locations, "crime-places"),
        WALK_M,
        merge_by(**dict.fromkeys(conditions, F.sum)),
    )


def count_nearby_crimes(
    listings: DataFrame, crimes: DataFrame, scraped_on: date
) -> DataFrame:
    """Return crime counts within 250 and 500 m and the nearest crime's distance, per typed listing with coordinates.

    Recent crimes are those that occurred in the year before `scraped_on`.
    """
    listing_points = materialize(
        listings.filter("latitude IS NOT NULL").select(
            "listing_id", *COORDINATE_COLUMNS
        ),
        "homes",
    )
    is_recent = f"date(occur_timestamp) BETWEEN add_months(date'{scraped_on}', -12) AND date'{scraped_on}' - 1"
    index = _index_crimes(
        crimes, {"reports": "true", "grave": "serious", "recent": is_recent}
    )
    counts = {
        "crimes_250m": F.when(
            is_within_radius(F.col("distance_m"), SHORT_WALK_M), F.col("reports")
        ),
        "crimes_500m": "reports",
        "serious_500m": "grave",
        "recent_500m": "recent",
    }
    crime_stats = (
        index.within(
            listing_points.select(*COORDINATE_COLUMNS).distinct(),
            inner_radii_m=[SHORT_WALK_M],
            with_nearest=True,
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            *(F.sum(value).alias(name) for name, value in counts.items()),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    return (
        join_lookup(listing_points, crime_stats, COORDINATE_COLUMNS, "left")
        .drop(*COORDINATE_COLUMNS)
        .fillna(0, list(counts))
    )


def pareto_frontier(listings: DataFrame, crimes: DataFrame) -> DataFrame:
    """Return typed listings that are Pareto-optimal on price and crimes within 500 m, per neighbourhood and room type.

    A running minimum avoids pairwise comparisons: a price is on the frontier if its lowest crime count is below that
    of every cheaper listing.
    """
    group_keys = ["neighbourhood", "room_type"]
    rentals = materialize(
        listings.select(
            "listing_id", *group_keys, "price", *COORDINATE_COLUMNS
        ).dropna(),
        "offers",
    )
    nearby_crimes = _index_crimes(crimes, {"reports": "true"}).within(
        rentals.select(*COORDINATE_COLUMNS).distinct()
    )
    nearby_crimes = nearby_crimes.groupBy(*COORDINATE_COLUMNS).agg(
        F.sum("reports").alias("crimes_500m")
    )
    candidates = (
        join_lookup(rentals, nearby_crimes, COORDINATE_COLUMNS, "left")
        .drop(*COORDINATE_COLUMNS)
        .fillna(0, ["crimes_500m"])
    )

    min_crimes = candidates.groupBy(*group_keys, "price").agg(
        F.min("crimes_500m").alias("crimes_500m")
    )
    running_minima = with_running_aggregates(
        min_crimes,
        group_keys,
        ["price"],
        {"safest_cheaper": running_min("crimes_500m")},
    )
    frontier = running_minima.filter(
        "safest_cheaper IS NULL OR crimes_500m < safest_cheaper"
    )
    return candidates.join(frontier, min_crimes.columns, "semi").select(
        candidates.columns
    )


def find_nearest_competitors(
    listings: DataFrame, k: int = NUM_COMPETITORS, radius_m: float = COMPETITOR_RADIUS_M
) -> DataFrame:
    """Return each typed listing's `k` nearest neighbours of the same room type and a different host, with price ratios.

    A listing with a null host ID is treated as having a unique host.
    """
    owner_sql = "if(host_id IS NULL, concat('#', listing_id), string(host_id)) AS owner"
    rentals = materialize(
        listings.selectExpr(
            "listing_id", "price", *COORDINATE_COLUMNS, "room_type", owner_sql
        ).dropna(),
        "offers",
    )
    candidates = rentals.withColumnsRenamed(
        {"listing_id": "other_id", "price": "other_price"}
    )
    index = NearestIndex(
        candidates, radius_m, tie_break="other_id", k=k, by=["room_type"], owner="owner"
    )
    return index.nearest(rentals, ["listing_id"]).selectExpr(
        "listing_id",
        "rank",
        "other_id",
        "distance_m",
        "other_price / price AS price_ratio",
    )


def crimes_near_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crimes within walking distance of each listing, regardless of zip code boundaries."""
    inputs = JobInputs(spark, data_dir)
    return count_nearby_crimes(
        inputs.typed_listings, inputs.typed_crimes, LISTINGS_SCRAPED_ON
    )


def safe_cheap_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto frontier of price and nearby crime among comparable listings."""
    inputs = JobInputs(spark, data_dir)
    return pareto_frontier(inputs.typed_listings, inputs.typed_crimes)


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest competitors within a kilometre and compare prices."""
    return find_nearest_competitors(JobInputs(spark, data_dir).typed_listings)
