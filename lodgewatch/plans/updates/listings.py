"""Derive current listings, price history and churn from successive full snapshots of the rental site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.functions.parsing import to_price
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.sources.tables import overwrite_table

ATTRIBUTE_COLUMNS = (
    "name",
    "host_id",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
)


class ListingStore:
    """Stores the latest attributes and all scrape dates of every listing ever scraped."""

    def __init__(self, spark: SparkSession, path: str):
        attributes_ddl = ", ".join(f"{name} string" for name in ATTRIBUTE_COLUMNS)
        schema = f"id string, {attributes_ddl}, last_seen date, seen_on array<date>, active boolean"
        self._table = KeyedTable(spark, path, schema, ["id"])

    def merge(self, snapshot_df: DataFrame) -> None:
        """Merge a full snapshot. The merge is idempotent and handles out-of-order snapshots.

        A full snapshot updates nearly every listing, so the whole table is rewritten.
        """
        incoming_df = snapshot_df.selectExpr(
            "id",
            *ATTRIBUTE_COLUMNS,
            "scrape_date AS last_seen",
            "array(scrape_date) AS seen_on",
        )
        combined_df = self._table.read().drop("active").unionByName(incoming_df)
        merged_df = combined_df.groupBy("id").agg(
            F.max(F.struct("last_seen", *ATTRIBUTE_COLUMNS)).alias("latest"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(seen_on)))) AS seen_on"
            ),
        )
        is_active = F.col("last_seen") == combined_df.agg(F.max("last_seen")).scalar()
        self._table.overwrite(
            merged_df.select("id", "latest.*", "seen_on").withColumn(
                "active", is_active
            )
        )

    def read(self) -> DataFrame:
        """Return one row per listing. `active` is false for listings missing from the latest snapshot."""
        return self._table.read().selectExpr(
            "id",
            *ATTRIBUTE_COLUMNS,
            "seen_on[0] AS first_seen",
            "last_seen",
            "size(seen_on) AS scrapes",
            "active",
        )


def _with_scrape_sequence(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Select id, scrape_date, price and `columns`, adding a 0-based `scrape_number` and the `next_scrape` date.

    The scrape lookup has at most one row per calendar day, so it is small enough to broadcast.
    """
    dates_df = (
        snapshots_df.select("scrape_date")
        .distinct()
        .selectExpr("sort_array(collect_list(scrape_date)) AS dates")
    )
    scrapes_df = dates_df.select(
        "dates", F.posexplode("dates").alias("scrape_number", "scrape_date")
    ).selectExpr(
        "scrape_date", "scrape_number", "get(dates, scrape_number + 1) AS next_scrape"
    )
    listings_df = snapshots_df.select(
        "id", "scrape_date", to_price("price").alias("price"), *columns
    )
    return listings_df.join(F.broadcast(scrapes_df), "scrape_date")


def build_price_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 listing history: one row per run of consecutive scrapes with the same price and room type.

    `valid_to` is the first scrape date after the run, or null if still current. Each window partition holds one row
    per scrape.
    """
    observations_df = _with_scrape_sequence(snapshots_df, "room_type").distinct()
    listing_window = Window.partitionBy("id").orderBy("scrape_number")
    expected = F.lag(
        F.expr("struct(scrape_number + 1 AS scrape_number, price, room_type)")
    ).over(listing_window)
    is_new_version = ~expected.eqNullSafe(
        F.struct("scrape_number", "price", "room_type")
    )
    return (
        observations_df.withColumn("starts_version", is_new_version)
        .withColumn(
            "version", F.count_if("starts_version").over(listing_window).cast("int")
        )
        .groupBy("id", "version", "price", "room_type")
        .agg(
            F.min("scrape_date").alias("valid_from"),
            F.max_by("next_scrape", "scrape_date").alias("valid_to"),
        )
    )


def compute_listing_churn(snapshots_df: DataFrame) -> DataFrame:
    """Count added, removed, retained and repriced listings for each scrape and neighbourhood.

    Each row is exploded into a current row for its own scrape and a previous row for the next, avoiding a self-join.
    """
    explode_expr = """inline(array(
        struct(if(scrape_number > 0, scrape_date, NULL) AS compared_on, true AS is_now),
        struct(next_scrape AS compared_on, false AS is_now)))"""
    comparison_df = (
        _with_scrape_sequence(snapshots_df, "neighbourhood")
        .selectExpr("id", "neighbourhood", "price", explode_expr)
        .filter("compared_on IS NOT NULL")
        .groupBy(F.col("compared_on").alias("scrape_date"), "neighbourhood", "id")
        .agg(
            F.expr("any(is_now) AS there_now"),
            F.expr("any(NOT is_now) AS there_before"),
            F.expr(
                "max(if(is_now, price, NULL)) - max(if(is_now, NULL, price)) AS rise"
            ),
        )
    )
    return comparison_df.groupBy("scrape_date", "neighbourhood").agg(
        F.expr("count_if(NOT there_before) AS arrived"),
        F.expr("count_if(NOT there_now) AS departed"),
        F.expr("count_if(there_before AND there_now) AS stayed"),
        F.expr("count_if(rise > 0) AS dearer"),
        F.expr("count_if(rise < 0) AS cheaper"),
    )


def listings_snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge snapshots into the listings table in date order, retaining delisted properties as inactive."""
    snapshots_df = JobInputs(spark, data_dir).table("listing_snapshots")
    store = ListingStore(spark, output_path(spark, output_dir, "listings_current"))
    for (scrape_date,) in sorted(
        snapshots_df.select("scrape_date").distinct().collect()
    ):
        store.merge(
            snapshots_df.filter(
                F.col("scrape_date") == F.lit(scrape_date.isoformat()).cast("date")
            )
        )
    return store.read()


def listing_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's price and room type history as an SCD Type 2 table."""
    history_df = build_price_history(
        JobInputs(spark, data_dir).table("listing_snapshots")
    )
    return overwrite_table(history_df, output_path(spark, output_dir, "price_history"))


def neighbourhood_listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing churn between consecutive scrapes for each neighbourhood."""
    return compute_listing_churn(JobInputs(spark, data_dir).table("listing_snapshots"))
