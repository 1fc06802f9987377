"""Column profiling, rejected-row quarantine and cross-feed reconciliation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.parsing import is_number, to_integer, to_number
from lodgewatch.functions.text import MISSING_TEXT
from lodgewatch.operators.cleaning import is_missing
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.geocoding import AddressLookup
from lodgewatch.plans.inputs import LISTINGS_SCRAPED_ON, JobInputs, output_path
from lodgewatch.plans.silver.transforms import validate_feed_columns
from lodgewatch.schemas import FEED_COLUMNS, FEED_COORDINATES
from lodgewatch.session import run_concurrently
from lodgewatch.sources import files
from lodgewatch.sources.tables import overwrite_table

# Placeholder strings that exporters write for missing values.
PLACEHOLDER_PATTERN = r"(?i)^\s*+(?:none|nan|n/a)?\s*+\z"


def find_rejected_rows(
    dataset: str, bronze: DataFrame, addresses: AddressLookup
) -> DataFrame:
    """Return the full bronze rows that silver rejects, each with the first matching `reason`."""
    columns = FEED_COLUMNS[dataset]
    df = validate_feed_columns(bronze, dataset).select(*columns)
    geocoding_rules = {
        "no_address": F.isnull("address"),
        "no_zip": F.isnull("zip_code"),
    }
    if dataset == "listings":
        df = addresses.attach(df)
        reject_rules = {
            f"bad_{axis}": F.isnull(to_number(axis))
            for axis in ("latitude", "longitude")
        } | geocoding_rules
    elif dataset == "crimes":
        df = addresses.attach(df, FEED_COORDINATES[dataset])
        reject_rules = geocoding_rules | {
            "no_victim_sex": is_missing("vict_sex", [MISSING_TEXT])
        }
    else:
        reject_rules = {"bad_listing_id": F.isnull(to_integer("listing_id"))}
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reject_rules.items())
    )
    return df.select(*columns, reason.alias("reason")).filter("reason IS NOT NULL")


def profile_columns(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, placeholder, numeric and distinct counts and the maximum length per dataset and column.

    Values are pre-aggregated so that each distinct value is checked only once. A null with a count of zero is added
    for every column so that the columns of an empty table still appear in the result.
    """
    unpivoted_dfs = []
    for dataset, df in bronze.items():
        columns = FEED_COLUMNS[dataset]
        values = df.unpivot([], columns, "column_name", "value").withColumn(
            "copies", F.lit(1)
        )
        column_names = df.sparkSession.tvf.explode(
            F.split(F.lit(",".join(columns)), ",")
        )
        zero_counts = column_names.selectExpr("col AS column_name", "0 AS copies")
        unpivoted_dfs.append(
            union_all([values, zero_counts]).withColumn("dataset", F.lit(dataset))
        )
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy("dataset", "column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    conditions = {
        "nulls": F.isnull("value"),
        "placeholders": F.rlike("value", F.lit(PLACEHOLDER_PATTERN)),
        "numbers": is_number("value"),
    }
    return value_counts.groupBy("dataset", "column_name").agg(
        F.sum("copies").alias("row_count"),
        *(
            F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def reconcile_reviews(
    listings: DataFrame, comments: DataFrame, scraped_on: date
) -> DataFrame:
    """Compare `stated` review counts with comments `found` by the scrape date, for listings in either typed feed."""
    after_scrape = F.count_if(F.col("review_date") > scraped_on)
    actual_counts = comments.groupBy("listing_id").agg(
        (F.count("*") - after_scrape).alias("found"), after_scrape.alias("later")
    )
    expected_counts = listings.selectExpr(
        "listing_id", "number_of_reviews AS stated", "true AS listed"
    )
    verdict_sql = """CASE
        WHEN listed IS NULL THEN 'orphan'
        WHEN stated IS NULL THEN 'unstated'
        WHEN found = stated THEN 'match'
        WHEN found < stated THEN 'comments_missing'
        ELSE 'comments_extra' END AS verdict"""
    joined = expected_counts.join(actual_counts, "listing_id", "full").fillna(
        0, ["found", "later"]
    )
    return joined.selectExpr("listing_id", "stated", "found", "later", verdict_sql)


def silver_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every bronze row that silver rejects, and return each row's key and rejection reason."""
    inputs = JobInputs(spark, data_dir, geocode_together=True)
    bronze = inputs.feeds
    addresses = inputs.addresses("crimes")
    rejects_dir = output_path(spark, output_dir, "rejects")

    def quarantine(dataset: str) -> DataFrame:
        rejects = overwrite_table(
            find_rejected_rows(dataset, bronze[dataset], addresses),
            files.join(rejects_dir, dataset),
        )
        return rejects.selectExpr(
            f"'{dataset}' AS dataset",
            f"{FEED_COLUMNS[dataset][0]} AS record_key",
            "reason",
        )

    return union_all(run_concurrently(spark, quarantine, bronze).values())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three feeds to detect missing values, placeholders and type drift."""
    return profile_columns(JobInputs(spark, data_dir).feeds)


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the comments feed against the review counts in the listings feed."""
    inputs = JobInputs(spark, data_dir)
    return reconcile_reviews(
        inputs.typed_listings, inputs.typed_comments, LISTINGS_SCRAPED_ON
    )
