"""Bronze-to-silver transformations. Apply `select_silver_columns` first; the other steps consume its output."""

from pyspark.sql import DataFrame

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.functions.temporal import assemble_timestamp
from lodgewatch.functions.text import MISSING_TEXT, null_to_text
from lodgewatch.operators.catalog import with_column_comments
from lodgewatch.operators.cleaning import (
    with_columns_no_pushdown,
    drop_missing,
    drop_unparseable,
    keep_integer_keys,
    select_and_rename,
    require_columns,
)
from lodgewatch.operators.collect import collect_in_order, collect_pages
from lodgewatch.operators.gaps import (
    compute_gap_statistics,
    aggregate_half_day_buckets,
    with_gaps,
)
from lodgewatch.operators.geocoding import AddressLookup, Geocoder
from lodgewatch.operators.skew import ROWS_PER_TASK
from lodgewatch.plans.silver.dictionary import COLUMN_COMMENTS
from lodgewatch.schemas import FEED_COLUMNS

# Maps the bronze columns used in silver to their silver names.
SILVER_COLUMN_MAPPING = {
    "listings": {
        "id": "id",
        "name": "description",
        "latitude": "latitude",
        "longitude": "longitude",
        "room_type": "room_type",
        "price": "price",
    },
    "crimes": {
        "dr_no": "id_crime",
        "date_occ": "date_occur",
        "time_occ": "time_occur",
        "crm_cd": "crime_code",
        "crm_cd_desc": "crime_description",
        "vict_age": "vict_age",
        "vict_sex": "vict_sex",
        "lat": "latitude",
        "lon": "longitude",
    },
    "comments": {
        "listing_id": "listing_id",
        "date": "date",
        "id": "id",
        "comments": "text",
    },
}

# Silver crime columns that are derived from a single report, independently of other rows.
EVENT_COLUMNS = (
    "id_crime",
    "crime_code",
    "crime_description",
    "vict_age",
    "vict_sex",
    "latitude",
    "longitude",
    "crime_address",
    "zip_code",
    "occur_timestamp",
)


def validate_feed_columns(bronze_df: DataFrame, dataset: str) -> DataFrame:
    """Validate that `bronze_df` has all of the dataset's feed columns and return it. Extra columns are ignored."""
    return require_columns(bronze_df, FEED_COLUMNS[dataset], f"Bronze {dataset}")


def select_silver_columns(bronze_df: DataFrame, dataset: str) -> DataFrame:
    """Validate the feed columns, then select and rename those used in silver."""
    return select_and_rename(
        validate_feed_columns(bronze_df, dataset), SILVER_COLUMN_MAPPING[dataset]
    )


def geocode_feeds(geocoder: Geocoder, *trimmed: DataFrame) -> AddressLookup:
    """Reverse geocode listings, crimes or both, as returned by `select_silver_columns`."""
    return AddressLookup(geocoder, *(df.select(*COORDINATE_COLUMNS) for df in trimmed))


def build_listings(trimmed: DataFrame, addresses: AddressLookup) -> DataFrame:
    """Return the listings that geocode to a zip code, with their street address. Duplicates are preserved."""
    geocoded_df = drop_missing(addresses.attach(trimmed), "zip_code").withColumnRenamed(
        "address", "listing_address"
    )
    cleaned_df = drop_unparseable(geocoded_df, COORDINATE_COLUMNS).withColumns(
        {name: null_to_text(name) for name in ("description", "room_type")}
    )
    return with_column_comments(cleaned_df, COLUMN_COMMENTS["listings"])


def build_crime_events(trimmed: DataFrame, addresses: AddressLookup) -> DataFrame:
    """Return `EVENT_COLUMNS` for the reports that have both a victim sex and a zip code."""
    geocoded_df = addresses.attach(drop_missing(trimmed, "vict_sex", [MISSING_TEXT]))
    geocoded_df = drop_missing(geocoded_df, "zip_code").withColumnRenamed(
        "address", "crime_address"
    )
    events_df = with_columns_no_pushdown(
        geocoded_df, {"occur_timestamp": assemble_timestamp("date_occur", "time_occur")}
    )
    return events_df.select(*EVENT_COLUMNS)


def add_crime_gaps(events_df: DataFrame) -> DataFrame:
    """Add the time since the previous crime and the mean time between crimes within each zip code.

    `events_df` must contain all geocoded crimes for every zip code it covers.
    """
    gaps_df = with_gaps(
        events_df, ["zip_code"], "occur_timestamp", "id_crime", ROWS_PER_TASK
    ).withColumnsRenamed(
        {
            "previous_time": "previous_date",
            "gap_days": "diff_days",
            "mean_gap_days": "mtbc_in_days",
        }
    )
    return with_column_comments(gaps_df, COLUMN_COMMENTS["crimes"])


def build_crimes(trimmed: DataFrame, addresses: AddressLookup) -> DataFrame:
    """Build the silver crimes table. Gaps are computed after filtering, so dropped reports never shorten a gap."""
    return add_crime_gaps(build_crime_events(trimmed, addresses))


def zip_figures(events_df: DataFrame) -> DataFrame:
    """Aggregate geocoded crimes by zip code into crimes, first_crime_at, last_crime_at, gaps and mtbc_in_days.

    The metrics match the silver table but are computed without sorting or shuffling individual crime rows.
    """
    return compute_gap_statistics(
        aggregate_half_day_buckets(events_df, ["zip_code"], "occur_timestamp"),
        ["zip_code"],
    ).selectExpr(
        "zip_code",
        "events AS crimes",
        "first_at AS first_crime_at",
        "last_at AS last_crime_at",
        "gaps",
        "mean_gap_days AS mtbc_in_days",
    )


def _filter_valid_comments(trimmed: DataFrame) -> DataFrame:
    """Drop fragments of split records, identified by a non-integer listing_id, and fill null text."""
    return keep_integer_keys(trimmed, "listing_id").withColumn(
        "text", null_to_text("text")
    )


def build_comments(trimmed: DataFrame) -> DataFrame:
    """Collect comments into one array per listing_id, ordered by date, id and text."""
    collected_df = collect_in_order(
        _filter_valid_comments(trimmed),
        "listing_id",
        "text",
        ["date", "id"],
        "all_comments",
    )
    return with_column_comments(collected_df, COLUMN_COMMENTS["comments"])


def build_comment_pages(trimmed: DataFrame, page_size: int) -> DataFrame:
    """Return the `build_comments` arrays split into numbered pages of at most `page_size` comments."""
    return collect_pages(
        _filter_valid_comments(trimmed),
        "listing_id",
        "text",
        ["date", "id"],
        "comments",
        page_size,
    )


def build_silver(
    dataset: str, trimmed: DataFrame, addresses: AddressLookup
) -> DataFrame:
    """Build the silver table for the given dataset."""
    if dataset == "comments":
        return build_comments(trimmed)
    return {"listings": build_listings, "crimes": build_crimes}[dataset](
        trimmed, addresses
    )
