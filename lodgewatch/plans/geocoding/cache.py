"""Parse and cache logged address service responses to avoid paying for the same location twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS, is_valid_location
from lodgewatch.functions.text import extract_zip
from lodgewatch.operators.cleaning import with_columns_no_pushdown, keep_valid_locations
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.geocoding import (
    INPUT_COORDINATE_COLUMNS,
    Geocoder,
    distinct_coordinates,
)
from lodgewatch.operators.ranking import first_per_group
from lodgewatch.operators.running import running_sum, with_running_aggregates
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.scratch import materialize
from lodgewatch.sources.deliveries import split_into_batches
from lodgewatch.sources.keyed_table import KeyedTable

CACHE_SCHEMA = "latitude double, longitude double, request_id bigint, requested_at timestamp_ntz, address string, zip_code string"

# API statuses that indicate a completed lookup, even if no address was found.
ANSWERED_STATUSES = ("OK", "ZERO_RESULTS")
RESPONSE_VERSION_COLUMNS = ("requested_at", "request_id")

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _json_field_sql(json_sql: str, field: str, data_type: str) -> str:
    return (
        f"from_json({json_sql}, '{field} {data_type}', {_STRICT_JSON_OPTIONS}).{field}"
    )


def _string_or_null_sql(field: str) -> str:
    return f"if(is_object AND schema_of_variant({field}) = 'STRING', string({field}), NULL) AS {field}"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with status, result_count and the first result's address and zip_code.

    All four are null unless the body is exactly one JSON object. Spark ignores trailing text after the object, so the
    body is wrapped in an array ending with its own hash, a sentinel that the body cannot forge. Only the required
    fields are parsed, so the others may contain anything, including duplicate keys.
    """
    digest_sql = "sha2(body, 256)"
    wrapped_body_sql = f"""from_json(concat('[', body, ',"', {digest_sql}, '"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    field_exprs = {
        "is_object": rf"get({wrapped_body_sql}, 1) = {digest_sql} AND body RLIKE '^\\s*+[{{]'",
        "status": _json_field_sql("body", "status", "variant"),
        "results": _json_field_sql("body", "results", "array<string>"),
    }
    first_result_sql = "if(get_json_object(body, '$.results[0].formatted_address') IS NULL, NULL, get(results, 0))"
    return (
        with_columns_no_pushdown(
            responses, {name: F.expr(expr) for name, expr in field_exprs.items()}
        )
        .withColumn(
            "address",
            F.expr(_json_field_sql(first_result_sql, "formatted_address", "variant")),
        )
        .selectExpr(
            *responses.drop("body").columns,
            _string_or_null_sql("status"),
            "if(is_object, coalesce(array_size(results), 0), NULL) AS result_count",
            _string_or_null_sql("address"),
        )
        .withColumn("zip_code", extract_zip("address"))
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return parsed responses for valid locations, dropping errors and malformed bodies."""
    parsed = parse_responses(responses.filter(is_valid_location()))
    return parsed.filter(F.col("status").isin(*ANSWERED_STATUSES)).drop(
        "status", "result_count"
    )


def get_latest_results(responses: DataFrame) -> DataFrame:
    """Return the latest valid result per location, equivalent to the cache after upserting all responses."""
    return first_per_group(
        filter_valid_responses(responses),
        COORDINATE_COLUMNS,
        [F.desc(name) for name in RESPONSE_VERSION_COLUMNS],
    )


def open_cache(spark: SparkSession, path: str) -> KeyedTable:
    """Open the cache table at `path`, which is empty if it does not exist yet."""
    return KeyedTable(spark, path, CACHE_SCHEMA, COORDINATE_COLUMNS)


def update_cache(cache: KeyedTable, responses: DataFrame) -> None:
    """Upsert responses into the cache. They may arrive out of order, as only a newer result replaces a cached one."""
    cache.merge(
        cache.newer(filter_valid_responses(responses), RESPONSE_VERSION_COLUMNS)
    )


def count_rows_by_location(crimes: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the crime_rows and listing_rows to geocode at each valid location."""
    feed_rows = listings.selectExpr(
        *COORDINATE_COLUMNS, "0 AS crime_rows", "1 AS listing_rows"
    ).union(crimes.selectExpr("lat", "lon", "1", "0"))
    aggregates = [F.sum(name).alias(name) for name in ("crime_rows", "listing_rows")]
    raw_counts = feed_rows.groupBy(*COORDINATE_COLUMNS).agg(*aggregates)
    return (
        keep_valid_locations(raw_counts).groupBy(*COORDINATE_COLUMNS).agg(*aggregates)
    )


def rank_backlog(location_counts: DataFrame, results: DataFrame) -> DataFrame:
    """Assign unresolved locations a `priority` by descending row count, with a running total in `rows_covered`."""
    row_count = F.col("crime_rows") + F.col("listing_rows")
    ranked = with_running_aggregates(
        location_counts.join(
            results.select(*COORDINATE_COLUMNS).distinct(),
            list(COORDINATE_COLUMNS),
            "anti",
        ),
        keys=[],
        order=[row_count.desc(), *COORDINATE_COLUMNS],
        columns={
            "priority": running_sum(F.lit(1)),
            "rows_covered": running_sum(row_count),
        },
    )
    return ranked.withColumns(
        {
            "priority": F.col("priority") + 1,
            "rows_covered": F.col("rows_covered") + row_count,
        }
    )


def geocode_crimes(
    crimes: DataFrame, results: DataFrame, fallback: Geocoder
) -> DataFrame:
    """Return each report's address, zip_code and `source`: 'cache', 'register' or 'none', in order of precedence."""
    locations = distinct_coordinates(crimes.select("lat", "lon"))
    locations = materialize(
        locations.join(
            results.select(*COORDINATE_COLUMNS, "address"),
            list(COORDINATE_COLUMNS),
            "left",
        ),
        "places",
    )
    cache_hits = locations.filter("address IS NOT NULL").selectExpr(
        *INPUT_COORDINATE_COLUMNS, "'cache' AS source", "address"
    )
    fallback_hits = fallback.lookup(
        locations.filter("address IS NULL").drop("address"), INPUT_COORDINATE_COLUMNS
    ).filter("address IS NOT NULL")
    geocoded = cache_hits.union(
        fallback_hits.selectExpr(*INPUT_COORDINATE_COLUMNS, "'register'", "address")
    )
    geocoded = geocoded.withColumn("zip_code", extract_zip("address"))
    reports = (
        crimes.select("dr_no", "lat", "lon")
        .toDF("id_crime", *INPUT_COORDINATE_COLUMNS)
        .distinct()
    )
    return join_lookup(reports, geocoded, INPUT_COORDINATE_COLUMNS, "left").selectExpr(
        "id_crime", "coalesce(source, 'none') AS source", "address", "zip_code"
    )


def compare_zips(results: DataFrame, register: Geocoder) -> DataFrame:
    """For each zip returned by the service, count the locations whose register zip matches, differs or is missing."""
    service_zips = materialize(
        results.filter("zip_code IS NOT NULL").select(*COORDINATE_COLUMNS, "zip_code"),
        "served",
    )
    register_zips = register.lookup(
        service_zips.select(*COORDINATE_COLUMNS), COORDINATE_COLUMNS
    ).select(*COORDINATE_COLUMNS, extract_zip("address").alias("own_zip"))
    return (
        service_zips.join(register_zips, list(COORDINATE_COLUMNS), "left")
        .groupBy("zip_code")
        .agg(
            F.count("*").alias("places"),
            F.expr("count_if(own_zip = zip_code) AS same_zip"),
            F.expr("count_if(own_zip != zip_code) AS other_zip"),
            F.expr("count_if(own_zip IS NULL) AS no_zip"),
        )
        .withColumn("agreement", F.expr("try_divide(same_zip, same_zip + other_zip)"))
    )


def geocode_reply_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status, result count, first address and zip code from each logged response."""
    return parse_responses(
        JobInputs(spark, data_dir).table("geocode_replies").select("request_id", "body")
    )


def geocode_cache_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert logged responses in batches into a persistent cache of the latest result per location."""
    cache = open_cache(spark, output_path(spark, output_dir, "geocode_cache"))
    for batch in split_into_batches(
        JobInputs(spark, data_dir).table("geocode_replies"), 2
    ):
        update_cache(cache, batch)
    return cache.read()


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the locations that still need a paid lookup by descending row count."""
    inputs = JobInputs(spark, data_dir)
    return rank_backlog(
        count_rows_by_location(inputs.crimes, inputs.listings),
        filter_valid_responses(inputs.table("geocode_replies")),
    )


def crimes_geocode_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode crimes from cached service results, falling back to the street register."""
    inputs = JobInputs(spark, data_dir)
    return geocode_crimes(
        inputs.crimes,
        get_latest_results(inputs.table("geocode_replies")),
        inputs.register,
    )


def geocode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement rate between the free street register and the paid service per zip."""
    inputs = JobInputs(spark, data_dir)
    return compare_zips(
        get_latest_results(inputs.table("geocode_replies")), inputs.register
    )
