"""Data quality checks for the street register: unusable points and zip codes inconsistent with their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS, is_valid_location
from lodgewatch.functions.text import extract_zip
from lodgewatch.operators.cleaning import nan_to_null
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.crowds import merge_by
from lodgewatch.operators.geocoding import LOCATION_TYPE, MAX_DISTANCE_M
from lodgewatch.operators.spatial import RangeIndex
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.scratch import materialize
from lodgewatch.sources.tables import overwrite_table

MIN_AGREEING_NEIGHBOURS = 2

# Number of bits needed to represent a five-digit zip code as an integer.
_ZIP_BITS = 17


def find_majority_zips(
    locations: DataFrame, radius_m: float = MAX_DISTANCE_M
) -> DataFrame:
    """Return the majority zip code among each location's neighbours as `local_zip`.

    `locations` holds coordinates, a nullable zip_code and a `points` count. The majority zip is shared by more than
    half of the other points in range that have a zip. It must also win a majority vote on each bit, so one range
    query sums the bits to find the only possible candidate, and a second counts its votes. Neither compares points
    pairwise in a dense cluster, however many zips it contains.
    """
    neighbours = locations.dropna(subset="zip_code").selectExpr(
        *COORDINATE_COLUMNS, "int(zip_code) AS choice", "points"
    )
    query_points = locations.select(*COORDINATE_COLUMNS, "zip_code")
    bit_columns = {f"bit_{bit}": bit for bit in range(_ZIP_BITS)}

    weighted_bits = neighbours.withColumns(
        {
            name: F.expr(f"points * getbit(choice, {bit})")
            for name, bit in bit_columns.items()
        }
    )
    sum_counts = merge_by(**dict.fromkeys(["points", *bit_columns], F.sum))
    totals = sum_counts(
        RangeIndex(weighted_bits.drop("choice"), radius_m, sum_counts).within(
            query_points
        ),
        query_points.columns,
    )
    bit_counts_sql = {
        name: f"{name} - zeroifnull(getbit(int(zip_code), {bit}))"
        for name, bit in bit_columns.items()
    }
    candidate_sql = " + ".join(
        f"if(2 * ({bit_counts_sql[name]}) > neighbours, {1 << bit}, 0)"
        for name, bit in bit_columns.items()
    )
    totals = totals.withColumn(
        "neighbours", F.expr("points - int(zip_code IS NOT NULL)")
    )
    candidates = materialize(
        totals.selectExpr(
            *query_points.columns, "neighbours", f"{candidate_sql} AS choice"
        ),
        "proposed-zips",
    )

    matches = RangeIndex(
        neighbours, radius_m, merge_by(points=F.sum), by=["choice"]
    ).within(candidates)
    votes = matches.groupBy(*candidates.columns).agg(
        F.expr("sum(points) - int(int(zip_code) <=> choice) AS votes")
    )
    majority_zips = votes.filter(
        f"2 * votes > neighbours AND votes >= {MIN_AGREEING_NEIGHBOURS}"
    )
    return majority_zips.selectExpr(
        *query_points.columns, "lpad(string(choice), 5, '0') AS local_zip"
    )


def audit_register(address_points: DataFrame) -> DataFrame:
    """Replace NaN with null and add each point's zip_code, its neighbours' `local_zip` and first matching `verdict`."""
    points = nan_to_null(address_points).withColumn(
        "zip_code", extract_zip("formatted_address")
    )
    is_candidate = F.coalesce(
        is_valid_location() & (F.col("location_type") == LOCATION_TYPE), F.lit(False)
    )
    locations = points.filter(is_candidate).groupBy(*COORDINATE_COLUMNS, "zip_code")
    locations = materialize(
        locations.agg(
            F.count("*").alias("points"), F.min("address_id").alias("first_id")
        ),
        "spots",
    )

    def with_zip_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn("own_zip", F.coalesce("zip_code", F.lit("")))

    first_ids = locations.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("first_id").alias("first_id")
    )
    candidates = join_lookup(points.filter(is_candidate), first_ids, COORDINATE_COLUMNS)
    candidates = join_lookup(
        with_zip_join_key(candidates),
        with_zip_join_key(find_majority_zips(locations)).drop("zip_code"),
        [*COORDINATE_COLUMNS, "own_zip"],
        "left",
    )
    verdict_sql = """CASE
        WHEN address_id > first_id THEN 'shadowed'
        WHEN formatted_address IS NULL THEN 'no_address'
        WHEN zip_code IS NULL THEN 'no_zip'
        WHEN local_zip != zip_code THEN 'stray_zip'
        ELSE 'ok' END AS verdict"""
    rejection_reason = F.when(is_valid_location(), "other_type").otherwise("no_place")
    rejected = points.filter(~is_candidate).select("*", F.lit(None), rejection_reason)
    return candidates.selectExpr(*points.columns, "local_zip", verdict_sql).union(
        rejected
    )


def address_register_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the street register with NaN replaced by null, flagging unusable points and zip code outliers."""
    audited = audit_register(JobInputs(spark, data_dir).table("address_points"))
    stored = overwrite_table(
        audited, output_path(spark, output_dir, "address_register")
    )
    return stored.select(
        "address_id", *COORDINATE_COLUMNS, "zip_code", "local_zip", "verdict"
    )
