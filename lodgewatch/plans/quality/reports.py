"""Data quality checks for police reports: duplicates and reporting delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.functions.temporal import MINUTE, seconds_between
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.gaps import sessionize_events
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

SAME_INCIDENT_MINUTES = 30


def find_duplicates(
    crimes: DataFrame, max_gap_minutes: int = SAME_INCIDENT_MINUTES
) -> DataFrame:
    """Sessionize typed reports by location and crime code, and return those in sessions with multiple reports.

    Consecutive reports within `max_gap_minutes` belong to one incident. The incident ID is the ID of its earliest
    report, with ties broken by the lowest ID.
    """
    keys = [*COORDINATE_COLUMNS, "crime_code"]
    reports = materialize(
        crimes.select("id_crime", *keys, "occur_timestamp").dropna(), "reports"
    )
    duplicates = materialize(
        sessionize_events(
            reports, keys, "occur_timestamp", max_gap_minutes * MINUTE, 2
        ),
        "repeated",
    )
    incidents = (
        duplicates.filter("occur_timestamp = run_start")
        .groupBy(*keys, "run_start")
        .agg(F.min("id_crime").alias("incident_id"))
    )
    return join_lookup(duplicates, incidents, [*keys, "run_start"]).select(
        "id_crime",
        "incident_id",
        F.col("run_events").alias("reports"),
        F.floor(seconds_between("run_start", "occur_timestamp") / MINUTE).alias(
            "minutes_after_first"
        ),
    )


def summarise_reporting_delays(crimes: DataFrame) -> DataFrame:
    """Summarise reporting delays of typed crimes in days, per area and year.

    Negative delays are counted but excluded from the quantiles and maximum. Exact quantiles are computed from a
    histogram of whole days, whose size is bounded by the date range.
    """
    histogram = (
        crimes.selectExpr("area", "date(occur_timestamp) AS day", "reported_on")
        .selectExpr("area", "year(day) AS year", "datediff(reported_on, day) AS delay")
        .filter("delay IS NOT NULL")
        .groupBy("area", "year", F.expr("if(delay >= 0, delay, NULL) AS days"))
        .agg(F.count("*").alias("reports"))
    )
    quantiles = F.percentile("days", [0.5, 0.95], F.col("reports"))
    return histogram.groupBy("area", "year").agg(
        F.sum("reports").alias("reports"),
        F.expr("sum(if(days IS NULL, reports, 0)) AS negative"),
        F.expr("sum(if(days > 30, reports, 0)) AS over_30_days"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p95_days"),
        F.max("days").alias("max_days"),
    )


def duplicate_crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents filed under several report numbers, which shorten the measured time between crimes."""
    return find_duplicates(JobInputs(spark, data_dir).typed_crimes)


def report_delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reporting delays per police area to show how long recent data remains incomplete."""
    return summarise_reporting_delays(JobInputs(spark, data_dir).typed_crimes)
