"""Time-between-crimes metrics, all computed from the geocoded crimes in the silver layer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.functions.temporal import HOUR, seconds_between
from lodgewatch.operators.gaps import (
    aggregate_by_timestamp,
    compute_gap_statistics,
    aggregate_half_day_buckets,
    sessionize_events,
)
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.plans.silver.transforms import zip_figures
from lodgewatch.scratch import materialize

BURST_GAP_HOURS = 6
BURST_MIN_CRIMES = 3


def summarise_zips(events: DataFrame) -> DataFrame:
    """Return each zip's crime counts, time span and mean time between crimes, ranked by that mean descending.

    The single-partition ranking window is safe because it runs after aggregation, on at most 100,000 zip codes.
    """
    report_counts = events.groupBy("zip_code").agg(
        F.count_distinct("id_crime").alias("reports")
    )
    rank = F.rank().over(Window.orderBy(F.desc("mtbc_in_days")))
    return (
        zip_figures(events)
        .join(report_counts, "zip_code")
        .select(
            "zip_code",
            "crimes",
            "reports",
            "first_crime_at",
            "last_crime_at",
            "mtbc_in_days",
            (
                seconds_between("first_crime_at", "last_crime_at")
                / HOUR
                / F.col("gaps")
            ).alias("mean_gap_hours"),
            F.when(F.isnotnull("mtbc_in_days"), rank)
            .cast("bigint")
            .alias("quiet_rank"),
        )
    )


def time_between_offences(events: DataFrame) -> DataFrame:
    """Return the mean and maximum time between crimes per zip and offence, in whole days."""
    keys = ["zip_code", "crime_code"]
    buckets = aggregate_half_day_buckets(events, keys, "occur_timestamp").filter(
        "first_at IS NOT NULL"
    )
    return compute_gap_statistics(buckets, keys).selectExpr(
        *keys,
        "events AS crimes",
        "mean_gap_days AS mtbc_in_days",
        "longest_gap_days",
        "last_at AS last_crime_at",
    )


def gap_distribution(events: DataFrame) -> DataFrame:
    """Return the exact quantiles, maximum and coefficient of variation of the hours between crimes per zip.

    Quantiles are computed from a histogram of gap lengths. Gaps sum to the time span, so a span of s minutes has
    fewer than sqrt(2s) + 1 distinct lengths: about 2,300 for five years.
    """
    timestamp_counts = aggregate_by_timestamp(
        events, ["zip_code"], "occur_timestamp", F.count("*").alias("crimes")
    )
    gap_rows_sql = """inline(array(
        struct(wait AS hours, 1L AS gaps, previous_time AS since),
        struct(0D AS hours, crimes - 1 AS gaps, occur_timestamp AS since)))"""
    histogram = (
        timestamp_counts.withColumn(
            "wait", seconds_between("previous_time", "occur_timestamp") / HOUR
        )
        .selectExpr("zip_code", gap_rows_sql)
        .filter("hours IS NOT NULL AND gaps > 0")
        .groupBy("zip_code", "hours")
        .agg(F.sum("gaps").alias("gaps"), F.min("since").alias("since"))
    )
    zip_window = Window.partitionBy("zip_code")
    mean = F.sum(F.expr("hours * gaps")).over(zip_window) / F.sum("gaps").over(
        zip_window
    )
    quantiles = F.percentile("hours", [0.5, 0.9, 0.99], F.col("gaps"))
    return (
        histogram.withColumn("mean", mean)
        .groupBy("zip_code")
        .agg(
            F.sum("gaps").alias("gaps"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("median_hours", "p90_hours", "p99_hours"))
            ),
            F.max("hours").alias("max_hours"),
            F.max_by("since", "hours").alias("longest_from"),
            F.try_divide(
                F.expr("sqrt(sum(gaps * pow(hours - mean, 2)) / sum(gaps))"),
                F.max("mean"),
            ).alias("variation"),
        )
    )


def find_bursts(
    events: DataFrame,
    max_gap_hours: int = BURST_GAP_HOURS,
    min_crimes: int = BURST_MIN_CRIMES,
) -> DataFrame:
    """Sessionize each zip's deduplicated reports into bursts and count the distinct offences in each."""
    reports = (
        events.select("id_crime", "zip_code", "occur_timestamp", "crime_code")
        .distinct()
        .drop("id_crime")
    )
    timestamped_reports = materialize(reports, "reports").filter(
        "occur_timestamp IS NOT NULL"
    )
    sessions = sessionize_events(
        timestamped_reports,
        ["zip_code"],
        "occur_timestamp",
        max_gap_hours * HOUR,
        min_crimes,
    )
    return (
        sessions.groupBy("zip_code", "run_start", "run_end", "run_events")
        .agg(F.count_distinct("crime_code"))
        .toDF("zip_code", "started_at", "ended_at", "crimes", "offences")
    )


def zip_crime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zip codes by their mean time between crimes."""
    return summarise_zips(JobInputs(spark, data_dir).crime_events)


def mtbc_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time between crimes per zip code and offence."""
    return time_between_offences(JobInputs(spark, data_dir).crime_events)


def zip_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of time between crimes per zip, which the rounded mean does not capture."""
    return gap_distribution(JobInputs(spark, data_dir).crime_events)


def crime_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more crimes in a zip with at most six hours between consecutive crimes."""
    return find_bursts(JobInputs(spark, data_dir).crime_events)
