"""Crime time series. Geocoded crimes are pre-aggregated by day or month to keep window partitions small."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.plans.inputs import JobInputs

BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_MIN_CRIMES = 3


def monthly_trend(events: DataFrame) -> DataFrame:
    """Return monthly crime counts per zip, with the trailing 12-month total and year-over-year change.

    Missing months between a zip's first and last crime are filled with zero.
    """
    monthly_counts = (
        events.groupBy(
            "zip_code", F.expr("trunc(date(occur_timestamp), 'month') AS busy_month")
        )
        .agg(F.count("occur_timestamp").alias("crimes"))
        .filter("crimes > 0")
    )
    next_active_month = F.lead("busy_month").over(
        Window.partitionBy("zip_code").orderBy("busy_month")
    )
    series = (
        monthly_counts.withColumn(
            "quiet_months",
            F.zeroifnull(F.months_between(next_active_month, "busy_month") - 1).cast(
                "int"
            ),
        )
        .withColumn("step", F.expr("explode(sequence(0, quiet_months))"))
        .selectExpr(
            "zip_code",
            "add_months(busy_month, step) AS month",
            "if(step = 0, crimes, 0) AS crimes",
        )
    )
    zip_window = Window.partitionBy("zip_code").orderBy("month")
    return series.withColumns(
        {
            "trailing_12": F.sum("crimes").over(zip_window.rowsBetween(-11, 0)),
            "year_before": F.lag("crimes", 12).over(zip_window),
        }
    ).withColumn(
        "yearly_change", F.expr("try_divide(crimes - year_before, year_before)")
    )


def weekday_profile(events: DataFrame) -> DataFrame:
    """Return hourly crime counts, the peak hour and the night share (22:00-05:59) per zip and weekday (Monday = 1)."""
    weekday_counts = (
        events.selectExpr(
            "zip_code",
            "weekday(date(occur_timestamp)) + 1 AS weekday",
            "hour(occur_timestamp) AS hour",
        )
        .groupBy("zip_code", "weekday")
        .agg(
            F.count("hour").alias("crimes"),
            F.expr(
                f"array({', '.join(f'count_if(hour = {hour})' for hour in range(24))}) AS by_hour"
            ),
            F.expr("count_if(hour NOT BETWEEN 6 AND 21) AS at_night"),
        )
    )
    return weekday_counts.filter("crimes > 0").selectExpr(
        "zip_code",
        "weekday",
        "crimes",
        "by_hour",
        "int(array_position(by_hour, array_max(by_hour))) - 1 AS peak_hour",
        "at_night / crimes AS night_share",
    )


def find_spikes(
    events: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    z_threshold: int = SPIKE_DEVIATIONS,
    min_crimes: int = SPIKE_MIN_CRIMES,
) -> DataFrame:
    """Find days when a zip's report count exceeds its trailing mean by more than `z_threshold` standard deviations.

    Days without crime count as zeros. The comparison uses integer arithmetic to avoid rounding errors.
    """
    daily_counts = (
        events.groupBy("zip_code", F.expr("date(occur_timestamp) AS day"))
        .agg(F.count_distinct("id_crime").alias("crimes"))
        .filter("day IS NOT NULL")
        .withColumn("day_number", F.unix_date("day"))
    )
    zip_window = Window.partitionBy("zip_code").orderBy("day_number")
    baseline_window = zip_window.rangeBetween(-baseline_days, -1)
    return (
        daily_counts.withColumns(
            {
                "age": F.col("day_number") - F.min("day_number").over(zip_window),
                "total": F.zeroifnull(F.sum("crimes").over(baseline_window)).cast(
                    "decimal(16)"
                ),
                "squares": F.zeroifnull(
                    F.sum(F.expr("cast(crimes AS decimal(14)) * crimes")).over(
                        baseline_window
                    )
                ),
            }
        )
        .withColumn("lead", F.expr(f"{baseline_days} * crimes - total"))
        .withColumn("spread", F.expr(f"{baseline_days} * squares - total * total"))
        .filter(f"age >= {baseline_days} AND crimes >= {min_crimes}")
        .filter(f"lead > 0 AND lead * lead > {z_threshold**2} * spread")
        .selectExpr(
            "zip_code",
            "day",
            "crimes",
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt(spread) / {baseline_days} AS baseline_stddev",
        )
    )


def zip_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly crime time series per zip, including months with no crimes."""
    return monthly_trend(JobInputs(spark, data_dir).crime_events)


def zip_hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zip's crimes by weekday and hour."""
    return weekday_profile(JobInputs(spark, data_dir).crime_events)


def zip_crime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a zip's crime count is far above its baseline for the previous four weeks."""
    return find_spikes(JobInputs(spark, data_dir).crime_events)
