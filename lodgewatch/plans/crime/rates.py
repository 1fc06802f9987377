"""Significance testing for changes in each zip's crime rate.

Two years are compared as Poisson counts. Conditional on their sum, the later count is binomial, so the Wilson score
interval for its proportion gives a confidence interval for the rate ratio.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.plans.inputs import CRIMES_EXPORTED_ON, JobInputs

PERIOD_DAYS = 365

# Standard normal critical value for a 95% confidence interval.
Z_CRITICAL = 1.96


def compute_rate_changes(
    events: DataFrame, as_of: date, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the crime counts for the last two periods before `as_of`, their ratio and a `trend` per zip.

    Only zips with geocoded crimes in either period are included. An unbounded ratio or confidence limit is null.
    The trend is 'unclear' if the confidence interval includes 1.
    """
    period_counts = (
        events.selectExpr(
            "zip_code",
            "id_crime",
            f"datediff(date'{as_of}', date(occur_timestamp)) AS age",
        )
        .filter(F.col("age").between(1, 2 * period_days))
        .distinct()
        .groupBy("zip_code")
        .agg(
            F.count_if(F.col("age") > period_days).alias("earlier"),
            F.count_if(F.col("age") <= period_days).alias("recent"),
        )
    )
    earlier = F.col("earlier").cast("double")
    recent = F.col("recent").cast("double")
    scaled_variance = Z_CRITICAL**2 * (earlier + recent)
    wilson_term = (
        earlier * recent
        + (
            scaled_variance
            + F.sqrt(scaled_variance * (4 * earlier * recent + scaled_variance))
        )
        / 2
    )
    ci_lower = recent**2 / wilson_term
    ci_upper = F.try_divide(wilson_term, earlier**2)
    return period_counts.withColumns(
        {
            "days_between_earlier": F.try_divide(F.lit(period_days), earlier),
            "days_between_recent": F.try_divide(F.lit(period_days), recent),
            "rate_ratio": F.try_divide(recent, earlier),
            "ratio_low": ci_lower,
            "ratio_high": ci_upper,
            "trend": F.when(ci_lower > 1, "rising")
            .when(ci_upper < 1, "falling")
            .otherwise("unclear"),
        }
    )


def zip_crime_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip's year-over-year change in crime rate and test it for statistical significance."""
    return compute_rate_changes(
        JobInputs(spark, data_dir).crime_events, CRIMES_EXPORTED_ON
    )
