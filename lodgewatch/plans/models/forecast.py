"""Top-down crime forecast: model regional seasonality and trend, then allocate by each zip's recency-weighted share.

Monthly counts are too sparse to estimate seasonality per zip, but are sufficient at the regional level.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

FIRST_FORECAST_MONTH = date(2024, 1, 1)
HORIZON_MONTHS = 6
HALF_LIFE_MONTHS = 24

# L2 regularization strength for the seasonal and trend terms, expressed as an equivalent number of crimes.
PRIOR_CRIMES = 2


def _forecast_region(
    months: np.ndarray, crime_counts: np.ndarray, horizon: int
) -> list[float]:
    """Forecast regional counts by Poisson regression with an intercept, an annual trend and twelve seasonal terms.

    Month 0 is the first forecast month. Training spans the earliest observed month to month -1, with gaps zero-filled.
    """
    if not months.size:
        return [0.0] * horizon

    def build_design_matrix(month_offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(month_offsets)),
                month_offsets / 12,
                np.eye(12)[month_offsets % 12],
            ]
        )

    train_months = np.arange(months.min(), 0)
    counts = np.bincount(months - months.min(), crime_counts, len(train_months))
    design = build_design_matrix(train_months)
    log_weights = np.log(2) * (train_months + 1) / HALF_LIFE_MONTHS
    observed = counts * np.exp(log_weights)
    penalty = np.diag([1e-6] + [PRIOR_CRIMES] * 13)

    def penalized_log_likelihood(coefs: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return (
                observed @ design @ coefs
                - np.exp(design @ coefs + log_weights).sum()
                - coefs @ penalty @ coefs / 2
            )

    coefs, step = np.zeros(len(penalty)), np.inf
    while np.abs(step).max() > 1e-9:
        expected = np.exp(design @ coefs + log_weights)
        step = np.linalg.solve(
            design.T * expected @ design + penalty,
            design.T @ (observed - expected) - penalty @ coefs,
        )
        while (
            penalized_log_likelihood(coefs + step) <= penalized_log_likelihood(coefs)
            and np.abs(step).max() > 1e-9
        ):
            step /= 2
        coefs += step
    return np.exp(build_design_matrix(np.arange(horizon)) @ coefs).tolist()


def forecast_crimes(
    crimes: DataFrame, first_month: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return monthly `forecast` and `actual` counts from `first_month` for each zip with earlier typed crimes.

    Only the regional totals are collected to the driver, one row per calendar month.
    """
    start_sql = f"date'{first_month}'"
    month_offset = F.expr(
        f"int(months_between(trunc(date(occur_timestamp), 'month'), {start_sql})) AS step"
    )
    counts = materialize(
        crimes.groupBy("zip_code", month_offset).count().dropna(), "monthly-counts"
    )
    # Integer weights keep the sums exact, so results do not depend on partitioning.
    weight_sql = f"ceil(1e4 * pow(2, step / {HALF_LIFE_MONTHS}))"
    counts = counts.withColumn(
        "weighted", F.expr(f"if(step < 0, count * {weight_sql}, 0)")
    )

    history = (
        counts.filter("step < 0")
        .groupBy("step")
        .agg(F.sum("count"), F.sum("weighted"))
        .collect()
    )
    months, totals, weighted_totals = (
        np.array(sorted(history), dtype=np.int64).reshape(-1, 3).T
    )
    zip_shares = counts.groupBy("zip_code").agg(
        F.try_divide(F.sum("weighted"), F.lit(int(weighted_totals.sum()))).alias(
            "share"
        ),
        F.array(
            *(F.expr(f"sum(if(step = {step}, count, 0))") for step in range(horizon))
        ).alias("actuals"),
    )
    regional_forecast = F.posexplode(
        F.lit(_forecast_region(months, totals, horizon))
    ).alias("step", "regional")
    return (
        zip_shares.filter("share > 0")
        .select("*", regional_forecast)
        .selectExpr(
            "zip_code",
            f"add_months({start_sql}, step) AS month",
            "actuals[step] AS actual",
            "share * regional AS forecast",
        )
    )


def zip_crime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zip's monthly crime count for the first half of 2024 using data from prior years."""
    return forecast_crimes(
        JobInputs(spark, data_dir).zipped_crimes, FIRST_FORECAST_MONTH
    )
