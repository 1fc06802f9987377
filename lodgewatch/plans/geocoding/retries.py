"""Retry statistics computed from the address service's logged responses.

Silver is not published while any location is unresolved, so the daily quota and retry limit must allow for
service failures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.running import running_sum, with_running_aggregates
from lodgewatch.plans.geocoding.cache import count_rows_by_location
from lodgewatch.plans.geocoding.service import OUTCOMES, with_outcome
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize


def summarise_attempts(location_counts: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the `requests`, their outcomes and the feed rows served per `attempt` number.

    `location_counts` is the output of `count_rows_by_location`. Each location's responses are counted in reply_id
    order up to and including the first valid one, after which no retry would be needed.
    `requests_so_far` and `answered_so_far` are running totals that include the current attempt.
    """
    feed_counts = location_counts.selectExpr(
        *COORDINATE_COLUMNS, "crime_rows + listing_rows AS feed_rows"
    )
    classified = with_outcome(
        responses.select("reply_id", *COORDINATE_COLUMNS, "status_code", "body")
    )
    classified = materialize(
        join_lookup(
            classified.select("reply_id", *COORDINATE_COLUMNS, "outcome"),
            feed_counts,
            COORDINATE_COLUMNS,
        ),
        "outcomes",
    )
    is_answered = F.col("outcome") == "answered"
    prior_counts = {
        "tries": running_sum(F.lit(1)),
        "answers": running_sum(is_answered.cast("int")),
    }
    attempts = (
        with_running_aggregates(
            classified, COORDINATE_COLUMNS, ["reply_id"], prior_counts
        )
        .filter("answers = 0")
        .groupBy(F.expr("tries + 1 AS attempt"))
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            F.sum(F.when(is_answered, F.col("feed_rows")).otherwise(0)).alias(
                "rows_served"
            ),
        )
    )
    cumulative_columns = {f"{name}_so_far": name for name in ("requests", "answered")}
    prior_totals = {
        total_col: running_sum(name) for total_col, name in cumulative_columns.items()
    }
    totals = with_running_aggregates(
        materialize(attempts, "attempts"), [], ["attempt"], prior_totals
    )
    return totals.withColumns(
        {
            total_col: F.col(total_col) + F.col(name)
            for total_col, name in cumulative_columns.items()
        }
    )


def geocode_retry_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many attempts and paid requests the address service needs to resolve every location."""
    inputs = JobInputs(spark, data_dir)
    return summarise_attempts(
        count_rows_by_location(inputs.crimes, inputs.listings),
        inputs.table("service_replies"),
    )
