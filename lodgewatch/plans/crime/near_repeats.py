"""Near-repeat analysis: crimes that occur close to and shortly after another crime of the same type.

Each report's count is computed with two binary searches per nearby timeline. Where an offence is sparse, each report
has its own timeline. Where it is dense, reports are merged by location and by spatial block into timelines of running
totals. Each timeline covers two periods and has at most one entry per minute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.functions.temporal import DAY, MINUTE, time_bucket
from lodgewatch.operators.cleaning import with_columns_no_pushdown
from lodgewatch.operators.spatial import RangeIndex
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

NEAR_REPEAT_RADIUS_M = 200.0
NEAR_REPEAT_WINDOW_DAYS = 14

# Few locations share an offence and a 14-day period, so wide cells are cheap and avoid most of the probe fan-out.
_CELL_WIDTH = 6


def count_prior_nearby_crimes(
    crimes: DataFrame,
    radius_m: float = NEAR_REPEAT_RADIUS_M,
    window_days: int = NEAR_REPEAT_WINDOW_DAYS,
) -> DataFrame:
    """Count prior same-offence reports within `radius_m` and `window_days` of each typed report, with the latest's age."""
    window_minutes = window_days * DAY // MINUTE
    reports = crimes.select(
        "id_crime",
        "crime_code",
        *COORDINATE_COLUMNS,
        time_bucket("occur_timestamp", MINUTE).alias("minute"),
    )
    reports = materialize(
        reports.dropna().withColumn(
            "period", F.expr(f"floor(minute / {window_minutes})")
        ),
        "reports",
    )

    timelines = reports.selectExpr(
        "crime_code",
        *COORDINATE_COLUMNS,
        "explode(array(period, period + 1)) AS period",
        "array(minute) AS minutes",
        "array(0L, 1L) AS totals",
    )
    index = RangeIndex(
        timelines,
        radius_m,
        _merge_timelines,
        by=["crime_code", "period"],
        cell_width=_CELL_WIDTH,
    )
    # An inner radius of 0 prevents a report's own location from being merged into a block.
    matches = index.within(reports, inner_radii_m=[0])
    return (
        _with_insertion_points(
            matches,
            {"too_old": F.col("minute") - window_minutes, "earlier": F.col("minute")},
            2 * window_minutes,
        )
        .withColumn("found", F.expr("totals[earlier] - totals[too_old]"))
        .groupBy("id_crime")
        .agg(
            F.sum("found").alias("forerunners"),
            F.expr(
                "sum(if(latitude = point_latitude AND longitude = point_longitude, found, 0)) AS same_place"
            ),
            F.expr(
                "min(if(found > 0, minute - minutes[earlier - 1], NULL)) AS minutes_since_last"
            ),
        )
    )


def _merge_timelines(timelines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge timelines by key into sorted `minutes`, where `totals[n]` counts the reports in the first n entries."""
    entries_expr = "inline(transform(minutes, (minute, n) -> struct(minute, totals[n + 1] - totals[n] AS reports)))"
    return (
        timelines.selectExpr(*keys, entries_expr)
        .groupBy(*keys, "minute")
        .agg(F.sum("reports").alias("reports"))
        .withColumn(
            "total", F.sum("reports").over(Window.partitionBy(*keys).orderBy("minute"))
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("minute", "total"))).alias("entries"))
        .selectExpr(
            *keys,
            "entries.minute AS minutes",
            "concat(array(0L), entries.total) AS totals",
        )
    )


def _with_insertion_points(
    rows: DataFrame, bounds: Mapping[str, Column], max_entries: int
) -> DataFrame:
    """Add the number of `minutes` entries below each bound, using a bitwise binary search in generated code."""
    rows = with_columns_no_pushdown(
        rows, {f"{name}_limit": bound for name, bound in bounds.items()}
    )
    rows = rows.withColumns({name: F.lit(0) for name in bounds})
    for bit in (2**power for power in reversed(range(max_entries.bit_length()))):
        step_exprs = {
            name: f"{name} | if(get(minutes, {name} | {bit - 1}) < {name}_limit, {bit}, 0)"
            for name in bounds
        }
        rows = rows.withColumns(
            {name: F.expr(step_expr) for name, step_expr in step_exprs.items()}
        )
    return rows


def near_repeat_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crime, count crimes of the same type within 200 metres in the preceding 14 days."""
    return count_prior_nearby_crimes(JobInputs(spark, data_dir).typed_crimes)
