"""Crime hot spot analysis, independent of ZIP code boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.functions.text import normalize_whitespace, upper_ascii
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

CELL_MICRODEGREES = 5000
FREQUENT_BLOCK_SHARE = 0.002


def build_heat_map(
    crimes: DataFrame, cell_microdegrees: int = CELL_MICRODEGREES
) -> DataFrame:
    """Count typed crimes in each non-empty grid cell and its 3x3 neighbourhood, and add the Getis-Ord Gi* `score`."""
    location_counts = (
        crimes.filter("latitude IS NOT NULL").groupBy(*COORDINATE_COLUMNS).count()
    )
    cell_y, cell_x = (
        F.expr(
            f"int(floor(bigint(cast({axis} AS decimal(9, 6)) * 1000000) / {cell_microdegrees}))"
        )
        for axis in COORDINATE_COLUMNS
    )
    cell_counts = location_counts.groupBy(
        cell_y.alias("cell_y"), cell_x.alias("cell_x")
    ).agg(F.sum("count").alias("crimes"))
    cell_counts = materialize(cell_counts, "cells")
    global_stats = cell_counts.selectExpr(
        "struct(count(*) AS n, avg(crimes) AS mean, stddev_pop(crimes) AS deviation)"
    ).scalar()

    neighbourhood_counts = (
        cell_counts.withColumn("dy", F.expr("explode(array(-1, 0, 1))"))
        .withColumn("dx", F.expr("explode(array(-1, 0, 1))"))
        .groupBy(F.expr("cell_y + dy AS cell_y"), F.expr("cell_x + dx AS cell_x"))
        .agg(
            F.expr("sum(crimes) FILTER (WHERE dy = 0 AND dx = 0)").alias("own"),
            F.sum("crimes").alias("nearby_crimes"),
            F.count("*").alias("k"),
        )
    )
    score_expr = """try_divide(
        nearby_crimes - k * overall.mean,
        overall.deviation * sqrt(try_divide(overall.n * k - k * k, overall.n - 1))) AS score"""
    non_empty_cells = neighbourhood_counts.filter("own IS NOT NULL").withColumn(
        "overall", global_stats
    )
    return non_empty_cells.selectExpr(
        "cell_y", "cell_x", "own AS crimes", "nearby_crimes", score_expr
    )


def find_frequent_blocks(
    crimes: DataFrame, min_share: float = FREQUENT_BLOCK_SHARE
) -> DataFrame:
    """Return the street blocks with at least `min_share` of the bronze reports that have an area and a block.

    Counts are exact. Deduplicating the reports dominates the cost, and an approximate sketch would not avoid it.
    """
    reports = (
        crimes.filter("area IS NOT NULL").select("dr_no", "area", "location").distinct()
    )
    raw_location_counts = reports.groupBy("area", "location").count()
    blocks = raw_location_counts.groupBy(
        "area", upper_ascii(normalize_whitespace("location")).alias("block")
    )
    blocks = materialize(blocks.agg(F.sum("count").alias("crimes")), "blocks").filter(
        "block != ''"
    )
    return blocks.filter(
        F.col("crimes") / blocks.agg(F.sum("crimes")).scalar() >= min_share
    )


def crime_hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crime heat map on a 0.005-degree grid, with a hot spot score for each cell."""
    return build_heat_map(JobInputs(spark, data_dir).typed_crimes)


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street blocks that each account for at least 0.2% of reports."""
    return find_frequent_blocks(JobInputs(spark, data_dir).crimes)
