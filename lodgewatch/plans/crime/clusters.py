"""Detection of arbitrarily shaped hot spots using grid-based DBSCAN, with a tile diagonal equal to the radius.

All points in a tile are neighbours, so every point in a tile with enough reports is a core point and needs no search.
Clusters are found by connecting tiles instead of individual points (Gan and Tao, "DBSCAN Revisited", 2015).
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS, Grid, is_within_radius
from lodgewatch.operators.combine import join_lookup
from lodgewatch.operators.components import with_component
from lodgewatch.operators.crowds import merge_by
from lodgewatch.operators.ranking import first_per_group
from lodgewatch.operators.spatial import NearestIndex, RangeIndex
from lodgewatch.plans.inputs import JobInputs
from lodgewatch.scratch import materialize

CLUSTER_RADIUS_M = 150.0
CLUSTER_MIN_CRIMES = 50

# For dense data, each tile is subdivided into 16 by 16 patches, with one representative point per patch.
_PATCH_DEPTH = 2


def find_density_clusters(
    crimes: DataFrame,
    radius_m: float = CLUSTER_RADIUS_M,
    min_crimes: int = CLUSTER_MIN_CRIMES,
) -> DataFrame:
    """Cluster the distinct locations of the typed crimes and assign each a `role`: 'core', 'border' or 'noise'.

    A cluster's ID is the lowest report ID among its core points. Border points join their nearest core point's cluster.
    """
    points = crimes.filter("latitude IS NOT NULL").groupBy(*COORDINATE_COLUMNS)
    points = points.agg(
        F.count("*").alias("crimes"), F.min("id_crime").alias("first_id")
    )
    points = materialize(
        points.withColumn("tile", _build_tile_grid(radius_m).cell()), "places"
    )
    points = materialize(_flag_core_points(points, radius_m, min_crimes), "places")

    core_points = points.filter("is_core")
    non_core_points = points.filter("NOT is_core")
    core_points = with_component(
        core_points, "tile", _build_tile_edges(core_points, radius_m)
    )
    cluster_ids = core_points.groupBy("component").agg(
        F.min("first_id").alias("cluster_id")
    )
    core_points = materialize(
        join_lookup(core_points, cluster_ids, ["component"]).select(
            *COORDINATE_COLUMNS, "crimes", "cluster_id"
        ),
        "cores",
    )

    core_index = NearestIndex(
        core_points.select(*COORDINATE_COLUMNS, "cluster_id"),
        radius_m,
        tie_break="cluster_id",
    )
    non_core_points = non_core_points.join(
        core_index.nearest(
            non_core_points.select(*COORDINATE_COLUMNS), COORDINATE_COLUMNS
        ),
        list(COORDINATE_COLUMNS),
        "left",
    )
    return core_points.selectExpr(
        *COORDINATE_COLUMNS, "crimes", "'core' AS role", "cluster_id"
    ).union(
        non_core_points.selectExpr(
            *COORDINATE_COLUMNS,
            "crimes",
            "if(cluster_id IS NULL, 'noise', 'border')",
            "cluster_id"
        )
    )


def _build_tile_grid(radius_m: float) -> Grid:
    return Grid(radius_m / math.sqrt(2))


def _flag_core_points(points: DataFrame, radius_m: float, min_crimes: int) -> DataFrame:
    """Add `is_core`. Only points in tiles with fewer than `min_crimes` reports need a range query."""
    sparse_tiles = (
        points.groupBy("tile")
        .agg(F.sum("crimes").alias("in_tile"))
        .filter(F.col("in_tile") < min_crimes)
    )
    with_tile_counts = join_lookup(points, sparse_tiles, ["tile"], "left")
    report_index = RangeIndex(
        points.selectExpr(*COORDINATE_COLUMNS, "crimes AS around"),
        radius_m,
        merge_by(around=F.sum),
    )
    sparse_points = report_index.within(
        with_tile_counts.filter("in_tile IS NOT NULL")
    ).groupBy(*points.columns)
    sparse_points = sparse_points.agg((F.sum("around") >= min_crimes).alias("is_core"))
    return sparse_points.union(
        with_tile_counts.filter("in_tile IS NULL").select(*points.columns, F.lit(True))
    )


def _build_tile_edges(core_points: DataFrame, radius_m: float) -> DataFrame:
    """Return edges between tiles `a` and `b` that together connect all neighbouring core points.

    Each patch's representative is queried with the radius extended by the patch diagonal. The remaining points in the
    patch are queried only if this finds a candidate tile that no representative of their own tile connects to.
    """
    padded_radius_m = radius_m * (1 + 1 / 4**_PATCH_DEPTH)
    index = RangeIndex(
        core_points.selectExpr(*COORDINATE_COLUMNS, "tile AS b"),
        padded_radius_m,
        merge_by(b=F.min),
    )
    probes = core_points.select(
        *COORDINATE_COLUMNS,
        F.col("tile").alias("a"),
        _build_tile_grid(radius_m).cell(COORDINATE_COLUMNS, _PATCH_DEPTH).alias("patch")
    )

    def find_candidate_edges(points: DataFrame) -> DataFrame:
        is_linked = is_within_radius(F.col("distance_m"), radius_m).alias("linked")
        return index.within(points, inner_radii_m=[radius_m]).select(
            "patch", "a", "b", is_linked
        )

    if not index.has_crowds:
        return find_candidate_edges(probes).filter("linked").select("a", "b")
    candidate_edges = materialize(
        find_candidate_edges(
            first_per_group(probes, ["patch"], COORDINATE_COLUMNS)
        ).distinct(),
        "scouted",
    )
    unconfirmed_edges = candidate_edges.join(
        candidate_edges.filter("linked").select("a", "b").distinct(), ["a", "b"], "anti"
    )
    return (
        candidate_edges.union(
            find_candidate_edges(probes.join(unconfirmed_edges, "patch", "semi"))
        )
        .filter("linked")
        .select("a", "b")
    )


def crime_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crime hot spots with DBSCAN, connecting locations that have at least 50 reports within 150 metres."""
    return find_density_clusters(JobInputs(spark, data_dir).typed_crimes)
