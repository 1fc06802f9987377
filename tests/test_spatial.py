"""Tests that neighbour search matches a brute-force search, with and without dense cells."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lodgewatch.functions.geo import Grid, is_within_radius
from lodgewatch.operators.crowds import merge_by
from lodgewatch.operators.spatial import CELL_CAPACITY, NearestIndex, RangeIndex
from tests.tables import DEFAULT_LOCATION, make_df, great_circle_distance_m, north_of

RADIUS_M = 250
PROBE_SCHEMA = (
    "probe bigint, kind bigint, host bigint, latitude double, longitude double"
)

parametrize_cell_capacity = pytest.mark.parametrize("capacity", [24, CELL_CAPACITY])


def generate_points(count: int, seed: int) -> list[tuple]:
    """Generate points across a town, in a dense cluster, at one coordinate, across the antimeridian and near both poles."""
    rng = Random(seed)
    areas = [
        (*DEFAULT_LOCATION, 0.004, 0.004),
        (*DEFAULT_LOCATION, 3e-5, 3e-5),
        (*DEFAULT_LOCATION, 0, 0),
        (-16.8, 180, 0.002, 0.002),
    ]
    areas += [(89.998, 0, 0.002, 180), (-89.999, 0, 0.001, 180)]
    rows = []
    for point_id in range(count):
        latitude, longitude, lat_delta, lon_delta = rng.choice(areas)
        wrapped_longitude = (
            longitude + rng.uniform(-lon_delta, lon_delta) + 180
        ) % 360 - 180
        host = rng.choice([0, 0, 0, 1, point_id])
        rows.append(
            (
                point_id,
                point_id % 2,
                host,
                latitude + rng.uniform(-lat_delta, lat_delta),
                wrapped_longitude,
            )
        )
    return rows


POINTS = generate_points(600, seed=1)
PROBES = generate_points(150, seed=2)


def find_within_radius(probe: tuple) -> list[tuple[float, tuple]]:
    pairs = (
        (great_circle_distance_m(probe[3:], point[3:]), point)
        for point in POINTS
        if point[1] == probe[1]
    )
    return sorted(pair for pair in pairs if pair[0] <= RADIUS_M)


@parametrize_cell_capacity
def test_range_totals_and_nearest_distance(spark, capacity):
    points_df = (
        make_df(spark, PROBE_SCHEMA, POINTS)
        .groupBy("kind", "latitude", "longitude")
        .agg(F.count("*").alias("weight"))
    )
    index = RangeIndex(
        points_df, RADIUS_M, merge_by(weight=F.sum), by=["kind"], capacity=capacity
    )
    pairs_df = index.within(
        make_df(spark, PROBE_SCHEMA, PROBES), inner_radii_m=[100], with_nearest=True
    )
    inner_radius_weight = F.sum(
        F.when(is_within_radius(F.col("distance_m"), 100), F.col("weight")).otherwise(0)
    )
    totals = (
        pairs_df.groupBy("probe")
        .agg(F.sum("weight"), inner_radius_weight, F.round(F.min("distance_m"), 3))
        .collect()
    )

    distances_by_probe = {
        probe[0]: [distance for distance, _ in find_within_radius(probe)]
        for probe in PROBES
    }
    assert index.has_crowds == (capacity < CELL_CAPACITY)
    assert {probe: tuple(metrics) for probe, *metrics in totals} == {
        probe: (
            len(distances),
            sum(distance <= 100 for distance in distances),
            distances[0],
        )
        for probe, distances in distances_by_probe.items()
        if distances
    }


@parametrize_cell_capacity
def test_range_query_without_merging_returns_each_pair_once(spark, capacity):
    points_df = make_df(spark, PROBE_SCHEMA, POINTS).selectExpr(
        "probe AS point", "kind", "latitude", "longitude"
    )
    pairs_df = RangeIndex(points_df, RADIUS_M, by=["kind"], capacity=capacity).within(
        make_df(spark, PROBE_SCHEMA, PROBES)
    )
    expected = [
        (probe[0], point[0])
        for probe in PROBES
        for _, point in find_within_radius(probe)
    ]
    assert sorted(pairs_df.select("probe", "point").collect()) == sorted(expected)


@parametrize_cell_capacity
@pytest.mark.parametrize(("k", "owner"), [(1, None), (3, "host")])
def test_nearest_neighbours_match_brute_force(spark, capacity, k, owner):
    points_df = make_df(spark, PROBE_SCHEMA, POINTS).withColumnRenamed("probe", "point")
    index = NearestIndex(
        points_df if owner else points_df.drop("host"),
        RADIUS_M,
        "point",
        k,
        ["kind"],
        owner,
        capacity,
    )
    neighbours = defaultdict(list)
    for row in sorted(
        index.nearest(make_df(spark, PROBE_SCHEMA, PROBES), ["probe"]).collect(),
        key=lambda row: row.rank,
    ):
        neighbours[row.probe].append(row.point)

    for probe in PROBES:
        candidates = [
            point[0]
            for _, point in find_within_radius(probe)
            if not owner or point[2] != probe[2]
        ]
        assert neighbours[probe[0]] == candidates[:k]


def test_radius_and_ties_use_millimetre_precision(spark):
    distances = {1: 250.0006, 2: 250.0004, 3: 249.9996, 4: 249.9994}
    rows = [
        (point, *north_of(DEFAULT_LOCATION, distance))
        for point, distance in distances.items()
    ]
    index = NearestIndex(
        make_df(spark, "point bigint, latitude double, longitude double", rows),
        RADIUS_M,
        "point",
        k=4,
    )
    neighbours_df = index.nearest(
        make_df(spark, PROBE_SCHEMA, [(0, 0, 0, *DEFAULT_LOCATION)]), ["probe"]
    )
    assert sorted(neighbours_df.select("rank", "point").collect()) == [
        (1, 4),
        (2, 2),
        (3, 3),
    ]


def test_block_on_radius_boundary_is_expanded(spark):
    boundary_distances = (250.0004, 250.0006, 250.003)
    rows = [
        (kind, *north_of(DEFAULT_LOCATION, distance), 1)
        for kind, boundary in enumerate(boundary_distances)
        for distance in (230, boundary, 270)
    ]
    points_df = make_df(
        spark, "kind bigint, latitude double, longitude double, weight bigint", rows
    )
    index = RangeIndex(
        points_df, RADIUS_M, merge_by(weight=F.sum), by=["kind"], capacity=1
    )
    pairs_df = index.within(
        make_df(
            spark, PROBE_SCHEMA, [(0, kind, 0, *DEFAULT_LOCATION) for kind in range(3)]
        )
    )
    assert dict(pairs_df.groupBy("kind").sum("weight").collect()) == {0: 2, 1: 1, 2: 1}


def test_dense_cluster_in_range_is_counted_without_enumerating_points(spark):
    dense_points_df = spark.range(5000).selectExpr(
        f"{DEFAULT_LOCATION[0]}D + id % 70 * 1e-6 AS latitude",
        f"{DEFAULT_LOCATION[1]}D + id div 70 * 1e-6 AS longitude",
        "1L AS weight",
    )
    rows = (
        RangeIndex(dense_points_df, RADIUS_M, merge_by(weight=F.sum))
        .within(make_df(spark, PROBE_SCHEMA, [(0, 0, 0, *DEFAULT_LOCATION)]))
        .collect()
    )
    assert sum(row.weight for row in rows) == 5000
    assert len(rows) <= 4


def test_duplicate_coordinates_do_not_create_a_dense_cell(spark):
    points_df = spark.range(7, 2000).selectExpr(
        "id",
        f"{DEFAULT_LOCATION[0]}D AS latitude",
        f"{DEFAULT_LOCATION[1]}D AS longitude",
    )
    index = NearestIndex(points_df, RADIUS_M, tie_break="id")
    assert not index.has_crowds
    assert [
        row.id
        for row in index.nearest(
            make_df(spark, PROBE_SCHEMA, [(0, 0, 0, *DEFAULT_LOCATION)]), ["probe"]
        ).collect()
    ] == [7]


def test_cell_ids_are_unique_across_depths(spark):
    grid = Grid(500)
    corners = [
        (0, 0, 0, latitude, longitude)
        for latitude in (-90.0, 90.0)
        for longitude in (-180.0, 180.0)
    ]
    cells_df = make_df(spark, PROBE_SCHEMA, POINTS + corners).select(
        *(grid.cell(depth=n) for n in range(grid.max_depth + 1))
    )
    ids_by_depth = [set(cell_ids) for cell_ids in zip(*cells_df.collect())]
    assert len(set.union(*ids_by_depth)) == sum(map(len, ids_by_depth))
