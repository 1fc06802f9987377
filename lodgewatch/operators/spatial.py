"""Exact geospatial neighbour search, implemented as equi-joins on grid cells.

Points are keyed by grid cell, and each probe (query point) is joined to its neighbouring cells. If no cell has more
than `capacity` points, this single join completes the search. Dense cells are recursively subdivided into blocks, and
probes are joined to the blocks before the points they contain:

* blocks that are out of range are pruned;
* `RangeIndex` returns a block that is entirely in range as one pre-aggregated row;
* `NearestIndex` first descends to the best candidate block and uses its points to bound the search distance.

Points and probes have `latitude` and `longitude` columns of type double. In results, the point's coordinates are named
`point_latitude` and `point_longitude`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.functions.geo import (
    COORDINATE_COLUMNS,
    Grid,
    chord_m,
    distance_m,
    is_within_radius,
    to_millimetres,
    position,
)
from lodgewatch.operators.cleaning import with_columns_no_pushdown
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.crowds import POINT_COLUMNS, MergeFunction, subdivide_cells
from lodgewatch.operators.ranking import top_per_group
from lodgewatch.operators.skew import split_by_group_size, repartition_evenly
from lodgewatch.scratch import materialize, new_scratch_path
from lodgewatch.sources.partitioned_table import PartitionedTable

# Up to this many points, scanning a cell is cheaper than subdividing it. Block capacity is one eighth of this.
CELL_CAPACITY = 512

# Cell width as a multiple of the search radius. Wider cells mean fewer cells per probe but more points to filter out.
CELL_WIDTH = 2

# Padding added to distance bounds to allow for rounding to millimetres.
TOLERANCE_M = 0.002

_PROBE_AXES = ("probe_x", "probe_y", "probe_z")
_POINT_AXES = ("point_x", "point_y", "point_z")

# Chord distance from a probe to a point or block centre, and its lower and upper bounds for the points in a block.
_CHORD_DISTANCE_SQL = f"sqrt({' + '.join(f'({a} - {b}) * ({a} - {b})' for a, b in zip(_PROBE_AXES, _POINT_AXES))})"
_MIN_DISTANCE_SQL = f"({_CHORD_DISTANCE_SQL} - spread_m - {TOLERANCE_M}D)"
_MAX_DISTANCE_SQL = f"({_CHORD_DISTANCE_SQL} + spread_m + {TOLERANCE_M}D)"


class _SpatialIndex:
    """Base class that indexes points by cell, subdivides dense cells into blocks, and traverses the hierarchy."""

    def __init__(
        self,
        points: DataFrame,
        radius_m: float,
        by: Sequence[str],
        merge: MergeFunction | None,
        capacity: int,
        cell_width: float = CELL_WIDTH,
    ):
        self._radius_m = radius_m
        self._by = list(by)
        self._key = [*by, "cell"]
        self._grid = Grid(radius_m * cell_width)

        points = points.withColumnsRenamed(dict(zip(COORDINATE_COLUMNS, POINT_COLUMNS)))
        self._point_columns = [name for name in points.columns if name not in by]
        points_by_cell = points.withColumns(
            {"cell": self._grid.cell(POINT_COLUMNS), "size": F.lit(1)}
        )
        self._scattered, dense_points = split_by_group_size(
            points_by_cell, self._key, capacity
        )
        if dense_points is not None:
            # Many cells are dense only because of duplicate coordinates, and fit the capacity once those are collapsed.
            sparse_points, dense_points = split_by_group_size(
                materialize(self._thin(dense_points), "crowd"), self._key, capacity
            )
            self._scattered = materialize(
                self._scattered.unionByName(sparse_points), "points"
            )
        self.has_crowds = dense_points is not None
        if self.has_crowds:
            self._crowds = subdivide_cells(
                dense_points, self._grid, by, max(capacity // 8, 1), merge
            )
        self._shelves: PartitionedTable | None = None

    def store(self, shelves: int) -> None:
        """Persist the points in `shelves` partitions, hashed by cell, so that small searches can prune partitions."""
        spark = self._scattered.sparkSession
        partition_expr = F.expr(f"string(pmod(xxhash64(cell), {shelves}))")
        self._shelves = PartitionedTable(
            spark,
            new_scratch_path(spark, "index"),
            self._scattered.schema,
            "shelf",
            partition_expr,
        )
        self._shelves.overwrite(self._scattered)

    def _thin(self, points: DataFrame) -> DataFrame:
        """Collapse points with identical coordinates in a dense cell to only the rows the search needs."""
        return points

    def _findable(self) -> Column:
        """Return a lower bound on the points in a block that the probe can match. It is 0 only if there are none."""
        return F.col("size")

    def _enter(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into one row per neighbouring cell."""
        padded_radius_m = self._radius_m + TOLERANCE_M
        return (
            probes.withColumns(dict(zip(_PROBE_AXES, position(COORDINATE_COLUMNS))))
            .withColumn(
                "band",
                F.explode(self._grid.bands_around(COORDINATE_COLUMNS, padded_radius_m)),
            )
            .withColumn(
                "column",
                F.explode(
                    self._grid.columns_around(
                        COORDINATE_COLUMNS, padded_radius_m, "band"
                    )
                ),
            )
            .select(
                *probes.columns,
                *_PROBE_AXES,
                self._grid.cell_at("band", "column").alias("cell"),
            )
        )

    def _enter_crowds(self, probes: DataFrame) -> DataFrame:
        """Explode probes to their neighbouring dense cells. These are the costliest, so balance them across tasks."""
        return self._enter(repartition_evenly(probes)).join(
            self._crowds.levels[0], self._key, "semi"
        )

    def _meet(
        self, probe_cells: DataFrame, index_entries: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join exploded probes to the points or blocks in their cells."""
        return probe_cells.join(
            index_entries.withColumns(dict(zip(_POINT_AXES, position(POINT_COLUMNS)))),
            self._key,
            how,
        )

    def _with_distance(self, pairs: DataFrame, probes: DataFrame) -> DataFrame:
        return pairs.select(
            *probes.columns,
            *self._point_columns,
            distance_m(COORDINATE_COLUMNS, POINT_COLUMNS).alias("distance_m"),
        )

    def _is_in_range(self) -> Column:
        """Build the radius predicate. The great-circle distance is computed only for pairs near the boundary."""
        chord_radius_m = chord_m(self._radius_m)
        within_inner, within_outer = (
            F.expr(f"{_CHORD_DISTANCE_SQL} < {chord_radius_m + offset_m}D")
            for offset_m in (-TOLERANCE_M, TOLERANCE_M)
        )
        return within_outer & (
            within_inner
            | is_within_radius(
                distance_m(COORDINATE_COLUMNS, POINT_COLUMNS), self._radius_m
            )
        )

    def _search_scattered(self, probes: DataFrame) -> DataFrame:
        """Join each probe to the in-range points in sparse cells."""
        probe_cells = self._enter(probes)
        index_table = self._shelves
        pairs = self._meet(
            probe_cells,
            (
                index_table.read(index_table.partitions_of(probe_cells))
                if index_table
                else self._scattered
            ),
        )
        return self._with_distance(
            pairs.filter(self._is_in_range() & (self._findable() > 0)), probes
        )

    def _search_crowds(
        self, probes: DataFrame, limit_m: Column, opened: Column | None
    ) -> DataFrame:
        """Join each probe to the in-range points in dense cells, up to the chord distance `limit_m`.

        Blocks whose `near_m` and `far_m` satisfy `opened` are expanded. The rest are returned in place of their points.
        """
        has_eligible_points = self._findable() > 0
        frontiers = [materialize(self._enter_crowds(probes), "entered")]
        matches = []
        for blocks in self._crowds.levels:
            candidates = self._meet(frontiers[-1], blocks).filter(
                (F.expr(_MIN_DISTANCE_SQL) <= limit_m) & has_eligible_points
            )
            candidates = with_columns_no_pushdown(
                candidates,
                {
                    "near_m": F.expr(_MIN_DISTANCE_SQL),
                    "far_m": F.expr(_MAX_DISTANCE_SQL),
                },
            )
            if opened is not None:
                matches.append(candidates.filter(~opened))
                candidates = candidates.filter(opened)
            frontiers.append(
                candidates.select(
                    *probes.columns, *_PROBE_AXES, F.col("block").alias("cell")
                )
            )
        pairs = self._meet(union_all(frontiers[1:]), self._crowds.points)
        matches.append(
            pairs.filter(
                (F.expr(_CHORD_DISTANCE_SQL) <= limit_m + TOLERANCE_M)
                & self._is_in_range()
                & has_eligible_points
            )
        )
        return union_all(self._with_distance(part, probes) for part in matches).drop(
            "horizon_m"
        )

    def _with_horizon(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the distinct probes near dense cells with `horizon_m`, a chord radius covering `k` matches, or null.

        Among blocks with enough points, each probe descends into the one that contains it, or else the nearest.
        """
        has_k_points = self._findable() >= k
        block_priority = F.when(
            has_k_points,
            F.expr(f"if(block = own_block, double('-inf'), {_MIN_DISTANCE_SQL})"),
        )
        max_distance_m = F.when(has_k_points, F.expr(_MAX_DISTANCE_SQL))

        frontier = self._enter_crowds(probes).withColumn(
            "horizon_m", F.lit(None).cast("double")
        )
        points = self._crowds.points.selectExpr("*", "cell AS block", "0D AS spread_m")
        for depth, index_entries in enumerate([*self._crowds.levels, points], start=1):
            candidates = self._meet(
                frontier.withColumn(
                    "own_block", self._grid.cell(COORDINATE_COLUMNS, depth)
                ),
                index_entries,
                "left",
            )
            frontier = candidates.groupBy(*probes.columns, *_PROBE_AXES).agg(
                F.coalesce(F.min_by("block", block_priority), F.min("cell")).alias(
                    "cell"
                ),
                F.min(F.least(max_distance_m, "horizon_m")).alias("horizon_m"),
            )
        return frontier.select(*probes.columns, "horizon_m")


class RangeIndex(_SpatialIndex):
    """Spatial index for aggregating over the points within a radius.

    A probe only matches points with the same values in the `by` columns. `merge` defines how the remaining columns are
    aggregated across points. Without it, `within` returns every probe-point pair.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_m: float,
        merge: MergeFunction | None = None,
        by: Sequence[str] = (),
        capacity: int = CELL_CAPACITY,
        cell_width: float = CELL_WIDTH,
    ):
        self._merge = merge
        super().__init__(points, radius_m, by, merge, capacity, cell_width)

    def within(
        self,
        probes: DataFrame,
        inner_radii_m: Sequence[float] = (),
        with_nearest: bool = False,
    ) -> DataFrame:
        """Join each probe to rows that cover every in-range point exactly once, and add `distance_m`.

        Probes must be distinct. A merged row never straddles an inner radius, so its distance shows which side it is
        on. If `with_nearest` is set, each probe's minimum distance is the distance to its nearest point.
        """
        if not self.has_crowds:
            return self._search_scattered(probes)
        probes = materialize(probes, "probes")
        radii_m = [self._radius_m, *inner_radii_m]
        expand_conditions = [
            f"{chord_m(radius_m)}D BETWEEN near_m AND far_m" for radius_m in radii_m
        ]
        if with_nearest:
            expand_conditions.append("near_m <= horizon_m")
        dense_matches = self._search_crowds(
            self._with_horizon(probes, k=1) if with_nearest else probes,
            limit_m=F.lit(chord_m(self._radius_m)),
            opened=F.expr(" OR ".join(expand_conditions)) if self._merge else None,
        )
        return self._search_scattered(probes).unionByName(dense_matches)

    def _thin(self, points: DataFrame) -> DataFrame:
        return (
            self._merge(points, [*self._key, *POINT_COLUMNS, "size"])
            if self._merge
            else points
        )


class NearestIndex(_SpatialIndex):
    """Spatial index for the `k` nearest neighbours within a radius, with ties broken by the lowest `tie_break` value.

    A probe only matches points with the same values in the `by` columns. If `owner` names a non-null column present in
    both points and probes, points with the same owner as the probe are excluded.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_m: float,
        tie_break: str,
        k: int = 1,
        by: Sequence[str] = (),
        owner: str | None = None,
        capacity: int = CELL_CAPACITY,
    ):
        self._tie_break = tie_break
        self._k = k
        self._owner = owner
        if owner:
            points = points.withColumnRenamed(owner, "point_owner").withColumn(
                "owned", F.lit(1)
            )
        super().__init__(
            points, radius_m, by, _get_top_owner if owner else None, capacity
        )

    def nearest(self, probes: DataFrame, probe_key: Sequence[str]) -> DataFrame:
        """Join each probe to its nearest points, adding a 1-based `rank` and the unrounded `distance_m`."""
        if self.has_crowds:
            probes = materialize(probes, "probes")
        pairs = self._search_scattered(probes)
        if self.has_crowds:
            limit_m = F.least("horizon_m", F.lit(chord_m(self._radius_m)))
            pairs = pairs.unionByName(
                self._search_crowds(
                    self._with_horizon(probes, self._k), limit_m, opened=None
                )
            )
        return top_per_group(
            pairs,
            probe_key,
            [to_millimetres(F.col("distance_m")), self._tie_break],
            self._k,
        )

    def _findable(self) -> Column:
        if not self._owner:
            return super()._findable()
        return F.expr(
            f"size - if({self._owner} = point_owner, owned, least(owned, size - owned))"
        )

    def _thin(self, points: DataFrame) -> DataFrame:
        """Keep the top k points per location, or the top 2k when up to k may be excluded for having the same owner."""
        location_key = [*self._by, *POINT_COLUMNS]
        max_points = self._k
        if self._owner:
            points = top_per_group(
                points, [*location_key, "point_owner"], [self._tie_break], self._k
            )
            max_points = 2 * self._k
        return top_per_group(points, location_key, [self._tie_break], max_points).drop(
            "rank"
        )


def _get_top_owner(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `point_owner` with the most points for each key, with its point count as `owned`."""
    owner_counts = points.groupBy(*keys, "point_owner").count().groupBy(*keys)
    return owner_counts.agg(
        F.max_by("point_owner", "count").alias("point_owner"),
        F.max("count").alias("owned"),
    )
