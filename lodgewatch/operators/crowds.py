"""Recursively subdivide dense grid cells into blocks to avoid skewed join keys in spatial searches."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.functions.geo import METRES_PER_DEGREE, Grid
from lodgewatch.scratch import materialize, materialize_partitions

POINT_COLUMNS = ("point_latitude", "point_longitude")

# Aggregates points to one row per key, preserving the names and types of the other columns.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def merge_by(**aggregates: Callable[[str], Column]) -> MergeFunction:
    """Build a merge function from one aggregate function per column, e.g. `merge_by(reports=F.sum)`."""
    columns = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    return lambda points, keys: points.groupBy(*keys).agg(*columns)


class DenseCellTree(NamedTuple):
    """Hierarchical index of the points in dense cells.

    `levels` has one table per depth, with one row per `block`: its parent cell or block in `cell`, its `size`, its
    centre in `POINT_COLUMNS`, its bounding radius in `spread_m`, and the merged columns of its points. In `points`,
    `cell` is the leaf block containing the point.
    """

    levels: list[DataFrame]
    points: DataFrame


def subdivide_cells(
    points: DataFrame,
    grid: Grid,
    group_cols: Sequence[str],
    block_size: int,
    merge: MergeFunction | None,
) -> DenseCellTree:
    """Subdivide cells, up to `grid.max_depth`, until no block exceeds `block_size` points per `group_cols` group.

    All depths are counted in one aggregation, so the number of Spark jobs does not depend on point density.
    """
    path = [grid.cell(POINT_COLUMNS, depth) for depth in range(grid.max_depth + 1)]
    points_by_depth = (
        materialize(points.drop("cell").withColumn("path", F.array(*path)), "crowd")
        .withColumn("depth", F.expr(f"explode(sequence(1, {grid.max_depth}))"))
        .withColumns(
            {"cell": F.expr("path[depth - 1]"), "block": F.expr("path[depth]")}
        )
        .drop("path")
    )
    blocks = (
        points_by_depth.groupBy(*group_cols, "depth", "cell", "block")
        .agg(F.count("*").alias("size"), *_bounding_sphere_columns())
        .withColumn(
            "cell_size", F.sum("size").over(Window.partitionBy(*group_cols, "cell"))
        )
        .filter(f"depth = 1 OR cell_size > {block_size}")
        .withColumn(
            "is_uncut", F.expr(f"size <= {block_size} OR depth = {grid.max_depth}")
        )
    )
    blocks = materialize(blocks.drop("cell_size"), "blocks")

    join_keys = [*group_cols, "block"]
    leaf_points = points_by_depth.join(
        blocks.filter("is_uncut"), join_keys, "semi"
    ).withColumn("cell", F.col("block"))
    if merge:
        blocks = blocks.join(
            merge(points_by_depth.join(blocks, join_keys, "semi"), join_keys), join_keys
        )
    return DenseCellTree(
        materialize_partitions(blocks.drop("is_uncut"), "depth"),
        materialize(leaf_points.select(points.columns), "crowd"),
    )


def _bounding_sphere_columns() -> list[Column]:
    """Return aggregate expressions for a block's centre and a radius that bounds all its points."""
    south, north, west, east = (
        f"{aggregate}({axis})" for axis in POINT_COLUMNS for aggregate in ("min", "max")
    )
    width = f"({east} - {west}) * cos(radians(greatest({south}, -{north}, 0D)))"
    return [
        F.expr(f"({south} + {north}) / 2 AS {POINT_COLUMNS[0]}"),
        F.expr(f"({west} + {east}) / 2 AS {POINT_COLUMNS[1]}"),
        F.expr(
            f"hypot({north} - {south}, {width}) * {METRES_PER_DEGREE / 2}D AS spread_m"
        ),
    ]
