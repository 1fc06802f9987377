"""Running totals, ranks and exact medians for groups too large for a single task.

Rows are range-partitioned into slices of roughly equal size. Each slice is aggregated independently and then combined
with the totals of the preceding slices. A group has at most one slice per shuffle partition.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewatch.operators.combine import join_lookup
from lodgewatch.scratch import materialize


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a null-safe function that combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of `value`, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of `value`, which is null for an empty window."""
    return RunningAggregate(value, F.min, F.least)


def assign_range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows roughly evenly and add the partition ID as `slice`, non-decreasing along `order`.

    The result is materialized because the range boundaries are sampled and would differ between evaluations.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()),
        "slices",
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, excluding the current row. `order` must be unique within a group."""
    sliced = assign_range_slices(
        rows.withColumn("sequence", F.struct(*keys) if keys else F.lit(0)),
        [*keys, *order],
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy("sequence").orderBy("slice").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy("sequence", "slice")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )

    slice_offsets = (
        sliced.groupBy("sequence", "slice")
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
        .withColumns(
            {
                f"carried_{name}": spec.aggregate(name).over(slice_window)
                for name, spec in columns.items()
            }
        )
        .drop(*columns)
    )
    totals = [
        spec.combine(
            F.col(f"carried_{name}"), spec.aggregate(spec.value).over(row_window)
        ).alias(name)
        for name, spec in columns.items()
    ]
    return sliced.join(slice_offsets, ["sequence", "slice"]).select(
        *rows.columns, *totals
    )


def compute_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows equal to (`copies`) and less than (`below`) each distinct non-null value in each group."""
    counts = (
        rows.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    return with_running_aggregates(
        counts, keys, [value_col], {"below": running_sum("copies")}
    )


def mean_ranks(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the 1-based rank of each distinct value in each group, averaging the ranks of ties."""
    rank = F.col("below") + (F.col("copies") + 1) / 2
    return compute_cumulative_counts(rows, keys, value_col).select(
        *keys, value_col, rank.alias(output_col)
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group that has a non-null value. Keys must not be null."""
    group_sizes = rows.groupBy(*keys).agg(F.count(value_col).alias("size"))
    middle_values = join_lookup(
        compute_cumulative_counts(rows, keys, value_col), group_sizes, keys
    ).filter("2 * below <= size AND 2 * (below + copies) >= size")
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
