"""Collect the values of each key into ordered arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.running import (
    running_sum,
    assign_range_slices,
    with_running_aggregates,
)
from lodgewatch.operators.skew import ROWS_PER_TASK, split_by_group_size
from lodgewatch.scratch import materialize


def _collect_sorted(order_by: Sequence[str], value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_by, value_col)))[value_col]


def collect_in_order(
    rows: DataFrame,
    key: str,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Collect each key's values into an array, sorted by `order_by` and then by value, nulls first.

    Skewed keys are split into slices that are sorted in parallel and then concatenated. The resulting array is a
    single value and is subject to Spark's 2 GB limit; use `collect_pages` to avoid that limit.
    """

    def collect_by(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            _collect_sorted(order_by, value_col).alias(output_col)
        )

    small_groups, large_groups = split_by_group_size(rows, [key], rows_per_task)
    if large_groups is None:
        return collect_by(small_groups, key)
    slices = assign_range_slices(
        _with_duplicate_index(large_groups), [key, *order_by, value_col, "copy"]
    )
    merged = (
        collect_by(slices, key, "slice")
        .groupBy(key)
        .agg(F.flatten(_collect_sorted(["slice"], output_col)).alias(output_col))
    )
    return collect_by(small_groups, key).unionByName(merged)


def collect_pages(
    rows: DataFrame,
    key: str,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    page_size: int,
) -> DataFrame:
    """Collect values like `collect_in_order`, paginated into rows of at most `page_size` values. `page` is 1-based."""
    aggregates = {"before": running_sum(F.lit(1))}
    numbered = with_running_aggregates(
        _with_duplicate_index(rows), [key], [*order_by, value_col, "copy"], aggregates
    )
    page = (F.floor(F.col("before") / page_size) + 1).alias("page")
    return numbered.groupBy(key, page).agg(
        _collect_sorted(["before"], value_col).alias(output_col)
    )


def _with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add a unique row ID so that even large numbers of duplicate rows can be split across tasks."""
    return materialize(
        rows.withColumn("copy", F.monotonically_increasing_id()), "numbered"
    )
