"""Top-k selection and deduplication per group.

Spark applies a limit on `row_number` inside every map task, before the shuffle. Each task therefore shuffles at most
`k` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", row_number).filter(F.col("rank") <= k)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all its columns."""
    return top_per_group(rows, keys, order_by, 1).drop("rank")


def drop_duplicates_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, assuming rows that share a key are identical.

    Twice as fast as `dropDuplicates` on string columns.
    """
    return first_per_group(rows, keys, keys)
