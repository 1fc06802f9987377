"""Data skew handling: separate groups that fit in a single task from those that do not."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.scratch import materialize

# Maximum number of rows per key that a single task collects and sorts.
ROWS_PER_TASK = 100_000


class GroupSizeSplit(NamedTuple):
    """Rows split by group size. `large` is None if no group exceeds the limit."""

    small: DataFrame
    large: DataFrame | None


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int = ROWS_PER_TASK
) -> GroupSizeSplit:
    """Split off groups with more than `limit` rows. The count reads only the key columns, which must not be null."""
    skewed_keys = (
        rows.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    )
    if skewed_keys.isEmpty():
        return GroupSizeSplit(rows, None)
    skewed_keys = materialize(skewed_keys, "large-keys")
    return GroupSizeSplit(
        *(
            rows.join(skewed_keys, list(keys), how).select(rows.columns)
            for how in ("anti", "semi")
        )
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Round-robin repartition small but compute-heavy rows, which Spark would otherwise pack into a few tasks."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )
    return rows.repartition(num_partitions)
