"""Helpers for checkpointing intermediate tables in long jobs and sampling training data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.ranking import first_per_group
from lodgewatch.scratch import materialize, materialize_result
from lodgewatch.session import default_settings

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def checkpoint_table(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared checkpoint directory with compression and return the materialized table.

    Upstream shuffle files are no longer needed once the table is written, so they are cleaned up immediately. A job's
    peak disk usage is then that of its largest step rather than the sum of all steps. Arrow batches are kept small
    because each has several copies in off-heap memory.
    """
    with default_settings(rows.sparkSession, _STAGING_CONF):
        return materialize(rows, label, {"compression": "zstd"})


def compute_and_checkpoint(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like `checkpoint_table`, for a multi-step result. Also cleans up intermediate checkpoints made by `compute`."""
    with default_settings(spark, _STAGING_CONF):
        return materialize_result(spark, compute, label, {"compression": "zstd"})


def bounded_sample(
    rows: DataFrame, key: str, size: int, prefer: Sequence[Column | str] = ()
) -> DataFrame:
    """Sample up to `size` distinct values of `key` by hash, returning the first row for each in `prefer` order.

    A map-side filter keeps only about `2 * size` rows, so the final sort and limit cost the same at any scale.
    """
    hashed_df = rows.withColumn("draw", F.xxhash64(key))
    prefiltered_df = hashed_df.filter(
        F.pmod("draw", F.lit(max(rows.count(), 1))) < 2 * size
    )
    return (
        first_per_group(prefiltered_df, ["draw"], [*prefer, "draw"])
        .orderBy("draw")
        .limit(size)
        .drop("draw")
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for small but compute-heavy rows, which AQE would coalesce into too few partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
