"""Split a stored table into multiple deliveries for an incremental job, for example during a backfill.

Rows are assigned round-robin, so duplicates and versions of a record usually end up in different deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.scratch import materialize_partitions
from lodgewatch.sources import files
from lodgewatch.sources.tables import write_partitions


def _with_delivery_number(rows: DataFrame, num_deliveries: int) -> DataFrame:
    return rows.withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries))
    )


def write_deliveries(rows: DataFrame, num_deliveries: int, path: str) -> None:
    """Write all rows, unchanged, across `num_deliveries` Parquet partitions under `path`."""
    write_partitions(_with_delivery_number(rows, num_deliveries), path, "delivery")


def list_pending_deliveries(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Return sorted (delivery number, path) pairs for the remaining directories from `write_deliveries`."""
    delivery_dirs = [
        name for name in files.list_names(spark, path) if name.startswith("delivery=")
    ]
    return sorted(
        (int(name.removeprefix("delivery=")), files.join(path, name))
        for name in delivery_dirs
    )


def split_into_batches(rows: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `rows` into `num_batches` materialized batches."""
    return materialize_partitions(_with_delivery_number(rows, num_batches), "delivery")
