"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.scratch import materialize


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table so Spark broadcasts it only if its actual size is below the broadcast threshold.

    Spark estimates table size from file size, and a gigabyte of repeated text can compress to a few kilobytes.
    Compression and dictionary encoding are therefore disabled.
    """
    return materialize(
        lookup, "lookup", {"compression": "none", "parquet.enable.dictionary": "false"}
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a computed lookup table with one row per join key.

    Unless the materialized lookup is broadcast, both sides come directly from a shuffle. Adaptive query execution
    (AQE) can split a hot key across tasks only in that plan, and not when one side ends in an aggregate or a window.
    """
    return rows.join(materialize_lookup(lookup), list(on), how)


def join_by_zip(
    rows: DataFrame, zip_metrics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a few metrics per zip_code. Zip codes have five digits, so there are at most 100,000 rows."""
    return rows.join(F.broadcast(zip_metrics), "zip_code", how)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
