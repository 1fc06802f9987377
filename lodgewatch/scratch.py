"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage and gives Spark accurate size statistics for choosing
between broadcast and shuffle joins. Each application creates its own directory under `spark.checkpoint.dir`, which is
deleted when the application exits. Nothing outside that directory is ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.sources import files
from lodgewatch.sources.tables import write_partitions

_application_folders: dict[tuple[str, str], str] = {}
_temp_table_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    root = shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        app_dir = files.join(root, f"lodgewatch-{uuid.uuid4().hex}")
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        _application_folders.setdefault(cache_key, app_dir)
    return files.join(_application_folders[cache_key], f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read it back, so that it is computed only once."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(store(rows, label, options))


def materialize_result(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    label: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate tables it created."""
    path = _new_table_path(spark, label)
    with temp_table_scope(spark):
        result_df = compute()
        result_df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_partitions(rows: DataFrame, column: str) -> list[DataFrame]:
    """Write `rows` partitioned by an integer column in one pass. Return a DataFrame per partition, in value order."""
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    paths = write_partitions(rows, _new_table_path(spark, f"by-{column}"), column)
    return [spark.read.schema(schema).parquet(path) for path in paths]


def store(rows: DataFrame, label: str, options: Mapping[str, str] | None = None) -> str:
    """Write `rows` to a new Parquet directory with the given writer `options` and return its path."""
    path = _new_table_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(path)
    return path


def _new_table_path(spark: SparkSession, label: str) -> str:
    path = new_scratch_path(spark, label)
    if (temp_paths := _temp_table_paths.get()) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def temp_table_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within the block on exit, so that they do not accumulate in long-running streams."""
    temp_paths: list[str] = []
    token = _temp_table_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in temp_paths:
            filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)
