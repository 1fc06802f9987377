"""Read and overwrite whole tables."""

from pyspark.sql import DataFrame, SparkSession

from lodgewatch.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`, which may be a Parquet file or directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def with_file_count(rows: DataFrame, file_count: int | None) -> DataFrame:
    """Repartition `rows` to produce `file_count` output files, or keep the current partitioning if it is None.

    Uses `repartition` because `coalesce` would also reduce the parallelism of upstream transformations.
    """
    return rows if file_count is None else rows.repartition(file_count)


def overwrite_table(
    rows: DataFrame,
    path: str,
    table_format: str = "parquet",
    file_count: int | None = None,
) -> DataFrame:
    """Overwrite the table at `path` and read it back, including its stored schema and column comments."""
    with_file_count(rows, file_count).write.format(table_format).mode("overwrite").save(
        path
    )
    return rows.sparkSession.read.format(table_format).load(path)


def write_partitions(rows: DataFrame, path: str, column: str) -> list[str]:
    """Write a new Parquet table partitioned by an integer column and return the partition paths, sorted by value."""
    rows.write.partitionBy(column).parquet(path)
    prefix = f"{column}="
    partition_dirs = [
        name
        for name in files.list_names(rows.sparkSession, path)
        if name.startswith(prefix)
    ]
    return [
        files.join(path, name)
        for name in sorted(
            partition_dirs, key=lambda name: int(name.removeprefix(prefix))
        )
    ]
