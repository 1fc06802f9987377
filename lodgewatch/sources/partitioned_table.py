"""A partitioned Parquet table that lets a job overwrite only the partitions that change."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lodgewatch.session import default_settings
from lodgewatch.sources import files

# By default, Spark's partition discovery launches one task per directory, up to 10,000, each time it lists a table.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table partitioned by `column`, which is derived from the expression `rule`.

    Partition values must be short, non-null strings of letters, digits or hyphens, with bounded cardinality.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    rule: Column

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        rows = self.with_partition_column()
        if partitions is not None:
            rows = rows.filter(
                f"`{self.column}` IN ({', '.join(map(repr, partitions)) or 'NULL'})"
            )
        return rows.drop(self.column)

    def with_partition_column(self) -> DataFrame:
        """Read the table, including its partition column."""
        schema = StructType([*self.schema, StructField(self.column, StringType())])
        with default_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return self.spark.read.schema(schema).parquet(self.path)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `rows`."""
        return sorted(row[0] for row in rows.select(self.rule).distinct().collect())

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._write(rows, "static")

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`, which may be derived from this table.

        Dynamic partition overwrite skips partitions that receive no rows, so those are overwritten with an empty file.
        """
        empty_partitions = set(partitions) - set(self.partitions_of(rows))
        self._write(rows, "dynamic")
        for value in empty_partitions:
            partition_path = files.join(self.path, f"{self.column}={value}")
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(
                partition_path
            )

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        rebalanced = rows.select(*self.schema.names, self.rule.alias(self.column)).hint(
            "rebalance", self.column
        )
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.column).parquet(self.path)
