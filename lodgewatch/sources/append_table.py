"""An append-only Parquet table partitioned by batch ID. Rewriting a batch overwrites it, so retries are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgewatch.sources import files


def batch_path(path: str, batch_id: int) -> str:
    """Return the directory for a batch. Spark discovers these directories as the partition column `batch`."""
    return files.join(path, f"batch={batch_id}")


class AppendTable:
    """A table of immutable rows, appended one batch at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._schema = schema

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write `rows` under `batch_id` (default: the next ID) and return the batch read back from storage."""
        if batch_id is None:
            batch_dirs = [
                name
                for name in files.list_names(self.spark, self.path)
                if name.startswith("batch=")
            ]
            batch_id = max(
                (int(name.removeprefix("batch=")) + 1 for name in batch_dirs), default=0
            )
        rows.select(self.columns).write.mode("overwrite").parquet(
            batch_path(self.path, batch_id)
        )
        return self.spark.read.schema(self._schema).parquet(
            batch_path(self.path, batch_id)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than `before`."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        rows = self.spark.read.schema(f"{self._schema}, batch bigint").parquet(*paths)
        return (rows if before is None else rows.filter(f"batch < {before}")).drop(
            "batch"
        )
