"""Base class for streaming jobs with a Parquet file source, checkpointing and idempotent micro-batches.

No job sets a watermark, because reports and comments can arrive years late and none may be dropped. State is therefore
kept in RocksDB or in persisted tables, never only in memory.
"""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgewatch.operators.cleaning import require_columns
from lodgewatch.scratch import temp_table_scope, store
from lodgewatch.sources import files
from lodgewatch.sources.deliveries import write_deliveries, list_pending_deliveries

MAX_BYTES_PER_BATCH = 256 * 1024**3
BACKFILL_DELIVERIES = 3

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Start queries one at a time, because each temporarily modifies the shared session config.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder` and reads from `folder`/inbox by default.

    `schema` declares the columns to read from the input files.
    """

    schema: StructType | str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.inbox = self.path("inbox")

    def path(self, *parts: str) -> str:
        """Build a path under the job's directory."""
        return files.join(self.folder, *parts)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame, including any stateful ones."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply a micro-batch to the tables. Batch numbers start at 1; the last batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, inbox: str | None = None, **trigger_options: Any) -> StreamingQuery:
        """Start the query from its checkpoint. Without a trigger, it stops after processing all available files."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        )
        stream_df = reader.schema(self.schema).parquet(inbox or self.inbox)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**(trigger_options or {"availableNow": True}))
        )
        with _QUERY_START_LOCK, _state_defaults(self.spark):
            return writer.start()

    def backfill(
        self,
        rows: DataFrame,
        name: str = "backfill",
        deliveries: int = BACKFILL_DELIVERIES,
    ) -> DataFrame:
        """Replay a static table through the stream in several deliveries, restarting the query for each.

        Deliveries are staged in a directory called `name`, which is created atomically and retained once empty.
        Rerunning a backfill with the same name therefore sends only the pending deliveries.
        """
        staging_dir = self.path("waiting", name)
        if not files.exists(self.spark, staging_dir):
            input_schema = (
                StructType.fromDDL(self.schema)
                if isinstance(self.schema, str)
                else self.schema
            )
            temp_dir = self.path("waiting", f"draft-{uuid.uuid4().hex}")
            write_deliveries(
                require_columns(rows, input_schema.names).select(input_schema.names),
                deliveries,
                temp_dir,
            )
            files.rename(self.spark, temp_dir, staging_dir)
        elif files.exists(self.spark, self.inbox):
            self.start().awaitTermination()
        for delivery_number, delivery_path in list_pending_deliveries(
            self.spark, staging_dir
        ):
            files.rename(
                self.spark,
                delivery_path,
                files.join(self.inbox, f"{name}-{delivery_number}"),
            )
            self.start().awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch first, so state is updated only once and `apply` gets a static DataFrame with AQE."""
        with temp_table_scope(self.spark):
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(
                    store(batch_df, "batch")
                ),
                batch_id + 1,
            )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query can copy them at startup."""
    defaults = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
