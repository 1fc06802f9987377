"""Upserts on plain Parquet, for clusters without a table format that supports MERGE.

Keys are hashed into buckets. Each batch is written to its own numbered directory, with a subdirectory per affected
bucket, and reads keep the latest row per key (merge-on-read). A metadata file, written last, commits the batch and
lists the directories that make up each bucket. A batch therefore reads and compacts only its own buckets, failed
writes are never visible, and retries are idempotent. Committed files are never modified or deleted; `superseded`
lists the unreferenced directories for a retention job to clean up.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgewatch.operators.ranking import first_per_group
from lodgewatch.sources import files

# Compact a bucket after this many change batches to keep reads fast.
COMPACT_EVERY = 32
MIN_BUCKETS = 8

_METADATA_FILE = "_buckets.json"

# For each bucket, the directories that hold its rows, oldest first.
Layout = list[list[str]]


class KeyedTable:
    """A Parquet table with one row per key. Key comparisons are null-safe.

    Rows are bucketed by the key, or by the subset of key columns in `bucket_by`. The bucket count is set on each
    full write and defaults to one bucket per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.fieldNames()
        self._bucket_by = list(bucket_by or key)
        self._buckets = buckets or max(
            MIN_BUCKETS, spark.sparkContext.defaultParallelism
        )
        self._compact_every = compact_every

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._last_folder() is not None

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch ID `before`.

        If `keys` is given, return only the rows that match it on the bucket columns; other buckets are pruned.
        """
        layout = self._layout(before)
        if keys is None or not any(layout):
            return self._read(layout, range(len(layout)))
        matching_buckets = [
            bucket
            for (bucket,) in keys.select(self._bucket(layout)).distinct().collect()
        ]
        return self._read(
            layout, matching_buckets, keys.select(self._bucket_by).distinct()
        )

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `rows`, committed under `batch_id` (default: the next ID)."""
        batch_id = self._next_number() if batch_id is None else batch_id
        self._write(
            rows.select(self.columns), f"{batch_id:010d}-whole", [[]] * self._buckets
        )

    def merge(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        remove_if: Column | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key. Rows matching `remove_if` delete their key instead."""
        batch_id = self._next_number() if batch_id is None else batch_id
        is_deleted = F.lit(False) if remove_if is None else remove_if
        changes = rows.select(
            *self.columns,
            F.expr(f"{batch_id}L AS batch_number"),
            is_deleted.alias("removed"),
        )
        layout = self._write(
            changes, f"{batch_id:010d}-changes", self._layout(before=batch_id)
        )
        if buckets_to_compact := {
            bucket
            for bucket, folders in enumerate(layout)
            if len(folders) > self._compact_every
        }:
            base_layout = [
                [] if bucket in buckets_to_compact else folders
                for bucket, folders in enumerate(layout)
            ]
            self._write(
                self._read(layout, buckets_to_compact),
                f"{batch_id:010d}-whole",
                base_layout,
            )

    def newer(
        self, rows: DataFrame, version_columns: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key in `rows`, if the key is new or its version exceeds the existing one.

        The existing row is included as the `stored` struct. Versions are compared column by column, with null less
        than any value.
        """
        latest = first_per_group(
            rows, self.key, [F.desc(name) for name in version_columns]
        )
        existing = self.read(before, keys=rows).select(F.struct("*").alias("stored"))
        join_condition = " AND ".join(f"{name} <=> stored.{name}" for name in self.key)
        is_newer = F.struct(*version_columns) > F.struct(
            *(f"stored.{name}" for name in version_columns)
        )
        return latest.join(existing, F.expr(join_condition), "left").filter(
            F.isnull("stored") | is_newer
        )

    def superseded(self) -> list[str]:
        """Return the paths of batch directories that are no longer referenced by any bucket."""
        referenced = set().union(*self._layout())
        latest = self._last_folder() or ""
        return [
            files.join(self.path, name)
            for name in self._folders()
            if name < latest and name not in referenced
        ]

    def _bucket(self, layout: Layout) -> Column:
        bucket_columns = (
            F.col(name).cast(self._fields[name].dataType) for name in self._bucket_by
        )
        return F.pmod(F.xxhash64(*bucket_columns), F.lit(len(layout)))

    def _read(
        self, layout: Layout, buckets: Collection[int], keys: DataFrame | None = None
    ) -> DataFrame:
        def read_batches(kind: str) -> DataFrame:
            parts = [
                (name, f"bucket={bucket}")
                for bucket in buckets
                for name in layout[bucket]
                if name.endswith(kind)
            ]
            reader = self.spark.read.schema(
                f"{self._schema}, batch_number bigint, removed boolean"
            )
            rows = reader.parquet(*(files.join(self.path, *part) for part in parts))
            return (
                rows
                if keys is None
                else _null_safe_join(rows, keys, self._bucket_by, "semi")
            )

        rows = read_batches("whole")
        if change_dirs := {
            name
            for bucket in buckets
            for name in layout[bucket]
            if name.endswith("changes")
        }:
            changes = read_batches("changes")
            latest = (
                first_per_group(changes, self.key, [F.desc("batch_number")])
                if len(change_dirs) > 1
                else changes
            )
            rows = _null_safe_join(rows, changes, self.key, "anti").unionByName(
                latest.filter("NOT removed")
            )
        return rows.select(self.columns)

    def _write(self, rows: DataFrame, name: str, base_layout: Layout) -> Layout:
        folder = files.join(self.path, name)
        bucketed = rows.withColumn("bucket", self._bucket(base_layout)).hint(
            "rebalance", "bucket"
        )
        bucketed.write.option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", partitionBy="bucket"
        )
        written = set(files.list_names(self.spark, folder))
        layout = [
            [*dirs, name] if f"bucket={bucket}" in written else dirs
            for bucket, dirs in enumerate(base_layout)
        ]
        files.write_metadata(self.spark, folder, _METADATA_FILE, {"folders": layout})
        return layout

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name[:10].isdigit()
        ]

    def _last_folder(self, before: int | None = None) -> str | None:
        candidates = (
            name
            for name in reversed(self._folders())
            if before is None or int(name[:10]) < before
        )
        return next(
            (
                name
                for name in candidates
                if files.exists(self.spark, files.join(self.path, name, _METADATA_FILE))
            ),
            None,
        )

    def _layout(self, before: int | None = None) -> Layout:
        if latest_dir := self._last_folder(before):
            return files.read_metadata(
                self.spark, files.join(self.path, latest_dir), _METADATA_FILE
            )["folders"]
        return [[]] * self._buckets

    def _next_number(self) -> int:
        return max((int(name[:10]) + 1 for name in self._folders()), default=0)


def _null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"{name} AS other_{name}" for name in on))
    return rows.join(
        other_keys, F.expr(" AND ".join(f"{name} <=> other_{name}" for name in on)), how
    )
