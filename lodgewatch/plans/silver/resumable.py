"""A resumable silver refresh that can be interrupted at any point and completed later.

Each table is first staged in a directory that is not visible to readers, then published atomically by appending an
entry to a commit log. Readers resolve the latest entry, and retries use the same log to skip completed datasets.

    <root>/<dataset>/data/<run>-<attempt>/    table versions, staged or published
    <root>/<dataset>/published/<n>.json       one log entry per published version
    <root>/attempts/<run>/<n>.json            one log entry per attempt that had pending work
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import union_all
from lodgewatch.operators.geocoding import AddressLookup, Geocoder
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.transforms import (
    build_silver,
    geocode_feeds,
    select_silver_columns,
)
from lodgewatch.schemas import DATASETS
from lodgewatch.sources import files


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a silver table, including its bronze input row count."""

    dataset: str
    run: str
    attempt: int
    bronze_rows: int

    def path(self, root: str) -> str:
        """Return the data directory of this version."""
        return files.join(root, self.dataset, "data", f"{self.run}-{self.attempt}")


def _list_log_entries(spark: SparkSession, log_dir: str) -> list[str]:
    return [name for name in files.list_names(spark, log_dir) if name.endswith(".json")]


def _append_log_entry(spark: SparkSession, log_dir: str, entry: dict) -> int:
    """Append an entry to the log and return its 1-based sequence number."""
    number = (
        max(
            (
                int(name.removesuffix(".json"))
                for name in _list_log_entries(spark, log_dir)
            ),
            default=0,
        )
        + 1
    )
    files.write_metadata(spark, log_dir, f"{number:08d}.json", entry)
    return number


def get_published_version(
    spark: SparkSession, root: str, dataset: str
) -> TableVersion | None:
    """Return the latest published version of the dataset, or None if there is none."""
    log_dir = files.join(root, dataset, "published")
    entries = _list_log_entries(spark, log_dir)
    return (
        TableVersion(**files.read_metadata(spark, log_dir, entries[-1]))
        if entries
        else None
    )


def read_published(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read the latest published version of the dataset's silver table."""
    version = get_published_version(spark, root, dataset)
    if version is None:
        raise FileNotFoundError(f"No silver {dataset} has been published under {root}.")
    return spark.read.parquet(version.path(root))


class RefreshAttempt:
    """A single attempt at the refresh identified by `run`. Attempts share state only through storage."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run: str,
        bronze: Mapping[str, DataFrame],
        geocoder: Geocoder,
    ):
        self._spark = spark
        self._root = root
        self._run = run
        self._bronze, self._geocoder = bronze, geocoder
        self._trimmed = {
            dataset: select_silver_columns(df, dataset)
            for dataset, df in bronze.items()
        }

    @cached_property
    def _addresses(self) -> AddressLookup:
        return geocode_feeds(
            self._geocoder, self._trimmed["listings"], self._trimmed["crimes"]
        )

    @cached_property
    def number(self) -> int:
        """The attempt number, allocated in the attempt log on first access."""
        return _append_log_entry(
            self._spark,
            files.join(self._root, "attempts", self._run),
            {"pending": self.pending()},
        )

    def pending(self) -> list[str]:
        """Return the datasets that this run has not yet published, in processing order."""
        versions = {
            dataset: get_published_version(self._spark, self._root, dataset)
            for dataset in DATASETS
        }
        return [
            dataset
            for dataset, version in versions.items()
            if version is None or version.run != self._run
        ]

    def write(self, dataset: str) -> TableVersion:
        """Build and stage a table version without publishing it."""
        version = TableVersion(
            dataset, self._run, self.number, self._bronze[dataset].count()
        )
        build_silver(dataset, self._trimmed[dataset], self._addresses).write.parquet(
            version.path(self._root)
        )
        return version

    def publish(self, version: TableVersion) -> None:
        """Commit a staged version, making it visible to readers."""
        _append_log_entry(
            self._spark,
            files.join(self._root, version.dataset, "published"),
            asdict(version),
        )

    def finish(self) -> None:
        """Write and publish all pending datasets."""
        for dataset in self.pending():
            self.publish(self.write(dataset))


def build_publication_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the publishing attempt and the bronze and silver row counts for each dataset."""

    def summarize_dataset(dataset: str) -> DataFrame:
        silver_df = read_published(spark, root, dataset)
        version = get_published_version(spark, root, dataset)
        return silver_df.select(
            F.lit(dataset).alias("dataset"),
            F.lit(version.attempt).alias("published_by"),
            F.lit(version.bronze_rows).cast("bigint").alias("bronze_rows"),
            F.count("*").alias("silver_rows"),
        )

    return union_all(map(summarize_dataset, DATASETS))


def silver_refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure between staging and publishing crimes, then resume the refresh in a second attempt."""
    inputs = JobInputs(spark, data_dir)
    root = output_path(spark, output_dir, "silver_editions")
    run = f"drill-{len(files.list_names(spark, files.join(root, 'attempts'))) + 1}"

    interrupted_attempt = RefreshAttempt(
        spark, root, run, inputs.feeds, inputs.register
    )
    interrupted_attempt.publish(interrupted_attempt.write("listings"))
    interrupted_attempt.write("crimes")

    RefreshAttempt(spark, root, run, inputs.feeds, inputs.register).finish()
    return build_publication_report(spark, root)
