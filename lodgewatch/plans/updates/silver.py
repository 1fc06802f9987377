"""Incrementally update silver crimes, rewriting only the affected zip code partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgewatch.operators.geocoding import Geocoder
from lodgewatch.operators.ranking import drop_duplicates_by_key
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.transforms import (
    EVENT_COLUMNS,
    add_crime_gaps,
    geocode_feeds,
    build_crime_events,
    select_silver_columns,
)
from lodgewatch.plans.updates.crimes import REPORT_VERSION_COLUMNS, as_initial_versions
from lodgewatch.scratch import materialize
from lodgewatch.sources import files
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.sources.partitioned_table import PartitionedTable

_LAYOUT_FILE = "_layout.json"
_REPORT_INDEX_SCHEMA = (
    "dr_no string, received_at timestamp_ntz, update_id bigint, zip_code string"
)


class IncrementalSilverCrimes:
    """Deduplicated silver crimes partitioned by zip code, with an index of each report's version and zip code."""

    def __init__(self, spark: SparkSession, base_dir: str, geocoder: Geocoder):
        self._spark, self._geocoder = spark, geocoder
        self.path = files.join(base_dir, "table")
        self._reports = KeyedTable(
            spark, files.join(base_dir, "reports"), _REPORT_INDEX_SCHEMA, ["dr_no"]
        )

    def load(self, crimes_df: DataFrame) -> None:
        """Rebuild the table and the report index from a full export."""
        silver_df = add_crime_gaps(
            drop_duplicates_by_key(self._locate(crimes_df), "id_crime")
        )
        self._table(silver_df.schema).overwrite(silver_df)
        files.write_metadata(
            self._spark,
            self.path,
            _LAYOUT_FILE,
            {"schema": silver_df.schema.jsonValue()},
        )
        self._reports.overwrite(
            as_initial_versions(silver_df.selectExpr("id_crime AS dr_no", "zip_code"))
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Merge a batch of updates. Batches may arrive out of order, but a failed batch must be retried first.

        Reads only the old and new zip code partitions of updated reports, and rewrites only those that change.
        """
        table = self._stored_table()
        latest_df = materialize(
            self._reports.newer(updates_df, REPORT_VERSION_COLUMNS), "winners"
        )
        incoming_df = materialize(
            self._locate(latest_df.filter("NOT withdrawn")), "incoming"
        )
        affected_zips = table.partitions_of(
            latest_df.select("stored.zip_code")
            .dropna()
            .union(incoming_df.select("zip_code"))
        )
        existing_df = table.read(affected_zips).join(
            latest_df.selectExpr("dr_no AS id_crime"), "id_crime", "semi"
        )
        deltas_df = incoming_df.withColumn("change", F.lit(1)).union(
            existing_df.select(*EVENT_COLUMNS, F.lit(-1))
        )
        changes_df = deltas_df.groupBy(*EVENT_COLUMNS).agg(
            F.sum("change").alias("change")
        )
        changes_df = materialize(changes_df.filter("change != 0"), "changes")

        if changed_zips := table.partitions_of(changes_df):
            unchanged_df = (
                table.read(changed_zips)
                .join(changes_df, "id_crime", "anti")
                .select(*EVENT_COLUMNS)
            )
            table.replace(
                changed_zips,
                add_crime_gaps(
                    unchanged_df.union(
                        changes_df.filter("change > 0").select(*EVENT_COLUMNS)
                    )
                ),
            )
        self._reports.merge(
            latest_df.join(
                incoming_df.selectExpr("id_crime AS dr_no", "zip_code"), "dr_no", "left"
            )
        )

    def read(self) -> DataFrame:
        """Read the current silver crimes table."""
        return self._stored_table().read()

    def _locate(self, crimes_df: DataFrame) -> DataFrame:
        projected_df = select_silver_columns(crimes_df, "crimes")
        return build_crime_events(
            projected_df, geocode_feeds(self._geocoder, projected_df)
        )

    def _stored_table(self) -> PartitionedTable:
        return self._table(
            StructType.fromJson(
                files.read_metadata(self._spark, self.path, _LAYOUT_FILE)["schema"]
            )
        )

    def _table(self, schema: StructType) -> PartitionedTable:
        return PartitionedTable(
            self._spark, self.path, schema, "zip", F.col("zip_code")
        )


def silver_crimes_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load silver crimes, then incrementally merge late-arriving, corrected and withdrawn reports."""
    inputs = JobInputs(spark, data_dir)
    silver = IncrementalSilverCrimes(
        spark, output_path(spark, output_dir, "silver_crimes_current"), inputs.register
    )
    silver.load(inputs.crimes)
    silver.merge(inputs.table("crime_updates"))
    return silver.read()
