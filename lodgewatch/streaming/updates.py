"""Streaming jobs that process new, corrected and withdrawn crime reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.operators.combine import union_all
from lodgewatch.operators.crowds import POINT_COLUMNS
from lodgewatch.operators.spatial import RangeIndex
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.typed.transforms import parse_crimes
from lodgewatch.plans.updates.crimes import REPORT_VERSION_COLUMNS, as_initial_versions
from lodgewatch.schemas import CRIME_UPDATE_SCHEMA
from lodgewatch.scratch import materialize
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.streaming.job import StreamJob

ALERT_RADIUS_M = 200.0
FRESH_DAYS = 7


class CaseCounter(StreamJob):
    """Counts reports per police area and status. A correction retracts the report from its previous group."""

    schema = CRIME_UPDATE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cases = KeyedTable(
            spark,
            self.path("cases"),
            "dr_no string, area string, status string, update_id bigint, received_at timestamp_ntz, withdrawn boolean",
            ["dr_no"],
        )
        self._counts = KeyedTable(
            spark,
            self.path("counts"),
            "area string, status string, reports bigint, updated bigint",
            ["area", "status"],
        )

    def load(self, crimes_df: DataFrame) -> None:
        """Load the initial snapshot that updates apply to as batch 0, unless it is already loaded."""
        if self._counts.exists():
            return
        self._cases.overwrite(
            as_initial_versions(crimes_df.select("dr_no", "area", "status").distinct()),
            0,
        )
        self._counts.overwrite(
            self._total(self._tally(self._cases.read(before=1), 1)), 0
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(self._cases.columns)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        upserts_df = materialize(
            self._cases.newer(batch_df, REPORT_VERSION_COLUMNS, before=batch_number),
            "winners",
        )
        self._cases.merge(upserts_df, batch_number)
        deltas_df = self._total(
            self._tally(upserts_df, 1), self._tally(upserts_df.select("stored.*"), -1)
        )
        counts_df = self._total(
            deltas_df, self._counts.read(before=batch_number, keys=deltas_df)
        )
        self._counts.merge(counts_df, batch_number, remove_if=F.col("reports") == 0)

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _tally(cases_df: DataFrame, weight: int) -> DataFrame:
        return cases_df.filter("NOT withdrawn").selectExpr(
            "area",
            "status",
            f"{weight} AS reports",
            f"if(update_id IS NULL, 0, {weight}) AS updated",
        )

    @staticmethod
    def _total(*count_dfs: DataFrame) -> DataFrame:
        grouped = union_all(count_dfs).groupBy("area", "status")
        return grouped.agg(
            F.sum("reports").alias("reports"), F.sum("updated").alias("updated")
        )


class ListingAlerter(StreamJob):
    """Emits one alert per typed listing for each recent, serious crime nearby. Alerts are never retracted."""

    schema = CRIME_UPDATE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame):
        super().__init__(spark, folder)
        locations_df = materialize(
            listings.filter("latitude IS NOT NULL").select(
                "listing_id", "host_id", *COORDINATE_COLUMNS
            ),
            "homes",
        )
        self._buildings = RangeIndex(
            materialize(
                locations_df.select(*COORDINATE_COLUMNS).distinct(), "buildings"
            ),
            ALERT_RADIUS_M,
        )
        self._homes = locations_df.toDF("listing_id", "host_id", *POINT_COLUMNS)
        self._alerts = KeyedTable(
            spark,
            self.path("alerts"),
            "listing_id bigint, id_crime string, host_id bigint",
            ["listing_id", "id_crime"],
            bucket_by=["id_crime"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_recent = f"occur_timestamp BETWEEN received_at - INTERVAL {FRESH_DAYS} DAYS AND received_at"
        reports_df = parse_crimes(
            stream_df.filter("NOT withdrawn"), keep=["received_at"]
        )
        return reports_df.filter(
            f"serious AND latitude IS NOT NULL AND {is_recent}"
        ).select("id_crime", *COORDINATE_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        nearby_df = (
            self._buildings.within(batch_df.distinct())
            .select("id_crime", *POINT_COLUMNS)
            .distinct()
        )
        existing_alerts_df = self._alerts.read(before=batch_number, keys=batch_df)
        self._alerts.merge(
            nearby_df.join(self._homes, list(POINT_COLUMNS)).join(
                existing_alerts_df, ["listing_id", "id_crime"], "anti"
            ),
            batch_number,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_case_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update case counts per police area and status as corrections and withdrawals arrive."""
    inputs = JobInputs(spark, data_dir)
    job = CaseCounter(spark, output_path(spark, output_dir, "case_counter"))
    job.load(inputs.crimes)
    return job.backfill(inputs.table("crime_updates"))


def stream_listing_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert every listing within 200 metres when a serious crime from the last seven days is reported."""
    inputs = JobInputs(spark, data_dir)
    job = ListingAlerter(
        spark, output_path(spark, output_dir, "listing_alerter"), inputs.typed_listings
    )
    return job.backfill(inputs.table("crime_updates"))
