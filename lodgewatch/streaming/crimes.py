"""Streaming jobs for crime reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.functions.temporal import assemble_timestamp
from lodgewatch.operators.cleaning import select_and_rename
from lodgewatch.operators.gaps import (
    compute_gap_statistics,
    aggregate_half_day_buckets,
    merge_time_buckets,
)
from lodgewatch.operators.geocoding import (
    Geocoder,
    CachingGeocoder,
    StreetRegisterGeocoder,
)
from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.silver.transforms import (
    SILVER_COLUMN_MAPPING,
    geocode_feeds,
    build_crime_events,
)
from lodgewatch.plans.typed.transforms import is_serious
from lodgewatch.schemas import string_schema
from lodgewatch.scratch import materialize
from lodgewatch.sources.append_table import AppendTable
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.streaming.copies import deduplicate_stream
from lodgewatch.streaming.job import StreamJob


class CrimeEnricher(StreamJob):
    """Appends deduplicated reports, cleaned and geocoded as in the silver layer. State holds every report ID seen."""

    schema = string_schema(SILVER_COLUMN_MAPPING["crimes"])

    def __init__(self, spark: SparkSession, folder: str, geocoder: Geocoder):
        super().__init__(spark, folder)
        self._geocoder = CachingGeocoder(spark, self.path("addresses"), geocoder)
        self._table = AppendTable(
            spark,
            self.path("crimes"),
            "id_crime string, crime_code string, crime_description string, vict_age string, vict_sex string, "
            "latitude string, longitude string, crime_address string, zip_code string, occur_timestamp timestamp_ntz",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            select_and_rename(stream, SILVER_COLUMN_MAPPING["crimes"]), "id_crime"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.append(
            build_crime_events(batch, geocode_feeds(self._geocoder, batch)), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()


class ZipGapTracker(StreamJob):
    """Maintains the exact mean time between crimes per ZIP code, even when reports arrive out of order.

    Instead of individual reports, it stores the count and first and last timestamps per ZIP code and half-day bucket.
    """

    schema = string_schema(SILVER_COLUMN_MAPPING["crimes"])

    def __init__(self, spark: SparkSession, folder: str, geocoder: Geocoder):
        super().__init__(spark, folder)
        self._geocoder = CachingGeocoder(spark, self.path("addresses"), geocoder)
        self._slots = KeyedTable(
            spark,
            self.path("half_days"),
            "zip_code string, slot bigint, events bigint, first_at timestamp_ntz, last_at timestamp_ntz",
            ["zip_code", "slot"],
            bucket_by=["zip_code"],
        )
        self._figures = KeyedTable(
            spark,
            self.path("figures"),
            "zip_code string, crimes bigint, last_crime_at timestamp_ntz, gap_days bigint, mtbc_in_days double",
            ["zip_code"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_and_rename(stream, SILVER_COLUMN_MAPPING["crimes"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["zip_code"]
        events = build_crime_events(batch, geocode_feeds(self._geocoder, batch))
        incoming_buckets = materialize(
            aggregate_half_day_buckets(events, group_keys, "occur_timestamp"), "slots"
        )
        existing_buckets = (
            self._slots.read(batch_id, keys=incoming_buckets)
            .alias("old")
            .join(
                incoming_buckets.alias("new"),
                F.expr("old.zip_code = new.zip_code AND old.slot <=> new.slot"),
                "semi",
            )
        )
        self._slots.merge(
            merge_time_buckets(
                existing_buckets.unionByName(incoming_buckets), group_keys
            ),
            batch_id,
        )

        gap_stats = compute_gap_statistics(
            self._slots.read(keys=incoming_buckets), group_keys
        ).selectExpr(
            "zip_code",
            "events AS crimes",
            "last_at AS last_crime_at",
            "total_gap_days AS gap_days",
            "mean_gap_days AS mtbc_in_days",
        )
        self._figures.merge(gap_stats, batch_id)

    def result(self) -> DataFrame:
        return self._figures.read()


class AreaWindowCounter(StreamJob):
    """Counts distinct reports per police area in seven-day sliding windows. Late reports update existing windows."""

    schema = string_schema(["dr_no", "area", "date_occ", "time_occ", "part_1_2"])
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = KeyedTable(
            spark,
            self.path("windows"),
            "area string, window_start timestamp_ntz, window_end timestamp_ntz, crimes bigint, serious bigint",
            ["area", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        reports = stream.select(
            "dr_no",
            "area",
            assemble_timestamp("date_occ", "time_occ").alias("occurred"),
            is_serious().alias("serious"),
        )
        return (
            deduplicate_stream(reports, "dr_no")
            .dropna()
            .groupBy("area", F.window("occurred", "7 days", "1 day"))
            .agg(F.count("*").alias("crimes"), F.count_if("serious").alias("serious"))
            .selectExpr(
                "area",
                "window.start AS window_start",
                "window.end AS window_end",
                "crimes",
                "serious",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._windows.merge(batch, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


def stream_crime_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and geocode crime reports as they arrive, and append them to a table."""
    inputs = JobInputs(spark, data_dir)
    geocoder = StreetRegisterGeocoder(inputs.table("address_points"), stored=True)
    job = CrimeEnricher(
        spark, output_path(spark, output_dir, "crime_enricher"), geocoder
    )
    return job.backfill(inputs.crimes)


def stream_zip_mtbc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mean time between crimes per ZIP code, handling late and out-of-order reports."""
    inputs = JobInputs(spark, data_dir)
    geocoder = StreetRegisterGeocoder(inputs.table("address_points"), stored=True)
    job = ZipGapTracker(
        spark, output_path(spark, output_dir, "zip_gap_tracker"), geocoder
    )
    return job.backfill(inputs.crimes)


def stream_area_sliding_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain crime counts per police area over seven-day windows that slide by one day."""
    job = AreaWindowCounter(
        spark, output_path(spark, output_dir, "area_window_counter")
    )
    return job.backfill(JobInputs(spark, data_dir).crimes)
