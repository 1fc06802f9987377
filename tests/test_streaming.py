"""Streaming jobs do not double-count when they fail after writing a batch but before committing the checkpoint."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from lodgewatch import jobs
from lodgewatch.operators.geocoding import CachingGeocoder, StreetRegisterGeocoder
from lodgewatch.plans.typed.transforms import build_typed_listings
from lodgewatch.session import run_concurrently
from lodgewatch.streaming.comments import CommentCollector
from lodgewatch.streaming.crimes import AreaWindowCounter, CrimeEnricher, ZipGapTracker
from lodgewatch.streaming.feeds import FeedLoader
from lodgewatch.streaming.job import STATE_SETTINGS, StreamJob
from lodgewatch.streaming.updates import CaseCounter, ListingAlerter
from tests.comparison import assert_same_rows, physical_plan
from tests.tables import (
    DEFAULT_LOCATION,
    make_address,
    as_csv,
    comment,
    make_crime,
    make_feed_file,
    make_df,
    make_listing,
    north_of,
    update,
)

# The second batch has a duplicate report and a late-arriving one that splits the gap between two crimes.
REPORTS = [make_crime(1, "2021-03-01"), make_crime(2, "2021-03-09")], [
    make_crime(1, "2021-03-01"),
    make_crime(3, "2021-03-04"),
]
STREAMING_JOBS = [name for name in jobs.__all__ if name.startswith("stream_")]
COORDINATE_SCHEMA = "latitude double, longitude double"


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session isolated from streaming queries started by other test modules."""
    return spark.newSession()


@pytest.fixture
def register(spark):
    return StreetRegisterGeocoder(make_df(spark, "address_points", [make_address()]))


@pytest.fixture
def crash_and_resume(spark, tmp_path):
    """Return a function that runs a job on two batches, fails it after the second and resumes with a new instance."""

    def run(
        job_class, job_args: list, table: str, first_batch: list, second_batch: list
    ):
        class FailingJob(job_class):
            def apply(self, batch_df, batch_number):
                super().apply(batch_df, batch_number)
                if batch_number == 2:
                    raise RuntimeError("power cut")

        job = FailingJob(spark, str(tmp_path), *job_args)
        job.backfill(make_df(spark, table, first_batch), "first", deliveries=1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.backfill(make_df(spark, table, second_batch), "second", deliveries=1)
        resumed_job = job_class(spark, str(tmp_path), *job_args)
        resumed_job.start().awaitTermination()
        return resumed_job.result()

    return run


def test_enriched_reports_are_appended_exactly_once(crash_and_resume, register, spark):
    result_df = crash_and_resume(CrimeEnricher, [register], "crimes", *REPORTS)
    assert sorted(row.id_crime for row in result_df.collect()) == ["1", "2", "3"]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_late_report_splits_gap_between_crimes(crash_and_resume, register):
    result_df = crash_and_resume(ZipGapTracker, [register], "crimes", *REPORTS)
    assert result_df.select("crimes", "gap_days", "mtbc_in_days").collect() == [
        (4, 8, 3.0)
    ]


def test_late_report_updates_stored_window_counts(crash_and_resume):
    counts = [
        row.crimes
        for row in crash_and_resume(AreaWindowCounter, [], "crimes", *REPORTS).collect()
    ]
    assert (sum(counts), max(counts), len(counts)) == (3 * 7, 2, 15)


def test_edit_can_move_comment_to_another_listing(crash_and_resume):
    first_batch = [comment(1, "7", "Fine"), comment(2, "8", None)]
    second_batch = [
        comment(1, "8", "Great", "2023-06-01"),
        comment(2, "7", "Stale", "2020-01-01"),
    ]
    result_df = crash_and_resume(
        CommentCollector, [], "listing_comments", first_batch, second_batch
    )
    assert result_df.select("listing_id", "all_comments", "reviews").collect() == [
        (8, ["None", "Great"], 2)
    ]


def test_new_and_late_comments_are_merged_in_order(crash_and_resume):
    first_batch = [comment(1, "7", "May"), comment(2, "8", "May")]
    second_batch = [
        comment(4, "7", "July", "2023-07-01"),
        comment(3, "7", "Also May"),
        comment(5, "8", "Undated", None),
    ]
    result_df = crash_and_resume(
        CommentCollector, [], "listing_comments", first_batch, second_batch
    ).drop("last_review")
    assert_same_rows(
        result_df.collect(),
        [(7, ["May", "Also May", "July"], 3), (8, ["Undated", "May"], 2)],
    )


def test_corrections_move_reports_between_groups(crash_and_resume, spark, tmp_path):
    CaseCounter(spark, str(tmp_path)).load(
        make_df(
            spark, "crimes", [make_crime(1), make_crime(2), make_crime(3, status=None)]
        )
    )
    first_batch = [update(1, 5, make_crime(1, status="AR"))]
    second_batch = [
        update(2, 4, make_crime(1, status="CL")),
        update(3, 6, make_crime(2), withdrawn=True),
    ]
    result_df = crash_and_resume(
        CaseCounter, [], "crime_updates", first_batch, second_batch
    )
    assert_same_rows(result_df.collect(), [("01", "AR", 1, 1), ("01", None, 1, 0)])


def test_listing_is_alerted_once_per_report(crash_and_resume, spark):
    listings_df = build_typed_listings(
        make_df(
            spark,
            "listings",
            [make_listing(7), make_listing(8, north_of(DEFAULT_LOCATION, 201))],
        )
    )
    first_batch = [update(1, 1, make_crime(1, "2024-06-30"))]
    second_batch = [
        update(2, 2, make_crime(1, "2024-06-29")),
        update(3, 2, make_crime(2, "2024-06-30")),
        update(4, 2, make_crime(3)),
    ]
    result_df = crash_and_resume(
        ListingAlerter, [listings_df], "crime_updates", first_batch, second_batch
    )
    assert_same_rows(result_df.collect(), [(7, "1", 1), (7, "2", 1)])


def test_feed_file_is_loaded_exactly_once(crash_and_resume):
    old_csv, new_csv = (
        as_csv("comments", [comment(comment_id, "7", "Fine")]) for comment_id in (1, 2)
    )
    second_batch = [
        make_feed_file(2, "comments", old_csv),
        make_feed_file(3, "comments", new_csv),
        make_feed_file(4, "comments", b""),
    ]
    result_df = crash_and_resume(
        FeedLoader,
        [],
        "feed_files",
        [make_feed_file(1, "comments", old_csv)],
        second_batch,
    )
    assert result_df.collect() == [("comments", 4, 1, 2, 1, 2)]


@pytest.fixture(scope="module")
def interrupted_backfills(spark, data_dirs, tmp_path_factory):
    """Return each streaming job's rows and files for a baseline run, a resume after a second-batch failure and a rerun."""
    root = tmp_path_factory.mktemp("backfills")
    original_on_batch = StreamJob._on_batch
    failed_dirs = set()

    def fail_second_batch_once(job, batch_df, batch_id):
        original_on_batch(job, batch_df, batch_id)
        if (
            batch_id == 1
            and job.folder.startswith(str(root / "stopped"))
            and job.folder not in failed_dirs
        ):
            failed_dirs.add(job.folder)
            raise RuntimeError("power cut")

    def run_job(job_name: str, scenario: str) -> tuple[list, set]:
        rows = getattr(jobs, job_name)(
            spark, data_dirs["worked"], str(root / scenario / job_name)
        ).collect()
        return rows, set((root / scenario / job_name).rglob("part-*"))

    def run_scenarios(job_name: str) -> list[tuple[list, set]]:
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job(job_name, "stopped")
        return [
            run_job(job_name, scenario) for scenario in ("calm", "stopped", "stopped")
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "_on_batch", fail_second_batch_once)
        return run_concurrently(spark, run_scenarios, STREAMING_JOBS)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_interrupted_backfill_resumes_idempotently(interrupted_backfills, name):
    (baseline_rows, _), (resumed_rows, resumed_files), (rerun_rows, rerun_files) = (
        interrupted_backfills[name]
    )
    assert baseline_rows
    assert_same_rows(resumed_rows, baseline_rows)
    assert_same_rows(rerun_rows, baseline_rows)
    assert rerun_files == resumed_files


def test_repeated_geocode_lookup_uses_cache(spark, register, tmp_path):
    locations_df = make_df(
        spark, COORDINATE_SCHEMA, [DEFAULT_LOCATION, north_of(DEFAULT_LOCATION, 5000)]
    )
    for geocoder in (register, None):
        geocoded_df = CachingGeocoder(spark, str(tmp_path), geocoder).lookup(
            locations_df, locations_df.columns
        )
        assert geocoded_df.collect() == [(*DEFAULT_LOCATION, make_address()[-1])]


def test_stored_register_lookup_prunes_partitions(spark):
    addresses_df = make_df(
        spark,
        "address_points",
        [make_address(n, north_of(DEFAULT_LOCATION, 3000 * n)) for n in range(50)],
    )
    geocoded_df = StreetRegisterGeocoder(addresses_df, stored=True).lookup(
        make_df(spark, COORDINATE_SCHEMA, [DEFAULT_LOCATION]), ["latitude", "longitude"]
    )
    assert [row.address_id for row in geocoded_df.collect()] == [0]
    assert re.search(r"PartitionFilters: \[[^]]*shelf", physical_plan(geocoded_df))
