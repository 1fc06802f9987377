"""Stored tables handle late, duplicate and partially written batches, and rewrite only the data that changed."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lodgewatch import jobs
from lodgewatch.operators.geocoding import StreetRegisterGeocoder
from lodgewatch.plans.geocoding.cache import open_cache, update_cache
from lodgewatch.plans.updates.crimes import (
    CrimeStore,
    open_monthly_crimes,
    update_month_partitions,
)
from lodgewatch.plans.updates.listings import ListingStore
from lodgewatch.plans.updates.silver import IncrementalSilverCrimes
from lodgewatch.sources.append_table import AppendTable
from lodgewatch.sources.keyed_table import KeyedTable
from lodgewatch.sources.partitioned_table import PartitionedTable
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    runs,
    read_table_records,
)
from tests.tables import (
    DEFAULT_LOCATION,
    make_address,
    make_crime,
    make_df,
    make_listing,
    north_of,
    make_geocode_response,
    make_response_body,
    update,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value int"


def list_data_files(directory: Path) -> set[Path]:
    files = set(directory.rglob("*.parquet"))
    assert files
    return files


@contextmanager
def temporarily_corrupt_files(paths: set[Path]) -> Iterator[None]:
    """Corrupt the files so that any read fails, then check they were not overwritten and restore them."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path in paths:
        path.write_bytes(b"spoilt")
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"spoilt"
        path.write_bytes(content)


@runs("silver_crimes_incremental", "awkward", "sample")
def test_incremental_silver_matches_full_rebuild(data_dir, result, tmp_path):
    merged_crimes = [
        row.asDict() for row in run_reference_query(data_dir, "crimes_upsert")
    ]
    rebuild_dir = write_tables(
        tmp_path,
        crimes=merged_crimes,
        address_points=read_table_records(data_dir, "address_points"),
    )
    assert_same_rows(result.rows, run_reference_query(rebuild_dir, "silver_crimes"))


def test_incremental_silver_preserves_unchanged_zip_partitions(spark, tmp_path):
    locations = {n: north_of(DEFAULT_LOCATION, 5000 * n) for n in (1, 2, 3)}
    addresses = [
        make_address(n, location, f"CA 9000{n}") for n, location in locations.items()
    ]
    silver = IncrementalSilverCrimes(
        spark,
        str(tmp_path),
        StreetRegisterGeocoder(make_df(spark, "address_points", addresses)),
    )
    silver.load(
        make_df(
            spark,
            "crimes",
            [make_crime(n, at=location) for n, location in locations.items()],
        )
    )
    unchanged_files = list_data_files(Path(silver.path, "zip=90003"))

    location_update = update(2, 2, make_crime(1, "2021-03-04", at=locations[2]))
    noop_update = update(3, 2, make_crime(3, at=locations[3]))
    silver.merge(make_df(spark, "crime_updates", [location_update, noop_update]))
    files_after_merge = list_data_files(Path(silver.path))
    silver.merge(
        make_df(
            spark,
            "crime_updates",
            [location_update, update(1, 1, make_crime(1), withdrawn=True)],
        )
    )

    result_df = silver.read().select(
        "id_crime", "zip_code", "diff_days", "mtbc_in_days"
    )
    expected = [
        ("1", "90002", 3.0, 3.0),
        ("2", "90002", None, 3.0),
        ("3", "90003", None, None),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert unchanged_files <= files_after_merge == list_data_files(Path(silver.path))
    assert all(field.metadata["comment"] for field in silver.read().schema)


def test_single_update_reads_and_rewrites_only_its_zip_partition(spark, tmp_path):
    locations = {n: north_of(DEFAULT_LOCATION, 5000 * n) for n in range(20)}
    addresses = [
        make_address(n, location, f"CA {n:05d}") for n, location in locations.items()
    ]
    reports = [make_crime(n, at=locations[n % 20]) for n in range(40)]
    data_dir = write_tables(tmp_path / "data", address_points=addresses, crimes=reports)
    jobs.silver_crimes_incremental(spark, data_dir, str(tmp_path))
    geocoder = StreetRegisterGeocoder(make_df(spark, "address_points", addresses))
    silver = IncrementalSilverCrimes(
        spark, str(tmp_path / "silver_crimes_current"), geocoder
    )

    other_partition_files = list_data_files(Path(silver.path)) - list_data_files(
        Path(silver.path, "zip=00007")
    )
    with temporarily_corrupt_files(other_partition_files):
        silver.merge(
            make_df(spark, "crime_updates", [update(1, 1, reports[7], withdrawn=True)])
        )
    assert len(other_partition_files) == 19 and other_partition_files < list_data_files(
        Path(silver.path)
    )
    assert silver.read().count() == 39


def test_file_listing_does_not_launch_one_task_per_partition(spark, tmp_path):
    input_df = make_df(spark, KEY_VALUE_SCHEMA, [(f"{n:05d}", n) for n in range(40)])
    table = PartitionedTable(
        spark.newSession(), str(tmp_path), input_df.schema, "part", F.col("key")
    )
    table.overwrite(input_df)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    partition_df = table.read(["00007"])
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert partition_df.collect() == [("00007", 7)]
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        <= sc.defaultParallelism
    )


def test_single_update_reads_and_writes_only_its_bucket(spark, tmp_path):
    store = CrimeStore(spark, str(tmp_path))
    store.load(make_df(spark, "crimes", [make_crime(n) for n in range(200)]))
    initial_files = list_data_files(tmp_path)
    other_bucket_files = {
        path
        for path in initial_files
        if "7" not in pq.read_table(path)["dr_no"].to_pylist()
    }
    with temporarily_corrupt_files(other_bucket_files):
        store.merge(
            make_df(
                spark, "crime_updates", [update(1, 1, make_crime(7), withdrawn=True)]
            )
        )
    assert (
        len(other_bucket_files),
        len(list_data_files(tmp_path) - initial_files),
        store.read().count(),
    ) == (7, 1, 199)


def test_compacts_only_buckets_that_reach_threshold(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(str(n), 0) for n in range(200)]))
    other_bucket_files = {
        path
        for path in list_data_files(tmp_path)
        if "7" not in pq.read_table(path)["key"].to_pylist()
    }
    with temporarily_corrupt_files(other_bucket_files):
        for value in (1, 2):
            table.merge(make_df(spark, KEY_VALUE_SCHEMA, [("7", value)]))
    assert len(table.read().inputFiles()) == 8
    assert_same_rows(
        table.read().collect(), [(str(n), 2 * (n == 7)) for n in range(200)]
    )


def test_stale_update_does_not_restore_withdrawn_report(spark, tmp_path):
    store = CrimeStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            "crimes",
            [make_crime(1), make_crime(1), make_crime(2), make_crime(3)],
        )
    )
    store.merge(
        make_df(
            spark,
            "crime_updates",
            [update(n, 5, make_crime(n), withdrawn=True) for n in (1, 2)],
        )
    )
    store.merge(
        make_df(
            spark,
            "crime_updates",
            [update(8, 4, make_crime(1)), update(9, 5, make_crime(2, status=None))],
        )
    )
    result_df = store.read().select("dr_no", "status", "update_id")
    assert_same_rows(result_df.collect(), [("2", None, 9), ("3", "OP", None)])


def test_rewrites_only_changed_month_partitions(spark, tmp_path):
    table = open_monthly_crimes(spark, str(tmp_path))
    reports = [make_crime(month, f"2021-0{month}-01") for month in (1, 2, 3)]
    table.overwrite(make_df(spark, "crimes", reports))
    march_files = list_data_files(tmp_path / "month=2021-03")

    updates = [update(1, 1, make_crime(1, "2021-02-09")), update(2, 1, reports[2])]
    change_summary_df = update_month_partitions(
        table, make_df(spark, "crime_updates", updates)
    )
    expected = [
        ("2021-01", 1, 0, 0, 1, 0),
        ("2021-02", 1, 2, 1, 0, 0),
        ("2021-03", 1, 1, 0, 0, 0),
    ]
    assert_same_rows(change_summary_df.collect(), expected)
    assert list_data_files(tmp_path / "month=2021-03") == march_files
    assert spark.read.parquet(str(tmp_path)).filter("month = '2021-01'").isEmpty()


def test_merges_out_of_order_and_duplicate_snapshots(spark, tmp_path):
    april, may, june = (date(2024, month, 1) for month in (4, 5, 6))
    snapshots = {
        april: [make_listing(1), make_listing(2)],
        may: [make_listing(2)],
        june: [make_listing(1, price=None)],
    }
    store = ListingStore(spark, str(tmp_path))
    for scrape_date in (june, april, may, april):
        store.merge(
            make_df(
                spark,
                "listing_snapshots",
                [row | {"scrape_date": scrape_date} for row in snapshots[scrape_date]],
            )
        )
    result_df = store.read().select(
        "id", "price", "first_seen", "last_seen", "scrapes", "active"
    )
    assert_same_rows(
        result_df.collect(),
        [("1", None, april, june, 2, True), ("2", "100", april, may, 2, False)],
    )


def test_cache_ignores_stale_and_malformed_responses(spark, tmp_path):
    cache = open_cache(spark, str(tmp_path))
    update_cache(
        cache,
        make_df(
            spark,
            "geocode_replies",
            [make_geocode_response(1, 5, make_response_body("CA 90005"))],
        ),
    )
    update_cache(
        cache,
        make_df(
            spark,
            "geocode_replies",
            [
                make_geocode_response(2, 4, make_response_body("CA 90004")),
                make_geocode_response(3, 6, "<html>"),
            ],
        ),
    )
    assert cache.read().select("request_id", "zip_code").collect() == [(1, "90005")]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=1, compact_every=2
    )
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), (None, 2)],
        [("b", 0)],
        [("c", 4)],
    ):
        table.merge(
            make_df(spark, KEY_VALUE_SCHEMA, rows), remove_if=F.col("value") == 0
        )
    assert_same_rows(table.read().collect(), [("a", 2), ("c", 4), (None, 2)])
    assert_same_rows(table.read(before=2).collect(), [("a", 2), ("b", 1), (None, 2)])
    assert len(table.superseded()) == 3


def test_keyed_table_ignores_partially_written_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    (tmp_path / "0000000001-changes").mkdir()
    (tmp_path / "0000000001-changes" / "part-0.parquet").write_bytes(b"cut off")
    assert table.read().collect() == [("a", 1)]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_number in (1, 2, 2):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_number)]), batch_number
        )
    assert_same_rows(table.read().collect(), [("a", 1), ("a", 2)])
