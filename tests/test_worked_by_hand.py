"""Job output for the `worked.py` dataset matches results calculated by hand from the job descriptions."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from lodgewatch.plans.crime.clusters import find_density_clusters
from lodgewatch.plans.geocoding.audit import audit_register
from lodgewatch.plans.gold.star import ReferentialIntegrityError, StarSchema
from lodgewatch.plans.typed.transforms import build_typed_crimes
from tests.comparison import assert_same_rows, runs
from tests.tables import DEFAULT_LOCATION, make_address, make_crime, make_df, north_of
from tests.worked import ALDER, APRIL, BIRCH, CEDAR, JUNE, MAY

A, B, C = "90001", "90002", "90003"
ROOM, HOUSE = "Private room", "Entire home/apt"
NOON = datetime(2021, 3, 1, 12)
EVENING = datetime(2021, 3, 1, 18)
LAST_IN_A = datetime(2021, 3, 3, 6)
FIRST_IN_B = datetime(2023, 6, 5)
LAST_IN_B = datetime(2023, 7, 3, 16)
LISTING_1_COMMENTS = ["Safe and quiet, quiet!", "Safe, but a theft", "None"]
MARCH_1 = date(2024, 3, 1)


def count_by_hour(*hours: int) -> list[int]:
    return [hours.count(hour) for hour in range(24)]


EXPECTED = {
    "listing_area_profile": [
        (
            "1",
            "Loft",
            *ALDER,
            ROOM,
            "100",
            "Alder, CA 90001",
            A,
            LISTING_1_COMMENTS,
            6,
            LAST_IN_A,
            0.0,
        ),
        (
            "2",
            "Loft",
            *ALDER,
            ROOM,
            "50",
            "Alder, CA 90001",
            A,
            None,
            6,
            LAST_IN_A,
            0.0,
        ),
        (
            "3",
            "Loft",
            *BIRCH,
            ROOM,
            "200",
            "Birch, CA 90002",
            B,
            ["ok"],
            4,
            LAST_IN_B,
            9.0,
        ),
        (
            "4",
            "Loft",
            *CEDAR,
            HOUSE,
            "100",
            "Cedar, CA 90003",
            C,
            ["Quiet and green"],
            0,
            None,
            None,
        ),
    ],
    "silver_rejects": [
        ("listings", "x", "bad_latitude"),
        ("crimes", "10", "no_zip"),
        ("crimes", "11", "no_address"),
        ("crimes", "12", "no_victim_sex"),
        ("comments", "the rest of a line", "bad_listing_id"),
    ],
    "silver_to_gold": [
        (1, 1, 20210301, A, 2, 3, 0.0, "100", date(2021, 3, 1), 3),
        (1, 2, 20210301, A, 2, 3, 0.0, "200", date(2021, 3, 1), 1),
        (1, 1, 20210303, A, 2, 3, 0.0, "100", date(2021, 3, 3), 1),
        (2, 1, 20230605, B, 1, 1, 9.0, "100", date(2023, 6, 5), 1),
        (2, 1, 20230703, B, 1, 1, 9.0, "100", date(2023, 7, 3), 3),
        (3, 0, 0, C, 1, 1, None, None, None, 0),
    ],
    "review_count_reconciliation": [
        (1, 2, 2, 1, "match"),
        (2, 1, 0, 0, "comments_missing"),
        (3, 0, 1, 0, "comments_extra"),
        (4, None, 1, 0, "unstated"),
        (9, None, 2, 0, "orphan"),
    ],
    "duplicate_crime_reports": [("1", "1", 2, 0), ("3", "1", 2, 30)],
    "geocode_agreement": [(A, 2, 1, 1, 0, 0.5), ("90004", 1, 0, 0, 1, None)],
    "geocode_retry_budget": [
        (1, 3, 1, 0, 2, 9, 3, 1),
        (2, 1, 0, 1, 0, 0, 4, 1),
        (3, 1, 1, 0, 0, 5, 5, 2),
    ],
    "crimes_geocode_cached": [
        *(
            (crime_id, "cache", "New, CA 90001", A)
            for crime_id in ("1", "2", "3", "4", "5", "12")
        ),
        *((crime_id, "register", "Birch, CA 90002", B) for crime_id in "6789"),
        ("10", "register", "Nowhere", None),
        ("11", "none", None, None),
    ],
    "report_delay_by_area": [("01", 2021, 4, 1, 1, 10.0, 10 + 0.9 * 30, 40)],
    "listing_price_history": [
        ("1", 1, 100.0, ROOM, APRIL, JUNE),
        ("1", 2, 120.0, ROOM, JUNE, None),
        ("2", 1, 100.0, ROOM, APRIL, MAY),
        ("2", 2, 100.0, ROOM, JUNE, None),
        ("3", 1, 100.0, ROOM, APRIL, MAY),
        ("3", 2, 90.0, ROOM, MAY, None),
    ],
    "neighbourhood_listing_churn": [
        (MAY, "Alder", 0, 1, 2, 0, 1),
        (JUNE, "Alder", 1, 1, 1, 1, 0),
        (JUNE, "Cedar", 1, 0, 0, 0, 0),
    ],
    "zip_crime_summary": [
        (A, 6, 5, NOON, LAST_IN_A, 0.0, 42 / 5, 2),
        (B, 4, 4, FIRST_IN_B, LAST_IN_B, 9.0, 688 / 3, 1),
    ],
    "mtbc_by_crime_type": [
        (A, "100", 5, 1.0, 2.0, LAST_IN_A),
        (A, "200", 1, None, None, NOON),
        (B, "100", 4, 9.0, 28.0, LAST_IN_B),
    ],
    "zip_gap_distribution": [
        (
            A,
            5,
            0.5,
            5.5 + 0.6 * 30.5,
            5.5 + 0.96 * 30.5,
            36.0,
            EVENING,
            sqrt(1326.5 / 5 - 8.4**2) / 8.4,
        ),
        (
            B,
            3,
            8.0,
            8 + 0.8 * 664,
            8 + 0.98 * 664,
            672.0,
            FIRST_IN_B,
            664 * sqrt(2) / 688,
        ),
    ],
    "zip_monthly_trend": [
        (A, date(2021, 3, 1), 6, 6, None, None),
        (B, date(2023, 6, 1), 1, 1, None, None),
        (B, date(2023, 7, 1), 3, 4, None, None),
    ],
    "zip_top_crime_types": [
        (A, 1, "100", "Theft", 5, 5 / 6, 5 / 6 / 0.9),
        (A, 2, "200", None, 1, 1 / 6, 1 / 6 / 0.1),
        (B, 1, "100", "Theft", 4, 1.0, 1 / 0.9),
    ],
    "zip_hour_weekday_profile": [
        (A, 1, 4, count_by_hour(12, 12, 12, 18), 12, 0.0),
        (A, 3, 2, count_by_hour(6, 6), 6, 0.0),
        (B, 1, 4, count_by_hour(0, 0, 8, 16), 0, 0.5),
    ],
    "victim_profile_cube": [
        (zip_code, sex, *age_group_stats)
        for sex in ("F", "all")
        for zip_code, *age_group_stats in [
            (A, "18-34", 5, 30.0),
            (A, "65+", 1, 70.0),
            (A, "all", 6, 220 / 6),
            (B, "18-34", 4, 30.0),
            (B, "all", 4, 30.0),
            ("all", "18-34", 9, 30.0),
            ("all", "65+", 1, 70.0),
            ("all", "all", 10, 34.0),
        ]
    ],
    "crime_bursts": [(A, NOON, EVENING, 4, 2)],
    "zip_crime_spikes": [(B, date(2023, 7, 3), 3, 1 / 28, sqrt(27) / 28)],
    "near_repeat_crimes": [
        *((crime_id, 0, 0, None) for crime_id in "1267"),
        ("3", 1, 1, 30),
        ("4", 2, 2, 330),
        ("5", 3, 3, 36 * 60),
        ("8", 1, 1, 480),
        ("9", 2, 2, 480),
    ],
    # Three cells with 6, 4 and 1 reports: the mean is 11/3 and the standard deviation is sqrt(38)/3.
    "crime_hotspot_grid": [
        (6810, -23651, 6, 10, 8 / sqrt(38)),
        (6811, -23651, 4, 10, 8 / sqrt(38)),
        (6860, -23651, 1, 1, -8 / sqrt(38)),
    ],
    "zip_rental_market": [
        (A, 2, 2, 0, 75.0, 6, 0.0, 3.0),
        (B, 1, 1, 0, 200.0, 4, 9.0, 4.0),
        (C, 1, 1, 1, 100.0, 0, None, 0.0),
    ],
    "price_crime_correlation": [
        (ROOM, 3, 1.5 * log(2) / log(10), sqrt(3) / 2, sqrt(3) / 2)
    ],
    "crimes_before_review": [
        (1, 1, A, "4", EVENING, 4),
        (2, 1, A, "5", LAST_IN_A, 0),
        (3, 1, A, "5", LAST_IN_A, 0),
        (4, 3, B, "9", LAST_IN_B, 0),
        (5, 4, C, None, None, 0),
    ],
    "safe_cheap_frontier": [
        (2, "Alder", ROOM, 50.0, 6),
        (3, "Alder", ROOM, 200.0, 4),
        (4, "Cedar", HOUSE, 100.0, 0),
    ],
    "comment_safety_mentions": [
        (A, 2, 1, 1, 0.5, 6, 0.0),
        (B, 1, 0, 0, 0.0, 4, 9.0),
        (C, 1, 0, 0, 0.0, 0, None),
    ],
    "neighbourhood_distinctive_words": [
        ("Alder", 1, "safe", 2, 2 * log(2)),
        ("Alder", 2, "but", 1, log(2)),
        ("Alder", 3, "theft", 1, log(2)),
        ("Cedar", 1, "green", 1, log(2)),
    ],
    "review_cadence": [
        (1, 3, date(2021, 3, 2), date(2024, 3, 31), (1095 + 30) / 2, 1095, 0, False),
        (3, 1, MARCH_1, MARCH_1, None, None, 30, False),
        (4, 1, MARCH_1, MARCH_1, None, None, 30, False),
        (9, 2, MARCH_1, date(2024, 3, 5), 4.0, 4, 26, True),
    ],
    "approx_frequent_locations": [("01", "1 MAIN ST", 4), ("02", "OAK RD", 3)],
    "host_licence_networks": [(1, 1, 2, 3), (2, 1, 2, 3), (3, 3, 1, 1)],
    "frequent_method_sets": [
        ("01", 1, 6, 1.0),
        ("02", 1, 5, 5 / 6),
        ("01 02", 2, 5, 5 / 6),
    ],
    # The 95% confidence bounds are the rate ratios r that satisfy (3 - r)^2 = 1.96^2 * 4r.
    "zip_crime_rate_change": [
        (
            B,
            1,
            3,
            365.0,
            365 / 3,
            3.0,
            10.6832 - sqrt(10.6832**2 - 9),
            10.6832 + sqrt(10.6832**2 - 9),
            "unclear",
        )
    ],
    "listing_occupancy": [
        (1, "Alder", ROOM, 1, 200.0, 200, 200 / 365, 20_000.0),
        (2, "Alder", ROOM, 0, 0.0, 0, 0.0, 0.0),
        (3, "Alder", ROOM, 1, 6.0, 6, 6 / 365, 1200.0),
        (4, "Cedar", HOUSE, 1, 400.0, 255, 255 / 365, 25_500.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
@pytest.mark.parametrize("data", ["worked"])
def test_job_returns_expected_rows(job, result):
    assert_same_rows(result.rows, EXPECTED[job])


@runs("bronze_column_profile", "worked")
def test_column_profile(result):
    assert {
        ("listings", "latitude", 5, 0, 1, 4, 4, 6),
        ("listings", "license", 5, 1, 0, 0, 3, 6),
        ("listings", "host_name", 5, 5, 0, 0, 0, None),
        ("crimes", "vict_sex", 13, 0, 1, 0, 2, 4),
        ("crimes", "dr_no", 13, 0, 0, 13, 12, 2),
        ("comments", "listing_id", 8, 0, 0, 7, 5, 18),
    } <= set(map(tuple, result.rows))


def test_density_clusters_along_a_street(spark):
    offsets_m = [0, 100, 100, 200, 300, 1000, 2000, 2000, 2000, 2000]
    reports = [
        make_crime(crime_id, at=north_of(DEFAULT_LOCATION, offset_m))
        for crime_id, offset_m in enumerate(offsets_m)
    ]
    clusters_df = find_density_clusters(
        build_typed_crimes(make_df(spark, "crimes", reports)),
        radius_m=150,
        min_crimes=4,
    )
    assert clusters_df.orderBy("latitude").select(
        "crimes", "role", "cluster_id"
    ).collect() == [
        (1, "border", "1"),
        (2, "core", "1"),
        (1, "core", "1"),
        (1, "border", "1"),
        (1, "noise", None),
        (4, "core", "6"),
    ]


def test_register_audit_classifies_addresses(spark):
    addresses = [
        make_address(1, DEFAULT_LOCATION, "CA 00001"),
        make_address(2, DEFAULT_LOCATION, "CA 00001"),
        make_address(3, north_of(DEFAULT_LOCATION, 10), "CA 90002"),
        make_address(4, north_of(DEFAULT_LOCATION, 20), None),
        make_address(5, north_of(DEFAULT_LOCATION, 255), "No zip"),
        make_address(6, DEFAULT_LOCATION, "CA 90002", kind=None),
        make_address(7, (float("nan"), float("inf"))),
    ]
    audit_rows = (
        audit_register(make_df(spark, "address_points", addresses))
        .orderBy("address_id")
        .collect()
    )
    assert [(row.local_zip, row.verdict) for row in audit_rows] == [
        (None, "ok"),
        (None, "shadowed"),
        ("00001", "stray_zip"),
        ("00001", "no_address"),
        (None, "no_zip"),
        (None, "other_type"),
        (None, "no_place"),
    ]
    assert (audit_rows[-1].latitude, audit_rows[-1].longitude) == (None, float("inf"))


@pytest.mark.parametrize("days", [[], [(5,), (5,)]])
def test_missing_or_duplicate_day_key_fails_integrity_check(spark, days):
    facts_df = make_df(spark, "zip_key int, offence_key int, day_key int", [(1, 0, 5)])
    star_schema = StarSchema(
        facts_df,
        facts_df.select("zip_key"),
        facts_df.select("offence_key"),
        make_df(spark, "day_key int", days),
    )
    with pytest.raises(
        ReferentialIntegrityError, match=f"day_key 5 has {len(days)} rows"
    ):
        star_schema.check()
