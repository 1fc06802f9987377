"""A synthetic dataset small enough to calculate every job's expected output by hand.

Alder (zip 90001) has five reports plus one duplicate. The gaps between consecutive rows are 0, 0.5, 5.5, 36 and 0 hours.
Birch (90002) has one report, followed by three more four weeks later. Cedar (90003) has one listing and no crimes.
"""

from datetime import date

from tests.tables import (
    make_address,
    as_csv,
    comment,
    make_crime,
    make_feed_file,
    make_listing,
    make_geocode_response,
    make_response_body,
    update,
)

ALDER, BIRCH, CEDAR, NO_ZIP, HILL = (
    (latitude, -118.251) for latitude in (34.051, 34.056, 34.201, 34.301, 34.401)
)
APRIL, MAY, JUNE = (date(2024, month, 1) for month in (4, 5, 6))


def make_worked_example_tables() -> dict[str, list]:
    theft_fields = {
        "crm_cd_desc": "Theft",
        "mocodes": "01 02",
        "location": " 1  main st",
    }
    duplicate_crime = make_crime(5, "2021-03-03", "0600", ALDER, **theft_fields)
    crimes = [
        make_crime(
            1, "2021-03-01", "1200", ALDER, date_rptd="2021-03-01", **theft_fields
        ),
        make_crime(
            2,
            "2021-03-01",
            "1200",
            ALDER,
            date_rptd="2021-03-11",
            crm_cd="200",
            mocodes="02 01 01",
        ),
        make_crime(
            3, "2021-03-01", "1230", ALDER, date_rptd="2021-04-10", **theft_fields
        ),
        make_crime(
            4,
            "2021-03-01",
            "1800",
            ALDER,
            date_rptd="2021-02-28",
            vict_age="70",
            **theft_fields,
        ),
        duplicate_crime,
        duplicate_crime,
        make_crime(6, "2023-06-05", "0000", BIRCH, area="02", mocodes="01 03"),
        *(
            make_crime(
                n, "2023-07-03", f"{8 * (n - 7)}00", BIRCH, area="02", location="Oak Rd"
            )
            for n in (7, 8, 9)
        ),
        make_crime(10, None, None, NO_ZIP),
        make_crime(11, None, None, (0, 0)),
        make_crime(12, None, None, ALDER, vict_sex="None"),
    ]
    listings = [
        make_listing(
            1, ALDER, number_of_reviews="2", license="a-1", minimum_nights="100"
        ),
        make_listing(
            2, ALDER, number_of_reviews="1", license=" A-1", host_id="2", price="50"
        ),
        make_listing(
            3, BIRCH, number_of_reviews="0", license="Exempt", host_id="3", price="200"
        ),
        make_listing(
            4,
            CEDAR,
            license="Exempt",
            neighbourhood="Cedar",
            room_type="Entire home/apt",
            minimum_nights="200",
        ),
        make_listing("x", ("n/a", 0), price=None),
    ]
    comments = [
        comment(1, "1", "Safe and quiet, quiet!", "2021-03-02"),
        comment(2, "1", "Safe, but a theft", "2024-03-01"),
        comment(3, "1", None, "2024-03-31"),
        comment(4, "3", "ok", "2024-03-01"),
        comment(5, "4", "Quiet and green", "2024-03-01"),
        comment(6, "9", "Fine", "2024-03-01"),
        comment(7, "9", "Fine", "2024-03-05"),
        comment(8, "the rest of a line", None),
    ]
    snapshots = {
        APRIL: [make_listing(1), make_listing(2), make_listing(3)],
        MAY: [make_listing(1, price="100.0"), make_listing(3, price="90")],
        JUNE: [
            make_listing(1, price="120"),
            make_listing(2),
            make_listing(3, price="90", neighbourhood="Cedar"),
        ],
    }
    address_by_location = {
        ALDER: "Alder, CA 90001",
        BIRCH: "Birch, CA 90002",
        CEDAR: "Cedar, CA 90003",
        NO_ZIP: "Nowhere",
    }
    return {
        "crimes": crimes,
        "listings": listings,
        "listing_comments": comments,
        "listing_snapshots": [
            row | {"scrape_date": scrape_date}
            for scrape_date, rows in snapshots.items()
            for row in rows
        ],
        "address_points": [
            make_address(address_id, *address_point)
            for address_id, address_point in enumerate(address_by_location.items())
        ],
        "geocode_replies": [
            make_geocode_response(1, 1, make_response_body("Old, CA 90009"), ALDER),
            make_geocode_response(2, 2, make_response_body("New, CA 90001"), ALDER),
            make_geocode_response(3, 1, make_response_body("Far, CA 90001"), CEDAR),
            make_geocode_response(4, 1, make_response_body("Top, CA 90004"), HILL),
            make_geocode_response(
                5, 1, make_response_body(status="ZERO_RESULTS"), BIRCH
            ),
        ],
        "service_replies": [
            (1, *ALDER, 200, make_response_body("Alder, CA 90001")),
            (2, *ALDER, 503, None),
            (5, *BIRCH, 200, make_response_body(status="ZERO_RESULTS")),
            (3, *BIRCH, 502, make_response_body("Birch, CA 90002")),
            (4, *BIRCH, 429, None),
            (6, *CEDAR, None, None),
            (7, *HILL, 200, make_response_body("Top, CA 90004")),
        ],
        "crime_updates": [
            update(n, n, make_crime(n % 4, "2024-06-30", at=ALDER, status=str(n % 3)))
            for n in range(7)
        ],
        "feed_files": [
            make_feed_file(n, "comments", as_csv("comments", comments[: n % 4]))
            for n in range(7)
        ],
    }
