"""Generators for small tables full of edge cases. All data is synthetic, including the corrupted text and files.

Locations include clusters on the antimeridian, at the North Pole and at (0, 0). Keys are skewed: one block has a third
of the crimes, one listing a third of the comments, and one licence a third of the listings.
"""

import codecs
import gzip
from collections.abc import Sequence
from datetime import date, timedelta
from random import Random
from typing import Any

from lodgewatch.schemas import FEED_COLUMNS
from tests.tables import (
    DEFAULT_LOCATION,
    Record,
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

# Latitude, longitude, and the cluster's half-width in degrees of longitude.
LOCATION_CLUSTERS = [
    (*DEFAULT_LOCATION, 0.006),
    (*DEFAULT_LOCATION, 0.02),
    (-16.8, 180.0, 0.005),
    (89.996, 0.0, 180.0),
    (0.0, 0.0, 0.005),
]

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "None",
    "inf",
    "-INF",
    "1e3",
    "1,5",
    "1.0d",
    "0x1p3",
    "−3",
    "0",
    "$95.00",
]
EDGE_CASE_INTEGERS = [
    None,
    "",
    "word",
    "12.5",
    "7.0",
    " 7",
    "07",
    "+7",
    "-7",
    "7\t",
    "٧",
    str(2**63 - 1),
    str(2**63),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-29",
    "2023-2-3",
    "03/04/2023",
    "0000-01-01",
    " 2023-05-01",
    "1969-12-31",
    "2024-03-10",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "5",
    "430",
    "0230",
    "2400",
    "1260",
    "12:30",
    "430.0",
    " 430",
    "12300",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "None",
    " padded ",
    "two\nlines",
    "lone\rreturn",
    "both\r\nends",
    'a "quote", a comma',
    "slash\\",
    '\\"',
    "#hash",
    "🙂 ＡＢＣ",
    "cafe\u0301 CAFÉ",
    '"',
]
EDGE_CASE_ADDRESSES = [
    None,
    "Hill Rd",
    "ca 90001",
    "CA  90001",
    "CA\t00501",
    "FINCA 12345, CA 90016",
    "CA 900161",
    "NV 89001",
]
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "<html>Bad gateway</html>",
    '{"status": "OK", "results": [{"formatted',
    "[]",
    "{}",
    '{"status": "OK"} x',
    '{"status": "OK", "results": {}}',
    '{"results": [{}, {"formatted_address": "CA 90009"}], "status": "OK"}',
    make_response_body(status="ZERO_RESULTS"),
    make_response_body("Café St, CA 90002", status="OVER_QUERY_LIMIT"),
    '{"status": "OK"}]',
    '{"status": "OK"}, {}',
]
MO_CODES = ["0344", "344", "1822", "0913", "x"]
WORDS = "Safe unsafe safely THEFT, secure! clean noisy not view kitchen the l'été чисто 很干净".split()


class _RandomDataGenerator(Random):
    def mostly(self, default: Any, edge_cases: Sequence = (None,)) -> Any:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def place(self) -> tuple[float, float]:
        latitude, longitude, span = self.choice(LOCATION_CLUSTERS)
        wrapped_longitude = (longitude + self.uniform(-span, span) + 180) % 360 - 180
        return round(latitude + self.uniform(-0.004, 0.004), 4), round(
            wrapped_longitude, 4
        )

    def day(self, last: date, lookback_days: int) -> str | None:
        return self.mostly(
            f"{last - timedelta(self.randrange(lookback_days))}T00:00:00.000",
            EDGE_CASE_DATES,
        )

    def crowded(self, values: Sequence) -> Any:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))


def _generate_crime(
    rng: _RandomDataGenerator,
    crime_id: int,
    location: tuple[float, float],
    lookback_days: int,
) -> Record:
    return make_crime(
        crime_id,
        rng.day(date(2024, 7, 1), lookback_days),
        rng.mostly(
            f"{rng.choice([0, 6, 11, 12, 18, 23]):02d}{rng.choice(['00', '30', '31'])}",
            EDGE_CASE_TIMES,
        ),
        location,
        lat=rng.mostly(
            str(location[0]), [*EDGE_CASE_NUMBERS, *[f" {location[0]}0"] * 10]
        ),
        date_rptd=rng.day(date(2024, 7, 1), 100),
        area=rng.mostly(
            rng.crowded(["01", "1", "02"]), [None, "", "unknown", "a/b =%", "Ü"]
        ),
        part_1_2=rng.choice(["1", "1", "2", None, " 1"]),
        crm_cd=rng.mostly(
            rng.crowded(["100", "0100", "210", "330", "440", "550", "660"])
        ),
        crm_cd_desc=rng.choice(["THEFT", "Theft", *EDGE_CASE_TEXTS]),
        mocodes=rng.mostly(
            rng.choice(" \t").join(rng.choices(MO_CODES, k=4)), [None, " "]
        ),
        vict_age=rng.mostly(
            rng.choice(["0", "1", "17", "18", "34", "35", "64", "65", "120", "121"]),
            EDGE_CASE_INTEGERS,
        ),
        vict_sex=rng.mostly(rng.choice("FMX"), [None, "None", "none", "nan", " f", ""]),
        status=rng.mostly(rng.choice(["OP", "AR", "CL"])),
        location=rng.mostly(
            rng.choice(["100  MAIN  ST", " 100 main st\t", "straße"]),
            [None, "  ", f"{crime_id} ELM"],
        ),
    )


def _generate_listing(
    rng: _RandomDataGenerator, listing_id: int, location: tuple[float, float]
) -> Record:
    return make_listing(
        listing_id,
        location,
        longitude=rng.mostly(str(location[1]), EDGE_CASE_NUMBERS),
        name=rng.mostly("Bright 2BR loft", EDGE_CASE_TEXTS),
        host_id=rng.mostly(str(rng.randrange(120)), EDGE_CASE_INTEGERS),
        neighbourhood=rng.mostly(
            ["Alder", "alder", "Birch", "Ålesund"][listing_id % 4]
        ),
        room_type=rng.mostly(
            ["Entire home/apt", "Private room"][listing_id % 2], [None, "Tent"]
        ),
        price=rng.mostly(
            rng.choice(["{}", "{}.0", " {}e0", "1{}"]).format(50 + listing_id % 7 * 10),
            EDGE_CASE_NUMBERS,
        ),
        minimum_nights=rng.mostly("2", EDGE_CASE_INTEGERS),
        number_of_reviews=rng.mostly(str(rng.randrange(4)), EDGE_CASE_INTEGERS),
        license=rng.crowded(
            [
                "L-0",
                None,
                "Exempt",
                f"L-{rng.randrange(30)}",
                f" l-{rng.randrange(30)}\t",
            ]
        ),
    )


def _generate_comment(rng: _RandomDataGenerator) -> Record:
    rare_word = "".join(rng.choices("abcé", k=rng.randrange(2, 5)))
    return comment(
        None,
        rng.mostly(str(rng.crowded(range(7, 220))), EDGE_CASE_INTEGERS),
        rng.mostly(" ".join([*rng.choices(WORDS, k=3), rare_word]), EDGE_CASE_TEXTS),
        rng.day(date(2024, 6, 1), 500),
        id=rng.mostly(str(rng.randrange(1500)), EDGE_CASE_INTEGERS),
        reviewer_id=rng.mostly(str(rng.crowded(range(80))), EDGE_CASE_INTEGERS),
        reviewer_name=rng.choice(EDGE_CASE_TEXTS),
    )


def _generate_feed_files(feeds: dict[str, list[Record]]) -> list[tuple]:
    files = [("weather", b"day,rain\n1,2\n")]
    for dataset, records in feeds.items():
        columns, plain_csv = FEED_COLUMNS[dataset], as_csv(
            dataset, records[:60], end="\r\n"
        )
        reordered_csv = as_csv(
            dataset, records[60:120], ["", *reversed(columns)], end="\r\n"
        )
        header = as_csv(dataset, [])
        valid_contents = [
            plain_csv,
            plain_csv,
            codecs.BOM_UTF8 + reordered_csv,
            header,
            b"\n" + header + b'\n7,"",x\r\n\r\n8',
        ]
        invalid_contents = [
            None,
            b"",
            b"\n",
            plain_csv + b"\xff",
            plain_csv[1:],
            plain_csv + b'1,"open',
            header + b"," * len(columns),
        ]
        files += [(dataset, content) for content in valid_contents + invalid_contents]
        gzipped_csv = gzip.compress(
            as_csv(dataset, records[120:180], end="\r\n"), mtime=0
        )
        files += [
            (dataset, content, "csv.gz")
            for content in (gzipped_csv, gzipped_csv[:-5], plain_csv)
        ]
        files.append((dataset, plain_csv, "csv", 503))
    return [make_feed_file(file_id, *file) for file_id, file in enumerate(files)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    locations = [DEFAULT_LOCATION, *(rng.place() for _ in range(220))]
    crimes = [
        make_crime(0),
        *(
            _generate_crime(rng, crime_id, rng.crowded(locations), 600)
            for crime_id in range(1, 1500)
        ),
    ]
    updates = [
        update(
            update_id,
            rng.randrange(3),
            _generate_crime(
                rng, rng.crowded(range(1400, 1560)), rng.choice(locations), 12
            ),
            withdrawn=not update_id % 6,
        )
        for update_id in range(250)
    ]
    listing_specs = [(listing_id, rng.choice(locations)) for listing_id in range(200)]
    listings = [
        _generate_listing(rng, *spec) for spec in listing_specs + listing_specs[:30]
    ]
    listings += [
        _generate_listing(rng, *spec) | {"id": edge_case_id}
        for spec, edge_case_id in zip(listing_specs, EDGE_CASE_INTEGERS)
    ]
    comments = [_generate_comment(rng) for _ in range(700)] + [{}]
    snapshots = [
        _generate_listing(rng, *spec) | {"scrape_date": date(2024, month, 1)}
        for month in (4, 5, 7)
        for spec in rng.sample(listing_specs, 150)
    ]
    address_locations = [
        DEFAULT_LOCATION,
        DEFAULT_LOCATION,
        (0.0, 0.0),
        (None, 1.0),
        (91.0, 0.0),
        (float("nan"), 1.0),
        *(rng.place() for _ in range(45)),
    ]
    addresses = [make_address(-1)] + [
        make_address(
            address_id,
            location,
            rng.mostly(
                f"{address_id} Elm St, CA 9000{address_id % 8}, USA",
                EDGE_CASE_ADDRESSES,
            ),
            rng.mostly("RANGE_INTERPOLATED", [None, "ROOFTOP", "range_interpolated"]),
        )
        for address_id, location in enumerate(
            address_locations + address_locations[-10:]
        )
    ]
    requested_locations = [*locations[:60], (0.0, 0.0), (95.0, 1.0)]
    responses = [
        make_geocode_response(
            response_id,
            rng.randrange(2),
            rng.crowded(
                [
                    make_response_body(f"CA 9000{response_id % 3}"),
                    *EDGE_CASE_RESPONSE_BODIES,
                ]
            ),
            rng.choice(requested_locations),
        )
        for response_id in range(200)
    ]
    return {
        "crimes": rng.with_copies(crimes),
        "crime_updates": rng.with_copies(updates),
        "listings": rng.with_copies(listings),
        "listing_snapshots": rng.with_copies(snapshots),
        "listing_comments": rng.with_copies(comments),
        "address_points": addresses,
        "geocode_replies": responses,
        "feed_files": _generate_feed_files(
            {"listings": listings, "crimes": crimes, "comments": comments}
        ),
        "service_replies": [
            (
                response_id,
                latitude,
                longitude,
                rng.mostly(200, [None, 403, 429, 502]),
                body,
            )
            for response_id, _, latitude, longitude, body in responses
        ],
    }


def generate_dense_tables(seed: int = 1) -> dict[str, list]:
    """Generate two clusters dense enough to make neighbour searches subdivide cells. Only the first has addresses."""
    rng = Random(seed)
    central_cluster = (*DEFAULT_LOCATION, 0.0008)
    north_cluster = (DEFAULT_LOCATION[0] + 0.0045, DEFAULT_LOCATION[1], 0.0008)
    outskirts = (*DEFAULT_LOCATION, 0.008)

    def sample_location(*clusters: tuple[float, float, float]) -> tuple[float, float]:
        latitude, longitude, span = rng.choice([*clusters, *clusters, outskirts])
        return round(latitude + rng.uniform(-span, span), 6), round(
            longitude + rng.uniform(-span, span), 6
        )

    def generate_report(crime_id: int) -> Record:
        time_of_day = f"{rng.randrange(24)}{rng.choice(['00', '30'])}"
        return make_crime(
            crime_id,
            f"2024-06-{rng.randrange(18, 30)}",
            time_of_day,
            sample_location(central_cluster, north_cluster),
        )

    host_ids = ["1", "1", "2", None]
    return {
        "crimes": [generate_report(crime_id) for crime_id in range(1700)],
        "crime_updates": [
            update(update_id, 0, generate_report(update_id)) for update_id in range(20)
        ],
        "listings": [
            make_listing(
                listing_id,
                sample_location(central_cluster),
                host_id=rng.choice(host_ids),
                price=str(rng.randrange(50, 300)),
            )
            for listing_id in range(1100)
        ],
        "address_points": [
            make_address(address_id, location, f"CA {90000 + address_id % 90}")
            for address_id in range(1100)
            if (location := sample_location(central_cluster))[0]
            < DEFAULT_LOCATION[0] + 0.001
        ],
    }
