"""Helpers for building small test tables. All listings, reports, comments and addresses in the tests are synthetic."""

import csv
import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lodgewatch.schemas import (
    COMMENT_COLUMNS,
    CRIME_COLUMNS,
    FEED_COLUMNS,
    LISTING_COLUMNS,
)

Record = dict[str, Any]

DEFAULT_LOCATION = (34.05, -118.25)
DEFAULT_ADDRESS = "1 Main St, Alder, CA 90001, USA"
BASE_TIMESTAMP = datetime(2024, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _texts(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "crimes": _texts(CRIME_COLUMNS),
    "crime_updates": f"update_id bigint, received_at timestamp_ntz, withdrawn boolean, {_texts(CRIME_COLUMNS)}",
    "listings": _texts(LISTING_COLUMNS),
    "listing_snapshots": f"{_texts(LISTING_COLUMNS)}, scrape_date date",
    "listing_comments": _texts(COMMENT_COLUMNS),
    "address_points": (
        "address_id bigint, latitude double, longitude double, location_type string, formatted_address string"
    ),
    "geocode_replies": "request_id bigint, requested_at timestamp_ntz, latitude double, longitude double, body string",
    "service_replies": "reply_id bigint, latitude double, longitude double, status_code int, body string",
    "feed_files": (
        "file_id bigint, dataset string, url string, fetched_at timestamp_ntz, status_code int, content binary"
    ),
}


def _make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    columns = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in map(str.split, SCHEMAS.get(schema, schema).split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a table name in `SCHEMAS`."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def great_circle_distance_m(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance between two points in metres, rounded to the nearest millimetre."""
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))), 3)


def north_of(origin: Sequence[float], distance_m: float) -> tuple[float, float]:
    return origin[0] + math.degrees(distance_m / 6_371_000), origin[1]


def make_crime(
    dr_no: object,
    day: str | None = "2021-03-01",
    hhmm: str | None = "1200",
    at=DEFAULT_LOCATION,
    **overrides: Any,
) -> Record:
    defaults = {
        "area": "01",
        "part_1_2": "1",
        "crm_cd": "100",
        "vict_age": "30",
        "vict_sex": "F",
        "status": "OP",
    }
    fields = {
        "dr_no": str(dr_no),
        "date_occ": day,
        "time_occ": hhmm,
        "lat": str(at[0]),
        "lon": str(at[1]),
    }
    return defaults | fields | overrides


def update(
    update_id: int, hour_offset: int, report: Record, withdrawn: bool = False
) -> Record:
    return report | {
        "update_id": update_id,
        "received_at": BASE_TIMESTAMP + timedelta(hours=hour_offset),
        "withdrawn": withdrawn,
    }


def make_listing(listing_id: object, at=DEFAULT_LOCATION, **overrides: Any) -> Record:
    defaults = {
        "name": "Loft",
        "host_id": "1",
        "neighbourhood": "Alder",
        "room_type": "Private room",
        "price": "100",
    }
    return (
        defaults
        | {"id": str(listing_id), "latitude": str(at[0]), "longitude": str(at[1])}
        | overrides
    )


def comment(
    comment_id: object,
    listing_id: str | None,
    text: str | None,
    day: str | None = "2023-05-01",
    **overrides: Any,
) -> Record:
    return {
        "id": str(comment_id),
        "listing_id": listing_id,
        "comments": text,
        "date": day,
        "reviewer_id": "9",
    } | overrides


def make_address(
    address_id: int = 1,
    at=DEFAULT_LOCATION,
    address: str | None = DEFAULT_ADDRESS,
    kind="RANGE_INTERPOLATED",
) -> tuple:
    return address_id, *at, kind, address


def make_response_body(*addresses: str, status: str = "OK") -> str:
    return json.dumps(
        {
            "status": status,
            "results": [{"formatted_address": address} for address in addresses],
        }
    )


def make_geocode_response(
    request_id: int, hour_offset: int, body: str | None, at=DEFAULT_LOCATION
) -> tuple:
    return request_id, BASE_TIMESTAMP + timedelta(hours=hour_offset), *at, body


def as_csv(
    dataset: str,
    records: Iterable[Record],
    columns: Sequence[str] | None = None,
    end: str = "\n",
) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        columns or FEED_COLUMNS[dataset],
        extrasaction="ignore",
        lineterminator=end,
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def make_feed_file(
    file_id: int,
    dataset: str,
    content: bytes | None,
    suffix: str = "csv",
    status: int = 200,
) -> tuple:
    return (
        file_id,
        dataset,
        f"https://feeds.example/{dataset}-{file_id}.{suffix}",
        BASE_TIMESTAMP,
        status,
        content,
    )
