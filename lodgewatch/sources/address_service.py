"""Rate-limited client for calling the paid reverse geocoding service from executors."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgewatch.operators.geocoding import LOCATION_TYPE
from lodgewatch.sources.downloads import http_get

RESPONSE_SCHEMA = "request_id bigint, requested_at timestamp_ntz, latitude double, longitude double, status_code int, body string"

# Statuses indicating an exhausted quota or a rejected API key, after which further requests would also fail.
REFUSED_API_STATUSES = ("OVER_QUERY_LIMIT", "OVER_DAILY_LIMIT", "REQUEST_DENIED")
REFUSED_HTTP_STATUSES = (401, 403, 429)

# Takes a request row with at least `latitude` and `longitude`; returns the HTTP status and the response body, if any.
AddressService = Callable[[Mapping[str, Any]], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpAddressService:
    """Client for a reverse geocoding endpoint that accepts `latlng`, `location_type` and `key` and returns JSON."""

    endpoint: str
    key: str = field(repr=False)
    timeout_seconds: float = 10.0

    def url(self, request: Mapping[str, Any]) -> str:
        """Build the request URL for a coordinate pair."""
        latlng = f"{request['latitude']:.8f},{request['longitude']:.8f}"
        return f"{self.endpoint}?{urlencode({'latlng': latlng, 'location_type': LOCATION_TYPE, 'key': self.key})}"

    def __call__(self, request: Mapping[str, Any]) -> tuple[int, str | None]:
        status, body = http_get(self.url(request), self.timeout_seconds)
        return status, None if body is None else body.decode(errors="replace")


def _send_sequentially(
    batches: Iterable[pa.RecordBatch], service: AddressService, seconds_apart: float
) -> Iterator[pa.RecordBatch]:
    """Send one partition's requests sequentially with rate limiting, stopping at the first quota or auth error."""
    next_request_at, refused = 0.0, False
    for batch in batches:
        timestamps, status_codes, bodies = [], [], []
        for request in batch.to_pylist():
            if refused:
                break
            if (wait_seconds := next_request_at - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            next_request_at = time.monotonic() + seconds_apart
            timestamps.append(datetime.now(UTC).replace(tzinfo=None))
            status_code, body = service(request)
            status_codes.append(status_code)
            bodies.append(body)
            refused = status_code in REFUSED_HTTP_STATUSES or any(
                f'"{status}"' in (body or "") for status in REFUSED_API_STATUSES
            )
        response_batch = batch.slice(0, len(bodies)).select(
            ["request_id", "latitude", "longitude"]
        )
        response_batch = response_batch.add_column(
            1, "requested_at", pa.array(timestamps, pa.timestamp("us"))
        )
        response_batch = response_batch.append_column(
            "status_code", pa.array(status_codes, pa.int32())
        )
        yield response_batch.append_column("body", pa.array(bodies, pa.string()))


def send_requests(
    requests_df: DataFrame,
    service: AddressService,
    requests_per_second: float,
    connections: int,
) -> DataFrame:
    """Return the service's responses to `requests_df`, which must have `request_id`, `latitude` and `longitude`.

    Every evaluation of the result makes billable API calls, so write it exactly once.
    """
    send_partition = partial(
        _send_sequentially,
        service=service,
        seconds_apart=connections / requests_per_second,
    )
    sorted_df = requests_df.repartition(connections, "request_id").sortWithinPartitions(
        "request_id"
    )
    return sorted_df.mapInArrow(send_partition, RESPONSE_SCHEMA)
