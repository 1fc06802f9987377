"""Tests for quotas, rate limiting and failure recovery in paid geocoding. All services and API keys are fake."""

from collections import Counter
from datetime import timedelta

import pytest

from lodgewatch.operators.geocoding import LookupGeocoder, with_address
from lodgewatch.plans.geocoding.cache import parse_responses, count_rows_by_location
from lodgewatch.plans.geocoding.service import (
    RequestLimits,
    fetch_addresses,
    open_response_log,
)
from lodgewatch.sources.address_service import HttpAddressService
from tests.tables import make_crime, make_df, make_listing, make_response_body

SUCCESS_RESPONSE = make_response_body("1 Elm St, CA 90001", "2 Oak St, CA 90002")
UNLIMITED = RequestLimits(daily_quota=1000, requests_per_second=1000)


@pytest.fixture
def crimes(spark):
    """Create n reports at latitude n, for n from 1 to 5, plus one report without a valid location."""
    reports = [
        make_crime(f"{n}-{i}", at=(float(n), 1.0))
        for n in range(1, 6)
        for i in range(n)
    ]
    return make_df(spark, "crimes", [*reports, make_crime("unknown", at=(0, 0))])


@pytest.fixture
def demand(spark, crimes):
    return count_rows_by_location(
        crimes, make_df(spark, "listings", [make_listing(1, (" 5.00", "1"))])
    )


@pytest.fixture
def reply_log(spark, tmp_path):
    return open_response_log(spark, str(tmp_path / "replies"))


def make_failing_service(failures: dict[int, tuple[int, str | None]]):
    """Return a stub service that succeeds unless `failures` overrides the response for the request ID."""
    return lambda request: failures.get(request["request_id"], (200, SUCCESS_RESPONSE))


def count_by_latitude(rows) -> Counter:
    return Counter(row.latitude for row in rows.collect())


def test_quota_prioritizes_frequent_locations_and_skips_cached_ones(
    crimes, demand, reply_log
):
    for _ in range(2):
        addresses_df = fetch_addresses(
            demand,
            make_failing_service({}),
            reply_log,
            RequestLimits(2, requests_per_second=1000),
        )
        assert (
            count_by_latitude(addresses_df)
            == count_by_latitude(reply_log.read())
            == {5: 1, 4: 1}
        )

    addresses_df = fetch_addresses(
        demand, make_failing_service({}), reply_log, UNLIMITED
    )
    assert count_by_latitude(reply_log.read()) == dict.fromkeys(range(1, 6), 1)
    zip_counts = Counter(
        row.zip_code
        for row in with_address(
            crimes, LookupGeocoder(addresses_df), ("lat", "lon")
        ).collect()
    )
    assert zip_counts == {"90001": 15, None: 1}


def test_retries_only_failed_requests(demand, reply_log):
    zero_results_body = make_response_body(status="ZERO_RESULTS")
    service = make_failing_service(
        {
            1: (0, None),
            2: (200, "<html>Oops</html>"),
            3: (200, zero_results_body),
            4: (502, SUCCESS_RESPONSE),
        }
    )
    addresses_df = fetch_addresses(demand, service, reply_log, UNLIMITED)
    assert count_by_latitude(reply_log.read()) == {5: 2, 4: 2, 3: 1, 2: 2, 1: 1}
    assert count_by_latitude(addresses_df.filter("address IS NULL")) == {3: 1}


@pytest.mark.parametrize(
    "refusal",
    [
        (200, make_response_body(status="OVER_QUERY_LIMIT")),
        (403, None),
        (429, "Slow down"),
    ],
)
def test_stops_when_request_is_denied_or_throttled(demand, reply_log, refusal):
    limits = RequestLimits(
        1000, requests_per_second=1000, connections=1, requests_per_commit=3
    )
    fetch_addresses(demand, make_failing_service({2: refusal}), reply_log, limits)
    assert count_by_latitude(reply_log.read()) == {5: 1, 4: 1}


def test_resumes_from_committed_responses_after_crash(demand, reply_log):
    def crashing_service(request):
        if request["latitude"] == 3:
            raise RuntimeError("power cut")
        return 200, SUCCESS_RESPONSE

    with pytest.raises(Exception, match="power cut"):
        fetch_addresses(
            demand,
            crashing_service,
            reply_log,
            RequestLimits(1000, 1000, requests_per_commit=2),
        )
    assert count_by_latitude(reply_log.read()) == {5: 1, 4: 1}
    fetch_addresses(demand, make_failing_service({}), reply_log, UNLIMITED)
    assert count_by_latitude(reply_log.read()) == dict.fromkeys(range(1, 6), 1)


def test_requests_are_rate_limited(demand, reply_log):
    fetch_addresses(
        demand,
        make_failing_service({}),
        reply_log,
        RequestLimits(1000, requests_per_second=10, connections=1),
    )
    request_times = [row.requested_at for row in reply_log.read().collect()]
    assert max(request_times) - min(request_times) > timedelta(seconds=0.39)


def test_url_requests_interpolated_addresses_and_repr_hides_api_key():
    service = HttpAddressService("https://geocoder.example/json", key="not-a-key")
    assert service.url({"latitude": 34.05, "longitude": -0.00001}) == (
        "https://geocoder.example/json?latlng=34.05000000%2C-0.00001000&location_type=RANGE_INTERPOLATED&key=not-a-key"
    )
    assert "not-a-key" not in repr(service)


def test_parses_valid_and_malformed_responses(spark):
    result_json = (
        '{"formatted_address": "1 \\u00c9lm St, CA 90001", "types": {"a": 1, "a": 2}}'
    )
    success_row = ("OK", 1, "1 Élm St, CA 90001", "90001")
    null_row = (None,) * 4
    cases = {
        f' {{"x": 1, "x": 2, "status": "OK", "results": [{result_json}]}}\n': success_row,
        f'{{"results": [{result_json}, 7, null], "status": "OK"}}': (
            "OK",
            3,
            *success_row[2:],
        ),
        f'{{"status": 5, "results": [{{"formatted_address": 5}}, {result_json}]}}': (
            None,
            2,
            None,
            None,
        ),
        f'{{"status": "OK", "results": {result_json}}}': ("OK", 0, None, None),
        "{}": (None, 0, None, None),
        **dict.fromkeys(
            [
                SUCCESS_RESPONSE + "] junk {}",
                SUCCESS_RESPONSE + ", {}",
                SUCCESS_RESPONSE + ',"x"]',
                SUCCESS_RESPONSE[:-1],
                f"[{SUCCESS_RESPONSE}]",
            ],
            null_row,
        ),
        **dict.fromkeys(["{'status': 'OK'}", '"text"', "", None], null_row),
    }
    responses_df = make_df(
        spark, "given string, body string", [(body, body) for body in cases]
    )
    assert {
        row.given: row[1:] for row in parse_responses(responses_df).collect()
    } == cases
