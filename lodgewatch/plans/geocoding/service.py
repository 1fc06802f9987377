"""Process the geocoding backlog with the paid address service.

The response log is the job's only state. It records which locations are resolved and how much of today's quota is
used, so rerunning the job resumes a run that failed or exhausted its quota.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.config import AddressServiceConfig
from lodgewatch.functions.geo import COORDINATE_COLUMNS
from lodgewatch.plans.geocoding.cache import (
    ANSWERED_STATUSES,
    get_latest_results,
    parse_responses,
    count_rows_by_location,
    rank_backlog,
    filter_valid_responses,
)
from lodgewatch.scratch import materialize
from lodgewatch.sources.address_service import (
    REFUSED_API_STATUSES,
    REFUSED_HTTP_STATUSES,
    RESPONSE_SCHEMA,
    AddressService,
    HttpAddressService,
    send_requests,
)
from lodgewatch.sources.append_table import AppendTable
from lodgewatch.sources.feeds import HTTP_OK

log = logging.getLogger(__name__)

OUTCOMES = ("answered", "refused", "failed")


class IncompleteGeocodingError(RuntimeError):
    """Raised when some locations are still unresolved, so tables built now would be missing rows."""


@dataclass(frozen=True)
class RequestLimits:
    """Quota, rate, concurrency and retry limits for the address service.

    Responses are committed every `requests_per_commit` requests. Losing an executor loses at most its connections'
    share of one batch. Those requests are resent but counted only once, so leave that much headroom in `daily_quota`.
    """

    daily_quota: int
    requests_per_second: float
    connections: int = 8
    requests_per_commit: int = 10_000
    tries: int = 3


def open_response_log(spark: SparkSession, path: str) -> AppendTable:
    """Open the append-only log of all sent requests and their raw responses."""
    return AppendTable(spark, path, RESPONSE_SCHEMA)


def fetch_addresses(
    location_counts: DataFrame,
    service: AddressService,
    response_log: AppendTable,
    limits: RequestLimits,
) -> DataFrame:
    """Request addresses for unresolved locations by descending row count and return all results so far.

    `location_counts` is the output of `count_rows_by_location`. Requests without a valid response are retried.
    Locations beyond the quota are deferred to the next run.
    """
    for _ in range(limits.tries):
        if not _process_backlog(location_counts, service, response_log, limits):
            break
    return get_latest_results(_mask_error_bodies(response_log.read()))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Parse responses that have a status_code column and add an `outcome` column with one of `OUTCOMES`."""
    is_refused = F.col("status").isin(*REFUSED_API_STATUSES) | F.col(
        "status_code"
    ).isin(*REFUSED_HTTP_STATUSES)
    outcome = (
        F.when(F.col("status").isin(*ANSWERED_STATUSES), "answered")
        .when(is_refused, "refused")
        .otherwise("failed")
    )
    return parse_responses(_mask_error_bodies(responses)).withColumn("outcome", outcome)


def _mask_error_bodies(responses: DataFrame) -> DataFrame:
    """Set the body of HTTP error responses to null, even if it looks valid.

    Bodies with a null status_code are kept because early logs did not record it.
    """
    return responses.withColumn(
        "body", F.expr(f"if(status_code != {HTTP_OK}, NULL, body)")
    )


def _process_backlog(
    location_counts: DataFrame,
    service: AddressService,
    response_log: AppendTable,
    limits: RequestLimits,
) -> bool:
    """Send one request per unresolved location, up to the remaining quota. Return whether to run another pass."""
    responses = response_log.read()
    last_id, quota_used = responses.selectExpr(
        "coalesce(max(request_id), 0)",
        f"count_if(date(requested_at) = date'{datetime.now(UTC).date()}')",
    ).first()
    if quota_used >= limits.daily_quota:
        log.warning("Today's quota of %d requests is used up", limits.daily_quota)
        return False
    backlog = rank_backlog(
        location_counts, filter_valid_responses(_mask_error_bodies(responses))
    )
    within_quota = backlog.filter(F.col("priority") <= limits.daily_quota - quota_used)
    requests = materialize(
        within_quota.withColumn("request_id", F.col("priority") + last_id), "requests"
    )
    request_count = requests.count()
    resolved_count = 0
    log.info(
        "Asking the address service about %d places; %d requests were sent earlier today",
        request_count,
        quota_used,
    )

    count_exprs = ["count_if(outcome = 'answered')", "count_if(outcome = 'refused')"]
    for offset in range(last_id, last_id + request_count, limits.requests_per_commit):
        batch = requests.filter(
            F.col("request_id").between(offset + 1, offset + limits.requests_per_commit)
        )
        batch_responses = response_log.append(
            send_requests(
                batch, service, limits.requests_per_second, limits.connections
            )
        )
        batch_resolved_count, batch_refused_count = (
            with_outcome(batch_responses).selectExpr(*count_exprs).first()
        )
        if batch_refused_count:
            log.warning(
                "The address service refuses further requests; the rest waits for the next run"
            )
            return False
        resolved_count += batch_resolved_count
    return resolved_count < request_count


def fetch_feed_addresses(
    config: AddressServiceConfig, crimes: DataFrame, listings: DataFrame
) -> tuple[DataFrame, int]:
    """Fetch addresses for both feeds. Return all results so far and the number of unresolved locations."""
    service = HttpAddressService(config.endpoint, config.read_key())
    location_counts = materialize(count_rows_by_location(crimes, listings), "demand")
    response_log = open_response_log(crimes.sparkSession, config.reply_log)
    results = fetch_addresses(
        location_counts,
        service,
        response_log,
        RequestLimits(config.daily_quota, config.requests_per_second),
    )
    results = materialize(results, "answers")
    return (
        results,
        location_counts.join(results, list(COORDINATE_COLUMNS), "anti").count(),
    )
