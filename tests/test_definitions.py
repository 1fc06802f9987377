"""Tests that each job with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

import pytest

from lodgewatch import jobs
from lodgewatch.plans.definitions import get_definition_names, build_sql_query
from tests.comparison import assert_same_rows, query_duckdb

JOBS_WITH_REFERENCE_SQL = sorted(get_definition_names() & set(jobs.__all__))
NEIGHBOUR_SEARCHES = [
    "address_register_audit",
    "comparable_listings",
    "crime_density_clusters",
    "crimes_near_listing",
    "near_repeat_crimes",
    "nearest_address",
    "stream_listing_alerts",
    "zip_fill_from_neighbours",
]
CASES = [(job, "crowded") for job in NEIGHBOUR_SEARCHES]
CASES += [
    (job, data) for data in ("awkward", "sample") for job in JOBS_WITH_REFERENCE_SQL
]


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_reference_sql(job, data_dir, result):
    expected = query_duckdb(data_dir, build_sql_query(job))
    assert expected.rows
    assert result.dtypes == expected.dtypes
    assert_same_rows(result.rows, expected.rows)
