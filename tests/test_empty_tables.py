"""Tests that every job handles empty input tables."""

import pytest

from lodgewatch import jobs

# These jobs report on tables, columns or runs, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "bronze_column_profile": 52,
    "silver_column_catalog": 23,
    "silver_refresh_restart": 3,
    "strict_feed_refresh": 9,
}


@pytest.mark.parametrize("job", jobs.__all__)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_expected_row_count(job, result):
    assert len(result.rows) == FIXED_ROW_COUNTS.get(job, 0)
