"""Tests that sketch-based estimates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

from lodgewatch.plans.rentals.price_bands import PRICE_QUANTILES
from tests.comparison import run_reference_query, runs, read_table_records


@runs("approx_distinct_guests", "awkward", "large_sample")
def test_approx_distinct_guests_within_tolerance(data_dir, result):
    neighbourhood_by_listing = {
        row.listing_id: row.neighbourhood
        for row in run_reference_query(data_dir, "typed_listings")
    }
    guests_by_group = defaultdict(list)
    for row in run_reference_query(data_dir, "typed_comments"):
        if None not in (
            neighbourhood := neighbourhood_by_listing.get(row.listing_id),
            row.review_date,
            row.reviewer_id,
        ):
            for group_key in product(
                [neighbourhood, None], [row.review_date.year, None]
            ):
                guests_by_group[group_key].append(row.reviewer_id)

    assert len(result.rows) == len(guests_by_group)
    for neighbourhood, year, review_count, approx_count in result.rows:
        exact_count = len(set(guests_by_group[neighbourhood, year]))
        assert review_count == len(guests_by_group[neighbourhood, year])
        assert abs(approx_count - exact_count) <= max(0.03 * exact_count, 1)


@runs("approx_price_quantiles", "awkward", "large_sample")
def test_approx_price_quantiles_within_rank_tolerance(data_dir, result):
    price_by_text = {
        row.text: row.as_price for row in run_reference_query(data_dir, "parsed_text")
    }
    prices_by_group = defaultdict(dict)
    for row in read_table_records(data_dir, "listing_snapshots"):
        if price := price_by_text[row["price"]]:
            prices_by_group[row["scrape_date"], row["room_type"]][row["id"]] = price

    assert len(result.rows) == len(prices_by_group)
    for row in result.rows:
        prices = sorted(prices_by_group[row.scrape_date, row.room_type].values())
        assert row.listings == len(prices)
        for name, quantile in PRICE_QUANTILES.items():
            assert row[name] in prices
            assert bisect_left(prices, row[name]) / len(prices) <= quantile + 0.01
            assert bisect_right(prices, row[name]) / len(prices) >= quantile - 0.01
