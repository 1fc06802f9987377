"""Registry of all job entry points. Each takes (spark, data_dir) and returns a DataFrame."""

from lodgewatch.plans.bronze.drift import feed_header_drift
from lodgewatch.plans.bronze.exports import (
    bronze_comments_round_trip,
    crimes_export_by_area,
)
from lodgewatch.plans.bronze.landing import feed_file_audit, landing_to_bronze
from lodgewatch.plans.crime.clusters import crime_density_clusters
from lodgewatch.plans.crime.hot_spots import (
    approx_frequent_locations,
    crime_hotspot_grid,
)
from lodgewatch.plans.crime.near_repeats import near_repeat_crimes
from lodgewatch.plans.crime.offences import (
    frequent_method_sets,
    victim_profile_cube,
    zip_top_crime_types,
)
from lodgewatch.plans.crime.rates import zip_crime_rate_change
from lodgewatch.plans.crime.timing import (
    crime_bursts,
    mtbc_by_crime_type,
    zip_crime_summary,
    zip_gap_distribution,
)
from lodgewatch.plans.crime.trends import (
    zip_crime_spikes,
    zip_hour_weekday_profile,
    zip_monthly_trend,
)
from lodgewatch.plans.geocoding.audit import address_register_audit
from lodgewatch.plans.geocoding.cache import (
    crimes_geocode_cached,
    geocode_agreement,
    geocode_backlog,
    geocode_cache_upsert,
    geocode_reply_addresses,
)
from lodgewatch.plans.geocoding.register import (
    address_zip_codes,
    nearest_address,
    zip_fill_from_neighbours,
)
from lodgewatch.plans.geocoding.retries import geocode_retry_budget
from lodgewatch.plans.gold.star import silver_to_gold
from lodgewatch.plans.guests.reviews import (
    approx_distinct_guests,
    crimes_before_review,
    review_cadence,
)
from lodgewatch.plans.guests.sentiment import comment_sentiment_by_zip
from lodgewatch.plans.guests.wording import (
    comment_safety_mentions,
    neighbourhood_distinctive_words,
)
from lodgewatch.plans.models.arrests import arrest_outcome_model
from lodgewatch.plans.models.forecast import zip_crime_forecast
from lodgewatch.plans.models.prices import listing_price_model
from lodgewatch.plans.models.recommendations import guest_listing_recommendations
from lodgewatch.plans.models.segments import zip_crime_segments
from lodgewatch.plans.models.topics import comment_topics
from lodgewatch.plans.quality.feeds import (
    bronze_column_profile,
    review_count_reconciliation,
    silver_rejects,
)
from lodgewatch.plans.quality.reports import (
    duplicate_crime_reports,
    report_delay_by_area,
)
from lodgewatch.plans.rentals.hosts import host_licence_networks
from lodgewatch.plans.rentals.market import price_crime_correlation, zip_rental_market
from lodgewatch.plans.rentals.occupancy import listing_occupancy
from lodgewatch.plans.rentals.price_bands import approx_price_quantiles
from lodgewatch.plans.rentals.surroundings import (
    comparable_listings,
    crimes_near_listing,
    safe_cheap_frontier,
)
from lodgewatch.plans.silver.area_profile import listing_area_profile
from lodgewatch.plans.silver.publish import (
    silver_column_catalog,
    silver_comment_pages,
    silver_comments,
    silver_crimes,
    silver_listings,
)
from lodgewatch.plans.silver.refresh import bronze_to_silver, landing_to_silver
from lodgewatch.plans.silver.resumable import silver_refresh_restart
from lodgewatch.plans.silver.strict import strict_feed_refresh
from lodgewatch.plans.typed.views import (
    crime_timestamps,
    listing_coordinates,
    typed_comments,
    typed_crimes,
    typed_listings,
)
from lodgewatch.plans.updates.crimes import crime_month_revisions, crimes_upsert
from lodgewatch.plans.updates.listings import (
    listing_price_history,
    listings_snapshot_merge,
    neighbourhood_listing_churn,
)
from lodgewatch.plans.updates.silver import silver_crimes_incremental
from lodgewatch.streaming.comments import stream_comment_collection
from lodgewatch.streaming.crimes import (
    stream_area_sliding_counts,
    stream_crime_enrichment,
    stream_zip_mtbc,
)
from lodgewatch.streaming.feeds import stream_feed_to_bronze
from lodgewatch.streaming.updates import (
    stream_case_status_counts,
    stream_listing_alerts,
)

__all__ = [
    "address_register_audit",
    "address_zip_codes",
    "approx_distinct_guests",
    "approx_frequent_locations",
    "approx_price_quantiles",
    "arrest_outcome_model",
    "bronze_column_profile",
    "bronze_comments_round_trip",
    "bronze_to_silver",
    "comment_safety_mentions",
    "comment_sentiment_by_zip",
    "comment_topics",
    "comparable_listings",
    "crime_bursts",
    "crime_density_clusters",
    "crime_hotspot_grid",
    "crime_month_revisions",
    "crime_timestamps",
    "crimes_before_review",
    "crimes_export_by_area",
    "crimes_geocode_cached",
    "crimes_near_listing",
    "crimes_upsert",
    "duplicate_crime_reports",
    "feed_file_audit",
    "feed_header_drift",
    "frequent_method_sets",
    "geocode_agreement",
    "geocode_backlog",
    "geocode_cache_upsert",
    "geocode_reply_addresses",
    "geocode_retry_budget",
    "guest_listing_recommendations",
    "host_licence_networks",
    "landing_to_bronze",
    "landing_to_silver",
    "listing_area_profile",
    "listing_coordinates",
    "listing_occupancy",
    "listing_price_history",
    "listing_price_model",
    "listings_snapshot_merge",
    "mtbc_by_crime_type",
    "near_repeat_crimes",
    "nearest_address",
    "neighbourhood_distinctive_words",
    "neighbourhood_listing_churn",
    "price_crime_correlation",
    "report_delay_by_area",
    "review_cadence",
    "review_count_reconciliation",
    "safe_cheap_frontier",
    "silver_column_catalog",
    "silver_comment_pages",
    "silver_comments",
    "silver_crimes",
    "silver_crimes_incremental",
    "silver_listings",
    "silver_refresh_restart",
    "silver_rejects",
    "silver_to_gold",
    "stream_area_sliding_counts",
    "stream_case_status_counts",
    "stream_comment_collection",
    "stream_crime_enrichment",
    "stream_feed_to_bronze",
    "stream_listing_alerts",
    "stream_zip_mtbc",
    "strict_feed_refresh",
    "typed_comments",
    "typed_crimes",
    "typed_listings",
    "victim_profile_cube",
    "zip_crime_forecast",
    "zip_crime_rate_change",
    "zip_crime_segments",
    "zip_crime_spikes",
    "zip_crime_summary",
    "zip_fill_from_neighbours",
    "zip_gap_distribution",
    "zip_hour_weekday_profile",
    "zip_monthly_trend",
    "zip_rental_market",
    "zip_top_crime_types",
]
