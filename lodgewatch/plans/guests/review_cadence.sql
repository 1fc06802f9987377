-- uses: typed_comments
SELECT
    listing_id,
    count(*) AS reviews,
    min(review_date) AS first_review,
    max(review_date) AS last_review,
    avg(gap) AS mean_gap_days,
    max(gap)::INT AS longest_gap_days,
    (max(newest) - last_review)::INT AS idle_days,
    coalesce(idle_days > longest_gap_days, false) AS gone_quiet
FROM (
    SELECT
        *, max(review_date) OVER () AS newest,
        review_date - lag(review_date) OVER (PARTITION BY listing_id ORDER BY review_date) AS gap
    FROM typed_comments WHERE review_date IS NOT NULL
)
GROUP BY listing_id
