-- uses: silver_comments
SELECT listing_id, skipped // 100 + 1 AS page, all_comments[skipped + 1:skipped + 100] AS comments
FROM (SELECT *, unnest(range(0, len(all_comments), 100)) AS skipped FROM silver_comments)
