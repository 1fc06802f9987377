-- uses: numbered_sightings
SELECT
    s.scrape_date,
    coalesce(b.neighbourhood, a.neighbourhood) AS neighbourhood,
    count(*) FILTER (a.id IS NULL) AS arrived,
    count(*) FILTER (b.id IS NULL) AS departed,
    count(*) FILTER (a.id = b.id) AS stayed,
    count(*) FILTER (b.price > a.price) AS dearer,
    count(*) FILTER (b.price < a.price) AS cheaper
FROM numbered_sightings a
FULL JOIN numbered_sightings b
    ON b.id = a.id AND b.scrape = a.scrape + 1 AND b.neighbourhood IS NOT DISTINCT FROM a.neighbourhood
JOIN (SELECT DISTINCT scrape, scrape_date FROM numbered_sightings WHERE scrape > 1) s
    ON s.scrape = coalesce(b.scrape, a.scrape + 1)
GROUP BY 1, 2
