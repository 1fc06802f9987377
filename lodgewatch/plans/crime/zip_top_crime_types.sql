-- uses: silver_crimes
WITH wordings AS (
    SELECT DISTINCT ON (crime_code) crime_code, crime_description
    FROM silver_crimes WHERE crime_description IS NOT NULL
    GROUP BY crime_code, crime_description ORDER BY crime_code, count(*) DESC, crime_description
), counted AS (
    SELECT zip_code, crime_code, count(*) AS n FROM silver_crimes WHERE crime_code IS NOT NULL GROUP BY 1, 2
)
SELECT
    zip_code,
    (row_number() OVER (PARTITION BY zip_code ORDER BY n DESC, crime_code))::INT AS rank,
    crime_code,
    crime_description,
    n AS crimes,
    n / sum(n) OVER (PARTITION BY zip_code) AS share,
    share / (sum(n) OVER (PARTITION BY crime_code) / sum(n) OVER ()) AS lift
FROM counted LEFT JOIN wordings USING (crime_code)
QUALIFY rank <= 5
