-- uses: parsed_text, silver_crimes
WITH victims AS (
    SELECT
        zip_code AS zip,
        coalesce(nullif(upper(regexp_extract(vict_sex, '^[[:space:]]*([fFmM])[[:space:]]*$', 1)), ''), 'other') AS who,
        CASE WHEN as_integer BETWEEN 1 AND 120 THEN as_integer END AS age,
        CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '1-17' WHEN age < 35 THEN '18-34'
            WHEN age < 65 THEN '35-64' ELSE '65+' END AS band
    FROM silver_crimes LEFT JOIN parsed_text ON text = vict_age
)
SELECT
    coalesce(zip, 'all') AS zip_code, coalesce(who, 'all') AS sex, coalesce(band, 'all') AS age_band,
    count(*) AS crimes, avg(age) AS mean_age
FROM victims
GROUP BY CUBE (zip, who, band)
HAVING count(*) > 0
