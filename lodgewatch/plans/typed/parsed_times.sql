-- The pairs of date and clock texts that form a time. A missing clock is listed as '0'.
-- uses: parsed_text
WITH pairs AS (
    SELECT DISTINCT date_occ, coalesce(time_occ, '0') AS clock, lpad(clock, 4, '0') AS hhmm
    FROM (SELECT date_occ, time_occ FROM crimes UNION SELECT date_occ, time_occ FROM crime_updates)
)
SELECT date_occ, clock, try_cast(as_day || ' ' || hhmm[:2] || ':' || hhmm[3:] || ':00' AS TIMESTAMP) AS happened_at
FROM pairs JOIN parsed_text ON text = date_occ
WHERE regexp_full_match(clock, '[0-9]{1,4}') AND hhmm[:2] <= '23' AND hhmm[3:] <= '59'
