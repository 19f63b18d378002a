WITH rows AS (SELECT * FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL),
first_load AS (SELECT country_region, date, MIN(loaded_at) AS fl FROM rows GROUP BY country_region, date)
SELECT r.country_region, r.combined_key, r.date, r.loaded_at,
       CAST(date_diff('day', r.date, CAST(r.loaded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lateness_days
FROM rows r
WHERE EXISTS (
  SELECT 1 FROM first_load f
  WHERE f.country_region = r.country_region AND f.date > r.date AND f.fl < r.loaded_at
)
