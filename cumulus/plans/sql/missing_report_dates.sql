WITH dates AS (
  SELECT DISTINCT country_region, date FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL
),
spans AS (SELECT country_region, MIN(date) AS first_day, MAX(date) AS last_day FROM dates GROUP BY country_region),
calendar AS (
  SELECT country_region, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day, first_day, last_day FROM spans
)
SELECT c.country_region, c.day AS missing_date
FROM calendar c
WHERE c.day > c.first_day AND c.day < c.last_day
  AND NOT EXISTS (SELECT 1 FROM dates d WHERE d.country_region = c.country_region AND d.date = c.day)
