WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d, COUNT(*) AS n
  FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL 
  GROUP BY country_region, date
),
spans AS (SELECT country_region, MIN(date) AS first_day, MAX(date) AS last_day FROM daily GROUP BY country_region),
calendar AS (
  SELECT country_region, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
resolved AS (
  SELECT c.country_region, c.day, MAX(d.date) AS as_of_date
  FROM calendar c JOIN daily d ON d.country_region = c.country_region AND d.date <= c.day
  GROUP BY c.country_region, c.day
)
SELECT r.country_region, r.day, r.as_of_date, d.c AS total_confirmed, d.d AS total_dead
FROM resolved r JOIN daily d ON d.country_region = r.country_region AND d.date = r.as_of_date
