WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d, COUNT(*) AS n
  FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL 
  GROUP BY country_region, date
),
months AS (
  SELECT country_region, CAST(date_trunc('month', date) AS DATE) AS month, MAX(date) AS last_date
  FROM daily GROUP BY country_region, CAST(date_trunc('month', date) AS DATE)
)
SELECT m.country_region, m.month, m.last_date, d.c AS total_confirmed, d.d AS total_dead
FROM months m JOIN daily d ON d.country_region = m.country_region AND d.date = m.last_date
