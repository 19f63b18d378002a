WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d
  FROM case_reports WHERE country_region IS NOT NULL AND date IS NOT NULL
  GROUP BY country_region, date
),
weeks AS (
  SELECT country_region, CAST(date_trunc('week', date) AS DATE) AS week_start, MAX(date) AS last_date
  FROM daily GROUP BY country_region, CAST(date_trunc('week', date) AS DATE)
),
valued AS (
  SELECT w.country_region, w.week_start, w.last_date, d.c, d.d
  FROM weeks w JOIN daily d ON d.country_region = w.country_region AND d.date = w.last_date
)
SELECT country_region, week_start, last_date, c AS total_confirmed, d AS total_dead,
       c - LAG(c) OVER (PARTITION BY country_region ORDER BY week_start) AS new_confirmed,
       d - LAG(d) OVER (PARTITION BY country_region ORDER BY week_start) AS new_dead
FROM valued
