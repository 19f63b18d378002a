WITH daily AS (
  SELECT country_region, date, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(deaths) AS BIGINT) AS d, COUNT(*) AS n
  FROM case_reports
  WHERE country_region IS NOT NULL AND date IS NOT NULL 
  GROUP BY country_region, date
),
stepped AS (
  SELECT country_region, date, c, d,
         LAG(date) OVER (PARTITION BY country_region ORDER BY date) AS previous_date,
         LAG(c) OVER (PARTITION BY country_region ORDER BY date) AS pc,
         LAG(d) OVER (PARTITION BY country_region ORDER BY date) AS pd
  FROM daily
)
SELECT country_region, date, previous_date, c AS total_confirmed, d AS total_dead,
       c - pc AS new_confirmed, d - pd AS new_dead
FROM stepped
